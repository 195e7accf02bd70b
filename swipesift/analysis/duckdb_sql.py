"""DuckDB SQL reference implementations of the exploratory queries, used to verify them in tests."""

from swipesift.features.duckdb_sql import (
    BOTH_SPLITS,
    TRAIN_WITH_FEATURES,
    TRAIN_WITH_HISTORY,
    stddev_expr,
    unpivot,
    row_features,
)

_SPLITS = "unnest(['train', 'test']) AS splits(split)"
_LABELLED = f"(SELECT * FROM {TRAIN_WITH_FEATURES} WHERE is_fraud IN (0, 1))"
_CLASSES = "unnest([0, 1]) AS classes(is_fraud)"

_NUMERIC = "amt zip city_pop lat long merch_lat merch_long".split()
_CATEGORIES = "category gender job city state".split()
_TEXTS = ["trans_date_trans_time", *_CATEGORIES, "dob"]
_COMPARED = ["amt", "distance_km", "idade"]
_LONG_TAILED = ["amt", "city_pop", "distance_km"]
_CORRELATED = [*_NUMERIC, "distance_km", "hour_of_day", "day_of_week", "is_fraud"]
_BINNED = [*_CORRELATED[:-1], "month", "first_digit", "last_digit"]

_SUMMARY = f"""
    count(value) AS n, avg(value) AS mean, {stddev_expr("value")} AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value"""

_RATES = """
    count(*) AS n, count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_frauds,
    100 * n_frauds / nullif(n_labelled, 0) AS fraud_pct"""

_CLASS_COUNTS = """
    count(*) FILTER (is_fraud = 1) AS n_frauds, count(*) FILTER (is_fraud = 0) AS n_legit"""

_CLASS_SHARES = """
    100 * n_frauds / nullif(sum(n_frauds) OVER (), 0) AS fraud_pct,
    100 * n_legit / nullif(sum(n_legit) OVER (), 0) AS legit_pct"""

_DAILY_COUNTS = f"""(
    SELECT transaction_timestamp::DATE AS day, count(*) AS n
    FROM {TRAIN_WITH_FEATURES} WHERE transaction_timestamp IS NOT NULL GROUP BY ALL
)"""


def _as_doubles(columns: list[str]) -> str:
    return ", ".join(f'"{name}"::DOUBLE AS "{name}"' for name in columns)


def _mutual_information_term(cell: str, row_total: str, column_total: str) -> str:
    """Return SQL for a contingency table cell's mutual information term over `total` samples."""
    ratio = f"({cell})::DOUBLE * total / ({row_total}) / ({column_total})"
    return f"CASE WHEN {cell} > 0 THEN ({cell}) / total * ln({ratio}) ELSE 0 END"


TABLE_PROFILE = f"""
WITH copies AS (SELECT * EXCLUDE (row_id), count(*) AS n FROM {BOTH_SPLITS} GROUP BY ALL)
SELECT split, coalesce(sum(n), 0)::BIGINT AS n_rows, 17 AS n_columns,
    n_rows - count(n) AS n_duplicates
FROM {_SPLITS} LEFT JOIN copies USING (split)
GROUP BY split
"""

COLUMN_OVERVIEW = """
WITH present AS (
    SELECT 'train' AS split, count(*) AS n_rows, count(COLUMNS(*)) FROM txn_train
    UNION ALL SELECT 'test', count(*), count(COLUMNS(*)) FROM txn_test
)
SELECT split, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    n_rows - n_present AS n_missing, n_present
FROM present UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (split, n_rows))))
JOIN (DESCRIBE txn_train) USING (column_name)
"""

MISSING_PROFILE = f"""
SELECT split, column_name, n_missing, n_present,
    floor(10000 * n_missing / (n_missing + n_present) + 0.5) / 100 AS pct
FROM ({COLUMN_OVERVIEW})
WHERE n_missing > 0
"""

CLASS_BALANCE = f"""
SELECT split, {_CLASS_COUNTS}, count(row_id) - n_frauds - n_legit AS n_unlabelled,
    100 * n_frauds / nullif(n_frauds + n_legit, 0) AS fraud_pct,
    100 * n_legit / nullif(n_frauds + n_legit, 0) AS legit_pct,
    n_legit / nullif(n_frauds, 0) AS legit_per_fraud
FROM {_SPLITS} LEFT JOIN {BOTH_SPLITS} USING (split)
GROUP BY split
"""

DESCRIBE_NUMERIC = f"""
SELECT column_name, {_SUMMARY}
FROM unnest({[*_NUMERIC, "is_fraud"]}) AS names(column_name)
LEFT JOIN {unpivot("txn_train", [*_NUMERIC, "is_fraud"], "column_name")} USING (column_name)
GROUP BY column_name
"""

DESCRIBE_CATEGORICAL = f"""
WITH levels AS (
    SELECT column_name, value, count(*) AS size
    FROM {unpivot("txn_train", _TEXTS, "column_name", "VARCHAR")}
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(size), 0)::BIGINT AS n, count(value) AS n_unique,
    first(value ORDER BY size DESC, value) AS top_value, max(size) AS top_count
FROM unnest({_TEXTS}) AS names(column_name) LEFT JOIN levels USING (column_name)
GROUP BY column_name
"""

DESCRIBE_BY_CLASS = f"""
SELECT feature, is_fraud, {_SUMMARY}
FROM (SELECT unnest({_COMPARED}) AS feature, is_fraud FROM {_CLASSES})
LEFT JOIN {unpivot(_LABELLED, _COMPARED, "feature")} USING (feature, is_fraud)
GROUP BY feature, is_fraud
"""

TOP_LEVELS_WITH_OTHERS = f"""
WITH levels AS (
    SELECT column_name, value, count(*) AS size,
        row_number() OVER (
            PARTITION BY column_name ORDER BY value IS NULL, size DESC, value
        ) AS place,
        count(value) OVER (PARTITION BY column_name) AS n_levels
    FROM {unpivot("txn_train", _CATEGORIES, "column_name", "VARCHAR")}
    GROUP BY column_name, value
), lines AS (
    SELECT column_name,
        CASE WHEN value IS NULL THEN 'missing' WHEN n_levels > 10 AND place > 5 THEN 'others'
            ELSE 'level' END AS kind,
        CASE kind WHEN 'missing' THEN 'Faltante' WHEN 'others' THEN 'Outros'
            ELSE value END AS label,
        size, place
    FROM levels
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY min(place))::INT AS position,
    kind, label, sum(size)::BIGINT AS n, 100 * n / (SELECT count(*) FROM txn_train) AS pct
FROM lines
GROUP BY column_name, kind, label
"""

FORMAT_VIOLATIONS = r"""
SELECT DISTINCT review_id, case_no, coalesce(length(case_no) <> 7, false) AS wrong_length,
    coalesce(NOT regexp_full_match(case_no, '\pN*'), false) AS non_numeric
FROM fraud_reviews
"""

SIGMA_CLIP = f"""
SELECT row_id,
    avg(amt) OVER () - 1.5 * {stddev_expr("amt", "OVER ()")} AS lower_limit,
    avg(amt) OVER () + 1.5 * {stddev_expr("amt", "OVER ()")} AS upper_limit,
    coalesce(lower_limit < upper_limit AND amt NOT BETWEEN lower_limit AND upper_limit, false)
        AS is_outlier,
    if(is_outlier, NULL, amt) AS amt_clipped
FROM txn_train
"""

NUMERIC_PROFILE = f"""
WITH judged AS (
    SELECT feature, value AS raw, {stddev_expr("value", "OVER series")} AS spread,
        coalesce(spread > 0 AND abs(value - avg(value) OVER series) > 1.5 * spread, false) AS is_far
    FROM {unpivot(TRAIN_WITH_FEATURES, _LONG_TAILED, "feature")}
    WINDOW series AS (PARTITION BY feature)
), remaining AS (
    SELECT feature, is_far, if(is_far, NULL, raw) AS value,
        value - avg(value) OVER (PARTITION BY feature) AS centred
    FROM judged
)
SELECT feature, count(*) FILTER (is_far) AS n_outliers, {_SUMMARY},
    if(std > 0, avg(centred ** 3) / avg(centred ** 2) ** 1.5, NULL) AS skewness,
    if(std > 0, avg(centred ** 4) / avg(centred ** 2) ** 2 - 3, NULL) AS kurtosis
FROM unnest({_LONG_TAILED}) AS names(feature) LEFT JOIN remaining USING (feature)
GROUP BY feature
"""

CLASS_HISTOGRAM = f"""
WITH known AS (FROM {unpivot(_LABELLED, _COMPARED, "feature")} WHERE value IS NOT NULL),
axes AS (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high, (high - low) / 50 AS width
    FROM known GROUP BY feature
), counts AS (
    SELECT feature, is_fraud,
        least(floor(round(50 * (value - low) / (high - low), 11)), 49)::INT AS bin, count(*) AS size
    FROM known JOIN axes USING (feature) GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(50))::INT AS bin FROM (SELECT *, unnest([0, 1]) AS is_fraud FROM axes)
)
SELECT feature, is_fraud, bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high,
    coalesce(size, 0) AS n, n / sum(size) OVER (PARTITION BY feature, is_fraud) / width AS density
FROM grid LEFT JOIN counts USING (feature, is_fraud, bin)
"""

CLASS_BOXPLOT = """
WITH amounts AS (
    SELECT is_fraud, round(amt * 100) AS cents
    FROM txn_train WHERE is_fraud IN (0, 1) AND amt IS NOT NULL
), boxes AS (
    SELECT is_fraud, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.5) AS middle,
        quantile_cont(cents, 0.75) AS high,
        low - 1.5 * (high - low) AS low_fence, high + 1.5 * (high - low) AS high_fence
    FROM amounts GROUP BY is_fraud
)
SELECT is_fraud, count(*) AS n, low / 100 AS q25, middle / 100 AS q50, high / 100 AS q75,
    least(low, min(cents) FILTER (cents >= low_fence)) / 100 AS whisker_low,
    greatest(high, max(cents) FILTER (cents <= high_fence)) / 100 AS whisker_high,
    count(*) FILTER (cents < low_fence) AS n_below, count(*) FILTER (cents > high_fence) AS n_above
FROM amounts JOIN boxes USING (is_fraud)
GROUP BY is_fraud, low, middle, high
"""

FRAUD_RATE_BY_HOUR = f"""
SELECT hour_of_day, {_RATES} FROM {TRAIN_WITH_FEATURES} WHERE hour_of_day IS NOT NULL GROUP BY 1
"""

FRAUD_RATE_BY_WEEKDAY = f"""
SELECT day_of_week,
    ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][day_of_week] AS day_name,
    {_RATES}
FROM {TRAIN_WITH_FEATURES} WHERE day_of_week IS NOT NULL GROUP BY 1
"""

TOP_FRAUD_STATES = f"""
SELECT row_number() OVER (ORDER BY fraud_pct DESC NULLS LAST, state)::INT AS rank, *
FROM (SELECT state, {_RATES} FROM txn_train WHERE state IS NOT NULL GROUP BY 1)
QUALIFY rank <= 15
"""

BENFORD_FIRST_DIGIT = f"""
SELECT digit::INT AS digit, {_CLASS_COUNTS}, {_CLASS_SHARES},
    100 * log10(1 + 1 / digit) AS benford_pct
FROM range(1, 10) AS digits(digit) LEFT JOIN {_LABELLED} ON first_significant_digit = digit
GROUP BY digits.digit
"""

LAST_DIGIT_DISTRIBUTION = f"""
SELECT digit::INT AS digit, {_CLASS_COUNTS}, {_CLASS_SHARES}
FROM range(10) AS digits(digit) LEFT JOIN {_LABELLED} ON last_digit = digit
GROUP BY digits.digit
"""

FLAG_FRAUD_CROSSTAB = f"""
WITH counts AS (
    SELECT flag, value AS flag_value, {_CLASS_COUNTS}
    FROM {unpivot(TRAIN_WITH_HISTORY, ["impossible_velocity", "amt_is_outlier"], "flag", "INT")}
    WHERE is_fraud IN (0, 1)
    GROUP BY ALL
)
SELECT flag, flag_value, n_legit, n_frauds, 100 * n_legit / (n_legit + n_frauds) AS legit_pct,
    100 * n_frauds / (n_legit + n_frauds) AS fraud_pct
FROM counts
"""

JOINT_FLAG_FRAUD_RATES = f"""
SELECT impossible_velocity, amt_is_outlier, {_RATES} FROM {TRAIN_WITH_HISTORY} GROUP BY 1, 2
"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    FROM (SELECT row_id, {_as_doubles(_CORRELATED)} FROM {TRAIN_WITH_FEATURES})
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS size,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS r
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(size, 0) AS n, r,
    if(column_b = 'is_fraud', row_number() OVER (
        PARTITION BY column_b ORDER BY round(r, 12) DESC NULLS LAST, column_a
    ), NULL)::INT AS fraud_rank
FROM (SELECT *, unnest({_CORRELATED}) AS column_b FROM unnest({_CORRELATED}) AS names(column_a))
LEFT JOIN measured USING (column_a, column_b)
"""

MI_CATEGORICAL = f"""
WITH cells AS (
    SELECT feature, value, {_CLASS_COUNTS}, count(*) AS size,
        sum(n_frauds) OVER whole AS frauds, sum(n_legit) OVER whole AS legit,
        frauds + legit AS total
    FROM {unpivot(_LABELLED, _CATEGORIES, "feature", "VARCHAR")}
    GROUP BY feature, value
    WINDOW whole AS (PARTITION BY feature)
), levels AS (
    SELECT feature,
        {_mutual_information_term("n_frauds", "size", "frauds")}
            + {_mutual_information_term("n_legit", "size", "legit")} AS inside,
        {_mutual_information_term("frauds - n_frauds", "total - size", "frauds")}
            + {_mutual_information_term("legit - n_legit", "total - size", "legit")} AS outside
    FROM cells
)
SELECT feature, count(inside) AS n_levels, avg(inside + outside) AS mi_level_mean,
    sum(inside) AS mi_feature
FROM unnest({_CATEGORIES}) AS names(feature) LEFT JOIN levels USING (feature)
GROUP BY feature
"""

MI_NUMERIC_BINNED = f"""
WITH binned AS (
    SELECT feature, is_fraud,
        20 * (rank() OVER (series ORDER BY value) - 1) // count(*) OVER series AS bin
    FROM {unpivot(_LABELLED, _BINNED, "feature")}
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY feature)
), cells AS (
    SELECT feature, bin, count(*) AS size,
        sum(size) OVER (PARTITION BY feature, bin) AS in_bin,
        sum(size) OVER (PARTITION BY feature, is_fraud) AS in_class,
        sum(size) OVER (PARTITION BY feature) AS total
    FROM binned
    GROUP BY feature, bin, is_fraud
)
SELECT feature, coalesce(sum(size), 0)::BIGINT AS n, count(DISTINCT bin)::INT AS n_bins,
    if(n > 0, sum({_mutual_information_term("size", "in_bin", "in_class")}), NULL) AS mi
FROM unnest({_BINNED}) AS names(feature) LEFT JOIN cells USING (feature)
GROUP BY feature
"""

MI_RANKING = f"""
WITH scores AS (
    SELECT feature, 'numeric' AS kind, mi AS score FROM ({MI_NUMERIC_BINNED})
    UNION ALL
    SELECT feature, 'categorical', mi_level_mean FROM ({MI_CATEGORICAL})
    WHERE feature IN ('gender', 'category')
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(score, 12) DESC NULLS LAST, feature)::INT AS rank
    FROM scores
)
SELECT *, kind = 'numeric' AND row_number() OVER (PARTITION BY kind ORDER BY rank) <= 5
    AS top_numeric
FROM ranked
"""

TOP_FRAUD_LEVELS = f"""
WITH chosen AS (
    SELECT feature FROM ({MI_CATEGORICAL}) WHERE feature IN ('gender', 'category')
    ORDER BY round(mi_level_mean, 14) DESC NULLS LAST, feature LIMIT 1
), rates AS (
    SELECT feature, value AS level, {_RATES}
    FROM {unpivot("txn_train", ["gender", "category"], "feature", "VARCHAR")}
    JOIN chosen USING (feature)
    WHERE value IS NOT NULL
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY fraud_pct DESC NULLS LAST, level)::INT AS rank, * FROM rates
QUALIFY rank <= 15
"""

CALENDAR_COUNTS = f"""
SELECT grain, date_trunc(grain, day)::DATE AS period, sum(n)::BIGINT AS n
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM {_DAILY_COUNTS})
GROUP BY ALL
"""

SERIES_SPAN = f"""
SELECT split, count(row_id) - count(unix_time) AS n_missing,
    min(transaction_timestamp) AS first_time, max(transaction_timestamp) AS last_time,
    ((max(unix_time) - min(unix_time)) // 86400)::INT AS span_days,
    span_days // 365 AS years, span_days % 365 // 30 AS months, span_days % 365 % 30 AS days
FROM {_SPLITS} LEFT JOIN {row_features(BOTH_SPLITS)} USING (split)
GROUP BY split
"""

DAILY_MOVING_AVERAGE = f"""
SELECT day, n, if(count(*) OVER recent = 30, avg(n) OVER recent, NULL) AS moving_avg
FROM {_DAILY_COUNTS}
WINDOW recent AS (ORDER BY day ROWS 29 PRECEDING)
"""

CALENDAR_MOVING_AVERAGE = f"""
WITH daily AS {_DAILY_COUNTS}, calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
)
SELECT day, n, if(count(*) OVER recent = 30, avg(n) OVER recent, NULL) AS moving_avg
FROM (SELECT day, coalesce(n, 0) AS n FROM calendar LEFT JOIN daily USING (day))
WINDOW recent AS (ORDER BY day ROWS 29 PRECEDING)
"""

TOP_FEATURE_PAIR_GRIDS = f"""
WITH known AS (
    FROM (SELECT row_id, is_fraud, {_as_doubles(_BINNED)} FROM {_LABELLED})
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, is_fraud))))
), axes AS (
    SELECT feature, rank, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM known JOIN ({MI_RANKING}) USING (feature)
    WHERE top_numeric
    GROUP BY feature, rank
), binned AS (
    SELECT *, least(floor(round(20 * (value - low) / (high - low), 11)), 19)::INT AS bin,
        low + (bin + 0.5) * (high - low) / 20 AS centre
    FROM known JOIN axes USING (feature)
)
SELECT x.feature AS feature_x, y.feature AS feature_y, x.bin AS bin_x, y.bin AS bin_y,
    x.centre AS centre_x, y.centre AS centre_y, {_CLASS_COUNTS}
FROM binned AS x JOIN binned AS y USING (row_id, is_fraud)
WHERE x.rank < y.rank
GROUP BY ALL
"""

FRAUD_LINK_GROUPS = """
WITH RECURSIVE frauds AS (
    SELECT cc_num, merch_lat, merch_long FROM txn_train WHERE is_fraud = 1 AND cc_num IS NOT NULL
), links AS (
    SELECT DISTINCT a.cc_num AS card, b.cc_num AS neighbour
    FROM frauds AS a JOIN frauds AS b USING (merch_lat, merch_long)
), reached AS (
    SELECT cc_num, cc_num AS card FROM frauds
    UNION SELECT cc_num, neighbour FROM reached JOIN links USING (card)
), cards AS (
    FROM (SELECT cc_num, count(*) AS n_frauds FROM frauds GROUP BY ALL)
    JOIN (SELECT cc_num, min(card) AS group_id FROM reached GROUP BY ALL) USING (cc_num)
)
SELECT *, count(*) OVER ring AS group_cards, sum(n_frauds) OVER ring::BIGINT AS group_frauds
FROM cards
WINDOW ring AS (PARTITION BY group_id)
"""

_DRIFTING_NUMBERS = [name for name in _BINNED if name != "month"]
_DRIFTING_LEVELS = [*_CATEGORIES, "is_fraud"]

FEATURE_DRIFT_REPORT = f"""
WITH dated AS (
    SELECT *,
        if(split = 'train', split, coalesce(strftime(transaction_timestamp, '%Y-%m'), 'unknown'))
            AS period
    FROM {row_features(BOTH_SPLITS)}
), numbers AS (
    FROM (SELECT period, COLUMNS({_DRIFTING_NUMBERS})::DOUBLE FROM dated)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE period)))
), levels AS (
    FROM (SELECT period, COLUMNS({_DRIFTING_LEVELS})::VARCHAR FROM dated)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE period)))
), ranked AS (
    SELECT *,
        count(value) FILTER (period = 'train') OVER (PARTITION BY feature) AS n_train,
        count(value) FILTER (period = 'train') OVER (PARTITION BY feature ORDER BY value)
            - count(value) FILTER (period = 'train') OVER (PARTITION BY feature, value) AS n_below
    FROM numbers
), binned AS (
    SELECT period, feature,
        if(value IS NULL, 'null', least(9, 10 * n_below // greatest(n_train, 1))::VARCHAR) AS bin
    FROM ranked
    UNION ALL
    SELECT period, feature, CASE
        WHEN value IS NULL THEN 'null'
        WHEN bool_or(period = 'train') OVER (PARTITION BY feature, value) THEN '=' || value
        ELSE 'unseen' END
    FROM levels
), shares AS (
    SELECT period, feature, bin, count(*) AS size,
        size / sum(size) OVER (PARTITION BY period, feature) AS share
    FROM binned
    GROUP BY period, feature, bin
), paired AS (
    SELECT period, feature, bin, size, greatest(expected, 0.0001) AS p, greatest(share, 0.0001) AS q
    FROM (SELECT DISTINCT period, feature FROM shares WHERE period != 'train')
    JOIN (
        SELECT feature, bin, max(share) FILTER (period = 'train') AS expected
        FROM shares GROUP BY ALL
    ) USING (feature)
    LEFT JOIN shares USING (period, feature, bin)
)
SELECT period, feature, sum(size)::BIGINT AS n,
    coalesce(sum(size) FILTER (bin = 'null'), 0)::BIGINT AS n_null,
    if(EXISTS (FROM txn_train), sum((q - p) * ln(q / p)), NULL) AS psi
FROM paired
GROUP BY period, feature
"""
