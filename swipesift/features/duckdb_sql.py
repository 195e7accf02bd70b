"""DuckDB SQL reference implementations of the feature queries, used to verify them in tests."""

BOTH_SPLITS = """(
    SELECT 'train' AS split, * FROM txn_train UNION ALL SELECT 'test' AS split, * FROM txn_test
)"""

SCALED_COLUMNS = (
    "zip lat long city_pop unix_time merch_lat merch_long distance_km prev_lat prev_long "
    "prev_unix_time time_diff_hours"
).split()


def haversine(lat_a: str, long_a: str, lat_b: str, long_b: str) -> str:
    """Return a SQL expression for the great-circle distance in km."""
    hav_angle = f"""(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) * cos(radians({lat_b}))
            * pow(sin(radians({long_b} - {long_a}) / 2), 2)
    )"""
    return f"if({hav_angle} IS NULL, NULL, 2 * 6371 * asin(sqrt(greatest(0, least(1, {hav_angle})))))"


def stddev_expr(column: str, over_clause: str = "") -> str:
    """Return a SQL expression for the sample standard deviation, exactly 0 for constant values."""
    return f"stddev_samp({column}) {over_clause} * (min({column}) {over_clause} < max({column}) {over_clause})::INT"


def unpivot(
    relation: str, columns: list[str], name_column: str, value_type: str = "DOUBLE"
) -> str:
    """Return a subquery that unpivots columns to (is_fraud, `name_column`, value), keeping nulls."""
    structs = ", ".join(
        f"""{{'{name_column}': '{column}', 'value': "{column}"::{value_type}}}"""
        for column in columns
    )
    return f"(SELECT is_fraud, unnest([{structs}], recursive := true) FROM {relation})"


def row_features(relation: str, age_year: int = 2023) -> str:
    """Return a subquery that adds the row-level features to raw transactions."""
    return rf"""(
    SELECT *,
        hour(transaction_timestamp)::INT AS hour_of_day,
        isodow(transaction_timestamp)::INT AS day_of_week,
        day(transaction_timestamp)::INT AS day_of_month,
        month(transaction_timestamp)::INT AS month,
        epoch(transaction_timestamp)::BIGINT AS unix_time,
        (day_of_week >= 6)::INT AS is_weekend,
        (hour_of_day >= 22 OR hour_of_day < 4)::INT AS is_night,
        {haversine("lat", '"long"', "merch_lat", "merch_long")} AS distance_km,
        try_cast(regexp_extract(amt_str, '^[0-9]') AS INT) AS first_digit,
        try_cast(regexp_extract(amt_str, '[1-9]') AS INT) AS first_significant_digit,
        right(amt_str, 1)::INT AS last_digit,
        ({age_year} - year(birth_date) - (dayofyear(birth_date) > 1)::INT)::INT AS idade
    FROM (
        SELECT *,
            CASE WHEN trans_date_trans_time NOT LIKE '0000%' AND regexp_full_match(
                trans_date_trans_time, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            ) THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')
            END AS transaction_timestamp,
            CASE WHEN dob NOT LIKE '0000%' AND regexp_full_match(dob, '\d{{4}}-\d\d?-\d\d?')
                THEN try_strptime(dob, '%Y-%m-%d')::DATE
            END AS birth_date,
            regexp_replace(amt::DECIMAL(18, 2)::VARCHAR, '0$', '') AS amt_str
        FROM {relation}
    )
)"""


def card_features(
    relation: str, tie_break: str = "row_id", within: str = "cc_num"
) -> str:
    """Return a subquery that adds velocity and amount z-score to the output of `row_features`."""
    return f"""(
    SELECT *,
        (unix_time - prev_unix_time) / 3600 AS time_diff_hours,
        {haversine("prev_lat", "prev_long", "lat", '"long"')} AS transaction_distance_km,
        transaction_distance_km / nullif(time_diff_hours, 0) AS transaction_velocity_kmh,
        coalesce(transaction_velocity_kmh > 1000, false)::INT AS impossible_velocity,
        CASE WHEN stddev_amt > 0 THEN (amt - avg_amt) / stddev_amt ELSE 0 END AS amt_zscore,
        coalesce(abs(amt_zscore) > 3, false)::INT AS amt_is_outlier
    FROM (
        SELECT *,
            cc_num IS NOT NULL AND unix_time IS NOT NULL AS is_placed,
            if(is_placed, lag(lat) OVER history, NULL) AS prev_lat,
            if(is_placed, lag("long") OVER history, NULL) AS prev_long,
            if(is_placed, lag(unix_time) OVER history, NULL) AS prev_unix_time,
            if(cc_num IS NULL, NULL, avg(amt) OVER card) AS avg_amt,
            if(cc_num IS NULL, NULL, {stddev_expr("amt", "OVER card")}) AS stddev_amt
        FROM {relation}
        WINDOW card AS (PARTITION BY {within}),
            history AS (PARTITION BY {within} ORDER BY unix_time NULLS LAST, {tie_break})
    )
)"""


TRAIN_WITH_FEATURES = row_features("txn_train")
TRAIN_WITH_HISTORY = card_features(TRAIN_WITH_FEATURES)
_ROWS_WITH_CARD_AND_TIME = f"(SELECT * FROM {TRAIN_WITH_FEATURES} WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL)"
_PRIOR_ROWS_WINDOW = (
    "ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

TEMPORAL_FEATURES = f"""
SELECT row_id, transaction_timestamp, hour_of_day, day_of_week, day_of_month, month, unix_time,
    is_weekend, is_night
FROM {TRAIN_WITH_FEATURES}
"""

MERCHANT_DISTANCE = f"SELECT row_id, distance_km FROM {TRAIN_WITH_FEATURES}"

AMOUNT_DIGITS = f"""
SELECT split, row_id, amt_str, first_digit, first_significant_digit, last_digit
FROM {row_features(BOTH_SPLITS)}
"""

CUSTOMER_AGE = f"SELECT row_id, birth_date, idade FROM {TRAIN_WITH_FEATURES}"

TRANSACTION_VELOCITY = f"""
SELECT row_id, prev_lat, prev_long, prev_unix_time, time_diff_hours, transaction_distance_km,
    transaction_velocity_kmh, impossible_velocity
FROM {TRAIN_WITH_HISTORY}
"""

MERCHANT_VELOCITY = f"""
WITH pairs AS (
    SELECT *,
        lag(row_id) OVER history AS prev_row_id,
        lag(merch_lat) OVER history AS from_lat,
        lag(merch_long) OVER history AS from_long,
        (unix_time - lag(unix_time) OVER history) / 3600 AS time_diff_hours
    FROM {_ROWS_WITH_CARD_AND_TIME}
    WINDOW history AS (PARTITION BY cc_num ORDER BY unix_time, row_id)
)
SELECT row_id, cc_num, prev_row_id, time_diff_hours,
    {haversine("from_lat", "from_long", "merch_lat", "merch_long")} AS hop_km,
    hop_km / nullif(time_diff_hours, 0) AS speed_kmh
FROM pairs
WHERE speed_kmh > 1000
"""

CARD_SPEND_STATS = f"""
SELECT cc_num, count(*) AS n_rows, count(amt) AS n_amounts, avg(amt) AS avg_amt,
    {stddev_expr("amt")} AS stddev_amt
FROM txn_train
WHERE cc_num IS NOT NULL
GROUP BY cc_num
"""

AMOUNT_ZSCORE = f"""
SELECT row_id, avg_amt, stddev_amt, amt_zscore, amt_is_outlier FROM {TRAIN_WITH_HISTORY}
"""

PAST_AMOUNT_ZSCORE = f"""
WITH history AS (
    SELECT row_id, count(amt) OVER past AS n, avg(amt) OVER past AS prior_avg,
        {stddev_expr("amt", "OVER past")} AS prior_stddev
    FROM {_ROWS_WITH_CARD_AND_TIME}
    WINDOW past AS (
        PARTITION BY cc_num ORDER BY unix_time, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT row_id, coalesce(n, 0) AS n_prior, prior_avg, prior_stddev,
    CASE WHEN prior_stddev > 0 THEN (amt - prior_avg) / prior_stddev ELSE 0 END AS amt_zscore,
    coalesce(abs(amt_zscore) > 3, false)::INT AS amt_is_outlier
FROM txn_train LEFT JOIN history USING (row_id)
"""

INTERPOLATE_MISSING = f"""
WITH cells AS (
    FROM (
        SELECT row_id, if(is_placed, cc_num, NULL) AS card,
            row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, row_id) AS place,
            amt, lat, "long", merch_lat, merch_long, time_diff_hours
        FROM {TRAIN_WITH_HISTORY}
    ) UNPIVOT INCLUDE NULLS (
        known FOR name IN (amt, lat, "long", merch_lat, merch_long, time_diff_hours)
    )
), anchored AS (
    SELECT *,
        last_value(known IGNORE NULLS) OVER earlier AS low,
        max(place) FILTER (known IS NOT NULL) OVER earlier AS low_place,
        last_value(known IGNORE NULLS) OVER later AS high,
        min(place) FILTER (known IS NOT NULL) OVER later AS high_place,
        median(known) OVER (PARTITION BY name) AS middle
    FROM cells
    WINDOW earlier AS (PARTITION BY name, card ORDER BY place),
        later AS (PARTITION BY name, card ORDER BY place DESC)
), filled AS (
    SELECT row_id, name, known,
        low + (high - low) * (place - low_place) / nullif(high_place - low_place, 0) AS inner_gap,
        coalesce(known, if(card IS NULL, NULL, coalesce(inner_gap, low, high)), middle) AS value
    FROM anchored
)
SELECT row_id,
    max(value) FILTER (name = 'amt') AS amt,
    max(value) FILTER (name = 'lat') AS lat,
    max(value) FILTER (name = 'long') AS "long",
    max(value) FILTER (name = 'merch_lat') AS merch_lat,
    max(value) FILTER (name = 'merch_long') AS merch_long,
    max(value) FILTER (name = 'time_diff_hours') AS time_diff_hours,
    (count(value) - count(known))::INT AS n_filled
FROM filled
GROUP BY row_id
"""

CARD_RECENT_ACTIVITY = f"""
WITH activity AS (
    SELECT row_id,
        count(*) OVER last_day AS n_24h,
        coalesce(sum(amt::DECIMAL(18, 2)) OVER last_day, 0)::DECIMAL(18, 2) AS amt_24h,
        count(*) OVER last_week AS n_7d,
        coalesce(sum(amt::DECIMAL(18, 2)) OVER last_week, 0)::DECIMAL(18, 2) AS amt_7d
    FROM {_ROWS_WITH_CARD_AND_TIME}
    WINDOW history AS (PARTITION BY cc_num ORDER BY unix_time),
        last_day AS (history RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
        last_week AS (history RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
)
SELECT row_id, n_24h, amt_24h, n_7d, amt_7d FROM txn_train LEFT JOIN activity USING (row_id)
"""

CATEGORY_SPEND_PATTERNS = f"""
WITH of_card AS (
    SELECT row_id, count(*) OVER there AS n_prior,
        avg(amt::DECIMAL(18, 2)) OVER there AS card_category_avg,
        (unix_time - max(unix_time) OVER there) / 3600 AS hours_since,
        count(*) OVER there / nullif(count(*) OVER anywhere, 0) AS category_share
    FROM {_ROWS_WITH_CARD_AND_TIME}
    WINDOW there AS (PARTITION BY cc_num, category {_PRIOR_ROWS_WINDOW}),
        anywhere AS (PARTITION BY cc_num {_PRIOR_ROWS_WINDOW})
), of_all AS (
    SELECT row_id, avg(amt::DECIMAL(18, 2)) OVER (PARTITION BY category {_PRIOR_ROWS_WINDOW}) AS category_avg
    FROM {TRAIN_WITH_FEATURES}
    WHERE unix_time IS NOT NULL
)
SELECT row_id, n_prior, card_category_avg, hours_since, category_share, category_avg
FROM txn_train LEFT JOIN of_card USING (row_id) LEFT JOIN of_all USING (row_id)
"""

SCALER_STATISTICS = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM unnest({SCALED_COLUMNS}) AS names(column_name)
LEFT JOIN {unpivot(TRAIN_WITH_HISTORY, SCALED_COLUMNS, "column_name")} USING (column_name)
GROUP BY column_name
"""

ONE_HOT_VOCABULARY = f"""
WITH levels AS (
    SELECT column_name, level,
        count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM {BOTH_SPLITS} UNPIVOT INCLUDE NULLS (level FOR column_name IN (gender, job, city))
    GROUP BY ALL
)
SELECT concat_ws('_', column_name, level) AS feature, column_name, level,
    if(n_train = 0, NULL, row_number() OVER (
        ORDER BY n_train = 0, list_position(['gender', 'job', 'city'], column_name),
            level NULLS LAST
    ) - 1)::INT AS position,
    n_train, n_test
FROM levels
"""
