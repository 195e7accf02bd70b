"""DuckDB reference queries that the tests use to verify the streaming jobs' results."""

from swipesift.evaluation.duckdb_sql import CONFUSION, FRAUD_RATES
from swipesift.features.duckdb_sql import (
    CARD_SPEND_STATS,
    card_features,
    stddev_expr,
    row_features,
)

_FEED = row_features("(SELECT DISTINCT * FROM txn_feed)")

STREAM_LAND_TRANSACTIONS = f"""
SELECT txn_id, received_at, transaction_timestamp, cc_num, amt,
    CASE WHEN transaction_timestamp IS NULL THEN 'bad_time' WHEN cc_num IS NULL THEN 'no_card'
        WHEN amt IS NULL THEN 'no_amount' ELSE 'ok' END AS status
FROM {_FEED}
"""

STREAM_VELOCITY_ALERTS = f"""
SELECT txn_id, cc_num,
    lag(txn_id) OVER (PARTITION BY cc_num ORDER BY unix_time NULLS LAST, txn_id) AS prev_txn_id,
    time_diff_hours, transaction_distance_km, transaction_velocity_kmh
FROM {card_features(_FEED, tie_break="txn_id")}
QUALIFY impossible_velocity = 1
"""

STREAM_CARD_STATS = f"""
WITH payments AS (
    SELECT cc_num, amt, false AS is_new FROM txn_train
    UNION ALL SELECT cc_num, amt, true FROM {_FEED}
)
SELECT cc_num, count(amt) AS n_amounts, count(amt) FILTER (is_new) AS n_new, avg(amt) AS avg_amt,
    {stddev_expr("amt")} AS stddev_amt
FROM payments
WHERE cc_num IS NOT NULL
GROUP BY cc_num
"""

STREAM_OUTLIER_ALERTS = f"""
SELECT txn_id, cc_num, amt, avg_amt, stddev_amt, (amt - avg_amt) / stddev_amt AS amt_zscore
FROM {_FEED} JOIN ({CARD_SPEND_STATS}) USING (cc_num)
WHERE stddev_amt > 0 AND abs(amt_zscore) > 3
"""

STREAM_HOURLY_VOLUME = f"""
SELECT date_trunc('hour', transaction_timestamp) AS hour_start, count(*) AS n,
    coalesce(sum(amt::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS total_amt
FROM {_FEED}
WHERE transaction_timestamp IS NOT NULL
GROUP BY hour_start
"""

STREAM_MODEL_MONITORING = f"""
WITH weeks AS (
    SELECT model, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS n,
        count(*) FILTER (score IS NULL OR label IS NULL) AS n_unusable, {CONFUSION}, {FRAUD_RATES}
    FROM score_log
    GROUP BY model, week_start
)
SELECT this.*, coalesce(this.tp + this.fn > 0 AND this.f1 < before.f1 / 2, false) AS alert
FROM weeks AS this
LEFT JOIN weeks AS before ON before.model = this.model AND before.week_start = this.week_start - 7
"""
