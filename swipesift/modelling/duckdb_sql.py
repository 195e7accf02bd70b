"""Weights and folds restated in plain DuckDB SQL, which the tests compare the queries with."""

from swipesift.features.duckdb_sql import TRAIN_WITH_FEATURES

_TIME_ORDERED_SUBQUERY = f"""(
    SELECT row_id, is_fraud, count(*) OVER () AS n,
        row_number() OVER (ORDER BY unix_time NULLS LAST, row_id) AS position
    FROM {TRAIN_WITH_FEATURES}
    WHERE is_fraud IN (0, 1)
)"""


def _test_block_sql(n_folds: int, size: str) -> str:
    """Expression: the row's test block, counted back from the end."""
    return f"coalesce(greatest({n_folds} - (n - position) // nullif({size}, 0), 0), 0)::INT"


CLASS_WEIGHTS = """
SELECT row_id, is_fraud,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS balanced_weight,
    if(is_fraud = 1, sum(1 - is_fraud) OVER () / sum(is_fraud) OVER (), 1) AS positive_weight
FROM txn_train
WHERE is_fraud IN (0, 1)
"""

TIME_SERIES_FOLDS = f"""
SELECT row_id, position, {_test_block_sql(3, "n // 4")} AS search_fold,
    {_test_block_sql(5, "n // 10")} AS walk_fold
FROM {_TIME_ORDERED_SUBQUERY}
"""

BLOCK_FOLDS = f"""
WITH roles AS (
    SELECT *, position > (fold - 1) * (n // 5) AND (fold = 5 OR position <= fold * (n // 5))
        AS in_block
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM {_TIME_ORDERED_SUBQUERY})
), moves AS (
    SELECT fold, arg_min(row_id, position) AS moved_row_id
    FROM roles JOIN (
        SELECT fold, 1 - min(is_fraud) AS is_fraud FROM roles WHERE NOT in_block
        GROUP BY fold HAVING count(DISTINCT roles.is_fraud) = 1
    ) USING (fold, is_fraud)
    WHERE in_block
    GROUP BY fold
), repaired AS (
    SELECT *, in_block AND row_id IS DISTINCT FROM moved_row_id AS is_test
    FROM roles LEFT JOIN moves USING (fold)
)
SELECT fold, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    count(*) FILTER (NOT is_test AND is_fraud = 1) AS train_frauds,
    count(*) FILTER (is_test AND is_fraud = 1) AS test_frauds,
    arg_min(row_id, position) FILTER (is_test) AS first_test_row_id,
    arg_max(row_id, position) FILTER (is_test) AS last_test_row_id,
    moved_row_id, train_frauds IN (0, n_train) AS skipped
FROM unnest([1, 2, 3, 4, 5]) AS folds(fold) LEFT JOIN repaired USING (fold)
GROUP BY fold, moved_row_id
"""
