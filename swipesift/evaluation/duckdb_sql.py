"""DuckDB SQL reference implementations of the evaluation queries, used in parity tests."""

CONFUSION = """
    count(*) FILTER (score > 0.5 AND label = 1) AS tp,
    count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
    count(*) FILTER (score <= 0.5 AND label = 1) AS fn"""

FRAUD_RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_VALID_SCORES = "(SELECT * FROM score_log WHERE score IS NOT NULL AND label IN (0, 1))"

_MODEL_PREFERENCE_RANK = """
    list_position(
        ['logistic_regression', 'random_forest', 'gradient_boosting', 'weighted_boosting'], model
    ) NULLS LAST, model"""

_CURVE_POINTS = f"""(
    SELECT model, row_number() OVER from_top AS point, score AS threshold,
        sum(sum(label)) OVER from_top::BIGINT AS tp, sum(sum(1 - label)) OVER from_top::BIGINT AS fp
    FROM {_VALID_SCORES}
    GROUP BY model, score
    WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
    UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM {_VALID_SCORES}
)"""


def _metrics(relation: str, keys: str) -> str:
    """Build the SQL for all metrics per key, computing ROC AUC from the mid-ranks of fraud rows."""
    return f"""
SELECT {keys}, count(*) AS n, {CONFUSION}, (tp + tn) / n AS accuracy, {FRAUD_RATES},
    (sum(label * mid_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
        + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
    FROM {relation}
)
GROUP BY {keys}
"""


MODEL_COMPARISON = _metrics(_VALID_SCORES, "model")

BEST_MODEL_SUMMARY = f"""
SELECT *, 100 * recall AS recall_pct, 100 * "precision" AS precision_pct,
    coalesce(100 * fp / nullif(fp + tn, 0), 0) AS fpr_pct
FROM ({MODEL_COMPARISON})
ORDER BY f1 DESC, {_MODEL_PREFERENCE_RANK}
LIMIT 1
"""

ROC_CURVE = f"""
SELECT *, fp / nullif(max(fp) OVER curve, 0) AS fpr, tp / nullif(max(tp) OVER curve, 0) AS tpr
FROM {_CURVE_POINTS}
WINDOW curve AS (PARTITION BY model)
"""

PR_CURVE = f"""
SELECT *, if(point = 0, 1, tp / (tp + fp)) AS "precision",
    tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS recall
FROM {_CURVE_POINTS}
"""

PR_AREAS = f"""
WITH steps AS (
    SELECT *, recall - lag(recall) OVER curve AS rise, lag("precision") OVER curve AS before
    FROM ({PR_CURVE})
    WINDOW curve AS (PARTITION BY model ORDER BY point)
)
SELECT model, max(tp + fp) AS n, max(tp) AS n_frauds, n_frauds / n AS no_skill,
    sum(rise * ("precision" + before) / 2) AS pr_auc, sum(rise * "precision") AS average_precision
FROM steps
GROUP BY model
"""

CHOOSE_THRESHOLD = f"""
WITH options AS (
    SELECT model, threshold, tp, fp, max(tp) OVER (PARTITION BY model) - tp AS fn, {FRAUD_RATES}
    FROM {_CURVE_POINTS}
    QUALIFY point > 0 AND tp + fn > 0
)
SELECT model, 'best_f1' AS goal, * EXCLUDE (model) FROM options
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1
UNION ALL
SELECT model, 'screening', * EXCLUDE (model) FROM options WHERE 10 * tp >= 9 * (tp + fn)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY threshold DESC) = 1
"""

RANK_CANDIDATES = f"""
WITH folds AS (
    SELECT candidate_id, count(*) - count(score) AS n_failed, {CONFUSION}, {FRAUD_RATES}
    FROM trial_scores GROUP BY candidate_id, fold
), candidates AS (
    SELECT candidate_id, model, params, count(*)::INT AS n_folds,
        if(sum(n_failed) = 0, avg(f1), NULL) AS mean_f1,
        if(sum(n_failed) = 0, stddev_pop(f1), NULL) AS std_f1,
        rank() OVER (PARTITION BY model ORDER BY round(mean_f1, 9) DESC NULLS LAST)::INT AS rank
    FROM folds JOIN trial_params USING (candidate_id)
    GROUP BY candidate_id, model, params
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY model ORDER BY rank, candidate_id) <= 10
"""

SELECT_FINAL_MODEL = f"""
WITH winners AS (
    SELECT model, candidate_id, params FROM ({RANK_CANDIDATES}) WHERE mean_f1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY rank, candidate_id) = 1
)
SELECT model, candidate_id, params, avg(accuracy) AS mean_accuracy,
    avg("precision") AS mean_precision, avg(recall) AS mean_recall, avg(f1) AS mean_f1,
    avg(auc) AS mean_auc,
    row_number() OVER (ORDER BY round(mean_f1, 9) DESC, {_MODEL_PREFERENCE_RANK}) = 1 AS is_best
FROM winners JOIN ({_metrics("trial_scores", "candidate_id, fold")}) USING (candidate_id)
GROUP BY model, candidate_id, params
"""
