"""DuckDB reference SQL for the evaluation queries."""

_LABELLED = "labelled AS (SELECT DISTINCT * FROM class_scores WHERE actual IN (0, 1) AND predicted IN (0, 1))"
_SCORED = "scored AS (SELECT DISTINCT * FROM class_scores WHERE actual IN (0, 1) AND NOT isnan(score))"
_ERRORS = """
errors AS (
    SELECT DISTINCT *, actual - estimate AS residual FROM fare_estimates WHERE NOT isnan(actual) AND NOT isnan(estimate)
)"""

CONFUSION_MATRICES = f"""
WITH {_LABELLED},
cells AS (
    SELECT model_name, unnest([0, 0, 1, 1])::BIGINT AS actual, unnest([0, 1, 0, 1])::BIGINT AS predicted
    FROM (SELECT DISTINCT model_name FROM labelled)
)
SELECT model_name, actual, predicted, count(case_id) AS n
FROM cells LEFT JOIN labelled USING (model_name, actual, predicted) GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
WITH {_LABELLED}
SELECT model_name, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
       coalesce(avg(actual) FILTER (predicted = 1), 0) AS "precision",
       coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
       coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1
FROM labelled GROUP BY model_name
"""

BEST_MODEL = f"""
SELECT model_name, round_even(f1 * 10000, 0) / 10000 AS f1, n FROM ({CLASSIFICATION_METRICS})
ORDER BY 2 DESC, model_name LIMIT 1
"""

ROC_CURVES = f"""
WITH {_SCORED},
steps AS (SELECT model_name, score, sum(1 - actual) AS misses, sum(actual) AS hits FROM scored GROUP BY ALL),
kept AS (
    SELECT model_name, score AS threshold, (sum(misses) OVER w)::BIGINT AS fp, (sum(hits) OVER w)::BIGINT AS tp
    FROM steps WINDOW w AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER w = 1 OR [misses, hits] IS DISTINCT FROM lead([misses, hits]) OVER w
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM scored
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY fp + tp) - 1 AS point_no, threshold, fp, tp,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr
FROM kept
"""

ROC_AUC = f"""
WITH {_SCORED},
ranked AS (
    SELECT model_name, actual, rank() OVER (PARTITION BY model_name ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT model_name, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_name
"""

REGRESSION_METRICS = f"""
WITH {_ERRORS}
SELECT model_name, count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(residual * residual) / var_pop(actual) END AS r2,
       CASE WHEN n > 8 THEN 1 - (1 - r2) * (n - 1) / (n - 8) END AS adjusted_r2
FROM errors GROUP BY model_name
"""

RESIDUAL_PROFILE = f"""
WITH {_ERRORS},
spans AS (
    SELECT model_name, if(min(estimate) = max(estimate), 0.5, 0) AS margin,
           min(estimate) - margin AS lo, max(estimate) + margin AS hi
    FROM errors GROUP BY model_name
),
binned AS (
    SELECT *, least(floor((estimate - lo) * 30 / (hi - lo)), 29)::BIGINT AS bin_no
    FROM errors JOIN spans USING (model_name)
)
SELECT model_name, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low, count(*) AS n,
       avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual
FROM binned GROUP BY ALL
"""
