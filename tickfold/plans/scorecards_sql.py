"""DuckDB definitions of the jobs in :mod:`tickfold.plans.scorecards`."""

from tickfold.plans.common_sql import (
    FORECASTS_CTE,
    PERFORMANCE_AGGREGATES,
    bars,
    curves,
    ratio_or_zero,
)


def confusion_counts_sql(predicted_up: str) -> str:
    """Build SQL for the ``tp``, ``fp``, ``fn`` and ``tn`` counts; ``predicted_up`` is true for a predicted rise."""
    return f"""
        count(*) FILTER (label = 1 AND {predicted_up}) AS tp, count(*) FILTER (label = 0 AND {predicted_up}) AS fp,
        count(*) FILTER (label = 1 AND NOT {predicted_up}) AS fn, count(*) FILTER (label = 0 AND NOT {predicted_up}) AS tn"""


PRECISION = ratio_or_zero("tp", "tp + fp")
_RECALL = ratio_or_zero("tp", "tp + fn")
_F1 = ratio_or_zero("2 * tp", "2 * tp + fn + fp")
_F2 = ratio_or_zero("5 * tp", "5 * tp + 4 * fn + fp")

CALLS_WITH_OUTCOMES = f"""
WITH {bars()}, {FORECASTS_CTE},
spans AS (SELECT forecaster, symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM calls GROUP BY ALL),
covered AS (SELECT * FROM spans JOIN bars USING (symbol) WHERE ts BETWEEN first_ts AND last_ts)
SELECT forecaster, symbol, ts,
    CASE WHEN calls.ts IS NULL THEN 'bar_only' WHEN covered.ts IS NULL THEN 'call_only' ELSE 'both' END AS found,
    next_close, label, prob_up, price_call, (prob_up >= 0.6)::INTEGER AS prediction
FROM calls FULL JOIN covered USING (forecaster, symbol, ts)
"""

DIRECTION_SCORES = f"""
WITH {bars()}, {FORECASTS_CTE},
counts AS (SELECT forecaster, count(*) AS n_calls, {confusion_counts_sql("prob_up >= 0.6")} FROM scored GROUP BY ALL)
SELECT forecaster, n_calls, {PRECISION} AS precision_score, {_RECALL} AS recall_score,
    (tp + tn) / n_calls AS accuracy, {_F1} AS f1, {_F2} AS f2,
    (tp + fp) / n_calls AS up_share, (tn + fn) / n_calls AS down_share
FROM counts
"""

CONFUSION_MATRIX = f"""
WITH {bars()}, {FORECASTS_CTE},
counts AS (SELECT forecaster, {confusion_counts_sql("prob_up > 0.4")} FROM scored GROUP BY ALL)
SELECT forecaster, unnest([1, 0, 1, 0]) AS label, unnest([1, 1, 0, 0]) AS prediction,
    unnest([tp, fp, fn, tn]) AS n_calls
FROM counts
"""

CLASSIFICATION_REPORT = f"""
WITH {bars()}, {FORECASTS_CTE},
counts AS (SELECT forecaster, {confusion_counts_sql("prob_up > 0.4")} FROM scored GROUP BY ALL),
sides AS (
    SELECT forecaster, '1' AS report_line, tp, fp, fn FROM counts
    UNION ALL
    SELECT forecaster, '0', tn, fn, fp FROM counts
),
classes AS (
    SELECT *, {PRECISION} AS precision_score, {_RECALL} AS recall_score, {_F1} AS f1, tp + fn AS support FROM sides
)
SELECT forecaster, report_line, precision_score, recall_score, f1, support FROM classes
UNION ALL
SELECT forecaster, 'macro', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT
FROM classes WHERE tp + fp + fn > 0 GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY forecaster
UNION ALL
SELECT forecaster, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
    sum(support)::BIGINT
FROM classes GROUP BY forecaster
"""

PRICE_ERRORS = f"""
WITH {bars()}, {FORECASTS_CTE},
misses AS (SELECT *, price_call - next_close AS miss FROM calls JOIN bars USING (symbol, ts))
SELECT forecaster, symbol, count(*) AS n_calls,
    avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(next_close) = max(next_close) THEN (avg(miss * miss) = 0)::DOUBLE
        ELSE 1 - avg(miss * miss) / var_pop(next_close) END AS r2,
    avg(abs(close_price - next_close)) AS naive_mae
FROM misses
WHERE miss IS NOT NULL
GROUP BY forecaster, symbol
"""

THRESHOLD_SCORES = f"""
WITH {bars()}, {FORECASTS_CTE},
counts AS (
    SELECT forecaster, threshold_pct, {confusion_counts_sql("prob_up >= threshold_pct / 100")}
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct FROM scored)
    GROUP BY ALL
)
SELECT forecaster, threshold_pct, tp + fp AS n_up, {PRECISION} AS precision_score, {_RECALL} AS recall_score,
    {_F2} AS f2, row_number() OVER (PARTITION BY forecaster ORDER BY {_F2} DESC, threshold_pct) = 1 AS is_best
FROM counts
"""

SIGNAL_PERFORMANCE = f"""
WITH {bars()}, {FORECASTS_CTE},
daily AS (
    SELECT forecaster, ts, count(*) FILTER (prob_up >= 0.6) AS trades,
        coalesce(avg(next_close / close_price - 1) FILTER (prob_up >= 0.6), 0) AS ret
    FROM scored
    GROUP BY forecaster, ts
),
{curves("daily", "forecaster")}
SELECT forecaster, sum(trades)::BIGINT AS n_trades, {PERFORMANCE_AGGREGATES} FROM curves GROUP BY forecaster
"""
