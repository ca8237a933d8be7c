"""DuckDB reference queries for the output of :mod:`tickfold.streaming.jobs` once all input is processed."""

from tickfold.plans.common_sql import (
    BAR_VALUE_COLUMNS,
    FORECASTS_CTE,
    ONE_YEAR,
    PERFORMANCE_AGGREGATES,
    bars,
    curves,
    panel,
)
from tickfold.plans.scorecards_sql import PRECISION, confusion_counts_sql

_LATEST_PREDICTORS = ",".join(
    f"""
    CASE WHEN count(*) >= {h}
        THEN arg_max(close_price, ts) / avg(close_price) FILTER (from_end <= {h}) END AS close_ratio_{h},
    CASE WHEN count(*) > {h} THEN count(*) FILTER (label = 1 AND from_end <= {h + 1}) END AS trend_{h}"""
    for h in (2, 5, 50, 200, 500)
)

LIVE_BARS = f"""
WITH {bars()},
counted AS (SELECT symbol, ts, count(DISTINCT fetched_at) AS n_fetches FROM daily_bars GROUP BY ALL)
SELECT symbol, ts, {BAR_VALUE_COLUMNS}, fetched_at, coalesce(close_price > 0, false) AS usable, n_fetches
FROM fetches JOIN counted USING (symbol, ts)
"""

LATEST_FEATURES = f"""
WITH {bars()}
SELECT symbol, max(ts) AS ts, arg_max(close_price, ts) AS close_price, max(ret) FILTER (from_end = 1) AS ret,
    {_LATEST_PREDICTORS}
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS from_end FROM bars)
GROUP BY symbol
"""

PORTFOLIO_RISK = f"""
WITH {panel(ONE_YEAR)},
daily AS (SELECT portfolio_id, ts, avg(ret) AS ret FROM panel GROUP BY ALL),
{curves("daily", "portfolio_id")}
SELECT portfolio_id, max(ts) AS last_ts, {PERFORMANCE_AGGREGATES} FROM curves GROUP BY portfolio_id
"""

MONTHLY_SCORES = f"""
WITH {bars()}, {FORECASTS_CTE},
counts AS (
    SELECT forecaster, date_trunc('month', ts)::DATE AS month_start, {confusion_counts_sql("prob_up >= 0.6")}
    FROM scored
    GROUP BY ALL
)
SELECT *, {PRECISION} AS precision_score, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM counts
"""
