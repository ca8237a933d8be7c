"""DuckDB definitions of the jobs in :mod:`tickfold.plans.backtests` that do not need an optimiser."""

from tickfold.plans.common_sql import (
    FIVE_YEARS,
    ONE_YEAR,
    PERFORMANCE_AGGREGATES,
    curves,
    finite,
    panel,
)

_WEIGHTS_CTE = f"""
weights AS (
    SELECT DISTINCT portfolio_id, rebalance_ts, symbol, coalesce({finite("weight")}, 0) AS weight FROM target_weights
),
rebalances AS (
    SELECT *, lead(rebalance_ts) OVER (PARTITION BY portfolio_id ORDER BY rebalance_ts) AS next_ts
    FROM (SELECT DISTINCT portfolio_id, rebalance_ts FROM target_weights)
)"""

_TARGET_RETURNS_CTE = f"""{_WEIGHTS_CTE},
covered AS (
    SELECT portfolio_id, ts, rebalance_ts
    FROM (SELECT DISTINCT portfolio_id, ts FROM panel) JOIN rebalances USING (portfolio_id)
    WHERE ts >= rebalance_ts AND ts < next_ts
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, rebalance_ts ORDER BY ts) <= 21
),
target AS (
    SELECT portfolio_id, ts, rebalance_ts, sum(coalesce(weight, 0) * ret) AS ret
    FROM covered
    JOIN panel USING (portfolio_id, ts)
    LEFT JOIN weights USING (portfolio_id, rebalance_ts, symbol)
    GROUP BY ALL
)"""

_BASELINES_CTE = """
baselines AS (
    SELECT portfolio_id, 'equal_weight' AS strategy, ts, avg(ret) AS ret FROM panel GROUP BY portfolio_id, ts
    UNION ALL
    SELECT portfolio_id, 'benchmark', ts, ret
    FROM panel JOIN portfolios USING (portfolio_id)
    WHERE symbol = benchmark_symbol
)"""

TARGET_CURVES = f"""
WITH {panel(FIVE_YEARS)}, {_TARGET_RETURNS_CTE}, {curves("target", "portfolio_id")}
SELECT portfolio_id, ts, rebalance_ts, ret, equity FROM curves
"""

TARGET_MOMENTS = f"""
WITH {panel(ONE_YEAR)}, {_WEIGHTS_CTE},
means AS (SELECT portfolio_id, symbol, 252 * avg(ret) AS mu FROM panel GROUP BY ALL HAVING count(*) > 1),
covariances AS (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, 252 * covar_samp(a.ret, b.ret) AS covariance
    FROM panel a JOIN panel b USING (portfolio_id, ts)
    GROUP BY ALL
),
holdings AS (
    SELECT portfolio_id, rebalance_ts, symbol, mu, coalesce(weight, 0) AS w
    FROM rebalances JOIN means USING (portfolio_id) LEFT JOIN weights USING (portfolio_id, rebalance_ts, symbol)
),
risks AS (
    SELECT a.portfolio_id, a.rebalance_ts, sqrt(greatest(sum(a.w * b.w * covariance), 0)) AS volatility
    FROM covariances pair
    JOIN holdings a ON a.portfolio_id = pair.portfolio_id AND a.symbol = symbol_a
    JOIN holdings b ON b.portfolio_id = pair.portfolio_id AND b.symbol = symbol_b AND b.rebalance_ts = a.rebalance_ts
    GROUP BY ALL
)
SELECT portfolio_id, rebalance_ts, sum(w) AS net_weight, sum(w * mu) AS exp_return, volatility
FROM holdings JOIN risks USING (portfolio_id, rebalance_ts)
GROUP BY ALL
"""

BASELINE_CURVES = f"""
WITH {panel(FIVE_YEARS)}, {_BASELINES_CTE}, {curves("baselines", "portfolio_id, strategy")}
SELECT portfolio_id, strategy, ts, ret, equity FROM curves
"""

STRATEGY_COMPARISON = f"""
WITH {panel(FIVE_YEARS)}, {_TARGET_RETURNS_CTE}, {_BASELINES_CTE},
strategies AS (
    SELECT portfolio_id, 'target' AS strategy, ts, ret FROM target
    UNION ALL
    SELECT * FROM baselines SEMI JOIN covered USING (portfolio_id, ts)
),
{curves("strategies", "portfolio_id, strategy")}
SELECT portfolio_id, strategy, {PERFORMANCE_AGGREGATES} FROM curves GROUP BY portfolio_id, strategy
"""
