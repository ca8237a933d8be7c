"""DuckDB definitions of the jobs in :mod:`tickfold.plans.risk`."""

from tickfold.plans.common_sql import (
    FIVE_YEARS,
    MEMBERS_CTE,
    ONE_YEAR,
    bars,
    correlation,
    panel,
)


def _ledoit_wolf_cte(source: str, keys: str) -> str:
    """Build CTEs ending in ``shrunk``, the Ledoit-Wolf covariance of the returns in ``source`` grouped by ``keys``."""
    return f"""
centred AS (
    SELECT {keys}, ts, symbol, ret - avg(ret) OVER (PARTITION BY {keys}, symbol) AS x FROM {source}
),
plain AS (
    SELECT {keys}, a.symbol AS symbol_a, b.symbol AS symbol_b, avg(a.x * b.x) AS c
    FROM centred a JOIN centred b USING ({keys}, ts)
    GROUP BY ALL
),
targeted AS (
    SELECT *, (symbol_a = symbol_b)::INTEGER * avg(c) FILTER (symbol_a = symbol_b) OVER (PARTITION BY {keys}) AS target
    FROM plain
),
norms AS (
    SELECT {keys}, sum((c - target) ** 2) AS distance, sum(c * c) AS squares FROM targeted GROUP BY ALL
),
moments AS (
    SELECT {keys}, count(*) AS n, avg(size * size) AS fourth
    FROM (SELECT {keys}, ts, sum(x * x) AS size FROM centred GROUP BY ALL)
    GROUP BY ALL
),
intensities AS (
    SELECT {keys}, coalesce(least(greatest(fourth - squares, 0) / n, distance) / nullif(distance, 0), 0) AS shrinkage
    FROM norms JOIN moments USING ({keys})
    WHERE n > 1
),
shrunk AS (
    SELECT {keys}, symbol_a, symbol_b, shrinkage, (1 - shrinkage) * c + shrinkage * target AS covariance
    FROM targeted JOIN intensities USING ({keys})
)"""


_PAIRWISE_CTE = f"""{bars(ONE_YEAR)}, {MEMBERS_CTE},
listed AS (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b FROM members a JOIN members b USING (portfolio_id)
),
measured AS (
    SELECT symbol_a, symbol_b,
        count(*) AS n_closes, {correlation("a.close_price", "b.close_price")} AS close_correlation,
        count(a.ret * b.ret) AS n_returns, {correlation("a.ret", "b.ret")} AS return_correlation
    FROM (SELECT DISTINCT symbol_a, symbol_b FROM listed)
    JOIN bars a ON a.symbol = symbol_a
    JOIN bars b ON b.symbol = symbol_b AND a.ts = b.ts
    GROUP BY symbol_a, symbol_b
),
pairwise AS (
    SELECT * REPLACE (coalesce(n_closes, 0) AS n_closes, coalesce(n_returns, 0) AS n_returns)
    FROM listed LEFT JOIN measured USING (symbol_a, symbol_b)
)"""

OUTER_PANEL = f"""
WITH {bars(ONE_YEAR)}, {MEMBERS_CTE}
SELECT portfolio_id, ts, symbol, close_price, ret
FROM (SELECT DISTINCT portfolio_id, ts FROM members JOIN bars USING (symbol))
JOIN members USING (portfolio_id)
LEFT JOIN bars USING (symbol, ts)
"""

ALIGNED_PANEL = f"""
WITH {panel(FIVE_YEARS)}
SELECT portfolio_id, ts, symbol, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY ts) - 1 AS date_index, ret
FROM panel
"""

EXPECTED_RETURNS = f"""
WITH {panel(FIVE_YEARS)},
means AS (SELECT portfolio_id, symbol, count(*) AS n_dates, avg(ret) AS mean_return FROM panel GROUP BY ALL)
SELECT portfolio_id, symbol, n_dates, mean_return,
    0.3 * mean_return + 0.7 * max(mean_return) FILTER (symbol = benchmark_symbol) OVER held AS shrunk_to_benchmark,
    0.3 * mean_return + 0.7 * avg(mean_return) OVER held AS shrunk_to_grand_mean,
    (row_number() OVER (PARTITION BY portfolio_id ORDER BY round(mean_return, 12), symbol))::INTEGER AS mean_rank
FROM means LEFT JOIN portfolios USING (portfolio_id)
WINDOW held AS (PARTITION BY portfolio_id)
"""

ANNUALIZED_MOMENTS = f"""
WITH {panel(ONE_YEAR)}
SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_dates,
    covar_samp(a.ret, b.ret) AS daily_covariance, 252 * covar_samp(a.ret, b.ret) AS annual_covariance,
    252 * avg(a.ret) AS annual_mean_a
FROM panel a JOIN panel b USING (portfolio_id, ts)
GROUP BY ALL
HAVING count(*) > 1
"""

PAIRWISE_CORRELATIONS = f"""
WITH {_PAIRWISE_CTE}
SELECT * FROM pairwise
"""

SHRUNK_COVARIANCE = f"""
WITH {panel(FIVE_YEARS)}, {_ledoit_wolf_cte("panel", "portfolio_id")}
SELECT *,
    covariance / nullif(sqrt(
        max(covariance) FILTER (symbol_a = symbol_b) OVER (PARTITION BY portfolio_id, symbol_a)
        * max(covariance) FILTER (symbol_a = symbol_b) OVER (PARTITION BY portfolio_id, symbol_b)
    ), 0) AS correlation
FROM shrunk
"""

CORRELATED_PAIRS = f"""
WITH {panel(FIVE_YEARS)}
SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b,
    count(*) AS n_dates, {correlation("a.ret", "b.ret")} AS correlation
FROM panel a JOIN panel b USING (portfolio_id, ts)
WHERE (a.list_place, a.symbol) < (b.list_place, b.symbol)
GROUP BY portfolio_id, a.symbol, b.symbol
HAVING correlation >= 0.8
"""

REDUNDANT_PAIRS = f"""
WITH {_PAIRWISE_CTE}
SELECT portfolio_id, symbol_a, symbol_b, n_returns AS n_dates, return_correlation AS correlation,
    (row_number() OVER strongest_first)::INTEGER AS pair_rank
FROM pairwise
WHERE return_correlation > 0.8 AND return_correlation < 0.999999999
WINDOW strongest_first AS (PARTITION BY portfolio_id ORDER BY round(return_correlation, 9) DESC, symbol_a, symbol_b)
"""

ROLLING_RISK = f"""
WITH {panel(FIVE_YEARS)},
placed AS (SELECT *, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY ts) - 1 AS place FROM panel),
rebalances AS (
    SELECT DISTINCT portfolio_id, ((place - 126) // 21)::INTEGER AS rebalance_no, ts AS rebalance_ts, place AS cut
    FROM placed
    WHERE place >= 126 AND place % 21 = 0
),
windows AS (SELECT * FROM rebalances JOIN placed USING (portfolio_id) WHERE place BETWEEN cut - 126 AND cut - 1),
{_ledoit_wolf_cte("windows", "portfolio_id, rebalance_no")},
spans AS (
    SELECT portfolio_id, rebalance_no, rebalance_ts, min(ts) AS window_from, max(ts) AS window_to
    FROM windows
    GROUP BY ALL
),
risks AS (
    SELECT portfolio_id, rebalance_no, shrinkage, sqrt(252 * greatest(avg(covariance), 0)) AS equal_weight_volatility
    FROM shrunk
    GROUP BY ALL
)
SELECT * FROM spans JOIN risks USING (portfolio_id, rebalance_no)
"""
