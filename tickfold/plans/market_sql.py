"""DuckDB definition of the exact pair search in :mod:`tickfold.plans.market`."""

from tickfold.plans.common_sql import ONE_YEAR, bars, correlation

CORRELATED_PAIRS = f"""
WITH {bars(ONE_YEAR)},
moves AS (SELECT symbol, ts, ret FROM bars WHERE ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_dates, {correlation("a.ret", "b.ret")} AS correlation
FROM moves a JOIN moves b ON a.ts = b.ts AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING n_dates >= 126 AND correlation >= 0.8
"""
