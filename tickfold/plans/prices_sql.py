"""DuckDB definitions of the jobs in :mod:`tickfold.plans.prices`."""

from tickfold.plans.common_sql import SINCE_2000, PERFORMANCE_AGGREGATES, bars, curves


def _full_window_sql(aggregate: str, column: str, length: int, end: int = 0) -> str:
    """Build SQL for an aggregate over ``length`` bars ending ``end`` bars ago; null unless the window is full."""
    frame = f"PARTITION BY symbol ORDER BY ts ROWS BETWEEN {length - 1 + end} PRECEDING AND {end} PRECEDING"
    return f"CASE WHEN count({column}) OVER ({frame}) = {length} THEN {aggregate}({column}) OVER ({frame}) END"


def _z_score_sql(column: str) -> str:
    def train_stat(aggregate: str) -> str:
        return f"{aggregate}({column}::DOUBLE) FILTER (split = 'train') OVER (PARTITION BY symbol)"

    return f"""
    CASE WHEN {train_stat("min")} = {train_stat("max")} THEN {column} - {train_stat("min")}
        ELSE ({column} - {train_stat("avg")}) / {train_stat("stddev_pop")} END AS z_{column.removesuffix("_price")}"""


_MEANS = ", ".join(
    f"{_full_window_sql('avg', 'close_price', h)} AS mean_{h}"
    for h in (2, 5, 50, 200, 500)
)
_FEATURES = ", ".join(
    f"close_price / {_full_window_sql('avg', 'close_price', h)} AS close_ratio_{h}, "
    f"({_full_window_sql('sum', 'label', h, end=1)})::BIGINT AS trend_{h}"
    for h in (2, 5, 100, 250, 1000)
)
_Z_SCORES = ", ".join(
    map(
        _z_score_sql, ("open_price", "high_price", "low_price", "close_price", "volume")
    )
)
_PRICES_NOT_NULL = "open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND volume IS NOT NULL"

DAILY_RETURNS = f"""
WITH {bars()}
SELECT symbol, ts, close_price, ret, (next_close >= close_price)::INTEGER AS up_or_flat FROM bars
"""

NEXT_DAY_TARGETS = f"""
WITH {bars()}
SELECT symbol, ts, open_price, high_price, low_price, close_price, volume, next_close, label
FROM bars
WHERE {SINCE_2000}
"""

ROLLING_CLOSE_MEANS = f"""
WITH {bars()}
SELECT symbol, ts, close_price, {_MEANS} FROM bars
"""

HORIZON_FEATURES = f"""
WITH {bars(SINCE_2000)}
SELECT symbol, ts, label, {_FEATURES}
FROM bars
QUALIFY trend_1000 IS NOT NULL AND label IS NOT NULL
    AND {_PRICES_NOT_NULL} AND dividends IS NOT NULL AND stock_splits IS NOT NULL
"""

INTERPOLATED_CLOSES = f"""
WITH {bars()},
placed AS (
    SELECT symbol, ts, close_price, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS place FROM fetches
),
good AS (SELECT * FROM placed WHERE close_price > 0)
SELECT bar.symbol, bar.ts, NOT coalesce(bar.close_price > 0, false) AS was_missing,
    earlier.close_price + coalesce(
        (later.close_price - earlier.close_price) * (bar.place - earlier.place)
            / nullif(later.place - earlier.place, 0),
        0
    ) AS filled_close
FROM placed bar
ASOF LEFT JOIN good earlier ON bar.symbol = earlier.symbol AND bar.place >= earlier.place
ASOF LEFT JOIN good later ON bar.symbol = later.symbol AND bar.place <= later.place
"""

EQUITY_AND_DRAWDOWN = f"""
WITH {bars()}, {curves("bars", "symbol")}
SELECT symbol, ts, ret, equity, drawdown FROM curves
"""

SYMBOL_PERFORMANCE = f"""
WITH {bars()}, {curves("bars", "symbol")}
SELECT symbol, {PERFORMANCE_AGGREGATES} FROM curves GROUP BY symbol
"""

CROPPED_HOLDOUT_SPLIT = f"""
WITH {bars()}
SELECT *, CASE WHEN from_end <= 100 THEN 'cropped' WHEN from_end <= 200 THEN 'test' ELSE 'train' END AS split
FROM (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS from_end FROM bars)
"""

SCALED_CHRONOLOGICAL_SPLIT = f"""
WITH {bars()},
sides AS (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)
            <= (count(*) OVER (PARTITION BY symbol) + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM bars
    WHERE {_PRICES_NOT_NULL}
    QUALIFY count(*) OVER (PARTITION BY symbol) > 1
)
SELECT symbol, ts, split, {_Z_SCORES} FROM sides
"""

WALK_FORWARD_FOLDS = f"""
WITH {bars()},
kept AS (
    SELECT symbol, ts, label, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS place
    FROM bars
    WHERE {SINCE_2000} AND label IS NOT NULL AND {_PRICES_NOT_NULL}
),
folds AS (
    SELECT symbol, place AS cut, ((place - 2500) // 250)::INTEGER AS fold
    FROM kept
    WHERE place >= 2500 AND place % 250 = 0
)
SELECT symbol, fold,
    count(*) FILTER (place < cut) AS n_train, count(*) FILTER (place >= cut) AS n_test,
    min(ts) AS train_from, max(ts) FILTER (place < cut) AS train_to,
    min(ts) FILTER (place >= cut) AS test_from, max(ts) AS test_to,
    avg(label) FILTER (place < cut) AS train_up_share, avg(label) FILTER (place >= cut) AS test_up_share
FROM folds JOIN kept USING (symbol)
WHERE place < cut + 250
GROUP BY symbol, fold
"""
