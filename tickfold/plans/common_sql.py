"""DuckDB SQL fragments shared by several job definitions."""

ONE_YEAR = "ts BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
FIVE_YEARS = "ts BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'"
SINCE_2000 = "ts >= DATE '2000-01-01'"

BAR_VALUE_COLUMNS = (
    "open_price, high_price, low_price, close_price, volume, dividends, stock_splits"
)


def finite(value: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return a SQL expression for ``numerator / denominator`` that gives 0 for a zero or null denominator."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def correlation(a: str, b: str) -> str:
    """Return a SQL aggregate for the correlation of non-null pairs; null if either column is constant over them."""
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({column}) {non_null_filter} < max({column}) {non_null_filter}"
        for column in (a, b)
    )
    return f"CASE WHEN {both_vary} THEN corr({a}, {b}) END"


def bars(date_filter: str = "true") -> str:
    """Build the ``fetches`` (latest row per symbol and session) and ``bars`` (valid rows with return and label) CTEs."""
    finite_columns = ", ".join(
        f"{finite(name)} AS {name}" for name in BAR_VALUE_COLUMNS.split(", ")
    )
    return f"""
fetches AS (
    SELECT symbol, ts, {finite_columns}, make_timestamp(epoch_us(daily_bars.fetched_at)) AS fetched_at
    FROM daily_bars
    WHERE {date_filter}
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY daily_bars.fetched_at DESC) = 1
),
bars AS (
    SELECT *,
        close_price / lag(close_price) OVER history - 1 AS ret,
        lead(close_price) OVER history AS next_close,
        (lead(close_price) OVER history > close_price)::INTEGER AS label
    FROM fetches
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY ts)
)"""


MEMBERS_CTE = """
members AS (
    SELECT portfolio_id, symbol, min(list_place) AS list_place, count(*) OVER (PARTITION BY portfolio_id) AS n_members
    FROM portfolio_members
    GROUP BY portfolio_id, symbol
)"""


def panel(date_filter: str) -> str:
    """Build the ``panel`` CTE: member returns on the dates when every portfolio member has a return."""
    return f"""{bars(date_filter)}, {MEMBERS_CTE},
panel AS (
    SELECT portfolio_id, ts, symbol, list_place, n_members, ret
    FROM members JOIN bars USING (symbol)
    WHERE ret IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, ts) = n_members
)"""


FORECASTS_CTE = f"""
calls AS (
    SELECT forecaster, symbol, ts,
        CASE WHEN prob_up BETWEEN 0 AND 1 THEN prob_up END AS prob_up, {finite("price_call")} AS price_call
    FROM outside_forecasts
    QUALIFY row_number() OVER (PARTITION BY forecaster, symbol, ts ORDER BY issued_at DESC) = 1
),
scored AS (
    SELECT * FROM calls JOIN bars USING (symbol, ts) WHERE label IS NOT NULL AND prob_up IS NOT NULL
)"""


def curves(source: str, partition_keys: str) -> str:
    """Build the ``curves`` CTE, which adds equity and drawdown to the return series in ``source``."""
    cumulative_window = (
        f"PARTITION BY {partition_keys} ORDER BY ts ROWS UNBOUNDED PRECEDING"
    )
    return f"""
curves AS (
    SELECT *, equity / nullif(max(equity) OVER ({cumulative_window}), 0) - 1 AS drawdown
    FROM (SELECT *, product(1 + ret) OVER ({cumulative_window}) AS equity FROM {source} WHERE ret IS NOT NULL)
)"""


PERFORMANCE_AGGREGATES = f"""
    count(*) AS n_days,
    {finite("pow(product(1 + ret), 252 / count(*)) - 1")} AS annual_return,
    stddev_samp(ret) * sqrt(252) AS annual_volatility,
    avg(ret) / nullif(stddev_samp(ret), 0) * sqrt(252) AS sharpe,
    min(drawdown) AS max_drawdown"""
