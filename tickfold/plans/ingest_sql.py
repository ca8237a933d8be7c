"""DuckDB definitions of the jobs in :mod:`tickfold.plans.ingest`."""

from tickfold.plans.common_sql import (
    BAR_VALUE_COLUMNS,
    FIVE_YEARS,
    MEMBERS_CTE,
    bars,
    finite,
)


def _parse_decimal_sql(field_index: int) -> str:
    value = finite(f"TRY_CAST(fields[{field_index}] AS DOUBLE)")
    return rf"CASE WHEN regexp_full_match(fields[{field_index}], '-?[0-9]+(\.[0-9]+)?') THEN {value} END"


_PARSED_CTE = rf"""
lines AS (
    SELECT download_id, symbol, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        generate_subscripts(parts, 1)::INTEGER AS line_no, regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM history_downloads)
),
split_lines AS (
    SELECT *, CASE WHEN len(string_split(line, ',')) >= 8 THEN string_split(line, ',') END AS fields
    FROM lines
    WHERE line <> '' AND NOT starts_with(line, 'Date,')
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(fields[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND fields[1] >= '0001'
            THEN TRY_CAST(left(fields[1], 10) AS DATE) END AS ts,
        {_parse_decimal_sql(2)} AS open_price, {_parse_decimal_sql(3)} AS high_price,
        {_parse_decimal_sql(4)} AS low_price, {_parse_decimal_sql(5)} AS close_price,
        CASE WHEN regexp_full_match(fields[6], '-?[0-9]+') THEN TRY_CAST(fields[6] AS BIGINT) END AS volume,
        {_parse_decimal_sql(7)} AS dividends, {_parse_decimal_sql(8)} AS stock_splits
    FROM split_lines
),
parsed AS (
    SELECT *,
        CASE WHEN fields IS NULL THEN 'short' WHEN ts IS NULL THEN 'bad_date'
            WHEN close_price > 0 THEN 'ok' ELSE 'bad_close' END AS status
    FROM typed
)"""

CLEAN_BARS = f"""
WITH {bars()}
SELECT symbol, ts, {BAR_VALUE_COLUMNS}, fetched_at FROM bars
"""

PARSED_DOWNLOADS = f"""
WITH {_PARSED_CTE}
SELECT download_id, line_no, symbol, status, ts, {BAR_VALUE_COLUMNS} FROM parsed
"""

MERGED_BARS = f"""
WITH {bars()}, {_PARSED_CTE},
versions AS (
    SELECT symbol, ts, {BAR_VALUE_COLUMNS}, fetched_at, download_id, line_no, true AS incoming FROM parsed WHERE status = 'ok'
    UNION ALL
    SELECT symbol, ts, {BAR_VALUE_COLUMNS}, fetched_at, NULL, NULL, false FROM bars
)
SELECT symbol, ts, {BAR_VALUE_COLUMNS},
    CASE WHEN bool_and(incoming) OVER (PARTITION BY symbol, ts) THEN 'inserted'
        WHEN incoming THEN 'updated' ELSE 'kept' END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts ORDER BY fetched_at DESC, incoming DESC, download_id DESC, line_no DESC
) = 1
"""

MEMBER_COVERAGE = f"""
WITH {bars(FIVE_YEARS)}, {MEMBERS_CTE},
coverage AS (
    SELECT symbol, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(close_price, ts) AS last_close
    FROM bars
    GROUP BY symbol
)
SELECT portfolio_id, members.symbol, list_place, exchange_code, coalesce(n, 0) AS n_bars,
    first_ts, last_ts, last_close,
    CASE WHEN n > 0 THEN 'ok' WHEN instruments.symbol IS NOT NULL THEN 'no_history' ELSE 'unknown' END AS status
FROM members
LEFT JOIN coverage ON members.symbol = coverage.symbol
LEFT JOIN instruments ON members.symbol = instruments.symbol
"""
