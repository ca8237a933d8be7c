"""DuckDB SQL for the refreshed feature table, fully recomputed before and after merging the downloads."""

from tickfold.plans.common_sql import BAR_VALUE_COLUMNS
from tickfold.plans.ingest_sql import CLEAN_BARS, MERGED_BARS
from tickfold.plans.prices_sql import HORIZON_FEATURES

_FEATURES = ", ".join(
    f"""close_price / avg(close_price) OVER (history ROWS {horizon - 1} PRECEDING) AS close_ratio_{horizon},
        (sum(label) OVER (history ROWS BETWEEN {horizon} PRECEDING AND 1 PRECEDING))::BIGINT AS trend_{horizon}"""
    for horizon in (2, 5, 100, 250, 1000)
)
_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in BAR_VALUE_COLUMNS.split(", ")
)

REFRESHED_FEATURES = f"""
WITH merged AS (
    SELECT now.*, now.close_price IS DISTINCT FROM earlier.close_price AS moved,
        (lead(now.close_price) OVER (PARTITION BY symbol ORDER BY ts) > now.close_price)::INTEGER AS label
    FROM ({MERGED_BARS}) now LEFT JOIN ({CLEAN_BARS}) earlier USING (symbol, ts)
    WHERE ts >= DATE '2000-01-01'
),
fresh AS (
    SELECT symbol, ts, label, {_FEATURES},
        bool_or(moved) OVER (history ROWS BETWEEN 1000 PRECEDING AND 1 FOLLOWING) AS affected
    FROM merged
    WINDOW history AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY row_number() OVER history > 1000 AND label IS NOT NULL AND {_IS_COMPLETE}
)
SELECT fresh.* EXCLUDE (affected),
    CASE WHEN stored.label IS NULL THEN 'inserted' WHEN affected THEN 'updated' ELSE 'kept' END AS outcome
FROM fresh LEFT JOIN ({HORIZON_FEATURES}) stored USING (symbol, ts)
"""
