"""DuckDB definitions of the jobs in :mod:`tickfold.plans.datasets` that do not use random sampling."""

from tickfold.plans.common_sql import finite
from tickfold.sources.labelled import (
    GLYPHS,
    PROGRESSIONS,
    SCREENINGS,
    SPECIMENS,
    LabelledTable,
)


def _profile_sql(table: LabelledTable, valid_row_filter: str) -> str:
    feature_names = list(table.features)
    feature_values = (
        f"{table.packed_in}::DOUBLE[]"
        if table.packed_in
        else f"[{', '.join(feature_names)}]"
    )
    return f"""
SELECT '{table.name}' AS dataset, feature, n_rows, n_rejected, n_rows - count(cell) AS n_missing,
    avg(cell) AS mean_value, stddev_pop(cell) AS deviation, min(cell) AS min_value, max(cell) AS max_value
FROM (
    SELECT unnest({feature_names}) AS feature, n_rows, n_all - n_rows AS n_rejected
    FROM (SELECT count(*) AS n_all, count(*) FILTER ({valid_row_filter}) AS n_rows FROM {table.name})
)
LEFT JOIN (
    SELECT feature, {finite("raw")} AS cell
    FROM (SELECT unnest({feature_names}) AS feature, unnest({feature_values}) AS raw FROM {table.name} WHERE {valid_row_filter})
) USING (feature)
GROUP BY feature, n_rows, n_rejected"""


FEATURE_PROFILES = f"""
{_profile_sql(SCREENINGS, "label IN (0, 1)")}
UNION ALL {_profile_sql(PROGRESSIONS, "isfinite(label)")}
UNION ALL {_profile_sql(SPECIMENS, "label IS NOT NULL")}
UNION ALL {_profile_sql(GLYPHS, "label IS NOT NULL AND len(pixels) = 64 AND list_count(pixels) = 64")}
"""

NAMED_CLASSES = """
SELECT dataset, row_id, label, class_name
FROM (
    SELECT 'screenings' AS dataset, row_id, label FROM screenings
    UNION ALL SELECT 'specimens', row_id, label FROM specimens
    UNION ALL SELECT 'glyphs', row_id, label FROM glyphs
)
LEFT JOIN class_names USING (dataset, label)
"""

SPECIMEN_FOLDS = """
WITH labelled AS (
    SELECT row_id, label, min(row_id) OVER (PARTITION BY label) AS first_id,
        ntile(5) OVER (ORDER BY row_id) - 1 AS block, row_number() OVER (PARTITION BY label ORDER BY row_id) AS place
    FROM specimens
    WHERE label IS NOT NULL
),
dealt AS (SELECT label, (row_number() OVER (ORDER BY first_id, row_id) - 1) % 5 AS fold FROM labelled),
seats AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
SELECT row_id, label, block::INTEGER AS plain_fold, fold::INTEGER AS stratified_fold
FROM labelled JOIN seats USING (label, place)
"""

INTERPOLATED_FEATURES = f"""
WITH cells AS (
    SELECT row_id, label, place, feature, {finite("value")} AS cell
    FROM (
        SELECT row_id, label, place, unnest({list(SCREENINGS.features)}) AS feature,
            unnest([{", ".join(SCREENINGS.features)}]) AS value
        FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS place FROM screenings)
    )
), known AS (
    SELECT * FROM cells WHERE cell IS NOT NULL
), filled AS (
    SELECT own.*, CASE WHEN later.place > earlier.place
        THEN earlier.cell + (later.cell - earlier.cell) * (own.place - earlier.place) / (later.place - earlier.place)
        ELSE earlier.cell END AS value
    FROM cells own
    ASOF LEFT JOIN known earlier ON earlier.feature = own.feature AND earlier.place <= own.place
    ASOF LEFT JOIN known later ON later.feature = own.feature AND later.place >= own.place
)
SELECT row_id, {", ".join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in SCREENINGS.features)},
    label, (count(value) - count(cell))::INTEGER AS n_filled
FROM filled
GROUP BY row_id, label
"""
