"""DuckDB reference SQL for the survey preparation jobs, over a view named ``cover_samples``."""

_MEASUREMENTS = [
    "elevation", "aspect", "slope", "horizontal_distance_to_hydrology", "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
    "horizontal_distance_to_fire_points",
]
_WILDERNESS = [f"wilderness_area_{i}" for i in range(4)]
_SOIL = [f"soil_type_{i}" for i in range(40)]
_RAW = _MEASUREMENTS + _WILDERNESS + _SOIL

_PLOTS = "plots AS (SELECT DISTINCT ON (plot_id) * FROM cover_samples)"

# MD5 bucket of '42:' || plot_id.
_BUCKET = "(('0x' || substr(md5('42:' || CAST(plot_id AS VARCHAR)), 1, 8))::UBIGINT % 100)"

SPLIT_COVER_SAMPLES_SQL = f"""WITH {_PLOTS}
SELECT plot_id, CASE WHEN {_BUCKET} < 80 THEN 'train' WHEN {_BUCKET} < 90 THEN 'cv' ELSE 'test' END AS split FROM plots"""

_DECODED = (
    "decoded AS (SELECT plot_id, " + ", ".join(_MEASUREMENTS)
    + ", CAST(COALESCE(list_position([" + ", ".join(_WILDERNESS) + "], 1), 0) - 1 AS INTEGER) AS wilderness"
    + ", CAST(COALESCE(list_position([" + ", ".join(_SOIL) + "], 1), 0) - 1 AS INTEGER) AS soil"
    + ", cover_type FROM plots)"
)

DECODE_ONE_HOT_SQL = f"WITH {_PLOTS}, {_DECODED} SELECT * FROM decoded"

ASSEMBLE_FEATURES_SQL = (
    f"WITH {_PLOTS} SELECT plot_id, cover_type, [" + ", ".join(f"{c}::DOUBLE" for c in _RAW) + "] AS features FROM plots WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _RAW)
)

INDEX_CATEGORIES_SQL = (
    f"WITH {_PLOTS}, {_DECODED}, rows AS (SELECT * FROM decoded WHERE cover_type IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _MEASUREMENTS)
    + ") "
    + " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS feature, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values, "
        f"COUNT(DISTINCT {c}) <= 40 AS categorical FROM rows"
        for i, c in enumerate(_MEASUREMENTS + ["wilderness", "soil"])
    )
)

CLASS_PRIORS_SQL = f"""WITH {_PLOTS},
s AS (SELECT CASE WHEN {_BUCKET} < 80 THEN 'train' WHEN {_BUCKET} < 90 THEN 'cv' ELSE 'test' END AS split, cover_type
      FROM plots WHERE cover_type IS NOT NULL),
c AS (SELECT split, cover_type, COUNT(*) AS n FROM s GROUP BY split, cover_type)
SELECT split, cover_type, CAST(n AS BIGINT) AS n, n / SUM(n) OVER (PARTITION BY split) AS share FROM c"""
