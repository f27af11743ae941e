"""DuckDB reference SQL for the linkage jobs, over a view named ``match_pairs``.

Used by the test-suite as an independent statement of each result.
"""

# Agreement score of every pair: last name + birth day, month, year + postcode, NULL as 0.
MATCH_SCORES_SQL = """
SELECT id_1, id_2, is_match,
       COALESCE(cmp_lname_c1, 0) + COALESCE(cmp_bd, 0) + COALESCE(cmp_bm, 0)
       + COALESCE(cmp_by, 0) + COALESCE(cmp_plz, 0) AS score
FROM match_pairs
"""

# True and false matches with score >= 2.0.
SCORE_AT_LEAST_TWO_SQL = f"""
SELECT is_match, CAST(COUNT(*) AS BIGINT) AS n
FROM ({MATCH_SCORES_SQL}) s
WHERE score >= 2.0
GROUP BY is_match
"""

# Kept counts, totals, precision and recall at each threshold of the sweep.
THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({MATCH_SCORES_SQL}),
th(t) AS (VALUES (1.8::DOUBLE), (1.9::DOUBLE), (2.0::DOUBLE), (3.0::DOUBLE), (4.0::DOUBLE)),
k AS (
  SELECT th.t,
         CAST(COUNT(*) FILTER (WHERE s.score >= th.t AND s.is_match) AS BIGINT) AS kept_true,
         CAST(COUNT(*) FILTER (WHERE s.score >= th.t AND NOT s.is_match) AS BIGINT) AS kept_false,
         CAST(COUNT(*) FILTER (WHERE s.is_match) AS BIGINT) AS total_true,
         CAST(COUNT(*) FILTER (WHERE NOT s.is_match) AS BIGINT) AS total_false
  FROM th CROSS JOIN s GROUP BY th.t)
SELECT t, kept_true, kept_false, total_true, total_false,
       CASE WHEN kept_true + kept_false > 0 THEN kept_true / (kept_true + kept_false) END AS precision,
       CASE WHEN total_true > 0 THEN kept_true / total_true END AS recall
FROM k
"""

_FIELDS = ["cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2", "cmp_sex", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz"]
_NUMERIC = ["id_1", "id_2"] + _FIELDS

# Missing count and population statistics of present values, per class and field.
PAIR_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT is_match, '{f}' AS field, CAST(COUNT(*) - COUNT({f}) AS BIGINT) AS missing,
       CAST(COUNT({f}) AS BIGINT) AS n, AVG({f}::DOUBLE) AS mean, STDDEV_POP({f}::DOUBLE) AS stddev_pop,
       MIN({f})::DOUBLE AS min, MAX({f})::DOUBLE AS max FROM match_pairs GROUP BY is_match"""
    for f in _FIELDS
)

# The same profile over all rows at once, which merged block profiles must equal.
MERGED_PAIR_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, CAST(COUNT(*) - COUNT({f}) AS BIGINT) AS missing,
       CAST(COUNT({f}) AS BIGINT) AS n, AVG({f}::DOUBLE) AS mean, STDDEV_POP({f}::DOUBLE) AS stddev_pop,
       MIN({f})::DOUBLE AS min, MAX({f})::DOUBLE AS max FROM match_pairs"""
    for f in _FIELDS
)

# Per-class describe (count, mean, sample stddev, min, max) of every numeric column, long form.
PAIR_SUMMARY_LONG_SQL = " UNION ALL ".join(
    f"""SELECT is_match, '{m}' AS metric, '{c}' AS field, {expr}::DOUBLE AS value FROM match_pairs GROUP BY is_match"""
    for c in _NUMERIC
    for m, expr in [
        ("count", f"COUNT({c})"),
        ("mean", f"AVG({c}::DOUBLE)"),
        ("stddev", f"STDDEV_SAMP({c}::DOUBLE)"),
        ("min", f"MIN({c})"),
        ("max", f"MAX({c})"),
    ]
)

# The per-class describe with one row per class and column.
PAIR_SUMMARY_PIVOT_SQL = " UNION ALL ".join(
    f"""SELECT is_match, '{c}' AS field, COUNT({c})::DOUBLE AS count, AVG({c}::DOUBLE) AS mean,
       STDDEV_SAMP({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max
       FROM match_pairs GROUP BY is_match"""
    for c in _NUMERIC
)

# Fields ranked by the difference of class means.
FIELD_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{f}' AS field, CAST(COUNT({f}) AS BIGINT) AS total, CAST(COUNT(*) - COUNT({f}) AS BIGINT) AS missing,
       AVG({f}::DOUBLE) FILTER (WHERE is_match) AS match_mean,
       AVG({f}::DOUBLE) FILTER (WHERE NOT is_match) AS nonmatch_mean,
       AVG({f}::DOUBLE) FILTER (WHERE is_match) - AVG({f}::DOUBLE) FILTER (WHERE NOT is_match) AS delta
       FROM match_pairs"""
    for f in _FIELDS
) + ") ORDER BY delta DESC NULLS LAST, total DESC NULLS LAST, field"

# Compared pairs per class, largest first.
PAIR_CLASS_COUNTS_SQL = """
SELECT is_match, CAST(COUNT(*) AS BIGINT) AS n FROM match_pairs GROUP BY is_match ORDER BY n DESC, is_match
"""
