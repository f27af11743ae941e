"""DuckDB reference SQL for the listening jobs, over views ``play_lines``,
``artist_lines`` and ``alias_lines``.  Used by the test-suite as an
independent statement of each result.
"""

# Valid plays: trailing spaces removed, exactly three single-space separated 32-bit decimals.
_PLAYS = r"""
plays AS (
  SELECT file_name, line_no, user_id, artist_id, play_count FROM (
    SELECT file_name, line_no,
           TRY_CAST(string_split(rtrim(line), ' ')[1] AS INTEGER) AS user_id,
           TRY_CAST(string_split(rtrim(line), ' ')[2] AS INTEGER) AS artist_id,
           TRY_CAST(string_split(rtrim(line), ' ')[3] AS INTEGER) AS play_count
    FROM (SELECT DISTINCT file_name, line_no, line FROM play_lines)
    WHERE regexp_matches(rtrim(line), '^[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+$'))
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL)"""

# Catalogue: id before the first tab (strict decimal), name after it with U+0000-U+0020 stripped at both ends.
_ARTISTS = r"""
artists AS (
  SELECT file_name, line_no, artist_id, name FROM (
    SELECT file_name, line_no,
           CASE WHEN regexp_matches(split_part(line, chr(9), 1), '^[+-]?[0-9]+$')
                THEN TRY_CAST(split_part(line, chr(9), 1) AS INTEGER) END AS artist_id,
           regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM artist_lines WHERE strpos(line, chr(9)) > 0)
  WHERE artist_id IS NOT NULL)"""

# Aliases: first two tab fields strict decimals; blank lines and empty first fields skipped; last line wins.
_ALIASES = r"""
alias_fields AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS parts FROM alias_lines),
alias_ok AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_matches(parts[1], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[1] AS INTEGER) END AS alias_id,
         CASE WHEN len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[2] AS INTEGER) END AS canonical_id
  FROM alias_fields WHERE line <> '' AND parts[1] <> ''),
aliases AS (
  SELECT alias_id, canonical_id FROM (
    SELECT alias_id, canonical_id,
           row_number() OVER (PARTITION BY alias_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM alias_ok WHERE alias_id IS NOT NULL AND canonical_id IS NOT NULL)
  WHERE rn = 1)"""

_CANONICAL = """
canonical AS (
  SELECT p.file_name, p.line_no, p.user_id, COALESCE(a.canonical_id, p.artist_id) AS artist_id, p.play_count
  FROM plays p LEFT JOIN aliases a ON p.artist_id = a.alias_id)"""

# MD5 bucket of '42:' || file_name || ':' || line_no; bucket >= 90 is held out.
_SPLIT = """
split AS (
  SELECT *, CASE WHEN (('0x' || substr(md5('42:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT % 100) >= 90
                 THEN 'test' ELSE 'train' END AS split
  FROM canonical)"""

_BASE = f"WITH {_PLAYS},{_ARTISTS},{_ALIASES},{_CANONICAL},{_SPLIT}"

PARSE_PLAY_LINES_SQL = f"{_BASE} SELECT * FROM plays"

PARSE_ARTIST_LINES_SQL = f"{_BASE} SELECT * FROM artists"

PARSE_ALIAS_LINES_SQL = f"{_BASE} SELECT * FROM aliases"

CANONICAL_PLAYS_SQL = f"{_BASE} SELECT * FROM canonical"

# Extremes over lines that are three signed 64-bit decimals.
ID_RANGES_SQL = r"""
WITH ok AS (
  SELECT TRY_CAST(string_split(rtrim(line), ' ')[1] AS BIGINT) AS u,
         TRY_CAST(string_split(rtrim(line), ' ')[2] AS BIGINT) AS a,
         TRY_CAST(string_split(rtrim(line), ' ')[3] AS BIGINT) AS c
  FROM (SELECT DISTINCT file_name, line_no, line FROM play_lines)
  WHERE regexp_matches(rtrim(line), '^[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+$'))
SELECT CAST(COUNT(*) AS BIGINT) AS n_lines, MIN(u) AS min_user, MAX(u) AS max_user,
       MIN(a) AS min_artist, MAX(a) AS max_artist,
       COALESCE(MIN(u) >= -2147483648 AND MAX(u) <= 2147483647 AND MIN(a) >= -2147483648 AND MAX(a) <= 2147483647, TRUE) AS fits_int32
FROM ok WHERE u IS NOT NULL AND a IS NOT NULL AND c IS NOT NULL
"""

LISTENING_PROFILE_SQL = f"""{_BASE}
SELECT 'user_id' AS field, CAST(COUNT(*) AS BIGINT) AS n, AVG(user_id::DOUBLE) AS mean, STDDEV_POP(user_id::DOUBLE) AS stddev_pop,
       MIN(user_id)::DOUBLE AS min, MAX(user_id)::DOUBLE AS max FROM plays
UNION ALL
SELECT 'artist_id', CAST(COUNT(*) AS BIGINT), AVG(artist_id::DOUBLE), STDDEV_POP(artist_id::DOUBLE), MIN(artist_id)::DOUBLE, MAX(artist_id)::DOUBLE FROM plays
UNION ALL
SELECT 'play_count', CAST(COUNT(*) AS BIGINT), AVG(play_count::DOUBLE), STDDEV_POP(play_count::DOUBLE), MIN(play_count)::DOUBLE, MAX(play_count)::DOUBLE FROM plays
"""

ALIAS_AUDIT_SQL = f"""{_BASE}
SELECT a.alias_id, a.canonical_id, x.name AS alias_name, y.name AS canonical_name
FROM aliases a LEFT JOIN artists x ON a.alias_id = x.artist_id LEFT JOIN artists y ON a.canonical_id = y.artist_id
"""

UNRESOLVED_ALIAS_CHAINS_SQL = f"""{_BASE}
SELECT a.alias_id, a.canonical_id AS target_id, b.canonical_id AS final_id,
       CAST((SELECT COUNT(*) FROM plays p WHERE p.artist_id = a.alias_id) AS BIGINT) AS plays
FROM aliases a JOIN aliases b ON a.canonical_id = b.alias_id
WHERE a.alias_id <> a.canonical_id AND b.alias_id <> b.canonical_id
"""

USER_HISTORY_SQL = f"""{_BASE},
who AS (SELECT user_id FROM canonical GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1),
played AS (SELECT DISTINCT artist_id FROM canonical WHERE user_id IN (SELECT user_id FROM who))
SELECT p.artist_id, a.name FROM played p LEFT JOIN artists a ON p.artist_id = a.artist_id
"""

ARTIST_POPULARITY_SQL = f"""{_BASE}
SELECT artist_id, CAST(SUM(play_count) AS BIGINT) AS total_plays, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS listeners
FROM canonical GROUP BY artist_id
"""

TOP_ARTISTS_SQL = f"""{_BASE}
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, artist_id) AS INTEGER) AS rank, artist_id, total_plays
FROM (SELECT artist_id, CAST(SUM(play_count) AS BIGINT) AS total_plays FROM canonical GROUP BY artist_id)
ORDER BY total_plays DESC, artist_id LIMIT 10
"""

USER_ARTIST_SETS_SQL = f"""{_BASE}
SELECT user_id, list_sort(list(DISTINCT artist_id)) AS artists, CAST(COUNT(DISTINCT artist_id) AS INTEGER) AS n_artists
FROM canonical GROUP BY user_id
"""

LISTENING_TOTALS_SQL = f"""{_BASE}
SELECT user_id, artist_id, CAST(SUM(play_count) AS BIGINT) AS plays, COUNT(*) AS lines FROM canonical GROUP BY user_id, artist_id
"""

SPLIT_PLAYS_SQL = f"{_BASE} SELECT file_name, line_no, user_id, artist_id, play_count, split FROM split"

POPULARITY_SCORES_SQL = f"""{_BASE},
totals AS (SELECT artist_id, SUM(play_count) AS total FROM split WHERE split = 'train' GROUP BY artist_id)
SELECT s.file_name, s.line_no, s.user_id, s.artist_id, COALESCE(t.total, 0)::DOUBLE AS score
FROM split s LEFT JOIN totals t ON s.artist_id = t.artist_id WHERE s.split = 'test'
"""

# Pairwise statement of the full-catalogue AUC, independent of the running-count method.
POPULARITY_USER_AUC_SQL = f"""{_BASE},
totals AS (SELECT artist_id, SUM(play_count) AS total FROM split WHERE split = 'train' GROUP BY artist_id),
catalogue AS (SELECT c.artist_id, COALESCE(t.total, 0)::DOUBLE AS score
              FROM (SELECT DISTINCT artist_id FROM canonical) c LEFT JOIN totals t ON c.artist_id = t.artist_id),
pos AS (SELECT s.user_id, s.artist_id, c.score FROM split s JOIN catalogue c ON s.artist_id = c.artist_id WHERE s.split = 'test'),
own AS (SELECT DISTINCT user_id, artist_id FROM pos),
neg AS (SELECT u.user_id, c.artist_id, c.score FROM (SELECT DISTINCT user_id FROM pos) u CROSS JOIN catalogue c
        WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.user_id = u.user_id AND o.artist_id = c.artist_id)),
np AS (SELECT user_id, COUNT(*) AS n_pos FROM pos GROUP BY user_id),
nn AS (SELECT user_id, COUNT(*) AS n_neg FROM neg GROUP BY user_id),
w AS (SELECT p.user_id, COUNT(*) AS wins FROM pos p JOIN neg n ON p.user_id = n.user_id AND p.score > n.score GROUP BY p.user_id)
SELECT np.user_id, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       COALESCE(w.wins, 0)::DOUBLE / (n_pos * n_neg) AS auc
FROM np JOIN nn ON np.user_id = nn.user_id LEFT JOIN w ON np.user_id = w.user_id
"""

# Lines, accepted, skipped and rejected lines per source table.
INGEST_COUNTS_SQL = f"""{_BASE}
SELECT 'play_lines' AS source, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST((SELECT COUNT(*) FROM plays) AS BIGINT) AS accepted, CAST(0 AS BIGINT) AS skipped,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM plays) AS BIGINT) AS rejected
FROM (SELECT DISTINCT file_name, line_no FROM play_lines)
UNION ALL
SELECT 'artist_lines', CAST(COUNT(*) AS BIGINT), CAST((SELECT COUNT(*) FROM artists) AS BIGINT), CAST(0 AS BIGINT),
       CAST(COUNT(*) - (SELECT COUNT(*) FROM artists) AS BIGINT)
FROM (SELECT DISTINCT file_name, line_no FROM artist_lines)
UNION ALL
SELECT 'alias_lines', CAST(COUNT(*) AS BIGINT),
       CAST((SELECT COUNT(*) FROM alias_ok WHERE alias_id IS NOT NULL AND canonical_id IS NOT NULL) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE line = '' OR string_split(line, chr(9))[1] = '') AS BIGINT),
       CAST(COUNT(*) - (SELECT COUNT(*) FROM alias_ok WHERE alias_id IS NOT NULL AND canonical_id IS NOT NULL)
            - COUNT(*) FILTER (WHERE line = '' OR string_split(line, chr(9))[1] = '') AS BIGINT)
FROM (SELECT DISTINCT file_name, line_no, line FROM alias_lines)
"""

# Distinct canonical artists numbered from 0 in id order.
ARTIST_CATALOGUE_SQL = f"""{_BASE}
SELECT artist_id, CAST(row_number() OVER (ORDER BY artist_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT artist_id FROM canonical)
"""
