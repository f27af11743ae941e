"""DuckDB reference SQL for the stream tokeniser, over a view named ``stream_lines``."""

# Tokens at single spaces after trailing spaces are removed; an all-space line gives none.
STREAM_TOKENS_SQL = """
WITH t AS (
  SELECT drop_file, line_no,
         CASE WHEN length(line) > 0 AND length(rtrim(line)) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(line), ' ') END AS toks
  FROM stream_lines)
SELECT drop_file, line_no, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS position, unnest(toks) AS word
FROM t
"""

# Occurrences of each token per file.
WORD_COUNTS_BY_FILE_SQL = f"""
SELECT drop_file, word, CAST(COUNT(*) AS BIGINT) AS n FROM ({STREAM_TOKENS_SQL}) GROUP BY drop_file, word
"""

# A session ends where the user's next event comes 30 minutes later or more.
EVENT_SESSIONS_SQL = """
WITH once AS (SELECT DISTINCT event_id, user_id, ts::TIMESTAMP AS ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
steps AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, TRUE) AS starts FROM once WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM steps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, session
"""
