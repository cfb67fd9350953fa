"""Reference SQL (DuckDB dialect) for the feed-order reports."""

from yardline.plans.schema import RAW_COLUMNS

_CONTENT = [c for c in RAW_COLUMNS if c != "line_no"]

# Lines equal in every field to the line just before them.
REPEATED_RAW_LINES_SQL = (
    "WITH n AS (SELECT *, row_number() OVER (ORDER BY line_no) AS rn FROM raw_plays)\n"
    "SELECT CAST(a.line_no AS BIGINT) AS row_id, CAST(b.line_no AS BIGINT) AS previous_row_id\n"
    "FROM n a JOIN n b ON a.rn = b.rn + 1\nWHERE "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _CONTENT)
)

# Lines dated before the latest valid date of all earlier lines.
LATE_RAW_LINES_SQL = """
WITH d AS (SELECT line_no, CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN game_date END AS gd
           FROM raw_plays),
m AS (SELECT line_no, gd, max(gd) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT CAST(line_no AS BIGINT) AS row_id, gd AS game_date, before AS latest_before FROM m WHERE gd < before
"""
