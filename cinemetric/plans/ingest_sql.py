"""DuckDB SQL stating what the ingest jobs return, over views ``movies``,
``ratings``, ``tags`` and ``drop_lines``."""

from cinemetric.operators.catalog_sql import CLEAN_CATALOG_SQL, _trim
from cinemetric.sources.delivery_sql import (PARSE_MOVIE_LINES_SQL, PARSE_RATING_LINES_SQL,
                                             PARSE_TAG_LINES_SQL)

_FIELDS = "name, description, duration, issue, shoot, language, genres, actors, directors"

INGEST_DROP_SQL = f"""
WITH k AS (SELECT line_id, file, CASE regexp_extract(file, '[^/]*$', 0)
             WHEN 'movies.csv' THEN 'movies' WHEN 'ratings.csv' THEN 'ratings'
             WHEN 'tags.csv' THEN 'tags' END AS kind FROM drop_lines),
acc AS (SELECT line_id FROM ({PARSE_MOVIE_LINES_SQL})
        UNION ALL SELECT line_id FROM ({PARSE_RATING_LINES_SQL})
        UNION ALL SELECT line_id FROM ({PARSE_TAG_LINES_SQL}))
SELECT file, kind, count(*) AS lines,
       count(*) FILTER (WHERE line_id IN (SELECT line_id FROM acc)) AS accepted,
       count(*) FILTER (WHERE line_id NOT IN (SELECT line_id FROM acc)) AS rejected
FROM k WHERE kind IS NOT NULL GROUP BY file, kind
"""

MERGE_MOVIE_DROP_SQL = f"""
WITH p AS ({PARSE_MOVIE_LINES_SQL}),
pl AS (SELECT p.*, d.file, d.line_no FROM p JOIN drop_lines d USING (line_id)),
latest AS (SELECT mid, {_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY file DESC, line_no DESC) AS rn FROM pl)
  WHERE rn = 1),
c AS ({CLEAN_CATALOG_SQL})
SELECT * FROM latest
UNION ALL SELECT * FROM c WHERE mid NOT IN (SELECT mid FROM latest)
"""

APPEND_RATING_DROP_SQL = f"""
SELECT uid, mid, score, timestamp FROM ratings
UNION ALL SELECT uid, mid, score, timestamp FROM ({PARSE_RATING_LINES_SQL})
"""

APPEND_TAG_DROP_SQL = f"""
SELECT uid, mid, tag, timestamp FROM tags
UNION ALL SELECT uid, mid, tag, timestamp FROM ({PARSE_TAG_LINES_SQL})
"""

REFRESH_STATISTICS_INCREMENTAL_SQL = f"""
SELECT mid, count(*) AS count, avg(score) AS avgScore FROM ({APPEND_RATING_DROP_SQL}) GROUP BY mid
"""

REFRESH_SEARCH_DOCUMENTS_SQL = f"""
WITH nt AS ({PARSE_TAG_LINES_SQL}),
changed AS (SELECT mid FROM ({PARSE_MOVIE_LINES_SQL}) UNION SELECT mid FROM nt),
m AS ({MERGE_MOVIE_DROP_SQL}),
t AS (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM (
        SELECT mid, {_trim('tag')} AS tag FROM tags UNION ALL SELECT mid, tag FROM nt)
      GROUP BY mid)
SELECT m.*, t.tags FROM m LEFT JOIN t USING (mid) WHERE m.mid IN (SELECT mid FROM changed)
"""
