"""DuckDB SQL stating what the nightly run returns, over views of the tables
that it reads."""

from cinemetric.operators.catalog_sql import _trim
from cinemetric.plans.ingest_sql import APPEND_RATING_DROP_SQL, APPEND_TAG_DROP_SQL, MERGE_MOVIE_DROP_SQL
from cinemetric.streaming.feed_sql import STREAM_RATING_INGEST_SQL

NIGHTLY_REFRESH_SQL = f"""
WITH m AS ({MERGE_MOVIE_DROP_SQL}),
r AS ({APPEND_RATING_DROP_SQL}
      UNION ALL SELECT uid, mid, score, timestamp FROM ({STREAM_RATING_INGEST_SQL})),
s AS (SELECT mid, count(*) AS n, avg(score) AS a FROM r GROUP BY mid),
t AS (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags
      FROM (SELECT mid, {_trim('tag')} AS tag FROM ({APPEND_TAG_DROP_SQL})) GROUP BY mid)
SELECT m.mid, m.name, coalesce(s.n, 0) AS count, s.a AS avgScore, t.tags
FROM m LEFT JOIN s USING (mid) LEFT JOIN t USING (mid)
"""
