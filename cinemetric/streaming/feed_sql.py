"""DuckDB SQL stating the final results of the feed jobs, over a view
``rating_log`` (and ``movies``, ``ratings`` where named)."""

from cinemetric.operators.statistics_sql import GENRE_TOP_MOVIES_SQL
from cinemetric.sources.delivery_sql import _int, _num


_PARSED = f"""
SELECT seq, arrived, line, f,
       CASE WHEN len(f) >= 4 THEN {_int('f[1]')} END AS uid,
       CASE WHEN len(f) >= 4 THEN {_int('f[2]')} END AS mid,
       CASE WHEN len(f) >= 4 THEN {_num('f[3]')} END AS score,
       CASE WHEN len(f) >= 4 THEN {_int('f[4]')} END AS timestamp
FROM (SELECT *, string_split(line, '|') AS f FROM rating_log)
"""

_ACCEPTED = f"""SELECT * FROM ({_PARSED})
WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND timestamp IS NOT NULL"""

STREAM_RATING_INGEST_SQL = f"""
SELECT min(seq) AS seq, arg_min(arrived, seq) AS arrived, uid, mid, score, timestamp
FROM ({_ACCEPTED}) GROUP BY uid, mid, score, timestamp
"""

BAD_RATING_MESSAGES_SQL = f"""
SELECT seq, arrived, line,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM ({_PARSED})
WHERE uid IS NULL OR mid IS NULL OR score IS NULL OR timestamp IS NULL
"""

_DISTINCT = f"SELECT DISTINCT uid, mid, score, timestamp FROM ({_ACCEPTED})"

AVERAGE_SCORES_STREAM_SQL = f"""
SELECT mid, count(*) AS count, avg(score) AS avgScore FROM ({_DISTINCT}) GROUP BY mid
"""

MONTHLY_POPULARITY_STREAM_SQL = f"""
SELECT CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS yearMonth,
       mid, count(*) AS count
FROM ({_DISTINCT}) GROUP BY 1, 2
"""

RECENT_RATINGS_STREAM_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY uid
             ORDER BY timestamp DESC, mid, score DESC) AS rank FROM ({_DISTINCT}))
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score, timestamp FROM r WHERE rank <= 20
"""


def _with_feed(sql: str) -> str:
    return sql.replace("FROM ratings", "FROM all_ratings")


GENRE_TOP_MOVIES_LIVE_SQL = "WITH all_ratings AS (SELECT uid, mid, score, timestamp FROM ratings " \
    f"UNION ALL {_DISTINCT}) " + _with_feed(GENRE_TOP_MOVIES_SQL).replace("WITH g(genre)", ", g(genre)", 1)
