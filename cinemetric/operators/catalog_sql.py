"""DuckDB SQL stating what the catalog queries return, over views named after
the tables.  Trimming removes leading and trailing code points <= 32."""

_FIELDS = ("name", "description", "duration", "issue", "shoot", "language",
           "genres", "actors", "directors")


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_TRIMMED = ", ".join(f"{_trim(f)} AS {f}" for f in _FIELDS)
_ORDER = ", ".join(f"{f} NULLS FIRST" for f in _FIELDS)
_COLS = ", ".join(_FIELDS)

CLEAN_CATALOG_SQL = f"""
WITH t AS (SELECT mid, {_TRIMMED} FROM movies),
r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY {_ORDER}) AS rn FROM t)
SELECT mid, {_COLS} FROM r WHERE rn = 1
"""

CATALOG_KEY_CONFLICTS_SQL = f"""
WITH t AS (SELECT mid, {_TRIMMED} FROM movies)
SELECT mid, count(*) AS rows, count(DISTINCT ({_COLS})) AS versions
FROM t GROUP BY mid HAVING count(*) > 1
"""

MOVIE_TAG_STRINGS_SQL = f"""
SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags
FROM (SELECT mid, {_trim('tag')} AS tag FROM tags) GROUP BY mid
"""

MOVIES_WITH_TAGS_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL}), g AS ({MOVIE_TAG_STRINGS_SQL})
SELECT c.*, g.tags FROM c LEFT JOIN g USING (mid)
"""

MOVIES_WITH_STATS_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL}), g AS ({MOVIE_TAG_STRINGS_SQL}),
s AS (SELECT mid, count(*) AS n, avg(score) AS a FROM ratings GROUP BY mid)
SELECT c.mid, c.name, coalesce(s.n, 0) AS count, s.a AS avgScore, g.tags
FROM c LEFT JOIN s USING (mid) LEFT JOIN g USING (mid)
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'ratings' AS source, 'movie' AS kind, mid AS id, count(*) AS rows FROM ratings
 WHERE mid NOT IN (SELECT mid FROM movies) GROUP BY mid
UNION ALL
SELECT 'ratings', 'user', uid, count(*) FROM ratings
 WHERE uid NOT IN (SELECT uid FROM users) GROUP BY uid
UNION ALL
SELECT 'tags', 'movie', mid, count(*) FROM tags
 WHERE mid NOT IN (SELECT mid FROM movies) GROUP BY mid
UNION ALL
SELECT 'tags', 'user', uid, count(*) FROM tags
 WHERE uid NOT IN (SELECT uid FROM users) GROUP BY uid
"""

REPEATED_RATINGS_SQL = """
SELECT uid, mid, count(*) AS n, count(DISTINCT score) AS distinct_scores,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       max(score) FILTER (WHERE timestamp = lt) AS last_score
FROM (SELECT *, max(timestamp) OVER (PARTITION BY uid, mid) AS lt FROM ratings)
GROUP BY uid, mid HAVING count(*) > 1
"""
