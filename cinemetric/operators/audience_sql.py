"""DuckDB SQL stating the exact results of the audience queries, over views
``ratings``, ``movies`` and ``user_profiles``."""

from cinemetric.operators.catalog_sql import _trim

_FANS = "SELECT DISTINCT uid, mid FROM ratings WHERE score >= 3.5 AND NOT isnan(score)"

CO_LIKED_MOVIES_SQL = f"""
WITH f AS ({_FANS}),
n AS (SELECT mid, count(*) AS fans FROM f GROUP BY mid),
p AS (SELECT a.mid, b.mid AS other_mid, count(*) AS shared FROM f a JOIN f b USING (uid)
      WHERE a.mid <> b.mid GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT p.*, round(shared / sqrt(CAST(x.fans AS DOUBLE) * y.fans), 6) AS score
      FROM p JOIN n x ON x.mid = p.mid JOIN n y ON y.mid = other_mid)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY score DESC, other_mid) AS INTEGER) AS rank,
       other_mid, shared, score
FROM s QUALIFY rank <= 20
"""

DEMOGRAPHIC_RECS_SQL = f"""
WITH m AS (SELECT DISTINCT uid, lower({_trim('gender')}) AS gender, floor(birth_year / 10) AS decade
           FROM user_profiles WHERE gender IS NOT NULL AND birth_year IS NOT NULL),
f AS (SELECT gender, decade, mid, count(*) AS fans FROM ({_FANS}) JOIN m USING (uid)
      WHERE mid IN (SELECT mid FROM movies) GROUP BY ALL)
SELECT m.uid, CAST(row_number() OVER (PARTITION BY m.uid ORDER BY fans DESC, f.mid) AS INTEGER) AS rank,
       f.mid, fans
FROM m JOIN f USING (gender, decade)
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = m.uid AND r.mid = f.mid)
QUALIFY rank <= 20
"""
