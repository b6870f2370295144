"""DuckDB SQL stating the exact result of the popularity lists' evaluation,
over views ``ratings`` and ``movies``."""

POPULAR_LISTS_EVALUATION_SQL = """
WITH h AS (SELECT uid, arg_max(mid, (timestamp, -mid)) AS mid FROM ratings GROUP BY uid
           HAVING count(DISTINCT mid) > 1),
t AS (SELECT * FROM ratings WHERE (uid, mid) NOT IN (SELECT (uid, mid) FROM h)),
c AS (SELECT mid, count(*) AS n FROM t WHERE mid IN (SELECT mid FROM movies) GROUP BY mid),
l AS (SELECT h.uid, c.mid, row_number() OVER (PARTITION BY h.uid ORDER BY n DESC, c.mid) AS rank
      FROM h CROSS JOIN c
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.uid = h.uid AND t.mid = c.mid) QUALIFY rank <= 20)
SELECT 'popular' AS recommender, count(*) AS users, count(rank) / count(*) AS hit_rate,
       avg(coalesce(1 / rank, 0)) AS mrr,
       (SELECT count(DISTINCT mid) FROM l) / (SELECT count(DISTINCT mid) FROM movies) AS coverage
FROM h LEFT JOIN l USING (uid, mid)
"""
