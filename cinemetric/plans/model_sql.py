"""DuckDB SQL for the exact parts of model evaluation, over a view ``ratings``."""

HOLDOUT_BASELINES_SQL = """
WITH r AS (SELECT *, (31 * CAST(uid AS BIGINT) + 17 * CAST(mid AS BIGINT)) % 101 < 20 AS held
           FROM ratings),
g AS (SELECT avg(score) AS g FROM r WHERE NOT held),
mm AS (SELECT mid, avg(score) AS mm FROM r WHERE NOT held GROUP BY mid),
t AS (SELECT r.score, g.g, coalesce(mm.mm, g.g) AS m FROM r CROSS JOIN g
      LEFT JOIN mm USING (mid) WHERE r.held)
SELECT 'global_mean' AS predictor, count(*) AS n, sqrt(avg((g - score) ^ 2)) AS rmse,
       avg(abs(g - score)) AS mae FROM t
UNION ALL
SELECT 'movie_mean', count(*), sqrt(avg((m - score) ^ 2)), avg(abs(m - score)) FROM t
"""
