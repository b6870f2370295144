"""DuckDB SQL for cold-start lists, over views ``users``, ``movies`` and ``ratings``."""

from cinemetric.operators.catalog_sql import _trim
from cinemetric.operators.statistics_sql import GENRE_TOP_MOVIES_SQL

COLD_START_RECS_SQL = f"""
WITH gt AS ({GENRE_TOP_MOVIES_SQL}),
p AS (SELECT DISTINCT uid, lower({_trim('g')}) AS g FROM users, unnest(genres) AS u(g) WHERE first),
c AS (SELECT uid, mid, max(score) AS score FROM p JOIN gt ON lower(gt.genre) = p.g
      GROUP BY uid, mid),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rank FROM c)
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score FROM r WHERE rank <= 10
"""
