"""DuckDB SQL stating the exact results of the stand-in vector queries, over
a view ``embeddings``."""

_USABLE = ("embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) "
           "OR isinf(x))) = 0")

SIMILAR_MOVIES_FROM_VECTORS_SQL = f"""
WITH v AS (SELECT vec_id AS mid, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE {_USABLE}),
u AS (SELECT * FROM v WHERE list_dot_product(e, e) > 0),
p AS (SELECT a.mid, b.mid AS other_mid, round(list_cosine_similarity(a.e, b.e), 6) AS score
      FROM u a JOIN u b ON a.mid <> b.mid AND len(a.e) = len(b.e))
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY score DESC, other_mid) AS INTEGER)
       AS rank, other_mid, score
FROM p WHERE score > 0.3
"""

USER_RECS_FROM_VECTORS_SQL = f"""
WITH m AS (SELECT vec_id AS mid, CAST(embedding AS DOUBLE[]) AS e FROM embeddings WHERE {_USABLE}),
u AS (SELECT vec_id AS uid, list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * 4) AS e
      FROM embeddings WHERE {_USABLE}),
p AS (SELECT u.uid, m.mid, round(list_dot_product(u.e, m.e), 6) AS score
      FROM u JOIN m ON len(u.e) = len(m.e)),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rank
      FROM p WHERE score > 0.6)
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score FROM r WHERE rank <= 20
"""
