"""DuckDB SQL stating what the content queries return, over views ``tags``
and ``movies``."""

from cinemetric.operators.catalog_sql import CLEAN_CATALOG_SQL, _trim

TAG_TFIDF_SQL = f"""
WITH t AS (SELECT mid, lower({_trim('tag')}) AS term FROM tags),
tf AS (SELECT mid, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY mid, term),
n AS (SELECT count(DISTINCT mid) AS n FROM tf),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT tf.mid, tf.term, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS raw
        FROM tf JOIN df USING (term) CROSS JOIN n),
nz AS (SELECT * FROM raw WHERE raw <> 0),
nrm AS (SELECT mid, sqrt(sum(raw * raw)) AS nrm FROM nz GROUP BY mid)
SELECT mid, term, raw / nrm AS weight FROM nz JOIN nrm USING (mid) WHERE nrm > 0
"""


def _similar(weights_sql: str) -> str:
    return f"""
WITH w AS ({weights_sql}),
p AS (SELECT a.mid, b.mid AS other_mid, round(sum(a.weight * b.weight), 6) AS score
      FROM w a JOIN w b ON a.term = b.term AND a.mid <> b.mid GROUP BY a.mid, b.mid),
r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY score DESC, other_mid) AS rank
      FROM p WHERE score > 0.6)
SELECT mid, CAST(rank AS INTEGER) AS rank, other_mid, score FROM r WHERE rank <= 20
"""


CONTENT_SIMILAR_MOVIES_SQL = _similar(TAG_TFIDF_SQL)

_META_PIECES = " UNION ALL ".join(
    f"SELECT mid, '{p}' || lower({_trim('x')}) AS term, {_trim('x')} AS raw "
    f"FROM c, unnest(string_split({f}, '|')) AS u(x)"
    for f, p in (("genres", "g:"), ("actors", "a:"), ("directors", "d:")))

METADATA_TFIDF_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL}),
tf AS (SELECT DISTINCT mid, term, 1 AS tf FROM ({_META_PIECES}) WHERE raw <> ''),
n AS (SELECT count(DISTINCT mid) AS n FROM tf),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT tf.mid, tf.term, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS raw
        FROM tf JOIN df USING (term) CROSS JOIN n),
nz AS (SELECT * FROM raw WHERE raw <> 0),
nrm AS (SELECT mid, sqrt(sum(raw * raw)) AS nrm FROM nz GROUP BY mid)
SELECT mid, term, raw / nrm AS weight FROM nz JOIN nrm USING (mid) WHERE nrm > 0
"""

METADATA_SIMILAR_MOVIES_SQL = _similar(METADATA_TFIDF_SQL)
