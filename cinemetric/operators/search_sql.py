"""DuckDB SQL stating what batch search returns, over views ``search_queries``,
``movies`` and ``tags``.  Words are maximal runs of Unicode letters and digits,
lower-cased."""

from cinemetric.operators.catalog_sql import CLEAN_CATALOG_SQL, MOVIE_TAG_STRINGS_SQL


def _words(c: str) -> str:
    return f"regexp_extract_all(lower(coalesce({c}, '')), '[\\p{{L}}\\p{{Nd}}]+')"


SEARCH_MOVIES_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL}), g AS ({MOVIE_TAG_STRINGS_SQL}),
d AS (SELECT DISTINCT mid, unnest(list_concat({_words('name')}, {_words('genres')},
        {_words('actors')}, {_words('directors')}, {_words('tags')})) AS token
      FROM c LEFT JOIN g USING (mid)),
q AS (SELECT DISTINCT query_id, unnest({_words('text')}) AS token FROM search_queries),
h AS (SELECT query_id, mid, CAST(count(*) AS INTEGER) AS score FROM q JOIN d USING (token)
      GROUP BY query_id, mid),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, mid) AS rank FROM h)
SELECT query_id, CAST(rank AS INTEGER) AS rank, mid, score FROM r WHERE rank <= 20
"""
