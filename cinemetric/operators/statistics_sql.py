"""DuckDB SQL stating what each statistics query returns, over views named
after the tables (``movies``, ``ratings``).  Tests compare the Spark
operators with these statements."""

from cinemetric import GENRES

_GENRE_VALUES = ", ".join(f"('{g}')" for g in GENRES)

POPULAR_MOVIES_SQL = """
SELECT mid, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, mid) AS INTEGER) AS rank
FROM ratings GROUP BY mid
"""

POPULAR_MOVIES_BY_MONTH_SQL = """
SELECT CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS yearMonth,
       mid, count(*) AS count
FROM ratings GROUP BY 1, 2
"""

AVERAGE_MOVIE_SCORES_SQL = "SELECT mid, avg(score) AS avgScore FROM ratings GROUP BY mid"

GENRE_MEMBERSHIP_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES})
SELECT DISTINCT g.genre, m.mid
FROM movies m JOIN g ON contains(lower(m.genres), lower(g.genre))
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES}),
mem AS (SELECT DISTINCT g.genre, m.mid FROM movies m
        JOIN g ON contains(lower(m.genres), lower(g.genre))),
av AS (SELECT mid, avg(score) AS score FROM ratings GROUP BY mid),
s AS (SELECT genre, mid, score,
             row_number() OVER (PARTITION BY genre ORDER BY score DESC, mid) AS rank
      FROM mem JOIN av USING (mid))
SELECT genre, CAST(rank AS INTEGER) AS rank, mid, score FROM s WHERE rank <= 10
"""

RATING_ACTIVITY_BY_USER_SQL = """
SELECT uid, count(*) AS ratings, count(DISTINCT mid) AS movies, avg(score) AS avgScore,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT strftime(make_timestamp(timestamp * 1000000), '%Y%m')) AS active_months
FROM ratings GROUP BY uid
"""

GENRE_TRENDS_BY_MONTH_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES}),
mem AS (SELECT DISTINCT g.genre, m.mid FROM movies m
        JOIN g ON contains(lower(m.genres), lower(g.genre)))
SELECT CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS yearMonth, genre,
       count(*) AS count, count(DISTINCT uid) AS raters, avg(score) AS avgScore
FROM ratings JOIN mem USING (mid) GROUP BY 1, 2
"""
