"""DuckDB SQL stating what the delivered-line parsers return, over a view
``drop_lines``.  A field is an integer when, trimmed of code points <= 32, it
is an optional sign and digits within 32 bits; a number when it is an
optional sign, digits with optional fraction and exponent, and finite."""


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int(c: str) -> str:
    t = _trim(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({t} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN TRY_CAST({t} AS BIGINT) END)")


def _num(c: str) -> str:
    t = _trim(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _kind_filter(name: str) -> str:
    return f"regexp_extract(file, '[^/]*$', 0) = '{name}'"


_MOVIE_NAMES = ("name", "description", "duration", "issue", "shoot", "language",
                "genres", "actors", "directors")

PARSE_MOVIE_LINES_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, '^') AS f FROM drop_lines
           WHERE {_kind_filter('movies.csv')})
SELECT line_id, {_int('f[1]')} AS mid,
       {', '.join(f"{_trim(f'f[{i + 2}]')} AS {n}" for i, n in enumerate(_MOVIE_NAMES))}
FROM s WHERE len(f) >= 10 AND {_int('f[1]')} IS NOT NULL
"""

PARSE_RATING_LINES_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, ',') AS f FROM drop_lines
           WHERE {_kind_filter('ratings.csv')} ),
p AS (SELECT line_id, len(f) >= 4 AS ok,
             CASE WHEN len(f) >= 4 THEN {_int('f[1]')} END AS uid,
             CASE WHEN len(f) >= 4 THEN {_int('f[2]')} END AS mid,
             CASE WHEN len(f) >= 4 THEN {_num('f[3]')} END AS score,
             CASE WHEN len(f) >= 4 THEN {_int('f[4]')} END AS timestamp FROM s)
SELECT line_id, uid, mid, score, timestamp FROM p
WHERE ok AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND timestamp IS NOT NULL
"""

PARSE_TAG_LINES_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, ',') AS f FROM drop_lines
           WHERE {_kind_filter('tags.csv')}),
p AS (SELECT line_id, len(f) >= 4 AS ok,
             CASE WHEN len(f) >= 4 THEN {_int('f[1]')} END AS uid,
             CASE WHEN len(f) >= 4 THEN {_int('f[2]')} END AS mid,
             CASE WHEN len(f) >= 4 THEN {_trim('f[3]')} END AS tag,
             CASE WHEN len(f) >= 4 THEN {_int('f[4]')} END AS timestamp FROM s)
SELECT line_id, uid, mid, tag, timestamp FROM p
WHERE ok AND uid IS NOT NULL AND mid IS NOT NULL AND timestamp IS NOT NULL
"""

REJECTED_DROP_LINES_SQL = f"""
WITH k AS (SELECT *, CASE regexp_extract(file, '[^/]*$', 0)
             WHEN 'movies.csv' THEN 'movies' WHEN 'ratings.csv' THEN 'ratings'
             WHEN 'tags.csv' THEN 'tags' END AS kind FROM drop_lines),
acc AS (SELECT line_id FROM ({PARSE_MOVIE_LINES_SQL})
        UNION ALL SELECT line_id FROM ({PARSE_RATING_LINES_SQL})
        UNION ALL SELECT line_id FROM ({PARSE_TAG_LINES_SQL}))
SELECT line_id, file, line_no, line, kind,
       CASE WHEN len(string_split(line, CASE kind WHEN 'movies' THEN '^' ELSE ',' END))
                 < CASE kind WHEN 'movies' THEN 10 ELSE 4 END
            THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM k WHERE kind IS NOT NULL AND line_id NOT IN (SELECT line_id FROM acc)
"""
