"""Reference SQL (DuckDB dialect) for the movie analyses, over ``movies``."""

_DISTINCT = "dm AS (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY imdb_id) = 1)"

MOVIES_NORMALIZE = f"WITH {_DISTINCT} SELECT imdb_id, title, year, rating, country[1] AS country FROM dm"

MOVIE_LINKS = f"WITH {_DISTINCT} " + " UNION ALL ".join(
    f"SELECT imdb_id, '{kind}' AS kind, CAST(unnest(range(len({col}))) AS INTEGER) AS position, unnest({col}) AS name FROM dm"
    for kind, col in (("genre", "genres"), ("actor", "actors"), ("director", "directors"))
)

MOVIES_PER_DECADE = f"WITH {_DISTINCT} SELECT (year // 10) * 10 AS decade, count(*) AS n_movies FROM dm GROUP BY 1"

MOVIES_TOP_GENRES = f"""
WITH {_DISTINCT},
g AS (
    SELECT imdb_id, rating,
           unnest(CASE WHEN genres IS NULL OR len(genres) = 0 THEN [NULL::VARCHAR] ELSE genres END) AS genre
    FROM dm WHERE country[1] = 'USA'
)
SELECT genre, avg(rating) AS avg_rating FROM g GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 5"""

MOVIES_DIRECTOR_ACTORS = f"""
WITH {_DISTINCT},
dd AS (SELECT imdb_id, unnest(list_distinct(directors)) AS director FROM dm),
top AS (SELECT director FROM dd WHERE director IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, director LIMIT 1),
a AS (SELECT imdb_id, unnest(list_distinct(actors)) AS actor FROM dm WHERE list_contains(directors, (SELECT director FROM top)))
SELECT actor, count(*) AS n_movies FROM a WHERE actor IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

MOVIES_TOP_DIRECTORS = f"""
WITH {_DISTINCT},
r AS (SELECT imdb_id, rating, unnest(list_distinct(directors)) AS director FROM dm WHERE year BETWEEN 1980 AND 2010)
SELECT director, avg(rating) AS avg_rating, count(*) AS n_movies FROM r GROUP BY 1 HAVING count(*) >= 2
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 10"""

MOVIES_COSTAR_PAIRS = f"""
WITH {_DISTINCT},
x AS (SELECT imdb_id, unnest(list_distinct(actors)) AS actor FROM dm WHERE rating > 9)
SELECT x1.actor AS actor_a, x2.actor AS actor_b, count(*) AS n_movies
FROM x x1 JOIN x x2 ON x1.imdb_id = x2.imdb_id AND x1.actor < x2.actor
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"""

MOVIES_TOP_GENRE_DIRECTORS = f"""
WITH {_DISTINCT},
r AS (SELECT rating, unnest(list_distinct(directors)) AS director FROM dm WHERE list_contains(genres, 'Drama'))
SELECT director, avg(rating) AS avg_rating FROM r GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 10"""
