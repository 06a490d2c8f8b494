"""Movies: normalising nested records into a movie table and link tables, and the
rating and co-occurrence queries over them.

Rows sharing an ``imdb_id`` are copies, so "distinct movies" keeps one row per id.
List columns are exploded with their positions; pairs of co-starring actors are
built inside each movie's own actor list (no self-join), so the only shuffle is the
pair count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import decade
from quarry.operators.relate import array_pairs
from quarry.sources import schemas
from quarry.sources.readers import read_table, scan_jsonl
from quarry.sources.sinks import sink_table

LINK_KINDS = {"genre": "genres", "actor": "actors", "director": "directors"}


def distinct_movies(movies: DataFrame) -> DataFrame:
    return movies.dropDuplicates(["imdb_id"])


def movie_table(movies: DataFrame) -> DataFrame:
    """One row per movie, with its first listed country (NULL for a NULL or empty list)."""
    return distinct_movies(movies).select(
        "imdb_id", "title", "year", "rating", F.try_element_at("country", F.lit(1)).alias("country")
    )


def link_table(movies: DataFrame, kind: str) -> DataFrame:
    """``(imdb_id, position, name)`` for one list column, in list order."""
    col = LINK_KINDS[kind]
    return distinct_movies(movies).select("imdb_id", F.posexplode(col).alias("position", "name")).select(
        "imdb_id", F.col("position").cast("int"), "name"
    )


def movie_links(movies: DataFrame) -> DataFrame:
    """Genre, actor and director links as one long table ``(imdb_id, kind, position, name)``,
    produced by a single scan: the three lists are tagged and exploded together."""
    d = distinct_movies(movies)

    def tag(kind: str, col: str):
        def entry(x, i):
            return F.struct(F.lit(kind).alias("kind"), i.alias("position"), x.alias("name"))

        return F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")), entry)

    tagged = F.concat(*[tag(kind, col) for kind, col in LINK_KINDS.items()])
    return d.select("imdb_id", F.explode(tagged).alias("l")).select(
        "imdb_id", "l.kind", F.col("l.position").cast("int").alias("position"), "l.name"
    )


def normalize_job(spark: SparkSession, movies_path: str, output_dir: str) -> DataFrame:
    """Read JSON Lines with a declared schema and write the movie, genre, actor and
    director tables (replacing earlier versions) below ``output_dir``; returns the
    movie table as written."""
    return normalize(scan_jsonl(spark, movies_path, schemas.MOVIES), output_dir)


def links_job(spark: SparkSession, movies: DataFrame, output_dir: str) -> DataFrame:
    """Write the three link tables below ``output_dir`` (replacing earlier versions)
    and return them as one long table read back."""
    for kind in LINK_KINDS:
        sink_table(link_table(movies, kind), f"{output_dir}/{kind}s")
    parts = [
        spark.read.parquet(f"{output_dir}/{kind}s").select("imdb_id", F.lit(kind).alias("kind"), "position", "name")
        for kind in LINK_KINDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_decade(movies: DataFrame) -> DataFrame:
    d = distinct_movies(movies)
    return d.groupBy(decade("year").alias("decade")).agg(F.count("*").alias("n_movies"))


def top_genres(movies: DataFrame, country: str = "USA", k: int = 5) -> DataFrame:
    """Genres by mean rating among movies whose first country is ``country``; a movie
    without genres counts under a NULL genre, and a genre listed twice counts twice."""
    d = distinct_movies(movies).where(F.try_element_at("country", F.lit(1)) == F.lit(country))
    g = d.select("imdb_id", "rating", F.explode_outer("genres").alias("genre"))
    out = g.groupBy("genre").agg(F.avg("rating").alias("avg_rating"))
    return out.orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("genre")).limit(k)


def most_listed_director(movies: DataFrame):
    """The director on the most distinct movies, ties to the smallest name, as a
    scalar subquery."""
    d = distinct_movies(movies).select("imdb_id", F.explode(F.array_distinct("directors")).alias("director"))
    counts = d.groupBy("director").agg(F.count("*").alias("n"))
    return counts.where(F.col("director").isNotNull()).orderBy(F.desc("n"), F.asc("director")).limit(1).select("director").scalar()


def director_actors(movies: DataFrame, director: str | None = None, k: int = 10) -> DataFrame:
    """A director's most frequent actors over distinct movies; an actor counts once
    per movie."""
    who = F.lit(director) if director is not None else most_listed_director(movies)
    d = distinct_movies(movies).where(F.array_contains("directors", who))
    a = d.select("imdb_id", F.explode(F.array_distinct("actors")).alias("actor")).where(F.col("actor").isNotNull())
    out = a.groupBy("actor").agg(F.count("*").alias("n_movies"))
    return out.orderBy(F.desc("n_movies"), F.asc("actor")).limit(k)


def top_directors(movies: DataFrame, years: tuple[int, int] = (1980, 2010), min_n: int = 2, k: int = 10) -> DataFrame:
    d = distinct_movies(movies).where(F.col("year").between(years[0], years[1]))
    rows = d.select("imdb_id", "rating", F.explode(F.array_distinct("directors")).alias("director"))
    out = rows.groupBy("director").agg(F.avg("rating").alias("avg_rating"), F.count("*").alias("n_movies"))
    out = out.where(F.col("n_movies") >= F.lit(min_n))
    return out.orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("director")).limit(k)


def costar_pairs(movies: DataFrame, above: float = 9.0, min_n: int = 1, k: int = 10) -> DataFrame:
    """Actor pairs by number of shared movies rated strictly above ``above``."""
    d = distinct_movies(movies).where(F.col("rating") > F.lit(above))
    pairs = d.select(F.explode(array_pairs("actors")).alias("p")).select(
        F.col("p.a").alias("actor_a"), F.col("p.b").alias("actor_b")
    )
    out = pairs.groupBy("actor_a", "actor_b").agg(F.count("*").alias("n_movies"))
    out = out.where(F.col("n_movies") >= F.lit(min_n))
    return out.orderBy(F.desc("n_movies"), F.asc("actor_a"), F.asc("actor_b")).limit(k)


def top_genre_directors(movies: DataFrame, genre: str = "Drama", k: int = 10) -> DataFrame:
    d = distinct_movies(movies).where(F.array_contains("genres", F.lit(genre)))
    rows = d.select("rating", F.explode(F.array_distinct("directors")).alias("director"))
    out = rows.groupBy("director").agg(F.avg("rating").alias("avg_rating"))
    return out.orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("director")).limit(k)


# ---------------------------------------------------------------- table runners


def _m(spark, base):
    return read_table(spark, base, "movies")


def normalize(movies: DataFrame, output_dir: str) -> DataFrame:
    """Write the movie table and the three link tables below ``output_dir``, replacing
    earlier versions; returns the movie table as written."""
    for kind in LINK_KINDS:
        sink_table(link_table(movies, kind), f"{output_dir}/{kind}s")
    return sink_table(movie_table(movies), f"{output_dir}/movies")


def run_movies_normalize(spark, base):
    from quarry.session import work_path

    return normalize(_m(spark, base), work_path(spark, "movies-normalized"))


def run_movie_links(spark, base):
    from quarry.session import work_path

    return links_job(spark, _m(spark, base), work_path(spark, "movie-links"))


def run_movies_per_decade(spark, base):
    return per_decade(_m(spark, base))


def run_movies_top_genres(spark, base):
    return top_genres(_m(spark, base))


def run_movies_director_actors(spark, base):
    return director_actors(_m(spark, base))


def run_movies_top_directors(spark, base):
    return top_directors(_m(spark, base))


def run_movies_costar_pairs(spark, base):
    return costar_pairs(_m(spark, base))


def run_movies_top_genre_directors(spark, base):
    return top_genre_directors(_m(spark, base))
