"""Web-page jobs over a table of pages ``(page_id, ..., html)``: titles, matching link
counts, infobox fields, section headings, classed key-value tables and every table
as expanded grid cells.

Each job parses a page once, on executors, through a vectorised UDF over the
standard library's HTML parser; everything after extraction (regex filters, explodes,
maps) is built-in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import html as H
from quarry.operators.graph import link_rank
from quarry.session import cut_lineage, work_path
from quarry.sources.readers import read_table
from quarry.sources.sinks import sink_table

cloudpickle.register_pickle_by_value(H)

CELL_TYPE = "array<struct<table_no:int,row_no:int,col_no:int,is_header:boolean,text:string>>"


def _title(col):
    def batch(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: H.title(H.parse(h)))

    return F.pandas_udf(batch, "string")(col)


def _hrefs(col):
    def batch(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: H.hrefs(H.parse(h)))

    return F.pandas_udf(batch, "array<string>")(col)


def _headings(col):
    def batch(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: H.headings(H.parse(h)))

    return F.pandas_udf(batch, "array<string>")(col)


def _infobox_udf(css_class: str, row: int, tag: str):
    def infobox(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: H.infobox_field(H.parse(h), css_class, row, tag))

    return F.pandas_udf(infobox, "string")


def _key_values_udf(css_class: str):
    def kv(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: [{"key": k, "value": v} for k, v in H.key_values(H.parse(h), css_class)])

    return F.pandas_udf(kv, "array<struct<key:string,value:string>>")


def _cells(col):
    def batch(pages: pd.Series) -> pd.Series:
        def cells(h):
            return [
                {"table_no": t, "row_no": r, "col_no": c, "is_header": hd, "text": x}
                for t, r, c, hd, x in H.table_cells(H.parse(h))
            ]

        return pages.map(cells)

    return F.pandas_udf(batch, CELL_TYPE)(col)


def html_titles(pages: DataFrame) -> DataFrame:
    """Entity-decoded text of each page's first ``<title>``; NULL without one."""
    return pages.select("page_id", _title("html").alias("title"))


def html_link_counts(pages: DataFrame, pattern: str = "^/wiki") -> DataFrame:
    """Anchors per page whose (decoded) ``href`` contains a match of ``pattern``."""
    hrefs = _hrefs("html")
    n = F.size(F.filter(hrefs, lambda h: h.rlike(pattern)))
    return pages.select("page_id", n.cast("bigint").alias("n_links"))


def html_infobox_field(pages: DataFrame, css_class: str = "infobox vcard", row: int = 1, tag: str = "i") -> DataFrame:
    return pages.select("page_id", _infobox_udf(css_class, row, tag)("html").alias("value"))


def html_headings(pages: DataFrame, as_json: bool = False) -> DataFrame:
    """Text of the first span of each ``h2`` that has one, in page order; an array, or
    JSON text with ``as_json``."""
    h = _headings("html")
    return pages.select("page_id", (F.to_json(h) if as_json else h).alias("headings"))


def html_key_values(pages: DataFrame, css_class: str = "toccolours", as_json: bool = False) -> DataFrame:
    """Key-value map of a classed table (later rows win for a repeated key); a map, or
    JSON text with ``as_json``."""
    pairs = F.map_from_entries(_key_values_udf(css_class)("html"))
    return pages.select("page_id", (F.to_json(pairs) if as_json else pairs).alias("pairs"))


def html_tables(pages: DataFrame) -> DataFrame:
    """Every table of every page as grid cells, spans expanded."""
    return pages.select("page_id", F.explode(_cells("html")).alias("c")).select(
        "page_id", "c.table_no", "c.row_no", "c.col_no", "c.is_header", "c.text"
    )


def table_frame(cells: DataFrame, table_no: int = 0, header_rows: int = 1, drop_last_rows: int = 0, drop_last_cols: int = 0) -> DataFrame:
    """One table of each page as rows: the first ``header_rows`` grid rows are headers
    (the top header level names the columns), trailing rows and columns can be
    dropped.  Returns long cells ``(page_id, row_no, col_no, column, text)`` for the
    kept body, with ``column`` the header text of that column."""
    t = cells.where(F.col("table_no") == F.lit(table_no))
    dims = t.groupBy("page_id").agg(F.max("row_no").alias("max_row"), F.max("col_no").alias("max_col"))
    heads = t.where(F.col("row_no") == 0).select("page_id", "col_no", F.col("text").alias("column"))
    body = t.join(dims, "page_id").where(
        (F.col("row_no") >= F.lit(header_rows))
        & (F.col("row_no") <= F.col("max_row") - F.lit(drop_last_rows))
        & (F.col("col_no") <= F.col("max_col") - F.lit(drop_last_cols))
    )
    return body.join(heads, ["page_id", "col_no"], "left").select("page_id", "row_no", "col_no", "column", "text")


def film_actor_counts(pages: DataFrame, actor_column: str = "Actor", film_column: str = "Film") -> DataFrame:
    """Film-list pages: take each page's first table without its two header rows, its
    last row and its last six columns, stack the pages, and count films per actor.
    Columns: ``actor, n_films, n_actors`` (the number of distinct actors, repeated).

    The parsed cells feed three branches (sizes, header names, body), so they are
    materialised once instead of parsing every page three times; the per-actor table
    is materialised too, and its row count gives ``n_actors``."""
    cells = cut_lineage(html_tables(pages))
    body = table_frame(cells, header_rows=2, drop_last_rows=1, drop_last_cols=6)
    actors = body.where(F.col("column") == actor_column).select("page_id", "row_no", F.col("text").alias("actor"))
    films = body.where(F.col("column") == film_column).select("page_id", "row_no", F.col("text").alias("film"))
    rows = actors.join(films, ["page_id", "row_no"], "left")
    per_actor = cut_lineage(rows.groupBy("actor").agg(F.count("*").alias("n_films")))
    return per_actor.select("actor", "n_films", F.lit(per_actor.count()).alias("n_actors"))


# ---------------------------------------------------------------- articles and their links

WIKI = "https://wiki.example.org"


def _article(col):
    def batch(pages: pd.Series) -> pd.DataFrame:
        def read(page):
            root = H.parse(page)
            return (
                H.title(root),
                H.infobox_field(root, "infobox vcard"),
                H.headings(root),
                dict(H.key_values(root, "toccolours")),
                H.hrefs(root),
            )

        return pd.DataFrame([read(page) for page in pages], columns=["title", "native_name", "headings", "facts", "hrefs"])

    schema = "title string, native_name string, headings array<string>, facts map<string,string>, hrefs array<string>"
    return F.pandas_udf(batch, schema)(col)


def parse_articles(pages: DataFrame) -> DataFrame:
    """Title, native name, headings, facts and link targets of every page that has html, each
    page parsed once."""
    parsed = pages.where("html is not null").select("page_id", _article("html").alias("article"))
    return parsed.select("page_id", "article.*")


def resolve_links(hrefs: DataFrame, pages: DataFrame, site: str = WIKI) -> DataFrame:
    """The links between pages as ``source`` and ``target`` page ids, each pair once.

    ``hrefs`` has page_id and hrefs.  A target is a path on ``site``, without what follows its
    first ``#`` or ``?``; it names the page whose url is exactly ``site`` and that path.  Targets
    that are no page, and links of a page to itself, are left out.  A page to which very many
    others link makes a skewed join key, which adaptive execution splits."""
    path = F.regexp_extract("href", "^[^#?]*", 0)
    named = hrefs.select(F.col("page_id").alias("source"), F.explode(F.array_distinct("hrefs")).alias("href"))
    named = named.select("source", F.concat(F.lit(site), path).alias("url")).distinct()
    targets = pages.select("url", F.col("page_id").alias("target"))
    return named.join(targets, "url").where("source != target").select("source", "target")


def ingest_articles(pages: DataFrame, path: str, site: str = WIKI) -> DataFrame:
    """Write three tables below ``path`` and return the first: ``articles``, one row per page
    with html and its number of links to other pages; ``links``, one row per linking and linked
    page; ``without_html``, the pages set aside.

    The parsed pages are written first, and both tables are made from them."""
    sink_table(pages.where("html is null").drop("html"), f"{path}/without_html")
    parsed = sink_table(parse_articles(pages), f"{path}/parsed")
    links = sink_table(resolve_links(parsed, pages, site), f"{path}/links")
    n_links = links.groupBy(F.col("source").alias("page_id")).agg(F.count("*").alias("n_links"))
    articles = parsed.drop("hrefs").join(n_links, "page_id", "left").fillna(0, ["n_links"])
    return sink_table(articles, f"{path}/articles")


def rank_articles(pages: DataFrame, damping: float = 0.85, site: str = WIKI) -> DataFrame:
    """Every page with the number of pages linking to it and its rank among all, highest first.
    Pages without html take part without links of their own."""
    hrefs = pages.where("html is not null").select("page_id", _hrefs("html").alias("hrefs"))
    ranks = link_rank(pages.select("page_id"), cut_lineage(resolve_links(hrefs, pages, site)), damping)
    return ranks.orderBy(F.desc("rank"), "page_id")


# ---------------------------------------------------------------- table runners


def _p(spark, base):
    return read_table(spark, base, "pages")


def run_html_titles(spark, base):
    return html_titles(_p(spark, base))


def run_html_link_counts(spark, base):
    return html_link_counts(_p(spark, base))


def run_html_infobox_field(spark, base):
    return html_infobox_field(_p(spark, base))


def run_html_headings(spark, base):
    return html_headings(_p(spark, base))


def run_html_key_values(spark, base):
    return html_key_values(_p(spark, base))


def run_html_tables(spark, base):
    return html_tables(_p(spark, base))


def run_articles_ingest(spark, base):
    """Write the article and link tables to a fresh work folder; returns the articles."""
    return ingest_articles(read_table(spark, base, "wiki_pages"), work_path(spark, "articles"))


def run_articles_link_rank(spark, base):
    return rank_articles(read_table(spark, base, "wiki_pages"))
