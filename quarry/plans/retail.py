"""Retail invoices: deduplication, shipped-invoice rankings, item sales by stock-code
core, customer revenue segments, catalogue price profiles and data checks.

Conventions shared by every analysis here:

- *deduplicated invoices*: one header per invoice number, the earliest one sent;
- *shipped*: the invoice number does not start with ``C`` (a cancellation);
- *stock-code core*: the first run of five ASCII digits of a code; lines and catalogue
  rows match on equal, non-NULL cores, one joined row per match;
- money is computed in exact decimals and returned as double, so sums do not depend on
  the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import first_digit_run, one_hot
from quarry.operators.clean import dedupe_first
from quarry.operators.rank import with_group_stat, with_row_numbers
from quarry.operators.relate import cooccurring_pairs
from quarry.operators.reshape import exact_quantiles, quantile_cut
from quarry.session import cut_lineage
from quarry.operators.stats import histogram, null_profile
from quarry.sources.readers import read_table, scan_json_document
from quarry.sources import schemas
from quarry.sources.sinks import sink_table

SEGMENTS = ["Q1", "Q2", "Q3", "Q4", "Q5"]
MONEY = "decimal(38,10)"


def is_shipped(invoice_no) -> F.Column:
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return ~c.startswith("C")


def stock_core(code) -> F.Column:
    return first_digit_run(code, 5)


# ---------------------------------------------------------------- deduplication


def dedupe_invoices(invoices: DataFrame) -> DataFrame:
    """One header per invoice number: the row with the earliest ``invoice_date``."""
    return dedupe_first(invoices, ["invoice_no"], ["invoice_date"])


def invoice_summary(invoices: DataFrame) -> DataFrame:
    """Number of invoices, shipped fraction and distinct customers (a NULL customer
    counts as one more value when present)."""
    inv = dedupe_invoices(invoices)
    return inv.agg(
        F.count("*").alias("n_invoices"),
        F.try_divide(F.count_if(is_shipped("invoice_no")), F.count("*")).alias("shipped_fraction"),
        (F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int")))
        .cast("bigint")
        .alias("distinct_customers"),
    )


def invoice_country_counts(invoices: DataFrame) -> DataFrame:
    """Invoices per country text, largest first."""
    inv = dedupe_invoices(invoices)
    return inv.groupBy("country").agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.asc_nulls_first("country"))


# ---------------------------------------------------------------- catalogue


def price_profile(items: DataFrame, cheap: float = 2.0) -> DataFrame:
    """Cheap rows, mean and exact median price, and the rows strictly below the mean
    divided by the number of distinct stock codes.  The mean is a scalar subquery."""
    mean = items.select(F.avg("unit_price")).scalar()
    median = exact_quantiles(items, "unit_price", [0.5]) or [None]
    return items.agg(
        F.count_if(F.col("unit_price") <= F.lit(cheap)).alias("cheap_items"),
        F.avg("unit_price").alias("mean_price"),
        F.lit(median[0]).cast("double").alias("median_price"),
        F.try_divide(F.count_if(F.col("unit_price") < mean), F.count_distinct("stock_code")).alias("below_mean_share"),
    )


def price_histogram(items: DataFrame, lo: float = 0.0, hi: float = 35.0, bins: int = 70) -> DataFrame:
    return histogram(items, "unit_price", lo, hi, bins)


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing-value counts for every column of several tables, one row per column."""
    out = None
    for name, df in tables.items():
        prof = null_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


# ---------------------------------------------------------------- joins


def shipped_invoices(invoices: DataFrame) -> DataFrame:
    return dedupe_invoices(invoices).where(is_shipped("invoice_no"))


def matched_lines(lines: DataFrame, items: DataFrame, null_safe: bool = False) -> DataFrame:
    """Lines of shipped invoice numbers joined to every catalogue row with the same
    stock-code core.  Codes without a core match nothing, and are dropped before the
    shuffle; ``null_safe=True`` instead matches every core-less line with every
    core-less catalogue row (all on one key, so one task does that product)."""
    l = lines.where(is_shipped("invoice_no")).withColumn("stock_core", stock_core("stock_code"))
    i = items.select(
        stock_core("stock_code").alias("stock_core"),
        F.col("description"),
        F.col("unit_price"),
    )
    if not null_safe:
        return l.where(F.col("stock_core").isNotNull()).join(i.where(F.col("stock_core").isNotNull()), "stock_core", "inner")
    i = i.withColumnRenamed("stock_core", "_item_core")
    return l.join(i, l["stock_core"].eqNullSafe(i["_item_core"]), "inner").drop("_item_core")


def revenue_lines(invoices: DataFrame, lines: DataFrame, items: DataFrame, markup: float = 1.3) -> DataFrame:
    """Shipped, deduplicated invoices joined to their lines and matched catalogue rows,
    with exact ``markup * quantity * unit_price`` revenue per row."""
    inv = shipped_invoices(invoices).select("invoice_no", "customer_id", "country")
    joined = inv.join(matched_lines(lines, items), "invoice_no", "inner")
    rev = (
        F.col("quantity").cast("decimal(18,0)")
        * F.col("unit_price").cast("decimal(18,6)")
        * F.lit(str(markup)).cast("decimal(10,4)")
    )
    return joined.withColumn("revenue", rev)


def top_customers(invoices: DataFrame, k: int = 10) -> DataFrame:
    inv = shipped_invoices(invoices).where(F.col("customer_id").isNotNull())
    counts = inv.groupBy("customer_id").agg(F.count("*").alias("n_invoices"))
    return counts.orderBy(F.desc("n_invoices"), F.asc("customer_id")).limit(k)


def top_invoice_quantity(invoices: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    inv = shipped_invoices(invoices).where(F.col("customer_id").isNotNull()).select("invoice_no", "customer_id")
    joined = inv.join(lines.select("invoice_no", "quantity"), "invoice_no", "inner")
    means = joined.groupBy("customer_id", "invoice_no").agg(F.avg("quantity").alias("mean_quantity"))
    return means.orderBy(F.desc("mean_quantity"), F.asc("customer_id"), F.asc("invoice_no")).limit(k)


def top_items_sold(lines: DataFrame, items: DataFrame, k: int = 10, null_safe: bool = False) -> DataFrame:
    m = matched_lines(lines, items, null_safe).where(F.col("description").isNotNull())
    sums = m.groupBy("description").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return sums.orderBy(F.desc("total_quantity"), F.asc("description")).limit(k)


def top_items_ordered(lines: DataFrame, items: DataFrame, k: int = 10, null_safe: bool = False) -> DataFrame:
    m = matched_lines(lines, items, null_safe)
    counts = m.groupBy("stock_core").agg(F.count("*").alias("n_lines"))
    return counts.orderBy(F.desc("n_lines"), F.asc("stock_core")).limit(k)


def top_invoices(invoices: DataFrame, lines: DataFrame, items: DataFrame, markup: float = 1.3, k: int = 5) -> DataFrame:
    rev = revenue_lines(invoices, lines, items, markup)
    sums = rev.groupBy("invoice_no").agg(F.sum("revenue").cast("double").alias("revenue"))
    return sums.orderBy(F.desc("revenue"), F.asc("invoice_no")).limit(k)


# ---------------------------------------------------------------- segments


def customer_revenue(invoices: DataFrame, lines: DataFrame, items: DataFrame, markup: float = 1.3) -> DataFrame:
    rev = revenue_lines(invoices, lines, items, markup).where(F.col("customer_id").isNotNull())
    return rev.groupBy("customer_id", "country").agg(F.sum("revenue").cast("double").alias("revenue"))


def customer_segments(
    invoices: DataFrame, lines: DataFrame, items: DataFrame, markup: float = 1.3, accuracy: int | None = None
) -> DataFrame:
    """Revenue per (customer, country) cut into quintiles Q1..Q5 at the exact
    interpolated 0/20/40/60/80/100 % quantiles (right-closed bins, so the minimum gets
    no segment), with one-hot ``q1..q5``.  ``accuracy`` makes the four inner edges
    approximate for data too large for exact quantiles; min and max stay exact."""
    # One row per customer from the largest join: materialise it once, so fitting the
    # edges and labelling the rows do not run the join twice.
    per_customer = cut_lineage(customer_revenue(invoices, lines, items, markup))
    seg = quantile_cut(per_customer, "revenue", SEGMENTS, name="segment", accuracy=accuracy)
    return seg.select("*", *one_hot("segment", SEGMENTS, ["q1", "q2", "q3", "q4", "q5"]))


def segment_revenue(segments: DataFrame) -> DataFrame:
    s = segments.where(F.col("segment").isNotNull())
    return s.groupBy("segment").agg(F.sum(F.col("revenue").cast(MONEY)).cast("double").alias("revenue"))


def country_segments(segments: DataFrame) -> DataFrame:
    """Customers per country and segment, zero-filled; the pivot values are fixed, so
    the pivot needs no discovery pass."""
    s = segments.where(F.col("segment").isNotNull())
    wide = s.groupBy("country").pivot("segment", SEGMENTS).agg(F.count(F.lit(1)))
    wide = wide.withColumnsRenamed({q: q.lower() for q in SEGMENTS}).fillna(0, subset=[q.lower() for q in SEGMENTS])
    return wide.select("country", *[F.col(q.lower()).cast("bigint") for q in SEGMENTS])


def revenue_concentration(invoices: DataFrame, lines: DataFrame, items: DataFrame, markup: float = 1.3) -> DataFrame:
    """All customers from the largest to the smallest revenue, with the running shares of
    customers and of revenue; ties in the order of their ids.

    Places and running sums come from sorted ranges, so no task orders all customers.  The
    share of revenue is NULL if all customers together have none."""
    rev = revenue_lines(invoices, lines, items, markup).where(F.col("customer_id").isNotNull())
    per_customer = cut_lineage(rev.groupBy("customer_id").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    ranked = with_row_numbers(per_customer, [F.desc("revenue"), "customer_id"], "place", {"upto": "revenue"})
    all_of_them = per_customer.agg(F.count("*").alias("n"), F.sum("revenue").cast("double").alias("revenue")).first()
    position, total = F.col("place") + 1, F.lit(all_of_them["revenue"]).cast("double")
    return ranked.select(
        "customer_id",
        F.col("revenue").cast("double").alias("revenue"),
        position.alias("position"),
        F.try_divide(position.cast("double"), F.lit(float(all_of_them["n"]))).alias("share_of_customers"),
        F.try_divide(F.col("upto").cast("double"), total).alias("share_of_revenue"),
    ).orderBy("position")


# ---------------------------------------------------------------- baskets and cohorts


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of items on a common shipped invoice: how many invoices hold both, their share
    of those with either item, and ``lift``, how many times more that is than by chance.

    Items are stock-code cores, so letter variants, repeats and quantities don't matter.  An
    invoice with very many items is paired in blocks (:func:`cooccurring_pairs`)."""
    baskets = lines.where(is_shipped("invoice_no")).select("invoice_no", stock_core("stock_code").alias("item"))
    baskets = cut_lineage(baskets.where("item is not null").distinct())
    n_invoices = baskets.select("invoice_no").distinct().count()
    sizes = cut_lineage(baskets.groupBy("item").agg(F.count("*").alias("n")))
    pairs = cooccurring_pairs(baskets, "invoice_no", "item").groupBy("a", "b").agg(F.count("*").alias("n_invoices"))
    with_sizes = pairs.join(sizes.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a").join(
        sizes.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b"
    )
    together = F.col("n_invoices").cast("double")
    return with_sizes.select(
        F.col("a").alias("item_a"),
        F.col("b").alias("item_b"),
        "n_invoices",
        (together / F.col("n_a")).alias("share_of_a"),
        (together / F.col("n_b")).alias("share_of_b"),
        (together / F.col("n_a") * n_invoices / F.col("n_b")).alias("lift"),
    )


def customer_cohorts(invoices: DataFrame) -> DataFrame:
    """Customers by the month of their first shipped invoice, and how many of them bought in
    each month since: ``cohort, months_later, n_customers, retention``.

    Every cohort has a row for each month up to the last one with an invoice, also where nobody
    bought.  Months are counted per customer once; the calendar is added to the counts."""
    sent = dedupe_invoices(invoices).where(is_shipped("invoice_no") & F.col("customer_id").isNotNull())
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = sent.select("customer_id", month.alias("month")).distinct()
    since = with_group_stat(active, ["customer_id"], {"first": F.min("month")})
    counts = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("n_customers"))
    counts = cut_lineage(counts)  # one row per cohort and month
    last = counts.agg(F.max(F.col("first") + F.col("months_later"))).first()[0]
    calendar = counts.where("months_later = 0").select(
        "first", F.col("n_customers").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("first"))).alias("months_later")
    )
    found = F.coalesce("n_customers", F.lit(0)).cast("bigint")
    return calendar.join(counts, ["first", "months_later"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "months_later",
        found.alias("n_customers"),
        (found / F.col("size")).alias("retention"),
    )


# ---------------------------------------------------------------- validation


def validate_lines(invoices: DataFrame, lines: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split invoice lines into passing lines and failing lines with a reason:
    ``unknown_invoice`` (no header with that number) before ``unknown_stock`` (no
    catalogue row with that exact code).  The key sets are distinct, so each join
    brings at most one match per line."""
    known_inv = invoices.select("invoice_no").distinct().withColumn("_inv", F.lit(True))
    known_code = items.select("stock_code").distinct().withColumn("_code", F.lit(True))
    flagged = lines.join(known_inv, "invoice_no", "left").join(known_code, "stock_code", "left")
    reason = (
        F.when(F.col("_inv").isNull(), F.lit("unknown_invoice"))
        .when(F.col("_code").isNull(), F.lit("unknown_stock"))
    )
    flagged = flagged.withColumn("reason", reason)
    bad = flagged.where(F.col("reason").isNotNull()).select("invoice_no", "stock_code", "quantity", "reason")
    good = flagged.where(F.col("reason").isNull()).select(*lines.columns)
    return good, bad


def validate_lines_job(
    spark: SparkSession, invoices: DataFrame, lines: DataFrame, items: DataFrame, passing_path: str, quarantine_path: str
) -> DataFrame:
    """Write passing lines as a table and failing lines with their reason as a
    quarantine table; returns the quarantine table."""
    good, bad = validate_lines(invoices, lines, items)
    sink_table(good, passing_path)
    return sink_table(bad, quarantine_path)


def dedupe_job(spark: SparkSession, invoices_path: str, output_path: str) -> DataFrame:
    """Read invoice files (each one JSON document holding an array of records) and
    write one header per invoice number, the earliest sent, as a table."""
    return sink_table(dedupe_invoices(scan_json_document(spark, invoices_path, schemas.INVOICES)), output_path)


def read_retail_documents(spark: SparkSession, invoices_path: str, lines_path: str, items_path: str):
    """Invoice, line and item files that each hold one JSON document: an array of records."""
    return (
        scan_json_document(spark, invoices_path, schemas.INVOICES),
        scan_json_document(spark, lines_path, schemas.INVOICE_LINES),
        scan_json_document(spark, items_path, schemas.STOCK_ITEMS),
    )


# ---------------------------------------------------------------- table runners


def _tables(spark: SparkSession, base: str):
    return (
        read_table(spark, base, "invoices"),
        read_table(spark, base, "invoice_lines"),
        read_table(spark, base, "stock_items"),
    )


def run_invoices_dedupe(spark, base):
    return dedupe_invoices(read_table(spark, base, "invoices"))


def run_invoice_summary(spark, base):
    return invoice_summary(read_table(spark, base, "invoices"))


def run_invoice_country_counts(spark, base):
    return invoice_country_counts(read_table(spark, base, "invoices"))


def run_price_profile(spark, base):
    return price_profile(read_table(spark, base, "stock_items"))


def run_price_histogram(spark, base):
    return price_histogram(read_table(spark, base, "stock_items"))


def run_null_profile(spark, base):
    inv, lines, items = _tables(spark, base)
    return null_profiles({"invoices": inv, "invoice_lines": lines, "stock_items": items})


def run_top_customers(spark, base):
    return top_customers(read_table(spark, base, "invoices"))


def run_top_invoice_quantity(spark, base):
    return top_invoice_quantity(read_table(spark, base, "invoices"), read_table(spark, base, "invoice_lines"))


def run_top_items_sold(spark, base):
    return top_items_sold(read_table(spark, base, "invoice_lines"), read_table(spark, base, "stock_items"))


def run_top_items_ordered(spark, base):
    return top_items_ordered(read_table(spark, base, "invoice_lines"), read_table(spark, base, "stock_items"))


def run_top_invoices(spark, base):
    return top_invoices(*_tables(spark, base))


def run_customer_segments(spark, base):
    return customer_segments(*_tables(spark, base))


def run_customer_segments_approx(spark, base):
    seg = customer_segments(*_tables(spark, base), accuracy=10000)
    return seg.select("customer_id", "country", "revenue", "segment")


def run_segment_revenue(spark, base):
    return segment_revenue(customer_segments(*_tables(spark, base)))


def run_country_segments(spark, base):
    return country_segments(customer_segments(*_tables(spark, base)))


def run_invoice_lines_validate(spark, base):
    """Write passing lines and quarantined lines to a fresh work folder; returns the
    quarantine table."""
    from quarry.session import work_path

    work = work_path(spark, "line-validation")
    return validate_lines_job(spark, *_tables(spark, base), f"{work}/passing", f"{work}/quarantine")


def reissued_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Invoice numbers sent more than once with different customers (exact repeats of a
    header are not counted as re-issues).  Columns: ``invoice_no, n_headers,
    n_customers, first_sent, last_sent``; a NULL customer counts as one customer."""
    d = invoices.distinct()
    per_no = d.groupBy("invoice_no").agg(
        F.count("*").alias("n_headers"),
        (F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))).cast("bigint").alias("n_customers"),
        F.min("invoice_date").alias("first_sent"),
        F.max("invoice_date").alias("last_sent"),
    )
    return per_no.where(F.col("n_customers") > 1)


def catalogue_conflicts(items: DataFrame) -> DataFrame:
    """Stock codes listed more than once with different prices.  Columns:
    ``stock_code, n_rows, n_prices, min_price, max_price``."""
    per_code = items.groupBy("stock_code").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("unit_price").alias("n_prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return per_code.where(F.col("n_prices") > 1)


def run_reissued_invoice_numbers(spark, base):
    return reissued_invoice_numbers(read_table(spark, base, "invoices"))


def run_catalogue_conflicts(spark, base):
    return catalogue_conflicts(read_table(spark, base, "stock_items"))


def run_items_bought_together(spark, base):
    return items_bought_together(read_table(spark, base, "invoice_lines"))


def run_customer_cohorts(spark, base):
    return customer_cohorts(read_table(spark, base, "invoices"))


def run_revenue_concentration(spark, base):
    return revenue_concentration(*_tables(spark, base))
