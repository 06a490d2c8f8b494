"""Group statistics attached to rows, best rows per group, sorts, top-k, slices and
unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_group_stat(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Attach group aggregates (count, sum, mean, ...) to every row.

    Written as aggregate-then-join rather than a window: the aggregate combines
    map-side, and the join back lets adaptive execution broadcast the (measured)
    aggregate or split a skewed key, where a window would sort a hot key's rows in one
    task.  NULL keys match each other, as a window partition would.
    """
    renamed = {k: f"_gk{i}" for i, k in enumerate(keys)}
    stats = df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()]).withColumnsRenamed(renamed)
    cond = None
    for k, r in renamed.items():
        c = F.col(k).eqNullSafe(F.col(r))
        cond = c if cond is None else cond & c
    return df.join(stats, cond, "left").select(*[F.col(c) for c in df.columns], *[F.col(n) for n in aggs])


def argmax_one(df: DataFrame, keys: Sequence[str], score: ColumnOrName, tie_break: Sequence[ColumnOrName], cols: Sequence[str]) -> DataFrame:
    """One best row per group: the highest score, ties to the smallest ``tie_break``,
    and a NULL score only where a group has no other.  A ``max_by``-style aggregate, so it combines map-side."""
    order = F.struct(_c(score).isNull(), -_c(score), *[_c(t) for t in tie_break])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best"))
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def argmax_ties(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Every row equal to its group's maximum score (NULL scores never win); the maximum
    is aggregated map-side and joined back."""
    scored = df.where(F.col(score).isNotNull())
    renamed = {k: f"_gk{i}" for i, k in enumerate(keys)}
    best = scored.groupBy(*keys).agg(F.max(score).alias("_max")).withColumnsRenamed(renamed)
    cond = F.col(score) == F.col("_max")
    for k, r in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    return scored.join(best, cond, "inner").select(*[F.col(c) for c in df.columns])


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Multi-key sort; each key is ``(column, 'asc'|'desc')`` with NULLs placed last for
    descending and first for ascending, stated explicitly."""
    order = []
    for name, direction in keys:
        c = F.col(name)
        order.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_first())
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first k rows in order; planned as a per-task top-k followed by a merge
    (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order_by).limit(k)


def head_tail(df: DataFrame, n: int, order_by: Sequence[ColumnOrName], from_end: bool = False) -> DataFrame:
    """First n rows in ``order_by`` order, or the last n (returned in ascending order)."""
    cols = [_c(c) for c in order_by]
    if not from_end:
        return df.orderBy(*[c.asc_nulls_first() for c in cols]).limit(n)
    last = df.orderBy(*[c.desc_nulls_last() for c in cols]).limit(n)
    return last.orderBy(*[c.asc_nulls_first() for c in cols])


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "row_no", totals: Mapping[str, str] | None = None
) -> DataFrame:
    """``df`` with each row's place in ``order_by`` order, from 0, without a window over all rows.
    ``totals`` maps new columns to those whose running sums, this row included, they hold.

    Rows are sorted in ranges; a row's number is its place in its range plus the sizes of the
    ranges before it, and sums are put together alike.  Rows equal in ``order_by`` are told apart by a hash of all columns, so
    that many of them spread over several ranges.  The sorted rows are checkpointed."""
    hashed = F.xxhash64(*(F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, T.MapType)))
    order = [*(_c(c) for c in order_by), hashed]
    at = F.monotonically_increasing_id()  # the range's number in the upper bits, the place in it below
    ranges = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at))
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    totals = totals or {}
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(  # one row per range
        F.min("_at").alias("_start"), F.count("*").alias("_n"), *(F.sum(column).alias(new) for new, column in totals.items())
    )
    starts = sizes.select(
        "_range",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")).alias("_shift"),
        *(F.coalesce(F.sum(new).over(before), F.lit(0)).alias(f"_before_{new}") for new in totals),
    )
    upto = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    within = ranges.select("*", *(F.coalesce(F.sum(column).over(upto), F.lit(0)).alias(new) for new, column in totals.items()))
    return within.join(starts, "_range").select(
        *(F.col(f"`{c}`") for c in df.columns),
        (F.col("_at") + F.col("_shift")).alias(name),
        *((F.col(new) + F.col(f"_before_{new}")).alias(new) for new in totals),
    )


def slice_rows(df: DataFrame, start: int, stop: int | None, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Half-open positional slice ``[start, stop)`` in ``order_by`` order; a negative bound
    counts from the end.  Rows are numbered (:func:`with_row_numbers`), so a slice from the
    middle of a large table does not pass through one task as an offset would."""
    if start < 0 or (stop or 0) < 0:
        n = df.count()
        start = max(start + n, 0) if start < 0 else start
        stop = stop + n if stop is not None and stop < 0 else stop
    numbered = with_row_numbers(df, order_by, "_row_no").where(F.col("_row_no") >= start)
    if stop is not None:
        numbered = numbered.where(F.col("_row_no") < stop)
    return numbered.orderBy("_row_no").drop("_row_no")


def union_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates; missing columns become NULL."""
    out = first
    for o in others:
        out = out.unionByName(o, allowMissingColumns=True)
    return out
