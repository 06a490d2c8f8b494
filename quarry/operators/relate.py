"""Joins, pair finding and group filters.

Join strategy is left to Catalyst and adaptive execution: a side whose runtime size
falls under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast after it has been
measured, skewed partitions are split (``spark.sql.adaptive.skewJoin.enabled``), and
everything else is a sort-merge join on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.rank import with_group_stat, with_row_numbers


def _on(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for lk, rk in zip(left_on, right_on):
        c = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    right_on: Sequence[str] | str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on shared key names, or on ``on``/``right_on`` pairs of different names.
    ``null_safe`` makes NULL keys match each other."""
    on = [on] if isinstance(on, str) else list(on)
    if right_on is None and not null_safe:
        return left.join(right, on=on, how=how)
    right_on = on if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    return left.join(right, _on(left, right, on, right_on, null_safe), how)


def join_inner(left, right, on, right_on=None, null_safe=False):
    return join(left, right, on, "inner", right_on, null_safe)


def join_left(left, right, on, right_on=None):
    return join(left, right, on, "left", right_on)


def join_right(left, right, on, right_on=None):
    return join(left, right, on, "right", right_on)


def join_full(left, right, on, right_on=None):
    """Full outer join keeping both sides' key columns."""
    on_l = [on] if isinstance(on, str) else list(on)
    r_on = on_l if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    if right_on is None:
        renamed = right.withColumnsRenamed({k: f"{k}_right" for k in on_l})
        return left.join(renamed, _on(left, renamed, on_l, [f"{k}_right" for k in on_l], False), "full")
    return left.join(right, _on(left, right, on_l, r_on, False), "full")


def concat_columns(
    left: DataFrame, right: DataFrame, row_key: str | None = None, order_by: tuple[Sequence[str], Sequence[str]] | None = None
) -> DataFrame:
    """Side-by-side concatenation, aligned on a row identity column, or row by row in the orders
    that ``order_by`` names for the left and the right table.  Rows without a partner get NULLs."""
    if row_key is not None:
        return left.join(right, on=row_key, how="full")
    left, right = (with_row_numbers(df, order, "_row_no") for df, order in zip((left, right), order_by))
    return left.join(right, "_row_no", "full").drop("_row_no")


def filter_groups(df: DataFrame, keys: Sequence[str], agg_pred: Column) -> DataFrame:
    """All rows of the groups whose aggregate predicate holds (a left-semi join with the
    passing keys, which are aggregated map-side first)."""
    passing = df.groupBy(*keys).agg(agg_pred.alias("_pass")).where("_pass").select(*keys)
    return df.join(passing, on=list(keys), how="left_semi")


def array_pairs(arr: Column | str) -> Column:
    """Every unordered pair of distinct elements of an array column, as an array of
    ``struct(a, b)`` with ``a < b``; built inside the row, so no shuffle or join."""
    m = F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
    return F.flatten(
        F.transform(
            m,
            lambda a, i: F.transform(
                F.slice(m, i + 2, F.greatest(F.size(m) - i - 1, F.lit(1))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )


def cooccurring_pairs(df: DataFrame, group: str, member: str, block_size: int = 1000) -> DataFrame:
    """Every unordered pair of distinct members sharing a group, as ``(group, a, b)``
    with ``a < b``; NULL groups and members form no pairs.

    A group larger than ``block_size`` is split into blocks, and each pair of blocks is a
    join key of its own.  So no task holds a large group's pairs, which are quadratic in its
    size by definition; its members are copied once per block.  For member lists stored as
    arrays, :func:`array_pairs` builds the pairs without a join."""
    members = df.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull()).distinct()
    members = with_group_stat(members, [group], {"_blocks": F.ceil(F.count("*") / block_size).cast("int")})
    block = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    blocks = members.withColumn("_block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    keyed = blocks.select(
        group, member, "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")
    )
    key = [group, "_low", "_high"]
    # A stated number of partitions is not coalesced: small tables of members can have many pairs.
    keyed = keyed.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)
    a = keyed.select(*key, F.col(member).alias("a"), F.col("_block").alias("_block_a"))
    b = keyed.select(*key, F.col(member).alias("b"), F.col("_block").alias("_block_b"))
    # Two members of one block also meet under that block's keys with others; they count once.
    once = (F.col("_block_a") != F.col("_block_b")) | (F.col("_low") == F.col("_high"))
    return a.join(b, key).where((F.col("a") < F.col("b")) & once).select(group, "a", "b")


def opposing_pairs(df: DataFrame, keys: Sequence[str], side: str, member: str, cols: Sequence[str]) -> DataFrame:
    """Pairs of rows with equal ``keys`` on different ``side`` values, oriented so the
    first member is the greater one.  Output columns are the keys plus ``cols``
    suffixed ``_1`` and ``_2``."""
    keep = list(dict.fromkeys([*keys, side, member, *cols]))
    a = df.select(*keep).alias("a")
    b = df.select(*keep).alias("b")
    cond = None
    for k in keys:
        c = F.col(f"a.{k}") == F.col(f"b.{k}")
        cond = c if cond is None else cond & c
    cond = cond & (F.col(f"a.{side}") != F.col(f"b.{side}")) & (F.col(f"a.{member}") > F.col(f"b.{member}"))
    out = [F.col(f"a.{k}").alias(k) for k in keys]
    out += [F.col(f"a.{c}").alias(f"{c}_1") for c in [member, *cols]]
    out += [F.col(f"b.{c}").alias(f"{c}_2") for c in [member, *cols]]
    return a.join(b, cond, "inner").select(*out)
