"""Projections, filters, NULL handling, deduplication and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_columns(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    positions: Sequence[int] | None = None,
    sort_names: bool = False,
) -> DataFrame:
    """Columns by name, by position, or all of them in name order."""
    names = list(cols or [])
    if positions is not None:
        names += [df.columns[i] for i in positions]
    if not names:
        names = list(df.columns)
    if sort_names:
        names = sorted(names)
    return df.select(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def derive_column(df: DataFrame, name: str, expr: Column | Any, position: int | None = None) -> DataFrame:
    """Add a constant or computed column, optionally at a given position."""
    value = expr if isinstance(expr, Column) else F.lit(expr)
    if position is None:
        return df.withColumn(name, value)
    cols: list[Column] = [F.col(c) for c in df.columns if c != name]
    cols.insert(position, value.alias(name))
    return df.select(*cols)


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """The value of the first branch whose condition holds, else ``default``."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if out is None:
        return F.lit(default)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def filter_rows(df: DataFrame, cond: Column | str) -> DataFrame:
    return df.where(cond)


def filter_between(df: DataFrame, col: ColumnOrName, lo: Any, hi: Any, as_date: bool = False) -> DataFrame:
    """Inclusive range; with ``as_date`` a date bound covers its whole day."""
    c = _c(col)
    if as_date:
        c = F.to_date(c)
    return df.where(c.between(lo, hi))


def filter_isin(df: DataFrame, col: ColumnOrName, values: Sequence[Any], negate: bool = False) -> DataFrame:
    """Membership test.  The negated form keeps NULLs, as a 'not in this list' filter
    over possibly missing values usually intends."""
    hit = F.coalesce(_c(col).isin(list(values)), F.lit(False))
    return df.where(~hit if negate else hit)


def filter_vs_global(df: DataFrame, col: ColumnOrName, op: str, agg: str = "avg") -> DataFrame:
    """Compare every row with a whole-table aggregate (a scalar subquery, computed once)."""
    c = _c(col)
    value = df.select(getattr(F, agg)(c)).scalar()
    ops = {"<": c < value, "<=": c <= value, ">": c > value, ">=": c >= value, "==": c == value, "!=": c != value}
    return df.where(ops[op])


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    return df.dropna(how=how, subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, value: Any, subset: Sequence[str] | None = None) -> DataFrame:
    return df.fillna(value, subset=list(subset) if subset else None)


def mask_cells(df: DataFrame, cols: Sequence[str], keep: Column | Any) -> DataFrame:
    """Cells failing ``keep`` (a function of the column) become NULL; rows stay."""
    return df.withColumns({c: F.when(keep(F.col(c)), F.col(c)) for c in cols})


def drop_malformed(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Cast fields to their types and drop rows where any cast fails or is missing."""
    typed = df.withColumns({c: F.col(c).try_cast(t) for c, t in field_types.items()})
    cond = F.lit(True)
    for c in field_types:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    Runs as a ``min_by`` aggregate rather than a ranked window: the aggregate combines
    map-side, so a key holding a large share of the rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    order = F.struct(*[_c(o) for o in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def sample_n(df: DataFrame, n: int, key: ColumnOrName, seed: str = "42") -> DataFrame:
    """Exactly ``n`` rows (all if fewer) without replacement, repeatable from ``seed``:
    order by the md5 of seed and key text, ties by key."""
    k = _c(key)
    digest = F.md5(F.concat(F.lit(str(seed)), k.cast("string")))
    return df.orderBy(digest, k).limit(n)
