"""Generic DataFrame operators: stacking, top rows per group, group filters, shares, reshaping.

All of them are plain DataFrame plans. Top-per-group selection is written as
an aggregate over a struct (``max(struct(...))``) wherever one row per group
is wanted, because an aggregate combines map-side and so survives a group
holding a large share of all rows; a window would send that whole group to
one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(frames: Sequence[DataFrame], tag_column: str | None = None,
                  tags: Sequence[object] | None = None) -> DataFrame:
    """Stack tables by column name, filling absent columns with NULL and keeping duplicates.

    With ``tag_column`` each table is tagged by ``tags`` (default: its 1-based position)."""
    tagged = []
    for i, df in enumerate(frames):
        if tag_column:
            tag = tags[i] if tags is not None else i + 1
            df = df.withColumn(tag_column, F.lit(tag))
        tagged.append(df)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def append_row(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one row; columns not named are NULL."""
    spark = df.sparkSession
    row = spark.range(1).select(*[
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in df.schema.fields
    ])
    return df.unionByName(row)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  carry: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the maximum of ``order`` (compared left to right).

    ``order`` holds the ranking expressions, largest first wins; use a negated id to
    prefer the smallest. ``carry`` lists the other columns kept from the winning row.
    Written as ``max(struct)`` so partial aggregation runs before the shuffle."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row that comes first for each key, ascending by ``order`` and then by the other columns, nulls last.

    Rows that tie in every column are equal, so the result does not depend on how the rows lie."""
    columns = [*order, *[c for c in df.columns if c not in (*order, *keys)]]
    ranked = F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    return df.groupBy(*keys).agg(F.min(ranked).alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns that match ``pattern`` as a whole, in table order; case does not matter."""
    return [c for c in df.columns if re.fullmatch(pattern, c, re.IGNORECASE)]


@dataclass(frozen=True)
class BoundedField:
    """An integer column of declared range, ranked ascending (largest wins) or descending."""

    name: str
    expr: Column
    low: int
    high: int
    descending: bool = False
    out_type: str = "long"

    @property
    def width(self) -> int:
        return len(str(self.high - self.low))


_PACKED = "decimal(38,0)"
_PACKED_DIGITS = 38


def top_per_group_bounded(df: DataFrame, keys: Sequence[str], order: Sequence[BoundedField],
                          carry: Sequence[BoundedField] = ()) -> DataFrame:
    """``top_per_group`` for non-NULL integer fields of declared range, without a sort.

    Each field is shifted into ``[0, high - low]`` (reversed when descending) and the fields
    are laid side by side in the decimal digits of one ``decimal(38,0)``, ranking fields
    first. Comparing the packed numbers compares the fields left to right, so the group's
    winner is a plain ``max``, which a hash aggregate keeps in a fixed-size buffer: partial
    aggregation runs map-side without sorting the input (a struct maximum needs a sort
    aggregate). The winner's fields are read back from the digits. Rows with a NULL field
    are ignored; a value outside its declared range fails the job rather than corrupt the choice."""
    fields = list(order) + list(carry)
    total = sum(f.width for f in fields)
    if total > _PACKED_DIGITS:
        raise ValueError(f"fields need {total} decimal digits, more than {_PACKED_DIGITS}")
    packed, shift = F.lit(0).cast(_PACKED), total
    for f in fields:
        shift -= f.width
        value = f.expr.cast("decimal(20,0)")
        encoded = (F.lit(f.high).cast("decimal(20,0)") - value) if f.descending \
            else (value - F.lit(f.low).cast("decimal(20,0)"))
        # A value outside its declared range would spill into the next field's digits.
        encoded = F.when(value.between(f.low, f.high) | value.isNull(), encoded).otherwise(
            F.raise_error(F.lit(f"{f.name} outside its declared range [{f.low}, {f.high}]")))
        packed = packed + encoded.cast(_PACKED) * F.lit(str(10 ** shift)).cast(_PACKED)
    best = df.groupBy(*keys).agg(F.max(packed.cast(_PACKED)).alias("_best"))
    digits = F.lpad(F.col("_best").cast("string"), total, "0")
    out, position = [], 1
    for f in fields:
        encoded = F.substring(digits, position, f.width).cast("decimal(21,0)")
        value = (F.lit(f.high).cast("decimal(21,0)") - encoded) if f.descending \
            else (encoded + F.lit(f.low).cast("decimal(21,0)"))
        out.append(value.cast(f.out_type).alias(f.name))
        position += f.width
    return best.select(*keys, *out)


def top_per_group_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                            join: Callable[[DataFrame, DataFrame, list[str]], DataFrame] | None = None
                            ) -> DataFrame:
    """All rows tied for the group's lexicographic maximum of the ``order`` columns.

    The maxima come from an aggregate; rows are then matched to them on the keys and the
    ranking values. ``join`` lets the caller pass a skew-aware equi-join."""
    if len(order) == 1:
        # One ranking column: a plain maximum, which a hash aggregate keeps without sorting.
        best = df.groupBy(*keys).agg(F.max(order[0]).alias(order[0]))
    else:
        best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_best"))
        best = best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])
    on = list(keys) + list(order)
    if join is None:
        return df.join(best, on, "left_semi")
    return join(df, best.withColumn("_tie", F.lit(True)), on).drop("_tie")


def filter_group_size(df: DataFrame, key: str | Sequence[str], minimum: int) -> DataFrame:
    """Keep groups with at least ``minimum`` rows."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys)
    return df.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") >= minimum).drop("_n")


def share_of_total(df: DataFrame, count_col: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Divide a count by its group's total (or the grand total) over aggregated rows."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return df.withColumn(name, F.try_divide(F.col(count_col).cast("double"), F.sum(count_col).over(w)))


def count_by(df: DataFrame, *cols: str | Column, name: str = "n") -> DataFrame:
    """Rows per value; NULL is its own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys).distinct()


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Merge sparse rows with the per-group maximum of each column, skipping NULLs."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def summarise_across(df: DataFrame, cols: Sequence[str],
                     stats: Mapping[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """One aggregate row of ``<col>_<stat>`` columns (default mean, sd, min, max)."""
    stats = stats or {"mean": F.avg, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    return df.agg(*[fn(c).alias(f"{c}_{name}") for c in cols for name, fn in stats.items()])


def pivot_longer(df: DataFrame, ids: Sequence[str], cols: Sequence[str], names_to: str,
                 values_to: str, names: Mapping[str, object] | None = None) -> DataFrame:
    """Columns to name/value rows, keeping NULL values; ``names`` renames the name values."""
    long = df.unpivot(list(ids), list(cols), names_to, values_to)
    if names:
        long = long.withColumn(names_to, F.coalesce(
            reduce(lambda acc, kv: acc.when(F.col(names_to) == kv[0], F.lit(kv[1])),
                   list(names.items())[1:],
                   F.when(F.col(names_to) == list(names.items())[0][0], F.lit(list(names.items())[0][1]))),
            F.col(names_to)))
    return long


def _only_value(cell: Column) -> Column:
    return F.when(F.count(cell) > 1, F.raise_error(F.lit("several values for one cell"))).otherwise(F.max(cell))


def pivot_wider(df: DataFrame, ids: Sequence[str], names_from: str, values_from: Iterable[str],
                values: Sequence[object], template: str = "{value}_{name}",
                agg: Callable[[Column], Column] | None = None) -> DataFrame:
    """Name/value rows to columns for the declared ``values``; no data-driven value discovery.

    Without an ``agg`` a cell takes its only value, and two values for one cell are an error.

    Each output column is ``template.format(name=<value>, value=<values_from column>)``."""
    out = []
    for v in values:
        for col in values_from:
            out.append((agg or _only_value)(F.when(F.col(names_from) == F.lit(v), F.col(col))).alias(
                template.format(name=v, value=col)))
    return df.groupBy(*ids).agg(*out)
