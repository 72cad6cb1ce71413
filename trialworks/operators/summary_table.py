"""Descriptive tables: any list of variables summarized by group, with chosen labels, types and level order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.operators.summaries import quartiles


@dataclass(frozen=True)
class Variable:
    """A column to summarize. A ``continuous`` one has quartiles, any other a count for each level.

    Levels run by code point or, with ``order_by``, by that number of each level. ``levels`` declares them instead, in
    order: a declared level appears even without rows, and any other value counts as missing. ``rename`` maps levels to
    new names before they are counted, ``reverse`` turns their order round, and ``first`` moves levels to the front.
    Levels that these do not name keep their name and order."""

    column: str
    label: str
    continuous: bool = False
    levels: Sequence[str] = ()
    order_by: Callable[[Column], Column] | None = None
    rename: Mapping[str, str] = field(default_factory=dict)
    reverse: bool = False
    first: Sequence[str] = ()

    def declared(self) -> list[str]:
        return [self.rename.get(v, v) for v in self.levels]

    def level(self) -> Column:
        """Level of a row, null if missing; the values of a continuous variable share an empty one."""
        value = F.col(self.column).cast("string")
        if self.continuous:
            return F.when(value.isNotNull(), F.lit(""))
        named = reduce(lambda other, old: F.when(value == old, F.lit(self.rename[old])).otherwise(other), self.rename, value)
        return F.when(value.isin(*self.levels), named) if self.levels else named

    def number(self, level: Column) -> Column:
        """What levels are sorted by before their text."""
        if self.levels:
            return _position(self.declared(), level)
        return (self.order_by(level) if self.order_by else F.lit(0)).cast("double")


def _position(values: Sequence[str], level: Column) -> Column:
    return F.nullif(F.array_position(F.array(*map(F.lit, values)).cast("array<string>"), level), F.lit(0)).cast("double")


def _ordered(levels: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """``levels`` (variable, level) with ``level_order``: from 1, or from 0 for continuous variables; missing comes last.

    Each variable has few levels, so a window holds them."""
    def own(choose: Callable[[Variable], Column]) -> Column:
        return reduce(lambda other, iv: F.when(F.col("variable") == iv[0], choose(iv[1])).otherwise(other), enumerate(variables), F.lit(None))

    level, one = F.col("level"), Window.partitionBy("variable")
    place = F.row_number().over(one.orderBy("number", "level"))
    return levels.withColumn("number", own(lambda v: v.number(level))) \
        .withColumn("place", place * own(lambda v: F.lit(-1 if v.reverse else 1))) \
        .withColumn("front", own(lambda v: _position(v.first, level))) \
        .select("variable", "level", (F.row_number().over(one.orderBy(level.isNull(), F.asc_nulls_last("front"), "place"))
                                      - own(lambda v: F.lit(int(v.continuous)))).alias("level_order"))


def summarize(df: DataFrame, by: str, variables: Sequence[Variable], strata: Sequence[str] = (), missing: str = "Unknown") -> DataFrame:
    """One row per group (``strata`` and ``by``), variable and level; ``variable`` holds the variable's label.

    - Continuous: ``n`` values with ``median``, ``q1`` and ``q3``; the level is null and its order 0.
    - Categorical: ``n`` rows of every level that any group has, 0 included, and ``pct`` of the group's values.
    - If any row lacks the variable, every group has a last row for the level ``missing`` with its number of such rows."""
    groups = [*strata, by]
    values = F.array(*[F.struct(F.lit(i).alias("variable"), v.level().alias("level")) for i, v in enumerate(variables)])
    counts = df.select(*groups, F.inline(values)).groupBy(*groups, "variable", "level").agg(F.count(F.lit(1)).alias("n"))
    declared = [(i, level) for i, v in enumerate(variables) for level in (v.declared() or [""] * v.continuous)]
    levels = counts.select("variable", "level").unionAll(df.sparkSession.createDataFrame(declared, "variable int, level string")).distinct()
    quarters = F.array(*[quartiles(v.column) if v.continuous else F.lit(None).cast("array<double>") for v in variables])
    present = df.groupBy(*groups).agg(quarters.alias("quarters")).select(*groups, F.posexplode("quarters").alias("variable", "quarters"))
    found = counts.select(*[F.col(c).alias(f"own_{c}") for c in counts.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in (*groups, "variable", "level")])
    n = F.coalesce("own_n", F.lit(0)).cast("long")
    table = present.join(_ordered(levels, variables), "variable").join(found, same, "left").withColumn("n", n)
    known = F.sum(F.when(F.col("level").isNotNull(), F.col("n"))).over(Window.partitionBy(*groups, "variable"))
    labels, continuous = (F.array(*map(F.lit, x))[F.col("variable")] for x in zip(*[(v.label, v.continuous) for v in variables]))
    level = F.when(F.col("level").isNull(), F.lit(missing)).when(~continuous, F.col("level"))
    return table.select(labels.alias("variable"), *groups, level.alias("level"), F.col("level_order").cast("int").alias("level_order"), "n",
                        F.when(F.col("level").isNotNull() & ~continuous, F.try_divide(100.0 * F.col("n"), known)).alias("pct"),
                        *[F.when(F.col("level").isNotNull(), F.col("quarters")[i]).alias(c) for c, i in (("median", 1), ("q1", 0), ("q3", 2))])
