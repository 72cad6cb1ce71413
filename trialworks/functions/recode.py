"""Value recoding: label maps, two-way choices, sentinels, codes as text, ordered levels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_values(col: Column | str, mapping: Mapping[object, str] | Iterable[tuple[object, str]]) -> Column:
    """Map values to labels; a key may be one value or a tuple of values. Unmatched is NULL."""
    c = _col(col)
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    expr = None
    for key, label in pairs:
        cond = c.isin(list(key)) if isinstance(key, (tuple, list, set, frozenset)) else (c == F.lit(key))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def if_else(cond: Column, when_true: Column, when_false: Column) -> Column:
    """Two-way choice where a NULL condition gives NULL (unlike ``otherwise``)."""
    return F.when(cond, when_true).when(~cond, when_false)


def sentinel_to_null(col: Column | str, sentinel: object) -> Column:
    return F.nullif(_col(col), F.lit(sentinel))


def code_to_string(col: Column | str) -> Column:
    """Whole-number codes as text without a decimal part: 1.0 gives ``"1"``."""
    return _col(col).try_cast("long").cast("string")


def level_order(col: Column | str, levels: list[str]) -> Column:
    """1-based position of the value among the declared levels; other values give NULL."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(col))
    return F.nullif(pos.cast("int"), F.lit(0))


def ordered_category(col: Column | str, levels: list[str]) -> Column:
    """The value when it is a declared level, else NULL."""
    c = _col(col)
    return F.when(c.isin(levels), c)
