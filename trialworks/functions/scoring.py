"""Questionnaire scoring and row-wise totals as Column expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Instrument:
    """A scale: item columns, the valid answer range and the amount subtracted per item."""

    name: str
    outcome: str
    items: tuple[str, ...]
    low: int
    high: int
    offset: int


def _items(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{i:02d}" for i in range(1, count + 1))


# PHQ-9 and GAD-7 items are answered 1 to 4 and scored 0 to 3; UCLA-3 items
# are answered and scored 1 to 3.
PHQ9 = Instrument("phq", "PHQ-9", _items("phq", 9), 1, 4, 1)
GAD7 = Instrument("gad", "GAD-7", _items("gad", 7), 1, 4, 1)
UCLA3 = Instrument("ucla", "UCLA-3", _items("ucla", 3), 1, 3, 0)
INSTRUMENTS = (PHQ9, GAD7, UCLA3)


def item_valid(col: Column | str, low: int, high: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(low, high)


def score_scale(instrument: Instrument) -> Column:
    """Total of the shifted items; NULL when any item is missing or out of range."""
    cols = [F.col(c) for c in instrument.items]
    valid = reduce(lambda a, b: a & b, [c.between(instrument.low, instrument.high) for c in cols])
    total = reduce(lambda a, b: a + b, [c - instrument.offset for c in cols])
    return F.when(valid, total).cast("int")


def row_sum_skip_nulls(cols: list[str]) -> Column:
    """Sum of the columns with missing values skipped; all missing gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in cols])


def all_periods_active(cols: list[str]) -> Column:
    """Three-valued AND of ``period > 0``: false if any is 0, NULL if any unknown, else true."""
    return reduce(lambda a, b: a & b, [F.col(c) > 0 for c in cols])
