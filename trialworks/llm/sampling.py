"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 20


def bounded_sample(labelled: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every label, or all of a label that has fewer.

    Rows are chosen by a hash of their id, so reruns choose the same ones; rows without a label are left out."""
    labelled = labelled.where(F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    if not counts:
        return labelled
    slot = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_SLOTS))
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(_SLOTS, per_class * _SLOTS // n))])
    return labelled.where(slot < share[F.col(label_col)])
