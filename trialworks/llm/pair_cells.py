"""All pairs inside groups, dealt out as cells of bounded size.

A group of up to ``block_rows`` rows is one cell. A larger one is cut into
blocks, and each two of its blocks form a cell of their own, so that every pair
of rows meets in exactly one cell and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_cells(members: DataFrame, group: str, row: str, blocks: str) -> DataFrame:
    """``members`` once for each cell that its row takes part in: adds ``cell`` and ``side``.

    ``blocks`` names the column with the number of blocks of the row's group. In a cell of two different
    blocks the rows of one have side 0, those of the other side 1; otherwise all have side 0."""
    own, other = F.pmod(F.xxhash64(row), F.col(blocks)), F.col("other")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    cell = F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other))
    return dealt.select("*", cell.alias("cell"), (own > other).cast("int").alias("side")).drop("other")


def map_cells(dealt: DataFrame, work: Callable[[pa.Table, np.ndarray], pa.Table | None], schema: str) -> DataFrame:
    """Run ``work`` over runs of whole cells.

    ``work`` gets a table of one or more whole cells, sorted by cell and side, and the start of each cell in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows:
                cells = table["cell"].to_numpy()
                starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
                out = work(table.combine_chunks(), starts)
                if out is not None:
                    yield from out.to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch["cell"].to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut or (held and held[-1]["cell"][-1].as_py() != cells[0]):
                yield from done(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from done(pa.Table.from_batches(held))

    return dealt.repartition("cell").sortWithinPartitions("cell", "side").mapInArrow(run, schema)
