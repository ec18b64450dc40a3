"""A table keyed by id, partitioned so that merge cost scales with the size of the change."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
    pmod,
)

from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import Progress, StoredTable

# Each block is one file. Small tables get a few blocks; large ones as many as the row cap requires.
_MIN_BLOCKS = 8
_FEWEST_ROWS, _MOST_ROWS = 2**8, 2**21

_GROWTH_FACTOR = 4

# Sentinel for the block of rows with a null id, since collect_set drops nulls.
_NO_BLOCK = "none"


class IdBlockTable:
    """A table partitioned into id-range blocks, where a merge rewrites only the affected blocks.

    Ids increase monotonically, so recent rows fall into a few blocks, whereas hash partitioning
    would spread them across all. Block width is derived from id density and stored with the table.
    It is recomputed once existing plus merged rows exceed four times the count it was sized for.
    """

    def __init__(
        self, folder: Folder, id_column: str, keep_versions: int | None = None
    ) -> None:
        self.table = StoredTable(
            folder, partition_by="id_block", keep_versions=keep_versions
        )
        self._id_column = id_column

    def merge(
        self,
        changes: DataFrame,
        change_count: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress,
        placement: Sequence | None = None,
    ) -> None:
        """Write `merge_fn(existing, changes)`. `changes` may be evaluated more than once.

        Passing a `placement` computed under the current layout avoids an extra scan of `changes`.
        """
        remaining_capacity = self.table.progress("room", -1) - change_count
        if remaining_capacity >= 0:
            layout = self.layout()

            def merge_blocks(existing: DataFrame, _: DataFrame) -> DataFrame:
                return self._in_blocks(
                    merge_fn(existing.drop("id_block"), changes), **layout
                )

            new_progress = {**progress, "room": remaining_capacity}
            if placement is None:
                self.table.merge(
                    self._in_blocks(changes, **layout), merge_blocks, new_progress
                )
            else:
                affected_blocks = [
                    None if block == _NO_BLOCK else block for block in placement
                ]
                merged_df = merge_blocks(self.table.read(affected_blocks), changes)
                self.table.replace_partitions(merged_df, affected_blocks, new_progress)
            return
        existing = self.read() if self.table.exists() else changes.limit(0)
        if placement is None or self.table.exists():
            combined_df = existing.unionByName(changes)
            row_count, quartiles = combined_df.agg(
                count("*"), self._quartiles()
            ).first()
        else:
            row_count, quartiles = change_count, placement
        layout = self._layout_for(row_count, quartiles)
        new_progress = {
            **progress,
            "layout": layout,
            "room": (_GROWTH_FACTOR - 1) * row_count,
        }
        self.table.replace(
            self._in_blocks(merge_fn(existing, changes), **layout), new_progress
        )

    def read(self) -> DataFrame:
        """Read the current rows, without the partition column."""
        return self.table.read().drop("id_block")

    def layout(self) -> dict[str, int] | None:
        """Return the current partition layout, or None before the first merge."""
        return self.table.progress("layout")

    def placement(self) -> Column:
        """Return an aggregate over the changes that computes the `placement` argument of `merge`.

        It yields the affected blocks, or the id quartiles if the table has no layout yet.
        """
        if (layout := self.layout()) is None:
            return self._quartiles()
        block = self._block(**layout).cast("string")
        return collect_set(coalesce(block, lit(_NO_BLOCK)))

    def _in_blocks(self, rows: DataFrame, **layout: int) -> DataFrame:
        return rows.withColumn("id_block", self._block(**layout))

    def _block(self, ids_per_block: int, blocks: int) -> Column:
        block = call_function("div", col(self._id_column), lit(ids_per_block))
        return pmod(block, lit(blocks)).cast("int")

    def _quartiles(self) -> Column:
        return percentile_approx(self._id_column, [0.25, 0.75], 100)

    def _layout_for(
        self, row_count: int, quartiles: Sequence[int] | None
    ) -> dict[str, int]:
        """Compute a layout, estimating id density from the interquartile range to ignore outliers."""
        q1, q3 = quartiles or (0, 0)
        rows_per_block = min(max(row_count // _MIN_BLOCKS, _FEWEST_ROWS), _MOST_ROWS)
        required_blocks = math.ceil(max(row_count, 1) / rows_per_block)
        # Allocate twice the blocks needed for growth; outlier ids wrap around and share blocks.
        block_width = min(2 * (q3 - q1) // required_blocks + 1, 2**62)
        return {
            "ids_per_block": block_width,
            "blocks": 2 * _GROWTH_FACTOR * required_blocks,
        }
