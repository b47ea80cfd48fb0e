"""Split a source into incremental loads, each of which processes every source file once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from supplymart.sources import files
from supplymart.sources.stored import StoredTable


@dataclass(frozen=True)
class IncrementalLoad:
    """A load of the rows with an arrival date in ``[start, end)``. None leaves that side unbounded.

    Spark's file source tracks the files each load has processed in a checkpoint inside the target table. Files are
    tracked by path, so new rows must land under a new file name.
    """

    number: int
    start: date | None
    end: date | None

    def covers(self, arrival_column: str) -> Column:
        on_or_after_start = (
            col(arrival_column) >= self.start if self.start else lit(True)
        )
        return (
            on_or_after_start & (col(arrival_column) < self.end)
            if self.end
            else on_or_after_start
        )

    def catch_up(
        self,
        table: StoredTable,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
    ) -> None:
        """Run ``process_batch`` on rows from files new to this load. An interrupted batch is replayed on restart."""
        table.finish_stopped_write()
        writer = stream_df.writeStream.foreachBatch(
            lambda df, _: process_batch(df)
        ).trigger(availableNow=True)
        query = writer.option("checkpointLocation", self._checkpoint(table)).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def has_finished(self, table: StoredTable) -> bool:
        """Return whether this load has committed at least one batch to ``table``."""
        return bool(
            files.glob_paths(table.spark, f"{self._checkpoint(table)}/commits/[0-9]*")
        )

    def _checkpoint(self, table: StoredTable) -> str:
        return f"{table.path}/_loads/{self.number}_{self.start or 'open'}_{self.end or 'open'}"


def cut_into_loads(cutoffs: Sequence[date]) -> list[IncrementalLoad]:
    bounds = [None, *sorted(cutoffs), None]
    return [
        IncrementalLoad(number, *bounds[number - 1 : number + 1])
        for number in range(1, len(bounds))
    ]
