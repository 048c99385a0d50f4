"""Tables of mergeable summaries that a stream adds to, batch by batch.

Each batch puts its summaries in a folder of its own.  Every ``fanout`` batches
are merged into one folder, every ``fanout`` of those into a larger one, and so on.
Readers take the largest folders, so the cost of a read follows the size of the
table, not the number of batches.  A folder counts once it is complete and is
never changed or removed; a restart in the middle of a batch or a merge does the
same work again.  Merged folders may be deleted once no reader is left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from premia.sources.model_store import path_exists
from premia.streaming.files import folder_names

#: Folders of summaries that are merged into the next larger one.
FANOUT = 10


@dataclass(frozen=True)
class SummaryTable:
    path: str
    schema: str
    #: One summary per key from several, in any order.
    merge: Callable[[DataFrame], DataFrame]
    fanout: int = FANOUT

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/batches={first}-{last}"

    def folders(self, spark: SparkSession) -> list[str]:
        """The largest complete folders that together hold every batch once."""
        spans = []
        for name in folder_names(spark, self.path):
            if name.startswith("batches=") and path_exists(spark, f"{self.path}/{name}/_SUCCESS"):
                first, last = map(int, name.removeprefix("batches=").split("-"))
                spans.append((first, -last))
        chosen, reached = [], -1
        for first, last in sorted(spans):
            if first > reached:
                chosen.append(self._folder(first, -last))
                reached = -last
        return chosen

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged summaries of all batches so far."""
        folders = self.folders(spark)
        return self.merge(spark.read.schema(self.schema).parquet(*folders) if folders
                          else spark.createDataFrame([], self.schema))

    def add(self, summaries: DataFrame, batch_id: int) -> None:
        """Store a batch's summaries, and merge the folders that it completes a set of."""
        spark = summaries.sparkSession

        def store(df: DataFrame, path: str) -> None:
            if path_exists(spark, f"{path}/_SUCCESS"):
                # The stream only commits its state if the batch is read, also when it is replayed.
                df.write.format("noop").mode("overwrite").save()
            else:
                df.write.mode("overwrite").parquet(path)

        store(summaries, self._folder(batch_id, batch_id))
        part, size = 1, self.fanout
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = [self._folder(start, start + part - 1) for start in range(first, batch_id + 1, part)]
            store(self.merge(spark.read.schema(self.schema).parquet(*parts)), self._folder(first, batch_id))
            part, size = size, size * self.fanout
