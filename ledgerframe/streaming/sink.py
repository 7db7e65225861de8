"""An exactly-once folder sink for `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class BatchFolders:
    """A table stored as one Parquet folder per micro-batch: root/batch=<id>/.

    Writing batch `id` again overwrites exactly that folder, which makes replays
    after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by or []

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/batch={batch_id}")

    def _batches(self) -> list[int]:
        """The ids of stored batches; storage errors are raised."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch=*")
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
        return sorted(int(f.getPath().getName().removeprefix("batch=")) for f in found or [])

    def last(self, before: int | None = None) -> int | None:
        """The id of the newest batch (older than batch `before`)."""
        return max((b for b in self._batches() if before is None or b < before), default=None)

    def one(self, schema: str, batch_id: int | None) -> DataFrame:
        """The rows of one batch; no batch has no rows."""
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/batch={batch_id}")

    def numbered(self, schema: str, after: int | None = None, before: int | None = None) -> DataFrame:
        """The rows of all batches between `after` and `before`, both left out, with their `batch`."""
        own = [b for b in self._batches() if (after is None or b > after) and (before is None or b < before)]
        if not own:
            return self.spark.createDataFrame([], f"{schema}, batch int")
        return (self.spark.read.option("basePath", self.root).schema(f"{schema}, batch int")
                .parquet(*[f"{self.root}/batch={b}" for b in own]))

    def read(self, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.option("basePath", self.root)
        if schema is not None:
            if not self._batches():
                return self.spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        df = reader.parquet(f"{self.root}/batch=*")
        drop = ["batch", *self.partition_by]
        return df.drop(*[c for c in drop if c in df.columns])


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from `checkpoint`).

    A batch is kept while `handle` writes its tables, so it is computed once."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
