"""Starting streams and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.session import list_folders, remove_own_folder
from shopframe.sources.tables import ORDER_LINES_SCHEMA


def order_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Order-line files landing in ``landing_dir`` (parquet), oldest first."""
    return (spark.readStream.schema(ORDER_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``, replacing only that partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def run_available(stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, output_mode: str = "append") -> None:
    """Process everything that has landed, then stop (``availableNow``).

    Either ``handle_batch`` (a ``foreachBatch`` function) or ``sink_path`` (the
    exactly-once parquet file sink) receives the output.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handle_batch is not None:
        writer = writer.foreachBatch(handle_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch partitions of a partial table; empty if nothing was written yet."""
    schema += ", batch_id bigint"
    if not list_folders(spark, f"{path}/batch_id=*"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class MergedTable:
    """A table on shared storage that batches update in parts.

    Rows belong to a ``part`` (a month or a key range). A batch reads the parts
    it touches, merges its rows in and writes them anew under its own
    ``batch_id``; the newest version of each part is the table. A batch that
    runs again after a stop starts from the versions before it and replaces its
    own output, so nothing is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._written: list[str] = []

    def _newest(self, before: int | None = None) -> dict[str, tuple[int, str]]:
        newest: dict[str, tuple[int, str]] = {}
        for folder in list_folders(self.spark, f"{self.path}/batch_id=*/part=*"):
            batch, part = (name.split("=", 1)[1] for name in folder.rsplit("/", 2)[1:])
            if (before is None or int(batch) < before) and int(batch) >= newest.get(part, (-1, ""))[0]:
                newest[part] = int(batch), folder
        return newest

    def _read(self, folders: list[str]) -> DataFrame:
        schema = self.schema + ", part string"
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema + ", batch_id bigint").option("basePath", self.path)
        return reader.parquet(*folders).drop("batch_id")

    def read(self) -> DataFrame:
        """The table as it stands, without the part column."""
        return self._read([folder for _, folder in self._newest().values()]).drop("part")

    def read_parts(self, like: DataFrame) -> DataFrame:
        """The newest rows, with ``part``, of the parts that the rows of ``like`` belong to."""
        newest = self._newest()
        touched = [row[0] for row in like.select("part").distinct().collect()]
        return self._read([newest[part][1] for part in touched if part in newest])

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``changes`` (the table's columns, ``part`` and any others, which are left out) into the parts they touch.

        ``merge`` turns the old and new rows of these parts into the merged
        ones; it must keep ``part``. The number of parts is bounded by design.
        """
        touched = [row[0] for row in changes.select("part").distinct().collect()]
        before = self._newest(batch_id)
        old = self._read([before[part][1] for part in touched if part in before])
        folder = f"{self.path}/batch_id={batch_id}"
        merged = merge(old.unionByName(changes.select(old.columns)))
        merged = merged.select(*[F.col(f.name).cast(f.dataType) for f in self._read([]).schema])
        merged.write.mode("overwrite").partitionBy("part").parquet(folder)
        # Versions of this run that two later ones replace are needed neither by readers nor by a repeated batch.
        kept = {folder for _, folder in [*self._newest(batch_id).values(), *self._newest().values()]}
        for old_folder in [folder for folder in self._written if folder not in kept]:
            remove_own_folder(self.spark, old_folder)
            self._written.remove(old_folder)
        self._written += list_folders(self.spark, f"{folder}/part=*")
