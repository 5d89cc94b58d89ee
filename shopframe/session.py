"""Session helpers: sensible defaults and the shared work folder.

Jobs that write intermediate or final tables put them below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
real cluster, so a job that is retried after an executor loss finds what an
earlier attempt wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce to the advisory partition size rather than to the core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates of timestamps are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per-key sums, seen keys) lives in RocksDB, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files (exact ranks, model features) once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopframe", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be set by whoever runs the session; the library never falls back
    to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared work folder; ``fresh`` adds a unique suffix."""
    names = list(parts)
    if fresh:
        names[-1] = f"{names[-1]}-{uuid.uuid4().hex[:12]}"
    return "/".join([checkpoint_root(spark), "shopframe", *names])


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, on whatever storage it names; empty if there are none."""
    file_system, hadoop_path = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in file_system.globStatus(hadoop_path) or [])


def concatenate_files(spark: SparkSession, sources: list[str], target: str) -> None:
    """Write the bytes of all ``sources``, one after another, to the new file ``target``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file_system, target_path = _file_system(spark, target)
    out = file_system.create(target_path, False)
    try:
        for source in sources:
            source_system, source_path = _file_system(spark, source)
            part = source_system.open(source_path)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            finally:
                part.close()
    finally:
        out.close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Give the file ``source`` the name ``target``, in place of a file that has it."""
    context = spark.sparkContext
    options = context._gateway.new_array(context._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = context._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    _, source_path = _file_system(spark, source)
    _, target_path = _file_system(spark, target)
    files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(source_path.toUri(), context._jsc.hadoopConfiguration())
    files.rename(source_path, target_path, options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never a path it was given)."""
    file_system, hadoop_path = _file_system(spark, path)
    file_system.delete(hadoop_path, True)
