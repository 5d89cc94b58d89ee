"""Writing web pages to WARC archives and reading them back.

The same pages always give the same files. Records are sorted by URL over the
whole table, and running totals of their compressed sizes say which file each
belongs to, so files do not depend on how Spark splits the work. A page whose
payload another one has too is written as a ``revisit`` of it.

The pages are read twice: first to measure their records, from which the files
are planned, then to build them. The plan is written in blocks that follow the
rows of the input files, so each task reads the part about its own rows, and a
record is moved only once, to the task that writes its file.

A task writes each file under a temporary name of its own, so a lost or
repeated attempt never touches a finished file. Only after all files are
written are those of the successful attempts renamed, and a manifest lists
them. Readers go by the manifest.
"""

from __future__ import annotations

import uuid
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.ranking import running_total_within
from shopframe.llm.row_keys import ROW_KEY, with_row_key
from shopframe.llm.text_columns import stored
from shopframe.llm.warc_records import build_record, digest_hex, read_records, sha1_hex
from shopframe.session import remove_own_folder

#: Compressed bytes after which the next file begins.
FILE_BYTES = 32 << 20
#: Payloads shorter than this are always written in full.
REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
_MANIFEST = "name string, temporary string, records long, bytes long"
#: What a revisit record takes up, for planning the files.
REVISIT_RECORD_BYTES = 420
#: Rows of an input file whose plan is read at once.
PLAN_ROWS = 50_000


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def _measured(date: str):
    """What is needed to plan the files: payload digest and size, record id and compressed size of every page."""

    def measure(batches):
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(batch.column(name).to_pylist() for name in ("id", "url", "html"))):
                payload = html.encode()
                digest = sha1_hex(payload)
                record_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}\n{url}\n{digest}"))
                size = len(build_record(record_id, page_id, url, date, digest, len(payload), payload))
                rows.append((digest, len(payload), record_id, size))
            digests, n_bytes, record_ids, sizes = map(list, zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "url", *ROW_KEY]).columns, pa.array(digests, pa.string()), pa.array(n_bytes, pa.int64()),
                 pa.array(record_ids, pa.string()), pa.array(sizes, pa.int64())],
                names=["id", "url", *ROW_KEY, "digest", "n_bytes", "record_id", "size"])

    return measure


def _planned(pages: DataFrame, file_bytes: int) -> DataFrame:
    """Per row: its record id, the record it revisits, if any, and its file and place there."""
    # Rows that agree in everything are numbered, so that each gets a record id of its own.
    copy = F.row_number().over(Window.partitionBy("record_id").orderBy(*ROW_KEY))
    other_id = F.concat(F.substring("record_id", 1, 24), F.substring(F.sha1(F.concat("record_id", F.col("copy"))), 1, 12))
    named = stored(pages.withColumn("copy", copy).withColumn(
        "own_id", F.when(F.col("copy") == 1, F.col("record_id")).otherwise(other_id)))
    shared = named.where(F.col("n_bytes") >= REVISIT_BYTES).groupBy("digest", "n_bytes").agg(
        F.max(F.struct("id", "own_id"))["own_id"].alias("response"), F.count(F.lit(1)).alias("times")).where("times > 1")
    planned = named.join(shared, ["digest", "n_bytes"], "left").withColumn(
        "refers_to", F.when(F.col("response") != F.col("own_id"), F.col("response"))).withColumn(
        "size", F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(REVISIT_RECORD_BYTES))
    order = [F.asc(name) for name in ("url", "id", "digest", "own_id")]
    placed = running_total_within(planned.drop("response", "times"), order, "size", name="through")
    return placed.withColumn("file", F.floor((F.col("through") - F.col("size")) / file_bytes))


def _final_records(plan_folder: str, date: str):
    """The record of every page as the plan has it, with its file and its place there."""

    def build(batches):
        storage, path = _storage(plan_folder)
        block, plan = None, {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                built = []
                for row in batch.slice(start, 1000).to_pylist():
                    file, number = (row[name] for name in ROW_KEY)
                    if block != (file, number // PLAN_ROWS):
                        block = file, number // PLAN_ROWS
                        table = pq.read_table(f"{path}/{ROW_KEY[0]}={file}/block={block[1]}", filesystem=storage, partitioning=None)
                        plan = dict(zip(table.column("number").to_pylist(), range(len(table))))
                    at = plan[number]
                    own_id, refers_to, in_file, through = (
                        table.column(name)[at].as_py() for name in ("own_id", "refers_to", "file", "through"))
                    payload = row["html"].encode()
                    built.append((in_file, through, build_record(
                        own_id, row["id"], row["url"], date, sha1_hex(payload), len(payload), b"" if refers_to else payload, refers_to)))
                yield pa.RecordBatch.from_pydict(dict(zip(("file", "through", "record"), map(list, zip(*built)))))

    return build


def _write_files(folder: str):
    """Write the records of each file, which arrive together and in order, under a temporary name."""

    def write(batches):
        storage, path = _storage(folder)
        rows = (row for batch in batches for start in range(0, batch.num_rows, 256)
                for row in batch.slice(start, 256).to_pylist())
        for number, members in groupby(rows, key=lambda row: row["file"]):
            name, temporary = f"pages-{number:08d}.warc.gz", f"_temporary/{uuid.uuid4().hex}"
            count = size = 0
            with storage.open_output_stream(f"{path}/{temporary}") as file:
                for row in members:
                    size += file.write(row["record"])
                    count += 1
            yield pa.RecordBatch.from_pydict({"name": [name], "temporary": [temporary], "records": [count], "bytes": [size]})

    return write


def _rename(folder: str):
    def rename(batches):
        storage, path = _storage(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds the file already in place.
                if storage.get_file_info(f"{path}/{row['temporary']}").type != fs.FileType.NotFound:
                    storage.move(f"{path}/{row['temporary']}", f"{path}/{row['name']}")
            yield batch

    return rename


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = DATE, file_bytes: int = FILE_BYTES) -> None:
    """Write every row of ``pages`` as a WARC record below ``folder``, which must be new and on shared storage.

    The payload is the HTML in UTF-8; null is empty. Of equal payloads of at
    least ``REVISIT_BYTES``, the page with the largest id is the response and
    the others revisit it. Null ids and URLs are left out of the headers or
    replaced by ``about:blank``. Other columns are ignored; an empty table
    gives an empty manifest.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = with_row_key(rows)
    kinds = dict(rows.dtypes)
    plan = _planned(rows.mapInArrow(_measured(date), (
        f"id {kinds['id']}, url string, {ROW_KEY[0]} {kinds[ROW_KEY[0]]}, {ROW_KEY[1]} {kinds[ROW_KEY[1]]}, "
        "digest string, n_bytes long, record_id string, size long")), file_bytes)
    plan_folder = f"{folder}/_plan"
    by_input = [F.col(ROW_KEY[0]), F.floor(F.col(ROW_KEY[1]) / PLAN_ROWS).alias("block")]
    plan.select(*by_input, F.col(ROW_KEY[1]).alias("number"), "own_id", "refers_to", "file", "through").repartition(
        ROW_KEY[0], "block").write.partitionBy(ROW_KEY[0], "block").parquet(plan_folder)
    records = rows.mapInArrow(_final_records(plan_folder, date), "file long, through long, record binary")
    storage, path = _storage(folder)
    storage.create_dir(f"{path}/_temporary", recursive=True)
    written = stored(records.repartition("file").sortWithinPartitions("file", "through").mapInArrow(
        _write_files(folder), _MANIFEST))
    written.mapInArrow(_rename(folder), _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    for finished in (plan_folder, f"{folder}/_temporary"):
        remove_own_folder(pages.sparkSession, finished)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` lists.

    Returns ``record_id``, ``page_id`` (as text), ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` (bare hex SHA-1), ``refers_to`` (the
    record id a revisit refers to) and, if ``payloads``, ``payload`` (null for
    revisits). Digests are checked in any case.
    """
    schema = ("record_id string, page_id string, url string, record_type string, payload_bytes long, "
              "payload_digest string, refers_to string" + ", payload binary" * payloads)
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    arrow_schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def read(batches):
        storage, path = _storage(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with storage.open_input_stream(f"{path}/{name}", compression=None) as file:
                for warc, http, payload in read_records(file):
                    revisit = warc["warc-type"] == "revisit"
                    row = (warc["warc-record-id"], warc.get("page-id"), warc["warc-target-uri"], warc["warc-type"],
                           int(http["content-length"]), digest_hex(warc["warc-payload-digest"]), warc.get("warc-refers-to"))
                    rows.append((*row, None if revisit else payload) if payloads else row)
                    held += len(payload) if payloads else 0
                    if held > FILE_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)  # one task per file
