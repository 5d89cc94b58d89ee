from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shopframe.llm.warc_archive import read_archives, write_archives
from shopframe.session import work_path


def pages(spark):
    long, other = "<p>é</p>" * 400, "<i>x</i>\r\n\r\n" * 300
    rows = [(1, "http://a/1", long), (5, "http://b/2", long), (3, None, long), (7, "http://a/ü \n", other), (8, "", other),
            (8, "", other), (None, "http://n", other), (9, "http://s", "short"), (10, "http://s", "short"), (11, "http://e", None)]
    rows += [(100 + i, f"http://c/{i % 17}", f"<b>{i}</b>" * 150) for i in range(60)]
    return spark.createDataFrame([(*r, "x", 3) for r in rows], "page_id long, url string, html string, record_id string, size int")


def test_round_trip(spark):
    folder = work_path(spark, "warc", fresh=True)
    write_archives(pages(spark), folder, file_bytes=3000)
    assert spark.read.parquet(f"{folder}/manifest").count() > 3
    records = read_archives(spark, folder).collect()
    rows = [(p.page_id, (p.html or "").encode()) for p in pages(spark).collect()]
    key = lambda row: (str(row[0]), row[1:])
    want = sorted(((i, len(html), hashlib.sha1(html).hexdigest()) for i, html in rows), key=key)
    got = [(int(r.page_id) if r.page_id else None, r.payload_bytes, r.payload_digest) for r in records]
    assert sorted(got, key=key) == want
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    assert len({r.record_id for r in records}) == len(records)
    for r in records:
        if r.record_type == "revisit":
            first = responses[r.refers_to]
            same = [i for i, html in rows if hashlib.sha1(html).hexdigest() == r.payload_digest and i is not None]
            assert first.payload_digest == r.payload_digest and int(first.page_id) == max(same)
        else:
            assert hashlib.sha1(r.payload).hexdigest() == r.payload_digest
    assert sum(r.record_type == "revisit" for r in records) == 2 + 3


def test_same_pages_give_same_files(spark):
    digests = []
    for partitions in (1, 6):
        folder = work_path(spark, "warc", fresh=True)
        write_archives(pages(spark).repartition(partitions), folder, file_bytes=5000)
        files = spark.read.format("binaryFile").load(f"{folder}/*.warc.gz")
        digests.append(sorted((r.name, r.digest) for r in files.select(
            F.element_at(F.split("path", "/"), -1).alias("name"), F.sha1("content").alias("digest")).collect()))
    assert digests[0] == digests[1]


def test_empty_table(spark):
    folder = work_path(spark, "warc", fresh=True)
    write_archives(pages(spark).limit(0), folder)
    assert read_archives(spark, folder).collect() == []
