import gzip
import hashlib
import os
import tempfile
from pathlib import Path

from cnpguard.llm.warc_chunks import chunk_table, find_revisits, read_archives, write_archives

PAYLOADS = [
    (1, b"x" * 1000), (2, b"x" * 1000), (9, b"x" * 1000), (3, b"x" * 999), (4, b"x" * 999), (5, b""), (6, None),
    (7, b"a\r\nb\r\n\r\n0\r\n\r\nWARC/1.1\r\n" * 40), (8, bytes(range(256)) * 9), (8, b"same id, other payload"), (10, b"\r\n" * 700),
]


def archived(spark, rows, chunk_bytes):
    records = spark.createDataFrame([(str(i), f"http://h/{i}\r\nX: y", p) for i, p in rows], "id string, uri string, payload binary")
    chunks = chunk_table(records, chunk_bytes)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warc")
    write_archives(chunks, find_revisits(chunks, chunks["id"].cast("long")), path, chunk_bytes)
    return path, read_archives(spark, path)


def test_round_trip_with_revisits_at_several_chunk_sizes(spark):
    for chunk_bytes in (7, 512, 65536):
        path, back = archived(spark, PAYLOADS, chunk_bytes)
        rows = sorted(back.collect(), key=lambda r: r.chunk)
        ends = [r for r in rows if r["last"]]
        want = sorted((str(i), len(p or b""), hashlib.sha1(p or b"").hexdigest()) for i, p in PAYLOADS)
        assert sorted((r.id, r.bytes, r.digest) for r in ends) == want
        assert {r.id: r.refers_to for r in ends if r.record_type == "revisit"} == {"1": "9", "2": "9"}
        for i in ("7", "9", "10"):
            assert b"".join(r.data for r in rows if r.id == i) == dict((str(k), v) for k, v in PAYLOADS)[i]
        assert max(len(r.data) for r in rows) <= chunk_bytes


def test_content_lengths_match_the_written_bytes(spark):
    path, _ = archived(spark, PAYLOADS, 100)
    seen = 0
    for file in Path(path).glob("part-*"):
        raw = gzip.decompress(file.read_bytes())
        while raw:
            head, _, rest = raw.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
            length = int(head.rpartition(b"Content-Length: ")[2])
            assert rest[length:length + 4] == b"\r\n\r\n"
            raw = rest[length + 4:]
            seen += 1
    assert seen == len(PAYLOADS)


def test_no_records(spark):
    assert archived(spark, [], 100)[1].count() == 0
