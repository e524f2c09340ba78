import gzip
import os
from collections import Counter

import pytest

from terracell.llm import archive
from terracell.session import work_path

PAGES = ([(i, f"http://example.org/{i}", f"<p>page {i} " + "text " * (i % 7 * 40)) for i in range(60)]
         + [(100 + i, "http://example.org/copy", "<p>same\r\n\r\nWARC/1.1\r\n") for i in range(9)]
         + [(200, None, None), (201, "u r l", ""), (None, "x", "lost"), (None, "x", "lost"), (7, "again", "<p>page 7 "), (300, "e", "é"), (300, "e", "é")])


def written(spark, rows, **options):
    folder = work_path(spark, "test-archive", fresh=True)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'z' as key", "1 as shard")
    return folder, archive.write_archive(pages, folder, **options)


def test_pages_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK", 8)
    folder, manifest = written(spark, PAGES, shard_bytes=4000, file_bytes=900)
    records = archive.read_archive(spark, folder)
    back = Counter((r.page_id, r.html) for r in archive.restore_pages(records).collect())
    assert back == Counter((page, html or "") for page, _, html in PAGES)
    files = manifest.collect()
    assert sum(f.records for f in files) == len(PAGES) and len({f.shard for f in files}) > 1 and len(files) > len({f.shard for f in files})
    same = {r.page_id: (r.record_type, r.refers_to) for r in records.collect() if r.page_id in range(100, 109)}
    assert same == {i: ("revisit", 108) for i in range(100, 108)} | {108: ("response", None)}
    assert {f.name for f in files} | {"manifest"} == {n for n in os.listdir(archive.storage(folder)[1]) if not n.startswith(".")}


def test_same_pages_give_the_same_files(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK", 8)
    contents = []
    for rows in (PAGES, PAGES[::-1]):
        folder, manifest = written(spark, rows, shard_bytes=4000)
        root = archive.storage(folder)[1]
        contents.append({f.name: open(f"{root}/{f.name}", "rb").read() for f in manifest.collect()})
    assert contents[0] == contents[1]


def test_short_payloads_are_never_revisits(spark):
    folder, _ = written(spark, [(1, "a", "abc"), (2, "a", "abc"), (3, "b", "abcdef"), (4, "b", "abcdef")], min_revisit_bytes=4)
    assert sorted((r.page_id, r.record_type) for r in archive.read_archive(spark, folder).collect()) == [
        (1, "response"), (2, "response"), (3, "revisit"), (4, "response")]


def test_empty_table(spark):
    folder, manifest = written(spark, [])
    assert manifest.count() == 0 and archive.read_archive(spark, folder).count() == 0


def test_damaged_record_is_an_error(tmp_path):
    data = archive.make_record(1, "u", b"payload", archive.CRAWLED)
    path = tmp_path / "one.gz"
    path.write_bytes(gzip.compress(data.replace(b"payload", b"Payload")))
    with gzip.open(path) as stream, pytest.raises(ValueError, match="damaged"):
        list(archive.read_records(stream))
