"""Archives written and read back. All pages are made up for the tests."""

import base64
import hashlib
import io

import zstandard

from meterlens.llm import warc
from tests.llm.rows import prose

SCHEMA = "page_id long, url string, html string, archive string, refers_to string"


def pages():
    texts = ["", None, "same", "same", "same", "é漢🙂\r\n\r\nWARC/1.1\r\n", "\n", prose(1, 40000), prose(2, 9), prose(2, 9)]
    return [(k, None if k == 3 else f"http://example.org/{k} \r\nx", t, "x", "y") for k, t in enumerate(texts)]


def test_index_equals_the_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 900)
    given = {k: (html or "").encode() for k, _, html, *_ in pages()}
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA).repartition(2), folder)
    entries = warc.index(spark, folder)
    got = {r.page_id: r for r in entries.collect()}
    assert set(got) == set(given)
    for k, payload in given.items():
        last = max(j for j, other in given.items() if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want = (len(payload), digest) + (("response", None) if k == last else ("revisit", last))
        assert (got[k].payload_bytes, got[k].payload_digest, got[k].record_type, got[k].refers_to) == want
    assert got[3].url is None and got[4].url == "http://example.org/4%20%0D%0Ax"
    wanted = spark.createDataFrame([(2,), (1,), (5,), (7,), (99,)], "page_id long")
    fetched = {r.page_id: r.html.encode() for r in warc.fetch(spark, folder, wanted, entries).collect()}
    assert fetched == {k: given[k] for k in (1, 2, 5, 7)}


def test_a_plain_zstandard_reader_unpacks_a_bundle(spark, tmp_path):
    folder = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA).coalesce(1), str(folder))
    (file,) = folder.glob("part-*")
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read_bytes()), read_across_frames=True)
    found = list(warc.records(reader.read()))
    assert len(found) == len(pages())


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.index(spark, folder).count() == 0
