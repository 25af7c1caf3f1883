from __future__ import annotations

import base64
import gzip
import hashlib

from panelforge.llm.web_archive import archive_report, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/x y\r\nWARC-Type: forged", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, None, "same"), (5, "u", "same"), (3, "u", "same")]
    pages += [(4, "u", None), (6, "u", ""), (7, "u", "ü" * 400_000), (8, "u", " \n"), (8, "u", " \n"), (None, "u", "same"), (None, "u", "alone")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(frame.repartition(3), str(tmp_path / "warc"))
    records = read_archives(spark, str(tmp_path / "warc"))
    rows = archive_report(spark, str(tmp_path / "warc")).collect()
    newest = {}
    for i, _, html in pages:
        newest[html or ""] = max(newest.get(html or "", -1), i or -1)

    def expected(i, html):
        content, top = (html or "").encode(), newest[html or ""]
        is_first = i == top or top == -1
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        return i, len(content), digest, "response" if is_first else "revisit", None if is_first else top

    assert sorted(map(str, map(tuple, rows))) == sorted(str(expected(i, html)) for i, _, html in pages)
    texts = {r.record_id: r.payload for r in records.where("record_type = 'response'").collect()}
    assert texts["<urn:page:1>"] == pages[0][2].encode() and texts["<urn:page:7>"] == pages[6][2].encode() and texts["<urn:page:6>"] == b""


def test_pages_in_other_encodings_and_records_without_http(spark, tmp_path):
    page, note = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\n\r\né".encode("latin-1"), b"software: x\r\n\r\ny"
    kinds = [(b"response", b"application/http; msgtype=response", page), (b"warcinfo", b"application/warc-fields", note)]
    record = b"WARC/1.0\r\nWARC-Type: %b\r\nContent-Type: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(b"".join(record % (kind, content, len(block), block) for kind, content, block in kinds))
    rows = {r.record_type: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    assert rows == {"response": b"\xe9", "warcinfo": note}


def test_damaged_payload_shows_in_the_report(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "whole page")], "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    for part in (tmp_path / "warc").glob("*.gz"):
        (tmp_path / "damaged.warc").write_bytes(gzip.decompress(part.read_bytes()).replace(b"whole page", b"wrong page"))
    row = archive_report(spark, str(tmp_path / "damaged.warc")).first()
    assert row.payload_digest == base64.b32encode(hashlib.sha1(b"wrong page").digest()).decode()


def test_filters_are_pushed_and_payloads_skipped(spark, tmp_path):
    frame = spark.createDataFrame([(i, f"u{i % 3}", f"{i // 2}") for i in range(20)], "page_id long, url string, html string")
    write_archives(frame, str(tmp_path / "warc"))
    chosen = read_archives(spark, str(tmp_path / "warc"), payload=False).where("record_type = 'revisit' and target_uri in ('u0', 'u1') and refers_to is not null")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert " Filter " not in plan
    rows = chosen.collect()
    assert len(rows) == sum(i % 2 == 0 and i % 3 < 2 for i in range(20)) and {r.payload for r in rows} == {None}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0
