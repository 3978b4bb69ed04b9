"""Archives and URL verdicts over small pages that the tests build."""

import base64
import gzip
import hashlib
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import host_trust, warc
from tickframe.storage import scratch_path

PAGES = [(3, "http://a/1", "same"), (1, "http://a/\r\nX: 1 %41é", "same"), (2, None, None), (4, "u", ""), (5, "v", "x\r\n\r\ny" * 9000), (None, "w", "same")]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archives_round_trip(spark):
    warc.register(spark)
    path = scratch_path(spark, "archive")
    records = warc.records(_pages(spark, PAGES), "page_id", "url", F.col("html").cast("binary"))
    records.write.format("warc").option("fileBytes", 300).mode("append").save(path)
    back = spark.read.format("warc").load(path)
    number = lambda record: int(record.removeprefix("urn:page:") or 0) or None
    rows = {number(r.record_id): r for r in back.collect()}
    assert len(rows) == 6 and {number(r.record_id) for r in back.filter("record_type = 'revisit'").collect()} == {3, 4, None}
    assert rows[3].refers_to == rows[None].refers_to == "urn:page:1" and rows[4].refers_to == "urn:page:2"
    for page, url, html in PAGES:
        row, payload = rows[page], (html or "").encode()
        assert row.target_uri == url and row.payload_bytes == len(payload)
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == "revisit" or row.payload == payload


URIS = ["http://a/x%20y", "http://a/x%20y%2Fz", "http://a/é?q=1#f", "http://a/ b", " http://a/\t", "<x>", ""]


def test_addresses_are_stored_as_they_are():
    for uri in URIS:
        row = {"record_id": "urn:page:1", "record_type": "response", "target_uri": uri, "payload_digest": None, "refers_to": None}
        plain = warc.record_bytes(row | {"payload": b"x", "payload_bytes": 1})
        assert b"\r\nWARC-Record-ID: <urn:page:1>\r\n" in plain
        if uri.strip() == uri:
            assert f"\r\nWARC-Target-URI: {uri}\r\n".encode() in plain
        (back,) = warc._Records(io.BytesIO(plain), {})
        assert back == row | {"payload": b"x", "payload_bytes": 1}


def test_archives_of_other_tools_are_read_unchanged():
    plain = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:7>\r\n"
        b"WARC-Target-URI: http://a/x%20y%2Fz\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    for archive in (plain * 2, gzip.compress(plain) * 2):
        rows = list(warc._Records(io.BytesIO(archive), {"record_type": {"resource"}}))
        assert [(r["record_id"], r["target_uri"], r["payload"]) for r in rows] == [("urn:uuid:7", "http://a/x%20y%2Fz", b"hi")] * 2


def test_unwanted_payloads_stay_packed():
    row = {"record_id": "1", "record_type": "response", "target_uri": "u", "payload_digest": None, "refers_to": None, "payload_bytes": 1 << 20}
    member = warc._member(warc.record_bytes(row | {"payload": os.urandom(1 << 20)}))
    broken = member[: len(member) // 2] + bytes(len(member) - len(member) // 2)  # unpacking this payload would fail
    wanted = warc._member(warc.record_bytes(row | {"record_id": "2", "payload": b"x"}))
    (found,) = warc._Records(io.BytesIO(broken + wanted), {"record_id": {"2"}})
    assert found["payload"] == b"x"


def test_s3_addresses_of_spark_are_known():
    assert [warc.location(f"{s}://b/k") for s in ("s3a", "s3n", "s3", "file")] == ["s3://b/k"] * 3 + ["file://b/k"]


def test_rules_and_links(spark):
    link = '<a href="http://{}/x">'.format
    pages = _pages(
        spark,
        [
            (1, "http://Good.org/a?b", link("friend.com") + '<a href="/own">'),
            (2, "https://friend.com#x", ""),
            (3, "http://spam.com/", link("bad.net")),
            (4, "http://sub.bad.net/ok/1", link("friend.com")),
            (5, "http://bad.net/x", None),
            (6, None, None),
            (7, "no scheme", link("bad.net")),
        ],
    )
    rules = spark.createDataFrame(
        [("block", "net", "/"), ("allow", "bad.net", "/ok/"), ("allow", "org", "/")], "verdict string, host string, path string"
    )
    rows = {r.page_id: r for r in host_trust.judge(pages, rules).collect()}
    assert {i: r.verdict for i, r in rows.items()} == {1: "allow", 2: "allow", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow"}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[4].rule) == ("good.org", "/a", "org/", "bad.net/ok/")
    assert (rows[2].host, rows[2].path, rows[6].host, rows[2].rule) == ("friend.com", "", "", None)
    assert host_trust.judge(_pages(spark, []), rules).count() == 0


def test_ranks_in_a_ring_match_a_dense_solution(spark):
    n, follow = 6, 0.85
    pairs = [(i, (i + 1) % n) for i in range(n)] + [(0, 3)]
    links = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in pairs], "src string, dst string")
    step = np.zeros((n, n))
    for a, b in pairs:
        step[b, a] = follow / sum(x == a for x, _ in pairs)
    want = np.linalg.solve(np.eye(n) - step, np.eye(n)[0])
    ranks = {r.host: r["rank"] for r in host_trust.spread(links, spark.createDataFrame([("h0",)], "host string")).collect()}
    # What is still under way when it ends can add up to least / (1 - follow) at most.
    assert [ranks[f"h{i}"] for i in range(n)] == pytest.approx(want, abs=1e-3 / (1 - follow))


def test_links_without_a_scheme_count(spark):
    html = """<a href="//b.org/x"> <a href='HTTP://C.org'> <a href=/local/d.org> <a href="e.org//f.org">"""
    assert {tuple(r) for r in host_trust.host_links(_pages(spark, [(1, "http://a.org/", html)])).collect()} == {("a.org", "b.org"), ("a.org", "c.org")}
