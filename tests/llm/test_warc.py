"""Archives read back as they were written, and the order of their captures.

The pages are made up for these tests.
"""

import base64
import hashlib
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetqc.llm import warc

SCHEMA = "page_id long, url string, html string, id string, digest int, original string"
# Payloads that look like parts of an archive.
PAYLOADS = [
    None,
    "",
    "\r\n",
    "\r\n\r\n",
    "end\r\n\r\n",
    "é\n\r",
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
    "\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:0>\r\n",
    "\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: ",
    "x" * 200_000,
]
URLS = [None, "", "http://www.b.example/c d\r\n", "no address: x", "HTTPS://b.Example/?q=1"]


def folder():
    return tempfile.mkdtemp(prefix="warc-") + "/archive"


@pytest.mark.parametrize("revisit_from", [0, 3])
def test_archives_return_every_page(spark, revisit_from):
    rows = [(i, URLS[i % len(URLS)], PAYLOADS[i * 7 % len(PAYLOADS)], "x", 1, "y") for i in range(30)]
    out = folder()
    warc.write(spark.createDataFrame(rows, SCHEMA).repartition(3), out, revisit_from)
    got = {int(r.id): r for r in warc.read(spark, out).collect()}
    assert len(got) == 30
    first = {}
    for i, _, text, *_ in rows:
        payload = (text or "").encode()
        original = first.setdefault(payload, i) if len(payload) >= revisit_from else i
        row = got[i]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if original == i else ("revisit", str(original)))
        assert row.payload == ((text or "") if original == i else None)


@pytest.mark.parametrize("text", ["same text", "some longer text"])
def test_a_damaged_record_raises_an_error(spark, text):
    out, changed = folder(), folder()
    warc.write(spark.createDataFrame([(1, "http://a.example/", "some text", "", 1, "")], SCHEMA), out)
    whole = spark.read.text(out, wholetext=True).select(F.regexp_replace("value", "\r\n\r\n$", "").alias("value"))
    whole.select(F.replace("value", F.lit("some text"), F.lit(text))).write.option("lineSep", warc.END).text(changed)
    with pytest.raises(Exception, match="damaged record"):
        warc.read(spark, changed).collect()


def test_frequent_payloads_find_their_original(spark, monkeypatch):
    monkeypatch.setattr(warc, "FREQUENT", 4)
    rows = [(i, None, "common" if i % 2 else f"pair {i // 4}", "", 1, "") for i in range(40)]
    out = folder()
    warc.write(spark.createDataFrame(rows, SCHEMA), out)
    got = {int(r.id): r.refers_to for r in warc.read(spark, out).collect()}
    first = {}
    assert got == {r[0]: None if first.setdefault(r[2], r[0]) == r[0] else str(first[r[2]]) for r in rows}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 1000])
def test_runs_are_merged_in_order(n):
    keys = [random.Random(n).randrange(30) for _ in range(n)] if n != 50 else list(range(50, 0, -1))
    starts = [i for i in range(n) if not i or keys[i] < keys[i - 1]]
    places = list(warc.merged(keys, starts))
    assert sorted(places) == list(range(n)) and [keys[i] for i in places] == sorted(keys)


def test_index_lists_captures_by_address_and_date(spark):
    rng = random.Random(1)
    rows = [(f"{i:03}", rng.choice([*URLS, "http://a.example/x", "http://a.example/x"]), f"20{rng.randrange(10, 30)}") for i in range(400)]
    captures = spark.createDataFrame([(*r, "text") for r in rows], "id string, url string, date string, payload string").repartition(5)
    index = warc.capture_index(captures)
    assert "payload" not in index.columns
    got = [(r.url_key, r.date, r.id) for r in index.collect()]
    assert got == sorted(got) and sorted(g[2] for g in got) == [r[0] for r in rows]
    assert {g[0] for g in got} == {"", URLS[2], "example,a)/x", "example,b)/?q=1", "no address: x"}
