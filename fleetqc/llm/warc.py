"""Web archives (WARC) and one ordered index of all their captures.

:func:`write` stores pages as WARC records. A page whose payload another page
has too becomes a ``revisit`` record that points to it. :func:`read` takes the
archives apart again, and :func:`capture_index` merges their captures into the
history of every address.

Every record names the archive it belongs to in its first field. The archive's
identifier is new for each run, so the line that starts a record cannot occur
in a payload, and Spark's text source cuts the files into records there, whatever
store they lie in. Every partition becomes one compressed file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.llm.tables import fixed
from fleetqc.session import block_count

END = "\r\n\r\n"
START = "WARC/1.1\r\nWARC-Warcinfo-ID: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A payload that more than one in so many pages share is looked up in a broadcast table.
FREQUENT = 10_000
#: Captures that one task merges, on average.
CAPTURES = 1_000_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32, as archives write it."""
    digits = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original``, the smallest ``id`` among equal payloads, where there is more than one.

    Most payloads are joined by their digest. Those that more than one in
    ``FREQUENT`` pages share, of which there are at most ``FREQUENT``, are
    broadcast, so no task gets more than that share of the pages.
    """
    seen = pages.groupBy("digest", "n_bytes").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    total = pages.count()
    often = F.col("n") * FREQUENT > total
    shared = F.broadcast(seen.where(often).select("digest", "n_bytes", F.col("original").alias("_often")))
    rare = seen.where(~often).select("digest", "n_bytes", F.col("original").alias("_rare"))
    known = pages.join(shared, ["digest", "n_bytes"], "left")
    # Frequent payloads need no partner here; a key of their own for each page keeps them apart.
    lone = F.when(F.col("_often").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "url").cast("string")))
    return (
        known.withColumn("_key", lone)
        .join(rare.withColumnRenamed("digest", "_key"), ["_key", "n_bytes"], "left")
        .withColumn("original", F.coalesce("_often", "_rare"))
        .drop("_key", "_often", "_rare")
    )


def write(
    pages: DataFrame,
    folder: str,
    revisit_from: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: Column | None = None,
) -> None:
    """Write one record for each row of ``pages`` into new archives in ``folder``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest id is a ``response`` and the others are ``revisit``
    records; shorter payloads are all responses. A row that repeats the id of
    such a response is written as a response again. A null payload is
    empty, a null address is left out, and a null id has no revisits and is
    never one. ``date`` is when each page was captured, else the start of 1970.
    Control characters and blanks in addresses are written as ``%XX``.
    """
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    when = F.coalesce(date.cast("timestamp_ntz") if date is not None else F.lit(None).cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz"))
    rows = pages.select(
        F.col(id_col).cast("string").alias("name"),
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        text.alias("payload"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        base32_sha1(text).alias("digest"),
    )
    known = with_originals(rows)
    revisit = (F.col("original") != F.col("id")) & (F.col("n_bytes") >= revisit_from)
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes").cast("string"), F.lit(END))
    address = reduce(lambda c, i: F.replace(c, F.lit(chr(i)), F.lit(f"%{i:02X}")), [9, 10, 13, 32], F.col("url"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    record = F.concat(
        F.lit(f"{START}<urn:uuid:{uuid.uuid4()}>"),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("name"), F.lit(">"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", address),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")),
        F.lit(END),
        http,
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    known.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives that one call of :func:`write` made.

    ``id``, ``url``, ``date``, ``record_type``, ``refers_to``, ``payload`` (null
    for revisits), ``payload_bytes`` and ``payload_digest``. The digest of a
    response is computed from what was read. A record whose length or digest
    differs from what its fields say raises an error.
    """
    starts = spark.read.text(folder).where(F.col("_metadata.file_block_start") == 0)
    first = starts.where(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    archive = first.value.partition(": ")[2] if first else ""
    start = f"{START}{archive}\r\n"
    # What lies between two starts is a record. The first of a file still has its
    # own start, and the last one still has the end of the file.
    cut = spark.read.option("lineSep", f"{END}{start}").text(folder).where(F.length("value") > 0)
    record = F.when(F.col("value").startswith(start), F.substr("value", F.lit(len(start) + 1))).otherwise(F.col("value"))
    parts = cut.select(F.substring_index(record, END, 1).alias("head"), record.alias("record"))
    parts = parts.select(F.str_to_map("head", F.lit("\r\n"), F.lit(": ")).alias("f"), F.substr("record", F.length("head") + len(END) + 1).alias("block"))
    length = F.octet_length("block") - F.col("f")["Content-Length"].cast("long")
    damaged = F.raise_error(F.concat_ws(" ", F.lit("damaged record"), F.col("f")["WARC-Record-ID"])).cast("string")
    ended = F.when((length == len(END)) & F.col("block").endswith(END), F.substr("block", F.lit(1), F.length("block") - len(END)))
    parts = parts.select("f", F.when(length == 0, F.col("block")).otherwise(F.coalesce(ended, damaged)).alias("block"))
    http = F.substring_index("block", END, 1)
    whole = F.col("f")["WARC-Type"] == "response"
    parts = parts.select("f", F.regexp_extract(http, r"\r\nContent-Length: (\d+)", 1).cast("long").alias("payload_bytes"), F.when(whole, F.substr("block", F.length(http) + len(END) + 1)).alias("payload"))
    stated = F.substring_index(F.col("f")["WARC-Payload-Digest"], ":", -1)
    digest = F.when(whole, base32_sha1(F.col("payload"))).otherwise(stated)

    def page(field: str) -> Column:
        return F.regexp_extract(F.col("f")[field], "^<urn:page:(.*)>$", 1)

    return parts.select(
        page("WARC-Record-ID").alias("id"),
        F.col("f")["WARC-Target-URI"].alias("url"),
        F.col("f")["WARC-Date"].alias("date"),
        F.col("f")["WARC-Type"].alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "payload",
        "payload_bytes",
        F.when(digest == stated, digest).otherwise(damaged).alias("payload_digest"),
    )


def url_key(url: Column) -> Column:
    """An address as indexes sort it: the host from its last part to its first, then path and query.

    ``http://www.example.org/a?b`` becomes ``org,example)/a?b``. What is no
    address stays as it is; null becomes the empty string.
    """
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\d*\.", "")
    path = F.coalesce(F.try_parse_url(url, F.lit("FILE")), F.lit(""))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path), url, F.lit(""))


def merged(keys: list, starts: list[int]) -> Iterator[int]:
    """Places of ``keys`` in ascending order, where a sorted run begins at each of ``starts``.

    A loser tree merges the runs: each inner node keeps the run that lost there,
    so the next key costs one comparison for each level.
    """
    k = len(starts)
    at, ends = list(starts), [*starts[1:], len(keys)]

    def before(a: int, b: int) -> bool:
        if at[a] == ends[a] or at[b] == ends[b]:
            return at[b] == ends[b]
        return keys[at[a]] < keys[at[b]]

    losers: list[int | None] = [None] * k
    winner = None
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node:
            if losers[node] is None:
                losers[node], winner = winner, None
                break
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    while winner is not None and at[winner] < ends[winner]:
        yield at[winner]
        at[winner] += 1
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(records: DataFrame) -> DataFrame:
    """The captures of :func:`read` in the order of ``url_key``, ``date`` and ``id``, without payloads.

    Every task sorts the captures it reads into a run and writes it to the
    shared folder. Each range of the order then gets its piece of every run and
    merges the pieces. A range ends between two captures, not between two
    addresses, so an address with very many captures spreads over ranges.
    Partitions and the rows in them are in order.
    """
    order = ["url_key", "date", "id"]
    runs = fixed(records.drop("payload").withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions(*order))
    ranges = max(block_count(records.sparkSession), -(-runs.count() // CAPTURES))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        keys = list(zip(*(table[c].to_pylist() for c in order)))
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
        yield from table.take(pa.array(merged(keys, starts), pa.int64())).combine_chunks().to_batches(10_000)

    return runs.repartitionByRange(ranges, *order).mapInArrow(merge, runs.schema)
