"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits: bit i is set if more than half of the document's
shingles have it set in their 64-bit hash. Documents link when their
fingerprints differ in at most ``radius`` bits, and linked documents form
components.

Candidate search uses a covering code (Pagh, 2016). Every bit position i gets a
nonzero vector c(i) of radius + 1 bits. For each nonzero vector v of that
length, the mask of v keeps the positions where c(i) and v have an odd overlap.
Up to ``radius`` vectors c(i) never span the whole space, so some v is
orthogonal to all of them: its mask leaves out every differing position, and
the two fingerprints agree under it. No pair within the radius is missed.

Buckets that grow beyond ``bucket`` fingerprints are divided again by the same
construction on the bits their mask left out. After that, at most 14 bits are
free at the default radius, which bounds every group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.llm.components import components
from fleetqc.llm.tables import fixed, map_rows, texts_of

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the text's ``width``-word shingles as an unsigned integer; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    source = texts_of(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        values = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
        yield [batch.column(0), pa.array(values.view(np.int64))]

    return map_rows(source, rows, schema)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """One mask over ``positions`` for each nonzero vector of ``radius`` + 1 bits."""
    vectors = 2 ** (radius + 1) - 1
    code = {p: 1 + i % vectors for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (code[p] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _link_runs(key: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked to within its run of equal keys."""
    n = len(prints)
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, shift = np.arange(n - 1), 1
    while len(left):
        left = left[left + shift < n]
        left = left[key[left] == key[left + shift]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= radius]
        near = near[root[near] != root[near + shift]]
        for i in near.tolist():
            a, b = find(i), find(i + shift)
            root[max(a, b)] = min(a, b)
        if len(near):
            while not np.array_equal(up := root[root], root):
                root = up
        shift += 1
    return root


def _linker(radius: int, bucket: int | None):
    """Link sorted (table, key, fingerprint) rows; runs longer than ``bucket`` are passed on unlinked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "again"]
        held: list[tuple[np.ndarray, ...]] = []  # the rows of the last, perhaps unfinished run
        passing = None  # the run that is being passed on

        def out(a: np.ndarray, b: np.ndarray, again: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), again], names)

        def linked(table: np.ndarray, key: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            change = np.concatenate(([True], (key[1:] != key[:-1]) | (table[1:] != table[:-1])))
            root = _link_runs(np.cumsum(change), prints, radius)
            joined = np.flatnonzero(root != np.arange(len(root)))
            if len(joined):
                yield out(prints[joined], prints[root[joined]], pa.nulls(len(joined), pa.int32()))

        def passed(table: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            return out(prints, prints, pa.array(table, pa.int32()))

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            table, key, prints = columns[0], columns[1], columns[2].view(np.uint64)
            if not len(table):
                continue
            if passing is not None:
                same = (table == passing[0]) & (key == passing[1])
                if same.any():
                    yield passed(table[same], prints[same])
                if same.all():
                    continue
                table, key, prints, passing = table[~same], key[~same], prints[~same], None
            held.append((table, key, prints))
            table, key, prints = (np.concatenate(c) for c in zip(*held))
            last = int(np.argmax((table == table[-1]) & (key == key[-1])))
            if bucket:
                change = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (table[1:] != table[:-1]))))
                length = np.repeat(np.diff(np.append(change, len(key))), np.diff(np.append(change, len(key))))
                large = length > bucket
                if large.any():
                    yield passed(table[large], prints[large])
                if large[-1]:
                    passing = (table[-1], key[-1])
                done = ~large & (np.arange(len(key)) < last)
                held = [] if large[-1] else [(table[last:], key[last:], prints[last:])]
            else:
                done = np.arange(len(key)) < last
                held = [(table[last:], key[last:], prints[last:])]
            if done.any():
                yield from linked(table[done], key[done], prints[done])
        if held:
            yield from linked(*(np.concatenate(c) for c in zip(*held)))

    return run


def links(prints: DataFrame, radius: int = 3, bucket: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits of each other.

    Each bucket yields a spanning forest of its links, never all of its pairs.
    ``prints`` has distinct values in ``fingerprint``.
    """
    masks = covering_masks(list(range(BITS)), radius)
    schema = "a long, b long, again int"

    def search(keyed: DataFrame, limit: int | None) -> DataFrame:
        dealt = keyed.repartition("table", "key").sortWithinPartitions("table", "key", "fingerprint")
        return dealt.select("table", "key", "fingerprint").mapInArrow(_linker(radius, limit), schema)

    value = F.col("fingerprint")
    tables = F.array(*[F.struct(F.lit(t).alias("table"), value.bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)])
    first = fixed(search(prints.select("fingerprint", F.inline(tables)), bucket))
    finer = [covering_masks([p for p in range(BITS) if not m >> p & 1], radius) for m in masks]
    fine = F.array(*[F.array(*[F.lit(_signed(m | f)) for f in fs]) for m, fs in zip(masks, finer)])
    again = (
        first.where("again is not null")
        .select(F.col("a").alias("fingerprint"), "again", F.posexplode(F.get(fine, F.col("again"))).alias("sub", "mask"))
        .select("fingerprint", (F.col("again") * len(masks) + F.col("sub")).alias("table"), value.bitwiseAND(F.col("mask")).alias("key"))
    )
    return first.where("again is null").select("a", "b").union(search(again, None).select("a", "b")).distinct()


def near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the row's own
    included. Null and blank texts have fingerprint zero and link like any
    other. Repeated rows are returned as often as they occur; an id that is
    null belongs to its component but never names it, unless it is alone.
    """
    prints = fixed(fingerprints(docs, width, id_col, text_col))
    first = fixed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(first.select("fingerprint"), radius))
    labelled = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, one without an id last.

    Of rows that repeat an id, one stays as well. ``docs`` is read twice and
    must give its rows in the same order, as a stored table does.
    """
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n"))
    name = F.col("row")[id_col]
    named = numbered.select(F.struct(name.isNull().alias("unnamed"), name.alias("id"), "n").alias("doc_id"), F.col("row")[text_col].alias("text"))
    groups = near_duplicates(named, width, radius)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.n")
    return numbered.join(kept, "n", "left_semi").select("row.*")
