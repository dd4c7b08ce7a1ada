"""Benchmark decontamination by winnowing.

Every run of k words has a hash. Of each w neighbouring hashes the smallest is
kept as a fingerprint, so any k + w - 1 words that two texts share leave the
same fingerprint in both. Fingerprints of documents and benchmark items are
joined, and each hit is extended word by word in both directions, which finds
every shared span of k + w - 1 words or more and nothing else.

A fingerprint carries the few words around it that a shared span can reach, so
documents are read once and their texts are never shuffled. A bitmap of the
benchmark's hashes holds back most fingerprints before the join.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetqc.llm.tables import fixed, texts_of

#: Runs of ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The benchmark's fingerprints are broadcast up to this number and shuffled beyond it.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; an empty array for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def with_fingerprints(df: DataFrame, span: int, name: str, maybe=None) -> DataFrame:
    """Add array ``name``: fingerprints that catch every shared run of ``span`` words of column ``words``.

    Each has its hash, its position, and the words before it (nearest first)
    and from it on. With ``maybe``, only hashes for which it holds are kept.
    """
    k = (span + 1) // 2
    w = span - k + 1

    def gram(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + j) for j in range(k)])

    def smallest(i: Column) -> Column:
        return F.least(*[F.get("_grams", i + j) for j in range(w)]) if w > 1 else F.get("_grams", i)

    def place(low: Column, i: Column) -> Column:
        # Of equal hashes the last one counts, so repeated words leave few fingerprints.
        last = i
        for j in range(1, w):
            last = F.when(F.get("_grams", i + j) == low, i + j).otherwise(last)
        return F.when(maybe(low), last) if maybe else last

    def with_context(i: Column) -> Column:
        before = F.least(i, F.lit(span - k))
        return F.struct(
            F.lit(span).alias("span"),
            gram(i).alias("gram"),
            i.alias("at"),
            F.reverse(F.slice("words", i - before + 1, before)).alias("before"),
            F.slice("words", i + 1, F.lit(span)).alias("after"),
        )

    enough = F.size("words") >= span
    df = df.withColumn("_grams", F.when(enough, F.transform(F.sequence(F.lit(0), F.size("words") - k), gram)))
    df = df.withColumn("_lows", F.when(enough, F.transform(F.sequence(F.lit(0), F.size("_grams") - w), smallest)))
    df = df.withColumn("_places", F.array_distinct(F.array_compact(F.transform("_lows", place))))
    found = F.coalesce(F.transform("_places", with_context), F.array())
    return df.withColumn(name, found).drop("_grams", "_lows", "_places")


def item_fingerprints(benchmark: DataFrame, span: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per fingerprint of every item; an item of fewer than ``span`` words counts as one span."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col).cast("string")).alias("words"))
    parts = []
    for length in range(1, span + 1):
        fits = F.size("words") >= span if length == span else F.size("words") == length
        parts.append(with_fingerprints(items.where(fits), length, "prints").select("item_id", "prints"))
    # Fixed before they are unpacked: the optimizer would otherwise copy the whole computation into a filter.
    return fixed(reduce(DataFrame.union, parts)).select("item_id", F.inline("prints"))


def _slot(gram: Column, slots: int) -> Column:
    return gram.bitwiseAND(F.lit(slots - 1)).cast("int")


def _bit(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 58).cast("int")


def bitmap(grams: DataFrame, slots: int) -> Column:
    """The hashes in column ``gram`` as a literal array of ``slots`` longs, each hash one bit."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("gram")))
    used = grams.groupBy(_slot(F.col("gram"), slots).alias("slot")).agg(F.bit_or(one).alias("bits")).collect()
    bits = ["0"] * slots
    for r in used:
        bits[r.slot] = str(r.bits)
    return F.split(F.lit(",".join(bits)), ",").cast("array<long>")


def equal_words(a: str, b: str) -> Column:
    """How many words two arrays share from their start."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(first == 0, F.size(a)).otherwise(first - 1).cast("int")


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which benchmark items share a run of ``span`` words with each document.

    Returns for every row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit``
    (words inside shared runs), ``items`` (sorted ids of the items found) and
    ``contaminated`` (any hit). Items of fewer than ``span`` words must occur
    whole. Null and blank texts have no words and hit nothing; repeated rows
    get a result each; items without an id count as hits but are not listed.
    """
    prints = item_fingerprints(benchmark, span)
    lengths = [r.span for r in prints.select("span").distinct().collect()]
    rows = prints.count()
    slots = 1 << min(max(rows.bit_length(), 8), 16)
    seen = bitmap(prints, slots)

    def maybe(gram: Column) -> Column:
        return F.getbit(F.get(seen, _slot(gram, slots)), _bit(gram)) == 1

    texts = texts_of(docs, id_col, text_col).select("doc_id", words(F.col("text")).alias("words"))
    for length in lengths:
        texts = with_fingerprints(texts, length, f"_prints{length}", maybe)
    found = F.concat(*[f"_prints{n}" for n in lengths]) if lengths else F.lit(None).cast(f"array<{prints.drop('item_id').schema.simpleString()}>")
    first = fixed(texts.select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found")))

    theirs = prints.select("span", "gram", "item_id", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    near = first.select("_row", F.inline("found")).join(F.broadcast(theirs) if rows <= BROADCAST_ROWS else theirs, ["span", "gram"])
    near = near.withColumns({"left": equal_words("before", "item_before"), "right": equal_words("after", "item_after")})
    near = near.where((F.col("right") >= F.floor((F.col("span") + 1) / 2)) & (F.col("left") + F.col("right") >= F.col("span")))
    hit = near.select("_row", "item_id", F.explode(F.sequence(F.col("at") - F.col("left"), F.col("at") + F.col("right") - 1)).alias("word"))
    hits = hit.groupBy("_row").agg(F.count_distinct("word").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return first.join(hits, "_row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
