"""Secrets in texts: fixed patterns, and character Markov models for what has none.

Passwords in assignments, access keys and long hexadecimal strings follow
patterns. Other long tokens are compared with two first-order Markov models of
characters, one of random strings and one of ordinary identifiers. A token is
reported when the logarithm of the likelihood ratio speaks for random by a
margin. The models are trained from labelled samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.llm.matches import pieces
from fleetqc.llm.tables import fixed, texts_of

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in the order in which equal starts are listed, with their patterns.
KINDS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "random": "[A-Za-z0-9+/_-]{20,}+",
}
CODES = 128


def samples(docs: DataFrame, texts: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labelled strings (``value``, ``random``) from at most ``texts`` documents of each label.

    Values that the fixed patterns find are random strings, words of eight or
    more characters are ordinary identifiers. The documents are the first by
    the hash of their text.
    """
    source = texts_of(docs, id_col, text_col)
    fixed_kinds = [F.col("text").rlike(KINDS[k]) for k in ("assign", "access", "hex")]
    parts = []
    for random in (True, False):
        some = source.where(fixed_kinds[0] | fixed_kinds[1] | fixed_kinds[2]) if random else source.where("text is not null")
        first = some.select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(texts)
        chosen = source.join(F.broadcast(first), F.xxhash64("text") == F.col("h"), "left_semi")
        if random:
            found = F.concat(
                F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(1)),
                F.regexp_extract_all("text", F.lit(KINDS["access"]), F.lit(0)),
                F.regexp_extract_all("text", F.lit(KINDS["hex"]), F.lit(0)),
            )
        else:
            found = F.regexp_extract_all("text", F.lit(r"(?<!\w)[A-Za-z_-]{8,}+(?!\w)"), F.lit(0))
        parts.append(chosen.select(F.explode(found).alias("value"), F.lit(random).alias("random")).where(F.length("value") >= 8))
    return parts[0].union(parts[1])


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random against ordinary.

    ``labelled`` has strings in ``value`` and a boolean ``random``. Pairs never
    seen share a small probability. Without samples of both labels every ratio is 0.
    """
    chars = F.transform(F.split("value", ""), F.ascii)
    pairs = F.transform(F.arrays_zip(F.concat(F.array(F.lit(0)), chars).alias("a"), chars.alias("b")), lambda p: p["a"] * CODES + p["b"])
    rows = labelled.where("value rlike '^[\\\\x01-\\\\x7E]+$'").select("random", F.explode(pairs).alias("pair"))
    counts = rows.where("pair is not null").groupBy("random", "pair").count().collect()
    seen = {r.random for r in counts}
    if len(seen) < 2:
        return [0.0] * CODES * CODES
    ratio = [0.0] * (CODES * CODES)
    for random, sign in ((True, 1), (False, -1)):
        n = {r.pair: r["count"] for r in counts if r.random == random}
        after = [0] * CODES
        for pair, c in n.items():
            after[pair // CODES] += c
        for pair in range(CODES * CODES):
            ratio[pair] += sign * math.log((n.get(pair, 0) + 0.05) / (after[pair // CODES] + 0.05 * CODES))
    return ratio


def log_ratio(value: Column, model: list[float]) -> Column:
    """Sum of the model's log-likelihood ratios over the characters of an ASCII string."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char)
        ratio = F.when(char == "", 0.0).otherwise(F.get(table, state["last"] * CODES + code))
        return F.struct(code.alias("last"), (state["total"] + ratio).alias("total"))

    return F.aggregate(F.split(value, ""), start, step, lambda s: s["total"])


def find_secrets(
    docs: DataFrame, model: list[float], margin: float = 20.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: an array of kind, start, end (exclusive, in code points) and value.

    The array is sorted by start and then in the order of ``KINDS``. Tokens that
    the models find random by ``margin`` are added unless they overlap a span of
    a fixed pattern. Texts that are null or have none get an empty array;
    repeated rows get a result each.
    """
    source = texts_of(docs, id_col, text_col)

    def cuts(kind: int, pattern: str) -> Column:
        fields = lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(p["gap"]).alias("gap"), p["match"].alias("match"))
        return F.transform(pieces(F.col("text"), pattern), fields)

    found = F.flatten(F.array_compact(F.array(*[cuts(i, p) for i, p in enumerate(KINDS.values())])))
    first = fixed(source.select(F.monotonically_increasing_id().alias("_row"), "doc_id", found.alias("found")))

    along = Window.partitionBy("_row", "kind").orderBy("i")
    spans = first.select("_row", F.inline("found")).withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(along))
    spans = spans.where("match is not null").withColumn("start", F.col("end") - F.length("match"))
    long_enough = F.length(F.regexp_extract("match", ASSIGNMENT, 1)) >= 8
    names = list(KINDS)
    random = names.index("random")
    right = F.when(F.col("kind") == names.index("assign"), long_enough).when(F.col("kind") == random, log_ratio(F.col("match"), model) > margin)
    spans = spans.where(right.otherwise(True))

    sure, by_start = F.col("kind") < random, Window.partitionBy("_row").orderBy("start", "kind")
    before = F.max(F.when(sure, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(sure, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    spans = spans.withColumns({"before": before, "after": after})
    free = F.coalesce(F.col("before") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("after") >= F.col("end"), F.lit(True))
    kind = F.get(F.array(*map(F.lit, names)), F.col("kind")).alias("kind")
    one = F.struct("start", F.col("kind").alias("place"), F.struct(kind, "start", "end", F.col("match").alias("value")).alias("span"))
    each = spans.where(sure | free).groupBy("_row").agg(F.transform(F.array_sort(F.collect_list(one)), lambda s: s["span"]).alias("secrets"))
    empty = F.array().cast(each.schema["secrets"].dataType)
    return first.join(each, "_row", "left").select("doc_id", F.coalesce("secrets", empty).alias("secrets"))
