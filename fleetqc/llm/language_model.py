"""Stupid-backoff scores of documents, computed with tables of n-gram counts.

The score of a word after others is their n-gram's count over the count of the
words before it or, for an n-gram unseen elsewhere, 0.4 times the score after
one word less; the last resort is the word's share of the corpus (Brants et
al., 2007). Every word and every n-gram has a 64-bit hash and a count of its own.

Documents are dealt into blocks of bounded size. Each block sends the counts of
its n-grams to tables that are partitioned by hash, and gets back what other
blocks add to them. The counts travel as packed arrays, one for each block and
partition, so a very frequent n-gram is one entry for each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.llm.tables import map_rows, texts_of

BACKOFF = 0.4
#: Bytes of text that a block is meant to hold.
BLOCK_BYTES = 9_000_000
#: Joins the hash of an n-gram's first words with that of its last one.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: The keys that count all texts (their starts serve as words before the first ones) and all words.
START, ALL = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)


class WordHashes(dict):
    """Word -> 64-bit hash, computed at the first use and kept for a while."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return key


_hashes = WordHashes()  # of this Python worker


def squeezed(batch: pa.RecordBatch) -> Iterator[list]:
    """The batch with its texts compressed, as most of what is dealt into blocks is text."""
    texts = ((text.as_py() or "").encode("utf-8", "surrogatepass") for text in batch.column(1))
    yield [batch.column(0), [zlib.compress(text, 1) for text in texts], batch.column(2)]


def grams_of(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Words of each text, the keys of the n-grams that end at each word by length, and each word's place in its text.

    Words are lower-cased and separated by white space. An n-gram may begin
    with the start of its text; where it would begin earlier, its key is void.
    """
    each = []
    for text in texts:
        words = zlib.decompress(text.as_buffer()).decode("utf-8", "surrogatepass").lower().split()
        each.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
    sizes = np.array([len(w) for w in each], np.int64)
    words = np.concatenate([*each, np.zeros(0, np.uint64)])
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [words]
    for _ in range(1, order):
        before = np.roll(grams[-1], 1)
        if len(grams) == 1:
            before[place == 0] = START
        grams.append(before * FACTOR + words)
    return sizes, grams, place


class Counted:
    """The n-grams of one length in a block: their keys in order, and how often each occurs."""

    def __init__(self, grams: np.ndarray, place: np.ndarray, length: int):
        self.at = np.flatnonzero(place >= length - 2)
        grams = grams[self.at]
        self.order = np.argsort(grams, kind="stable")
        grams = grams[self.order]
        self.new = np.ones(len(grams), bool)
        self.new[1:] = grams[1:] != grams[:-1]
        self.keys, self.n = grams[self.new], _sizes(self.new)

    def spread(self, totals: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the words in ``at``: their n-gram's number in ``totals``, and its uses in the same text."""
        text = text[self.at][self.order]
        own = self.new.copy()
        own[1:] |= text[1:] != text[:-1]  # the order is stable, so a text's uses stand together
        uses = _sizes(own)
        total, mine = np.empty(len(text)), np.empty(len(text))
        total[self.order], mine[self.order] = np.repeat(totals, self.n), np.repeat(uses, uses)
        return total, mine


def _sizes(first: np.ndarray) -> np.ndarray:
    """Lengths of the runs that begin where ``first`` holds."""
    return np.diff(np.append(np.flatnonzero(first), len(first)))


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The first bytes of all numbers, then the second ones and so on; the high ones compress well."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T


def _numbers(planes: np.ndarray) -> np.ndarray:
    return planes.T.copy().view(">u8").ravel()


def pack_numbers(n: np.ndarray) -> bytes:
    return zlib.compress(_planes(n).tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    return _numbers(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)).astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Keys in order, as their steps; only the three high bytes of these are worth compressing."""
    steps = _planes(np.diff(keys, prepend=np.uint64(0)))
    return steps[3:].tobytes() + zlib.compress(steps[:3].tobytes(), 1)


def unpack_keys(data: bytes, n: int) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(data[5 * n :]) + data[: 5 * n], np.uint8).reshape(8, n)
    return np.cumsum(_numbers(steps), dtype=np.uint64)


def score(docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` (mean natural logarithm per word) of every row.

    All rows of ``docs`` form the corpus, and n-grams have up to ``order``
    words. An n-gram of two or more words counts as unseen for a document if no
    other one has it, so a text does not vouch for itself. Null and blank texts
    have no words and a null score; repeated rows get the same result.
    """
    source = texts_of(docs, id_col, text_col)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = source.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    schema = T.StructType([source.schema["doc_id"], *T._parse_datatype_string("text binary, block int")])
    dealt = map_rows(dealt, squeezed, schema).repartition(blocks, "block")

    def counted(table: pa.Table) -> pa.Table:
        sizes, grams, place = grams_of(table["text"], order)
        found = [np.unique(g[place >= i - 1], return_counts=True) for i, g in enumerate(grams)]
        keys = np.concatenate([*(k for k, _ in found), np.array([START, ALL])])
        n = np.concatenate([*(n for _, n in found), [len(sizes), len(place)]])
        del grams, found
        by_key = np.argsort(keys, kind="stable")
        keys, n = keys[by_key], n[by_key]
        part = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(part, np.arange(blocks + 1))
        own = [(p, slice(ends[p], ends[p + 1])) for p in range(blocks) if ends[p] < ends[p + 1]]
        block = pa.repeat(table["block"][0], len(own))
        columns = [pa.array([p for p, _ in own], pa.int32()), block, pa.array([pack_keys(keys[s]) for _, s in own]), pa.array([pack_numbers(n[s]) for _, s in own])]
        return pa.table(columns, ["part", "block", "keys", "n"])

    def added(table: pa.Table) -> pa.Table:
        """What the other blocks add to each block's counts, in the order in which it sent them."""
        each = [unpack_numbers(n.as_py()) for n in table["n"]]
        keys = np.concatenate([unpack_keys(k.as_py(), len(n)) for k, n in zip(table["keys"], each)])
        ends, n = np.cumsum([len(n) for n in each])[:-1], np.concatenate(each)
        by_key = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[1:] = np.diff(keys[by_key]) != 0
        others = np.empty(len(keys), np.int64)
        others[by_key] = np.repeat(np.add.reduceat(n[by_key], np.flatnonzero(new)), _sizes(new))
        more = pa.array([pack_numbers(x) for x in np.split(others - n, ends)])
        return pa.table([table["part"], table["block"], more], ["part", "block", "n"])

    def scored(table: pa.Table, more: pa.Table) -> pa.Table:
        sizes, grams, place = grams_of(table["text"], order)
        text = np.repeat(np.arange(len(sizes)), sizes)
        found = [Counted(g, place, i + 1) for i, g in enumerate(grams)]
        del grams
        by_key = np.argsort(np.concatenate([*(f.keys for f in found), np.array([START, ALL])]), kind="stable")
        totals = np.concatenate([*(f.n for f in found), [len(sizes), len(place)]])
        totals[by_key] += np.concatenate([unpack_numbers(n.as_py()) for n in more.sort_by("part")["n"]])
        *totals, (texts, words) = np.split(totals, np.cumsum([len(f.n) for f in found]))
        logs = before = np.zeros(len(place))
        for i, (f, n) in enumerate(zip(found, totals)):
            total, own = f.spread(n, text)
            if i:
                context = np.where(place == 0, texts, np.roll(before, 1))[f.at]
                seen = np.log(np.maximum(total - own, 1)) - np.log(context)
                logs[f.at] = np.where(total > own, seen, logs[f.at] + np.log(BACKOFF))
            else:
                logs = np.log(total) - np.log(max(words, 1))
            before = np.zeros(len(place))
            before[f.at] = total
        mean = np.bincount(text, logs, len(sizes)) / np.maximum(sizes, 1)
        return pa.table([table["doc_id"], pa.array(sizes), pa.array(mean, mask=sizes == 0)], ["doc_id", "n_words", "log_score"])

    counts = dealt.groupBy("block").applyInArrow(counted, "part int, block int, keys binary, n binary")
    others = counts.repartition(blocks, "part").groupBy("part").applyInArrow(added, "part int, block int, n binary").repartition(blocks, "block")
    result = T.StructType([source.schema["doc_id"], *T._parse_datatype_string("n_words long, log_score double")])
    return dealt.groupBy("block").cogroup(others.groupBy("block")).applyInArrow(scored, result)
