"""Token counts of a byte-level BPE tokenizer, by merging on a heap and a linked list.

A text is cut into pre-tokens. The symbols of a pre-token form a linked list,
and a heap holds its adjacent pairs by merge rank. The lowest pair is merged
again and again; every merge shortens the list by one, so the count is the
initial number of symbols minus the merges. No token identifiers are made. A
pre-token of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.llm.tables import map_rows, texts_of

#: The pre-token pattern of byte-level BPE tokenizer files.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class PieceCounts(dict):
    """Pre-token -> number of tokens, computed at the first use and kept for a while."""

    def __init__(self, merges: list[tuple[str, str]], most: int = 500_000):
        super().__init__()
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.alphabet = byte_alphabet()
        self.most = most

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        count = self[piece] = self.merged([self.alphabet[b] for b in piece.encode("utf-8", "surrogatepass")])
        return count

    def merged(self, symbols: list[str]) -> int:
        """How many symbols are left after all merges."""
        rank, end = self.rank, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank.get(pair)) is not None]
        heapq.heapify(heap)
        left = end
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if j == end or rank.get((symbols[i], symbols[j])) != r:
                continue  # one of the two has been merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            left -= 1
            if k < end:
                before[k] = i
                if (new := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (new, h))
        return left


def read_tokenizer(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Merges and special strings of a byte-level BPE file in the ``tokenizers`` JSON format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    odd = [t for t in spec["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]]
    if spec["model"]["type"] != "BPE" or not plain or spec.get("normalizer") or spec["model"].get("ignore_merges") or odd:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    return merges, [t["content"] for t in spec["added_tokens"]]


_counters: dict[int, PieceCounts] = {}  # of this Python worker, by broadcast


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``tokenizer`` is the path of a byte-level BPE file. Nothing is added or
    cut off; a special string inside a text counts as one token, as the
    ``tokenizers`` library has it by default. A null text counts as empty:
    zero bytes, zero tokens.
    """
    merges, special = read_tokenizer(tokenizer)
    model = docs.sparkSession.sparkContext.broadcast(merges)
    key = hash((tuple(merges), tuple(special)))
    source = texts_of(docs, id_col, text_col)
    schema = T.StructType([source.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        if key not in _counters:
            _counters[key] = PieceCounts(model.value)
        count, pieces = _counters[key].__getitem__, regex.compile(PRE_TOKENS).findall
        marks = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or "(?!)")

        def tokens(text: str) -> int:
            parts = marks.split(text)
            return len(parts) - 1 + sum(sum(map(count, pieces(part))) for part in parts)

        texts = pc.fill_null(batch.column(1), "")
        yield [batch.column(0), pc.binary_length(texts), [tokens(t.as_py()) for t in texts]]

    return map_rows(source, rows, schema).withColumn("over_limit", F.col("n_tokens") > limit)
