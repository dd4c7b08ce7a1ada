"""Harmonic packing of tokenized documents into training sequences.

A document of more than capacity / (k + 1) and at most capacity / k tokens is
in class k, and k of them share a sequence. Longer documents fill sequences of
their own first, and only what is left has a class. The room that a class
leaves in its sequences takes short documents whole, or the beginning of a
long one, so next to nothing is padded. Every worker fills its own sequences;
nothing is exchanged.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetqc.llm.tables import fixed, texts_of
from fleetqc.llm.token_counts import PRE_TOKENS, byte_alphabet, read_tokenizer

PIECE = "start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Sequences with room that a worker keeps open before it cuts documents that would fit a sequence.
OPEN_SEQUENCES = 16


def read_encoder(path: str) -> dict:
    """The arguments of a ``tiktoken`` encoding that gives the ids of a byte-level BPE file.

    ``tiktoken`` takes an id as the rank of its merge, so the file must number
    its merged tokens in the order of its merges.
    """
    merges, _ = read_tokenizer(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, made = spec["model"]["vocab"], [a + b for a, b in merges]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ids = [vocabulary[m] for m in made]
    single = [i for t, i in vocabulary.items() if len(t) == 1]
    if ids != sorted(set(ids)) or len(single) != 256 or max(single) > ids[0]:
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    byte = {c: b for b, c in byte_alphabet().items()}
    ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    return {"pat_str": PRE_TOKENS, "mergeable_ranks": ranks, "special_tokens": special}


class Piece(NamedTuple):
    """Tokens of a document, from ``start`` on."""

    doc_id: Any
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens, and the others."""
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Sequences:
    """The sequences of one worker. ``placed`` gathers (piece, sequence, offset).

    At most ``OPEN_SEQUENCES`` places and one sequence of pieces for each class
    are remembered, however many documents come.
    """

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.room: dict[int, int] = {}  # tokens that still fit, by sequence
        self.placed: list[tuple[Piece, int, int]] = []

    def new(self) -> int:
        self.room[self.count] = self.capacity
        self.count += 1
        return self.count - 1

    def put(self, piece: Piece, sequence: int) -> None:
        self.placed.append((piece, sequence, self.capacity - self.room[sequence]))
        self.room[sequence] -= len(piece.ids)
        if not self.room[sequence]:
            del self.room[sequence]

    def add(self, piece: Piece) -> None:
        """Place a document, or keep what is left of it until its class has enough for a sequence."""
        if self.room and (len(piece.ids) > self.capacity or len(self.room) >= OPEN_SEQUENCES):
            widest = max(self.room, key=self.room.__getitem__)
            if self.room[widest] < len(piece.ids):
                first, piece = piece.cut(self.room[widest])
                self.put(first, widest)
        while len(piece.ids) > self.capacity:
            first, piece = piece.cut(self.capacity)
            self.put(first, self.new())
        fitting = [s for s, room in self.room.items() if room >= len(piece.ids)]
        if fitting:
            self.put(piece, min(fitting, key=self.room.__getitem__))
            return
        k = self.capacity // len(piece.ids)
        self.waiting[k].append(piece._replace(ids=piece.ids.copy()))
        if len(self.waiting[k]) == k:
            sequence = self.new()
            for each in self.waiting.pop(k):
                self.put(each, sequence)

    def finish(self) -> None:
        """Place what still waits, cut wherever a sequence ends; only the last one is not full."""
        for piece in [p for k in sorted(self.waiting) for p in self.waiting[k]]:
            while len(piece.ids):
                sequence = next(iter(self.room)) if self.room else self.new()
                first, piece = piece.cut(self.room[sequence])
                self.put(first, sequence)
        self.waiting.clear()


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; special strings in it are single tokens.

    The encoder's own pattern fails on runs of more than a million blanks. Such
    a text is cut into pre-tokens here.
    """
    try:
        return encoder.encode(text, allowed_special="all")
    except ValueError:
        special = "|".join(map(regex.escape, sorted(encoder.special_tokens_set, key=len, reverse=True))) or "(?!)"
        found: list[int] = []
        for part in regex.split(f"({special})", text):
            if part in encoder.special_tokens_set:
                found.append(encoder.encode_single_token(part))
            else:
                found += [i for piece in regex.findall(PRE_TOKENS, part) for i in encoder._encode_single_piece(piece)]
        return found


_encoders: dict[int, tiktoken.Encoding] = {}  # of this Python worker, by broadcast


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (in its document),
    ``length``, ``ids`` (its token ids), ``ids_crc32`` (of these as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (in its sequence). Each id of
    a document lies in exactly one piece. For each partition of ``docs`` at
    most ``OPEN_SEQUENCES`` sequences are not full. A null text is packed as an
    empty one; repeated rows are packed as often as they occur.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    docs, spec = texts_of(docs, id_col, text_col), read_encoder(tokenizer)
    model = docs.sparkSession.sparkContext.broadcast(spec)
    key = zlib.crc32(b"".join(base64.b64encode(t) for t in spec["mergeable_ranks"]))
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(PIECE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = tiktoken.Encoding("packing", **model.value)
        encoder, first_id = _encoders[key], TaskContext.get().partitionId() << 40
        sequences, id_type = Sequences(capacity), None
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*token_ids(encoder, text.as_py() or ""), end_id], "<u4")
                sequences.add(Piece(doc_id.as_py(), 0, ids, len(ids)))
                if len(sequences.placed) >= 1000:
                    yield as_batch(sequences, first_id, id_type)
        sequences.finish()
        if sequences.placed:
            yield as_batch(sequences, first_id, id_type)

    # Where a document lies depends on the order of rows, so the result is computed once.
    return fixed(docs.mapInArrow(run, schema))


def as_batch(sequences: Sequences, first_id: int, id_type: pa.DataType) -> pa.RecordBatch:
    """The pieces placed since the last call, as rows."""
    placed, sequences.placed = sequences.placed, []
    columns = {
        "doc_id": pa.array([p.doc_id for p, _, _ in placed], id_type),
        "start": pa.array([p.start for p, _, _ in placed], pa.int64()),
        "length": pa.array([len(p.ids) for p, _, _ in placed], pa.int64()),
    }
    ends = np.concatenate(([0], np.cumsum(columns["length"]))).astype(np.int32)
    columns |= {
        "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([p.ids for p, _, _ in placed]).astype(np.int32))),
        "ids_crc32": pa.array([zlib.crc32(p.ids.tobytes()) for p, _, _ in placed], pa.int64()),
        "doc_tokens": pa.array([p.doc_tokens for p, _, _ in placed], pa.int64()),
        "sequence_id": pa.array([first_id + s for _, s, _ in placed], pa.int64()),
        "offset": pa.array([o for _, _, o in placed], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)
