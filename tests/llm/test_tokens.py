"""Token counts and packing against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetqc.llm.packing import OPEN_SEQUENCES, Piece, Sequences, pack
from fleetqc.llm.token_counts import PieceCounts, count_tokens, read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "aehinorst  \n\téßñ中дا\U0001f600'\".,!?0123  \x1c\x85"
    odd = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(150)]
    return [None, "", " ", "a<|endoftext|>b <|endoftext|>", "<|endoftext|><|endoftext|>", "ab" * 20000, " " * 3000, "it's they're", *odd]


def test_counts_match_the_library(spark, texts):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, PATH).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 1024), repr(text)[:80]


def test_the_cache_may_be_emptied_at_any_time():
    merges, _ = read_tokenizer(PATH)
    small, large = PieceCounts(merges, 2), PieceCounts(merges)
    words = ["the", "quick", "brown", "fox", "the"]
    assert [small[w] for w in words] == [large[w] for w in words]


@pytest.mark.parametrize("capacity", [64, 1000, 1024])
def test_packing_is_an_exact_round_trip_almost_without_padding(spark, texts, capacity):
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    rows = pack(docs, PATH, capacity).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert sorted(documents) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        end = 0
        for r in sorted(documents[i], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids == ids[r.start : end].tolist()
            assert r.ids_crc32 == zlib.crc32(ids[r.start : end].tobytes())
        assert end == len(ids)
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    total = sum(r.length for r in rows)
    assert len(sequences) <= total // capacity + 60


def test_documents_that_fit_a_sequence_stay_whole():
    lengths = [700, 300, 1023, 500, 500, 90, 1025, 1, 400, 3000, 340, 340, 340, 1024]
    sequences = Sequences(1024)
    for i, n in enumerate(lengths):
        sequences.add(Piece(i, 0, np.arange(n), n))
    whole = {p.doc_id for p, _, _ in sequences.placed if len(p.ids) == p.doc_tokens}
    assert whole >= {0, 1, 2, 3, 4, 7, 10, 11, 12, 13}
    sequences.finish()
    assert len(sequences.room) <= OPEN_SEQUENCES
    for i, n in enumerate(lengths):
        parts = sorted((p for p, _, _ in sequences.placed if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([p.ids for p in parts]).tolist() == list(range(n))


def test_packing_of_nothing_and_of_repeated_rows(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
    twice = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert sum(r.length for r in pack(twice, PATH).collect()) == 3 + 3 + 1
    with pytest.raises(ValueError):
        pack(twice, PATH, 0)


def test_very_long_blanks_are_packed(spark):
    text = "a" + " " * 3_000_000 + "b<|endoftext|>c"
    pieces = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), PATH).orderBy("start").collect()
    counted = count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), PATH).first()
    assert sum(p.length for p in pieces) == counted.n_tokens + 1
