"""Language identification by error-correcting output codes over character n-grams.

Every language has a codeword. For each bit, a binary classifier tells the
languages that have it set from the others, by the log-odds of hashed character
n-grams. A text is given the language whose codeword fits the classifiers'
margins at the least logistic loss, so a few wrong bits do no harm. If the
runner-up fits nearly as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.llm.tables import map_rows, texts_of

UNKNOWN = "und"
BUCKETS = 1 << 14


class Model(NamedTuple):
    """Languages, their codewords (rows of +1 and -1) and the log-odds of each n-gram bucket for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket occurs among the letter n-grams of lengths 1 to 3; None without a letter.

    Whatever is not a letter counts as one space between words.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.bincount(np.concatenate((one[codes != 32], two, three)) >> shift, minlength=BUCKETS)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1 that are far apart.

    Up to seven languages get the exhaustive code, with a bit for every way to
    divide them; more get rows of a Hadamard matrix, any two of which differ in
    half of their bits.
    """
    if n <= 7:
        columns = np.arange(1, max(2 ** (n - 1), 1))
        return np.where(columns[None, :] >> np.arange(n)[:, None] & 1, -1, 1)
    order = 1 << n.bit_length()
    both = np.arange(1, n + 1)[:, None] & np.arange(1, order)[None, :]
    return np.where(np.bitwise_count(both) % 2, -1, 1)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit the bit classifiers on all rows that have a language.

    The n-grams are counted where the rows are; the driver gets at most 16,384
    sums for each language. Languages weigh alike, however many texts they have.
    """
    rows = labelled.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).where(F.col(lang_col).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                if (found := ngram_counts(text.as_py())) is not None:
                    lang = lang.as_py()
                    sums[lang] = sums[lang] + found if lang in sums else found
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    sums = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(languages), BUCKETS))
    counts[[place[x] for x in sums["lang"].to_pylist()], sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    codes = codewords(len(languages))
    groups = [[np.log(shares[codes[:, bit] == side].mean(axis=0)) for side in (1, -1)] for bit in range(codes.shape[1])]
    weights = np.array([a - b for a, b in groups], np.float32).reshape(len(groups), BUCKETS).T
    return Model(languages, codes, weights)


def decode(model: Model, counts: np.ndarray) -> tuple[str, float, bool]:
    """Language, score and ambiguity of a text with these n-gram counts."""
    # Neighbouring n-grams overlap, so evidence grows with the root of their number.
    margins = counts @ model.weights / np.sqrt(counts.sum())
    loss = np.logaddexp(0, -model.codes * margins).sum(axis=1)
    fit = np.exp(loss.min() - loss)
    share = fit / fit.sum()
    order = np.argsort(loss, kind="stable")
    unclear = len(order) > 1 and share[order[1]] > 0.25
    return model.languages[order[0]], float(share[order[0]]), bool(unclear)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language. Ties go to the first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    source = texts_of(docs, id_col, text_col)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        known = Model(*shared.value)

        def result(text: str | None) -> tuple[str, float, bool]:
            counts = ngram_counts(text) if known.languages else None
            return (UNKNOWN, 0.0, False) if counts is None else decode(known, counts)

        results = [result(t.as_py()) for t in batch.column(1)]
        yield [batch.column(0), *([r[i] for r in results] for i in range(3))]

    return map_rows(source, rows, T.StructType([source.schema["doc_id"], *fields]))
