"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Every word of the examples is a term. Its weight in a text is the root of its
count times its inverse document frequency in the whole corpus, times its
correlation with the labels among the examples (phi), so that words which tell
toxic texts apart decide what is near. The examples lie in blocks. An inverted
index keeps which examples have a term; for common terms it also keeps the
largest weight in each block. What a text's rare terms add to each cosine, and
the largest weights of its common ones, give an upper bound of a block's
cosines, so blocks that cannot hold a neighbour are skipped without changing
the result. Many texts are looked up together, block by block. The neighbours
vote by distance, and the votes are calibrated on the examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetqc.llm.tables import map_rows, texts_of

WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter:
    """Lower-cased words of the whole text with their counts."""
    return Counter(WORDS.findall((text or "").lower()))


def ranges(ends: np.ndarray, items: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``ends[i]`` up to ``ends[i + 1]`` for each of the items, and the item's value at each."""
    lengths = ends[items + 1] - ends[items]
    shift = ends[items] - np.cumsum(lengths) + lengths
    return np.repeat(shift, lengths) + np.arange(lengths.sum()), np.repeat(values, lengths)


def grouped(vectors: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Lists of vectors to look up together, small enough for little memory."""
    group, size = [], 0
    for vector in vectors:
        group.append(vector)
        size += len(vector[0])
        if len(group) == 128 or size > 50_000:
            yield group
            group, size = [], 0
    if group:
        yield group


class Index:
    """Labelled examples in blocks, and for each term the examples that have it.

    ``examples`` holds (id, share of toxic labels, term counts), one for each
    distinct text; ``scale`` is what a term's count is weighted with.
    """

    def __init__(self, examples: list[tuple[str, float, dict[str, int]]], scale: dict[str, float], neighbours: int, block: int = 32):
        self.place = {term: i for i, term in enumerate(scale)}
        self.scale = np.array([*scale.values()])
        self.neighbours, self.block = neighbours, block
        vectors = [self.vector(e[2]) for e in examples]
        # Neighbours in a block share their strongest term, which keeps the bounds close.
        strongest = [int(place[np.argmax(weight)]) if len(place) else -1 for place, weight in vectors]
        order = sorted(range(len(examples)), key=lambda i: (strongest[i], examples[i][0]))
        self.names, self.toxic = [examples[i][0] for i in order], np.array([examples[i][1] for i in order], float)
        row = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        term = np.concatenate([np.zeros(0, int), *(vectors[i][0] for i in order)])
        by_term = np.lexsort((row, term))
        self.rows, self.weights = row[by_term].astype(np.int32), np.concatenate([np.zeros(0), *(vectors[i][1] for i in order)])[by_term]
        uses = np.bincount(term, minlength=len(scale))
        self.ends = np.append(0, np.cumsum(uses))
        # Common terms lie in a matrix for each block; their number is bounded, and the others have only their postings.
        often = np.argsort(-uses, kind="stable")[:1000]
        often = often[uses[often] * 16 > len(order)]
        self.column = np.full(len(scale), -1)
        self.column[often] = np.arange(len(often))
        self.common = np.zeros((-(-len(order) // block), len(often), block))
        column = self.column[term[by_term]]
        held = column >= 0
        self.common[self.rows[held] // block, column[held], self.rows[held] % block] = self.weights[held]
        self.most = self.common.max(axis=2).T
        self.votes: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        self.calibrate([vectors[i] for i in order])

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and unit-length weights of the terms that the index knows."""
        known = [(self.place[t], n) for t, n in counts.items() if t in self.place]
        place = np.array([k[0] for k in known], int)
        weight = np.sqrt([k[1] for k in known]) * self.scale[place]
        return place, weight / max(np.linalg.norm(weight), 1e-300)

    def nearest(self, place: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``neighbours`` examples with the greatest cosines, and these."""
        at, cosine = self.nearest_to_each([(place, weight)])
        return at[0], cosine[0]

    def nearest_to_each(self, vectors: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``nearest`` for many vectors, a row for each; ``own`` has an example for each that is left out.

        The blocks with the greatest bounds give a first cosine to beat, and of
        the others only those whose bound reaches it are looked at. Cosines that
        agree to twelve decimals are equal, and the first example wins.
        """
        n, size = len(self.names), len(vectors)
        wanted = min(self.neighbours, n - (own is not None))
        if wanted <= 0:
            return np.zeros((size, 0), int), np.zeros((size, 0))
        query = np.repeat(np.arange(size), [len(place) for place, _ in vectors])
        place, weight = (np.concatenate(parts) for parts in zip(*vectors))
        column = self.column[place]
        held, rare = column >= 0, np.flatnonzero(column < 0)
        common = np.zeros((size, self.common.shape[1]))
        common[query[held], column[held]] = weight[held]
        postings, source = ranges(self.ends, place[rare], rare)
        cells = query[source] * (len(self.common) * self.block) + self.rows[postings]
        base = np.bincount(cells, weight[source] * self.weights[postings], size * len(self.common) * self.block)
        base = base.astype(float, copy=False).reshape(size, -1, self.block)
        bound = base.max(axis=2) + common @ self.most + 1e-9
        found, seen = np.full(base.shape, -1.0), np.zeros(bound.shape, bool)
        np.put_along_axis(seen, np.argsort(-bound, axis=1)[:, : 2 + self.neighbours // self.block], True, axis=1)
        new = seen
        while new.any():
            for b in np.flatnonzero(new.any(axis=0)):
                q = np.flatnonzero(new[:, b])
                found[q, b] = base[q, b] + common[q] @ self.common[b]
            cosines = found.reshape(size, -1)
            if own is not None:
                cosines[np.arange(size), own] = -1.0
            least = np.partition(cosines[:, :n], -wanted, axis=1)[:, [-wanted]]
            new = ~seen & (bound >= least)
            seen = seen | new
        query, at = np.nonzero(cosines[:, :n] >= least - 1e-11)
        cosine = np.round(cosines[query, at], 12)
        order = np.lexsort((at, -cosine, query))
        order = order[np.searchsorted(query, np.arange(size))[:, None] + np.arange(wanted)]
        return at[order], cosine[order]

    def vote(self, at: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Share of toxic votes in each row, weighted by distance."""
        power = 1 / (1.02 - np.minimum(cosine, 1))
        return (power * self.toxic[at]).sum(axis=1) / np.maximum(power.sum(axis=1), 1e-12)

    def calibrate(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Map votes to observed shares of toxic examples, by leaving each one out and making the map monotone."""
        votes: list[float] = []
        for group in grouped(rows):
            own = np.arange(len(votes), len(votes) + len(group))
            votes += self.vote(*self.nearest_to_each(group, own)).tolist()
        pools: list[list[float]] = []  # votes, toxic, examples
        for vote, label in sorted(zip(votes, self.toxic.tolist())):
            pools.append([vote, label, 1])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        if pools:
            self.votes = (np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools]))

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[str]]]:
        """For each text the probability that it is toxic, and the ids of the nearest examples."""
        unknown = float(self.toxic.mean()) if self.names else 0.0
        for group in grouped(self.vector(terms(text)) for text in texts):
            near, cosine = self.nearest_to_each(group)
            shares = np.interp(self.vote(near, cosine), *self.votes).tolist()
            for (_, weight), share, at in zip(group, shares, near.tolist()):
                yield (share, [self.names[i] for i in at]) if weight.any() else (unknown, [])


def label_scale(examples: list[tuple[str, float, dict[str, int]]], frequency: dict[str, int], documents: int) -> dict[str, float]:
    """Each term's inverse document frequency times its correlation with the labels."""
    uses, toxic = Counter(t for e in examples for t in e[2]), Counter()
    for _, share, counts in examples:
        if share:
            toxic.update({t: share for t in counts})
    n, bad = len(examples), sum(e[1] for e in examples)
    scale = {}
    for term, used in uses.items():
        spread = used * (n - used) * bad * (n - bad)
        phi = abs(toxic[term] * n - used * bad) / spread**0.5 if spread else 0.0
        scale[term] = (phi + 1e-6) * float(np.log((2 + documents) / (1 + frequency.get(term, 0))))
    return scale


def train(
    corpus: DataFrame,
    labels: DataFrame,
    examples: int = 3000,
    neighbours: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Index:
    """Build the index from the texts of labelled documents; ``labels`` has their ids and labels.

    At most ``examples`` labels, the first by the hash of their id, are chosen
    before any text is read, so the index does not grow with the corpus. All
    words of their texts are terms, and document frequencies come from all of
    ``corpus``. Labels other than 0 and 1, null ids and null texts are left
    out. Documents with the same text are one example; if their labels differ,
    it votes by their mean.
    """
    label = F.col(label_col).cast("int")
    chosen = labels.select(F.col(id_col).cast("string").alias("id"), label.alias("label")).where("label in (0, 1) and id is not null")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(examples)
    texts = corpus.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), "id").select("id", "label", F.sha2("text", 256).alias("same"), "text")

    def counted(batch: pa.RecordBatch) -> Iterator[list]:
        for i, text in enumerate(batch.column(3)):
            counts = terms(text.as_py())
            yield [*(batch.column(c).slice(i, 1) for c in range(3)), [[*counts]], [[*counts.values()]]]

    distinct: dict[str, list] = {}
    schema = T._parse_datatype_string("id string, label int, same string, terms array<string>, n array<int>")
    for r in sorted(map_rows(sample, counted, schema).collect(), key=lambda r: (r.id, r.label)):
        example = distinct.setdefault(r.same, [r.id, [], dict(zip(r.terms, r.n))])
        example[1].append(r.label)
    found = [(name, sum(labels) / len(labels), counts) for name, labels, counts in distinct.values()]
    frequency, documents = document_frequency(texts, sorted({t for e in found for t in e[2]}))
    return Index(found, label_scale(found, frequency, documents), neighbours)


def document_frequency(texts: DataFrame, vocabulary: list[str]) -> tuple[dict[str, int], int]:
    """In how many of all ``texts`` each term occurs, and how many texts there are."""
    shared = texts.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, size = shared.value, 0
        uses = np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            size += batch.num_rows
            for text in batch.column(0):
                uses[[places[t] for t in terms(text.as_py()) if t in places]] += 1
        uses[-1] = size
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["term", "n"])

    found = texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return dict(zip(vocabulary, total.tolist())), int(total[-1])


def score(docs: DataFrame, index: Index, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5) and ``evidence`` of every row, from its whole text.

    ``evidence`` holds the ids of the nearest examples. A text without any of
    their words, so also a null or empty one, gets the examples' share of toxic
    labels and no evidence. Without examples every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    source = texts_of(docs, id_col, text_col)
    fields = T._parse_datatype_string("score double, evidence array<string>").fields

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        found = [*shared.value.scores(t.as_py() for t in batch.column(1))]
        yield [batch.column(0), [f[0] for f in found], [f[1] for f in found]]

    scored = map_rows(source, rows, T.StructType([source.schema["doc_id"], *fields]))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def without_toxic(docs: DataFrame, index: Index, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score below 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(t.as_py() for t in batch.column(place))
            yield batch.filter(pa.array([score < 0.5 for score, _ in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
