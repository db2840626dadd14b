"""Toxicity by the nearest labelled examples.

Labelled documents become TF-IDF vectors over all their terms. A term's weight
also grows with its correlation with the labels, as idf alone lets the topic
of a text hide a few telling words; no term's weight is zero. The vectors
stand in an inverted index whose postings are cut into blocks of examples, each
with its largest weight; terms of many examples have postings without gaps,
which are added up first. A document then visits the blocks whose upper bounds
can hold a nearer example, so its neighbours by cosine are exact. Their labels
vote, weighted by similarity, and held-out votes among the examples calibrate
the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.session import materialize

#: Base of the terms' hashes, and characters of a text that are hashed at once.
BASE, PIECE = 0x9E3779B97F4A7C15, 1 << 16
#: Weight of a term that does not correlate with the labels, beside a correlation of 1.
LEAST = 0.01
#: Power of the cosine in the votes.
POWER = 4
#: Share of the examples above which a term's postings are kept without gaps.
OFTEN = 0.05


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each character is a letter."""
    return np.array([(c := chr(i)).isalnum() and not c.isdecimal() for i in range(0x110000)])


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    steps = np.array([BASE, pow(BASE, -1, 1 << 64)], np.uint64)
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(PIECE, step))) for step in steps)


def features(text: str | None) -> np.ndarray:
    """Hashes of a text's terms: its words in lower case, and the stems of four and five letters that longer words start with.

    A hash is a polynomial in the letters, so that differences of one running sum give the hashes of all words at once.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter, found, lo = _letters()[codes], [np.zeros(0, np.uint64)], 0
    powers, inverse = _powers()
    while lo < len(codes):
        hi = min(lo + PIECE, len(codes))
        if hi < len(codes) and letter[hi]:  # no piece ends inside a word, unless the word fills it
            hi -= int(np.argmin(letter[lo:hi][::-1]))
        edges = np.flatnonzero(np.diff(letter[lo:hi], prepend=False, append=False))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        sums = np.append(np.uint64(0), np.cumsum(codes[lo:hi] * powers[: hi - lo]))
        for n in (0, 4, 5):
            at, size = (starts[sizes > n], n) if n else (starts, sizes)
            found.append((sums[at + size] - sums[at]) * inverse[at] ^ np.uint64(n << 60))
        lo = hi
    return np.concatenate(found)


def coded(text: str | None, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's distinct terms in ``terms``, which is sorted, and how often each occurs; others have the number ``len(terms)``."""
    found, counts = np.unique(features(text), return_counts=True)
    at = np.searchsorted(terms, found).astype(np.int32)
    known = at < len(terms)
    known[known] = terms[at[known]] == found[known]
    return np.where(known, at, np.int32(len(terms))), counts.astype(np.int32)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


#: Numbers of terms or examples, and the weight of each.
Vector = tuple[np.ndarray, np.ndarray]


def weigh(value: np.ndarray, at: np.ndarray, counts: np.ndarray) -> Vector:
    """Known terms and their weights in a text's vector, which has length 1 with its other terms; these have the last value."""
    weight = (1 + np.log(counts)) * value[at]
    known = at < len(value) - 1
    return at[known], (weight[known] / max(np.sqrt((weight**2).sum()), 1e-12)).astype(np.float32)


class Postings:
    """Examples by term, in blocks of neighbouring examples with the largest weight of each block."""

    def __init__(self, vectors: Vector, sizes: np.ndarray, m: int, block: int) -> None:
        (terms, weights), n = vectors, len(sizes)
        examples = np.repeat(np.arange(n, dtype=np.int32), sizes)
        often = np.flatnonzero(np.bincount(terms, minlength=m) > n * OFTEN)
        self.row = np.full(m, -1, np.int32)  # each frequent term's row in ``full``, -1 for others
        self.row[often] = np.arange(len(often))
        full = self.row[terms] >= 0
        self.full = np.zeros((len(often), n), np.float32)  # postings of frequent terms, with a place for every example
        self.full[self.row[terms[full]], examples[full]] = weights[full]
        order = np.flatnonzero(~full)
        order = order[np.argsort(terms[order], kind="stable")]
        terms, self.examples, self.weights = terms[order], examples[order], weights[order]
        place = terms.astype(np.int64) * (n // block + 1) + self.examples // block
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        self.starts = np.append(begins, len(terms)).astype(np.int32)  # first posting of each block
        self.blocks = self.examples[begins] // block
        self.tops = np.maximum.reduceat(self.weights, begins) if len(begins) else self.weights
        self.first = np.searchsorted(terms[begins], np.arange(m + 1)).astype(np.int32)  # each term's first block


@dataclass
class Index:
    """Labelled examples, found by their terms: postings in blocks, built in the process that first looks something up."""

    terms: np.ndarray  # hashes, sorted
    value: np.ndarray  # weight of each term, and at the end of any other
    keys: np.ndarray
    labels: np.ndarray
    importance: np.ndarray  # documents that each sampled example stands for
    vectors: Vector  # all examples' terms and weights, one example after the other
    sizes: np.ndarray  # terms of each example
    block: int
    neighbours: int
    prior: float

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "postings"}

    @cached_property
    def postings(self) -> Postings:
        return Postings(self.vectors, self.sizes, len(self.terms), self.block)

    def examples(self, lo: int, hi: int) -> list[Vector]:
        """The vectors of some examples."""
        ends = np.append(0, np.cumsum(self.sizes))
        return [(self.vectors[0][a:b], self.vectors[1][a:b]) for a, b in zip(ends[lo:hi], ends[lo + 1 : hi + 1])]

    def nearest(self, vectors: list[Vector], leave: int | None = None) -> Iterator[Vector]:
        """The nearest examples of each vector and their cosines; ties go to the earlier example.

        With ``leave``, the vectors are those of the examples from this one on, and none is its own neighbour.
        """
        p = self.postings
        for lo in range(0, len(vectors), 64):
            some = vectors[lo : lo + 64]
            often = np.zeros((len(some), len(p.full)), np.float32)
            for i, (at, weight) in enumerate(some):
                row = p.row[at]
                often[i, row[row >= 0]] = weight[row >= 0]
            for i, (scores, (at, weight)) in enumerate(zip(often @ p.full, some, strict=True)):
                rare = p.row[at] < 0
                yield self._finish(scores, at[rare], weight[rare], -1 if leave is None else leave + lo + i)

    def _finish(self, scores: np.ndarray, at: np.ndarray, weight: np.ndarray, leave: int) -> Vector:
        """Adds the rarer terms to the examples' scores, in the blocks that can hold a neighbour, and picks the best."""
        n, p = len(scores), self.postings
        if leave >= 0:
            scores[leave] = -np.inf
        least = self._mark(scores)
        sizes = p.first[at + 1] - p.first[at]
        found, weight = _ranges(p.first[at], sizes), np.repeat(weight, sizes)
        blocks = p.blocks[found]
        bounds = np.maximum.reduceat(scores, np.arange(0, n, self.block)) + np.bincount(
            blocks, weight * p.tops[found], minlength=-(-n // self.block))
        here = (bounds >= least - 1e-5)[blocks]
        found, weight = found[here], weight[here]
        sizes = p.starts[found + 1] - p.starts[found]
        postings = _ranges(p.starts[found], sizes)
        scores = scores + np.bincount(p.examples[postings], np.repeat(weight, sizes) * p.weights[postings], minlength=n)
        best = np.flatnonzero((scores > 0) & (scores >= self._mark(scores)))
        best = best[np.argsort(-scores[best], kind="stable")][: self.neighbours]
        return best, scores[best]

    def _mark(self, scores: np.ndarray) -> float:
        """The score that a neighbour needs."""
        return np.partition(scores, -self.neighbours)[-self.neighbours] if len(scores) > self.neighbours else 0.0

    def votes(self, vectors: list[Vector], leave: int | None = None) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Share of label 1 among the neighbours, weighted by a power of the cosine and pulled to the prior when they are far."""
        if not len(self.keys):
            yield from ((self.prior, np.zeros(0, np.int64), np.zeros(0)) for _ in vectors)
            return
        for best, scores in self.nearest(vectors, leave):
            w = scores**POWER * self.importance[best]
            yield float((w @ self.labels[best] + 0.1 * self.prior) / (w.sum() + 0.1)), best, scores


@dataclass
class Model:
    """An index that all tasks share, and the steps that turn its votes into calibrated scores."""

    index: Broadcast[Index]
    steps: tuple[np.ndarray, np.ndarray] | None

    def score(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int], np.ndarray]]:
        """Calibrated score of each text, with the keys of the examples that gave it and their cosines."""
        index = self.index.value
        for raw, best, scores in index.votes([weigh(index.value, *coded(t, index.terms)) for t in texts]):
            yield (float(np.interp(raw, *self.steps)) if self.steps else raw), index.keys[best].tolist(), scores


def _rising(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of ``y`` on ``x`` by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for i in np.argsort(x, kind="stable"):
        pools.append([x[i] * weight[i], y[i] * weight[i], weight[i]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], (table[:, 1] + 1e-3) / (table[:, 2] + 2e-3)


def _correlations(terms: np.ndarray, of: np.ndarray, y: np.ndarray, n_terms: int) -> np.ndarray:
    """How strongly holding each term correlates with the label, from 0 to 1; ``terms`` are held by the examples ``of``."""
    n, ones = len(y), y.sum()
    held = np.bincount(terms, minlength=n_terms)
    both = np.bincount(terms[(y > 0)[of]], minlength=n_terms)
    spread = np.sqrt(held * (n - held) * ones * (n - ones))
    return np.abs(n * both - held * ones) / np.maximum(spread, 1e-12)


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    examples: int = 6000, neighbours: int = 15, block: int = 64,
) -> Model:
    """Builds the index from at most ``examples`` labelled documents, half of each label where there are enough.

    Document frequencies come from all of ``docs``; a term that no example holds
    counts as one of a single document. Labels other than 0 and 1 are ignored; a
    key labelled both ways counts as 1. Without labels every score is 0.
    """
    spark = docs.sparkSession
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max(label).cast("int").alias("_label"))
    totals = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    room = {x: min(totals.get(x, 0), max(examples // 2, examples - totals.get(1 - x, 0))) for x in (0, 1)}
    chosen = [
        known.filter(F.col("_label") == x).orderBy(F.xxhash64("_key", F.lit(7)), "_key").limit(room[x]).collect() for x in (0, 1)]
    sample = spark.createDataFrame([tuple(r) for rows in chosen for r in rows], "_key long, _label int")
    texts = materialize(docs.select(F.col(key).alias("_of"), F.col(text).alias("_text")).join(
        F.broadcast(sample), F.col("_of") == F.col("_key")).select("_key", "_label", "_text"), "labelled-examples")

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"term": np.unique(np.concatenate([features(t) for t in b["_text"]])).view(np.int64)})

    found = texts.select("_text").mapInPandas(distinct, "term long").distinct().toPandas()["term"]
    vocabulary = np.sort(found.to_numpy(np.int64).view(np.uint64))
    terms = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("at binary, counts binary")
    def numbered(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[x.tobytes() for x in coded(t, terms.value)] for t in column], columns=["at", "counts"])

    rows = texts.select("_key", "_label", numbered("_text").alias("t")).select("_key", "_label", "t.*").toPandas()
    rows = rows.sort_values("_key", kind="stable")
    examples = [(np.frombuffer(a, np.int32), np.frombuffer(c, np.int32)) for a, c in zip(rows["at"], rows["counts"], strict=True)]
    y = rows["_label"].to_numpy(dtype=float)
    prior = totals.get(1, 0) / max(1, sum(totals.values()))
    stands_for = np.array([totals.get(int(x), 0) / max(1, room[int(x)]) for x in y])
    n, frequency = _frequencies(docs, text, terms)
    held = np.concatenate([at for at, _ in examples] or [np.zeros(0, np.int32)])
    telling = _correlations(held, np.repeat(np.arange(len(examples), dtype=np.int32), [len(at) for at, _ in examples]), y, len(vocabulary))
    del held  # the driver's memory is short while the index is built
    value = np.append((np.log((n + 1) / (frequency + 1)) + 1) * (LEAST + telling), (np.log((n + 1) / 2) + 1) * LEAST)
    index = index_of(vocabulary, value, rows["_key"].to_numpy(), y, examples, stands_for, block, neighbours, prior)
    shared = spark.sparkContext.broadcast(index)
    return Model(shared, _calibrated(spark, shared, index.labels, index.importance))


def _calibrated(
    spark: SparkSession, index: Broadcast[Index], labels: np.ndarray, importance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Steps from the votes that each example gets from all others to the share of label 1."""

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                lo, hi = int(b["id"].iloc[0]), int(b["id"].iloc[-1]) + 1
                yield b.assign(vote=[v for v, _, _ in index.value.votes(index.value.examples(lo, hi), leave=lo)])

    if not len(labels):
        return None
    # Rows of a range are consecutive in every batch.
    found = spark.range(0, len(labels), 1, -(-len(labels) // 500)).mapInPandas(votes, "id long, vote double").toPandas()
    return _rising(found.sort_values("id")["vote"].to_numpy(), labels, importance)


def index_of(
    terms: np.ndarray, value: np.ndarray, keys: np.ndarray, y: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]],
    stands_for: np.ndarray, block: int, neighbours: int, prior: float,
) -> Index:
    """The index of examples whose terms and counts are ``found``; those that are alike stand side by side."""
    vectors = [weigh(value, *x) for x in found]
    strongest = [int(at[np.argmax(w)]) if len(at) else -1 for at, w in vectors]
    order = np.lexsort((strongest, y))
    none = np.zeros(0, np.int32)
    flat = np.concatenate([vectors[i][0] for i in order] or [none]), np.concatenate([vectors[i][1] for i in order] or [none])
    sizes = np.array([len(vectors[i][0]) for i in order], np.int64)
    return Index(terms, value, keys[order], y[order], stands_for[order], flat, sizes, block, neighbours, prior)


def _frequencies(docs: DataFrame, text: str, vocabulary: Broadcast[np.ndarray]) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = vocabulary.value
        seen, n = np.zeros(len(terms), dtype=np.int64), 0
        for b in batches:
            n += len(b)
            for t in b.iloc[:, 0]:
                at, _ = coded(t, terms)
                seen[at[at < len(terms)]] += 1
        some = np.flatnonzero(seen)
        yield pd.DataFrame({"term": np.append(some, -1), "n": np.append(seen[some], n)})

    counts = docs.select(text).mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(len(vocabulary.value) + 1)
    sums[counts["term"]] = counts["n"]  # the number of documents has the number -1, so it comes last
    return int(sums[-1]), sums[:-1]


def with_scores(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Adds the struct ``into``: ``score`` from 0 to 1, ``examples`` (keys of the neighbours) and their ``cosines``.

    It replaces a column of that name. A text without terms of the examples,
    empty or null, gets the calibrated share of label 1.
    """

    @F.pandas_udf("score double, examples array<long>, cosines array<double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [(min(1.0, max(0.0, s)), keys, cosines.tolist()) for s, keys, cosines in model.score(texts)]
        return pd.DataFrame(found, columns=["score", "examples", "cosines"])

    return docs.withColumn(into, of(F.col(text)))
