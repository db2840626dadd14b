"""Language-model scores of documents, beside a word-frequency baseline.

One pass over the training documents counts words and trains the attention: each
task goes on from the same start, which a few texts give, and learns from every
token of its rows; the tasks' weights are averaged. The experts' tables count the
pairs of subwords of all training rows. A second pass scores every document: the probability of a word is a mixture of its share
of the training words and of its spelling under the attention model, so known
words cost little and new ones are still possible. A spelling includes that the
word ends where it does, so the probabilities of all words sum to at most one. Both this and the baseline
need the count of every word: frequent words, a bounded number, are looked up
where the text is; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.llm import attention
from barlab.llm.token_counts import byte_encoding
from barlab.llm.tokens import in_runs
from barlab.session import materialize


class Coded(NamedTuple):
    """Texts as numbers of distinct words and as subword ids; each text is followed by its end, which counts as a word."""

    words: pa.Array  # distinct words
    which: np.ndarray  # number of the word at each place; len(words) for ends
    sizes: np.ndarray  # words of each text, its end included
    ids: np.ndarray  # subwords, 32-bit
    starts: np.ndarray  # place of each word's first subword

    def texts(self) -> list[np.ndarray]:
        """Subword ids of each text."""
        return np.split(self.ids, self.starts[np.cumsum(self.sizes)[:-1]]) if len(self.sizes) else []


@lru_cache(maxsize=2)
def leading(ranks: str, size: int) -> np.ndarray:
    """The tokens that start a word, the end of the text among them."""
    encoding = byte_encoding(ranks, size)
    return np.array([i for i in range(size) if encoding.decode_single_token_bytes(i)[:1] == b" "] + [size])


def spelled(model: attention.Attention, texts: Coded, leads: np.ndarray) -> np.ndarray:
    """log10 probability of each word's spelling, given that a word starts: its subwords, and then the start of another."""
    tokens, starting = model.log10(texts.texts(), leads)
    last = np.cumsum(texts.sizes) - 1  # ends of texts, after which nothing starts
    after = np.append(starting[texts.starts[1:]], 0)
    after[last] = 0
    return np.add.reduceat(tokens, texts.starts) - starting[texts.starts] + after


@lru_cache(maxsize=2)
def coder(ranks: str, size: int) -> Callable[[pa.Array], Coded]:
    """A function that codes texts with the first ``size`` ranks of a file; ``size`` is the end's id. A-Z are lower-cased."""
    encoding = byte_encoding(ranks, size)
    leads = np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(size)])

    def spelling(words: pa.Array) -> pa.ListArray:
        """Ids of words, each led by a space."""
        spaced = pc.match_substring_regex(words, r"[\p{Z}\x{85}]").to_numpy(zero_copy_only=False)
        plain = encoding.encode_ordinary("".join(" " + w for w in words.filter(pa.array(~spaced)).to_pylist()))
        plain = np.array(plain, dtype=np.int32)
        odd = [encoding.encode_ordinary(" " + w) for w in words.filter(pa.array(spaced)).to_pylist()]
        starts = np.append(np.flatnonzero(leads[plain]), len(plain)).astype(np.int32)
        ids = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(starts), pa.array(plain)), pa.array(odd, pa.list_(pa.int32()))])
        return ids.take(pa.array(np.argsort(np.argsort(spaced, kind="stable"))))

    def code(texts: pa.Array) -> Coded:
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        found = pieces.values.dictionary_encode()
        blank = pc.index(found.dictionary, "").as_py()
        which, filled = found.indices.to_numpy(), found.indices.to_numpy() != blank
        borders = np.append(0, np.cumsum(filled))[pieces.offsets.to_numpy()]
        end = len(found.dictionary)
        which = np.insert(which[filled], borders[1:], end)
        ids = pa.concat_arrays([spelling(found.dictionary), pa.array([[size]], pa.list_(pa.int32()))]).take(pa.array(which))
        return Coded(found.dictionary, which, np.diff(borders) + 1, ids.values.to_numpy(), ids.offsets.to_numpy()[:-1])

    return code


#: Parts of 1 in which changes of the attention's weights are added up, as whole numbers give the same sums in any order.
PARTS = 1 << 16


def _counted(docs: DataFrame, text: str, ranks: str, size: int, start: Broadcast[attention.Attention]) -> DataFrame:
    """``word, code, n``: counts of words, and what the model learns from all rows, coded as in ``_model``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, model, tokens = coder(ranks, size), start.value, 0
        learner, pairs = attention.Learner(model), np.zeros(model.experts.size, dtype=np.int64)

        def rows(words: pa.Array, codes: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([words, codes, pa.array(n)], names=["word", "code", "n"])

        for batch in (some for b in batches for some in in_runs(b, b.column(0))):
            texts = code(batch.column(0))
            n = np.bincount(texts.which, minlength=len(texts.words) + 1)[:-1]
            some = np.flatnonzero(n)
            yield rows(texts.words.take(pa.array(some)), pa.nulls(len(some), pa.int32()), n[some])
            split, tokens = texts.texts(), tokens + len(texts.ids)
            expert = np.repeat(model.closest(split).astype(np.int32), [len(t) for t in split])
            before = np.roll(texts.ids, 1)  # the end of the text before stands for the start of a text
            pairs += np.bincount((before * (size + 1) + texts.ids) * model.experts.shape[2] + expert, minlength=len(pairs))
            learner.read(split)
        moved = np.concatenate([(new - old).ravel() for new, old in zip(learner.model.weights(), model.weights(), strict=True)])
        learned = np.append(pairs, np.rint(moved * PARTS).astype(np.int64) * tokens)
        some = np.flatnonzero(learned)
        yield rows(pa.nulls(len(some), pa.string()), pa.array(some, pa.int32()), learned[some])

    return docs.select(text).mapInArrow(count, "word string, code int, n long").groupBy("word", "code").agg(F.sum("n").alias("n"))


def _model(counts: DataFrame, start: attention.Attention) -> attention.Attention:
    """The model of all training rows: counts by last token, next token and expert, then the weights' changes times tokens."""
    found = counts.filter("code IS NOT NULL").select("code", "n").toPandas()
    learned = np.zeros(start.experts.size + sum(w.size for w in start.weights()))
    learned[found["code"]] = found["n"]
    pairs, moved = np.split(learned, [start.experts.size])
    return replace(start.moved(moved / (PARTS * max(pairs.sum(), 1))), experts=attention.smoothed(pairs.reshape(start.experts.shape)))


def _least_count(words: DataFrame, most: int) -> int:
    """A count that at most ``most`` words reach."""
    sizes = words.groupBy(F.floor(4 * F.log2("n")).alias("size")).agg(F.count("*").alias("words"), F.max("n").alias("n"))
    held = 0
    for _, n, largest in sizes.orderBy(F.desc("size")).collect():
        held += n
        if held > most:
            return largest + 1
    return 1


def score_documents(
    docs: DataFrame, training: Column, ranks: str, key: str = "doc_id", text: str = "text",
    size: int = 768, sample: int = 600, frequent: int = 50_000, lexicon: float = 0.3,
) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are words and one end per text. ``base_score`` adds the log10 of each
    token's smoothed frequency in the ``training`` rows, ``score`` is the log10
    probability of the text under the model, which learns from all of them; ``sample``
    is the number of texts that give its start. ``lexicon`` is the weight of word frequencies in it;
    the default did best on training rows that were kept from learning. A null text
    is empty and has only its end.
    Repeated rows are scored each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    known = docs.filter(training)
    ends = known.count()
    # A limit would take as many rows from every task; a threshold before it leaves few more than are needed in all.
    draw = F.xxhash64(key, F.lit(5))
    share = min(1.0, (1.5 * sample + 100) / max(ends, 1))
    near = known.select(draw.alias("h"), text).filter((F.col("h") / 2.0**64 + 0.5) <= share)
    texts = near.orderBy("h", text).limit(sample).toPandas()[text]
    drawn = coder(ranks, size)(pa.array(texts, pa.string()))
    pairs = np.bincount(np.roll(drawn.ids, 1) * (size + 1) + drawn.ids, minlength=(size + 1) ** 2)
    start = attention.train(drawn.texts(), pairs.reshape(size + 1, size + 1))
    counts = materialize(_counted(known, text, ranks, size, spark.sparkContext.broadcast(start)), "corpus-counts")
    model = _model(counts, start)
    words = counts.filter("word IS NOT NULL")
    kinds, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    kinds, total = kinds + (ends > 0), total + ends
    scale = float(np.log10(total + kinds + 1.0))
    top = {r[0]: r[1] for r in words.filter(F.col("n") >= _least_count(words, frequent)).select("word", "n").collect()}
    shared = spark.sparkContext.broadcast((model, top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, top), code, row = shared.value, coder(ranks, size), TaskContext.get().partitionId() << 40
        leads = leading(ranks, size)
        for batch in (some for b in batches for some in in_runs(b, b.column(1), 4 << 20)):
            texts = code(batch.column(1))
            spelling = spelled(model, texts, leads)
            n = np.array([top.get(w, 0) for w in texts.words.to_pylist()] + [ends], dtype=float)[texts.which]
            held = (n > 0) | (texts.which == len(texts.words))
            with np.errstate(divide="ignore"):  # the log of 0 is meant
                likely = np.logaddexp(np.log(lexicon * n / max(total, 1)), np.log(1 - lexicon) + spelling * np.log(10)) / np.log(10)
            first, rest = np.cumsum(texts.sizes) - texts.sizes, np.flatnonzero(~held)
            borders = pa.array(np.append(0, np.cumsum(np.add.reduceat((~held).astype(np.int32), first))), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(first))), batch.column(0), pa.array(texts.sizes),
                pa.array(np.add.reduceat((n > 0).astype(np.int64), first)), pa.array(np.add.reduceat(np.log10(n + 1), first)),
                pa.array(np.add.reduceat(np.where(held, likely, 0), first)),
                pa.ListArray.from_arrays(borders, texts.words.take(pa.array(texts.which[rest]))),
                pa.ListArray.from_arrays(borders, pa.array(spelling[rest].astype(np.float32))),
            ], names=["row", "key", "n_tokens", "seen", "base", "score", "rare", "spelled"])
            row += len(first)

    scored = materialize(docs.select(F.col(key).cast("long"), text).mapInArrow(
        score, "row long, key long, n_tokens long, seen long, base double, score double, rare array<string>, spelled array<float>"), "scored")
    n = F.coalesce("n", F.lit(0))
    never = F.lit(float("-inf"))  # in place of the log of 0, which is null in SQL
    listed = F.coalesce(F.log10(lexicon * n / max(total, 1)), never)
    spelt = F.coalesce(F.log10(F.lit(1.0 - lexicon)), never) + F.col("spelled")
    either = F.greatest(listed, spelt) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(listed - spelt)))
    rest = (
        scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.spelled")
        .join(words.select("word", "n"), "word", "left").groupBy("row").agg(
            F.count_if(n > 0).alias("more"), F.sum(F.log10(n + 1.0)).alias("added"),
            F.sum(F.when(n > 0, either).otherwise(spelt)).alias("likely"))
    )
    return scored.drop("rare", "spelled").join(rest, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("added", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("likely", F.lit(0.0))).alias("score"))
