"""Ranks documents for text queries, scoring equal bags of words once.

Only the words of the queries matter for a ranking, so each document is cut down
to these words and their frequencies. Documents with the same frequencies and the
same length factor form a class: they have equal scores for every query. Classes
are scored once through the queries' postings; only the best classes of a query
are then expanded to their documents, in the order of their ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.session import materialize

#: A term: letters and digits of ASCII, and every character beyond it.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
#: Weight of a document's length in percent, and how soon repeats of a term stop counting.
LENGTH_SHARE, SATURATION = 75, 8
#: Words of a query that are looked up at once: more queries run in several rounds over the documents.
VOCABULARY = 1_000_000
#: Scores that a task computes at once, and rows of 16 bytes that are sent to every task.
SCORED = 1 << 20


def terms_of(text: str | None) -> list[str]:
    """The terms of a text, repeats included; only A to Z are lower-cased."""
    return TERM.findall((text or "").translate(_LOWER))


@dataclass
class Queries:
    """Queries as postings of their distinct terms: who asks for a term, and how often."""

    ids: list
    terms: dict[str, int]
    first: np.ndarray
    asks: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[tuple[object, str | None]]) -> Queries:
        ids, postings = [], {}
        for key, text in rows:
            for term, n in Counter(terms_of(text)).items():
                postings.setdefault(term, []).append((len(ids), n))
            ids.append(key)
        flat = [p for found in postings.values() for p in found]
        first = np.append(0, np.cumsum([len(p) for p in postings.values()])).astype(np.int64)
        asks, times = np.array(flat, np.int64).reshape(-1, 2).T
        return cls(ids, {t: i for i, t in enumerate(postings)}, first, asks, times)

    def scores(self, weights: np.ndarray, bags: list[np.ndarray], m: np.ndarray) -> np.ndarray:
        """Score of every class for every query; a bag holds the numbers of its terms and their frequencies."""
        sizes = np.array([b.shape[1] for b in bags])
        at, tf = np.concatenate(bags, 1).astype(np.int64)
        of = np.repeat(np.arange(len(bags)), sizes)
        gain = weights[at] * (1_000_000_000 * tf // (1000 * tf + SATURATION * m[of]))
        n = self.first[at + 1] - self.first[at]
        posting = np.arange(n.sum()) + np.repeat(self.first[at] - np.cumsum(n) + n, n)
        place = np.repeat(of, n) * len(self.ids) + self.asks[posting]
        out = np.zeros(len(bags) * len(self.ids), np.int64)
        np.add.at(out, place, np.repeat(gain, n) * self.times[posting])
        return out.reshape(len(bags), -1)


def _bags(docs: DataFrame, key: str, text: str, queries: Queries) -> DataFrame:
    """``key, n, bag``: a document's terms, and those that queries ask for with their frequencies, as 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    @F.pandas_udf("n long, bag binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for text in texts:
            found = terms_of(text)
            counts = Counter(filter(known.__contains__, found))
            bag = np.array(sorted((known[t], n) for t, n in counts.items()), np.int32).reshape(-1, 2)
            out.append((len(found), bag.T.tobytes()))
        return pd.DataFrame(out, columns=["n", "bag"])

    return docs.select(F.col(key).alias("key"), of(F.col(text)).alias("found")).select("key", "found.*")


def _frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(n_terms, np.int64)
        for b in batches:
            at = np.concatenate([np.frombuffer(x, np.int32).reshape(2, -1)[0] for x in b["bag"]] or [np.zeros(0, np.int32)])
            seen += np.bincount(at, minlength=n_terms)
        some = seen.nonzero()[0]
        yield pd.DataFrame({"term": some, "n": seen[some]})

    counted = bags.select("bag").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect()
    out = np.zeros(n_terms, np.int64)
    for term, n in counted:
        out[term] = n
    return out


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each row of ``queries``.

    Returns ``query_key, rank, key, score``; equal scores rank by ascending key.
    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) for the N documents with
    any term and the df that hold it; its repeats in a document and the document's
    length saturate. Null and empty texts hold no terms. Every row is a document
    or a query of its own, also if its key repeats; null keys come last among
    equal scores. The queries are read to the driver a part at a time, as many as
    have about a million terms, and each part reads the documents once.
    """
    results = [_ranked(docs, part, top, key, text, query_key) for part in _parts(queries, query_key, query_text)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.withColumn(query_key, F.col(query_key).cast(queries.schema[query_key].dataType))


def _parts(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries in parts of about ``VOCABULARY`` terms, repeats included; at least one part."""
    size, some, parts = 0, [], 0
    for row in queries.select(key, text).toLocalIterator():
        some.append(tuple(row))
        size += len(terms_of(row[1]))
        if size >= VOCABULARY:
            yield Queries.of(some)
            size, some, parts = 0, [], parts + 1
    if some or not parts:
        yield Queries.of(some)


def _ranked(docs: DataFrame, queries: Queries, top: int, key: str, text: str, query_key: str) -> DataFrame:
    spark = docs.sparkSession
    bags = materialize(_bags(docs, key, text, queries), "query-terms-of-documents")
    total, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _frequencies(bags, len(queries.terms))
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * df + 1))).astype(np.int64)
    m = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {total}) div {max(length, 1)}")
    wanted = bags.filter(F.length("bag") > 0).select("key", m.alias("m"), "bag").withColumn("hash", F.xxhash64("bag", "m"))
    # The hash deals classes to tasks; a class is one only if its whole bag and m are equal.
    same = ["hash", "m", "bag"]
    classes = wanted.groupBy(*same).agg(F.min(_place("key")).alias("first"))
    shared = spark.sparkContext.broadcast((queries, weights))

    step = max(1, SCORED // max(1, len(queries.ids)))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (asked, value), kept = shared.value, None
        for whole in batches:
            for lo in range(0, len(whole), step):
                b = whole.iloc[lo : lo + step]
                found = asked.scores(value, [np.frombuffer(x, np.int32).reshape(2, -1) for x in b["bag"]], b["m"].to_numpy())
                least = np.partition(found, -top, 0)[-top] if len(found) > top else 0
                row, query = np.nonzero((found > 0) & (found >= least))
                new = b.iloc[row].assign(query=query.astype(np.int32), score=found[row, query])
                kept = new if kept is None else pd.concat([kept, new])
                kept = kept.sort_values(["query", "score", "first"], ascending=[True, False, True])
                kept = kept[kept.groupby("query").cumcount() < top]
        if kept is not None:
            yield kept

    candidates = classes.select(*same, "first").mapInPandas(best, "hash long, m long, bag binary, first long, query int, score long")
    first_classes = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    chosen = materialize(
        candidates.withColumn("_nth", F.row_number().over(first_classes)).filter(F.col("_nth") <= top).drop("_nth", "first"),
        "best-classes")
    in_class = Window.partitionBy(*same).orderBy(_place("key"))
    hashes = chosen.select("hash", "m").distinct()
    if top * len(queries.ids) <= SCORED:
        hashes = F.broadcast(hashes)
    members = wanted.join(hashes, ["hash", "m"], "left_semi").withColumn(
        "_nth", F.row_number().over(in_class)).filter(F.col("_nth") <= top).drop("_nth")
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), _place("key"))
    ranked = chosen.join(members, same).withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= top)
    names = spark.createDataFrame([(i, None if k is None else str(k)) for i, k in enumerate(queries.ids)], "query int, name string")
    return ranked.join(names, "query").select(F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")


def _place(key: str) -> Column:
    """The key as a number to order by; null is the last."""
    return F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
