"""Ranked search against scores computed text by text."""

from __future__ import annotations

import math
from collections import Counter

from barlab.llm import search


def _expected(docs, queries, top=10):
    bags = [(key, Counter(search.terms_of(text))) for key, text in docs]
    total, length = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for query, text in queries:
        found = []
        for key, bag in bags:
            m = 25 + 75 * bag.total() * total // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in search.terms_of(text))
            if score > 0:
                found.append((-score, key))
        out += [(query, i + 1, key, -s) for i, (s, key) in enumerate(sorted(found)[:top])]
    return sorted(out)


def _ranked(spark, docs, queries):
    found = search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in found.collect())


DOCS = [(i, f"alpha beta {'gamma ' * (i % 4)} word{i % 7} Straße straße") for i in range(60)]
DOCS += [(100 + i, "exact copy of a long passage, a long one") for i in range(25)]
DOCS += [(200, None), (201, ""), (202, "--- !!"), (203, "gamma " * 5000), (204, "unrelated")]
QUERIES = [(1, "gamma GAMMA beta"), (2, "a long passage"), (3, None), (4, "nowhere"), (5, "STRASSE Straße word3"), (6, "alpha-beta")]


def test_ranks_equal_direct_scores(spark):
    """Texts made up for the test, with copies in other orders of ids than of rows."""
    assert _ranked(spark, DOCS[::-1], QUERIES) == _expected(DOCS, QUERIES)


def test_queries_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(search, "VOCABULARY", 4)
    monkeypatch.setattr(search, "SCORED", 12)
    assert _ranked(spark, DOCS, QUERIES) == _expected(DOCS, QUERIES)


def test_empty_tables(spark):
    assert _ranked(spark, [], QUERIES) == []
    assert _ranked(spark, DOCS, []) == []


def test_null_keys_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "beta", 1), (7, "beta", 2), (7, "beta", 3)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(1, "beta"), (1, "beta gamma")], "item_id long, text string")
    found = search.rank_documents(docs.union(docs.select("doc_id", docs.text.substr(9, 1), "score")), queries).collect()
    assert sorted((r["rank"], r["doc_id"] or 0) for r in found) == [(1, 7), (1, 7), (2, 7), (2, 7), (3, 0), (3, 0)]
