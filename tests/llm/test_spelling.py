"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from barlab.llm import spelling


def _edit(word: str, rng: random.Random) -> str:
    i, c = rng.randrange(len(word)), rng.choice("aehnzßé")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + c + word[i + 1:], word[:i] + c + word[i:]])


def _expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if spelling.one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        out[word] = [forms[word], word, n, len(near), counts[best] if forms[word] else None]
    for word in counts:
        while forms[out[word][1]]:
            out[word][1] = forms[out[word][1]]
    return {w: tuple(v) for w, v in out.items()}


def test_one_edit_apart():
    assert spelling.one_edit_apart("windows", "window")
    assert spelling.one_edit_apart("windows", "wimdows")
    assert spelling.one_edit_apart("xwindow", "window")
    assert not spelling.one_edit_apart("windows", "windows")
    assert not spelling.one_edit_apart("windows", "widnows")
    assert not spelling.one_edit_apart("windows", "windowing")


def test_variants_equal_all_pairs(spark, monkeypatch):
    """Invented words with misspellings of misspellings, so that forms are followed over several words."""
    rng = random.Random(3)
    words: Counter[str] = Counter()
    for _ in range(60):
        word = "".join(rng.choice("aehnrt") for _ in range(rng.randint(7, 12)))
        words[word] += 300
        for n in (30, 30, 3, 2):
            words[word := _edit(word, rng)] += n
    words |= {"short": 50, "onceonly": 1, "a" * 5000: 40, "a" * 4999: 4}
    monkeypatch.setattr(spelling, "BLOCK", 20)  # branches in several blocks
    df = spark.createDataFrame([*words.items(), (None, 3)], "word string, n int").select(
        "word", F.explode(F.sequence(F.lit(1), "n")))
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(df).collect()}
    want = _expected({w: n for w, n in words.items() if len(w) >= 7 and n >= 2}, 10)
    assert got == want
    assert sum(1 for r in got.values() if r[0] and r[1] != r[0]) > 5


def test_no_words(spark):
    empty = spelling.spelling_variants(spark.createDataFrame([], "word string"))
    assert empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert empty.count() == 0


def test_runs_of_letters(spark):
    rows = [("Éclairs and WINDOWS-windows x7letters", ["Éclairs", "windows", "windows", "letters"]), ("", []), (None, [])]
    df = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    assert [r[0] for r in df.select(spelling.word_runs(F.col("text"))).collect()] == [r for _, r in rows]
