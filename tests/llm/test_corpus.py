"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from barlab.llm import attention, chat, language, mixing, packing, quality, scoring, simhash, token_counts, tokens, topk, toxicity

DOCS = "doc_id long, text string, lang string, source string, kept string"


def prose(seed: int, n: int, parts: str = "the er on an re he in ed nd ha") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(parts.split(), k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with odd rows: null and empty texts, null ids and labels, a repeated row, a long text, a clashing column."""
    rows = [(i, prose(i, 40 + i), "en" if i % 3 else "xx", f"s{i % 3}", "x") for i in range(60)]
    rows += [(100, None, "en", "s0", "x"), (101, "", None, None, None), (102, " \n\t ", "en", "s1", "x"), (103, prose(1, 41), "en", "s1", "x")]
    rows += [(104, prose(5, 20_000), "en", "s2", "x"), (None, prose(7, 30), "en", "s2", "x"), (3, prose(3, 43), "xx", "s0", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_statistics_match_brute_force(docs):
    added = docs.sparkSession.createDataFrame([(1000, "a b c d e f\na b c d e f\n\n#$ a b c d e", "en", "s", "")], DOCS)
    for row in docs.union(added).select("text", quality.text_statistics(F.col("text")).alias("s")).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if len(words) < 500 and windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert row.s.n_words == len(words) and row.s.word_chars == sum(map(len, words))
        assert row.s.n_dup_lines == len(lines) - len(set(lines))
        assert len(words) >= 500 or row.s.n_repeat_words == len(repeated)


def test_outliers_go_and_clean_documents_stay(docs, empty):
    junk = docs.filter("doc_id < 5").select(
        (F.col("doc_id") + 500).alias("doc_id"), F.regexp_replace("text", " ", "### ").alias("text"), "lang", "source", "kept")
    rows = docs.union(junk).withColumn("stats", quality.text_statistics(F.col("text")))
    verdict = {r.doc_id: r.kept for r in quality.reject_outliers(rows, smallest=20).collect()}
    assert all(verdict[i] for i in range(60)) and not any(verdict[500 + i] for i in range(5)) and not verdict[100]
    assert quality.reject_outliers(empty.withColumn("stats", quality.text_statistics(F.col("text")))).count() == 0


def test_small_groups_are_judged_by_larger_ones(spark):
    # the junk is made up: alone in its source, and alone in its language
    rows = [(i, prose(i, 60), "en", "s0", "") for i in range(80)]
    rows += [(100, prose(1, 60).replace(" ", "### "), "en", "s1", ""), (101, prose(2, 60).replace(" ", "### "), None, "s0", "")]
    rows += [(102, prose(3, 60), "en", "s2", ""), (103, prose(4, 60), "xx", None, "")]
    stats = spark.createDataFrame(rows, DOCS).withColumn("stats", quality.text_statistics(F.col("text")))
    kept = {r.doc_id: r.kept for r in quality.reject_outliers(stats).collect()}
    assert not kept.pop(100) and not kept.pop(101) and all(kept.values())


def test_chats_round_trip(spark):
    r = random.Random(1)  # texts made up of control strings and their pieces
    parts = ["[INST]", "[/INST]", "<s>", "</s>", "\\", "[", "<", "]", "a", "\n", "[ROLE]", "[TURN]", "é😀"]
    roles = ["user", "assistant", "system", "tool", "[TURN]", None]
    rows = [(i // 3, i % 3, r.choice(roles), r.choice([None, "".join(r.choices(parts, k=6))])) for i in range(600)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).filter("exact").count() == 200
    for row in chat.conversation_digests(turns).collect():
        said = "".join(t[3] or "" for t in rows if t[0] == row.conv_id and t[2] == "assistant")
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_flow_prefers_unused_words():
    routed = mixing.route_words({("a",): 10, ("a", "b"): 10, ("b",): 4}, {"a": 15, "b": 9}, 2)
    assert sum(sum(x.values()) for x in routed.values()) == 24 and all(sum(x.values()) <= 10 for x in routed.values())
    targets = mixing.capped_targets({"a": 10, "b": 100, None: 10})
    assert sum(targets.values()) == pytest.approx(180) and targets["a"] == 20 and targets[None] == 20


def test_mix_takes_the_quotas(docs, empty):
    rows = docs.select("doc_id", F.length("text").alias("size"), F.array("source").alias("sources"))
    sizes = {r[0][0]: r[1] or 0 for r in rows.groupBy("sources").agg(F.sum("size")).collect()}
    quotas = {s: int(n * 1.3) for s, n in sizes.items()}
    taken = mixing.mix_sources(rows, "doc_id", "size", "sources", quotas)
    assert {r[0][0]: r[1] for r in taken.groupBy("sources").agg(F.sum("taken")).collect()} == quotas
    assert taken.filter("taken > 2 * size").count() == 0 and taken.count() == docs.count()
    assert mixing.mix_sources(empty.select("doc_id", F.lit(1).alias("size"), F.array("source").alias("sources")), "doc_id", "size", "sources", {}).count() == 0


def test_rows_with_null_or_repeated_ids_are_documents_like_others(spark):
    rows = [(i, prose(i, 40), "en", "s", "") for i in (*range(10), 3, 3, 3)] + [(None, prose(i, 40), "en", "s", "") for i in (3, 50, 50, 51)]
    rows = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.near_duplicates(spark, rows, "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [*((False, i) for i in range(10)), (True, 0), (True, 0)]
    mixed = corpus_pipeline.source_mixture(spark, rows, "").collect()
    assert len(mixed) == round(mixing.capped_targets({"s": 17 * 40})["s"] / 40) and any(r.doc_id is None for r in mixed)


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, path, window=64).toPandas()
    encode = Tokenizer.from_file(path).encode
    total = sum(len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert pieces.length.sum() == total and (pieces.ids.map(len) == 4 * pieces.length).all()
    first = next(r.text for r in docs.collect() if r.doc_id == 4)
    want = np.array([*encode(first, add_special_tokens=False).ids, 1], "<u4").tobytes()
    assert zlib.crc32(b"".join(pieces[pieces.doc_id == 4].sort_values("start").ids)) == zlib.crc32(want)
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n == 64 or n & (n - 1) == 0 for n in sizes) and (sizes < 64).sum() <= 6
    assert packing.pack(empty, path).count() == 0


def test_fingerprints_and_groups_match_brute_force(spark, docs, empty):
    words = prose(9, 30).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(27)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 27)
    assert simhash.fingerprint(" ".join(words).upper()) % 2**64 == want and simhash.fingerprint(None) == 0
    r = random.Random(2)
    prints = [r.getrandbits(64) for _ in range(150)]
    prints += [p ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 6))) for p in prints for _ in range(3)]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "id long, p long")
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicates(rows, "id", "p", crowd=20).collect()}
    assert [found[p] for p in signed] == group
    assert simhash.near_duplicates(empty.select("doc_id", F.lit(1).cast("long").alias("p")), "doc_id", "p").count() == 0


def test_threshold_search_is_exact(spark):
    values = np.random.default_rng(0).normal(size=(400, 6)).round(1)  # rounding makes ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 6), (None, [1.0] * 6)]
    found = topk.top_k(spark.createDataFrame(rows, "i long, v array<double>"), "i", "v", lambda i: i % 50 == 0, k=5, block=64, queries=3)
    whole = np.floor(values * 1024).astype(int)
    for q, part in found.toPandas().groupby("query_id"):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert part.sort_values("rank").vec_id.tolist() == best
    assert topk.top_k(spark.createDataFrame([], "i long, v array<double>"), "i", "v", lambda i: i == 0).count() == 0


def test_toxic_words_are_learned(spark, docs, empty):
    rude = [(i, prose(i, 50) + (" vile scum" if i % 2 else ""), "en", "s", "") for i in range(200, 400)]
    rows = spark.createDataFrame(rude, DOCS)
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    index = toxicity.fit(rows, labels.filter("doc_id < 350"))
    scored = toxicity.with_scores(rows.filter("doc_id >= 350"), index).collect()
    assert all((r.toxicity.score >= 0.7) == bool(r.doc_id % 2) for r in scored)
    assert all(0 <= r.toxicity.score < 0.7 for r in toxicity.with_scores(docs, index).collect())
    assert toxicity.with_scores(docs, toxicity.fit(empty, labels.limit(0))).count() == docs.count()


def test_rare_abuse_is_found_beside_its_like(spark):
    # made-up abuse: one labelled example in a wording of its own, and a text that differs from it by a word
    own = prose(1, 40, "zor kup vax mig")
    rows = [(i, prose(i, 50) + (" vile scum" if i % 2 else ""), "en", "s", "") for i in range(300)]
    rows = spark.createDataFrame([*rows, (1001, own, "en", "s", ""), (1002, own + " the", "en", "s", "")], DOCS)
    labels = rows.filter("doc_id <> 1002").select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    found = toxicity.with_scores(rows.filter("doc_id = 1002"), toxicity.fit(rows, labels)).first().toxicity
    assert found.examples[0] == 1001 and found.cosines[0] > 0.9 and found.score >= 0.7


def test_nearest_examples_match_brute_force():
    r = np.random.default_rng(0)
    drawn = [np.unique(np.minimum(r.zipf(1.3, 30), 500) - 1, return_counts=True) for _ in range(300)]
    found, value = [(at.astype(np.int32), n.astype(np.int32)) for at, n in drawn], r.random(501)
    y = np.arange(300) % 2.0
    index = toxicity.index_of(np.arange(500, dtype=np.uint64), value, np.arange(300), y, found, np.ones(300), 8, 5, 0.5)
    dense = np.zeros((300, 500))
    for row, (at, n) in zip(dense, found, strict=True):
        row[at] = (1 + np.log(n)) * value[at]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    for i, (best, cosines) in enumerate(index.nearest([toxicity.weigh(value, *x) for x in found])):
        want = np.sort(dense @ dense[i])[::-1][:5]
        assert cosines == pytest.approx(want, abs=1e-5) and dense[index.keys[best]] @ dense[i] == pytest.approx(want, abs=1e-5)


def test_languages_are_told_apart(spark, docs, empty):
    other = "der ung sch ein zu ver heit lich ge be"
    rows = spark.createDataFrame(
        [(i, prose(i, 60, other) if i % 2 else prose(i, 60), "de" if i % 2 else "en", "s", "") for i in range(300)], DOCS)
    found = language.with_language(rows.filter("doc_id >= 200"), language.fit(rows.filter("doc_id < 200"))).collect()
    assert sum(r.language.lang == r.lang for r in found) >= 98
    odd = {r.doc_id: r.language for r in language.with_language(docs, language.fit(rows)).collect()}
    assert odd[100].lang == odd[101].lang == odd[102].lang == "und"
    assert language.with_language(docs, language.fit(empty)).filter("language.lang = 'und'").count() == docs.count()


def test_training_windows_come_from_the_whole_text():
    found = [language.drawn("a" * 20_000 + "b" * 20_000 + " " * i, 8) for i in range(5)]
    assert all(len(w) == 8 for w in found) and {w[:1] for ws in found for w in ws} >= {b"a", b"b"}
    assert found[0] == language.drawn("a" * 20_000 + "b" * 20_000, 8) and len(language.drawn("a", 8)) == 1


def test_word_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    # made up to hold contractions, marks, composed letters and a control string
    texts = ["", " \n\n", "a\tb", "It's DON'T x'll ''s", "<|endoftext|> hi<|", "Σas ΑΣ", "é é", "a b ß12", "漢字 x", "y" * 3000]
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert tokens.word_ids(path)(pa.array([*texts, None])).to_pylist() == [*want, []]


def test_coded_texts_spell_each_word():
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    encoding = token_counts.byte_encoding(ranks, 300)
    texts = ["The the\x0bcat  sat", None, "", " \n", "a   b it's 漢字", "the"]
    coded = scoring.coder(ranks, 300)(pa.array(texts))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("T", "t")) for t in texts]
    assert [t.tolist() for t in coded.texts()] == [[i for w in ws for i in encoding.encode_ordinary(" " + w)] + [300] for ws in words]
    assert coded.sizes.tolist() == [len(ws) + 1 for ws in words]
    places = [coded.words[i].as_py() if i < len(coded.words) else None for i in coded.which.tolist()]
    assert places == [w for ws in words for w in [*ws, None]]


def test_model_is_a_distribution_and_scores_each_token_once():
    r = np.random.default_rng(0)
    texts = [np.append(r.integers(0, 5, n), 5) for n in (0, 15, 16, 40)]
    model = attention.train(texts, np.ones((6, 6)), epochs=1)
    assert model.experts.sum(axis=1) == pytest.approx(1, abs=1e-4)
    scores = model.log10(texts)
    assert len(scores) == sum(map(len, texts))
    assert scores == pytest.approx(np.concatenate([model.log10([t]) for t in texts]), abs=1e-4)


def test_base_score_matches_its_definition(docs, empty):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    out = scoring.score_documents(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)), ranks, sample=20, frequent=50).toPandas()
    rows = docs.collect()
    words = {r.doc_id: [*(r.text or "").lower().split(), ""] for r in rows}
    seen = [w for r in rows if r.doc_id is not None and r.doc_id % 2 == 0 for w in words[r.doc_id]]
    count = {w: seen.count(w) for w in set(words[7])}
    want = sum(np.log10((count[w] + 1) / (len(seen) + len(set(seen)) + 1)) for w in words[7])
    row = out[out.doc_id == 7].iloc[0]
    assert row.base_score == pytest.approx(want) and row.n_known == sum(count[w] > 0 for w in words[7]) and row.score < 0
    assert len(out) == len(rows)
    assert scoring.score_documents(empty, F.lit(True), ranks).count() == 0


def test_model_learns_from_every_training_row(spark, docs):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    rows = docs.select("text").coalesce(1)
    texts = scoring.coder(ranks, 300)(pa.array([r.text for r in rows.collect()], pa.string())).texts()
    start = attention.train(texts[:3], np.ones((301, 301)), epochs=1)
    model = scoring._model(scoring._counted(rows, "text", ranks, 300, spark.sparkContext.broadcast(start)), start)
    pairs = np.zeros(start.experts.shape)
    for t, expert in zip(texts, start.closest(texts), strict=True):
        np.add.at(pairs, (np.append(300, t[:-1]), t, expert), 1)
    assert model.experts == pytest.approx(attention.smoothed(pairs))
    learner = attention.Learner(start)
    learner.read(texts)
    for new, want, old in zip(model.weights(), learner.model.weights(), start.weights(), strict=True):
        assert new == pytest.approx(want, abs=1e-4) and (new != old).any()


def test_long_unseen_words_cost_their_whole_spelling(docs):
    ranks, word = tokenizer("byte_bpe_50k.tiktoken"), "".join(random.Random(3).choices("qzxjvk7", k=500))
    added = docs.sparkSession.createDataFrame([(2000, word, "en", "s", ""), (2001, word * 2, "en", "s", "")], DOCS)
    out = scoring.score_documents(docs.union(added), F.coalesce(F.col("doc_id") < 60, F.lit(False)), ranks, sample=20, frequent=50)
    score = {r.doc_id: r.score for r in out.collect()}
    assert score[2000] < -400 and score[2001] == pytest.approx(2 * score[2000], rel=0.1)


def test_section_tokens_add_up(docs, empty):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    rows = docs.withColumn("sections", F.split("text", "(?<=e)"))
    for rule in ("first", "most"):
        for r in token_counts.count_tokens(rows, ranks, rule=rule).filter("length(text) < 2000").collect():
            assert sum(r.tokens) == len(token_counts.byte_encoding(ranks).encode_ordinary(r.text)) if r.doc_id in (1, 2) else True
    lengths, starts = np.array([3, 4, 2]), np.array([0, 4, 7])
    assert token_counts.section_counts(lengths, starts, "first").tolist() == [2, 0, 1]
    assert token_counts.section_counts(lengths, starts, "most").tolist() == [1, 1, 1]
    assert token_counts.count_tokens(empty.withColumn("sections", F.array("text")), ranks).count() == 0


def test_spellings_of_all_words_sum_to_at_most_one():
    """A tiny vocabulary: two tokens that start a word, two that go on, and the end (4)."""
    r = np.random.default_rng(2)
    model = attention.train([np.append(r.integers(0, 4, 20), 4) for _ in range(30)], np.ones((5, 5)), epochs=1)
    leads, total = np.array([0, 1, 4]), 0.0
    words = [[w] for w in (0, 1)]
    for length in range(1, 9):  # every word of up to eight tokens, after the same beginning
        starts, ids = [], []
        for word in words:
            starts += [len(ids), len(ids) + 2, len(ids) + 2 + length]
            ids += [0, 2, *word, 4]
        texts = scoring.Coded(None, None, np.full(len(words), 3), np.array(ids), np.array(starts))
        total += (10 ** scoring.spelled(model, texts, leads)[1::3]).sum()
        words = [[*w, x] for w in words for x in (2, 3)]
    end = scoring.Coded(None, None, np.array([2]), np.array([0, 2, 4]), np.array([0, 2]))
    total += 10 ** scoring.spelled(model, end, leads)[1]
    assert 0.9 < total <= 1 + 1e-4


def test_figures_are_no_letters():
    assert not language.has_letter("½ ² 10 ①") and language.has_letter("½ é")


def test_clean_normal_rows_are_rejected_at_the_stated_rate(spark):
    """Invented statistics whose four features are normal and spread far beyond the floors."""
    r = np.random.default_rng(0)
    x = r.normal([6, 5, 0.5, 0.25], [1, 0.8, 0.08, 0.03], (20_000, 4))
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").selectExpr(
        "'en' AS lang", "'s' AS source",
        "struct(10000L AS n_words, exp(a) * 10000 AS word_chars, b * b * 10000 AS n_symbols, 10000L AS n_lines, "
        "c * c * 10000 AS n_dup_lines, d * d * 10000 AS n_repeat_words) AS stats")
    rejected = quality.reject_outliers(df).filter("NOT kept AND 100 * stats.n_repeat_words <= 20 * stats.n_words").count()
    assert rejected <= 0.02 * len(rows)
