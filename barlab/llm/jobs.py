"""Ready-to-run corpus jobs of ``(spark, tables_dir)`` over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm import language, mixing, packing, pages, quality, scoring, search, simhash, token_counts, topk, toxicity
from barlab.llm.common import id_remainder, read_table, words_of
from barlab.session import materialize


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, whether the plain limits reject it, and the final verdict."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", quality.text_statistics(F.col("text")).alias("stats"))
    judged = quality.reject_outliers(docs)
    return judged.select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        quality.base_failed(F.col("stats")).alias("base_failed"), "kept", "distance",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("size"), F.array("source").alias("sources"))
    docs = materialize(docs, "document-sizes")
    sizes = {r[0][0]: r[1] for r in docs.groupBy("sources").agg(F.sum("size")).collect()}
    targets = mixing.capped_targets(sizes)
    mixed = mixing.mix_sources(docs, "doc_id", "size", "sources", {s: round(t) for s, t in targets.items()})
    per_source = spark.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "_source string, source_size long, target double")
    return mixed.join(per_source, F.col("sources")[0].eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "taken", F.col("_source").alias("source"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, cut into pieces of training sequences of 2048 tokens that each hold the corpus mixture."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    docs = simhash.with_fingerprints(read_table(spark, tables_dir, "documents"), "text", "print").select("doc_id", "print")
    docs = materialize(docs, "document-fingerprints")
    groups = simhash.near_duplicates(docs, "doc_id", "print")
    return docs.join(groups, F.col("print") == F.col("fingerprint")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from the labelled examples."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(id_remainder("doc_id", 3) != 1)
    scored = toxicity.with_scores(docs, toxicity.fit(docs, labels))
    return scored.select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), "toxicity.examples", "toxicity.cosines")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", lambda i: i % 100 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    network = language.fit(docs.filter(id_remainder("doc_id", 4) != 2))
    return language.with_language(docs, network).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each line with the break that ends it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("sections", F.split("text", r"(?<=\n)"))
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return counted.select("doc_id", F.posexplode_outer("tokens").alias("line", "tokens"), F.aggregate(
        "tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("doc_tokens"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = scoring.score_documents(docs, id_remainder("doc_id", 7) != 2, tokenizer_file("byte_bpe_50k.tiktoken"))
    return scored.withColumn("held_out", id_remainder("doc_id", 7) == 2)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages of benchmarks in a corpus."""
    return search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.with_main_text(read_table(spark, tables_dir, "pages"), into="text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
