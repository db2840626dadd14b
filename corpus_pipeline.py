"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept. All but the last return the columns of their documents,
whatever these are. Rows with a null or repeated id are documents like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm import mixing, packing, quality, simhash, toxicity
from barlab.llm.common import read_table, words_of
from barlab.llm.jobs import tokenizer_file
from barlab.session import materialize


def _wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """The rows as one struct beside the columns a stage reads, so that no name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text statistics are outliers for their language and source."""
    rows = _wrapped(docs, "lang", "source").withColumn("stats", quality.text_statistics(F.col("doc.text")))
    return quality.reject_outliers(rows).filter("kept").select("doc.*")


def toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that their nearest labelled examples call toxic."""
    index = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_scores(_wrapped(docs, "text"), index).filter("toxicity.score < 0.7").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates: the one with the smallest id, or any if none has an id."""
    rows = simhash.with_fingerprints(_wrapped(docs, "doc_id", "text"), "text", "print").drop("text")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")
    groups = simhash.near_duplicates(rows, "row", "print")
    heads = rows.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("head"))
    first = heads.join(groups, F.col("print") == F.col("fingerprint")).groupBy("component_id").agg(F.min("head").alias("head"))
    return rows.join(first.select(F.col("head.row").alias("kept_row")), F.col("row") == F.col("kept_row"), "left_semi").select("doc.*")


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights; a document cut in half counts whole."""
    rows = materialize(_wrapped(docs, "text", "source").select(
        "doc", F.monotonically_increasing_id().alias("row"), F.size(words_of(F.col("text"))).cast("long").alias("size"),
        F.array("source").alias("sources")), "document-sizes")
    totals = {r[0][0]: r[1] for r in rows.groupBy("sources").agg(F.sum("size")).collect()}
    quotas = {s: round(t) for s, t in mixing.capped_targets(totals).items()}
    taken = mixing.mix_sources(rows, "row", "size", "sources", quotas).select(
        F.col("row").alias("taken_row"), F.expr("CAST(round(taken / greatest(size, 1)) AS int)").alias("copies"))
    return (
        rows.select("doc", "row").join(taken.filter("copies > 0"), F.col("row") == F.col("taken_row"))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the documents into pieces of training sequences that each hold the mixture."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; every stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
