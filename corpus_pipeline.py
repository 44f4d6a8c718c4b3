"""The corpus pipeline: from raw documents to token ids, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import bpe, decontamination, line_dedup, near_duplicates, quality_rules
from rookery.llm.common import read_table, written


def passing_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the standard quality policy."""
    ledger = quality_rules.rule_ledger(docs, keep=tuple(docs.columns))
    return ledger.where(quality_rules.passes(quality_rules.STANDARD)).select(*docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as a stored table with a key of each row (``_row``), since ids can repeat or be missing."""
    return written(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that an earlier one holds; one left without text goes.

    Documents are in the order of their ids; those that share one, in that of their rows.
    """
    rows = with_row_keys(spark, docs)
    left = line_dedup.without_repeated_lines(spark, rows.withColumn("doc_id", F.struct("doc_id", "_row")))
    return (
        left.where("n_removed = 0 OR text RLIKE '\\\\S'")
        .withColumn("doc_id", F.col("doc_id.doc_id"))
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*docs.columns)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 %, the one with the smallest id."""
    rows = with_row_keys(spark, docs)
    found = near_duplicates.near_duplicate_groups(
        spark, rows.select(F.col("_row").alias("doc_id"), "text"), per_cent=80, size=5
    )
    ids = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("place"))
    groups = written(
        spark, found.join(ids, found["doc_id"] == ids["_row"]).select("_row", "component_id", "place"), "groups"
    )
    kept = groups.groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first._row").alias("_row"))
    left_out = written(spark, groups.join(kept, "_row", "left_anti").select("_row"), "left-out")
    return rows.join(left_out, "_row", "left_anti").select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark; items under five words, which clean
    documents hold by chance, remove none."""
    rows = with_row_keys(spark, docs)
    found = decontamination.contaminated(
        spark, rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"),
        min_words=decontamination.SHINGLE,
    )
    leaks = written(spark, found.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with their number."""
    encoded = bpe.encode_texts(docs, bpe.tokenizer_file())
    return encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality rules", passing_documents),
    ("line dedup", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", clean_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
