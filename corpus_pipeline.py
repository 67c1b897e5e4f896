"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
it as Parquet and reads it again for the next. All stages but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import contamination, language, lines, near_duplicates, packing, text


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; the dictionaries come from the labelled ones."""
    # The judgement brings its own columns, so the given ones travel as one.
    rows = docs.select("text", F.struct("*").alias("given"))
    judged = language.identify_languages(rows, language.train_dictionaries(docs))
    return judged.where("not rejected").select("given.*")


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without near-repeated lines; those left without text go."""
    kept = lines.remove_repeated_lines(docs).where(F.trim("text") != "")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Rows are told apart by doc_id and text, so different texts with one doc_id or none all
    count. A row without doc_id stands for its group only if no other row has one.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.group_near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("__key"), "component_id").distinct()
    first = (keyed.select("doc_id", "__key").join(groups, "__key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "__key")).alias("first"))
             .select("first.__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; rows are told apart by doc_id and text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    found = contamination.find_contamination(keyed.select(F.col("__key").alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("__key")).distinct(), "__key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all pieces of the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("contamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = text.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = text.saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
