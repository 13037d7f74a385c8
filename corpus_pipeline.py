"""Preparing a training corpus from raw documents, stage by stage.

Each stage is written to the shared folder before the next one reads it, so a lost
executor or a failed stage never costs the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart.llm.decontamination import drop_contaminated
from lakemart.llm.language_id import UNKNOWN, predict_language, train
from lakemart.llm.line_dedup import drop_repeated_lines
from lakemart.llm.mixing import mix_sources
from lakemart.llm.near_duplicates import near_duplicates
from lakemart.session import run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; drop documents in no language.

    Those are the null texts and the ones without a letter. Where no document names its
    language there is nothing to learn from, and all documents stay as they are.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("lang", predict_language(docs, model)["lang"])
    return found.where(F.col("lang") != UNKNOWN)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents repeat; drop documents of which nothing but white space stays, null texts too."""
    kept = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by id and text together, so a text stays though its id also has a copied
    one. Of rows that agree in both one stays, also where ids are missing. Null and blank
    texts are copies of none.
    """
    row = F.xxhash64("doc_id", "text")
    copies = near_duplicates(docs.select(row.alias("doc_id"), "text")).where("id != component").select(F.col("id").alias("__row"))
    return docs.withColumn("__row", row).join(copies, "__row", "left_anti").dropDuplicates(["__row"]).select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage. Null texts hold none."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes, documents left out not listed.

    A null source is a source of its own.
    """
    return mix_sources(docs).where("copies > 0").withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmarks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents; returns what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
