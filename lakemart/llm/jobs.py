"""Corpus jobs over a folder of landed tables, each with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakemart.llm import (
    decontamination, importance, language_id, line_dedup, manifest, mixing, near_duplicates, page_text, secrets,
    substring_dedup, vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document; the smallest id of a group is kept."""
    groups = near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, threshold=0.85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predict_language(documents, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped as repeated, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of which a document holds a passage, one row per document and item."""
    searched = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return searched.select("doc_id", F.inline("passages")).withColumnRenamed("item", "item_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document, sources weighing 5, 2, 1 in turn."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in a repeated 400-byte string, a digest of the others, and the text they leave.

    In ``text``, what is left of a character that was cut reads as a replacement character.
    """
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, a digest of these, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secrets.find_secrets("text").alias("found"))
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = ("assign", "access", "hex")
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in known],
                        F.sha2(listed(of_kind(*known)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every landed web page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes that commit to all documents, and a proof for each, tried on rows of which some were tampered with.

    Where 7 divides the checksum of its id, a row's ``n_chars`` is raised by 1 before it is verified.
    """
    documents = _table(spark, folder, "documents")
    row = lambda n_chars: manifest.leaf_hash([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = documents.select("doc_id", "lang", row(F.col("n_chars")).alias("leaf"),
                              F.when(tampered, row(F.col("n_chars") + 1)).alias("altered"))
    proved = manifest.manifest(leaves)
    siblings = F.array_join(F.transform("witness", lambda step: F.substring(step, 2, 64)), "")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("witness"))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth embedding."""
    found = vector_search.exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
