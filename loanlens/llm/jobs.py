"""The corpus jobs: each reads its tables from a folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    byte_bpe,
    centroids,
    class_model,
    hash_tree,
    near_copies,
    page_text,
    phrase_index,
    quality,
    repeated_lines,
    similarity,
    warc,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, and the text decoded from them, as digests."""
    ranks = byte_bpe.rank_file()
    ids = table(spark, folder, "documents").select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", "ids", byte_bpe.decode(spark, F.col("ids"), ranks).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of texts that share 80% of their five-word shingles."""
    return similarity.similar_documents(table(spark, folder, "documents"), size=5, percent=80)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside passages of ten words that a benchmark item has too."""
    found = phrase_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of ten or more characters that an earlier one has."""
    kept = repeated_lines.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), least=10, documents=2)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return quality.quality(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance under a class model learnt from nine tenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = class_model.train(docs.where(~held_out))
    return class_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were one more."""
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        hash_tree.shard_of(F.col("doc_id"), hash_tree.even_tree(24)).alias("shard"),
        hash_tree.shard_of(F.col("doc_id"), hash_tree.even_tree(25)).alias("grown_shard"))
    return hash_tree.with_slots(placed, "shard", "doc_id", "text_crc32").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return page_text.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from archives that hold them all."""
    page = lambda column: F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    return warc.round_trip(table(spark, folder, "pages")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, which share 85% of their five-word shingles."""
    return near_copies.near_copies(table(spark, folder, "documents"), size=5, percent=85)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first 16 whitened components, a row for each."""
    rows = whitening.whitened(table(spark, folder, "embeddings"), count=16)
    return rows.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "place").alias("explained"), "identity_error")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, one of 40, and how far it lies from the centroid."""
    rows, clusters = centroids.clustered(table(spark, folder, "embeddings"), clusters=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return rows.join(clusters.withColumn("centroid_sha256", digest), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
