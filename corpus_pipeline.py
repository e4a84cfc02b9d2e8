"""Clean a corpus in stages: each keeps, drops or shortens documents for the next one.

Documents of poor quality go first. Lines that several documents repeat stay in one of
them, then one document of each group of near copies stays, and documents with passages of
the benchmark go. The last stage encodes what is left as tokens.

Documents without a doc_id can't be told apart by the stages that drop documents as copies or
for the benchmark, so they pass those. Rows that are repeated whole count as one document. A
null or empty text has too few words for the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import byte_bpe, phrase_index, quality, repeated_lines, similarity
from loanlens.session import cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.quality(docs).where("kept").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without lines that an earlier one has. ``n_chars`` follows the text."""
    kept = repeated_lines.without_repeated_lines(docs)
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", changed).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, once, and those without doc_id."""
    copies = similarity.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = cut_lineage(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of ``<sf_dir>/benchmark.parquet``."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = phrase_index.contamination(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and ``token_ids`` of every document."""
    return docs.select("doc_id", "source", "lang", byte_bpe.encode(spark, F.col("text"), byte_bpe.rank_file()).alias("token_ids"))


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("token encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each stage's result is stored in
    the shared folder until the session ends, so a lost executor never sets the work back by
    more than a stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
