"""Cleans a document corpus and packs it into training sequences.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, personal data is masked, and what is left is
packed.  Each stage reads all that the one before it kept.

Documents with null or empty texts are never rejected; they pass through all
stages unchanged and are packed as pieces of no words.  Rows with one doc_id
are rejected together, while repeated texts with ids of their own are near
copies of each other.  An empty table stays empty through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm import contamination, near_duplicates, packing, personal_data, toxicity
from metrolens.llm.groups import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that the severity model finds toxic; it learns from the labels beside the corpus."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = toxicity.severity(docs, toxicity.fit_severity(docs, labels))
    return _without(docs, scores.where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, contamination.benchmark_hits(docs, items).where("n_hit > 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts their characters anew where they are counted."""
    clean = personal_data.masked(docs, personal_data.fit_field(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assigns the documents to training sequences of at most 2,048 words."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; each one's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = shared_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
