"""Corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm import (
    archives,
    contamination,
    licences,
    near_duplicates,
    near_vectors,
    packing,
    personal_data,
    phrases,
    pieces,
    quality,
    repeated_passages,
    toxicity,
    whitening,
)
from metrolens.llm.groups import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, by two-word shingles that overlap by 80 percent."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and group at a cosine of 0.93 among vectors of its label."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that lie in ten-word passages of the benchmark, and the items they come from."""
    hits = contamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and lists the records as they are read back."""
    index = archives.write_archives(_table(spark, data_dir, "pages"), shared_folder(spark, "archives"))
    return archives.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 words."""
    return packing.pack(_table(spark, data_dir, "documents"), capacity=2048)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected severity of toxic language, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.fit_severity(docs, _table(spark, data_dir, "labels")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: how much of each kind, and where it stands."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_field(docs))

    def listed(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score from a model that has not seen a third of the labels.

    Documents whose crc32 of the id leaves 1 after division by 3 are held out of training.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    net = quality.fit_quality(docs, labels.where(~held_out))
    return quality.quality(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, data_dir, "documents")
    return licences.licence_notices(docs, licences.fit_licences(docs))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur elsewhere too, and a digest of the rest."""
    found = repeated_passages.without_repeats(_table(spark, data_dir, "documents"), least=400)
    runs = F.size("removed") / 2
    removed = F.col("n_bytes") - F.octet_length("rest")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                        runs.cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All finite embeddings on their 32 leading principal components, each of unit variance.

    Entries count in steps of 1/64, shifted above zero.  The deviation is null where it doesn't fit into 64 bits.
    """
    finite = "embedding is not null and forall(embedding, c -> c is not null and abs(c) < double('infinity'))"
    steps = F.expr("transform(embedding, c -> floor(64 * cast(c as double)) + 1000000)")
    rows = _table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    found = whitening.whiten(rows, components=32)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def piece_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token ids and back: how many ids, and digests of the ids and of the decoded text.

    ``tokenizer_dir`` holds the model file; the environment names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = pieces.encode(_table(spark, data_dir, "documents"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, data_dir: str, first: int = 2000) -> DataFrame:
    """Each language's first 2,000 phrases whose words stand together more than apart."""
    found = phrases.phrases(_table(spark, data_dir, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= first).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
