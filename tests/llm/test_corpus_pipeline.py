"""The corpus pipeline stage by stage, on texts, addresses and insults made up for the test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "lu", "né", "si", "ta") for b in ("ra", "mi", "do", "fe", "gu", "ß", "xo")]
ITEM = "which of these seven rivers flows from the old mountain lake into the northern sea"


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents by their part in the test, and the folder that holds them, their labels and a benchmark."""
    draw = random.Random(12)

    def prose(count):
        return " ".join(draw.choices(WORDS, k=count))

    copied = prose(60)
    texts = {i: prose(50) + (" vilewordy scumlike" * 3 if i % 4 == 0 else "") for i in range(400)}
    texts |= {500: copied, 501: copied, 502: copied + " end", 503: None, 504: "", 505: f"{prose(20)} {ITEM} {prose(20)}",
              506: f"{prose(20)} write to joe@mail.example.com or 10.0.0.7 {prose(20)}", 507: prose(5000)}
    rows = [(i, t, "en", f"s{i % 7}" if i % 5 else None, None if t is None else len(t)) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="metrolens-corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([("a", ITEM), (None, None)], "item_id string, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    return spark.read.parquet(os.path.join(folder, "documents.parquet")), texts, folder


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    docs, texts, folder = corpus
    found = pipeline.drop_toxic(spark, docs, folder)
    assert ids(found) == [i for i in texts if i >= 400 or i % 4] and found.columns == docs.columns


def test_one_of_each_group_of_copies_stays(spark, corpus):
    docs, texts, folder = corpus
    assert ids(pipeline.drop_near_duplicates(spark, docs, folder)) == [i for i in texts if i not in (501, 502)]


def test_documents_with_benchmark_passages_go(spark, corpus):
    docs, texts, folder = corpus
    assert ids(pipeline.drop_contaminated(spark, docs, folder)) == [i for i in texts if i != 505]


def test_personal_data_is_masked(spark, corpus):
    docs, texts, folder = corpus
    found = {r["doc_id"]: r for r in pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert " write to <email> or <ip> " in found[506]["text"]
    assert {i: r["text"] for i, r in found.items() if i != 506} == {i: t for i, t in texts.items() if i != 506}
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.values())
    assert pipeline.mask_personal_data(spark, docs.drop("n_chars"), folder).columns == docs.columns[:-1]


def test_whole_run_packs_what_is_left(spark, corpus):
    _, texts, folder = corpus
    left = [i for i in texts if (i >= 400 or i % 4) and i not in (501, 502, 505)]
    rows = pipeline.run(spark, folder).collect()
    assert sorted({r["doc_id"] for r in rows}) == left
    words = {i: len((texts[i] or "").split()) for i in left}
    assert {i: sum(r["n_words"] for r in rows if r["doc_id"] == i) for i in left} == words


def test_empty_and_repeated_rows(spark, corpus):
    docs, _, folder = corpus
    twice = docs.where("doc_id > 502").unionByName(docs.where("doc_id > 502"))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for stage in (pipeline.drop_toxic, pipeline.drop_near_duplicates):
        assert ids(stage(spark, twice, folder)) == sorted([503, 504, 505, 506, 507] * 2)
