"""Stages of the corpus pipeline on small made-up rows with null and repeated ids."""

import os

import corpus_pipeline

TEXT = "one two three four five six seven eight nine ten "
SCHEMA = "doc_id long, text string, lang string"


def kept(stage, spark, rows, folder=""):
    return sorted((tuple(r) for r in stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), folder).collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    copies = [(None, TEXT, "a"), (None, TEXT, "a"), (7, TEXT, "a"), (7, TEXT, "a"), (5, TEXT.upper(), "a"), (9, TEXT, "a")]
    other = [(9, "another text under an id that a copy has too", "b"), (None, "a text that stands alone without an id", "c")]
    unnamed = [(None, "words that only rows without any id hold", "d")] * 3
    expected = [copies[4], *other, unnamed[0]]
    assert kept(corpus_pipeline.keep_one_of_each, spark, copies + other + unnamed) == sorted(expected, key=str)


def test_leaks_go_row_by_row(spark, tmp_path):
    spark.createDataFrame([(1, TEXT)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaks = [(None, "before " + TEXT, "a"), (3, TEXT + "after", "a")]
    clean = [(3, "a clean text that shares its id with a leak", "b"), (None, "a clean text without id", "b"), (None, None, "b")]
    assert kept(corpus_pipeline.drop_leaks, spark, leaks + clean, str(tmp_path)) == sorted(clean, key=str)


def test_good_documents_in_a_known_language_stay(spark, tmp_path):
    good = [(i, f"{TEXT}.\n{TEXT}.", "en") for i in range(20)]
    bad = [(i, "## one ## two ##\n### !! ##", "en") for i in range(20, 40)]
    spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept_ids = {r[0] for r in kept(corpus_pipeline.keep_good, spark, good + bad + [(50, None, None), (51, " ", None)], str(tmp_path))}
    assert kept_ids == set(range(20))
    assert {r[0] for r in kept(corpus_pipeline.keep_identified, spark, good + [(60, "123 ???", None)])} == set(range(20))


def test_all_stages_in_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    ids = {r[0] for r in out.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count() and ids <= {r[0] for r in docs.select("doc_id").collect()}
    assert out.where("not restored").isEmpty()
