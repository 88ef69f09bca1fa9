"""The corpus pipeline keeps the documents' columns and ends in packed sequences."""

import os

import corpus_pipeline


def test_stages_narrow_the_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    count, columns = docs.count(), [*docs.columns, "row_number"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, folder))
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == count


def test_copies_go_whatever_their_ids(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(1, text("a")), (1, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (2, text("d"))]
    spark.createDataFrame([("i", text("b"))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda found: sorted(r.text[0] for r in found.collect() if r.text)
    good = corpus_pipeline.keep(corpus_pipeline.good_quality(spark, docs, str(tmp_path)))
    lines = corpus_pipeline.lines_once(spark, good, str(tmp_path))
    assert left(lines) == ["a", "b", "c", "d"] and lines.count() == 4  # copies lose all their lines
    once = corpus_pipeline.keep(corpus_pipeline.one_of_each_group(spark, good, str(tmp_path)))
    assert left(once) == ["a", "b", "c", "d"] and once.count() == 4
    assert left(corpus_pipeline.benchmark_free(spark, once, str(tmp_path))) == ["a", "c", "d"]


def test_given_row_numbers_stay(spark):
    rows = [(i, " ".join(f"{i}w{k}" for k in range(60)), 70 + i) for i in range(3)]
    good = corpus_pipeline.good_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, Row_Number long"), "")
    assert good.columns == ["doc_id", "text", "Row_Number", "row_number_"]
    assert sorted(r.Row_Number for r in good.collect()) == [70, 71, 72]
