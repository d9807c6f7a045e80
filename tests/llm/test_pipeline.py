"""The corpus pipeline on the given tables with planted rows for each stage."""

import shutil

import corpus_pipeline
from cairn.sources.tables import load, table_path


def test_planted_rows(spark, small, tmp_path):
    docs = load(spark, small, "documents")
    shutil.copy(table_path(small, "labels"), table_path(str(tmp_path), "labels"))
    shutil.copy(table_path(small, "benchmark"), table_path(str(tmp_path), "benchmark"))
    passage = load(spark, small, "benchmark").filter("length(text) > 100").orderBy("item_id").first()["text"]
    good = {r.doc_id for r in spark.read.parquet(table_path(small, "labels")).filter("quality = 1 and toxic = 0").collect()}
    texts = {r.doc_id: r.text for r in docs.filter("lang = 'en' and n_chars between 1500 and 2500").collect() if r.doc_id in good}
    one, two, three, four = (text for _, text in sorted(texts.items())[:4])
    # Made up for the test: new sentences from old words, so that they are clean and like no other document.
    fresh = [" ".join(reversed(text.split())) for text in (one, two, three, four)]
    words = fresh[0].split()
    near = " ".join([*words[:20], "changed", *words[21:]])
    planted = [
        (9001, fresh[0]),
        (9001, fresh[0]),  # a repeated row
        (9002, near),
        (9003, fresh[1]),
        (9003, fresh[0]),  # an id on two texts, one of them a copy
        (9004, f"{fresh[2]} {passage} {fresh[3]}"),
        (9005, "### $$$ *** " * 200),
        (9006, None),
        (9007, "too short"),
    ]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in planted]
    docs.unionByName(spark.createDataFrame(rows, docs.schema)).write.parquet(table_path(str(tmp_path), "documents"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id > 9000").select("doc_id", "piece").collect()
    assert sorted(packed) == [(9001, 0), (9003, 0)]


def test_empty_table(spark, small, tmp_path):
    shutil.copy(table_path(small, "labels"), table_path(str(tmp_path), "labels"))
    shutil.copy(table_path(small, "benchmark"), table_path(str(tmp_path), "benchmark"))
    load(spark, small, "documents").limit(0).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
