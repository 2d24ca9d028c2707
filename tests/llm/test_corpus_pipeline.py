import random

import corpus_pipeline
import plain
from conftest import prose
from gridcast.llm import source_mix


def test_stages_keep_clean_documents(spark, docs, tmp_path):
    item = docs.where("doc_id = 100").first().text
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    now = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, now, str(tmp_path))
        assert after.columns == docs.columns
        path = str(tmp_path / name)
        after.write.parquet(path)
        now = spark.read.parquet(path)
    assert now.where("doc_id = 100").count() == 0
    assert all(not links for *_, links in plain.near_duplicates([(r.doc_id, r.text) for r in now.collect()]))
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < mix.select("text").distinct().count() <= now.count() + 5
    again = source_mix.write_out_mix(mix)
    assert again.columns == mix.columns and again.count() > 0


def test_copy_with_text_appended_is_dropped(spark, tmp_path):
    rng = random.Random(8)
    text, other = prose(rng, 400), prose(rng, 400)
    rows = [(1, text), (2, text + prose(rng, 60)), (3, other), (4, other + prose(rng, 140))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.one_of_each(spark, spark.read.parquet(str(tmp_path / "documents")), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
