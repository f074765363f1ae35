import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables_dir


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_clashing_columns(spark, tmp_path, empty):
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    docs = docs.withColumns({"node": F.lit("n"), "digest": F.lit(1), "text_hash": F.lit(None).cast("int")})
    docs = docs.limit(0) if empty else docs
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tables_dir('odd')}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    if empty:
        assert mixed.count() == 0
        return
    # The mix may take a document several times, but no two documents share a text.
    kept = mixed.select("doc_id", "text").distinct()
    assert 0 < kept.count() == kept.select("text").distinct().count()
    assert kept.where("text IS NULL OR text = ''").count() == 0
    assert kept.join(docs, ["doc_id", "text"], "left_anti").count() == 0
