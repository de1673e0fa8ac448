from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir, clashing):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    good = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi").count()
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert result.select("doc_id").distinct().count() > 0.3 * good
    for _, stage in corpus_pipeline.STAGES:
        for table in (clashing, clashing.limit(0)):
            assert stage(spark, table, small_dir).columns[:len(table.columns)] == table.columns


def test_odd_rows_go_through_every_stage(spark, small_dir, clashing):
    docs = clashing
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "odd-rows")
    assert docs.filter("n_tokens is null").count() == 0


def test_encoding_replaces_token_columns_and_keeps_others(spark, small_dir, docs):
    named = docs.withColumns({name: F.lit("own") for name in ("token_ids", "n_tokens", "decoded")})
    result = corpus_pipeline.encode(spark, named, small_dir)
    assert result.columns == [*docs.columns, "decoded", "token_ids", "n_tokens"]
    assert result.filter("decoded != 'own'").count() == 0
    assert result.filter("text is null and n_tokens != 0").count() == 0
