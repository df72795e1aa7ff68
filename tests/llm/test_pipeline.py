import corpus_pipeline


def test_stages_keep_the_columns_of_the_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    own = {"toxicity": "a", "n_lines": "b", "n_dropped": "c", "row_hash": "d", "_doc": "e", "_text": "f", "size": "g", "copies": "h"}
    for name, value in own.items():
        docs = docs.selectExpr("*", f"'{value}' AS `{name}`")
    names = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), f"test_stage_{i}")
        assert docs.columns == names + ["copy"] * (i == len(corpus_pipeline.STAGES) - 1)
        assert docs.selectExpr(*(f"min(`{c}`)" for c in own)).first()[:] == tuple(own.values())
