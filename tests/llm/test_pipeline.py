"""The stages of the pipeline in a row, on made-up documents."""

from rookery.llm.common import written


def test_stages(spark, tmp_path):
    import corpus_pipeline

    def text(name, n=80):
        return " ".join(f"{name}{i}" for i in range(n))

    texts = [
        text("a"), text("a") + " end", text("b") + "\n" + text("c"), text("c") + "\n" + text("d"), "too short", None,
        text("e") + " " + text("item", 20) + " " + text("f"), "# " * 200,
    ]
    from tests.llm.rows import documents

    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, text("item", 20))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = written(spark, stage(spark, docs, str(tmp_path)), "stage")
        assert name == "token ids" or docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[0, 1, 2, 3, 6], [0, 2, 3, 6], [0, 2, 3, 6], [0, 2, 3], [0, 2, 3]]
    assert docs.where("n_tokens > 80").count() == 3


def test_a_copy_with_a_fifth_appended_is_a_near_duplicate(spark, tmp_path):
    import corpus_pipeline
    from tests.llm.rows import documents

    texts = [" ".join(f"a{i}" for i in range(n)) for n in (100, 120)] + ["other"]
    left = corpus_pipeline.one_of_each_group(spark, documents(spark, texts), str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_stages_decide_by_row_if_ids_repeat_or_are_missing(spark, tmp_path):
    import corpus_pipeline
    from tests.llm.rows import documents

    def text(name, n=80):
        return " ".join(f"{name}{i}" for i in range(n))

    def left(stage, texts, ids):
        rows = stage(spark, documents(spark, texts, ids), str(tmp_path)).collect()
        return sorted(((r.doc_id, r.text) for r in rows), key=str)

    a, b, c, leak = text("a"), text("b"), text("c"), text("d") + " " + text("item", 20)
    spark.createDataFrame([(0, text("item", 20))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    one = left(corpus_pipeline.one_of_each_group, [a, a + " end", b, c, c, b], [1, None, None, 7, 7, 7])
    assert one == [(1, a), (7, b), (7, c)]
    clean = left(corpus_pipeline.clean_documents, [a, leak, b, leak], [None, None, 7, 7])
    assert clean == [(7, b), (None, a)]
    lines = left(corpus_pipeline.unrepeated_lines, [a, a, b, b + "\n" + c], [7, 7, None, 8])
    assert lines == [(7, a), (8, c), (None, b)]
