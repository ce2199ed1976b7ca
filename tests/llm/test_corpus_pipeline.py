import os

import corpus_pipeline


def test_stages_turn_documents_into_sequences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    total = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns and result.count() > 0
        docs = result
    assert docs.select("doc_id").distinct().count() < total
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows_and_clashing_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    names = ["score", "n_words", "row", "fingerprint", "taken", "key"]
    odd = docs.selectExpr("doc_id", "text", "lang", "source", "n_chars", *[f"concat('own ', doc_id) as {n}" for n in names])
    first = odd.limit(5)
    nulls = odd.limit(3).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "cast(null as string) source", "n_chars",
                                    *[f"'own ' as {n}" for n in names])
    long = odd.limit(1).selectExpr("-1L doc_id", "repeat(concat(text, ' '), 300) text", "lang", "source", "n_chars", *[f"'own -1' as {n}" for n in names])
    docs = odd.unionByName(first).unionByName(nulls).unionByName(long).checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns
        for row in result.collect():
            assert all(row[n] == f"own {'' if row.doc_id is None else row.doc_id}" for n in names)
        assert stage(spark, docs.where("false"), folder).count() == 0
    assert stage_names() == ["quality classifier", "near-duplicate removal", "repeated passage removal", "source mix", "sequence packing"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("offset + length > 4096").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.where("false"), folder).count() == 0


def stage_names():
    return [name for name, _ in corpus_pipeline.STAGES]
