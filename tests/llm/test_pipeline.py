"""The corpus pipeline and its stages on small invented documents."""

import corpus_pipeline
from corpus import prose
from retailkit.llm.toxicity import drop_toxic


def _folder(spark, tmp_path, documents: dict, toxic: dict, benchmark: dict) -> str:
    """Tables as the pipeline reads them; documents carry columns whose names clash with those of the stages."""
    rows = [(i, text, "en", 0.25, "x") for i, text in documents.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, toxicity string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(toxic.items()), "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(benchmark.items()), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _labelled() -> tuple[dict, dict]:
    """Documents of which every third is abusive, in a made-up language."""
    documents = {i: " ".join(prose(i, 40) + (["vilest", "scoundrel", *prose(i + 5000, 5)] if i % 3 == 0 else [])) for i in range(300)}
    return documents, {i: int(i % 3 == 0) for i in documents}


def test_all_stages_take_effect(spark, tmp_path):
    documents, toxic = _labelled()
    item, passage = prose(9001, 30), prose(9002, 70)
    clean = " ".join(prose(9003, 80))
    documents |= {
        1000: clean,
        1001: clean + " end",  # a near copy
        1002: " ".join(["vilest", "scoundrel", *prose(9004, 30)]),
        1003: " ".join([*prose(9005, 60), *passage]),
        1004: " ".join([*prose(9006, 200), *passage, "after"]),  # a passage of an earlier document
        1005: " ".join([*prose(9007, 40), *item, *prose(9008, 40)]),  # a benchmark item
        1006: "",
        1007: None,
    }
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, _folder(spark, tmp_path, documents, toxic, {1: " ".join(item), 2: None})).collect()}
    assert {i for i in found if i < 300} == {i for i in range(300) if i % 3}
    assert len(found.keys() & {1000, 1001}) == 1 and found.keys() >= {1003, 1004} and not found.keys() & {1002, 1005}
    assert found[1003].text == documents[1003] and found[1004].text == " ".join([*prose(9006, 200), "after"])
    assert all(r.decoded == (r.text or "") and (r.score, r.toxicity) == (0.25, "x") for r in found.values())


def test_toxic_documents_go_and_columns_stay(spark, tmp_path):
    documents, toxic = _labelled()
    folder = _folder(spark, tmp_path, documents, toxic, {})
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = drop_toxic(spark, table, folder)
    assert kept.columns == table.columns
    assert {tuple(r) for r in kept.collect()} == {(i, documents[i], "en", 0.25, "x") for i in documents if i % 3}
    assert drop_toxic(spark, table.limit(0), folder).count() == 0
