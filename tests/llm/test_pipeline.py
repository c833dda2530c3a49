"""Each stage of the corpus pipeline on odd rows, repeated rows and columns with clashing names."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, removed_words string, mix string"


@pytest.fixture()
def folder(spark, tmp_out):
    """Tables without any row for the stages that look up labels and benchmark items."""
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    return tmp_out


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_clean_and_odd_documents_stay(spark, folder, name, stage):
    # Texts made up for the test: no two have a passage in common.
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) + "." for i in range(6)] + [None, ""]
    rows = [(i, t, None, None, len(t or ""), "own", "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r.doc_id: tuple(r) for r in kept.collect()}
    assert all(found[i][1] == texts[i] and found[i][5:] == ("own", "own") for i in range(6))
    # The empty texts are copies of each other, of which one may go.
    assert len(found) >= 7
    assert stage(spark, docs.limit(0), folder).count() == 0
