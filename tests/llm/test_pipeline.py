"""The corpus pipeline over a small table with odd rows and extra columns."""

import os

import pytest

import corpus_pipeline
from claimlens.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    table = queries.documents(spark, sf0001)
    # Made-up rows: no text, no letters, repeated and very long texts, and columns with names that stages use inside.
    long = " ".join(f"word{i}" for i in range(30_000))
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, "12 34", None, "s", 5),
                                 (-4, long, None, None, len(long)), (-4, long, None, None, len(long))], table.schema)
    return table.unionByName(odd).selectExpr("*", "99 AS n_words", "'own' AS host", "doc_id AS row")


def test_language_model_runs_once_per_text(spark, docs, capsys):
    corpus_pipeline.identify_languages(spark, docs, "").explain("formatted")
    plan = capsys.readouterr().out.split("\n\n")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_stages_keep_columns_and_drop_copies(spark, docs):
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, ""), name.replace(" ", "-"))
        assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r["doc_id"] for r in rows} <= ids - {-1, -2, -3}
    assert len({r["doc_id"] for r in rows}) == len(rows) > 50
    assert all((r["n_words"], r["host"], r["row"]) == (99, "own", r["doc_id"]) for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    pieces = corpus_pipeline.pack_sequences(spark, kept, "")
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == {r["doc_id"] for r in rows}
