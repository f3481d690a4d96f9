"""The corpus pipeline from end to end, on odd documents."""

from __future__ import annotations

import os

import sentencepiece

import corpus_pipeline
from wahlstrom.llm.piece_codec import MODEL_FILE

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, __sha256 string, n_shingles int, taken string"
GERMAN, ENGLISH = "der hund und die katze sind in dem garten hinter dem haus", "the dog and the cat are in the garden behind the old house"


def _documents():
    # Made up for the test: copies, near copies, NULLs in every column and names that the stages use themselves.
    rows = []
    for i in range(60):
        rows.append((i, f"{GERMAN} nummer {i} von {i * i} {'ja nein ' * (i % 5)}", "de", "a"))
        rows.append((100 + i, f"{ENGLISH} number {i} of {i * i} {'yes no ' * (i % 5)}", "en", ["b", None][i % 2]))
    rows += [(300, rows[0][1], "de", "a"), (301, rows[0][1] + " x", None, "a"), (302, None, None, None), (303, "", "de", "b"), (304, "12 34", "en", "b")]
    return [(*row, None, "kept", 7, None) for row in rows]


def test_stages_keep_columns_and_rows(spark, scratch):
    docs = spark.createDataFrame(_documents(), SCHEMA)
    docs.write.parquet(f"{scratch}/tables/documents.parquet")
    result = corpus_pipeline.run(spark, f"{scratch}/tables")
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.collect()
    ids = {row["doc_id"] for row in rows}
    assert ids and not ids & {302, 303, 304}
    assert len(ids & {0, 300, 301}) <= 1
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    assert all(row["token_ids"] == library.encode(row["text"]) and row["__sha256"] == "kept" for row in rows)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/tables/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/tables").count() == 0
