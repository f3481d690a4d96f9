"""A text corpus made ready for training, stage by stage.

Each stage takes all documents that the one before it kept. Results are written as Parquet and read
again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wahlstrom import session
from wahlstrom.llm.exact_dedup import drop_exact_copies
from wahlstrom.llm.jaccard_join import keep_one_of_similar
from wahlstrom.llm.language_id import keep_identified
from wahlstrom.llm.piece_codec import MODEL_FILE, encode_texts
from wahlstrom.llm.source_mixing import repeat_by_mix
from wahlstrom.sources.files import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are of no known language."""
    return keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return keep_one_of_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return repeat_by_mix(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, beside what they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", dissimilar_texts),
    ("source mixing", mixed_sources),
    ("tokenization", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    folder = session.run_lake(spark, sf_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
