"""Clean a document corpus for training and turn it into piece ids.

Each stage takes the documents that the one before kept, stored as Parquet,
and returns the ones it keeps.  ``run`` applies all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import unused_name
from seatwise.llm.decontamination import drop_contaminated
from seatwise.llm.language_id import keep_identified
from seatwise.llm.line_dedup import drop_repeated_lines
from seatwise.llm.sentencepiece_codec import MODEL_FILE, encode
from seatwise.llm.simhash import drop_near_copies
from seatwise.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of repeated lines; drop documents of which nothing is left."""
    removed = unused_name(docs, "_removed")
    cleaned = drop_repeated_lines(docs, removed=removed)
    left = (F.col(removed) == 0) | F.col("text").rlike(r"[^\x09-\x0D ]")
    return cleaned.where(left).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_copies(docs, shingle=3, max_bits=2)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), window=10)


def piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's piece ids, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode(docs, model, round_trip="round_trip")


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near copies", one_of_near_copies),
    ("benchmark", no_benchmark_text),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
