"""Delete lines that repeat earlier ones, found by winnowing.

A document is a sequence of line hashes.  Hashes of ``gram`` consecutive lines
are taken, and of every ``window`` consecutive ones the least is selected as a
fingerprint.  Two documents that share ``window + gram - 1`` lines in a row
therefore share a fingerprint, however the rest differs.  A fingerprint's lines
are looked up alone and together with each number of lines before or behind
them, up to ``window - 1``; behind that stands the next fingerprint.  Each such
run has a first place of its own, and its lines are deleted everywhere else, so
it does not matter between which other lines a fingerprint stands first.

A line that is long enough to mean something alone is such a run by itself.
Shorter ones, such as a bracket or a heading of one word, need equal neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import NOT_SPACE, Words, bound_batches, byte_buffer, find_words, gram_hashes, small_batches, unused_name
from seatwise.session import materialize

_LINE = np.arange(256) != 10
#: Lines of so many words, or so many bytes where words are not set apart, are deleted without equal neighbours too.
ALONE_WORDS = 3
ALONE_BYTES = 30


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash of each ``window`` in a row, the last one if tied."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


def _stands_alone(data: np.ndarray, lines: Words) -> np.ndarray:
    """Whether each line is long enough to be looked up by itself."""
    inside = NOT_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lines.starts] = inside[lines.starts]
    words = np.concatenate([[0], np.cumsum(begins)])
    return (words[lines.ends] - words[lines.starts] >= ALONE_WORDS) | (lines.ends - lines.starts >= ALONE_BYTES)


def _row_key(id_col: str, text: str) -> Column:
    return F.xxhash64(id_col, text)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", gram: int = 2, window: int = 2) -> DataFrame:
    """(row, lines): the numbers of the lines to delete, by row key, from 0.

    Lines that are empty are not counted as lines.  A line is listed only if
    an equal one stands earlier (smaller id, or earlier in the row), and it is
    long enough to stand alone or within a run of ``gram`` equal lines or more.
    """
    bound_batches(docs.sparkSession)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(id_col).alias("doc"), _row_key(id_col, text).alias("row"), text)
    kind = dict(rows.dtypes)["doc"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            data, offsets = byte_buffer(batch.column(text))
            lines = find_words(data, offsets, _LINE)
            breaks = np.concatenate([[0], np.cumsum(~_LINE[data])])
            owner = np.repeat(np.arange(len(batch)), np.diff(lines.first))
            numbers = breaks[lines.starts] - breaks[offsets[owner]]
            grams = gram_hashes(lines.hashes, gram).view(np.int64)
            prints = np.concatenate([np.zeros(0, np.int64)] + [
                a + winnow(grams[a:b - gram + 1], window) for a, b in zip(lines.first, lines.first[1:]) if b - a >= gram])
            runs = [(1, np.flatnonzero(_stands_alone(data, lines)))]
            for size in range(gram, gram + window):
                starts = np.unique(np.concatenate([prints, prints + gram - size]))
                starts = starts[(starts >= 0) & (starts + size <= len(owner))]
                runs.append((size, starts[owner[starts] == owner[starts + size - 1]]))
            for size, starts in runs:
                index = pa.array(owner[starts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(index), batch.column("row").take(index),
                     pa.array(gram_hashes(lines.hashes, size)[starts].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * size, pa.int32()),
                                              pa.array(numbers[starts[:, None] + np.arange(size)].ravel(), pa.int32()))],
                    ["doc", "row", "run", "lines"])

    found = materialize(rows.mapInArrow(run, f"doc {kind}, row long, run long, lines array<int>"))
    found = found.withColumn("place", F.struct("doc", "row", F.element_at("lines", 1).alias("line")))
    first = materialize(found.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (found.join(first, "run").where("place > first").select("row", F.explode("lines").alias("line"))
            .groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def _without(text: str, gone: np.ndarray) -> str:
    numbers = set(gone.tolist())
    return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in numbers])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", gram: int = 2, window: int = 2,
                        removed: str | None = None) -> DataFrame:
    """Delete later copies of repeated lines from every row's text.

    Every line of ``ALONE_WORDS`` words or ``ALONE_BYTES`` bytes that stands
    earlier is found, and so is every run of ``gram + window - 1`` shorter
    lines or more; runs of at least ``gram`` short lines may be.  Null texts and
    texts without repeats stay as they are.  Rows of which nothing is left
    keep an empty text.  ``removed`` names a column for the number of lines
    deleted.
    """
    row_key, gone, changed = (unused_name(docs, c) for c in ("_row", "_lines", "_text"))
    lines = repeated_lines(docs, id_col, text, gram, window).select(F.col("row").alias(row_key), F.col("lines").alias(gone))
    joined = docs.withColumn(row_key, _row_key(id_col, text)).join(lines, row_key, "left")

    @F.pandas_udf("string")
    def keep(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([t if gone is None else _without(t, gone) for t, gone in zip(texts, lines)], dtype=object)

    joined = joined.withColumn(changed, keep(text, gone))
    columns = [F.col(changed).alias(text) if c == text else F.col(c) for c in docs.columns if c != removed]
    if removed:
        columns.append(F.coalesce(F.size(gone), F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of repeated lines."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, removed="n_removed").select("doc_id", "n_removed", "text")
