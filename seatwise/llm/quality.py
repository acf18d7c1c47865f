"""Text quality from a factorisation machine.

A text's features are its hashed words, statistics of its structure (shares of
capitals, digits, signs and repeated words, lengths of words and lines) and
numeric columns kept beside it.  Besides a weight of its own, every feature has
a short vector, and two features that stand together add the product of
their vectors.  All pairs are added at once: half of the squared sum of the
vectors, less the sum of their squares, so a text is scored in time linear in
its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import bound_batches, byte_buffer, find_words, schema_with, small_batches
from seatwise.llm.language_id import text_crc

BUCKETS = 1 << 16
#: Labelled rows that the model is fitted on, about.
LABELLED_ROWS = 8000
#: Steps that a statistic is cut into; each step is a feature.
_STEPS = 32
_STATISTICS = 12


class Features(NamedTuple):
    """Features of several rows; those of row ``i`` are ``first[i]:first[i + 1]``."""
    codes: np.ndarray
    values: np.ndarray
    first: np.ndarray


def _structure(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, distinct: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Statistics of each text (rows) as whole steps from 0 to ``_STEPS - 1``."""
    size = np.diff(offsets)

    def inside(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(chosen))[offsets])

    capital, small = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, wide, line = (data >= 48) & (data <= 57), data >= 128, data == 10
    sign = (data > 32) & ~capital & ~small & ~digit & ~wide
    lines, full = inside(line) + 1, np.maximum(size, 1)
    shares = [inside(kind) / full for kind in (capital, digit, sign, wide)]
    shares += [distinct / np.maximum(words, 1), most / np.maximum(words, 1)]
    lengths = [size, words, lines, size / np.maximum(words, 1), size / lines, inside(sign) / np.maximum(words, 1) * 16]
    steps = [np.sqrt(share) * _STEPS for share in shares] + [2 * np.log2(1 + length) for length in lengths]
    return np.clip(np.stack(steps, axis=1), 0, _STEPS - 1).astype(np.int64)


def features(texts: pa.Array, numbers: Sequence[pa.Array] = ()) -> Features:
    """Features of each text and of the numbers beside it; null texts are empty, null numbers a step of their own."""
    data, offsets = byte_buffer(texts)
    words, rows = find_words(data, offsets), len(texts)
    sizes = np.diff(words.first)
    keys, counts = np.unique(np.repeat(np.arange(rows), sizes) * BUCKETS + (words.hashes >> np.uint64(48)).astype(np.int64),
                             return_counts=True)
    row = keys // BUCKETS
    distinct, most = np.bincount(row, minlength=rows), np.zeros(rows, np.int64)
    np.maximum.at(most, row, counts)
    weights = np.log1p(counts)
    weights /= np.sqrt(np.bincount(row, weights ** 2, rows))[row]
    steps = [_structure(data, offsets, sizes, distinct, most)]
    for number in numbers:
        values = np.nan_to_num(number.cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False), nan=-1)
        steps.append(np.where(values < 0, _STEPS - 1, np.clip(np.log2(1 + np.abs(values)), 0, _STEPS - 2)).astype(np.int64)[:, None])
    steps = np.concatenate(steps, axis=1)
    steps += BUCKETS + np.arange(steps.shape[1]) * _STEPS
    codes = np.concatenate([keys % BUCKETS, steps.ravel()])
    row = np.concatenate([row, np.repeat(np.arange(rows), steps.shape[1])])
    values = np.concatenate([weights, np.full(steps.size, steps.shape[1] ** -0.5)])
    order = np.argsort(row, kind="stable")
    return Features(codes[order], values[order], np.searchsorted(row[order], np.arange(rows + 1)))


class Machine(NamedTuple):
    """A constant, and each feature's weight and vector."""
    constant: float
    weights: np.ndarray
    vectors: np.ndarray


def _row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over each row's features; every row has some."""
    return np.add.reduceat(values, first[:-1], axis=0) if len(first) > 1 else values[:0]


def logits(machine: Machine, found: Features) -> tuple[np.ndarray, np.ndarray]:
    """Each row's value before the logistic function, and the sum of its vectors."""
    shares = machine.vectors[found.codes] * found.values[:, None]
    sums = _row_sums(shares, found.first)
    pairs = (sums ** 2 - _row_sums(shares ** 2, found.first)).sum(axis=1) / 2
    return machine.constant + _row_sums(machine.weights[found.codes] * found.values, found.first) + pairs, sums


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(found: Features, labels: np.ndarray, size: int, rank: int = 8, epochs: int = 12, rate: float = 0.2, shrink: float = 1e-4,
        batch: int = 64) -> Machine:
    """Fit a machine of ``size`` features on labelled rows with steps scaled by past gradients."""
    random = np.random.default_rng(5)
    share = np.clip(labels.mean(), 0.01, 0.99)
    constant, weights, vectors = np.log(share / (1 - share)), np.zeros(size), random.normal(0, 0.05, (size, rank))
    seen = [1e-6, np.full(size, 1e-6), np.full((size, rank), 1e-6)]
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            sizes = found.first[rows + 1] - found.first[rows]
            first = np.append(0, np.cumsum(sizes))
            pick = np.arange(first[-1]) + np.repeat(found.first[rows] - first[:-1], sizes)
            part = Features(found.codes[pick], found.values[pick], first)
            value, sums = logits(Machine(constant, weights, vectors), part)
            error = _logistic(value) - labels[rows]
            codes, place = np.unique(part.codes, return_inverse=True)
            slope = np.repeat(error, sizes) * part.values
            moves = slope[:, None] * (np.repeat(sums, sizes, axis=0) - vectors[part.codes] * part.values[:, None])
            by_code = np.argsort(place, kind="stable")
            starts = np.searchsorted(place[by_code], np.arange(len(codes) + 1))
            for table, past, step in ((weights, seen[1], slope), (vectors, seen[2], moves)):
                step = _row_sums(step[by_code], starts) / len(rows) + shrink * table[codes]
                past[codes] += step ** 2
                table[codes] -= rate * step / np.sqrt(past[codes])
            seen[0] += error.mean() ** 2
            constant -= rate * error.mean() / np.sqrt(seen[0])
    return Machine(constant, weights, vectors)


def train(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", numbers: Sequence[str] = (), key: str = "doc_id",
          labelled_rows: int = LABELLED_ROWS) -> Machine | None:
    """Fit a machine on the rows of ``docs`` whose ``key`` has a 0 or 1 in ``labels``; None if there is none.

    About ``labelled_rows`` labels are used, chosen by a hash of the key.
    """
    bound_batches(docs.sparkSession)
    labels = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    share = labelled_rows / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(numbers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            found = features(batch.column("_text"), [batch.column(f"_{i}") for i in range(len(numbers))])
            first = pa.array(found.first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_label").cast(pa.float64()), pa.ListArray.from_arrays(first, pa.array(found.codes, pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(found.values, pa.float32()))], ["label", "codes", "x"])

    sample = rows.join(chosen, "_key").mapInArrow(run, "label double, codes array<int>, x array<float>").toArrow().combine_chunks()
    if not len(sample):
        return None
    codes, values = (sample[c].combine_chunks() for c in ("codes", "x"))
    first = np.append(0, np.cumsum(codes.value_lengths().to_numpy()))
    return fit(Features(codes.flatten().to_numpy(), values.flatten().to_numpy().astype(float), first), sample["label"].to_numpy(),
               BUCKETS + (_STATISTICS + len(numbers)) * _STEPS)


def score(docs: DataFrame, machine: Machine | None, text: str = "text", numbers: Sequence[str] = (), name: str = "score") -> DataFrame:
    """Add the chance that a row's whole text has label 1; 0.5 without a machine.

    Null and empty texts are scored by their structure.  A column already
    named like the result is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    if machine is None:
        return docs.select(*kept, F.lit(0.5).alias(name))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            found = features(batch.column(text), [batch.column(c) for c in numbers])
            chance = pa.array(_logistic(logits(shared.value, found)[0]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), chance], [*kept, name])

    return docs.select(*kept).mapInArrow(run, schema_with(docs.select(*kept), f"{name} double"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(text_crc("doc_id", 5) != 0)
    scored = score(docs, train(docs, labels, "quality", numbers=["n_chars"]), numbers=["n_chars"])
    return scored.select("doc_id", F.coalesce(text_crc("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
