"""Delete byte strings that stand earlier in the corpus, by prefix doubling.

Two positions have the same rank at offset h when the next h bytes agree.  The
rank at 2h follows from the pair of ranks at h, here and h bytes on.  Spark
groups the pairs; a position whose rank is unique cannot begin a repeat and
drops out before the next doubling.  The first round looks only at positions
that every string of ``length`` bytes must hold one of (the least rank among
its own), so most text leaves the search with a few per cent of its positions
ranked.  The last round gives every string's first place; all later places
are deleted.  It takes the ranks in parts, so that shuffle files of all strings
never stand on disk together.  Ranks are named by 64-bit hashes of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.sequence import with_sequence
from seatwise.llm.arrow_text import BLOCK, bound_batches, byte_buffer, mix, schema_with, small_batches, unused_name
from seatwise.session import materialize

_PLACE_BITS = 31
#: Parts in which the last round goes through the ranks; only one part's shuffle files are on disk at a time.
PARTS = 3


_FACTOR = 0x9E3779B97F4A7C15
_BYTE_RANKS = mix(np.arange(1, 257, dtype=np.uint64))


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes at each position that has so many.

    Ranks at twice the offset are sums of pairs of ranks, the first with a
    factor of its own; their bits are spread at 16 bytes and at the end.
    """
    ranks, size = _BYTE_RANKS[data], 1
    while size < length:
        step = min(size, length - size)
        if len(ranks) <= step:
            return ranks[:0]
        doubled = ranks[:-step] * np.uint64(pow(_FACTOR, size, 1 << 64))
        doubled += ranks[step:]
        size += step
        ranks = mix(doubled) if size in (16, length) else doubled
    return ranks


def _sliding(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of every ``window`` in a row, in linear time."""
    count = len(values) - window + 1
    padded = np.concatenate([values, np.full(-len(values) % window, values[-1])]).reshape(-1, window)
    ahead = pick.accumulate(padded, axis=1).ravel()
    behind = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:count], ahead[window - 1:window - 1 + count])


def chosen_places(ranks: np.ndarray, window: int) -> np.ndarray:
    """Positions that have the least rank of some ``window`` positions in a row."""
    if len(ranks) < window:
        return np.zeros(0, np.int64)
    least = _sliding(ranks, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), window, np.maximum) == ranks)


def _blocks(size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Ranges that cover ``size`` bytes and share ``overlap`` bytes with the next."""
    at = 0
    while True:
        yield at, min(size, at + BLOCK)
        if at + BLOCK >= size:
            return
        at += BLOCK - overlap


def _starts_near(places: np.ndarray, size: int, length: int, run: int) -> np.ndarray:
    """Starts of all strings of ``length`` bytes that hold one of the runs at ``places``."""
    change = np.zeros(size - length + 2, np.int32)
    np.add.at(change, np.maximum(0, places + run - length), 1)
    np.add.at(change, np.minimum(places, size - length) + 1, -1)
    return np.flatnonzero(np.cumsum(change[:-1]))


def _ranks_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes at each of ``starts``; bytes outside these strings are passed over."""
    change = np.zeros(len(data) + 1, np.int32)
    change[starts] = 1
    change[starts + length] -= 1
    inside = np.cumsum(change[:-1]) > 0
    return string_ranks(data[inside], length)[np.cumsum(inside)[starts] - 1]


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Replace every text by the bytes that no repeated string covers (column type binary).

    A string of ``length`` bytes is a repeat if it also starts at a smaller id
    or earlier in the same text.  Adds ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs deleted).  Null texts count as empty.  Rows that agree in
    id and text count as one document; rows without an id stay whole.
    """
    bound_batches(docs.sparkSession)
    run = length // 3
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("doc", F.xxhash64("doc", "text").alias("row"), F.xxhash64("text").alias("content"),
                       F.octet_length("text").alias("size"), "text").where(F.col("doc").isNotNull() & (F.col("size") >= length))
    # Copies of a whole text are repeats from end to end; only the first copy is searched.
    first = rows.groupBy("content", "size").agg(F.min(F.struct("doc", "row")).alias("first")).select("first.*", "size")
    numbers = materialize(with_sequence(first, ["doc", "row"], "number").select("row", "number", "size"))
    texts = rows.select("row", "text").join(numbers, "row").dropDuplicates(["row"]).select("number", "text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = byte_buffer(batch.column("text"))
            number, places, found = batch.column("number").to_numpy(), [], []
            for n, a, b in zip(number, offsets, offsets[1:]):
                for low, high in _blocks(b - a, length - 1):
                    ranks = string_ranks(data[a + low:a + high], run)
                    at = chosen_places(ranks, length - run + 1)
                    places.append((int(n) << _PLACE_BITS) + low + at)
                    found.append(ranks[at])
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(places))], ["rank", "place"])

    ranked = materialize(texts.mapInArrow(choose, "rank long, place long"))
    again = ranked.groupBy("rank").agg(F.count("*").alias("places")).where("places > 1")
    near = (ranked.join(again.select("rank"), "rank")
            .groupBy(F.shiftright("place", _PLACE_BITS).alias("number"))
            .agg(F.collect_set(F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")).alias("places")))
    near = materialize(numbers.join(near, "number"))
    texts = materialize(rows.select("row", "text").join(near, "row").dropDuplicates(["row"]).select("number", "text", "places"))

    def rank_all(part: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            data, offsets = byte_buffer(batch.column("text"))
            found, at = [], []
            for n, a, b, places in zip(batch.column("number").to_numpy(), offsets, offsets[1:], batch.column("places")):
                starts = _starts_near(places.values.to_numpy().astype(np.int64), b - a, length, run)
                for low, high in _blocks(b - a, length - 1):
                    own = starts[(starts >= low) & (starts <= high - length)]
                    ranks = _ranks_at(data[a + low:a + high], own - low, length)
                    chosen = ranks % np.uint64(PARTS) == part
                    own, ranks = own[chosen], ranks[chosen]
                    found.append(ranks)
                    at.append((int(n) << _PLACE_BITS) + own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(at))], ["rank", "place"])

    def first_places(part: int) -> DataFrame:
        firsts = texts.mapInArrow(partial(rank_all, part), "rank long, place long").groupBy("rank").agg(F.min("place").alias("place"))
        return materialize(firsts.groupBy(F.shiftright("place", _PLACE_BITS).alias("number"))
                           .agg(F.collect_list(F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")).alias("firsts")))

    firsts = (reduce(DataFrame.union, [first_places(part) for part in range(PARTS)])
              .groupBy("number").agg(F.flatten(F.collect_list("firsts")).alias("firsts")))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for size, places, own in zip(batch.column("size").to_numpy(), batch.column("places"), batch.column("firsts")):
                later = np.zeros(size + 1, np.int32)
                starts = _starts_near(places.values.to_numpy().astype(np.int64), size, length, run)
                later[starts] = 1
                if own.is_valid:
                    later[own.values.to_numpy()] = 0
                starts = np.flatnonzero(later)
                later[starts + length] -= 1
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(later[:-1]) > 0, [0]]).astype(np.int8)))
                spans.append(edges.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("number"), pa.array(spans, pa.list_(pa.int32()))], ["number", "edges"])

    # Stored before the texts are read again, so that the strings' shuffle files are gone by then.
    spans = materialize(near.select("number", "places", "size").join(firsts, "number", "left")
                        .mapInArrow(cover, "number long, edges array<int>"))
    row_key, searched, cut, untouched = (unused_name(docs, c) for c in ("_row", "_searched", "_edges", "_whole"))
    spans = numbers.join(spans, "number", "left").select(
        F.col("row").alias(row_key), F.lit(True).alias(searched), F.col("edges").alias(cut))
    others = [c for c in docs.columns if c not in (text, "n_bytes", "n_removed", "n_spans")]
    joined = (docs.withColumn(row_key, F.xxhash64(id_col, F.coalesce(text, F.lit("")))).join(spans, row_key, "left")
              .withColumn(untouched, F.col(id_col).isNotNull() & F.col(searched).isNull())
              .select(*others, text, cut, untouched))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            data, offsets = byte_buffer(batch.column(text))
            raw, kept, removed, runs = data.tobytes(), [], [], []
            for a, b, edges, whole in zip(offsets.tolist(), offsets[1:].tolist(), batch.column(cut).to_pylist(),
                                          batch.column(untouched).to_pylist()):
                edges = [0, b - a] if whole and b - a >= length else edges or []
                stops = [0, *edges, b - a]
                kept.append(b"".join([raw[a + x:a + y] for x, y in zip(stops[::2], stops[1::2])]))
                removed.append(b - a - len(kept[-1]))
                runs.append(len(edges) // 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], [*others, text, "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(keep, schema_with(joined.select(*others), f"`{text}` binary, n_bytes long, n_removed long, n_spans long"))


def suffix_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, those deleted, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
