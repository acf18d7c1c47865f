"""Delete passages that an earlier document has, with an FM-index per shard.

A passage of ``length`` words always holds one of its own short word runs,
chosen as the one with the least hash.  All passages around a run lie in the
run's surroundings.  Where equal surroundings come back, every copy but the
first is deleted as a whole, so any number of copies costs no search.  What is
left are runs whose surroundings differ: those are dealt into shards by run,
each shard is indexed, and backward search with each of its texts finds the
words that an earlier document has too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import (bound_batches, byte_buffer, find_words, gram_hashes, range_hashes, schema_with,
                                     small_batches, unused_name)
from seatwise.llm.fm_index import FmIndex
from seatwise.session import materialize

#: Surroundings in one shard, about.  A run with more of them is compared by passage hashes.
SHARD_TEXTS = 8000
_SPANS = "array<struct<start:int,size:int>>"
_BASE = 0xA0761D6478BD642F


def chosen_runs(hashes: np.ndarray, first: np.ndarray, length: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of the runs chosen in any window of ``length`` words of texts that begin at ``first``."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = gram_hashes(hashes, run)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:len(hashes) - length + 1] == text[length - 1:])
    views = np.lib.stride_tricks.sliding_window_view(grams, length - run + 1)
    found = np.unique(np.concatenate([
        s + views[s].argmin(axis=1) for s in np.array_split(starts, len(starts) // 50_000 + 1)]))
    return found, grams[found]


def _runs(rows: DataFrame, length: int, run: int) -> DataFrame:
    """(doc, row, start, size, run, around): chosen runs with the extent and hash of their surroundings."""
    reach = length - run

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(*byte_buffer(batch.column("text")))
            at, value = chosen_runs(words.hashes, words.first, length, run)
            source = np.searchsorted(words.first, at, side="right") - 1
            low = np.maximum(at - reach, words.first[source])
            high = np.minimum(at + length, words.first[source + 1])
            around = range_hashes(words.hashes, low, high, _BASE) + (at - low).astype(np.uint64)
            index = pa.array(source)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(index), batch.column("row").take(index),
                 pa.array((low - words.first[source]).astype(np.int32)), pa.array((high - low).astype(np.int32)),
                 pa.array(value.view(np.int64)), pa.array(around.view(np.int64))],
                ["doc", "row", "start", "size", "run", "around"])

    return rows.mapInArrow(choose, f"doc {dict(rows.dtypes)['doc']}, row long, start int, size int, run long, around long")


def _surroundings(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Add to each of ``wanted`` its words' hashes or, where ``crowded``, those of its passages."""
    places = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "size", "run", "around", "crowded")).alias("places"))
    kind = dict(rows.dtypes)["doc"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(*byte_buffer(batch.column("text")))
            sizes = np.diff(batch.column("places").offsets.to_numpy())
            source = np.repeat(np.arange(len(batch)), sizes)
            places = pa.Table.from_struct_array(batch.column("places").flatten())
            texts, passages = [], []
            low = words.first[source] + places["start"].to_numpy()
            for a, b, crowded in zip(low, low + places["size"].to_numpy(), places["crowded"].to_pylist()):
                hashes = words.hashes[a:b]
                texts.append(None if crowded else hashes.view(np.int64))
                passages.append(gram_hashes(hashes, length).view(np.int64) if crowded else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(source)), places["run"].combine_chunks(), places["around"].combine_chunks(),
                 pa.array(texts, pa.list_(pa.int64())), pa.array(passages, pa.list_(pa.int64()))],
                ["doc", "run", "around", "words", "passages"])

    return rows.dropDuplicates(["row"]).join(places, "row").select("doc", "text", "places").mapInArrow(
        cut, f"doc {kind}, run long, around long, words array<long>, passages array<long>")


def _search(known: pa.Table, length: int) -> pa.Table:
    """Spans of each text of a shard that lie in ``length`` words of an earlier document's."""
    texts = [w.values.to_numpy().view(np.uint64) for w in known["words"]]
    _, numbers = np.unique(known["doc"].to_numpy(), return_inverse=True)
    spans = []
    for inside in FmIndex(texts, numbers, length).covered(texts, numbers, length):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))).tolist()
        spans.append([{"start": a, "size": b - a} for a, b in zip(edges[::2], edges[1::2])])
    return pa.table([known["run"], known["around"], pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())])))],
                    ["run", "around", "spans"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """(row, start, size): runs of words covered by ``length`` words that a smaller id also has.

    ``row`` is the hash of id and text.  Rows without an id or a text take no part.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    rows = rows.select("doc", F.xxhash64("doc", "text").alias("row"), "text")
    runs = materialize(_runs(rows, length, length // 2))
    # Tables that were stored before a join let Spark split the rows of a frequent key.
    again = materialize(runs.groupBy("run").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
                        .where("least < most").select("run"))
    runs = materialize(runs.join(again, "run"))
    groups = materialize(runs.groupBy("run", "around").agg(F.min(F.struct("doc", "row", "start", "size")).alias("first")))
    kinds = groups.groupBy("run").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = materialize(groups.join(kinds, "run").select(
        "run", "around", "first.row", "first.start", "first.size", (F.col("kinds") > SHARD_TEXTS).alias("crowded")))
    cut = materialize(_surroundings(rows, wanted, length))

    shards = -(-wanted.count() // SHARD_TEXTS) or 1
    searched = (cut.where("words is not null").select(F.pmod(F.xxhash64("run"), F.lit(shards)).alias("shard"), "doc", "run", "around", "words")
                .groupBy("shard").applyInArrow(lambda known: _search(known, length), f"run long, around long, spans {_SPANS}"))
    passages = cut.select("doc", "run", "around", F.posexplode("passages").alias("start", "passage"))
    earliest = materialize(passages.groupBy("passage").agg(F.min("doc").alias("least")))
    compared = (passages.join(earliest, "passage").where("least < doc").groupBy("run", "around")
                .agg(F.collect_list(F.struct("start", F.lit(length).alias("size"))).alias("spans")))
    found = materialize(groups.select("run", "around", F.col("first.doc").alias("least")).join(
        searched.unionByName(compared), ["run", "around"], "left"))

    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size")))
    spans = F.when(F.col("doc") > F.col("least"), whole).otherwise(F.col("spans"))
    return (runs.join(found, ["run", "around"]).select("row", F.col("start").alias("low"), F.explode(spans).alias("span"))
            .select("row", (F.col("low") + F.col("span.start")).alias("start"), "span.size"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Replace every text by its words that no repeated passage covers, joined by single spaces.

    Adds ``n_words`` and ``n_removed``.  Null texts give an empty text; a
    document's own repeats and rows that share its id do not count as earlier.
    """
    row_key, gone = unused_name(docs, "_row"), unused_name(docs, "_spans")
    spans = (repeated_passages(docs, id_col, text, length).groupBy(F.col("row").alias(row_key))
             .agg(F.collect_set(F.struct("start", "size")).alias(gone)))
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    joined = (docs.withColumn(row_key, F.xxhash64(id_col, text)).join(spans, row_key, "left")
              .select(*others, text, gone))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            data, offsets = byte_buffer(batch.column(text))
            raw, kept, total, removed = data.tobytes(), [], [], []
            for a, b, spans in zip(offsets, offsets[1:], batch.column(gone)):
                words = raw[a:b].split()
                total.append(len(words))
                if spans.is_valid:
                    stay = np.ones(len(words), bool)
                    for span in spans.as_py():
                        stay[span["start"]:span["start"] + span["size"]] = False
                    words = [w for w, s in zip(words, stay.tolist()) if s]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode(errors="replace"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], [*others, text, "n_words", "n_removed"])

    return joined.mapInArrow(keep, schema_with(joined.select(*others), f"`{text}` string, n_words long, n_removed long"))


def passage_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those deleted, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
