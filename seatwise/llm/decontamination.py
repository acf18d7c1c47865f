"""Benchmark decontamination with a positional inverted index.

Each task indexes the documents it holds: for every term of the benchmark, the
sorted positions at which it occurs.  A benchmark window is then looked up
from its rarest term: that term's postings, shifted by its place in the
window, are the candidate starts, and the shifted postings of the other terms
are intersected with them, rarest first.  What is left are exact phrase
matches.  Proximity matches allow every other term to stand up to ``slop``
words from its place.  Documents never leave their partition; the benchmark's
windows are sent to the tasks in blocks of a fixed size, so a benchmark of any
size is searched with bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import (ALNUM, bound_batches, byte_buffer, find_words, lower_ascii, schema_with,
                                     small_batches, unused_name)

#: Benchmark rows sent to the tasks at once.
ITEMS_PER_BLOCK = 20_000
MATCH_TYPE = "array<struct<item:string,start:int,length:int,exact:boolean>>"


def item_windows(texts: pa.Array, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(window terms, item number) by window length; a short item is one window."""
    data, offsets = byte_buffer(texts)
    words = find_words(lower_ascii(data), offsets, ALNUM)
    grouped: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
        size = min(length, b - a)
        if size:
            windows = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], size)
            grouped.setdefault(int(size), []).append((item, windows))
    return [(np.concatenate([w for _, w in found]), np.concatenate([np.full(len(w), i) for i, w in found]))
            for found in grouped.values()]


class PositionalIndex:
    """Positions of chosen terms in a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray, terms: np.ndarray):
        self.terms = terms
        known = np.zeros(1 << 16, bool)
        known[terms & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(known[hashes & np.uint64(0xFFFF)])
        code = np.searchsorted(terms, hashes[maybe])
        code[code == len(terms)] = 0
        hit = terms[code] == hashes[maybe]
        code, at = code[hit], maybe[hit]
        order = np.argsort(code, kind="stable")
        self.postings = at[order]
        self.bounds = np.searchsorted(code[order], np.arange(len(terms) + 1))
        self.keys = code[order] * np.int64(len(hashes) + 1) + self.postings
        self.size = len(hashes)

    def occurs(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Whether each term's postings hold the position."""
        if not len(self.keys):
            return np.zeros(len(codes), bool)
        wanted = codes * np.int64(self.size + 1) + positions
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (self.keys[place] == wanted) & (positions >= 0) & (positions < self.size)

    def search(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, start, exact) of each match of ``windows`` (rows of term codes)."""
        counts = np.diff(self.bounds)
        rarest = np.argsort(counts[windows], axis=1, kind="stable")
        first = rarest[:, 0]
        codes = windows[np.arange(len(windows)), first]
        sizes = counts[codes]
        which = np.repeat(np.arange(len(windows)), sizes)
        inner = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = self.postings[self.bounds[codes[which]] + inner] - first[which]
        exact = np.ones(len(which), bool)
        for rank in range(1, windows.shape[1]):
            place = rarest[which, rank]
            term = windows[which, place]
            same = self.occurs(term, start + place)
            near = same.copy()
            for step in range(1, slop + 1):
                for shift in (-step, step):
                    rest = np.flatnonzero(~near)
                    near[rest] = self.occurs(term[rest], start[rest] + place[rest] + shift)
            which, start, exact = which[near], start[near], (exact & same)[near]
        return which, start, exact


def find_benchmark_text(docs: DataFrame, items: pa.Table, window: int = 10, slop: int = 0, text: str = "text",
                        name: str = "matches", words: str = "n_words") -> DataFrame:
    """Add every row's word count and its matches with benchmark ``items`` (``id``, ``text``).

    A match has the item's id, its first word in the row's text, its length in words and whether it is an exact phrase; others have
    all their words within ``slop`` places.  Null and empty texts have no
    words and match nothing, on either side.
    """
    ids = items["id"].combine_chunks()
    groups = item_windows(items["text"].combine_chunks(), window)
    terms = np.unique(np.concatenate([w.ravel() for w, _ in groups])) if groups else np.zeros(0, np.uint64)
    groups = [(np.searchsorted(terms, w), item) for w, item in groups]
    kept = [c for c in docs.columns if c not in (name, words)]
    schema = schema_with(docs.select(*kept), f"{words} long, {name} {MATCH_TYPE}")
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((terms, groups, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, groups, ids = shared.value
        for batch in small_batches(batches, text):
            data, offsets = byte_buffer(batch.column(text))
            found = find_words(lower_ascii(data), offsets, ALNUM)
            rows = []
            if len(terms):
                index = PositionalIndex(found.hashes, terms)
                for windows, items in groups:
                    which, start, exact = index.search(windows, slop)
                    size = windows.shape[1]
                    row = np.searchsorted(found.first, start, side="right") - 1
                    inside = (start >= 0) & (row < len(batch)) & (start + size <= found.first[np.minimum(row + 1, len(batch))])
                    rows.append(np.stack([row, items[which], start - found.first[row], np.full(len(row), size), exact])[:, inside])
            row, item, start, size, exact = np.concatenate(rows, axis=1) if rows else np.zeros((5, 0), np.int64)
            order = np.lexsort((size, item, start, row))
            matches = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row[order], np.arange(len(batch) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays(
                    [ids.take(pa.array(item[order])), pa.array(start[order].astype(np.int32)), pa.array(size[order].astype(np.int32)),
                     pa.array(exact[order].astype(bool))], ["item", "start", "length", "exact"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(found.first).astype(np.int64)), matches], [*kept, words, name])

    return docs.select(*kept).mapInArrow(run, schema)


def search_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", name: str = "matches",
                     words: str = "n_words") -> DataFrame:
    """``find_benchmark_text`` for a benchmark table of any size, block after block.

    Rows of ``items`` without an id are left out.  Matches are ordered by start.
    """
    rows = items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    parts = -(-rows.count() // ITEMS_PER_BLOCK) or 1
    found, names = docs.drop(name, words), []
    for part in range(parts):
        block = rows if parts == 1 else rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        names.append(unused_name(found, f"_{name}_{part}"))
        found = find_benchmark_text(found, block.toArrow(), window, slop, text, names[-1], words)
    if parts == 1:
        return found.withColumnRenamed(names[0], name)
    ordered = F.array_sort(F.concat(*names), lambda a, b: F.when(a["start"] < b["start"], -1).when(
        a["start"] > b["start"], 1).otherwise(0))
    return found.withColumn(name, ordered).drop(*names)


def _hit_words(matches: str) -> F.Column:
    """Number of words covered by matches, which are ordered by start."""
    step = F.aggregate(
        matches, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, m: F.struct(
            F.greatest(s["end"], m["start"] + m["length"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), m["start"] + m["length"] - F.greatest(s["end"], m["start"]))).alias("n")))
    return step["n"]


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """Keep the rows without an exact phrase of ``window`` benchmark words.

    Items shorter than a window are left out: a few common words do not show
    that a row was copied from a benchmark.  Null and empty texts stay.
    """
    matches = unused_name(docs, "_matches")
    found = search_benchmark(docs, items, window, text=text, name=matches, words=unused_name(docs, "_words"))
    return found.where(~F.exists(matches, lambda m: m["length"] >= window)).select(*docs.columns)


def decontamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in a benchmark window, and the items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = search_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return (found.select("doc_id", "n_words", _hit_words("matches").alias("n_hit"), ids.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
