"""Ranked lexical search of all documents for a set of items, by dense matrix multiplication.

Items are scored together in tiles.  A tile's vocabulary holds only the terms
of its items, so the weights of its terms form a small dense matrix; a tile of
documents has a matrix with the impact of each of these terms in each
document, and their product holds every score.  Scores are whole numbers.
Weights are cut into digits and vocabularies into blocks so small that every
partial sum stays below 2**53, where float64 is exact; the partial sums are
added as 64-bit integers.  Each task keeps the best documents of each item,
and Spark ranks what the tasks have kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from seatwise.llm.arrow_text import ALNUM, bound_batches, small_batches
from seatwise.session import materialize

#: Bytes of item text searched for in one pass over the documents.
ITEM_BYTES = 4 << 20
#: Documents in a tile, and weights in a tile of items.
DOCUMENTS, WEIGHTS = 256, 1 << 20
#: An impact is below this number.
_IMPACT = 10 ** 6
_DIGIT_BITS, _BLOCK_TERMS = 20, 4096
assert _IMPACT * _BLOCK_TERMS << _DIGIT_BITS < 2 ** 53
#: Bytes of terms, with A-Z as a-z; every other byte is a space.
_FOLD = bytes((b | 32 if 65 <= b <= 90 else b) if ALNUM[b] else 32 for b in range(256))
_PIECE = 1 << 20


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text; long texts are counted piece by piece."""
    folded, counts, at = text.translate(_FOLD), Counter(), 0
    while at < len(folded):
        stop = folded.find(b" ", at + _PIECE)
        stop = len(folded) if stop < 0 else stop
        counts.update(folded[at:stop].split())
        at = stop
    return counts


class Corpus(NamedTuple):
    """Documents with a term, their terms with repeats, and how many hold each term of the vocabulary."""
    documents: int
    length: int
    holding: np.ndarray


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]


def corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> Corpus:
    """Counts over the texts of all ``docs`` (``id``, ``text``)."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in small_batches(batches, "text"):
            for text in _texts(batch):
                counts = term_counts(text)
                total[[shared.value[term] for term in counts.keys() & shared.value.keys()]] += 1
                total[size] += bool(counts)
                total[size + 1] += counts.total()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    found = docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 2, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return Corpus(int(total[size]), int(total[size + 1]), total[:size])


class ItemTile(NamedTuple):
    """Items scored together: their numbers, and blocks of terms with the digits of each term's weight by item."""
    items: range
    blocks: list[tuple[np.ndarray, list[np.ndarray]]]


def item_tiles(items: list[dict[int, int]], weights: np.ndarray) -> Iterator[ItemTile]:
    """Tiles of consecutive items, given as counts by term number."""
    first = 0
    while first < len(items):
        terms, stop = set(items[first]), first + 1
        while stop < len(items) and len(terms | items[stop].keys()) * (stop + 1 - first) <= WEIGHTS:
            terms |= items[stop].keys()
            stop += 1
        order = np.array(sorted(terms), np.int64)
        table = np.zeros((len(order), stop - first), np.int64)
        for column, item in enumerate(items[first:stop]):
            codes = np.array(list(item), np.int64)
            table[np.searchsorted(order, codes), column] = weights[codes] * np.array(list(item.values()), np.int64)
        blocks = []
        for at in range(0, len(order), _BLOCK_TERMS):
            rest, digits = table[at:at + _BLOCK_TERMS], []
            while rest.any():
                digits.append((rest & (1 << _DIGIT_BITS) - 1).astype(float))
                rest = rest >> _DIGIT_BITS
            blocks.append((order[at:at + _BLOCK_TERMS], digits))
        yield ItemTile(range(first, stop), blocks)
        first = stop


def tile_scores(tile: ItemTile, size: int, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Scores of ``size`` documents (rows) for the tile's items (columns).

    ``impacts`` are those of ``terms`` in the documents ``rows``.
    """
    total = np.zeros((size, len(tile.items)), np.int64)
    for order, digits in tile.blocks:
        at = np.minimum(np.searchsorted(order, terms), len(order) - 1)
        known = order[at] == terms
        dense = np.zeros((size, len(order)))
        dense[rows[known], at[known]] = impacts[known]
        for place, digit in enumerate(digits):
            total += (dense @ digit).astype(np.int64) << place * _DIGIT_BITS
    return total


def _search_block(docs: DataFrame, items: pa.Table, schema: StructType, k: int) -> tuple[DataFrame, list]:
    """The best documents of each task for each item, and the broadcasts they need."""
    counted = [term_counts((text or "").encode()) for text in items["text"].to_pylist()]
    vocabulary = {term: code for code, term in enumerate(sorted(set().union(*counted)))}
    corpus = corpus_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in corpus.holding.tolist()],
                       np.int64)
    tiles = list(item_tiles([{vocabulary[t]: n for t, n in item.items()} for item in counted], weights))
    ids = items["id"].combine_chunks()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, tiles, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tiles, ids = shared.value
        best: list[list[tuple[int, object]]] = [[] for _ in range(len(ids))]
        for batch in small_batches(batches, "text"):
            # In the order of ids, so that a stable sort by score breaks ties as the ranking does.
            batch = batch.take(pc.sort_indices(batch.column("id")))
            names, texts = batch.column("id").to_pylist(), _texts(batch)
            for first in range(0, len(names), DOCUMENTS):
                found = []
                for row, text in enumerate(texts[first:first + DOCUMENTS]):
                    counts = term_counts(text)
                    spread = 8 * (25 + 75 * counts.total() * corpus.documents // max(1, corpus.length))
                    found += [(row, vocabulary[term], 10 ** 9 * counts[term] // (1000 * counts[term] + spread))
                              for term in counts.keys() & vocabulary.keys()]
                if not found:
                    continue
                rows, terms, impacts = np.array(found).T
                here = names[first:first + DOCUMENTS]
                for tile in tiles:
                    scores = tile_scores(tile, len(here), rows, terms, impacts)
                    least = np.array([-best[i][-1][0] if len(best[i]) == k else 1 for i in tile.items])
                    for column in np.flatnonzero((scores >= least).any(axis=0)):
                        order = np.argsort(-scores[:, column], kind="stable")[:k]
                        item = tile.items[int(column)]
                        fresh = [(-int(scores[d, column]), here[d]) for d in order if scores[d, column] >= least[column]]
                        best[item] = sorted(best[item] + fresh)[:k]
        kept = [(item, name, -score) for item, found in enumerate(best) for score, name in found]
        items, names, scores = zip(*kept) if kept else ((), (), ())
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(items, pa.int64())), pa.array(names, name_type),
                                          pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type
    name_type = to_arrow_type(schema["doc_id"].dataType)
    return docs.mapInArrow(run, schema), [shared]


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z in lower case.  Equal scores rank by ascending document id.
    Items and documents without an id are left out; null and empty texts have
    no terms and are never found.  Items that share an id count as one item
    with all their different texts.  Documents that share an id are ranked one by one.
    """
    bound_batches(docs.sparkSession)
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = (items.where(F.col(item_id).isNotNull()).groupBy(F.col(item_id).alias("id"))
             .agg(F.concat_ws(" ", F.collect_set(item_text)).alias("text")))
    schema = StructType([StructField("item_id", items.schema["id"].dataType), StructField("doc_id", docs.schema["id"].dataType),
                         *StructType.fromDDL("score long").fields])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    found = None
    for part in range(parts):
        block = items if parts == 1 else items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part)
        best, shared = _search_block(docs, block.toArrow(), schema, k)
        if parts > 1:
            best = materialize(best)
            for data in shared:
                data.destroy()
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
