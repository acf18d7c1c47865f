"""SimHash near-duplicates, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments.  When two fingerprints
differ in at most two bits, some segment is equal while the next one (in
cyclic order) differs in at most one bit: with the errors spread over the
segments in any way, one error-free segment has such a neighbour.  Instead of
all 22 one-bit variants, the second segment gives the binary Golay codewords
near it.  The code is perfect: each 23-bit word has one codeword within three
bits, and words one bit apart always share a codeword within four bits.  So a
fingerprint has one to six keys per segment, and every linked pair meets in a
join on (equal segment, codeword).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.arrow_text import bound_batches, byte_buffer, schema_with, small_batches
from seatwise.llm.components import connected_components
from seatwise.session import materialize

#: Generator polynomial of the (23, 12) Golay code.
_GENERATOR = 0xC75
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_SPACE = re.compile(rb"[\x09-\x0D\x20]")
_PIECE = 1 << 20
SEED = 42


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _error_table() -> np.ndarray:
    """For each syndrome, the errors of up to four bits that lead to a codeword.

    A single error of three bits or fewer comes first.  Four-bit errors exist
    only where that one has three bits; there are five of them.  Missing
    entries repeat the first.
    """
    errors: list[list[int]] = [[] for _ in range(2048)]
    single = [_syndrome(1 << bit) for bit in range(23)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            errors[syndrome].append(sum(1 << bit for bit in bits))
    return np.array([(e + e[:1] * 6)[:6] for e in errors], np.int64)


_SYNDROMES = np.array([_syndrome(low) for low in range(2048)] + [_syndrome(high << 11) for high in range(4096)], np.int64)
_ERRORS = _error_table()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """(n, 6) indices of the codewords within four bits of 23-bit words; repeats fill up a row."""
    syndrome = _SYNDROMES[words & 2047] ^ _SYNDROMES[2048 + (words >> 11)]
    return (words[:, None] ^ _ERRORS[syndrome]) >> 11


def _word_pieces(raw: bytes) -> Iterator[list[bytes]]:
    at = 0
    while at < len(raw):
        cut = _SPACE.search(raw, min(len(raw), at + _PIECE))
        stop = cut.start() if cut else len(raw)
        yield raw[at:stop].lower().split()
        at = stop + 1


def fingerprint(raw: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set when over half the shingles' hashes have it set.

    Shingles are ``shingle`` consecutive words (A-Z in lower case) joined by a
    space, repeats included; a shorter text is one shingle, a text without
    words gives 0.
    """
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for words in _word_pieces(raw):
        words = tail + words
        joined = b" ".join(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1:])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
        tail = words[len(words) - shingle + 1:] if len(words) >= shingle else words
    if not total:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(tail), SEED), "big") if tail else 0
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace the text column by its SimHash as a signed 64-bit integer."""
    bound_batches(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, name)]
    schema = schema_with(docs.select(*others), f"{name} long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            data, offsets = byte_buffer(batch.column(text))
            raw = data.tobytes()
            prints = np.array([fingerprint(raw[a:b], shingle) for a, b in zip(offsets, offsets[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(prints.view(np.int64))],
                                             [*others, name])

    return docs.select(*others, text).mapInArrow(run, schema)


def _add_keys(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [(x >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
            for turn in range(3):
                near = near_codewords(parts[(turn + 1) % 3])
                keys = (parts[turn][:, None] << 14 | turn << 12 | near)
                fresh = np.ones(keys.shape, bool)
                fresh[:, 1:] = keys[:, 1:] != keys[:, :1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[fresh]), pa.array(np.repeat(x.view(np.int64), fresh.sum(axis=1)))], ["key", "print"])

    return prints.mapInArrow(run, "key long, print long")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in ``max_bits`` bits or fewer (at most 2)."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find differences of at most two bits")
    keys = materialize(_add_keys(prints))
    left, right = keys.select("key", F.col("print").alias("a")), keys.select("key", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right.hint("merge"), (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the least id reachable through links.  Equal
    fingerprints are one node, so any number of copies costs one row in the
    search.  Null, empty and blank texts have fingerprint 0 and link like any
    other.  Repeated rows stay; a null id never becomes a component id unless
    the whole group has none.
    """
    prints = materialize(add_fingerprints(docs.select(id_col, text), shingle, text))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_least")))
    classes = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits))
    joined = (nodes.join(classes, nodes["fingerprint"] == classes["node"], "left")
              .select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("component")))
    least = joined.groupBy("component").agg(F.min("_least").alias("component_id"))
    labels = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """Keep the row with the least id of each group of near copies.

    Rows without an id stay.  Of rows that repeat the least id, one stays.
    """
    groups = materialize(simhash_groups(docs, id_col, text, shingle, max_bits))
    later = groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    kept = docs.join(later, id_col, "left_anti").select(*docs.columns)
    if groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty():
        return kept
    return (kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
            .unionByName(kept.where(F.col(id_col).isNull())))


def simhash_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
