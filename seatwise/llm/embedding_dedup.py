"""Near-duplicate vectors by iterative quantisation and multi-index tables.

A rotation is learned that turns vectors into balanced binary codes with
little quantisation error.  Slices of the code are the keys of hash tables.
Vectors that meet in a table are first compared by the Hamming distance of
their codes, so only ids and short codes go to the tables; vectors with a near
code there are fetched and compared by cosine.  Slices get longer as the
number of vectors grows, so that buckets stay small, and there are enough of
them, over several learned rotations, for a pair just at the threshold to meet
with probability ``recall``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.session import materialize, shuffle_partitions

#: Vectors that the rotations are learned from, at most.
TRAINING_ROWS = 20_000
#: Larger buckets are compared in blocks of this size.
BLOCK_ROWS = 1500
#: Keys get shorter, and buckets larger, before there are more tables than this.
MOST_TABLES = 256
#: Bits of the code whose Hamming distance is taken.
SKETCH_BITS = 128


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 25) -> np.ndarray:
    """An orthogonal matrix that brings ``sample`` close to the corners of a cube."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(rounds):
        corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def table_plan(rows: int, width: int, threshold: float, recall: float, length: float = 1.0) -> tuple[int, int, int]:
    """(bits of a key, number of tables, greatest Hamming distance) for so many vectors of ``width`` dimensions.

    ``length`` is what unit vectors measure from their centre.  Seen from
    there, two of them at the threshold are further apart in angle the shorter
    it is.  Their codes differ in more bits than the greatest distance about
    once in 30,000 pairs.
    """
    bits = min(width, 40, max(6, math.ceil(math.log2(max(rows, 2))) - 8))
    cosine = min(threshold, max(-0.99, 1 - (1 - threshold) / max(length, 1e-9) ** 2))
    apart = math.acos(cosine) / math.pi
    distance = math.ceil(SKETCH_BITS * apart + 4 * math.sqrt(SKETCH_BITS * apart * (1 - apart)))
    while True:
        tables = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(1 - apart) ** bits)))
        if tables <= MOST_TABLES or bits == 1:
            return bits, tables, distance
        bits -= 1


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of rows from batches that are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and len(values) and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            if a and held:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member reachable from each of ``count`` members through pairs (a, b)."""
    label = np.arange(count)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _near_codes(group: pa.Table, bits: int, distance: int) -> np.ndarray:
    """Places of the members of a bucket, or pair of blocks, whose code is near another's.

    Pairs that meet in an earlier table are left to that one, as far as the
    codes show it.
    """
    part, high, low = (group[c].to_numpy() for c in ("part", "high", "low"))
    codes = np.column_stack([high, low]).view(np.uint64)
    whole = part.min() == part.max()
    earlier = [np.packbits(np.arange(SKETCH_BITS) // bits == t).view(">u8").astype(np.uint64)
               for t in range(min(group["table"][0].as_py(), SKETCH_BITS // bits))]
    near = np.zeros(len(codes), bool)
    for at in range(0, len(codes), 256):
        differ = codes[at:at + 256, None] ^ codes[None, at:]
        a, b = np.nonzero(np.triu(np.bitwise_count(differ).sum(axis=2, dtype=np.int16) <= distance, 1))
        fresh = whole | (part[a + at] != part[b + at])
        for mask in earlier:
            fresh &= (differ[a, b] & mask).any(axis=1)
        near[a[fresh] + at] = near[b[fresh] + at] = True
    return np.flatnonzero(near)


def _bucket_links(group: pa.Table, width: int, bits: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """(id, links found here first, a linked id) for the members of one bucket or pair of blocks."""
    if len(group) < 2:
        return None
    column = {c: group[c].combine_chunks() for c in ("id", "vector", "code", "copies", "part", "table")}
    ids, copies, part = (column[c].to_numpy() for c in ("id", "copies", "part"))
    vectors = np.frombuffer(b"".join(column["vector"].to_pylist()), np.float32).reshape(-1, width).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(ids)
    ids, copies, part, vectors = ids[order], copies[order], part[order], vectors[order]
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    if part.min() != part.max():
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    codes = np.frombuffer(b"".join(column["code"].to_pylist()), np.uint8).reshape(len(ids), -1)[order]
    table = column["table"][0].as_py()
    keys = np.unpackbits(codes, axis=1, count=(table + 1) * bits).reshape(len(ids), -1, bits) @ (1 << np.arange(bits))
    fresh = keys[a, table] == keys[b, table]
    for earlier in range(table):
        fresh &= keys[a, earlier] != keys[b, earlier]
    a, b = a[fresh], b[fresh]
    if not len(a):
        return None
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    touched = np.flatnonzero(links)
    return ids[touched], links[touched].astype(np.int64), ids[_roots(len(ids), a, b)[touched]]


def _links(unique: DataFrame, width: int, threshold: float, recall: float) -> DataFrame:
    """(id, links, near) for distinct vectors of one width: links found in a bucket, and one linked id."""
    spark = unique.sparkSession
    sample = unique.orderBy(F.xxhash64("vector"), "id").limit(TRAINING_ROWS).select("vector").toArrow()["vector"]
    points = sample.combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centre = points.mean(axis=0)
    # Nearly all vectors are at least this far from the centre.
    length = float(np.quantile(np.linalg.norm(points - centre, axis=1), 0.05))
    bits, tables, distance = table_plan(unique.count(), width, threshold, recall, length)
    slices = width // bits
    needed = max(tables * bits, SKETCH_BITS)
    rotations = np.concatenate([learn_rotation(points - centre, seed)[:, :slices * bits]
                                for seed in range(-(-needed // (slices * bits)))], axis=1)[:, :needed]

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            raw = batch.column("vector").flatten().to_numpy().reshape(-1, width)
            signs = (raw / np.linalg.norm(raw.astype(np.float64), axis=1, keepdims=True) - centre) @ rotations >= 0
            codes = np.packbits(signs, axis=1)
            sketch = np.ascontiguousarray(codes[:, :SKETCH_BITS // 8]).view(">u8").astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array([r.tobytes() for r in raw], pa.binary()),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                 pa.array(list(signs[:, :tables * bits].reshape(-1, tables, bits) @ weights), pa.list_(pa.int64()))],
                ["id", "copies", "vector", "code", "high", "low", "slots"])

    coded = materialize(unique.select("id", "copies", "vector").mapInArrow(
        add_codes, "id long, copies long, vector binary, code binary, high long, low long, slots array<long>"))
    placed = coded.select("id", "high", "low", F.posexplode("slots").alias("table", "slot"))
    large = (placed.groupBy("table", "slot").count().where(F.col("count") > BLOCK_ROWS)
             .select("table", "slot", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    # A row of a large bucket goes to every pair of blocks that its own is in.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (placed.join(large, ["table", "slot"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("bucket", F.xxhash64("table", "slot", F.least("part", "other"), F.greatest("part", "other")))
             .select("bucket", "table", "id", "part", "high", "low"))
    members = ["bucket", "table", "id", "part"]

    def compare_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "bucket"):
            if len(group) > 1 and len(near := _near_codes(group, bits, distance)):
                yield from group.select(members).take(near).combine_chunks().to_batches()

    def compare_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in _groups(batches, "bucket"):
            if (links := _bucket_links(group, width, bits, threshold)) is not None:
                found.append(links)
            if len(found) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "near"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "near"])

    def by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartition(shuffle_partitions(spark), "bucket").sortWithinPartitions("bucket")

    near = materialize(by_bucket(dealt).mapInArrow(compare_codes, "bucket long, table int, id long, part int"))
    fetched = near.join(coded.select("id", "copies", "vector", "code"), "id")
    return materialize(by_bucket(fetched).mapInArrow(compare_vectors, "id long, links long, near long"))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                    recall: float = 0.95) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``
    that are found; every counted pair was compared in double precision.
    ``component_id`` is the least id reachable through links.  Vectors that
    are null, of length zero or hold null or non-finite parts link with
    nothing; others link with vectors of their own width.  Equal vectors are
    searched once.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    usable = (F.col("id").isNotNull() & F.exists("vector", lambda v: v != 0)
              & ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    # Two differently seeded hashes stand for the vector where rows are joined.
    keyed = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64(F.lit(1), "vector"), F.xxhash64(F.lit(2), "vector"))))
    good = keyed.where(F.col("key").isNotNull())
    unique = materialize(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("key").alias("key")))
    widths = unique.groupBy(F.size("vector").alias("width")).count().where("count > 1").orderBy("width").collect()
    links = vectors.sparkSession.createDataFrame([], "id long, links long, near long")
    for width, _ in widths:
        links = links.unionByName(_links(unique.where(F.size("vector") == width), width, threshold, recall))
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (unique.select("id", "copies", "key").join(totals, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = good.select("id", "key").join(found, "key").select(F.col("id").alias(id_col), "n_links", "component_id")
    rest = keyed.where(F.col("key").isNull())
    return linked.unionByName(rest.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                                          F.col("id").alias("component_id")))


def embedding_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector, and whether it stays when each group keeps one."""
    found = similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
