import numpy as np
import pyarrow as pa

from seatwise.llm import embedding_dedup
from seatwise.llm.embedding_dedup import embedding_dedup_report, similar_vectors


def plain_links(vectors, threshold=0.9):
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= threshold
    np.fill_diagonal(links, False)
    return links


def test_recall_against_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    table = spark.read.parquet(f"{root}/embeddings.parquet").toPandas()
    links = plain_links(table.embedding.tolist())
    found = embedding_dedup_report(spark, root).toPandas().set_index("vec_id").loc[table.vec_id]
    assert (found.n_links.to_numpy() <= links.sum(axis=1)).all()
    assert found.n_links.sum() >= 0.95 * links.sum()
    assert (found.kept == (found.index == found.component_id)).all()


def test_odd_vectors_copies_and_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    near = [(centre + 0.02 * rng.normal(size=16)).tolist() for _ in range(60)]
    rows = near + [near[0]] * 9 + rng.normal(size=(30, 16)).tolist()
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    frame = spark.createDataFrame([(i + 5, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, id int")
    found = {r.vec_id: r for r in similar_vectors(frame).collect()}
    links = plain_links(np.array(rows, np.float32))
    assert [found[i + 5].n_links for i in range(len(rows))] == links.sum(axis=1).tolist()
    assert all(found[i + 5].component_id == 5 for i in range(69))
    assert all(found[i + 5].n_links == 0 and found[i + 5].component_id == i + 5 for i in range(len(rows), len(rows + odd)))
    assert similar_vectors(frame.limit(0)).count() == 0


def test_recall_with_a_large_common_part(spark):
    rng = np.random.default_rng(4)
    apart = rng.normal(size=(2, 2000, 63))
    apart /= np.linalg.norm(apart, axis=2, keepdims=True)
    near = 0.78 * apart[0] + (1 - 0.78 ** 2) ** 0.5 * apart[1]
    rows = np.concatenate([apart[0], near])
    rows = np.column_stack([np.full(len(rows), 0.77), rows * (1 - 0.77 ** 2) ** 0.5])
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>")
    found = sum(r.n_links for r in similar_vectors(frame).collect())
    assert found >= 0.95 * plain_links(rows.astype(np.float32)).sum() > 1000


def test_each_width_is_searched(spark):
    rng = np.random.default_rng(6)
    short, long = rng.normal(size=(40, 8)), rng.normal(size=(40, 24))
    rows = [v.tolist() for x in (short, long) for v in np.concatenate([x, x * 3 + 0.01])] + [[0.0, 1.0], [-0.0, 1.0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in similar_vectors(frame).collect()}
    assert all(found[i + 40].component_id == found[i].component_id for i in [*range(40), *range(80, 120)])
    assert all(found[i].component_id >= 80 for i in range(80, 160))
    assert (found[161].n_links, found[161].component_id) == (1, 160)


def test_near_codes_equal_plain_distances():
    rng = np.random.default_rng(9)
    signs = rng.integers(0, 2, (700, 128), dtype=np.uint8)
    signs[350:] = signs[:350] ^ (rng.random((350, 128)) < 0.12)
    codes = np.packbits(signs, axis=1).view(">u8").astype(np.uint64).view(np.int64)
    part = rng.integers(0, 2, 700).astype(np.int32)
    group = pa.table({"table": np.full(700, 2, np.int32), "part": part, "high": codes[:, 0], "low": codes[:, 1]})
    differ = signs[:, None] != signs[None]
    near = (differ.sum(axis=2) <= 15) & (part[:, None] != part) & differ[..., :9].any(axis=2) & differ[..., 9:18].any(axis=2)
    assert embedding_dedup._near_codes(group, 9, 15).tolist() == np.flatnonzero(near.any(axis=1)).tolist()
    assert 0 < near.any(axis=1).sum() < 700
