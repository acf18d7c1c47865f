"""The quality classifier: its score against all pairs written out, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm.quality import BUCKETS, Machine, features, logits, quality_report, score, train


def test_sum_of_squares_equals_all_pairs(odd_texts):
    found = features(pa.array(odd_texts), [pa.array([None, 3.5] * (len(odd_texts) // 2))])
    random, size = np.random.default_rng(1), int(found.codes.max()) + 1
    machine = Machine(0.3, random.normal(size=size), random.normal(size=(size, 4)))
    values = logits(machine, found)[0]
    for row, (a, b) in enumerate(zip(found.first, found.first[1:])):
        codes, x = found.codes[a:b], found.values[a:b]
        vectors = machine.vectors[codes] * x[:, None]
        pairs = sum(vectors[i] @ vectors[j] for i in range(len(x)) for j in range(i))
        assert values[row] == pytest.approx(0.3 + machine.weights[codes] @ x + pairs)


def test_features_do_not_depend_on_the_batch(odd_texts):
    whole = features(pa.array(odd_texts))
    for row, text in enumerate(odd_texts):
        alone = features(pa.array([text], pa.string()))
        a, b = whole.first[row:row + 2]
        assert alone.codes.tolist() == whole.codes[a:b].tolist() and alone.codes.max() >= BUCKETS
        assert np.allclose(alone.values, whole.values[a:b])


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    rows = quality_report(spark, root).where("held_out").join(labels, "doc_id").select("quality", "score", "predicted").toPandas()
    assert (rows.quality == rows.predicted).mean() > 0.97
    ranks, good = rows.score.rank(), rows.quality == 1
    assert (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum()) > 0.98


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, text, 0.1, None) for i, text in enumerate(odd_texts)],
                                 "doc_id long, text string, score double, label int")
    labels = spark.createDataFrame([(i, i % 2, 7) for i in range(10)] + [(None, 1, 7), (11, None, 7)], "doc_id long, label int, text int")
    found = score(docs, train(docs, labels, "label"))
    assert found.columns == ["doc_id", "text", "label", "score"]
    assert found.where(F.col("score").between(0, 1)).count() == len(odd_texts)
    assert train(docs, labels.limit(0), "label") is None and train(docs.limit(0), labels, "label") is None
    assert {r.score for r in score(docs, None).collect()} == {0.5}
    assert score(docs.limit(0), train(docs, labels, "label")).collect() == []
