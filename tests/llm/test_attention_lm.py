import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from seatwise.llm import attention_lm
from seatwise.llm.attention_lm import (CLASSES, END, HALF, VOCABULARY, Model, class_shares, leading_rows, learn_all_texts, learn_stream,
                                       lm_score_report, score_texts, subword_classes, train_attention, training_windows)


def small_model(texts, steps, batch):
    """(parameters, classes, rows) learned from random windows of the texts."""
    stream = np.concatenate([np.append(t, END) for t in texts])
    counts = np.bincount(stream, minlength=VOCABULARY)
    neighbours = np.zeros((VOCABULARY, 41), np.float32)
    np.add.at(neighbours, (stream[1:], np.minimum(stream[:-1], 40)), 1)
    classes = subword_classes(counts, neighbours)
    rng = np.random.default_rng(5)
    windows = [stream[rng.integers(0, len(stream) - 2 * HALF, batch)[:, None] + np.arange(2 * HALF + 1)] for _ in range(steps)]
    return train_attention(windows, steps, counts, classes), classes, leading_rows(counts, classes)


def plain_base(docs):
    def tokens(text):
        return re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for i, text in docs if zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    return {i: (len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), n,
                sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens(text))) for i, text in docs}


@pytest.mark.parametrize("frequent", [1 << 17, 5])
def test_base_score_equals_plain_counts(spark, save, odd_texts, monkeypatch, frequent):
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", frequent)
    docs = list(enumerate(odd_texts + ["only here once"] * 3 + ["never seen words"]))
    rows = lm_score_report(spark, save("documents", docs, "doc_id long, text string")).collect()
    want = plain_base(docs)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3]) and r.score < 0


def test_shares_sum_to_one_and_windows_do_not_mix_texts():
    rng = np.random.default_rng(0)
    parameters, classes, rows = small_model([rng.integers(0, 40, 300) for _ in range(5)], steps=20, batch=8)
    assert 0 <= classes.min() and classes.max() < CLASSES
    counts = np.zeros((rows.max() + 1, VOCABULARY))
    counts[:, :40] = rng.integers(0, 9, (len(counts), 40))
    model = Model(parameters, classes, rows, class_shares(classes, counts))
    assert np.allclose(np.bincount(classes, 10.0 ** model.shares[3]), np.bincount(classes) > 0, atol=1e-3)
    texts = [np.append(rng.integers(0, 40, n), END) for n in (0, 1, 15, 16, 31, 32, 33, 47, 48, 49, 200)]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    alone = [score_texts(model, t, np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(score_texts(model, np.concatenate(texts), first), alone, rtol=1e-4)


def test_gradients():
    rng = np.random.default_rng(0)
    parameters, classes, _ = small_model([rng.integers(0, 9, 100)], steps=1, batch=2)
    p = {k: v.astype(np.float64) for k, v in parameters.items()}
    ids, goal, opening = rng.integers(0, 9, (2, 2 * HALF)), rng.integers(0, CLASSES, (2, HALF)), np.array([True, False])
    _, grads = attention_lm._gradients(p, ids, opening, goal)
    for name in ("token", "place", "query", "key", "value", "out", "mixed", "bias"):
        at = (ids[1, 2], *[1] * (p[name].ndim - 1)) if name == "token" else (1,) * p[name].ndim
        values = []
        for step in (1e-4, -1e-4):
            moved = p | {name: p[name].copy()}
            moved[name][at] += step
            values.append(attention_lm._gradients(moved, ids, opening, goal)[0])
        assert (values[0] - values[1]) / 2e-4 == pytest.approx(grads[name][at], abs=1e-5)


def test_windows_come_from_every_place_of_all_texts(spark):
    texts = [[5] * 9000 + [6] * 9000, [7] * 3000, *[[8] * 3000] * 4, []]
    known = spark.createDataFrame(list(enumerate(texts)), "row long, ids array<int>")
    for share in (1.0, 0.1):
        windows = np.concatenate([np.frombuffer(r.windows, np.uint16).reshape(-1, 2 * HALF + 1) for r in training_windows(known, share).collect()])
        drawn = np.bincount(windows[:, HALF + 1], minlength=9)[5:9]
        assert drawn == pytest.approx(np.array([9000, 9000, 3000, 12000]) * share, rel=0.15)


def test_every_learning_text_reaches_the_attention_layer(spark, save, monkeypatch):
    found = {}

    def look(batches, steps, counts, classes):
        found.update(seen=set(np.unique(np.concatenate(list(batches))).tolist()), counted=set(np.flatnonzero(counts).tolist()))
        return train_attention([], 0, counts, classes)

    monkeypatch.setattr(attention_lm, "train_attention", look)
    text = "the same again " * 1500 + "zebra quartz"
    lm_score_report(spark, save("documents", [(i, text) for i in range(4)], "doc_id long, text string")).collect()
    assert found["seen"] == found["counted"] and len(found["seen"]) > 5


def test_every_subword_is_learned_from_once(monkeypatch):
    texts, goals = [[5] * 9001, [6] * 40, [], [7] * 3000], np.zeros(CLASSES, int)
    classes = np.arange(VOCABULARY) % CLASSES
    parameters = train_attention([], 0, np.ones(VOCABULARY), classes)
    gradients = attention_lm._layer_gradients

    def look(p, ids, opening, targets):
        goals[:] += np.bincount(targets.ravel(), minlength=CLASSES)
        return gradients(p, ids, opening, targets)

    monkeypatch.setattr(attention_lm, "_layer_gradients", look)
    streams = [np.array([*text, END]) for text in texts]
    read, windows = learn_stream({k: v.copy() for k, v in parameters.items()}, np.arange(VOCABULARY), classes, streams)
    assert goals[5:8].tolist() == [9001, 40, 3000]
    assert windows == sum(-(-len(s) // HALF) for s in streams) and read.sum() == windows * 2 * HALF


def test_texts_beyond_the_first_windows_change_the_model(spark):
    texts = [[5, 6] * 3000, [7, 8] * 3000, [9] * 3000, []]
    known = spark.createDataFrame([(text,) for text in texts], "ids array<int>").repartition(3)
    counts = np.bincount(np.concatenate([*texts, [END]]).astype(int), minlength=VOCABULARY)
    classes = np.arange(VOCABULARY) % CLASSES
    start = train_attention([], 0, counts, classes)
    learned = learn_all_texts(known, start, counts, classes)
    assert {name: v.shape for name, v in learned.items()} == {name: v.shape for name, v in start.items()}
    changed = np.flatnonzero((learned["token"] != start["token"]).any(axis=1))
    assert set(changed) == {5, 6, 7, 8, 9, END}
    ids, goals = np.tile([7, 8], (4, HALF)), np.tile(classes[[7, 8]], (4, HALF // 2))
    before, after = (attention_lm._gradients(p, ids, np.zeros(4, bool), goals)[0] for p in (start, learned))
    assert after < before
    unchanged = learn_all_texts(known.limit(0), start, counts, classes)
    assert all((unchanged[name] == start[name]).all() for name in start)


def test_long_white_space_is_encoded(spark, tokenizer_dir):
    texts = [" " * 1_500_000, "a" + "\n" * 1_200_000 + "b", "one  two\n\n three"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    ids = [row.ids for row in attention_lm.add_subwords(docs, f"{tokenizer_dir}/{attention_lm.RANKS_FILE}").select("ids").collect()]
    assert all(ids) and len(ids[2]) < 9
