import hashlib
import random

import numpy as np

from seatwise.llm import suffix_dedup
from seatwise.llm.suffix_dedup import chosen_places, drop_repeated_strings, suffix_dedup_report


def plain_report(docs, length=100):
    first, out = {}, {}
    for i, text in sorted(docs):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for a in range(len(raw) - length + 1):
            if first.setdefault(raw[a:a + length], (i, a)) != (i, a):
                gone[a:a + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_report_equals_plain_strings(spark, save, odd_texts, monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(50, 900))) for _ in range(40)]
    for i in range(8, 40):
        source, at = texts[rng.randrange(40)], rng.randrange(len(texts[i]))
        begin = rng.randrange(len(source))
        texts[i] = texts[i][:at] + source[begin:begin + rng.randrange(60, 300)] + texts[i][at:]
    texts += odd_texts + [texts[3], "x" * 99, "x" * 100, "x" * 101, "ab" * 300]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = list(zip(ids, texts))
    root = save("documents", docs, "doc_id long, text string")
    want = plain_report(docs)
    assert {r[0]: tuple(r[1:]) for r in suffix_dedup_report(spark, root).collect()} == want


def test_chosen_places_hit_every_window():
    values = np.random.default_rng(0).integers(0, 50, 500).astype(np.uint64)
    for window in (1, 2, 7, 500):
        want = sorted({a + i for a in range(501 - window) for i in range(window) if values[a + i] == values[a:a + window].min()})
        assert chosen_places(values, window).tolist() == want


def test_long_texts_are_cut_in_overlapping_blocks(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", 250)
    covered = [range(a, b - 99) for a, b in suffix_dedup._blocks(1003, 99)]
    assert sorted(i for r in covered for i in r) == list(range(904))


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(80))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0), (2, text, 0), (3, None, 0)], "doc_id long, text string, row int")
    rows = drop_repeated_strings(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.row) for r in rows) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, len(text), 0), (3, 0, 0)]
    assert drop_repeated_strings(docs.limit(0)).count() == 0
