import itertools
import random

import numpy as np
import xxhash

from seatwise.llm.simhash import drop_near_copies, fingerprint, fingerprint_links, near_codewords, simhash_report


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r " else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_report_equals_all_pairs(spark, save, odd_texts):
    root = save("documents", [(i + 3, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash_report(spark, root).collect()}
    prints = {i + 3: plain_fingerprint(t) for i, t in enumerate(odd_texts)}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == components(prints, links)


def test_words_across_pieces(monkeypatch):
    text = " ".join(f"w{i % 57}" for i in range(3000))
    want = fingerprint(text.encode())
    monkeypatch.setattr("seatwise.llm.simhash._PIECE", 100)
    assert fingerprint(text.encode()) == want == plain_fingerprint(text)


def test_neighbours_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    for bit in range(23):
        a, b = near_codewords(words), near_codewords(words ^ (1 << bit))
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).all()


def test_every_link_within_two_bits_is_found(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in values for _ in range(6)]
    values += [v ^ 7 << rng.randrange(60) for v in values[:40]]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    found = {(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long")).collect()}
    assert found == {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_one_of_each_group_stays(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)] + [(None, "a", "x"), (3, "a", "x")],
                                 "doc_id long, text string, component_id string")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id if r.doc_id is not None else -1) for r in kept.collect())
    assert len(ids) == len(set(ids)) and 7 not in ids and 6 in ids and -1 in ids
    assert drop_near_copies(docs.limit(0)).count() == 0
