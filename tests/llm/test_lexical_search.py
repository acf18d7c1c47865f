"""Ranked search against a plain scoring of every item and document."""

import heapq
import math
import re
from collections import Counter

from seatwise.llm.lexical_search import search, search_report, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_search(docs, items, k):
    counts = [(name, found) for name, text in docs if name is not None and (found := terms(text))]
    size, length = len(counts), sum(found.total() for _, found in counts)
    holding = Counter(term for _, found in counts for term in found)
    rows = []
    for item, text in items:
        scores = []
        for name, found in counts:
            spread = 100 - 75 + 75 * found.total() * size // length
            score = sum(n * math.floor(1000 * math.log((2 * size + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * found[term] // (1000 * found[term] + 8 * spread))
                        for term, n in terms(text).items() if term in found)
            if score:
                scores.append((-score, name))
        rows += [(item, rank, name, -score) for rank, (score, name) in enumerate(heapq.nsmallest(k, scores), 1)]
    return sorted(rows)


def test_matches_plain_search(spark, save, odd_texts):
    docs = [(i, text, "x") for i, text in enumerate(odd_texts * 3)] + [(None, "word1 word1", "x")]
    docs += [(100 + i, "rare WORD1 und ünï", "x") for i in range(30)]
    # An item with 3000 equal terms has weights of more than one digit.
    items = [(1, "Word1 one TWO one"), (2, None), (3, "..."), (4, "rare " * 3000 + "cödé 日本"), (5, "absent"), (6, "word1 " * 40)]
    root = save("documents", docs, "doc_id long, text string, rank string")
    save("benchmark", items, "item_id long, text string")
    found = sorted(tuple(r) for r in search_report(spark, root).collect())
    assert found == plain_search([d[:2] for d in docs], items, 10)


def test_ids_of_any_type_and_repeated_items(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "one two"), ("c", "one"), ("d", "three")], "name string, body string")
    items = spark.createDataFrame([("q", "one"), ("q", "one"), ("q", "two"), (None, "one")], "id string, body string")
    found = search(docs, items, 2, "name", "body", "id", "body").collect()
    assert [tuple(r)[:3] for r in found] == [("q", 1, "a"), ("q", 2, "b")]


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(200)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i % 7} w{i % 2}") for i in range(20)], "item_id long, text string")
    whole = sorted(search(docs, items).collect())
    monkeypatch.setattr("seatwise.llm.lexical_search.ITEM_BYTES", 40)
    monkeypatch.setattr("seatwise.llm.lexical_search.WEIGHTS", 6)
    assert sorted(search(docs, items).collect()) == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == [] == search(docs, items.limit(0)).collect()


def test_long_texts_are_counted_whole(monkeypatch):
    monkeypatch.setattr("seatwise.llm.lexical_search._PIECE", 5)
    text = "One two, three-four ÜÜ one " * 20
    assert {t.decode(): n for t, n in term_counts(text.encode()).items()} == terms(text)
