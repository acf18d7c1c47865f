"""Columns that happen to be named like an operator's helper columns come back as they were."""

import pytest

from seatwise.llm.decontamination import drop_contaminated
from seatwise.llm.language_id import keep_identified
from seatwise.llm.line_dedup import drop_repeated_lines
from seatwise.llm.passage_dedup import drop_repeated_passages
from seatwise.llm.suffix_dedup import drop_repeated_strings

NAMES = ["_row", "_searched", "_EDGES", "_whole", "_spans", "_lines", "_text", "_found", "_lang", "_score", "_matches", "_words"]


@pytest.fixture(scope="module")
def docs(spark):
    line = " ".join(f"word{i * i % 89}" for i in range(60))
    rows = [(i, text, "en", *(f"{name}{i}" for name in NAMES)) for i, text in enumerate([line, line + "\nits own end", "quite another text"])]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", *NAMES])


@pytest.mark.parametrize("operator", [drop_repeated_strings, drop_repeated_passages, drop_repeated_lines, keep_identified])
def test_other_columns_stay(docs, operator):
    found = sorted(operator(docs).collect(), key=lambda r: r.doc_id)
    assert [[r[name] for name in NAMES] for r in found] == [[f"{name}{i}" for name in NAMES] for i in range(3)]
    if operator is not keep_identified:
        assert [len(r.text) for r in found][0] > len(found[1].text) > 0


def test_decontamination_keeps_other_columns(spark, docs):
    items = spark.createDataFrame([(1, "its own end word1 word4 quite another text of ten words")], ["item_id", "text"])
    assert sorted(drop_contaminated(docs, items).collect()) == sorted(docs.collect())
