"""Addresses, card and phone numbers here are made up for the test."""

import hashlib
import re

import pytest

from seatwise.llm.personal_data import luhn, mod97, personal_data_report, text_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), list(PATTERNS).index(kind), kind, m.end()))
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


TEXTS = [
    None, "", "no data", "mail a.b@x.example.org, c@d@e.fr @ .@a.b x@y..z", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 1.2.3",
    "card 4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 5", "+49 (30) 1234-5678. +1 2 +123456789012345678 ++12345678 9",
    "é日 +44 20 7946 0958 è@x.de 10.0.0.1", "1" * 3000 + "." + "2" * 3000, "a@b.c" * 50, "IBAN GB82 WEST 1234 5698 7654 32 end",
    "ssn 123-45-6789", "123-45-6789",
]


def test_spans_equal_plain_patterns(spark, save):
    root = save("documents", list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data_report(spark, root).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = plain_spans(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [s for s in rows[i].spans.split(",") if s and s.split(":")[0] in PATTERNS] == want
        assert rows[i].n_email == sum(s.startswith("email") for s in want)


def test_checksums_and_context_decide_the_other_kinds():
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert [s[0] for s in text_spans(TEXTS[10])] == ["iban"]
    assert [s[0] for s in text_spans(TEXTS[11])] == ["ssn"]
    assert text_spans(TEXTS[12]) == []
    card = "4111 1111 1111 1111"
    assert text_spans(f"my credit card {card}")[0][3] > text_spans(card)[0][3] == pytest.approx(0.8)


def test_ibans_end_before_other_capitals_and_digits():
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, want in [(f"{german} EUR 500", [german]), ("DE89370400440532013000 A new account", ["DE89370400440532013000"]),
                       (f"AB12 {german} {british} 7", [german, british]), (f"{german}1", [])]:
        assert [text[a:b] for kind, a, b, _ in text_spans(text) if kind == "iban"] == want
