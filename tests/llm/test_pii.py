"""Personal data: spans against plain regular expressions, checksums, context. All data are made up."""

from __future__ import annotations

import random
import re

import pytest

from snaptrail.llm.pii import find_personal_data
from tests.llm.rows import ODD_TEXTS, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def found(spark, texts):
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    return [[(x["kind"], x["start"], x["end"]) for x in r["found"]] for r in rows]


def test_base_kinds_match_plain_expressions(spark):
    rng = random.Random(5)
    pieces = ["a.b@c.de", "x@y", "@", ".com", "_d@e.f", "4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "5.6", "+49 (30) 12345-678",
              "+1", " ", "-", "é", "😀", "7", "12", "\n", "a"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(300)] + ODD_TEXTS
    for text, spans in zip(texts, found(spark, texts), strict=True):
        for kind, pattern in PLAIN.items():
            expected = [(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            assert [s for s in spans if s[0] == kind] == expected, (text, kind)
        assert spans == sorted(spans, key=lambda s: s[1])


def test_bank_accounts_need_their_checksum(spark):
    good, bad = "pay DE89 3704 0044 0532 0130 00 now", "pay DE88 3704 0044 0532 0130 00 now"
    first, second = found(spark, [good, bad])
    assert ("iban", 4, 31) in first and not [s for s in second if s[0] == "iban"]


def test_bank_accounts_end_where_their_country_says(spark):
    accounts = ["NO9386011117947", "BE68539007547034", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19",
                "FR1420041010050500013M02606", "MT84MALT011000012345MTLCAST001S"]
    texts = [before + account + after for account in accounts for before in ("", "BE12 ", "AB12 ") for after in ("", " BIC COBADEFFXXX", " 500 EUR", " A 1")]
    for text, spans in zip(texts, found(spark, texts), strict=True):
        start = 5 if text[2:5] == "12 " else 0
        assert [text[a:b] for kind, a, b in spans if kind == "iban"] == [next(x for x in accounts if text.startswith(x, start))], text


def test_weak_kinds_need_context(spark):
    assert found(spark, ["ssn: 078-05-1120", "part 078-05-1120"]) == [[("ssn", 5, 16)], []]


@pytest.mark.parametrize(("long", "spans"), [("1 " * 200_000, 0), ("a" * 300_000, 0), ("1." * 100_000, 25_000), ("a@b.c " * 5_000, 5_000)])
def test_long_texts(spark, long, spans):
    assert len(found(spark, [long])[0]) == spans
