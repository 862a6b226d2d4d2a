import hashlib
import re

from hourweave.llm.personal_data import KINDS, document_personal_data, find_personal_data, strict_places
from hourweave.sources.tables import read_table


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def plain(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, test) in zip(KINDS, rules) for m in re.finditer(p, text) if test(m[0])]


# All personal data below are made up for the tests.
ODD = [
    "a@b.c@d.e", "@a.b@c.d", "x@y@w.v z@q", "a..b%@c-d.e-f.", "@@a.b", "é@é.é b@c.d", "1.2.3.4.5.6.7.8", "256.1.1.1 0001.02.3.255", "1.2.3 4.5.6.7",
    "4111 1111-1111 1111", "4111111111111112 4111  111111111111", "+1 (555) 555-0100", "++1 555 555 0100.", "+1+2 345 678 901", "1" * 5000, "a" * 5000 + "@",
]


def test_strict_patterns():
    for text in ODD + [" ".join(ODD), ",".join(ODD)]:
        data = text.encode()
        found = [f"{KINDS[k - 1]}:{len(data[:a].decode())}:{len(data[:b].decode())}" for k, a, b in strict_places(data)]
        assert found == plain(text), text


def test_repetitions_take_the_label_of_a_strict_match(spark):
    phones = [(i, f"call +1 (555) 555-01{i:02} or again +1 (555) 555-01{i:02} today") for i in range(10, 60)]
    rows = phones + [(100, "call +1 (555) 555-0199 now, I said (555) 555-0199"), (101, None), (102, ""), (103, "order 1234567 of 7654321"), (101, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, found string")
    found = {r.doc_id: [(p.kind, p.start, p.strict) for p in r.found] for r in find_personal_data(table).collect()}
    assert found[100] == [("phone", 5, True), ("phone", 35, False)]
    assert found[101] == found[102] == found[103] == []
    assert find_personal_data(table.limit(0)).count() == 0


def test_whole_table(spark, odd):
    texts = dict(read_table(spark, odd, "documents", ["doc_id", "text"]).collect())
    rows = document_personal_data(spark, odd).collect()
    assert len(rows) == read_table(spark, odd, "documents").count()
    for r in rows:
        spans = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in KINDS]
        assert set(spans) <= set(r.spans.split(",") if r.spans else [])
    extra = sum(len(r.spans.split(",")) for r in rows if r.spans) - sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows)
    assert extra < 20
