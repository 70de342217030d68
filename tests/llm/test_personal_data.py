"""Personal data against the same rules written with Python's re; all data is made up for the test."""

import hashlib
import random
import re

from tickframe.llm.personal_data import document_personal_data, redact, with_personal_spans


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    count = lambda m: len(re.sub("[^0-9]", "", m))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


def test_base_kinds_equal_the_rules(spark):
    rng = random.Random(8)
    parts = [
        "a@b.c", "x.y_z@mail.example.org", "@", ".", "..", "-", " ", "_", "+1 (619) 555-0053", "+49", "10.0.0.1", "256.1.1.1",
        "001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "5500005555555559", "1", "23", "0" * 13,
        "é", "😀", "word", "\x01", "!", "\n", "%", "ab", "3.4",
    ]
    texts = [None, "", "1 " * 30_000, "9" * 50_000, "a" * 50_000 + "@", "a@b" + ".c" * 5_000, "+" + "(" * 50_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = with_personal_spans(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = [(s.kind, s.start, s.end) for s in r.spans if s.kind in ("email", "ip", "card", "phone")]
        assert got == expected(texts[r.doc.doc_id] or ""), texts[r.doc.doc_id]


def test_checksums_and_context(spark):
    texts = {
        "IBAN GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "IBAN GB82 WEST 1234 5698 7654 33 today": [],
        "please call 619 555-0053": ["tel"],
        "part 619 555-0053": [],
        'TOKEN = "1beb58b8af68854f0e01b4ad40cdbb6a"': ["secret"],
        "api_key: Ab3-defghijklmn": ["secret"],
        "password=short1 token: internationally tokens=abcdefgh12345678": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in with_personal_spans(docs).collect():
        assert [s.kind for s in r.spans] == texts[r.text]


def test_texts_with_very_many_matches(spark):
    rng = random.Random(3)
    parts = ["10.0.0.1", "é a@b.co", "300.1.1.1", "call 619 555-0053", "+1 619 555 0053", "4111 1111 1111 1111", "tel 619.555.0053"]
    text = "\n".join(rng.choices(parts, k=60_000))
    docs = spark.createDataFrame([(text,), ("10.0.0.1 " * 200_000,)], "text string")
    mixed, log = with_personal_spans(docs).collect()
    assert len(log.spans) == 200_000 and (log.spans[-1].start, log.spans[-1].end) == (1_799_991, 1_799_999)
    base = [(s.kind, s.start, s.end) for s in mixed.spans if s.kind in ("email", "ip", "card", "phone")]
    assert base == expected(text)
    taken = bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)
    local = [(m.start(), m.end()) for m in re.finditer(r"(?<![0-9+().-])[0-9]{3}[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9-])", text)]
    assert [(s.start, s.end) for s in mixed.spans if s.kind == "tel"] == [(a, b) for a, b in local if not any(taken[a:b])]

    out, at = [], 0
    for start, end, kind in sorted((s.start, s.end, s.kind) for s in mixed.spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    hidden = redact(docs).collect()
    assert hidden[0].text == "".join(out) + text[at:]
    assert hidden[1].text == "<ip> " * 200_000


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "é mail a@b.co, card 4111 1111 1111 1111.", 5), (2, "clean", None), (3, None, 1), (None, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = redact(docs)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, "é mail <email>, card <card>.", 5), *rows[1:]]
    assert redact(docs.limit(0)).count() == 0


def test_digest_of_every_document(spark, tmp_path):
    texts = ["a@b.co 10.0.0.1 call +1 (619) 555-0053", None, "clean", "4111 1111 1111 1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = expected(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        r, kinds = got[i], [k for k, *_ in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]
        assert (r.base_sha256, r.spans) == (hashlib.sha256(listed.encode()).hexdigest(), listed)
