"""Personal data against the plain patterns, and identifiers learnt from context."""

import random
import re
import time

from tessera.llm.personal_data import find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            found.append((kind, *m.span()))
    return found


def base(row):
    return [tuple(s) for s in row["spans"] if s["kind"] != "context"]


def test_patterns_equal_their_plain_form(spark):
    # All addresses and numbers here are made up for the test.
    parts = ["a.b@mail.example.com", "x@y.z_w@v.example", "@", "a@b", "10.0.0.255", "1.2.3.4.5", "0001.2.3.256",
             "4111 1111 1111 1111", "4111-1111--1111 1111", "4111111111111112", "+1 (415) 555-0100", "+1.", "+",
             "+44 20 7946 0958 3", "é", "😀", " ", "  ", "-", ".", "7", "42", "%", "word", "\n", "\t", "ab.cd"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [None, "", "9" * 5000, "a." * 5000, "1 " * 3000 + "@", "+1" + " " * 4000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans", "2 AS base")
    found = {r["doc_id"]: base(r) for r in find_personal_data(docs).collect()}
    assert found == {i: plain_spans(t) for i, t in rows}


def test_a_trusted_context_finds_unseen_identifiers(spark):
    # Made-up members and addresses.
    rows = [(i, f"contact u{i}@mail.example.com about order {i}") for i in range(40)]
    rows += [(100, "please contact agent-77x today"), (101, "see order 4711 and page 12")]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]]
             for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100] == [("context", 15, 24)]
    assert found[101] == []


def test_identifiers_without_digits_and_in_a_row(spark):
    # Made-up members and addresses, none with a digit.
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    rows = [(i, f"contact {name}@mail.example.com about it") for i, name in enumerate(names)]
    rows += [(100, "please contact anna_b today"), (101, "contact zz@mail.example.com agent-77x\n@anna now"),
             (102, "contact +44 20 7946 0958 now"), (103, "snake_case and page 12")]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]]
             for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100] == [("context", 15, 21)]
    assert found[101] == [("email", 8, 27), ("context", 28, 37), ("context", 38, 43)]
    assert found[102] == [("phone", 8, 24)]
    assert found[103] == []


def test_texts_with_very_many_identifiers(spark):
    # Made-up numbers and addresses.
    numbers = " ".join(str(i) for i in range(100_000))
    mails = "\n".join(f"write to u{i}@mail.example" for i in range(30_000))
    rows = [(1, numbers), (2, mails), (3, "write to" + " " * 5000 + "agent-77x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    start = time.monotonic()
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[2]] == [("email", *m.span()) for m in re.finditer(r"\S+@\S+", mails)]
    assert not found[1] and [tuple(s) for s in found[3]] == [("context", 5008, 5017)]
    clean = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert clean[1] == numbers and clean[2] == re.sub(r"\S+@\S+", "[EMAIL]", mails)
    assert time.monotonic() - start < 120


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.example or +1 (415) 555-0100.", "x"), (2, None, None), (2, "plain", "y"),
            (None, "ip 10.1.2.3", "z"), (3, "+1 415 555 0100 end", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = redact(docs)
    assert found.columns == docs.columns
    texts = sorted((r["spans"] or "", r["text"]) for r in found.collect())
    assert texts == [("", None), ("w", "[PHONE] end"), ("x", "mail [EMAIL] or [PHONE]."),
                     ("y", "plain"), ("z", "ip [IP]")]
    assert redact(docs.limit(0)).count() == 0
