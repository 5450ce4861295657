import re

import pytest
from pyspark.sql import functions as F

from ticksmith.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), rank, m.end()) for rank, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return sorted(spans)


# Invented identifiers, some of them broken on purpose.
TEXTS = [None, "", "no data", "x@y.zz_a@b.c, a..b@c-d.e.f. é𝒳 me@here.org", "a@b@c.d", "@b.c a@.c a@b..c", "a@b.c." * 5,
         "1.2.3.4.5.6.7.8 999.1.1.1 0.0.0.255 00001.2.3.0255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112",
         "4111111111111111  5500 0000 0000 0004 - 12", "+1 (555) 555-5036 and +49 (0) 30 1234567. +1+2222222222",
         "+1          2", "7" * 5000, "a" * 5000 + "@", "1.1.1.1" * 50, "9 " * 3000, "a.b" * 3000 + "@x.y"]


def test_known_kinds_equal_plain_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("base", F.lit(1))
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in pii.known(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i] == plain(text), (text or "")[:60]


def test_contexts_of_known_data_reveal_unknown_data(spark):
    rows = [(i, f"write to contact: user{i}@mail{i}.example.org today") for i in range(20)]
    rows += [(50, "write to contact: user7@localhost1 today"), (51, "room number user7 is free"), (52, None)]
    found = {r["doc_id"]: r for r in pii.identify(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", pii.written("spans").alias("spans")).collect()}
    assert found[3]["spans"] == "email:18:41" and found[50]["spans"] == "id:18:34" and found[51]["spans"] == found[52]["spans"] == ""


def test_identifiers_of_a_new_shape_are_found_by_their_context(spark):
    # Invented addresses, account numbers and logins.
    names = [a + b for a in ("ann", "bob", "eve", "kim", "lou") for b in ("berg", "dale", "ford", "wood")]
    rows = [(i, f"please  write\n\nto contact: {name}@mail.example.org today") for i, name in enumerate(names)]
    rows += [(i + 20, f"log in with user={name}@mail.example.org now") for i, name in enumerate(names)]
    rows += [(50, "é𝒳  write to contact: DE89-3704/X today"), (51, "write to\n contact: maryjane, or not"), (52, "so user=maryjane."),
             (53, "the maryjane of DE89-3704/X is free to write to all")]
    found = {r["doc_id"]: r["spans"] for r in pii.identify(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", pii.written("spans").alias("spans")).collect()}
    assert [found[i] for i in range(50, 54)] == ["id:22:33", "id:19:27", "id:8:16", ""]
    assert all(found[i].startswith("email:") and "id:" not in found[i] for i in range(40))


def test_numbers_that_fail_a_check_are_found_by_their_context(spark):
    rows = [(i, f"server at 10.0.{i}.1 runs") for i in range(20)] + [(50, "server at 10.0.999.1 runs"), (51, "give 10.0.999.1 up")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.identify(docs)
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", pii.written("spans").alias("s")).collect()}
    assert spans[50] == "id:10:20" and spans[51] == ""
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs, found).collect()}
    assert clean[0] == "server at [IP] runs" and clean[50] == "server at [ID] runs" and clean[51] == rows[-1][1]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_redaction_keeps_every_row(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    found = pii.identify(docs)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    wrong = [r["doc_id"] for r in found.collect() if [tuple(s) for s in r["base"]] != plain(texts[r["doc_id"]])]
    assert not wrong and pii.redact(docs, found).count() == docs.count()
