import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from ticksmith.llm import simhash


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(prints, distance=2):
    """The smallest key reachable by fingerprints that differ in few bits, by comparing all pairs."""
    names = {k: k for k, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= distance and names[b] < names[a]:
                    names[a], changed = names[b], True
    return names


def texts():
    draw = random.Random(5)
    made = [None, "", " \t\n", "One", "one two", "ONE\x0btwo", "É É é", "a\x1cb c d e"]
    for _ in range(15):
        words = [draw.choice("red green blue grey pink gold".split()) + str(draw.randrange(50)) for _ in range(300)]
        made += [" ".join(words), "  ".join(words).upper(), " ".join(words[:150] + ["new"] + words[151:])]
    return made


def test_fingerprints_and_groups_equal_a_plain_comparison(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, fingerprint string")
    found = simhash.near_groups(docs).collect()
    assert len(found) == len(rows) + 1
    want = roots([(i, plain(t)) for i, t, _ in rows])
    for r in found:
        assert r["fingerprint"] == f"{plain(rows[r['doc_id']][1]):016x}" and r["component_id"] == want[r["doc_id"]]


@pytest.mark.parametrize("distance", [2, 4])
def test_links_join_whatever_few_bits_tell_apart(spark, distance):
    draw = random.Random(3)
    prints = [0, 1, 7, 1 << 63]
    for _ in range(12):
        prints.append(draw.getrandbits(64))
        for flips in (1, 2, 3, 4, 5):
            prints.append(prints[-1] ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = simhash.components(simhash.links(rows, distance)).collect()
    want = roots([(p, p & (1 << 64) - 1) for p in signed], distance)
    assert {r["node"]: r["root"] for r in found} == {a: b for a, b in want.items() if list(want.values()).count(b) > 1}


def test_very_long_texts_are_read_in_pieces():
    text = " ".join(f"Word{i % 977}" for i in range(400_000))
    assert simhash.fingerprint(text.encode()) == plain(text)
    assert simhash.fingerprint(b"x" * 5_000_000) == xxhash.xxh64_intdigest(b"x" * 5_000_000, 42)


def test_empty_tables_and_null_keys(spark):
    assert simhash.near_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(None, "same words here"), (7, "Same words here"), (None, "other text")], "doc_id long, text string")
    assert sorted(str(r["component_id"]) for r in simhash.near_groups(rows).select(F.col("component_id")).collect()) == ["7", "7", "None"]
