import random
import re
from itertools import combinations

import numpy as np
import pytest

from ticksmith.llm import sketch_join


def shingles(value):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", value or "")]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(i for i in sets if sets[i]), 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def corpus(seed):
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(60)]
    rows = [None, "", " \n", "one", "One", "a b c d", "a b c d e", "A b c d e"]
    for size in (3, 6, 12, 30, 64, 70, 130, 260, 700):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 20)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            rows.append(" ".join(words[:len(words) - rng.randrange(1 + size // 8)]))
        rows += [" ".join(passage + base), rows[-1]]
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "id")
    found = sketch_join.similar_groups(docs.selectExpr("*", "'x' doc", "1 n"), "id").collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows)


def test_chunks_of_large_groups_meet(spark, monkeypatch):
    monkeypatch.setattr(sketch_join, "CHUNK", 3)
    rows = corpus(4)
    found = sketch_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows)


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(2)
    for size in (5, 60, 500, 9000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 9:], rng.integers(0, 2**63, size // 9).astype(np.uint64)]))
        x, y = sketch_join.sketch(a), sketch_join.sketch(b)
        length = min(len(x), len(y))
        apart = np.bitwise_count(sketch_join._fold(x, length) ^ sketch_join._fold(y, length)).sum()
        assert apart <= len(np.setxor1d(a, b))


def test_empty_table(spark):
    assert sketch_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
