import random
from collections import Counter

import numpy as np

from ticksmith.llm import mixing


def test_targets_meet_the_total_and_the_caps():
    sizes = np.array([100, 10, 50, 0, 30.0])
    got = mixing.targets(sizes, np.array([5, 2, 1, 5, 2.0]), 285)
    assert abs(got.sum() - 285) < 1e-6 and (got <= 2 * sizes + 1e-9).all()
    open_ = got < 2 * sizes - 1e-6
    assert np.allclose((got / np.array([5, 2, 1, 5, 2.0]))[open_], (got / np.array([5, 2, 1, 5, 2.0]))[open_][0])


def test_quotas_are_dealt_out_exactly():
    dealt = mixing.split_quotas(np.array([17, 0, 5, 200]), 7, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [17, 0, 5, 200] and np.ptp(dealt.sum(axis=1)) <= 2


def dealt(docs, mix):
    return sorted((r["id"], c["copy"], c["shard"]) for r in mixing.place(docs, mix).select("doc.doc_id", "copies").toDF(
        "id", "copies").collect() for c in r["copies"])


def test_mix_follows_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", None]), rng.choice([0, 5, 90, 300]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, copies string")
    mix = mixing.plan(docs, shard_size=50_000)
    copies = dealt(docs, mix)
    assert copies == dealt(docs, mixing.plan(docs, shard_size=50_000)) and len({(i, c) for i, c, _ in copies}) == len(copies)
    taken, source, size = {}, {i: s for i, s, *_ in rows}, {r[0]: r[2] for r in rows}
    for doc, copy, _ in copies:
        assert copy in (1, 2)
        taken[source[doc]] = taken.get(source[doc], 0) + size[doc]
    seen = mixing.place(docs, mix).select("doc.source", "source_size", "target").distinct().collect()
    assert len(seen) == 5 and abs(sum(r["target"] for r in seen) - 1.5 * sum(size.values())) < 1e-3
    for r in seen:
        assert abs(taken[r["source"]] - r["target"]) <= 300
        assert r["source_size"] == sum(size[i] for i in source if source[i] == r["source"])
    shards = Counter()
    for doc, _, shard in copies:
        shards[shard] += size[doc]
    assert len(shards) > 5 and max(shards.values()) < 2 * min(shards.values())
    mixed = mixing.deal(docs, mix)
    assert mixed.columns == docs.columns and Counter(r["doc_id"] for r in mixed.collect()) == Counter(i for i, *_ in copies)


def test_rows_with_equal_keys_enter_together_and_none_exceeds_two_copies(spark):
    rows = [(i // 2, "a", 10) for i in range(400)] + [(None, "b", 10)] * 5 + [(i, "b", 10) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.place(docs, mixing.plan(docs)).selectExpr("doc.doc_id", "doc.source", "size(copies) n").collect()
    assert len(found) == len(rows) and {r["n"] for r in found} <= {0, 1, 2}
    assert len({(r["doc_id"], r["source"]) for r in found}) == len({tuple(r) for r in found})


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    mix = mixing.plan(docs)
    assert mixing.place(docs, mix).count() == mixing.deal(docs, mix).count() == 0
