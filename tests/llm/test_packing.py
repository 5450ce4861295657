import random
from collections import Counter

from ticksmith.llm import packing, queries


def test_every_word_is_packed_once_without_conflicts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.choice([1, 5, 30, 250]))), rng.choice(["a", "a", "b", None]))
            for i in range(300)]
    rows += [(i + 300, t, s) for i, t, s in rows[:50]] + [(900, None, "a"), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packs = packing.pack(docs, capacity=100, per_source=2).collect()
    texts, sources = {i: t for i, t, _ in rows}, {i: s for i, _, s in rows}
    assert Counter(w for p in packs for w in p["text"].split()) == Counter(w for t in texts.values() for w in (t or "").split())
    assert {i for p in packs for i in p["doc_ids"]} == set(texts)
    for p in packs:
        assert p["n_words"] == len(p["text"].split()) <= 100
        assert max(Counter(sources[i] for i in p["doc_ids"]).values()) <= 2
        assert len({texts[i] or "" for i in p["doc_ids"]}) == len(p["doc_ids"])
    assert packing.pack(docs.limit(0)).count() == 0


def test_the_tightest_bin_without_conflict_is_chosen():
    items = [(8, 0, 0), (7, 1, 1), (2, 2, 0), (1, 0, 2)]
    assert packing.best_fit(items, 10, 1) == [[0], [1, 2, 3]]


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"w{k}" for k in range(60)]
    near = [" ".join(words), " ".join([*words[:-1], "other"]), "  ".join(words), " ".join(words).upper()]
    rows = [(i, t, f"s{i}") for i, t in enumerate(near)] + [(None, " ".join([*words, "more"]), "s4"), (1, "quite different", "s5"),
                                                            (6, " ", "s6"), (7, " ", "s7")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    packs = [r["text"] for r in queries.packed_documents(spark, str(tmp_path)).collect()]
    assert len(packs) == 5 and all(p.lower().count("w0 ") == 1 for p in packs)
