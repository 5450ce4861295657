import random

from ticksmith.llm import importance


def test_texts_like_the_target_are_drawn_first(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["tree", "river", "stone"] if i % 3 else ["buy", "win", "now"], k=40))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    target = docs.where("doc_id % 3 > 0 AND doc_id < 60").select("text")
    drawn = {r["doc_id"] for r in importance.resample(docs, target, 0.6).collect()}
    assert len(drawn) == 181 and all(i % 3 for i in drawn - {900})
    assert importance.resample(docs.limit(0), target, 0.5).count() == 0


def test_top_k_with_ties(spark):
    rows = spark.createDataFrame([(i, float(i // 7 % 5)) for i in range(100)], "k long, v double")
    for k in (0, 1, 13, 99, 200):
        best = sorted(((-float(i // 7 % 5), i) for i in range(100)))[:k]
        assert {r["k"] for r in importance.top_k(rows, "v", "k", k, small=5).collect()} == {i for _, i in best}
