import math
import random

from ticksmith.llm import vector_search


def test_best_vectors_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = random.Random(4)
    rows = [(i, [rng.choice([rng.uniform(-1, 1), 0.5, -0.015]) for _ in range(20)]) for i in range(300)]
    rows += [(i + 300, v) for i, v in rows[:40]]
    odd = [(900, None), (920, [None] * 20), (940, [float("nan")] * 20), (960, [float("inf")] + [0.0] * 19), (980, [1.5] * 12)]
    vectors = vector_search.quantize(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), 9).orderBy("query_id", "rank").collect()
    whole = {i: [math.floor(64 * x) for x in v] + [0] * (20 - len(v)) for i, v in rows + odd[-1:]}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:9]
        own = [(r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q]
        assert own == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (20, [-1.0])], "vec_id long, embedding array<float>")
    vectors = vector_search.quantize(rows)
    assert vector_search.search(vectors, vectors.where("vec_id % 20 = 0")).count() == 4
    assert vector_search.search(vectors.limit(0), vectors.limit(0)).count() == 0
