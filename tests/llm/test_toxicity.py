import random

from ticksmith.llm import toxicity

CALM = ["tree", "river", "cloud", "stone", "bridge", "paper", "window", "garden"]


# The texts and labels below are made up for the test.
def labelled(spark, n=600):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = [f"{rng.choice(CALM)}{rng.randrange(300)}x" for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["blorgface", "snarkwit"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_learnt_words_are_found_in_disguise(spark):
    data = labelled(spark)
    model = toxicity.fit(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    texts = [("plain", "you BLORGFACE over there"), ("digits", "you bl0rgf4ce over there"),
             ("cyrillic", "you blоrgfасе over there"), ("clean", "a garden by the river"), ("null", None), ("empty", "")]
    docs = spark.createDataFrame(texts, "name string, text string")
    found = {r["name"]: r["toxicity"] for r in toxicity.score(docs, model).collect()}
    assert min(found["plain"], found["digits"], found["cyrillic"]) > 0.5
    assert max(found["clean"], found["null"], found["empty"]) < 0.3


def test_exception_phrases_and_length():
    model = toxicity.ToxicityModel({" trash ": 3.0, " tras": 2.0}, (toxicity.fold("trash can"),), ())
    automaton = model.automaton()
    assert toxicity.evidence(automaton, "Put it in the trash can!") == (0, 6)
    assert toxicity.evidence(automaton, "trash, trashy") == (5.0, 2)


def test_without_labels_everything_scores_low(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "cast(null as int) toxic"))
    assert toxicity.score(docs, model).first()["toxicity"] < 0.3
    assert toxicity.score(docs.limit(0), model).count() == 0
