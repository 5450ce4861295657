import random

from ticksmith.llm import language_id

SOUNDS = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["éu", "oix", "eau", "çon"]}


def sentence(lang, rng, words=12):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    rows = [(i, sentence(lang, rng), lang) for i, lang in enumerate(list(SOUNDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 5 > 0"))
    found = language_id.identify(docs.where("doc_id % 5 = 0").withColumnRenamed("lang", "score"), model).collect()
    truth = {i: lang for i, _, lang in rows}
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in found) >= 0.95 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, "ab ab", "x"), (2, None, None), (3, "", "x"), (4, "12 ... !", "y"), (5, "ba" * 300_000, "y")],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert [found[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3
    assert found[2]["score"] == 0 and found[5]["lang_pred"] == "y"


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string").selectExpr("*", "cast(null as string) lang")
    model = language_id.fit(docs)
    assert [r["lang_pred"] for r in language_id.identify(docs, model).collect()] == ["und"]
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_long_texts_are_scored_whole(monkeypatch, spark):
    docs = spark.createDataFrame([("katomi " * 50, "aa"), ("schungeit " * 50, "bb")], "text string, lang string")
    model = language_id.fit(docs)
    text = "katomi " * 40 + "schungeit " * 60
    whole = language_id.predict(model, [text])
    monkeypatch.setattr(language_id, "PIECE_CHARS", 70)
    assert language_id.predict(model, [text])[0] == whole[0] == ["bb"]


def test_a_filter_on_the_language_predicts_once(capsys, spark):
    docs = spark.createDataFrame([("katomi " * 5, "aa"), ("schungeit " * 5, "bb"), (None, "bb")], "text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs)).where("lang_pred != 'und' AND score >= 0.5")
    assert sorted(r["lang_pred"] for r in found.collect()) == ["aa", "bb"]
    found.explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
