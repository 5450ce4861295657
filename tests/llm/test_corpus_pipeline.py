import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, spans string, size string, doc string, name string, copies string")
WORDS = {"en": "the house and water with some people who often think about their long way home".split(),
         "de": "das Haus und Wasser mit einigen Leuten die oft nachdenken über ihren langen Weg zurück".split()}


def text(lang, seed, n=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", str(seed)]) for _ in range(n))


def row(doc_id, body, lang=None, source="web"):
    return (doc_id, body, lang, source, len(body or ""), "s", "p", "z", "d", "n", "c")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with missing values, repeated rows and columns named like the operators' own."""
    rows = [row(i, text(lang, i), lang, "web" if i % 3 else None) for i in range(1, 41) for lang in [("en", "de")[i % 2]]]
    rows += [rows[4], rows[4], row(7, text("en", 700), "en"), row(None, text("en", 800)), row(None, text("en", 800)),
             row(50, None), row(51, ""), row(52, "12 34"), row(53, text("en", 2)), row(54, text("de", 5, 30_000)),
             row(None, "mail me at someone@example.org or at " + text("en", 900), "en", None)]
    return spark.createDataFrame(rows, SCHEMA)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_language_stage_drops_only_texts_without_a_language(spark, docs):
    kept = pipeline.identify_language(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert [r[:2] + r[3:] for r in rows(kept)] == [r[:2] + r[3:] for r in rows(docs.where("text rlike '[a-z]'"))]
    assert kept.where("lang IS NULL").isEmpty()


def test_one_document_of_each_group_stays(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {r[:2] for r in rows(docs)} - {(53, text("en", 2))}
    assert sorted((r[:2] for r in rows(kept)), key=repr) == sorted(expected, key=repr)


def test_personal_data_is_replaced_in_every_row(spark, docs):
    cleaned = rows(pipeline.redact_personal_data(spark, docs, ""))
    assert len(cleaned) == docs.count() and not [r for r in cleaned if "@" in (r[1] or "")]
    assert [r[1] for r in cleaned if "EMAIL" in (r[1] or "")][0].startswith("mail me at [EMAIL] or at ")


def test_mixed_rows_are_rows_of_the_input(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(rows(mixed)) <= set(rows(docs))
    assert max(rows(mixed).count(r) / rows(docs).count(r) for r in set(rows(mixed))) <= 2


def test_packing_loses_no_word(spark, docs):
    packed = pipeline.pack_sequences(spark, docs, "").collect()
    words = sorted(w for r in packed for w in r["text"].split())
    assert words == sorted(w for r in docs.collect() for w in (r["text"] or "").split())
    assert max(r["n_words"] for r in packed) <= 2048


def test_stages_take_empty_tables(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").isEmpty()


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() > 0
