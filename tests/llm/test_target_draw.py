import hashlib
import math
import random
import re
import zlib

import pytest

from ticksmith.llm import target_draw

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1)]


def plain(docs, target, width, percent=10, least=20):
    """The whole draw by the definition, document by document."""
    def totals(texts):
        count = [0] * 10000
        for t in texts:
            for f in features(t, width)[1]:
                count[zlib.crc32(f.encode()) % 10000] += 1
        return count

    raw, aim = totals(t for _, t in docs), totals(target)
    gain = [math.floor(1000 * math.log((t + 1) * (sum(raw) + 10000) / ((s + 1) * (sum(aim) + 10000))))
            for s, t in zip(raw, aim, strict=True)]
    rows, fit = {}, []
    for key, text in docs:
        words, own = features(text, width)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = (len(own), weight, score, None)
        if len(words) >= least:
            fit.append((-score, key))
    for rank, (_, key) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        rows[key] = rows[key][:3] + (rank,)
    return rows


def texts():
    draw = random.Random(2)
    vocabulary = ["Über", "naïve", "x2", "the", "of", "and"] + [f"w{i}" for i in range(200)]
    made = [None, "", "...", "ONE", "one-two  three", "a\x00b\x7fc", "long" * 50 + " tail"]
    return made + [", ".join(draw.choices(vocabulary[:6] if i % 3 else vocabulary, k=draw.randrange(10, 60))) for i in range(150)]


@pytest.mark.parametrize("width", [1, 2])
def test_draw_equals_a_plain_pass(spark, width):
    docs, target = list(enumerate(texts())), ["the of and w7 w8", None, "the über"] * 5
    # With a small head, frequent and rare runs both occur.
    found = target_draw.draw(spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, rank int"),
                             spark.createDataFrame([(t,) for t in target], "text string"),
                             width=width, head_size=8).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == plain(docs, target, width)


def test_ties_and_repeated_rows_get_ranks_of_their_own(spark):
    rows = spark.createDataFrame([(5, "same " * 30)] * 40 + [(None, "same " * 30)] * 2, "doc_id long, text string")
    found = target_draw.draw(rows, rows.select("text"), percent=50).collect()
    assert len(found) == 42 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 22))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_draw.draw(none, none.select("text")).collect() == []
    one = spark.createDataFrame([(1, "few words")], "doc_id long, text string")
    assert [r["rank"] for r in target_draw.draw(one, none.select("text")).collect()] == [None]


def test_very_long_texts_are_read_in_pieces():
    text = " ".join(f"Word{i % 977}" for i in range(400_000))
    found = [b for part in target_draw.buckets(text.encode(), target_draw.Head(2)) for b in part.tolist()]
    assert sorted(found) == sorted(zlib.crc32(f.encode()) % 10000 for f in features(text, 2)[1])
