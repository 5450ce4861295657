import random
import re
from collections import Counter

from ticksmith.llm import quality_rules


def plain(value):
    value = value or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", value)
    triples = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
    lines = [x for x in value.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value)), len(lines) - len(set(lines)), len(covered))


def texts():
    rng = random.Random(8)
    out = [None, "", " \n\t", "a", "a b", "a a a", "a a a a", "ä|ö <b>\r\nä|ö <b>\r\n x", "\n\nsame\nsame\n same\n", "𝒳 #x " * 40]
    return out + ["".join(rng.choice(["a ", "b ", "c\n", "dd\t", "é#"]) for _ in range(rng.randrange(300))) for _ in range(60)]


def test_measurements_equal_a_plain_pass(spark):
    rows = list(enumerate(texts()))
    found = quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found}
    assert got == {i: plain(t) for i, t in rows}


def test_policies_and_ablation_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good), (2, "short text"), (3, "again and again " * 30), (4, good.replace(" ", "# ")), (5, "# " * 10)]
    entries = quality_rules.ledger(quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string")))
    for policy, kept in (("v1", {1}), ("base", {1, 4})):
        assert {r["doc_id"] for r in entries.where(quality_rules.passes(policy)).collect()} == kept
    cost = {r["rule"]: (r["fail"], r["fail_alone"]) for r in quality_rules.ablation(entries, "v1").collect()}
    assert cost["few_words"] == (2, 1) and cost["many_symbols"] == (2, 1) and cost["repeated_words"] == (2, 1)
