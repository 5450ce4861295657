"""Quality rules as a ledger: each rule is evaluated once, policies are applied afterwards.

The ledger has a document's measurements and a bitmask of the rules it fails.  A
policy is a set of rules under a version name; changing it, or asking what a rule
costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.session import materialize

BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements, as SQL; a document that meets it fails the rule."""

    name: str
    fails: str


# A rule's place gives its bit, so new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule("capitals", "100 * n_capitals > 40 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(r.name for r in RULES),
}


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))


def _repeat_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words within three-word windows that occur twice or more in ``_words``.

    Window hashes are sorted with their positions packed into the low bits.
    Neighbours with equal high bits are then compared word by word, so a clash of
    hashes cannot count.
    """
    docs = docs.withColumn("_bits", F.ceil(F.log2(F.size("_words") + F.lit(2))).cast("int"))
    docs = docs.withColumn("_sorted", F.expr(f"""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - {WINDOW - 1}, 0)), (w, i) ->
            shiftleft(shiftright(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), _bits), _bits) + i))"""))
    docs = docs.withColumn("_alike", F.expr("""
        transform(filter(_sorted, (x, i) ->
                coalesce(shiftright(x, _bits) = shiftright(get(_sorted, i + 1), _bits), false)
                OR coalesce(shiftright(x, _bits) = shiftright(get(_sorted, i - 1), _bits), false)),
            x -> int(x - shiftleft(shiftright(x, _bits), _bits)))""")).drop("_sorted")
    docs = docs.withColumn("_alike", F.expr("""
        array_sort(transform(_alike, at -> named_struct(
            'a', get(_words, at), 'b', get(_words, at + 1), 'c', get(_words, at + 2), 'at', at)))"""))
    docs = docs.withColumn("_places", F.sort_array(F.transform(
        F.filter("_alike", lambda x, i: _same(x.dropFields("at"), F.get("_alike", i + 1).dropFields("at"))
                 | _same(x.dropFields("at"), F.get("_alike", i - 1).dropFields("at"))),
        lambda x: x["at"])))
    return docs.withColumn("n_repeat_words", F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)).drop("_bits", "_alike", "_places")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the measurements of every whole text, all within the row: nothing is shuffled.

    A null text is measured as an empty one.  Equal lines and equal words are compared exactly.
    """
    docs = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    docs = docs.withColumns({
        "_words": F.filter(F.split("_text", BREAKS), lambda w: w != ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long"),
        "n_capitals": (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).cast("long"),
    })
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_text", "_lines")
    return _repeat_words(docs).select(key, *MEASURES)


def ledger(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``failed``, a bitmask of the failed rules, stored for all policies to read."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return materialize(measured.withColumn("failed", failed))


def mask(policy: str, rules: tuple[Rule, ...] = RULES, policies: dict[str, tuple[str, ...]] = POLICIES) -> int:
    """The bits of a policy's rules."""
    places = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(policies[policy]))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that fail it alone.

    The ledger is first counted by failure mask, of which there are few.
    """
    own = mask(policy, rules)
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(own)).alias("failed")).count()
    names = [(rule.name, 1 << i) for i, rule in enumerate(rules) if own >> i & 1]
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in names)))
    return (masks.select("failed", "count", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("fail_alone")))
