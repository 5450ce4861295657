"""Personal data in texts: patterns for the known kinds, and identifiers found by their context.

The known kinds are found by regular expressions.  They then serve as seeds: the
words around them, with and without their shape, form lexical patterns, patterns and
the strings they surround form a graph, and confidence flows from the seeds to patterns
and from patterns to strings.  Strings in patterns of high confidence are identifiers
too, although no expression knows them and whatever they look like.  All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.joins import broadcast_if_small
from ticksmith.session import materialize

# Each expression finds the same valid strings as the plain one in its comment.  It starts
# only where a run starts or the last match ended and never backtracks into a run, so
# that long runs take linear time.
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.[A-Za-z0-9-])"
             r"(?:(?!\.(?![A-Za-z0-9-]))[A-Za-z0-9.-])++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    # Runs of fewer than 14 digits can't be valid and are passed over.
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9](?:[\x20-]?[0-9]){13})[0-9](?:(?![\x20-](?![0-9]))[0-9\x20-])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these characters has no match of the kind.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
FOUND = "id"
ORDER = (*KINDS, FOUND)

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPAN = "array<struct<start:int,rank:int,end:int>>"
_SPACE = r"[\x20\x09-\x0D]"
# Words that can be known identifiers or look like one; others only their context can reveal.
_MARKED = "[0-9@]"
_WORD = r"[0-9@\p{L}]"
# Punctuation that may follow a value.
_ENDINGS = ",;!?#$%&*.\"'"
# Stand-ins for white space that separates no words: behind other white space, and inside a number.
_EXTRA, _INSIDE = "\u0001", "\u0002"
# Texts are read in pieces of so many words, each of which ends with a space.
_PIECE = r"(?:[^\x20]*+\x20){1,64}+"
_RUN = 1000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
                       lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _ends(lengths: Column) -> Column:
    """Running sums of an array of lengths.  An array grows by copying, so long ones are summed run by run."""
    def go_on(all_lengths: Column, sums: Column, begin: Column) -> Column:
        return F.aggregate(F.slice(all_lengths, begin, _RUN), F.array(F.element_at(F.element_at(sums, -1), -1)),
                           lambda own, n: F.array_append(own, F.element_at(own, -1) + n))

    def runs(all_lengths: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(all_lengths), F.lit(1)), F.lit(_RUN)),
                           F.array(F.array(F.lit(0))), lambda sums, begin: F.array_append(sums, go_on(all_lengths, sums, begin)))

    # As a lambda's argument the lengths are computed once and not for every run.  Each run begins with the sum before it.
    return F.flatten(F.transform(F.get(F.transform(F.array(lengths), runs), F.lit(0)), lambda own: F.slice(own, 2, _RUN)))


def _places(text: Column, pattern: str, matches: Column) -> Column:
    """Start of each match in code points, from the lengths of the matches and of the gaps between them."""
    sizes = F.zip_with(F.slice(F.split(text, pattern), 1, F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m))
    return F.zip_with(_ends(sizes), matches, lambda end, m: end - F.length(m))


def _spans(kind: str) -> Column:
    """Valid matches of a kind in ``_text``, given all of its matches in ``_<kind>``."""
    matches = F.col(f"_{kind}")
    spans = F.transform(
        F.filter(F.arrays_zip(_places(F.col("_text"), KINDS[kind], matches).alias("start"), matches.alias("value")),
                 lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(m["start"].cast("int").alias("start"), F.lit(ORDER.index(kind)).alias("rank"),
                           (m["start"] + F.length(m["value"])).cast("int").alias("end")))
    return F.when(F.size(matches) > 0, spans).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def known(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``mark`` and ``base``, the spans of the known kinds by start, for every row.

    Spans count code points, the end is exclusive.  A null text has none.  ``mark`` is a
    hash of the text; with the key it tells rows apart whose keys are null or repeated.
    """
    docs = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    none = F.expr("cast(array() as array<string>)")
    docs = docs.withColumns({f"_{kind}": F.when(
        F.contains("_text", F.lit(HINTS[kind])), F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(none)
        for kind, pattern in KINDS.items()})
    return docs.select(key, F.xxhash64("_text").alias("mark"), F.array_sort(F.concat(*(_spans(kind) for kind in KINDS))).alias("base"))


def _words(docs: DataFrame, text: str, wanted: str, *keep: Column) -> DataFrame:
    """Words that match ``wanted`` and what leads to their value: ``word``, its ``end``, ``lead`` and ``prior``.

    The lead is the label at the word's begin, such as ``user=``, or else the word before.
    ``prior`` is the word before the lead.  Spaces inside a number don't part it.
    """
    line = F.regexp_replace(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit(" ")), r"[\x09-\x0D]", " ")
    line = F.regexp_replace(line, r"\x20(?<=\x20\x20)", _EXTRA)
    line = F.regexp_replace(line, r"\x20(?<=[0-9)]\x20)(?=[0-9(])", _INSIDE)
    rows = docs.where(F.col(text).rlike(wanted)).select(*keep, F.regexp_extract_all(line, F.lit(_PIECE), F.lit(0)).alias("_pieces"))
    kept = [c for c in rows.columns if c != "_pieces"]
    rows = rows.select(*kept, F.explode_outer(F.arrays_zip(
        F.col("_pieces").alias("own"), F.concat(F.array(F.lit("  ")), "_pieces").alias("last"),
        F.concat(F.array(F.lit(0)), _ends(F.transform("_pieces", F.length))).alias("start"))).alias("_piece"))
    # A piece goes on with the last two words of the piece before.
    tokens = F.split(F.replace(F.concat(F.substring_index("_piece.last", " ", -3), "_piece.own"), F.lit(_EXTRA), F.lit("")), " ")
    rows = rows.where(F.col("_piece.own").rlike(wanted)).select(*kept, "_piece.own", "_piece.start", tokens.alias("_tokens"))
    words = rows.withColumn("_at", F.explode_outer(F.sequence(F.lit(2), F.size("_tokens") - 2))).select(
        *kept, F.get("_tokens", "_at").alias("word"), F.get("_tokens", F.col("_at") - 1).alias("_before"),
        F.get("_tokens", F.col("_at") - 2).alias("_prior"),
        (F.col("start") + F.length(F.call_function("substring_index", F.col("own"), F.lit(" "), F.col("_at") - 1))).alias("end"))
    # A condition that is never null adds no test for null tokens, which would split each piece twice.
    words = words.where(F.coalesce(F.col("word").rlike(wanted), F.lit(False)))
    labelled = F.contains("word", F.lit("=")) | F.contains("word", F.lit(":"))
    return words.select(*kept, "word", "end", F.lower(F.when(labelled, _label()).otherwise(F.col("_before"))).alias("lead"),
                        F.lower(F.when(labelled, F.col("_before")).otherwise(F.col("_prior"))).alias("prior"))


def _label() -> Column:
    return F.regexp_extract("word", "^[^=:]*+[=:]", 0)


def _shape(value: Column) -> Column:
    """How an identifier looks: its punctuation and the kinds of its runs; long mixed runs count as one."""
    mixed = F.regexp_replace(value, r"(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{8,}", "¤")
    runs = F.regexp_replace(F.regexp_replace(mixed, r"[0-9]+", "9"), r"\p{L}+", "a")
    return F.when(runs == "9", F.length(value).cast("string")).otherwise(runs)


def _patterns(words: DataFrame, shaped: bool) -> DataFrame:
    """``words`` with ``start`` and ``value``, once for each ``pattern`` before it; ``general`` ones ignore its shape.

    The value is the word without its label and punctuation at its end.  The lead forms a pattern
    by itself, with the word before it, and with the value's shape.  Patterns are hashes.
    """
    words = words.withColumn("_skip", F.length(_label())).withColumns({
        "value": F.rtrim(F.substring("word", F.col("_skip") + 1, F.length("word")), F.lit(_ENDINGS)),
        "start": F.col("end") - F.length("word") + F.col("_skip")})
    kinds = [F.struct(F.xxhash64("lead").alias("pattern"), F.lit(True).alias("general")),
             F.struct(F.xxhash64("prior", "lead").alias("pattern"), F.lit(True).alias("general"))]
    if shaped:
        kinds.append(F.struct(F.xxhash64("lead", _shape(F.col("value")), F.lit(0)).alias("pattern"), F.lit(False).alias("general")))
    whole = (F.col("value") != "") & (F.col("lead") != "")
    return words.withColumn("_kind", F.explode(F.when(whole, F.array(*kinds)))).select("*", "_kind.*").drop("_kind", "_skip")


def _led(words: DataFrame, patterns: DataFrame) -> DataFrame:
    """The words behind a lead that occurs in ``patterns``."""
    leads = broadcast_if_small(patterns.select(F.col("lead").alias("_lead")).distinct())
    return words.join(leads, F.xxhash64("lead") == F.col("_lead"), "left_semi")


def _is_known(word: Column) -> Column:
    """Whether a word holds an identifier of a known kind."""
    word = F.translate(word, _INSIDE, " ")

    def holds(kind: str) -> Column:
        match = F.regexp_extract(word, KINDS[kind], 0)
        return F.contains(word, F.lit(HINTS[kind])) & (match != "") & _valid(kind, match)

    return holds("email") | holds("ip") | holds("card") | holds("phone")


def _confidence(edges: DataFrame, others: DataFrame | None, rounds: int, support: int, least: int) -> DataFrame:
    """``pattern``, ``lead`` and ``confidence`` of patterns with ``least`` strings, after trust went round the graph.

    ``others`` tells how many more strings a pattern has that are not in the graph.
    """
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    for i in range(rounds):
        sums = (scored.groupBy("pattern", "general").agg(
            F.min("lead").alias("lead"), F.sum("trust").alias("sum"), F.count("*").alias("n"))
                .where((F.col("sum") > 0) & (F.col("n") >= least)))
        if others is not None:
            sums = sums.join(others, "pattern", "left").withColumn("n", F.col("n") + F.coalesce("others", F.lit(0)))
        patterns = materialize(sums.select(
            "pattern", "general", "lead", (F.col("sum") / (F.greatest("n", F.lit(support)) + 1)).alias("confidence")))
        if i < rounds - 1:
            strings = edges.join(patterns.select("pattern", "confidence"), "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            scored = edges.join(strings, "value", "left").withColumn(
                "trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best")
    return patterns


def trusted_patterns(docs: DataFrame, text: str = "text", rounds: int = 3, confidence: float = 0.6,
                     support: int = 5) -> DataFrame:
    """``pattern`` and ``lead`` of the contexts in which an identifier is to be expected, as hashes.

    A pattern's confidence is the summed confidence of its distinct strings over their
    number plus one; a string has that of its best pattern, a known identifier 1.  Patterns need
    ``support`` distinct strings with a digit or @.  A context is judged by all words that follow it,
    so common words such as ``the`` are none, however many identifiers they precede.
    Only hashes of distinct pairs of pattern and string are kept, never their places.
    """
    graph = materialize(_patterns(_words(docs, text, _MARKED), shaped=True)
                        .groupBy("pattern", "general", F.xxhash64("value").alias("value"))
                        .agg(F.min(F.xxhash64("lead")).alias("lead"), F.max(_is_known(F.col("word"))).alias("seed")))
    sure = F.col("confidence") >= confidence
    likely = _confidence(graph, None, rounds, support, support).where(sure & F.col("general")).select("pattern", "lead")
    plain = _led(_words(docs, text, r"\p{L}").where(~F.col("word").rlike(_MARKED)), likely)
    likely = broadcast_if_small(likely.select("pattern"))
    others = materialize(_patterns(plain, shaped=False).join(likely, "pattern")
                         .groupBy("pattern").agg(F.approx_count_distinct("value").alias("others")))
    graph = graph.where("NOT general").unionByName(graph.join(likely, "pattern", "left_semi").select(graph.columns))
    return _confidence(graph, others, rounds, support, support).where(sure).select("pattern", "lead")


def discover(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame | None:
    """Values that trusted patterns reveal as identifiers: ``key``, ``mark``, ``start`` and ``end``; None without patterns.

    Words without a digit or @ are found by contexts alone, others by contexts for their shape too.
    """
    patterns = trusted_patterns(docs, text)
    if patterns.isEmpty():
        return None
    words = _led(_words(docs, text, _WORD, F.col(key), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("mark")), patterns)
    found = _patterns(words, shaped=True).join(broadcast_if_small(patterns.select("pattern")), "pattern", "left_semi")
    # As an aggregate the test for known identifiers runs for what was found, not for every word.
    found = found.groupBy(key, "mark", "start", (F.col("start") + F.length("value")).alias("end")).agg(
        F.max(_is_known(F.col("word"))).alias("known"))
    return found.where("NOT known").drop("known")


def identify(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``mark``, ``base`` spans and ``spans`` with the discovered ones added, for every row of ``docs``.

    Spans are (start, rank in ``ORDER``, end), sorted; no discovered one
    overlaps a base span.  Keys may be null or repeated.
    """
    found, more = materialize(known(docs, key, text)), discover(docs, key, text)
    if more is None:
        return found.withColumn("spans", F.col("base"))
    more = (more.groupBy(F.col(key).alias("_key"), F.col("mark").alias("_mark"))
            .agg(F.collect_set(F.struct("start", F.lit(ORDER.index(FOUND)).alias("rank"), "end")).cast(_SPAN).alias("more")))
    apart = F.filter("more", lambda m: ~F.exists("base", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    return found.join(more, F.col(key).eqNullSafe(F.col("_key")) & (F.col("mark") == F.col("_mark")), "left").select(
        key, "mark", "base", F.when(F.col("more").isNull(), F.col("base"))
        .otherwise(F.array_sort(F.concat("base", apart))).alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans count as the first.

    ``found`` comes from ``identify`` on the same texts.  Every row stays, once.
    """
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in ORDER))
    spans = found.where(F.size("spans") > 0).select(F.col(key).alias("_key"), F.col("mark").alias("_mark"),
                                                    F.col("spans").alias("_spans")).dropDuplicates(["_key", "_mark"])
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate("_spans", first, lambda acc, s: F.when(
        s["start"] >= acc["at"], F.struct(s["end"].alias("at"), F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["rank"])).alias("out")))
        .otherwise(F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    joined = docs.join(spans, docs[key].eqNullSafe(spans["_key"]) & (F.xxhash64(docs[text]) == spans["_mark"]), "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cleaned)).select(docs.columns)
