"""Personal data in texts, and the terms that give it away. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import stage_table

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Kinds of personal data in order, with their pattern. Look-behinds keep a pattern from starting again
#: inside a long run; they change no match.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Bounds of a word, and a term between them.
_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
TERM = rf"{_START}\p{{L}}++{_END}"
#: So many of the most frequent terms are left out before a shuffle if they are too frequent to give anything away.
COMMON = 20_000
#: Hash buckets that tell which rows a join may need; few are taken, so few other rows pass.
BUCKETS = 1 << 22
SPANS = "array<struct<start:int,end:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str | Column) -> Column:
    """Start, end and value of all matches; starts add up the lengths of the matches and of the text between."""
    p, none = pattern if isinstance(pattern, Column) else F.lit(pattern), F.array().cast(SPANS)

    def place(found: Column) -> Column:
        def step(done: Column, i: Column, between: Column) -> Column:
            start = done["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
            return F.struct(end.alias("at"), F.array_append(done["spans"], span).cast(SPANS).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        walk = lambda between: F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, lambda done, i: step(done, i, between))["spans"]
        return F.when(F.size(found) > 0, _let(F.split(text, pattern, -1), walk)).otherwise(none)

    return _let(F.regexp_extract_all(text, p, F.lit(0)), place)


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    if kind == "ip":
        return lambda s: s["value"].rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    if kind == "card":
        return lambda s: _luhn(digits(s))
    if kind == "phone":
        return lambda s: F.length(digits(s)).between(8, 15)
    return lambda s: F.lit(True)


def _hint(kind: str, text: Column) -> Column:
    """A cheap test that every text with a match passes."""
    return text.contains({"email": "@", "phone": "+", "ip": ".", "card": ""}[kind])


def _blank(text: Column) -> Column:
    """``text`` with spaces in place of all personal data, so that other words keep their positions."""
    cover = lambda out, s: F.overlay(out, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1)
    return F.aggregate(F.concat(*map(F.col, PATTERNS)), text, cover)


def _key(text: str = "text") -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col(text))


def _only(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``wanted``, so that a join after it shuffles little.

    What is broadcast are hash buckets, at most :data:`BUCKETS`, however many values are wanted.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(BUCKETS))
    return rows.join(F.broadcast(wanted.select(bucket.alias("bucket")).distinct()), bucket == F.col("bucket"), "left_semi")


def _telling_terms(worded: DataFrame, terms: DataFrame, values: DataFrame, total: int, threshold: float) -> DataFrame:
    """The terms that give away any value; see :func:`find_private_data`."""
    p = F.col("n_value") / F.lit(total + 1)
    removed = lambda share: 1 - F.log(share) / F.log(p)

    # Each text is judged by the others, so a value of one text has no evidence and needs no look.
    recurring = values.filter(F.col("n_value") > 1)
    most = recurring.agg(F.max((F.col("n_value") - 1 + p / 2) * F.pow(p, F.lit(threshold - 1)) + 0.5)).first()[0] or 0
    common = F.broadcast(terms.filter(F.col("n_term") > most).orderBy(F.desc("n_term")).limit(COMMON).select("term"))
    words = _only(worded.select("key", "terms"), "key", recurring).select("key", F.explode("terms").alias("term")).join(common, "term", "left_anti")
    together = recurring.join(words, "key").groupBy("entity", "n_value", "term").agg(F.count("*").alias("n_both"))
    told = together.join(terms, "term").filter(removed((F.col("n_both") - 1 + p / 2) / (F.col("n_term") - 0.5)) >= threshold)

    # A name spelled in an address belongs to it; no other text needs to confirm that.
    local = F.regexp_extract_all(F.regexp_extract("entity", "^email:([^@]+)@", 1), F.lit(r"\p{L}+"), F.lit(0))
    names = values.select("key", "entity", "n_value", F.explode(F.array_distinct(local)).alias("term"))
    in_text = worded.select("key", F.explode(F.array_intersect("terms", F.flatten(F.transform("email", lambda s: F.split(F.lower(s["value"]), "[^\\p{L}]+"))))).alias("term"))
    spelled = names.join(in_text, ["key", "term"]).groupBy("entity", "n_value", "term").agg(F.count("*").alias("n_both"))
    named = spelled.join(terms, "term").filter(removed((F.col("n_both") + p) / (F.col("n_term") + 1)) >= threshold)
    return told.select("term").union(named.select("term")).distinct()


def find_private_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``row`` (hash of id and text) and one span list per kind for every row of ``docs`` (``doc_id``, ``text``).

    The kinds are those of :data:`PATTERNS` and ``term``. Positions count code
    points. A term is a word of letters outside personal data. It gives a value
    away if knowing the term removes at least ``threshold`` of the information
    in meeting that value, pmi(value; term) / -log p(value). The probabilities
    come from the counts of all different texts, so copies of one text prove
    nothing more. For each text, p(value | term) comes from the other texts
    with the term, smoothed by half a text that holds the value as often as any
    text does: what merely stands in the only text with a value is no evidence. A
    name that the value itself spells, such as anna in anna@shop.example, needs
    no other text, only to be rare enough. Telling terms are reported wherever
    they stand, also in texts without the value, since they lead to it. A null
    text counts as empty.

    Every count is aggregated before it is shuffled, so frequent values and
    terms send one row per task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = [
        F.when(_hint(k, F.col("text")), F.filter(_matches(F.col("text"), p), _valid(k))).otherwise(F.array().cast(SPANS)).alias(k)
        for k, p in PATTERNS.items()
    ]
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select("doc_id", _key().alias("row"), F.xxhash64("text").alias("key"))
    texts = docs.select(text.alias("text")).distinct().select(F.xxhash64("text").alias("key"), "text", *base)
    texts = stage_table(texts.select("key", *PATTERNS, _blank(F.col("text")).alias("rest")))

    forms = F.array_distinct(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0)))
    worded = texts.withColumn("terms", F.array_distinct(F.transform(forms, F.lower)))
    terms = stage_table(worded.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term")))
    named = lambda kind: F.transform(kind, lambda s: F.concat(F.lit(f"{kind}:"), F.lower(s["value"])))
    entities = F.concat(*map(named, PATTERNS))
    values = texts.select("key", F.explode(F.array_distinct(entities)).alias("entity"))
    values = stage_table(values.join(values.groupBy("entity").agg(F.count("*").alias("n_value")), "entity"))

    total = texts.count()
    telling = stage_table(_telling_terms(worded, terms, values, total, threshold))
    places = texts.select("key", F.explode(forms).alias("form")).withColumn("term", F.lower("form"))
    places = _only(places, "term", telling).join(telling, "term").groupBy("key").agg(F.array_join(F.collect_set("form"), "|").alias("forms"))
    pattern = F.concat(F.lit(f"{_START}(?:"), F.col("forms"), F.lit(f"){_END}"))
    spans = F.when(F.col("forms").isNotNull(), _matches(F.col("rest"), pattern)).otherwise(F.array().cast(SPANS))
    found = texts.join(places, "key", "left").select("key", *PATTERNS, spans.alias("term"))
    return rows.join(found, "key").select("doc_id", "row", *PATTERNS, "term")


def list_spans(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of the kinds, in order, joined by commas."""
    one = lambda k: F.transform(F.col(k), lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"]))
    return F.array_join(F.concat(*map(one, kinds)), ",")


def sanitise(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every span of :func:`find_private_data` in ``text`` generalised to its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named for the first. Rows, their other
    columns and null texts stay as they are.
    """
    kinds = [*PATTERNS, "term"]
    tagged = lambda k: F.transform(F.col(k), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{k.upper()}]").alias("tag")))
    found = find_private_data(docs, threshold)
    spans = found.select("row", F.sort_array(F.concat(*map(tagged, kinds))).alias("spans")).filter(F.size("spans") > 0).dropDuplicates(["row"])
    renamed = spans.select(F.col("row").alias("span row"), F.col("spans").alias("span list"))
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        added = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), s["tag"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(apart, added).otherwise(done["out"]).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    cleaned = F.when(F.col("span list").isNull(), text).otherwise(F.aggregate(F.col("span list"), first, step, finish))
    joined = docs.join(renamed, _key() == F.col("span row"), "left")
    return joined.select(*[cleaned.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
