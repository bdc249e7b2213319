"""Personal identifiers in texts: fixed formats, then unseen forms learnt from context.

Identifiers in a known format are the seeds. The words before them are
patterns; patterns and the values they introduce form a graph on which scores
run back and forth: a pattern is worth the mean score of the values it
introduces, a value the best of its patterns. Values that only look like
identifiers (spelled-out addresses, numbers without a country code) are
accepted where patterns of high score introduce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.scratch import stored

KINDS = ("email", "ip", "card", "phone")

#: Known formats. Possessive repeats and the look-behinds (a match begins at the
#: start of a run, or right after the last match) keep long runs linear.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Values that may be identifiers but are in no known format.
SHAPES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?[\[(]at[\])]\x20?|\x20at\x20)[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Za-z:])",
    "number": r"(?<![A-Za-z0-9.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9])++(?![A-Za-z0-9])",
}
#: What a text must hold for a pattern to be tried at all.
NEEDS = {"email": "@", "phone": "+"}

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches with their places in code points and up to 40 characters before them.

    The pieces between matches, of which there is one more, give the places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)), lambda value, gap: F.struct(
        value.alias("value"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(40)).alias("before")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.char_length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        step["value"].alias("value"), step["before"].alias("before")).cast(SPAN)
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    found = F.aggregate(steps, start, add)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    length = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return length.between(13, 19) & F.when(length.between(13, 19), F.call_function("luhn_check", _digits(value))).otherwise(False)
    if kind == "phone":
        return length.between(9, 15)
    return F.lit(True)


def known_format(text: Column, kind: str) -> Column:
    """Leftmost matches of a kind's format that do not overlap; those failing its check are dropped."""
    spans = F.filter(_matches(text, kind, FORMATS[kind]), lambda s: _valid(kind, s["value"]))
    if kind in NEEDS:
        return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.array().cast(f"array<{SPAN}>"))
    return spans


def _lookalikes(text: Column) -> Column:
    """Values of an identifier's shape; a number is a card or a phone by its digits."""
    # A long number whose check digit is wrong is no card, whatever stands before it.
    numbers = F.filter(_matches(text, "number", SHAPES["number"]),
                       lambda s: F.char_length(_digits(s["value"])).between(7, 12) | _valid("card", s["value"]))
    numbers = F.transform(numbers, lambda s: F.struct(
        F.when(F.char_length(_digits(s["value"])) >= 13, "card").otherwise("phone").alias("kind"),
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")).cast(SPAN))
    return F.concat(_matches(text, "email", SHAPES["email"]), _matches(text, "ip", SHAPES["ip"]), numbers)


def _patterns(before: Column) -> Column:
    """The last word before a value, and the last two; only those with a letter."""
    words = F.filter(F.split(F.lower(before), r"\s+"), lambda w: w != "")
    last = F.array(F.array_join(F.slice(words, F.greatest(F.lit(1), F.size(words)), F.lit(1)), " "),
                   F.array_join(F.slice(words, F.greatest(F.lit(1), F.size(words) - 1), F.lit(2)), " "))
    return F.array_distinct(F.filter(last, lambda p: p.rlike(r"\p{L}")))


def score_patterns(spark: SparkSession, mentions: DataFrame, rounds: int = 4, min_seeds: int = 3,
                   accepted: float = 0.8) -> DataFrame:
    """Scores of patterns, from ``mentions`` (``kind``, ``pattern``, ``value``, ``seed``).

    A seed always scores 1 and other values begin at 0. A value that scores
    ``accepted`` counts as a seed from the next round on, so that new patterns
    can be learnt from it. Patterns that introduce under ``min_seeds`` different
    seeds score 0.
    """
    edges = stored(spark, mentions.groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed")), "pattern-edges")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = scored.groupBy("kind", "pattern").agg(
            F.when(F.count(F.when(F.col("score") >= accepted, 1)) >= min_seeds, F.avg("score")).otherwise(0.0).alias("worth"))
        patterns = stored(spark, patterns.where("worth > 0"), f"pattern-scores-{turn}")
        if turn + 1 < rounds:
            values = (edges.where(~F.col("seed")).join(patterns, ["kind", "pattern"])
                      .groupBy("kind", "value").agg(F.max("worth").alias("best")))
            scored = (edges.join(values, ["kind", "value"], "left")
                      .withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))))
    return patterns


def find_identifiers(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                     min_worth: float = 0.8) -> DataFrame:
    """Per row: its key, ``known`` spans and ``learnt`` spans, each (kind, start, end, value, before).

    Places count code points, the end is exclusive. ``known`` spans are ordered
    by kind as in ``KINDS``, then by start. Learnt spans overlap no known one. A
    null or empty text has no spans; repeated rows get the same spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("text")).select(
        "key", F.monotonically_increasing_id().alias("row"),
        F.concat(*[known_format(F.col("text"), kind) for kind in KINDS]).alias("known"),
        _lookalikes(F.col("text")).alias("alike"))
    free = F.filter("alike", lambda a: ~F.exists("known", lambda k: (k["start"] < a["end"]) & (a["start"] < k["end"])))
    rows = stored(spark, rows.withColumn("alike", free), "identifier-spans")

    def mentions(spans: str, seed: bool) -> DataFrame:
        return (rows.select("row", F.explode(spans).alias("span"))
                .select("row", "span", F.col("span.kind").alias("kind"), F.explode(_patterns(F.col("span.before"))).alias("pattern"),
                        F.xxhash64(F.lower("span.value")).alias("value"), F.lit(seed).alias("seed")))

    both = mentions("known", True).unionByName(mentions("alike", False))
    patterns = score_patterns(spark, both.drop("row", "span")).where(F.col("worth") >= min_worth)
    learnt = (mentions("alike", False).join(patterns, ["kind", "pattern"])
              .groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("learnt")))
    return (rows.join(learnt, "row", "left")
            .select(F.col("key").alias(key), "known",
                    F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")).alias("learnt")))
