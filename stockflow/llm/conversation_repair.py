"""Repair the role structure of conversations at least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given another
role, deleted, or inserted. The cheapest way is a Viterbi search backwards over
a conversation's turns, with one cost for each of four states.

Long conversations are cut into chunks that are searched at once. A chunk starts
from a guess of the costs behind it; costs forget their start within a few
turns, up to a constant. Once the real costs behind a chunk are known, a fix-up
pass reruns it only until its costs differ from the guessed ones by a constant.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.scratch import stored

BLANK = r"^[\x20\x09-\x0D]*$"
#: A text ends properly when its last character that is not white space is one of these.
PROPER_END = r"[.!?][\x20\x09-\x0D]*$"

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new turn takes in each state, and the state after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Costs behind the last turn: whatever the pattern still lacks is inserted.
END = (0, 2 * INSERT, INSERT, 0)
#: A turn as one letter: its role's initial (o for others), as a capital if its text is cut off;
#: turns that must go count up from 1 in the same order.
INITIALS = "suao"
MUST_GO = dict(zip("1234", INITIALS, strict=True))


def _kept(state: int, turn: str) -> int | None:
    """The state after keeping a turn as it is, if the pattern allows that."""
    after = STATE_OF.get(turn.lower())
    return after if after == NEXT[state] or (state, after) == (START, SYSTEM) else None


def _options(state: int, turn: str) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) of what may happen to a turn, by letter of the edit."""
    options = [("D", DELETE, state)]
    if turn not in MUST_GO:
        extra = CUT_OFF if turn.isupper() else 0
        if (after := _kept(state, turn)) is not None:
            options.append(("K", extra, after))
        options.append(("R", RELABEL + extra, NEXT[state]))
    return options


#: All that a turn can do to the costs, worked out once: four states by at most three edits.
OPTIONS = {turn: [_options(state, turn) for state in range(4)] for turn in INITIALS + INITIALS.upper() + "".join(MUST_GO)}


def step_back(turn: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of each state before a turn, from those behind it; turns may be inserted before it."""
    cost = [min(c + behind[after] for _, c, after in options) for options in OPTIONS[turn]]
    for _ in range(2):
        cost = [min(cost[s], INSERT + cost[NEXT[s]]) for s in range(4)]
    return tuple(cost)


def costs_before(turns: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    for turn in reversed(turns):
        behind = step_back(turn, behind)
    return behind


def corrected(turns: str, guessed: tuple[int, ...], before: tuple[int, ...], behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a chunk for the real costs behind it, when ``before`` resulted from guessed ones.

    Stops as soon as both differ only by a constant, which they keep from there on.
    """
    for turn in reversed(turns):
        if len({b - g for b, g in zip(behind, guessed, strict=True)}) == 1:
            return tuple(c + behind[0] - guessed[0] for c in before)
        guessed, behind = step_back(turn, guessed), step_back(turn, behind)
    return behind


def trace(turns: str, behind: tuple[int, ...], state: int, is_last: bool) -> tuple[list[str], int, int]:
    """The cheapest edits of each turn, the state behind them and their cost; of equal costs, the least letters.

    Insertions stand before the turn that they precede; those at the very end
    are one more entry. The initial of a new role follows its edit's letter.
    """
    costs = [behind]
    for turn in reversed(turns):
        costs.append(step_back(turn, costs[-1]))
    costs.reverse()
    cost, edits = costs[0][state], []
    for i, turn in enumerate(turns):
        own, edit = "", "I"
        while edit == "I":
            left = costs[i][state]
            ways = [(edit, after) for edit, c, after in OPTIONS[turn][state] if c + costs[i + 1][after] == left]
            if INSERT + costs[i][NEXT[state]] == left:
                ways.append(("I", NEXT[state]))
            edit, state = min(ways)
            own += edit + ("" if edit in "DK" else INITIALS[state - 1])
        edits.append(own)
    if is_last:
        own = ""
        while END[state]:
            state = NEXT[state]
            own += "I" + INITIALS[state - 1]
        edits.append(own)
    return edits, state, cost


def turn_rows(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns in one order over all conversations, cut into parts of similar size wherever that falls.

    Of rows that share a turn number, equal ones stand side by side.
    """
    named = rows.select(F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text"))
    digest = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"))
    order = ["conv", "turn", "role", "digest"]
    return (named.withColumn("digest", digest).repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))


def _letters(rows: DataFrame) -> DataFrame:
    """Judge each turn: ``fault`` (blank, duplicate, truncated or null) and its ``letter``."""
    first = rows.groupBy("conv", "digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = first.where("n > 1").select("conv", "digest", "first")
    judged = rows.join(repeated, ["conv", "digest"], "left")
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(PROPER_END), "truncated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (F.when(F.col("fault") == "truncated", F.upper("initial"))
              .when(F.col("fault").isNotNull(), F.translate("initial", INITIALS, "".join(MUST_GO))).otherwise(F.col("initial")))
    return judged.withColumns({"fault": fault, "initial": initial}).withColumn("letter", letter)


def _with_costs_behind(spark: SparkSession, chunks: DataFrame) -> DataFrame:
    """Add to each chunk the costs ``behind`` it, up to a constant, and the part ``added`` by that constant."""
    costs = "array<int>"

    @F.pandas_udf(costs)
    def guess(turns: pd.Series, behind: pd.Series) -> pd.Series:
        return pd.Series([costs_before(t, tuple(b.tolist())) for t, b in zip(turns, behind, strict=True)])

    @F.pandas_udf(costs)
    def fix(turns: pd.Series, guessed: pd.Series, before: pd.Series, behind: pd.Series) -> pd.Series:
        return pd.Series([corrected(t, *(tuple(c.tolist()) for c in known))
                          for t, *known in zip(turns, guessed, before, behind, strict=True)])

    own = chunks.columns
    order = Window.partitionBy("conv").orderBy("part")
    end = F.array(*[F.lit(c) for c in END])
    # In a conversation of one chunk nothing is guessed.
    single = chunks.where("chunks = 1").withColumns({"behind": end, "added": F.lit(0)})
    long = chunks.where("chunks > 1").withColumn(
        "behind", F.when(F.col("is_last"), end).otherwise(F.array(*[F.lit(0)] * 4)))
    long = stored(spark, long.withColumn("before", guess("turns", "behind")), "repair-guess")
    level = lambda c: F.transform(c, lambda x: x - F.array_min(c))
    while True:
        following = F.lead("before").over(order)
        long = long.withColumn("real", F.when(F.col("is_last"), end).otherwise(level(following)))
        if not long.where("real <> behind").limit(1).count():
            break
        fixed = F.when(F.col("real") == F.col("behind"), F.col("before")).otherwise(fix("turns", "behind", "before", "real"))
        long = stored(spark, long.withColumn("before", fixed).withColumn("behind", F.col("real")).drop("real"), "repair-fix")
    added = F.when(F.col("is_last"), 0).otherwise(F.array_min(F.lead("before").over(order)))
    return single.unionByName(long.withColumn("added", added).select(*own, "behind", "added"))


def repair(spark: SparkSession, rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Check and repair all conversations: a report and the repaired turns.

    Turns are taken by number, null first; a null role or text counts as one
    space. A turn's first fault counts: ``blank``, ``duplicate`` (its role and
    text were there before) or ``truncated``. Blank and duplicate turns are
    always deleted. Conversations without rows appear in neither table; other
    columns are ignored.

    The report has one row per conversation: the numbers of ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (a role that may not follow the
    one before), ``gaps`` in the turn numbers, the ``cost`` of the repair, and
    ``audit``, the letters of its edits in order: (K)eep, (R)ole changed,
    (D)elete, (I)nsert. The repaired turns have the key, ``place`` (an array that
    sorts them), ``role``, ``text`` and ``edit``.
    """
    turns = stored(spark, turn_rows(rows, key, turn, role, text), "repair-turns")
    turns = stored(spark, _letters(turns).drop("digest", "first", "n"), "repair-letters")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1))
    chunks = turns.groupBy("conv", "part").agg(
        F.array_sort(F.collect_list(F.struct("at", "letter"))).alias("letters"), count("blank").alias("blank"),
        count("duplicate").alias("duplicate"), count("truncated").alias("truncated"))
    whole = Window.partitionBy("conv")
    chunks = chunks.select(
        "conv", "part", "blank", "duplicate", "truncated", F.col("letters")[0]["at"].alias("first"),
        F.array_join(F.col("letters.letter"), "").alias("turns"), F.count(F.lit(1)).over(whole).alias("chunks"),
        (F.max("part").over(whole) == F.col("part")).alias("is_last"))
    chunks = _with_costs_behind(spark, stored(spark, chunks, "repair-chunks"))
    edited = stored(spark, _traced(spark, stored(spark, chunks, "repair-costs")), "repair-edits")

    initials = F.translate(F.lower("turns"), "".join(MUST_GO), INITIALS)
    before = F.coalesce(F.lag(F.right(initials, F.lit(1))).over(whole.orderBy("part")), F.lit(""))
    pairs = F.concat(before, initials)
    # Every turn but the first has one before it; legal pairs overlap, so each is counted on its own.
    legal = sum((F.regexp_count(pairs, F.lit(f"{a}(?={b})")) for a, b in ("su", "ua", "au")), F.lit(0))
    report = edited.withColumn("illegal", F.length(pairs) - 1 - legal).groupBy("conv").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_sort(F.collect_list(F.struct("part", F.array_join("edits", "").alias("edits")))).alias("audit"))
    numbers = turns.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = report.join(numbers, "conv").select(
        F.col("conv").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.translate(F.array_join("audit.edits", ""), INITIALS, "").alias("audit"))
    return report, _repaired(turns, edited).withColumnRenamed("conv", key)


def _traced(spark: SparkSession, chunks: DataFrame) -> DataFrame:
    """Add the ``edits`` of each turn and the chunk's share of the ``cost``."""
    @F.pandas_udf("array<int>")
    def exits(turns: pd.Series, behind: pd.Series, is_last: pd.Series) -> pd.Series:
        return pd.Series([[trace(t, tuple(b.tolist()), state, last)[1] for state in range(4)]
                          for t, b, last in zip(turns, behind, is_last, strict=True)])

    @F.pandas_udf("struct<edits: array<string>, cost: int>")
    def follow(turns: pd.Series, behind: pd.Series, is_last: pd.Series, entry: pd.Series) -> pd.DataFrame:
        traces = [trace(t, tuple(b.tolist()), state, last)
                  for t, b, last, state in zip(turns, behind, is_last, entry, strict=True)]
        return pd.DataFrame({"edits": [edits for edits, _, _ in traces], "cost": [cost for _, _, cost in traces]})

    # A chunk begins in the state in which the one before it ends: follow the exits from chunk to chunk.
    long = stored(spark, chunks.where("chunks > 1").withColumn("exits", exits("turns", "behind", "is_last")), "repair-exits")
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.aggregate(F.collect_list("exits").over(earlier), F.lit(START), lambda state, exits: F.get(exits, state))
    entered = long.withColumn("entry", entry).drop("exits").unionByName(
        chunks.where("chunks = 1").withColumn("entry", F.lit(START)))
    done = entered.withColumn("done", follow("turns", "behind", "is_last", "entry"))
    # The first chunk's cost is that of everything behind it, but for the constants taken off on the way.
    is_first = F.col("part") == F.min("part").over(Window.partitionBy("conv"))
    return done.select("conv", "part", "first", "turns", "blank", "duplicate", "truncated", "done.edits",
                       (F.when(is_first, F.col("done.cost")).otherwise(0) + F.col("added")).alias("cost"))


def _repaired(turns: DataFrame, edited: DataFrame) -> DataFrame:
    """The turns that stay or are new, with their roles."""
    steps = edited.select("conv", "first", F.posexplode("edits").alias("nth", "edits"))
    steps = steps.select("conv", (F.col("first") + F.col("nth")).alias("at"),
                         F.posexplode(F.regexp_extract_all("edits", F.lit("([IKR][ua]?)"))).alias("step", "edit"))
    joined = steps.join(turns.select("conv", "at", "role", "text"), ["conv", "at"], "left")
    role = (F.when(F.col("edit") == "K", F.col("role")).when(F.endswith("edit", F.lit("u")), "user").otherwise("assistant"))
    return joined.select("conv", F.array("at", F.col("step").cast("long")).alias("place"), role.alias("role"),
                         F.when(F.startswith("edit", F.lit("I")), "").otherwise(F.col("text")).alias("text"),
                         F.left("edit", F.lit(1)).alias("edit"))
