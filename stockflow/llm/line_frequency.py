"""Boilerplate lines: lines that a large share of one site's pages repeat.

For each site, the number of different texts holding a line is divided by the
site's number of different texts, and lines above a ratio are dropped. On
average a page has few distinct lines, so a site has at most (mean distinct
lines per page / ratio) such lines, however many pages it has.

Short lines ("Yes.") recur by chance, long ones hardly ever do, so a far lower
ratio holds for long lines.

Copies with small edits are different texts that share most lines. One text of
those holding a line is its keeper, so that what such copies share stays once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.scratch import broadcast_if_small, stored


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = 0.1, min_pages: int = 5,
                      max_long_ratio: float = 0.001, long_chars: int = 50) -> DataFrame:
    """Per ``site``, ``lines``: hashes of the lines that over ``max_ratio`` of its different texts hold.

    ``keepers`` has a hash of each line with its keeper, one of the texts
    holding it. For a long line, of ``long_chars`` characters or more,
    the ratio is ``max_long_ratio``. A line must also stand in ``min_pages`` different texts at
    least, so that a site of few pages loses nothing. Exact copies count once.
    Blank lines never count; a null site is a site.
    """
    hashes = F.array_distinct(F.transform(
        F.filter(F.split(text, "\n"), lambda line: F.trim(line) != ""),
        lambda line: F.struct(F.xxhash64(line).alias("line"), (F.char_length(line) >= long_chars).alias("long"))))
    pages = docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), hashes.alias("hashes"))
    totals = pages.groupBy(F.col("site").alias("_site")).agg(F.count_distinct("page").alias("pages"))
    counts = (pages.dropDuplicates(["site", "page"]).select("site", "page", F.inline("hashes"))
              .groupBy("site", "line", "long").agg(F.count(F.lit(1)).alias("holding"), F.min("page").alias("keeper"))
              .where(F.col("holding") >= min_pages))
    ratio = F.when(F.col("long"), max_long_ratio).otherwise(max_ratio)
    frequent = (counts.join(totals, F.col("site").eqNullSafe(F.col("_site")))
                .where(F.col("holding") > ratio * F.col("pages")))
    return frequent.groupBy("site").agg(
        F.collect_list("line").alias("lines"), F.collect_list(F.xxhash64("line", "keeper")).alias("keepers"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = 0.1, min_pages: int = 5,
                     max_long_ratio: float = 0.001, long_chars: int = 50) -> DataFrame:
    """Remove each site's boilerplate lines from its texts and add ``lines_dropped``.

    A text keeps the long lines it is the keeper of, so no passage is lost, and
    the short ones too if it would lose over half of its characters. Every row stays, with its other columns; another text made
    only of boilerplate becomes empty, a null text stays null, repeated rows are
    treated alike.
    """
    frequent = stored(spark, boilerplate_lines(
        docs, site, text, max_ratio, min_pages, max_long_ratio, long_chars), "boilerplate")
    frequent = frequent.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"), F.col("keepers").alias("_keepers"))
    rows = docs.drop("lines_dropped").join(
        broadcast_if_small(frequent, max_rows=1_000), docs[site].eqNullSafe(F.col("_site")), "left")
    lines = F.split(F.col(text), "\n")
    # The text is hashed only for the few lines that are boilerplate.
    rare = lambda line: ~F.array_contains("_lines", F.xxhash64(line))
    own = lambda line: F.array_contains("_keepers", F.xxhash64(F.xxhash64(line), F.xxhash64(text)))
    kept = F.filter(lines, lambda line: rare(line) | ((F.char_length(line) >= long_chars) & own(line)))
    rows = rows.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    little = F.char_length(F.array_join("_kept", "\n")) * 2 < F.char_length(text)
    rows = rows.withColumn("_kept", F.when(little, F.filter(lines, lambda line: rare(line) | own(line)))
                           .otherwise(F.col("_kept")))
    dropped = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_kept"))
    return (rows.withColumn("lines_dropped", dropped.cast("long"))
            .withColumn(text, F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
            .drop("_site", "_lines", "_keepers", "_kept"))
