"""URL filter: explicit host rules, then host reputation by empirical Bayes.

A page's labelled outcome is bad when a rule blocks it or its url holds a word
that spam and adult sites advertise with. Each host's share of
bad pages is shrunk towards its registered domain, the domain's towards
its suffix, with beta-binomial priors whose strength is estimated from how much
the children of one parent differ. A host is blocked when even the lower bound
of its posterior share is above the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public suffixes of two labels; every other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "com.br")

#: Words of urls, plural or not, that gambling, drug, adult, advertising and spam sites advertise with.
BAD_WORDS = ("ad", "adserver", "adult", "bet", "betting", "casino", "escort", "gambling", "jackpot", "loan", "pill",
             "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The suffix with one more label; a host without a dot is its own domain."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def public_suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to ``allow`` or ``block``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def has_word(url: Column, words: Sequence[str]) -> Column:
    """Whether ``url`` holds one of ``words`` (a-z), or its plural, between characters other than letters."""
    if not words:
        return F.lit(False)
    return F.coalesce(url.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(words)})s?(?![a-z])"), F.lit(False))


def _strength(children: Column, n: Column, bad: Column, n_squared: Column, bad_squared_by_n: Column) -> Column:
    """Prior strength (in pages) from the spread of child rates: few when they differ, many when alike."""
    rate = bad / n
    variance = rate * (1 - rate)
    spread = bad_squared_by_n - bad * bad / n - (children - 1) * variance
    room = variance * (n - n_squared / n - (children - 1))
    correlation = F.when((n > 0) & (variance > 0) & (room > 0), spread / room).otherwise(F.lit(0.1))
    correlation = F.greatest(F.lit(0.001), F.least(F.lit(0.5), correlation))
    return 1 / correlation - 1


def _level(children: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of each parent, and the strength of the prior it gives its children."""
    rows = children.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("_k"),
        F.sum(F.col("n") * F.col("n")).cast("double").alias("_nn"),
        F.sum(F.when(F.col("n") > 0, F.col("bad") * F.col("bad") / F.col("n")).otherwise(0.0)).alias("_bb"))
    # nullif: a parent without labelled pages has no rate, and gets the default strength.
    n = F.nullif(F.col("n").cast("double"), F.lit(0.0))
    strength = F.coalesce(_strength(F.col("_k"), n, F.col("bad"), F.col("_nn"), F.col("_bb")), F.lit(9.0))
    return rows.withColumn("strength", strength).drop("_k", "_nn", "_bb")


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """One row per ``host``: ``bad_rate`` (posterior mean) and ``bad_rate_low`` (its lower bound).

    ``outcomes`` has one row per page: ``host`` and ``bad`` (1, 0, or null for a
    page without a label). A host without labels takes its domain's rate, a
    domain without labels its suffix's, a suffix without labels one half. An
    empty table gives an empty result; a null host counts as the empty host.
    """
    hosts = (outcomes.groupBy(F.coalesce(F.col("host"), F.lit("")).alias("host"))
             .agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
             .withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", public_suffix(F.col("host"))))
    domains = _level(hosts, ["domain", "suffix"])
    suffixes = _level(domains, ["suffix"])
    top = suffixes.select("suffix", F.col("strength").alias("_s"), ((F.col("bad") + 1) / (F.col("n") + 2)).alias("_m"))
    middle = domains.join(top, "suffix").select(
        "domain", F.col("strength").alias("_s"),
        ((F.col("bad") + F.col("_s") * F.col("_m")) / (F.col("n") + F.col("_s"))).alias("_m"))
    rate = (F.col("bad") + F.col("_s") * F.col("_m")) / (F.col("n") + F.col("_s"))
    error = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + F.col("_s") + 1))
    return (hosts.join(middle, "domain").withColumn("bad_rate", rate)
            .select("host", F.col("n").alias("labelled_pages"), "bad_rate",
                    F.greatest(F.lit(0.0), F.col("bad_rate") - z * error).alias("bad_rate_low")))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", max_bad_rate: float = 0.5,
               bad_words: Sequence[str] = BAD_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` to every page.

    A rule decides where one fits; elsewhere the host's reputation does. Words
    never decide a page: one article about betting does not block a host, and
    a host full of such pages is blocked with its harmless ones.
    Added columns replace input columns of the same names. Repeated rows are
    judged alike and all kept; a null url has an empty host and path.
    """
    added = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")
    url_column = pages[url]
    rows = pages.withColumn("_host", url_host(url_column)).withColumn("_path", url_path(url_column))
    rows = rows.withColumn("_url", url_column).drop(*added)
    rows = (rows.withColumnsRenamed({"_host": "host", "_path": "path"})
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    # An allowed page is good whatever its words; for a page without a rule they speak.
    bad = F.coalesce(decided == "block", has_word(F.col("_url"), bad_words))
    outcomes = rows.select("host", bad.cast("int").alias("bad"))
    reputation = host_reputation(outcomes).drop("labelled_pages")
    by_host = F.when(F.col("bad_rate_low") > max_bad_rate, F.lit("block")).otherwise(F.lit("allow"))
    return rows.drop("_url").join(reputation, "host", "left").withColumn("verdict", F.coalesce(decided, by_host))
