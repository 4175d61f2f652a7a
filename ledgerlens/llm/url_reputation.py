"""Judging pages by their URL: fixed rules first, then the reputation of the host.

A host's share of bad pages is estimated by empirical Bayes. What is known of all suffixes shapes the
prior of each suffix, the suffix that of its registered domains, and the domain that of its hosts, so a
host with few labelled pages leans on its domain and one with many speaks for itself. A host without any
is judged like its domain, and a new domain like its suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels that are used unless a longer list is given; every other suffix is the last label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "gov.uk", "org.uk")
LEVELS = ("suffix", "domain", "host")


def with_url_parts(pages: DataFrame, url_col: str = "url", two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Add ``host`` (A-Z lower-cased), ``path``, ``domain`` and ``suffix``; a null URL or one without ``://`` has empty parts.

    An IP address is a domain and a suffix of its own. A port counts for neither.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url_col, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    name = F.regexp_replace("host", r":\d*\z", "")
    address = name.rlike(r"\A(\d{1,3}(\.\d{1,3}){3}|\[.*\])\z")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    double = last(2).isin(*two_label_suffixes)
    return (pages.withColumn("host", F.translate(part(1), _UPPER, _LOWER)).withColumn("path", part(2))
            .withColumn("suffix", F.when(address, name).when(double, last(2)).otherwise(last(1)))
            .withColumn("domain", F.when(address, name).when(double, last(3)).otherwise(last(2))))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null. A rule is a host followed by the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _strength(groups: DataFrame) -> DataFrame:
    """One row: how many pages the prior of a level counts as, from the spread of shares between its groups."""
    share = F.sum("bad") / F.sum("n")
    one = groups.where("n > 0").agg(share.alias("p"), F.count("*").alias("k"), F.sum("n").alias("total"),
                     F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"))
    between = F.col("squares") / F.col("total") - F.col("p") * F.col("p")
    chance = F.col("k") / F.col("total")
    noise = F.col("p") * (1 - F.col("p"))
    rho = F.when((noise > 0) & (chance < 1), (between / noise - chance) / (1 - chance))
    return one.select(F.col("p").alias("overall"), (1 / F.greatest(F.lit(1e-4), F.least(F.lit(0.9), F.coalesce(rho, F.lit(1e-2)))) - 1).alias("strength"))


def host_reputation(outcomes: DataFrame, sure: float = 1.645) -> DataFrame:
    """Expected share of bad pages per host with a lower bound that holds with about 95% certainty.

    ``outcomes`` has ``host``, ``domain``, ``suffix`` and the boolean ``bad``, null for pages without a label.
    Returns ``host``, ``n`` (labelled pages), ``bad``, ``expected`` and ``at_least``. A host without labelled pages
    gets the bound of its domain, or that of its suffix if the domain has none either; without any, 0.
    """
    # One row per host from here on: pages of a large host are summed before they are exchanged.
    hosts = outcomes.groupBy(*LEVELS).agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    known = None
    for depth in range(len(LEVELS)):
        keys = list(LEVELS[:depth + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.crossJoin(_strength(groups))  # a single row of totals
        prior, bound = F.coalesce("overall", F.lit(0.0)), F.lit(0.0)
        if known is not None:
            above = known.select(*keys[:-1], F.col("expected").alias("parent"), F.col("at_least").alias("parent_at_least"))
            groups, prior, bound = groups.join(above, keys[:-1]), F.col("parent"), F.col("parent_at_least")
        weight = F.col("n") + F.col("strength")
        expected = (F.col("bad") + F.col("strength") * prior) / weight
        lowest = F.greatest(F.lit(0.0), expected - sure * F.sqrt(expected * (1 - expected) / (weight + 1)))
        known = groups.select(*keys, "n", "bad", expected.alias("expected"), F.when(F.col("n") > 0, lowest).otherwise(bound).alias("at_least"))
    return known.select("host", "n", "bad", "expected", "at_least")


def judge_pages(pages: DataFrame, bad: Column, rules: dict[str, str], most_bad: float = 0.5,
                id_col: str = "page_id", url_col: str = "url", two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Allow or block every page by its URL.

    ``bad`` tells from a page's columns whether it turned out bad (null: not labelled). ``rules`` maps a
    host with the start of a path to ``allow`` or ``block``; the longest rule that fits decides. Other
    pages are blocked when the share of bad pages on their host is above ``most_bad`` even at its lower
    bound; a host without labelled pages is judged like its domain, then its suffix. Pages without a host
    are allowed. One row per page row: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``at_least``.
    """
    parts = with_url_parts(pages.select(F.col(id_col), F.col(url_col).alias("url"), bad.alias("bad")), "url", two_label_suffixes)
    reputation = host_reputation(parts.where("host <> ''")).select("host", "at_least")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    ruled = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    by_host = F.when(F.coalesce("at_least", F.lit(0.0)) > most_bad, "block").otherwise("allow")
    return (parts.drop("bad").join(reputation, "host", "left").withColumn("rule", matching_rule(rules))
            .select(id_col, "host", "path", "rule", F.coalesce(ruled, by_host).alias("verdict"), "at_least"))
