"""URL filter: path rules first, then the reputation of the host.

Each host's share of good pages is estimated from labelled pages. Hosts with
few labels lean on their registered domain, domains on their suffix, and
suffixes on the whole: each level's beta prior has the parent's posterior
mean, and a strength fitted to how much the children of that level really
differ (moments of the beta-binomial distribution). A page is allowed when
the lower bound of its host's posterior reaches ``MIN_GOOD_SHARE``.

Everything runs as column expressions. Pages are counted per host before
anything is joined, so a host with a third of all pages is one row of the
reputation table.

Nulls: a null URL or one without ``://`` has an empty host and path, and
these pages share one reputation; pages without a label count for nothing.
Without any labels every share is taken for 1, so all pages pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.llm.storage import stored

MIN_GOOD_SHARE = 0.5
#: Standard deviations between the posterior mean and the bound: one-sided 95 %.
BOUND_DEVIATIONS = 1.645
#: Largest and smallest strength of a prior, in pages.
MAX_STRENGTH, MIN_STRENGTH = 10_000.0, 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second labels under which country suffixes register domains, as in co.uk.
SHARED_SECOND_LABELS = "ac|co|com|edu|gov|net|org"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, or two where a country shares its second labels."""
    name = F.regexp_replace(host, r":\d*$", "")
    return F.regexp_extract(name, rf"((?:(?<![^.])(?:{SHARED_SECOND_LABELS})\.[a-z]{{2}})|[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one more label."""
    name = F.regexp_replace(host, r":\d*$", "")
    return F.regexp_extract(name, rf"([^.]*\.?(?:(?<=\.)(?:{SHARED_SECOND_LABELS})\.[a-z]{{2}}|(?<=\.)[^.]*))$|^[^.]*$", 0)


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], part: int) -> Column:
    """Verdict (part 0) or text (part 1) of the longest rule that fits, null if none does.

    A rule such as ``("block", "example.org/es/")`` fits its host and all
    subdomains where the path begins with the rule's path.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule[1].partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule[part])).otherwise(chosen)
    return chosen


def shrunk(children: DataFrame, parents: DataFrame, child: str, parent: str) -> DataFrame:
    """``children`` (child, parent, good, labelled) with the posterior's mean and weight, shrunk to the parents' means."""
    joined = children.join(parents.select(parent, F.col("mean").alias("prior")), parent)
    spread = F.col("prior") * (1 - F.col("prior"))
    share = F.col("good") / F.greatest(F.col("labelled"), F.lit(1))
    seen = joined.where("labelled > 0").agg(
        F.sum(F.col("labelled") * (share - F.col("prior")) ** 2).alias("found"),
        F.sum(spread).alias("expected"),
        F.sum(spread * (F.col("labelled") - 1)).alias("room"),
    )
    # The correlation of two pages with one parent's child; the strength is 1 / correlation - 1.
    correlation = F.try_divide(F.col("found") - F.col("expected"), F.col("room"))
    strength = F.when(correlation > 0, 1 / correlation - 1).otherwise(MAX_STRENGTH)
    fitted = seen.select(F.greatest(F.lit(MIN_STRENGTH), F.least(F.lit(MAX_STRENGTH), strength)).alias("strength")).first()[0]
    weight = F.col("labelled") + fitted
    return joined.select(
        child, parent, "good", "labelled",
        ((F.col("good") + fitted * F.col("prior")) / weight).alias("mean"), weight.alias("weight"),
    )


def reputations(pages: DataFrame) -> DataFrame:
    """host, mean, weight and lower bound of its share of good pages; ``pages`` has host and outcome (1 good, 0 bad, or null)."""
    hosts = pages.groupBy("host").agg(
        F.coalesce(F.sum("outcome"), F.lit(0)).cast("double").alias("good"), F.count("outcome").cast("double").alias("labelled")
    )
    hosts = stored(hosts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host")), "root": F.lit("")}), "hosts")
    sums = [F.sum("good").alias("good"), F.sum("labelled").alias("labelled")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = hosts.groupBy("suffix", "root").agg(*sums)
    whole = hosts.groupBy("root").agg(*sums)
    whole = whole.withColumn("mean", F.coalesce(F.try_divide("good", "labelled"), F.lit(1.0)))
    suffixes = shrunk(suffixes, whole, "suffix", "root")
    domains = shrunk(domains, suffixes, "domain", "suffix")
    hosts = shrunk(hosts.drop("suffix"), domains, "host", "domain")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return hosts.select("host", "mean", "weight", (F.col("mean") - BOUND_DEVIATIONS * deviation).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and the reputation of every page (page_id, url, outcome)."""
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "outcome")
    judged = rows.join(reputations(rows), "host", "left")
    own = F.when(F.col("bound") >= min_good_share, "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path",
        best_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
        F.coalesce(best_rule(F.col("host"), F.col("path"), rules, 0), own).alias("verdict"),
        F.col("mean").alias("good_share"), F.col("bound").alias("good_share_bound"),
    )
