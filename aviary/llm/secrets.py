"""Secrets in texts, with the spread over owners and repositories telling live ones from copied examples.

Three kinds are always reported: assignments of passwords, tokens and keys;
cloud access keys; long hexadecimal numbers. Beyond these, every long run of
mixed letters and digits is a candidate. All their values are counted across
the corpus: one that many owners hold, or many repositories of the same owner,
is an example copied from documentation; one that stays with an owner or two
and in few repositories looks like a credential in use. Candidates of the second sort are reported too, and for every document
all spans of that sort are listed as ``live``.

Everything runs as column expressions. Candidate values are counted by hash,
first per owner and then per value, so a value that a third of all documents
hold is merged before it is shuffled.

Nulls: a null text is an empty one; a null owner counts as one more owner.
Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.llm.storage import free_name, stored

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_NUMBER = r"[0-9a-f]{32,}"
#: A whole run of 20 or more letters, digits, - and _ that has both a digit and a letter; of the kind ``mixed``.
MIXED_RUN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}"
KINDS = ("assign", "access", "hex", "mixed")

#: A value found with more owners than this is a copied example.
MAX_OWNERS = 2
#: So is one found in more repositories than this, however few their owners are.
MAX_REPOSITORIES = 10
MASK = "[SECRET]"

#: Places in code points and, as ``from`` and ``to``, in bytes; ends are exclusive.
SPAN = "struct<start: int, kind: int, end: int, value: bigint, from: int, to: int>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every element of an array combined with all before it.

    Each step combines with what lies twice as far back as the step before, so
    long arrays take few steps.
    """

    def step(so_far: Column, power: Column) -> Column:
        back = F.pow(F.lit(2), power).cast("int")
        return F.transform(so_far, lambda x, i: combine(x, F.coalesce(F.get(so_far, i - back), F.lit(0))))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(steps, values, step)


def running_sum(values: Column) -> Column:
    return running(values, lambda a, b: a + b)


def spans_of(text: Column, pattern: str, kind: str, group: int = 0, min_length: int = 1) -> Column:
    """Places of all matches whose ``group`` has ``min_length`` characters.

    The gaps between the matches and the matches themselves add up to the places.
    """
    read = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"),
    )

    def placed(read: Column) -> Column:
        gaps, whole = F.slice(read["gaps"], F.lit(1), F.size(read["whole"])), read["whole"]

        def ends(measure) -> Column:
            return running_sum(F.zip_with(gaps, whole, lambda g, m: measure(g) + measure(m)))

        matches = F.arrays_zip(
            whole.alias("whole"), read["values"].alias("value"), ends(F.length).alias("end"), ends(F.octet_length).alias("to"))
        return F.transform(
            F.filter(matches, lambda m: F.length(m["value"]) >= min_length),
            lambda m: F.struct(
                (m["end"] - F.length(m["whole"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                F.xxhash64(m["value"]).alias("value"), (m["to"] - F.octet_length(m["whole"])).alias("from"), m["to"].alias("to"),
            ),
        ).cast(f"array<{SPAN}>")

    return F.when(text.rlike(pattern), bound(read, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> Column:
    return F.array_sort(
        F.concat(
            spans_of(text, ASSIGNMENT, "assign", 2, ASSIGNED_LENGTH),
            spans_of(text, ACCESS_KEY, "access"),
            spans_of(text, HEX_NUMBER, "hex"),
        )
    )


def counts_below(places: Column, limits: Column, inclusive: bool) -> Column:
    """For each of the ascending ``limits`` how many ``places`` lie below it, or at it if ``inclusive``."""
    # One sorted list of both: limits are odd, and a place at a limit comes before it only if it counts.
    both = F.array_sort(F.concat(
        F.transform(places, lambda p: p * 4 + (0 if inclusive else 2)), F.transform(limits, lambda x: x * 4 + 1)))
    counted = lambda events: F.arrays_zip(events.alias("event"), running_sum(F.transform(events, lambda e: 1 - e % 2)).alias("n"))
    return F.transform(F.filter(bound(both, counted), lambda e: e["event"] % 2 == 1), lambda e: e["n"])


def candidate_spans(text: Column, base: Column) -> Column:
    """Mixed runs that no base span touches: as many spans begin before their end as end by their start."""

    def untouched(runs: Column) -> Column:
        begun = counts_below(F.transform(base, lambda b: b["start"]), F.transform(runs, lambda r: r["end"]), False)
        ended = counts_below(F.transform(base, lambda b: b["end"]), F.transform(runs, lambda r: r["start"]), True)
        checked = F.arrays_zip(runs.alias("run"), begun.alias("begun"), ended.alias("ended"))
        return F.transform(F.filter(checked, lambda c: c["begun"] == c["ended"]), lambda c: c["run"])

    return bound(spans_of(text, MIXED_RUN, "mixed"), lambda runs: F.when((F.size(runs) == 0) | (F.size(base) == 0), runs).otherwise(untouched(runs)))


def live_values(candidates: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Values of ``candidates`` (value, repository, owner) that few owners hold in few repositories, with both counts."""
    per_owner = candidates.groupBy("value", "owner").agg(F.count_distinct("repository").alias("repositories"))
    counted = per_owner.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    return counted.where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))


def scan(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source",
    max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """doc_id, the spans that are always reported (base), those of little spread (live), and the hash ``row_key`` of id and text.

    Each document counts as a repository unless another column is named.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.xxhash64(F.col("doc_id"), text).alias("row_key"), F.col(repository).alias("repository"),
        F.col(owner).alias("owner"), text.alias("text"), base_spans(text).alias("base"),
    )
    candidates = F.concat("base", candidate_spans(F.col("text"), F.col("base")))
    found = stored(rows.withColumn("candidates", candidates).drop("text"), "secrets")
    single = found.select("row_key", "repository", "owner", F.explode("candidates").alias("span"))
    values = live_values(single.select("span.value", "repository", "owner"), max_owners, max_repositories).select("value")
    live = single.join(values, single["span.value"] == values["value"], "left_semi")
    live = live.groupBy("row_key").agg(F.array_sort(F.collect_set("span")).alias("live"))
    plain = found.where(F.size("candidates") == 0).withColumn("live", F.col("candidates"))
    checked = found.where(F.size("candidates") > 0).join(live, "row_key", "left")
    checked = checked.withColumn("live", F.coalesce("live", F.array().cast(f"array<{SPAN}>")))
    return plain.unionByName(checked).select("doc_id", "row_key", "base", "live")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``MASK``; spans that overlap become one."""

    def pieces(data: Column, ordered: Column, reached: Column) -> Column:
        # What lies between the farthest end so far and the next span, if it begins no earlier.
        gaps = F.transform(ordered, lambda s, i: F.struct(F.coalesce(F.get(reached, i - 1), F.lit(0)).alias("from"), s["from"].alias("to")))
        rest = F.struct(F.element_at(reached, -1).alias("from"), F.octet_length(data).alias("to"))
        kept = F.filter(F.concat(gaps, F.array(rest)), lambda g: g["to"] >= g["from"])
        return F.transform(kept, lambda g: F.substring(data, g["from"] + 1, g["to"] - g["from"]).cast("string"))

    farthest = lambda ordered: running(F.transform(ordered, lambda s: s["to"]), F.greatest)
    parts = bound(text.cast("binary"), lambda data: bound(
        F.array_sort(spans), lambda ordered: bound(farthest(ordered), lambda reached: pieces(data, ordered, reached))))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(parts, MASK))


def mask_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all reported secrets masked; documents without any keep their text as it is."""
    key, spans = free_name(docs, "row_key"), free_name(docs, "secret_spans")
    found = scan(docs, **options).select(F.col("row_key").alias(key), F.concat("base", "live").alias(spans))
    found = stored(found.where(F.size(spans) > 0).dropDuplicates([key]), "secret_spans")
    suspicious = F.coalesce(
        F.col("text").rlike(ASSIGNMENT) | F.col("text").rlike(ACCESS_KEY) | F.col("text").rlike(HEX_NUMBER) | F.col("text").rlike(MIXED_RUN),
        F.lit(False),
    )
    # Only the few suspicious texts go through the shuffle of the join.
    keyed = docs.where(suspicious).withColumn(key, F.xxhash64(F.col("doc_id"), F.col("text")))
    cleaned = keyed.join(found, key, "left").withColumn(
        "text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col(spans)))
    )
    return docs.where(~suspicious).unionByName(cleaned.select(*docs.columns))
