"""Mix the sources of a corpus to target weights by repeating and leaving out documents.

Every source gets a share of the corpus by its weight, up to
``MAX_REPEATS`` times its own words; what it can't take goes to the others by
their weights. Its target divided by its words is the rate of its documents:
each is taken as often as the whole part says, and once more with the fraction
as the probability. That draw comes from a hash of the id, so it is the same in
every run.

All steps are column expressions. Words are added up per source before they are
shuffled, and documents meet the few rows of the sources without a shuffle.

Nulls and odd cases: a null text has no words. A null source is one more
source, as is an empty one. Documents without words are taken like others and
add nothing. Repeated rows, and rows without an id, share one draw. A source
without words gets the target 0. Very long texts count whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviary.llm.storage import free_name
from aviary.operators.dimensions import sized_broadcast

WORD = r"[^\x20\x09-\x0D]++"
MAX_REPEATS = 3
SEED = 42


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """source and source_size: the words of all its documents."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sizes`` with the ``weight`` of each source: those given, in turn, over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size, weight) with the ``target`` of each source, in words.

    Sources that can take least for their weight reach their limit first. What
    is left for a unit of weight rises with each source that does and falls
    afterwards, so its highest value is the level that all others get.
    """
    limit = F.col("source_size") * float(max_repeats)
    by_room = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    levels = sizes.withColumn("level", left / F.sum("weight").over(later))
    target = F.least(limit, F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def draw(doc_id: Column, seed: int = SEED) -> Column:
    """A number from 0 up to 1, the same for equal ids."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) * 2.0**-53


def with_copies(docs: DataFrame, targets: DataFrame, source: str = "source", seed: int = SEED) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of times that the mix takes each.

    ``docs`` has none of these three columns.
    """
    key = free_name(docs, "mixed_source")
    rates = sized_broadcast(targets.select(F.col("source").alias(key), "source_size", "target"))
    joined = docs.join(rates, docs[source].eqNullSafe(rates[key]), "left").drop(key)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return joined.withColumn("copies", F.floor(rate) + (draw(F.col("doc_id"), seed) < rate - F.floor(rate)).cast("long"))


def emit(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its ``copies`` say."""
    number = free_name(mixed, "copy")
    repeated = mixed.where("copies > 0").withColumn(number, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.drop(number, "copies", "source_size", "target")
