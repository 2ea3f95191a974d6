"""Importance resampling: draw the documents whose words are most like those of a target set.

Features are the runs of one to three words of a text, counted in
``BUCKETS`` hash buckets. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the corpus, in thousandths and rounded
down, and a document weighs the sum of the gains of its features. Gumbel noise
from a hash of the id turns "the highest scores" into a random draw in
proportion to the weights, the same in every run.

The sums are bit-sliced. A document's bucket counts become bit planes: plane i
holds bit i of every count. So do the gains, in two's complement. The set bits
that a plane of the counts shares with one of the gains, times both places'
powers of two, add up to the exact weight.

Nulls and odd cases: a null or empty text has no features and weighs 0. A null
id gets noise like any other id. Repeated rows get equal scores and ranks of
their own. An empty target or corpus counts as one with no features. Very long
texts are read in pieces. Other columns of either table don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aviary.llm.storage import stored
from aviary.llm.words import word_pieces

BUCKETS = 10_000
LONGEST_RUN = 3
SCALE = 1000
SHARE_PERCENT = 5
MIN_WORDS = 20
SEED = 42

WEIGHED_TYPE = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text its number of words and the buckets of the features that end in it."""
    before: list[bytes] = []
    for piece in word_pieces(text):
        words = before + piece
        spaced = [b" " + word for word in words]
        # The checksum of a longer run goes on from that of the run without its last word.
        sums, ending = list(map(crc32, words)), []
        for length in range(1, LONGEST_RUN + 1):
            ending.append(sums[max(len(before) - length + 1, 0) :])
            sums = list(map(crc32, spaced[length:], sums))
        yield len(piece), np.fromiter(chain(*ending), np.int64) % BUCKETS
        before = words[1 - LONGEST_RUN :]


def bucket_counts(text: bytes | None) -> tuple[int, np.ndarray]:
    n_words, counts = 0, np.zeros(BUCKETS, np.int64)
    for n, buckets in feature_buckets(text):
        n_words += n
        counts += np.bincount(buckets, minlength=BUCKETS)
    return n_words, counts


def bit_planes(numbers: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of all numbers: one row of 64-bit words for each place."""
    bits = (numbers >> np.arange(width)[:, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two's complement bit planes of the gains and what a bit of each is worth."""
    width = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 2 ** np.arange(width, dtype=np.int64)
    worth[-1] *= -1
    return bit_planes(gains, width), worth


def weight_of(counts: np.ndarray, planes: np.ndarray, worth: np.ndarray) -> int:
    own = bit_planes(counts, int(counts.max(initial=0)).bit_length())
    shared = np.bitwise_count(own[:, None] & planes).sum(axis=2, dtype=np.int64)
    return int(2 ** np.arange(len(own), dtype=np.int64) @ (shared @ worth))


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows: counted within each task, then added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for _, buckets in feature_buckets(text.as_py()):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # At most BUCKETS rows.
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target than in the corpus; every bucket counts once more than found."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(SCALE * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def weigher(gains: np.ndarray):
    """Column function: text to ``WEIGHED_TYPE``."""
    planes, worth = gain_planes(gains)

    @F.arrow_udf(WEIGHED_TYPE)
    def weighed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            n_words, counts = bucket_counts(text.as_py())
            rows.append((n_words, int(counts.sum()), weight_of(counts, planes, worth)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=WEIGHED_TYPE.fieldNames())

    return weighed


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((number + 0.5) / 2.0**32)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` in this order, without bringing them to one task.

    They are dealt out by ranges and sorted within each; a row's place in its
    range and the sizes of the ranges before give its rank.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)  # The id holds the number of the partition above 33 bits for the row.
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = F.broadcast(sizes.select("part", before.alias("before")))  # One row for each partition.
    placed = placed.withColumn("part", part).join(offsets, "part")
    return placed.select(*rows.columns, (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def draw(scored: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` with the ``rank`` of the drawn rows: the highest scores among those with enough words, else null.

    Only scores near the top are sorted. An estimated quantile tells where it
    begins, and a count proves that enough rows lie above; if not, all are sorted.
    """
    fits = F.col("n_words") >= min_words
    lower = F.expr(f"percentile_approx(score, {max(0.0, 1 - 1.2 * share_percent / 100)}, 1000)")
    eligible, floor = scored.where(fits).agg(F.count("*"), lower).first()
    wanted = share_percent * eligible // 100
    if floor is None or scored.where(fits & (F.col("score") >= floor)).count() < wanted:
        near_top = fits
    else:
        near_top = fits & (F.col("score") >= floor)
    best = ranked(scored.where(near_top), F.desc("score"), F.asc("doc_id"))
    best = best.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return best.unionByName(scored.where(~near_top).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; those with a rank are the draw.

    ``docs`` and ``target`` have a column ``text``.
    """
    gains = bucket_gains(bucket_totals(docs), bucket_totals(target))
    weighed = docs.select("doc_id", weigher(gains)("text").alias("weighed")).select("doc_id", "weighed.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance")
    return draw(scored, share_percent, min_words)
