"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits; each is set when it is set in more than half of
the hashes of the text's three-word shingles. Documents are linked when
their fingerprints differ in at most two bits, and linked documents form one
group, also across several links.

The search splits the 64 bits into partitions. If two fingerprints differ in
at most ``d`` bits, and the partitions' thresholds add up to ``d`` minus the
number of partitions plus one, then in at least one partition they differ by
no more than its threshold (a threshold of -1 leaves a partition out). Bits
that tend to agree are put into the same partition, and the thresholds are
those with the fewest expected candidates, found by dynamic programming on
counts over all fingerprints. Fingerprints that meet in a partition are
compared bit by bit.

Equal fingerprints are merged before the search. A bucket of more than
``MAX_BUCKET`` different fingerprints is split by the same pigeonhole rule on
its remaining bits, again and again, so no task gets an unbounded bucket and
no link is lost. Inside a bucket only the links of a spanning forest are
returned, at most one for each fingerprint.

Nulls: a null or blank text has the fingerprint 0 and is linked like any
other; rows with a null doc_id are left out of the search and keep a null
component. Rows that repeat a doc_id with different texts join their groups;
where one row of each group is kept, such texts count on their own.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from aviary.operators.components import connected_components
from aviary.llm.storage import free_name, stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PARTITIONS = 3
MAX_BUCKET = 1_000
SEED = 42
LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint_text(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 without words."""
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    # In slices, so that the bits of a very long text don't fill the memory.
    set_bits = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 50_000 + 1)
    )
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """Column function: text to fingerprint, as a signed 64-bit integer."""

    @F.arrow_udf(LongType())
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [fingerprint_text(text.as_py() or b"", shingle_words) for text in texts.cast(pa.binary())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return of_texts


def bit(number: int) -> int:
    """Mask of one bit as a signed 64-bit integer."""
    return (1 << number) - (1 << BITS) * (number == BITS - 1)


def mask(bits: list[int]) -> int:
    return sum(bit(b) for b in bits)


def agreement(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, over all rows; the last row counts the rows."""

    def count(batches):
        total, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for part in np.array_split(values, len(values) // 50_000 + 1):
                ones = np.unpackbits(part.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones = ones.astype(np.float32)
                total += (ones.T @ ones).astype(np.int64)
                rows += len(part)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([[*total.ravel().tolist(), rows]])})

    parts = prints.select("print").mapInArrow(count, "counts array<bigint>")
    summed = (
        parts.select(F.posexplode("counts").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
    )
    out = np.zeros(BITS * BITS + 1)
    for place, n in summed.collect():  # always 64 * 64 + 1 numbers
        out[place] = n
    return out


def correlated_partitions(counts: np.ndarray, partitions: int = PARTITIONS) -> list[list[int]]:
    """Partitions of nearly equal size, each grown from a bit by adding the bit most correlated with it."""
    rows = max(1.0, counts[-1])
    both = counts[:-1].reshape(BITS, BITS) / rows
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    link = np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(link, 0)
    free, groups = set(range(BITS)), []
    for left in range(partitions, 0, -1):
        group = [max(sorted(free), key=lambda b: link[b, list(free)].sum())]
        free.discard(group[0])
        while len(group) < (len(free) + len(group)) // left:
            best = max(sorted(free), key=lambda b: link[b, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def expected_candidates(prints: DataFrame, groups: list[list[int]], counts: np.ndarray) -> np.ndarray:
    """Expected candidates of each partition (row) at threshold -1, 0 and 1 (column).

    At threshold 0 these are the pairs that agree in the partition, counted
    over all fingerprints. One differing bit adds, for each bit, the odds
    that two fingerprints differ in it.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(mask(g))).alias("value")) for i, g in enumerate(groups))))
    sizes = prints.select(keys.alias("k")).groupBy("k.part", "k.value").agg(F.count("*").cast("double").alias("n"))
    pairs = dict(sizes.groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).collect())
    mean = np.diag(counts[:-1].reshape(BITS, BITS)) / max(1.0, counts[-1])
    same = mean**2 + (1 - mean) ** 2
    rows = counts[-1]
    cost = np.zeros((len(groups), 3))
    for i, group in enumerate(groups):
        cost[i, 1] = rows + pairs.get(i, 0.0)
        cost[i, 2] = rows * (1 + len(group)) + pairs.get(i, 0.0) * (1 + ((1 - same) / same)[group].sum())
    return cost


def allocate_thresholds(cost: np.ndarray, distance: int = MAX_DISTANCE) -> list[int]:
    """Thresholds of -1, 0 or 1 with the lowest total cost that add up to ``distance - partitions + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for threshold in (-1, 0, 1):
                option = (spent + float(row[threshold + 1]), [*chosen, threshold])
                if total + threshold not in step or option < step[total + threshold]:
                    step[total + threshold] = option
        best = step
    return best[distance - len(cost) + 1][1]


def key(part: int, value: Column, used: int) -> Column:
    """Bucket of a fingerprint: the partition, the agreed value, and which bits are settled by it."""
    return F.struct(F.lit(part).alias("part"), value.alias("value"), F.lit(used).cast("long").alias("used"))


def probes(part: int, group: list[int], threshold: int) -> list[Column]:
    """Buckets in which fingerprints meet if they differ by at most ``threshold`` in the partition."""
    value = F.col("print").bitwiseAND(F.lit(mask(group)))
    near = [value.bitwiseXOR(F.lit(bit(b))) for b in group] if threshold == 1 else []
    return [key(part, v, mask(group)) for v in [value, *near]] if threshold >= 0 else []


ROOTS_TYPE = ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())]))


def forest(prints: np.ndarray, buckets: np.ndarray, distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Position and root of every fingerprint linked to a smaller position in its bucket.

    ``buckets`` is sorted. Rows are compared with the next row, the one
    after it, and so on while any is still in the same bucket.
    """
    root = np.arange(len(prints))
    near_a, near_b, left = [], [], np.arange(len(prints))
    for offset in range(1, len(prints)):
        left = left[left + offset < len(prints)]
        left = left[buckets[left] == buckets[left + offset]]
        if not len(left):
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + offset]) <= distance]
        near_a.append(near)
        near_b.append(near + offset)
    a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (near_a, near_b))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return linked, root[linked]


def linked_in_buckets(distance: int = MAX_DISTANCE):
    """Column function: a list of fingerprints for each bucket to its links."""

    @F.arrow_udf(ROOTS_TYPE)
    def links(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        buckets = np.repeat(np.arange(len(sizes)), sizes)
        child, root = forest(prints, buckets, distance)
        pairs = pa.StructArray.from_arrays(
            [pa.array(prints[child].view(np.int64)), pa.array(prints[root].view(np.int64))], names=["a", "b"]
        )
        offsets = np.concatenate([[0], np.cumsum(np.bincount(buckets[child], minlength=len(sizes)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)

    return links


def split_again(rows: DataFrame, distance: int) -> DataFrame:
    """Buckets split by ``distance + 1`` groups of their unsettled bits, in one of which two rows agree."""

    def masks(used: int) -> list[int]:
        open_bits = [b for b in range(BITS) if not used & bit(b)]
        return [mask(open_bits[i :: distance + 1]) for i in range(distance + 1)]

    settled = [row.used for row in rows.select("k.used").distinct().collect()]  # one for each way to split so far
    finer = reduce(
        lambda otherwise, used: F.when(F.col("k.used") == used, F.array(*(F.lit(m) for m in masks(used)))).otherwise(otherwise),
        settled,
        F.lit(None).cast("array<bigint>"),
    )
    own = F.struct(
        F.xxhash64("k.part", "k.value", "m").alias("part"),
        F.col("print").bitwiseAND(F.col("m")).alias("value"),
        F.col("k.used").bitwiseOR(F.col("m")).alias("used"),
    )
    return rows.select("k", "print", F.explode(finer).alias("m")).select(own.alias("k"), "print")


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits; ``prints`` has no repeats."""
    counts = agreement(prints)
    groups = correlated_partitions(counts, distance + 1)
    thresholds = allocate_thresholds(expected_candidates(prints, groups, counts), distance)
    keys = [k for i, (g, t) in enumerate(zip(groups, thresholds)) for k in probes(i, g, t)]
    keys = [k.withField("part", k["part"].cast("long")) for k in keys]
    rows, found = prints.select(F.explode(F.array(*keys)).alias("k"), "print"), []
    while True:
        sizes = rows.groupBy("k").agg(F.count("*").alias("n")).where("n > 1")
        large = sizes.where(F.col("n") > max_bucket).select("k").checkpoint()
        none_large = large.isEmpty()
        small = rows if none_large else rows.join(large, "k", "left_anti")
        lists = small.groupBy("k").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
        found.append(lists.select(F.explode(linked_in_buckets(distance)("prints")).alias("l")).select("l.*"))
        if none_large:
            return reduce(DataFrame.union, found)
        rows = split_again(rows.join(large, "k", "left_semi"), distance).checkpoint()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id (smallest doc_id of the group) of every document."""
    table = stored(docs.select("doc_id", fingerprints(shingle_words)("text").alias("print")), "fingerprints")
    first = table.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_links(first.select("print"), distance, max_bucket).distinct()
    ends = [first.select(F.col("print").alias(x), F.col("first_id").alias(f"{x}_id")) for x in "ab"]
    groups = connected_components(links.join(ends[0], "a").join(ends[1], "b").select("a_id", "b_id"))
    merged = first.join(groups, first["first_id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return table.join(merged, "print", "left").select(
        "doc_id", F.col("print").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """One row for each group of near-duplicate texts, that with the smallest id; rows without an id stay.

    Texts are linked by fingerprint alone, so unrelated texts that share an
    id both stay. Rows of one id and group are told apart by their hash.
    """
    key = free_name(docs, "row_key")
    named = docs.where("doc_id is not null").withColumn(key, F.xxhash64(*docs.columns))
    table = stored(
        named.select(fingerprints(shingle_words)("text").alias("print"), F.struct("doc_id", F.col(key).alias("row_key")).alias("row")), "fingerprints"
    )
    first = table.groupBy("print").agg(F.min("row").alias("row")).checkpoint()
    groups = connected_components(near_links(first.select("print"), distance, max_bucket).distinct())
    merged = first.join(groups, first["print"] == groups["node"], "left").groupBy(F.coalesce("component", "print").alias("text_group"))
    leaders = merged.agg(F.min("row").alias("row")).select(F.col("row.doc_id").alias("doc_id"), F.col("row.row_key").alias(key))
    kept = named.join(leaders, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))
