"""Shards of bounded size by extendible hashing.

Rows are addressed by the leading bits of a hash. One shard holds everything
at first; a shard above the byte limit is split on the next bit, and only
that one, until every shard fits. The sizes come from one count of bytes by
hash prefix, a little finer than an even spread would need; where a shard
doesn't fit even then, its rows alone are counted again with more bits.

The hash covers all columns, so rows that share an id, or any other value,
still part. Rows equal in every column have one address; where they fill more
than a shard, they are numbered and dealt to as many as they need. Only a
single row above the limit makes a shard that is marked ``over_limit``.

Everything runs as column expressions. Nulls are hashed like other values and
a null text has no bytes. An empty table has no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviary.llm.storage import free_name, stored

SHARD_BYTES = 128_000_000
HASH_BITS = 64
#: Bits counted beyond those of evenly filled shards.
SPARE_BITS = 4


def prefix(address: Column, bits: Column | int) -> Column:
    """The leading ``bits`` bits of a 64-bit hash; 0 for no bits."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    # Shifts count modulo 64, so a shift by all 64 bits needs a case of its own.
    shifted = F.call_function("shiftrightunsigned", address, (HASH_BITS - bits).cast("int"))
    return F.when(bits == 0, F.lit(0).cast("bigint")).otherwise(shifted)


def split_depths(cells: DataFrame, bits: int, lowest: int, max_bytes: int) -> DataFrame:
    """For each cell (its leading ``bits`` bits) how many bits its shard has; ``bits + 1`` if the cell itself is too large."""
    parts = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(lowest), F.lit(bits))).alias("depth"))
    parts = parts.withColumn("part", F.expr(f"shiftrightunsigned(cell, {bits} - depth)") if bits < HASH_BITS else prefix(F.col("cell"), F.col("depth")))
    large = parts.groupBy("depth", "part").agg(F.sum("bytes").alias("total")).where(F.col("total") > max_bytes).drop("total")
    split = parts.join(large, ["depth", "part"], "left_semi").groupBy("cell").agg((F.max("depth") + 1).alias("depth"))
    return cells.select("cell").join(split, "cell", "left").select("cell", F.coalesce("depth", F.lit(lowest)).alias("depth"))


def assign_shards(rows: DataFrame, size: Column, max_bytes: int = SHARD_BYTES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, its n_bytes, and shard (bits as text), shard_bytes, shard_rows and over_limit."""
    addressed = stored(
        rows.select(*keep, F.coalesce(size, F.lit(0)).cast("bigint").alias("n_bytes"), F.xxhash64(*rows.columns).alias("address")), "addresses"
    )
    total = addressed.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, SPARE_BITS + math.ceil(math.log2(max(1.0, total / max_bytes))))
    lowest, left, known, depth = 0, addressed, addressed, F.lit(None).cast("int")
    steps = 0
    while True:
        cells = left.groupBy(prefix(F.col("address"), bits).alias("cell")).agg(F.sum("n_bytes").alias("bytes"))
        found = split_depths(cells, bits, lowest, max_bytes).checkpoint()
        own = f"depth_{steps}"
        known = known.withColumn("cell", prefix(F.col("address"), bits)).join(found.withColumnRenamed("depth", own), "cell", "left").drop("cell")
        depth = F.coalesce(F.col(own), depth)
        large = found.where(F.col("depth") > bits).select("cell")
        if bits == HASH_BITS or large.isEmpty():
            break
        left = left.withColumn("cell", prefix(F.col("address"), bits)).join(large, "cell", "left_semi").drop("cell")
        lowest, bits, steps = bits + 1, min(HASH_BITS, bits + 8), steps + 1
    depth = F.least(depth, F.lit(HASH_BITS))
    # The leading bits as text: unique among shards, and the shards sort in the order of the hash.
    bits_text = F.substring(F.lpad(F.bin("address"), HASH_BITS, "0"), F.lit(1), depth)
    placed = known.select(*keep, "n_bytes", bits_text.alias("shard"))
    sizes = shard_sizes(placed)
    copies = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    if not sizes.where(copies).isEmpty():
        placed = deal_copies(placed.join(sizes, "shard"), copies, max_bytes).select(*keep, "n_bytes", "shard")
        sizes = shard_sizes(placed)
    return placed.join(sizes, "shard").select(
        *keep, "n_bytes", "shard", "shard_bytes", "shard_rows", (F.col("shard_bytes") > max_bytes).alias("over_limit")
    )


def shard_sizes(placed: DataFrame) -> DataFrame:
    return placed.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))


def deal_copies(placed: DataFrame, copies: Column, max_bytes: int) -> DataFrame:
    """Deal the rows of shards that hold ``copies`` of one row to shards of their own, ``-`` and a number added to the name.

    Each task numbers the copies it has, and the tasks before it say where its numbers begin.
    """
    task, number, before = (free_name(placed, name) for name in ("task", "number", "before"))
    in_task = Window.partitionBy(task, "shard").orderBy(number)
    rows = stored(placed.where(copies).withColumn(number, F.monotonically_increasing_id()), "shard_copies")
    rows = rows.withColumn(task, F.shiftright(number, 33))
    held = rows.groupBy("shard", task).agg(F.count("*").alias(before))
    held = held.withColumn(before, F.sum(before).over(Window.partitionBy("shard").orderBy(task)) - F.col(before))
    fitting = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes")))
    dealt = rows.withColumn(number, F.row_number().over(in_task) - 1).join(held, ["shard", task])
    dealt = dealt.withColumn("shard", F.concat_ws("-", "shard", F.floor((F.col(number) + F.col(before)) / fitting)))
    return placed.where(~copies).unionByName(dealt.select(*placed.columns))


def write_shards(rows: DataFrame, text: str, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``rows`` to the new folder ``path``, each shard as a folder of its own; returns the name and size of each.

    The column ``text`` gives the size. A task holds a shard at a time, and no shard is above the limit.
    """
    name = free_name(rows, "shard")
    content = F.struct(*rows.columns).alias("row")
    placed = stored(assign_shards(rows.select(content), F.octet_length(f"row.{text}"), max_bytes, ("row",)), "placed")
    placed.repartition("shard").select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path)
    return placed.select("shard", "shard_bytes", "shard_rows", "over_limit").distinct()
