"""Passages that repeat across a corpus, cut out byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same document.
What counts as a repeat is judged on the input, not on what is left.

Comparing all suffixes of a corpus directly would shuffle every byte many
times, so three steps find the few that need it:

1. In every string of ``LENGTH`` bytes the short gram of smallest hash is its
   anchor. Equal strings have equal anchors, and neighbouring strings mostly
   share one; such neighbours form a segment of the text.
2. Segments meet by anchor. A segment that equals an earlier one is a repeat
   as a whole, and one whose anchor nothing else has is none.
3. What is left are different segments around one anchor: the edges of
   repeated passages. Their suffixes are sorted. Two suffixes are compared by
   the length of their common beginning, found by binary search over prefix
   polynomial hashes, so a comparison takes a few steps whatever the length.
   Equal neighbours in that order are compared byte by byte before they count.

Each task merges equal segments of its own before anything is shuffled, after
comparing their bytes; across tasks they meet by a cryptographic digest. Around
a line that many documents share lie as many different segments: where a task
finds more than ``MANY`` of them, it deals them out by their content and leaves
one mark at the anchor, so that segments of other tasks know of them. An anchor
with more than ``MAX_SEGMENTS`` different segments left is dealt out by the
single strings, so no group grows with the corpus.

Ids are integers. Rows without an id aren't compared and stay whole. Rows
equal in id and text are one document and lose the same bytes; different
texts of one id count as documents of their own, in the order of their
digests. A null text counts as an empty one. Very long texts are searched in
overlapping pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from aviary.llm.storage import stored

LENGTH = 100
GRAM = 20
MAX_SEGMENTS = 2_000
DIGEST_BYTES = 16
CHUNK_BYTES = 2_000_000
#: Different segments around one anchor, in one chunk, from which on they are dealt out by content.
MANY = 16
#: Marks such segments, above all other bits of a ``shape``.
DEALT = 1 << 40
#: Odd, so that each has an inverse modulo 2**64; the second serves after a collision.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

SEGMENT_TYPE = "anchor bigint, segment binary, doc_id bigint, start bigint, shape bigint"
RANGE_TYPE = StructType([StructField("start", LongType()), StructField("last", LongType())])
FOUND_TYPE = ArrayType(StructType([StructField("doc_id", LongType()), *RANGE_TYPE.fields]))


@lru_cache(maxsize=4)
def powers(multiplier: int, size: int) -> np.ndarray:
    factors = np.full(size, multiplier, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class PrefixHashes:
    """Polynomial hashes of any substring of ``data``, modulo 2**64, from the hashes of its prefixes."""

    def __init__(self, data: np.ndarray, multiplier: int = MULTIPLIERS[0]):
        size = 1 << max(10, int(len(data)).bit_length())
        self.back = powers(pow(multiplier, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(multiplier, size)[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes evenly over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling."""
    covered, low = 1, values
    while 2 * covered <= width:
        low = np.minimum(low[:-covered], low[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def joined_ranges(docs: np.ndarray, start: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ranges of string starts, with those that follow on one another in a document made one."""
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (start[1:] != last[:-1] + 1)
    first = np.flatnonzero(fresh)
    return docs[first], start[first], last[np.append(first[1:], len(docs)) - 1] if len(docs) else last


def segments_of(ids: np.ndarray, texts: list[bytes], length: int, gram: int, many: int = MANY) -> dict[str, pa.Array]:
    """``SEGMENT_TYPE`` columns for a few documents.

    ``shape`` holds where the anchor lies in a segment and how many strings
    start in it. Segments that repeat an earlier one of the same documents
    come as joined ranges without an anchor, ``shape`` being their length. An
    anchor whose segments are ``DEALT`` out comes with an empty segment too.
    """
    order = np.argsort(ids, kind="stable")
    ids, texts = ids[order], [texts[i] for i in order.tolist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    none = np.zeros(0, np.int64)
    nothing = {"anchor": none, "segment": pa.array([], pa.binary()), "doc_id": none, "start": none, "shape": none}
    if len(data) < length:
        return nothing
    hashes = PrefixHashes(data)
    grams = mixed(hashes.of(np.arange(len(data) - gram + 1), gram))
    place_bits = np.uint64(int(len(data)).bit_length())
    placed = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(placed, length - gram + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)

    # A string belongs to a document if it ends there too.
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    whole = np.arange(len(anchors)) + length <= (begins + sizes)[owner]
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    start = np.flatnonzero(change & whole)
    if not len(start):
        return nothing
    # The strings of a segment end where the next begins or the document's last string is.
    last = np.minimum(np.append(start[1:], len(data)) - 1, (begins + sizes)[owner[start]] - length)
    at, doc = anchors[start], owner[start]
    content = mixed(hashes.of(start, last - start + length)) + (last - start).astype(np.uint64)
    first = np.unique(content, return_index=True, return_inverse=True)
    earlier = first[1][first[2]]
    repeat = earlier != np.arange(len(start))
    # Equal hashes alone don't make a repeat.
    places = zip(*(a[repeat].tolist() for a in (start, last + length, start[earlier], last[earlier] + length)))
    repeat[repeat] = [joined[a:b] == joined[c:d] for a, b, c, d in places]
    low = start - begins[doc]
    shape = (at - start) << 16 | (last - start)
    docs, begin, end = joined_ranges(ids[doc[repeat]], low[repeat], (last - begins[doc])[repeat])
    kept = ~repeat
    digests = [blake2b(joined[a:b], digest_size=DIGEST_BYTES).digest() for a, b in zip(start[kept].tolist(), (last + length)[kept].tolist())]
    own, group, size = np.unique(grams[at[kept]].view(np.int64), return_inverse=True, return_counts=True)
    marks = own[size > many]
    nowhere = np.zeros(len(marks), np.int64)
    return {
        "anchor": pa.concat_arrays([pa.array(own[group]), pa.nulls(len(docs), pa.int64()), pa.array(marks)]),
        "segment": pa.array(digests + [None] * len(docs) + [b""] * len(marks), pa.binary()),
        "doc_id": np.concatenate([ids[doc[kept]], docs, nowhere]),
        "start": np.concatenate([low[kept], begin, nowhere]),
        "shape": np.concatenate([shape[kept] | np.where(size[group] > many, DEALT, 0), end - begin, nowhere]),
    }


def find_segments(docs: DataFrame, length: int, gram: int, chunk_bytes: int = CHUNK_BYTES, many: int = MANY) -> DataFrame:
    """The segments of all texts, some ``chunk_bytes`` of text at a time."""

    def found(ids: list[int], texts: list[bytes], offset: int = 0) -> pa.RecordBatch:
        columns = segments_of(np.array(ids, np.int64), texts, length, gram, many)
        return pa.RecordBatch.from_pydict(columns | {"start": columns["start"] + offset})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(*batch.columns):
                doc_id, text = doc_id.as_py(), text.as_py()
                if len(text) > chunk_bytes:
                    # Every string lies in one piece as a whole. Segments cut in two are matched as edges are.
                    for at in range(0, len(text), chunk_bytes):
                        yield found([doc_id], [text[at : at + chunk_bytes + length - 1]], at)
                    continue
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > chunk_bytes:
                    yield found(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield found(ids, texts)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(find, SEGMENT_TYPE)


class SuffixOrder:
    """Sorts suffixes of ``data`` by their first ``length`` bytes, inside given classes."""

    def __init__(self, data: np.ndarray, length: int, multiplier: int):
        self.data, self.length, self.hashes = data, length, PrefixHashes(data, multiplier)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning, ``length`` at most: the longest with equal hashes, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, middle) == self.hashes.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        equal = shared == self.length
        place = np.where(equal, 0, shared)
        return np.where(equal, or_equal, self.data[a + place] < self.data[b + place])

    def sort(self, suffixes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Stable mergesort of all classes at once; ``classes`` is sorted. Returns positions in ``suffixes``.

        In each round every suffix finds by binary search how many of the
        neighbouring run come before it, and so its place in the merged run.
        """
        begins = np.flatnonzero(np.diff(classes, prepend=classes[:1] - 1))
        sizes = np.diff(begins, append=len(classes))
        begin, end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
        within, order, width = np.arange(len(classes)) - begin, np.arange(len(classes)), 1
        while width < sizes.max(initial=0):
            run = within // width
            low = np.minimum(begin + (run ^ 1) * width, end)
            other, high = low.copy(), np.minimum(low + width, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                # Of equal suffixes those of the left run come first.
                first = self.before(suffixes[order[middle]], suffixes[order[open_]], run[open_] % 2 == 1)
                low[open_] = np.where(first, middle + 1, low[open_])
                high[open_] = np.where(first, high[open_], middle)
            merged = np.empty_like(order)
            merged[begin + (run & ~1) * width + within - run * width + low - other] = order
            order, width = merged, 2 * width
        return order

    def equal_neighbours(self, ordered: np.ndarray, same_class: np.ndarray) -> tuple[np.ndarray, bool]:
        """Whether each suffix equals the one before it, and whether the bytes confirm all that the hashes say."""
        equal = np.zeros(len(ordered), bool)
        pairs = np.flatnonzero(same_class)
        equal[pairs] = self.common(ordered[pairs], ordered[pairs - 1]) == self.length
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        parts = np.array_split(np.flatnonzero(equal), equal.sum() // 100_000 + 1)
        return equal, all((views[ordered[p]] == views[ordered[p - 1]]).all() for p in parts)


def repeated_strings(groups: np.ndarray, ids: np.ndarray, start: np.ndarray, shape: np.ndarray, texts: list[bytes], length: int):
    """Ranges (group, doc_id, first start, last start) of strings that an earlier segment of their group holds too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    order = np.lexsort([start, ids, groups])
    count = (shape & 0xFFFF) + 1
    begins = np.cumsum(count + length - 1) - (count + length - 1)
    segment = np.repeat(order, count[order])
    step = np.arange(len(segment)) - np.repeat(np.cumsum(count[order]) - count[order], count[order])
    # Equal strings have their anchor at the same place.
    offset = (shape[segment] >> 16) - step
    by_class = np.lexsort([offset + length, groups[segment]])
    segment, step, offset = segment[by_class], step[by_class], offset[by_class]
    classes = groups[segment] * (2 * length) + offset + length
    for multiplier in MULTIPLIERS:
        suffixes = SuffixOrder(data, length, multiplier)
        ranked = suffixes.sort(begins[segment] + step, classes)
        same_class = np.diff(classes, prepend=-1) == 0
        equal, confirmed = suffixes.equal_neighbours((begins[segment] + step)[ranked], same_class)
        if confirmed:
            break
    else:
        raise RuntimeError("prefix hashes collide for every multiplier")
    segment, step = segment[ranked[equal]], step[ranked[equal]]
    by_place = np.lexsort([start[segment] + step, ids[segment], groups[segment]])
    segment, place = segment[by_place], (start[segment] + step)[by_place]
    docs, low, high = joined_ranges(np.stack([groups[segment], ids[segment]], axis=1).view("i8,i8").ravel(), place, place)
    return docs["f0"], docs["f1"], low, high


def repeated_in_groups(length: int):
    """Column function: the segments around one anchor to the ranges of strings that repeat."""

    @F.arrow_udf(FOUND_TYPE)
    def find(lists: pa.Array) -> pa.Array:
        out = []
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        # Some 5,000 segments at a time: their strings and hashes take a few dozen MB.
        parts = np.cumsum(sizes) // 5_000
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            own = lists.slice(rows[0], len(rows)).flatten()
            ids, start, shape = (own.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            groups = np.repeat(np.arange(len(rows)), sizes[rows])
            found = repeated_strings(groups, ids, start, shape, own.field(3).to_pylist(), length)
            ranges = pa.StructArray.from_arrays([pa.array(x) for x in found[1:]], names=["doc_id", "start", "last"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(found[0], minlength=len(rows)))])
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ranges))
        return pa.concat_arrays(out)

    return find


def repeated_one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """Repeats among ``pieces`` of very common anchors: every string is a row of its own and meets its equals by digest."""
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("shape").bitwiseAND(F.lit(0xFFFF)))
    rows = pieces.select("doc_id", "start", "piece", F.explode(starts).alias("step")).select(
        F.struct("doc_id", (F.col("start") + F.col("step")).alias("start")).alias("place"),
        F.sha2(F.substring("piece", (F.col("step") + 1).cast("int"), F.lit(length)), 256).alias("digest"),
    )
    first = rows.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("final")).where("first < final")
    later = rows.join(first, "digest").where("place > first")
    return later.select("place.doc_id", "place.start", F.col("place.start").alias("last"))


def repeated_ranges(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, max_segments: int = MAX_SEGMENTS, chunk_bytes: int = CHUNK_BYTES, many: int = MANY
) -> DataFrame:
    """doc_id, start, last: ranges of string starts (bytes from 0) at which an earlier string begins anew."""
    in_group = Window.partitionBy("group").orderBy("segment", "doc_id", "start")
    settled, dealt = F.col("anchor").isNull(), F.col("anchor").isNotNull() & (F.col("shape") >= DEALT)
    # Rows without an anchor are settled; they are spread by their id.
    group = F.when(settled, F.xxhash64("doc_id", "start")).when(dealt, F.xxhash64("segment")).otherwise(F.col("anchor"))
    met = find_segments(docs, length, gram, chunk_bytes, many).withColumn("group", group)
    met = met.withColumns({"before": F.lag("segment").over(in_group), "after": F.lead("segment").over(in_group)})
    repeat = settled | F.coalesce(F.col("before") == F.col("segment"), F.lit(False))
    company = dealt | F.coalesce("before", "after").isNotNull()
    met = met.where(settled | (F.octet_length("segment") > 0)).where(repeat | company).select(
        "anchor", "doc_id", "start", F.col("shape").bitwiseAND(F.lit(DEALT - 1)).alias("shape"), settled.alias("settled"), repeat.alias("repeat")
    )
    met = stored(met, "segments")
    last = F.col("start") + F.when(F.col("settled"), F.col("shape")).otherwise(F.col("shape").bitwiseAND(F.lit(0xFFFF)))
    whole = met.where("repeat").select("doc_id", "start", last.alias("last"))

    edges = met.where("not repeat")
    sizes = edges.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1")
    wanted = edges.join(sizes, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "shape", "segments")).alias("wanted")
    )
    binary = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def cut_out(w: Column) -> Column:
        size = w["shape"].bitwiseAND(F.lit(0xFFFF)) + length
        piece = F.substring(F.col("text"), (w["start"] + 1).cast("int"), size.cast("int"))
        return F.struct(w["anchor"].alias("anchor"), w["start"].alias("start"), w["shape"].alias("shape"), w["segments"].alias("segments"), piece.alias("piece"))

    pieces = binary.join(wanted, "doc_id").select("doc_id", F.explode(F.transform("wanted", cut_out)).alias("w")).select("doc_id", "w.*")
    pieces = stored(pieces, "edges")
    groups = pieces.where(F.col("segments") <= max_segments).groupBy("anchor").agg(
        F.collect_list(F.struct("doc_id", "start", "shape", "piece")).alias("group")
    )
    sorted_out = groups.select(F.explode(repeated_in_groups(length)("group")).alias("r")).select("r.*")
    common = repeated_one_by_one(pieces.where(F.col("segments") > max_segments), length)
    return whole.union(sorted_out).union(common)


def cut(length: int):
    """Column function: a binary text and its ranges to what is left and how much went."""
    kind = StructType([StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())])

    @F.arrow_udf(kind)
    def cut_texts(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, ranges):
            text, at, spans, kept = text.as_py() or b"", 0, 0, []
            for r in sorted((r["start"], r["last"] + length) for r in found.as_py() or []):
                if r[0] > at or not spans:
                    kept.append(text[at : r[0]])
                    spans += 1
                at = max(at, r[1])
            kept.append(text[at:])
            left = b"".join(kept)
            rows.append((len(text), len(text) - len(left), spans, left))
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut_texts


def numbered(rows: DataFrame) -> DataFrame:
    """The different ``rows`` (doc_id, text, digest), with a ``number`` that sorts them by id and digest."""
    different = rows.where("doc_id is not null").dropDuplicates(["doc_id", "digest"])
    # The sorted partitions follow on one another, and so do the numbers dealt in them.
    return stored(different.orderBy("doc_id", "digest").withColumn("number", F.monotonically_increasing_id()), "numbered")


def remove_repeats(docs: DataFrame, length: int = LENGTH, **options) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the bytes that are left) of every document."""
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    compared, key = rows.where("doc_id is not null"), ["doc_id"]
    shared = not compared.groupBy("doc_id").count().where("count > 1").isEmpty()
    if shared:
        rows, key = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256)), ["doc_id", "digest"]
        different = numbered(rows)
        compared = different.select(F.col("number").alias("doc_id"), "text")
    ranges = repeated_ranges(compared, length, **options)
    # Stored, so that the shuffled passages are gone before the texts are shuffled.
    by_doc = stored(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("ranges")), "ranges")
    if shared:
        by_doc = by_doc.withColumnRenamed("doc_id", "number").join(different.drop("text"), "number").drop("number")
    joined = rows.join(by_doc, key, "left")
    return joined.select("doc_id", cut(length)(F.col("text").cast("binary"), "ranges").alias("c")).select("doc_id", "c.*")
