"""Benchmark passages in documents, found with suffix arrays over the documents.

Each task cuts its documents into shards of bounded size and sorts the
suffixes of a shard, word by word. Every suffix of every benchmark item is
then looked up by binary search: the suffixes that begin with the same words
lie side by side, and the range narrows with each further word until nothing
is left. That gives every place where the suffix's first window occurs, and
how far the verbatim match goes on there. Suffixes that can't hold a match (a word that no item has comes too
soon) are left out before the sort.

A window is ``WINDOW_WORDS`` consecutive words of an item; an item of fewer
words is one window. Words are runs of ASCII letters and digits and of all
non-ASCII characters, compared after lower-casing A to Z.

The benchmark goes to the tasks in blocks of at most about
``MAX_BLOCK_BYTES``; a larger one takes several passes over the documents.

Nulls: a null text has no words, on either side; the words of an item without
an id are hits like others, but no id is listed for them. Items that share an
id count as one. An empty benchmark hits nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from aviary.llm.storage import free_name, stored

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 8_000_000
SHARD_BYTES = 2_000_000

#: Lower-cases A to Z and turns every ASCII character outside letters and digits into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SPAN_TYPE = StructType([StructField("first_word", LongType()), StructField("n_words", LongType())])
MATCHES_TYPE = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("item_ids", ArrayType(StringType())),
    StructField("longest", LongType()),
    StructField("spans", ArrayType(SPAN_TYPE)),
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """A block of benchmark items as one array of word numbers, each item followed by -1."""

    vocabulary: dict[bytes, int]  # numbers from 1 up
    words: np.ndarray
    starts: np.ndarray  # where a suffix of an item begins
    items: np.ndarray  # number of the suffix's item
    windows: np.ndarray  # length of the window that begins there, 0 if none does
    ids: list[str | None]
    shortest: int


def build_queries(rows: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS) -> Queries:
    vocabulary: dict[bytes, int] = {}
    words, starts, items, windows, ids = [], [], [], [], []
    for item_id, text in rows:
        own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        if own:
            length = min(window, len(own))
            for place in range(len(own) - length + 1):
                starts.append(len(words) + place)
                items.append(len(ids))
                windows.append(length)
            words += [*own, -1]
            ids.append(item_id)
    return Queries(
        vocabulary, np.array(words, np.int64), np.array(starts, np.int64), np.array(items, np.int64),
        np.array(windows, np.int64), ids, min(windows, default=1),
    )


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes that begin there, compared over ``depth`` words at least.

    Prefix doubling: the rank by ``k`` words and the rank of what follows
    them give the rank by ``2 * k`` words.
    """
    rank = np.zeros(len(words) + 1, np.int64)
    rank[: len(words)] = np.unique(words, return_inverse=True)[1] + 1
    covered = 1
    while covered < depth:
        follows = rank[np.minimum(np.arange(len(words)) + covered, len(words))]
        joint = rank[:-1] * (rank.max() + 1) + follows
        ranked = np.unique(joint, return_inverse=True)[1] + 1
        if ranked.max(initial=0) == rank.max():
            break
        rank[: len(words)] = ranked
        covered *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def first_not_below(words, order, low, high, depth, wanted):
    """Binary search, for many ranges at once: the first suffix whose word at ``depth`` is ``wanted`` or more."""
    low, high = low.copy(), high.copy()
    while (searching := low < high).any():
        middle = (low + high) // 2
        at = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
        below = searching & (at < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(searching & ~below, middle, high)
    return low


def look_up(words: np.ndarray, order: np.ndarray, queries: Queries):
    """For every benchmark suffix the range of its window's places in ``order``; and these places once more, as ranges with the length of their match."""
    count = len(queries.starts)
    low, high = np.zeros(count, np.int64), np.full(count, len(order))
    window_range = np.zeros((count, 2), np.int64)
    ended = [np.zeros((0, 3), np.int64)]
    active, depth = np.arange(count), 0
    while len(active):
        wanted = queries.words[queries.starts[active] + depth]
        begin, end = low[active], high[active]
        # No place goes on where the item ends.
        lower, upper, more = begin.copy(), begin.copy(), wanted > 0
        lower[more] = first_not_below(words, order, begin[more], end[more], depth, wanted[more])
        upper[more] = first_not_below(words, order, lower[more], end[more], depth, wanted[more] + 1)
        for a, b in ((begin, lower), (upper, end)):
            matched = (a < b) & (queries.windows[active] <= depth)
            ended.append(np.column_stack([a[matched], b[matched], np.full(matched.sum(), depth)]))
        low[active], high[active] = lower, upper
        active, depth = active[lower < upper], depth + 1
        full = active[queries.windows[active] == depth]
        window_range[full] = np.column_stack([low[full], high[full]])
    return window_range, np.concatenate(ended)


def spread(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the range and every place in it."""
    sizes = ranges[:, 1] - ranges[:, 0]
    owner = np.repeat(np.arange(len(ranges)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + ranges[owner, 0]


def match_shard(texts: list[bytes | None], queries: Queries) -> list[dict]:
    """One ``MATCHES_TYPE`` value for each text of a shard."""
    get, numbers, sizes = queries.vocabulary.get, [], []
    for text in texts:
        own = words_of(text)
        sizes.append(len(own))
        numbers += [np.fromiter(map(get, own, repeat(0)), np.int64, len(own)), np.zeros(1, np.int64)]
    words = np.concatenate(numbers)
    doc_starts = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
    out = [{"n_words": n, "n_hit": 0, "item_ids": [], "longest": 0, "spans": []} for n in sizes]
    # Known words left from each place to the next unknown one.
    places = np.arange(len(words))
    unknown = np.flatnonzero(words == 0)
    runs = unknown[np.searchsorted(unknown, places)] - places
    starts = np.flatnonzero(runs >= queries.shortest)
    if not len(starts) or not len(queries.starts):
        return out
    # Only the runs that hold such suffixes are sorted.
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + runs[starts] + 1, -1)
    used = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
    short = words[used]
    short_starts = np.searchsorted(used, starts)
    # No match is longer than the longest item, so neither need the order be.
    longest_item = int(np.diff(np.flatnonzero(queries.words < 0), prepend=-1).max()) - 1
    order = suffix_array(short, short_starts, min(int(runs.max()), longest_item))
    window_range, lengths = look_up(short, order, queries)

    # Equal windows, also those of different items, have the same places: each set of places is listed once.
    ranges, of_window = np.unique(np.column_stack([window_range, queries.windows]), axis=0, return_inverse=True)
    owner, place = spread(ranges)
    at = used[order[place]]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + ranges[owner, 2], -1)
    hit = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    for begin, end in turns.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(doc_starts, begin, "right")) - 1
        out[doc]["n_hit"] += end - begin
        out[doc]["spans"].append({"first_word": begin - int(doc_starts[doc]), "n_words": end - begin})
    doc_of = lambda places: np.searchsorted(doc_starts, places, "right") - 1
    in_docs = np.unique(np.column_stack([owner, doc_of(at)]), axis=0)
    in_items = np.unique(np.column_stack([of_window.reshape(-1), queries.items]), axis=0)
    first, last = (np.searchsorted(in_items[:, 0], in_docs[:, 0], side) for side in ("left", "right"))
    owner, place = spread(np.column_stack([first, last]))
    for doc, item in np.unique(np.column_stack([in_docs[owner, 1], in_items[place, 1]]), axis=0).tolist():
        if queries.ids[item] is not None:
            out[doc]["item_ids"].append(queries.ids[item])

    # Longer matches come later and take their places from shorter ones.
    reach = np.zeros(len(order), np.int64)
    for begin, end, length in sorted(set(map(tuple, lengths.tolist())), key=lambda r: r[2]):
        reach[begin:end] = length
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, doc_of(used[order]), reach)
    for doc in np.flatnonzero(top).tolist():
        out[doc]["longest"] = int(top[doc])
    return out


def matcher(queries: Queries):
    """Column function: text to ``MATCHES_TYPE``."""

    @F.arrow_udf(MATCHES_TYPE)
    def matches(texts: pa.Array) -> pa.Array:
        found, shard, size = [], [], 0
        for value in texts.cast(pa.binary()):
            text = value.as_py()
            if shard and size + len(text or b"") > SHARD_BYTES:
                found += match_shard(shard, queries)
                shard, size = [], 0
            shard.append(text)
            size += len(text or b"")
        found += match_shard(shard, queries) if shard else []
        return pa.array(found, to_arrow_type(MATCHES_TYPE))

    return matches


def benchmark_blocks(benchmark: DataFrame, max_bytes: int = MAX_BLOCK_BYTES):
    """The items in blocks of about ``max_bytes`` of text, dealt by hash; one block is on the driver at a time."""
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // max_bytes
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield sorted(((row.item_id, bytes(row.text)) for row in rows), key=lambda item: (item[0] or "", item[1]))


def merged_spans(spans: list[dict]) -> list[dict]:
    """Spans in order, those that overlap or touch made one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first_word"]):
        end = span["first_word"] + span["n_words"]
        if out and span["first_word"] <= out[-1]["first_word"] + out[-1]["n_words"]:
            out[-1]["n_words"] = max(out[-1]["n_words"], end - out[-1]["first_word"])
        else:
            out.append(dict(span))
    return out


@F.arrow_udf(MATCHES_TYPE)
def both_matches(first: pa.Array, second: pa.Array) -> pa.Array:
    """What two blocks of the benchmark found in the same text."""
    out = []
    for a, b in zip(first.to_pylist(), second.to_pylist()):
        spans = merged_spans(a["spans"] + b["spans"])
        items = sorted({*a["item_ids"], *b["item_ids"]})
        out.append({
            "n_words": a["n_words"], "n_hit": sum(s["n_words"] for s in spans), "item_ids": items,
            "longest": max(a["longest"], b["longest"]), "spans": spans,
        })
    return pa.array(out, first.type)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, max_bytes: int = MAX_BLOCK_BYTES, column: str = "matches"
) -> DataFrame:
    """``docs`` with a struct column of the words, hit words, items, longest match and hit spans of each text.

    Each block after the first starts from a written table, so that a task holds one block at a time.
    """
    found = None
    for rows in benchmark_blocks(benchmark, max_bytes):
        search = matcher(build_queries(rows, window))
        if found is None:
            found = docs.withColumn(column, search("text"))
        else:
            more = free_name(found, "more_matches")
            found = stored(stored(found, "matches").withColumn(more, search("text")), "matches")
            found = found.withColumn(column, both_matches(column, more)).drop(more)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with the columns of ``docs``."""
    name = free_name(docs, "matches")
    return find_benchmark_text(docs, benchmark, window, column=name).where(F.col(name)["n_hit"] == 0).drop(name)
