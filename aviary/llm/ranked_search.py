"""The best documents for each of many queries, ranked in one pass over the corpus.

A document's score for a query is the sum of what each of the query's terms
gives: more for rare terms and for terms that a document repeats, less in long
documents. Queries share terms, so most of these sums have common parts. They
are worked out once:

1. Terms that occur in exactly the same queries form a group.
2. Two groups that several queries share are joined to a new one, those shared
   by most first, until no two are shared. That makes a graph of sums.
3. For every document each group's sum is built from the two it consists of,
   and each query adds up the few groups that are left in its list.

Every task keeps only its best documents of each query. The queries go to the
tasks in blocks of bounded size; each block reads the documents twice, for the
term statistics and for the scores.

Terms are runs of ASCII letters and digits and of all non-ASCII characters,
with A to Z lower-cased. All arithmetic but the logarithm is on integers.

Nulls and odd cases: a null or empty text has no terms and is never found. Rows
of the queries that share an id, or have none, are one query with the terms of
all. Repeated documents are ranked each. Documents without an id come last
among equal scores. A query without terms, or an empty corpus, finds nothing.
Very long texts are read in pieces.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from aviary.llm.words import word_pieces

TOP = 50
LENGTH_PERCENT = 50  # how much of a term's value depends on the document's length
SATURATION = 20  # tenths of the number of occurrences that give half of a term's most, in a document of mean length
UNIT = 1_000_000_000

BLOCK_BYTES = 2_000_000
BLOCK_QUERIES = 1_000
#: Pairs are sought among so many groups, those in most queries; the others are added up one by one.
SHARED_GROUPS = 2_000
SUM_BYTES = 32_000_000
NO_ID = 2**63 - 1
MERGE_PARTS = 64


@dataclass(frozen=True)
class SharedSums:
    """The graph of sums of a block of queries."""

    terms: dict[bytes, int]
    group: np.ndarray  # number of each term's group
    groups: int
    pairs: list[tuple[int, int]]  # sum number groups + i is that of these two earlier ones
    parts: list[np.ndarray]  # the sums that each query adds up


def share_sums(queries: list[set[bytes]], shared_groups: int = SHARED_GROUPS) -> SharedSums:
    users = defaultdict(list)
    for number, terms in enumerate(queries):
        for term in terms:
            users[term].append(number)
    terms = {term: number for number, term in enumerate(sorted(users))}
    signatures: dict[tuple[int, ...], int] = {}
    group = np.array([signatures.setdefault(tuple(users[term]), len(signatures)) for term in terms], np.int64)
    parts: list[list[int]] = [[] for _ in queries]

    def settle(node: int, members) -> None:
        for query in members:
            parts[query].append(node)

    common = sorted((s for s in signatures if len(s) > 1), key=lambda s: (-len(s), s))
    for signature in [s for s in signatures if len(s) == 1] + common[shared_groups:]:
        settle(signatures[signature], signature)
    nodes = [signatures[s] for s in common[:shared_groups]]
    member = np.zeros((len(nodes), len(queries)), bool)
    for row, signature in enumerate(common[:shared_groups]):
        member[row, list(signature)] = True

    pairs: list[tuple[int, int]] = []
    while len(nodes) > 1:
        together = member.astype(np.float32) @ member.T.astype(np.float32)
        np.fill_diagonal(together, 0)
        best = together.argmax(axis=1)
        rows = np.arange(len(nodes))
        # Each of the two is the other's best partner; the pair shared by most always is such a one.
        left = np.flatnonzero((best[best] == rows) & (rows < best) & (together[rows, best] > 1))
        if not len(left):
            break
        right = best[left]
        both = member[left] & member[right]
        member[left] &= ~both
        member[right] &= ~both
        nodes += range(len(signatures) + len(pairs), len(signatures) + len(pairs) + len(left))
        pairs += [(nodes[a], nodes[b]) for a, b in zip(left.tolist(), right.tolist())]
        member = np.vstack([member, both])
        open_rows = member.sum(axis=1) > 1
        for row in np.flatnonzero(~open_rows):
            settle(nodes[row], np.flatnonzero(member[row]).tolist())
        nodes = [node for node, still in zip(nodes, open_rows) if still]
        member = member[open_rows]
    for row, node in enumerate(nodes):
        settle(node, np.flatnonzero(member[row]).tolist())
    return SharedSums(terms, group, len(signatures), pairs, [np.array(sorted(p), np.int64) for p in parts])


def term_counts(text: bytes | None, terms: dict[bytes, int]) -> tuple[int, Counter]:
    """Number of all terms of a text, and how often each of ``terms`` (by number) occurs in it."""
    length, found = 0, Counter()
    for words in word_pieces(text):
        length += len(words)
        found.update(map(terms.get, words))
    found.pop(None, None)
    return length, found


def statistics(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the number of documents that hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                length, found = term_counts(text.as_py(), terms)
                totals[list(found)] += 1
                totals[-2:] += (length > 0, length)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(terms) + 2, np.int64)
    for row in counted.collect():  # One row for each term of the block.
        totals[row.term] = row.n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def score_batch(texts: list[bytes | None], shared: SharedSums, weights: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
    """Scores by query and document."""
    places, numbers, times, norms = [], [], [], []
    for place, text in enumerate(texts):
        length, found = term_counts(text, shared.terms)
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // max(total_terms, 1)
        places += [place] * len(found)
        numbers += found.keys()
        times += found.values()
        norms += [norm] * len(found)
    numbers, times = np.array(numbers, np.int64), np.array(times, np.int64)
    value = weights[numbers] * (UNIT * times // (1000 * times + SATURATION * np.array(norms, np.int64)))
    sums = np.zeros((shared.groups + len(shared.pairs), len(texts)), np.int64)
    np.add.at(sums, (shared.group[numbers], np.array(places, np.int64)), value)
    for number, (a, b) in enumerate(shared.pairs, shared.groups):
        np.add(sums[a], sums[b], out=sums[number])
    return np.array([sums[parts].sum(axis=0) for parts in shared.parts])


def keep_best(best: np.ndarray, top: int) -> np.ndarray:
    """Of rows (query, score, document), the ``top`` of each query, ties to the smaller document."""
    best = best[:, np.lexsort((best[2], -best[1], best[0]))]
    first = np.searchsorted(best[0], best[0])
    return best[:, np.arange(best.shape[1]) - first < top]


def searcher(shared: SharedSums, ids: pa.Array, weights: np.ndarray, documents: int, total_terms: int, top: int):
    """Function for ``mapInArrow``: (doc_id, text) to the best documents of the task for each query."""
    step = max(1, SUM_BYTES // (8 * (shared.groups + len(shared.pairs) + len(shared.parts))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        least = np.ones(len(shared.parts), np.int64)  # the lowest score that can still be among the best
        for batch in batches:
            for begin in range(0, batch.num_rows, step):
                part = batch.slice(begin, step)
                doc_ids = part.column(0).fill_null(NO_ID).to_numpy()
                texts = [text.as_py() for text in part.column(1).cast(pa.binary())]
                scores = score_batch(texts, shared, weights, documents, total_terms)
                query, place = np.nonzero(scores >= least[:, None])
                best = keep_best(np.hstack([best, [query, scores[query, place], doc_ids[place]]]), top)
                last = np.searchsorted(best[0], np.arange(len(least)), "right") - 1
                full = np.bincount(best[0], minlength=len(least)) == top
                least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])], names=["item_id", "doc_id", "score"]
        )

    return search


def query_blocks(queries: DataFrame, max_bytes: int = BLOCK_BYTES, max_queries: int = BLOCK_QUERIES) -> Iterator[dict]:
    """Terms by query id, in blocks dealt by hash; one block is on the driver at a time."""
    rows = queries.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    count, size = rows.agg(F.count("*"), F.sum(F.length("text"))).first()
    blocks = 1 + max(count // max_queries, (size or 0) // max_bytes)
    for block in range(blocks):
        terms = defaultdict(set)
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            for words in word_pieces(bytes(row.text)):
                terms[row.item_id].update(words)
        if terms:
            yield terms


def best_of(found: DataFrame, top: int, *keys: str) -> DataFrame:
    """The ``top`` rows by score of every key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, max_bytes: int = BLOCK_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents of every query that score above 0.

    ``docs`` has integer ``doc_id`` and ``text``, ``queries`` have ``item_id`` and ``text``.
    """
    id_type = queries.schema["item_id"].dataType
    result_type = StructType([StructField("item_id", id_type), StructField("doc_id", LongType()), StructField("score", LongType())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], result_type)
    for terms in query_blocks(queries, max_bytes):
        shared = share_sums(list(terms.values()))
        documents, total_terms, frequency = statistics(texts, shared.terms)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        ids = pa.array(list(terms), to_arrow_type(id_type))
        found = found.union(texts.mapInArrow(searcher(shared, ids, weights, documents, total_terms, top), result_type))
    # Many tasks bring rows of one query: they are merged in parts first.
    parts = best_of(found.withColumn("part", F.spark_partition_id() % MERGE_PARTS), top, "item_id", "part")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return best_of(parts, top, "item_id").select("item_id", F.col("rank").cast(IntegerType()), doc_id.alias("doc_id"), "score")
