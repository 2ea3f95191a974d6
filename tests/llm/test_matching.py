"""Benchmark passages, repeated passages and near-duplicates against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aviary.llm import decontaminate, repeats, simhash
from aviary.operators.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def hits(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        size = min(window, len(own))
        parts = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in parts:
                hit |= set(range(i, i + size))
                found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(6)] + ["É", "x-y", "it's"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.randrange(1, 14))) for i in range(12)] + [(12, None), (13, " . "), (None, "w1"), (3, text(9))]
    docs = [(i, text(rng.randrange(0, 90)), "mine") for i in range(120)] + [(500, None, None), (501, "", ""), (502, items[0][1].upper(), None), (502, items[0][1].upper(), None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, matches_of_block string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted((d[0], *hits(d[1], items, 5)) for d in docs)
    for max_bytes in (10_000, 150):  # one block, and several passes
        found = decontaminate.find_benchmark_text(table, benchmark, window=5, max_bytes=max_bytes).collect()
        assert sorted((r.doc_id, r.matches.n_words, r.matches.n_hit, sorted(set(r.matches.item_ids))) for r in found) == expected
        assert all(sum(s.n_words for s in r.matches.spans) == r.matches.n_hit for r in found)
    clean = decontaminate.remove_contaminated(table, benchmark, window=5)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(e[0] for e in expected if not e[2])
    assert decontaminate.remove_contaminated(table, benchmark.limit(0)).count() == len(docs)
    assert decontaminate.remove_contaminated(table.limit(0), benchmark).count() == 0


def test_items_without_an_id_are_searched_for(spark):
    docs = spark.createDataFrame([(1, "so one two three"), (2, "four"), (3, "five")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(None, "one two three"), (7, "four"), (None, None)], "item_id bigint, text string")
    found = decontaminate.find_benchmark_text(docs, benchmark).collect()
    assert {r.doc_id: (r.matches.n_hit, r.matches.item_ids) for r in found} == {1: (3, []), 2: (1, ["7"]), 3: (0, [])}
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()] == [3]


def test_longest_match_goes_beyond_the_window(spark):
    item = " ".join(f"t{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"so {item[:80]} end"), (2, "t1 t2")], "doc_id bigint, text string")
    found = decontaminate.find_benchmark_text(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    longest = {r.doc_id: r.matches.longest for r in found.collect()}
    assert longest == {1: len(item[:80].rsplit(" ", 1)[0].split()), 2: 0}


def test_longest_match_of_full_and_partial_copies_in_one_shard():
    item = [f"t{i}" for i in range(30)]
    parts = [item, item[:12], item[:9], [*item[:20], "t3"], item[5:17], ["t0", *item[:15], "t0"]]
    queries = decontaminate.build_queries([("1", " ".join(item).encode())])
    together = decontaminate.match_shard([" ".join(p).encode() for p in parts], queries)
    assert [m["longest"] for m in together] == [30, 12, 0, 20, 12, 15]


def test_texts_of_repeated_words():
    items = [("1", b"so " * 300), ("2", b"so " * 12), ("3", b"so la " * 9), ("4", b"la")]
    queries = decontaminate.build_queries(items)
    texts = [b"so " * 400_000, b"so " * 11, b"so " * 9 + b"la so", b"so la " * 100_000, b"so"]
    found = decontaminate.match_shard(texts, queries)
    assert [m["n_hit"] for m in found] == [400_000, 11, 1, 200_000, 0]
    assert [m["longest"] for m in found] == [300, 11, 1, 18, 0]
    assert [m["item_ids"] for m in found] == [["1", "2"], ["1", "2"], ["4"], ["3", "4"], []]


def kept_bytes(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            gone |= set(range(i, i + length)) if part in seen else set()
            seen.add(part)
        out[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    return out


def test_repeated_passages(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choice("abcé \n") for _ in range(rng.randrange(10, 70))) for _ in range(12)]
    docs = [(i, "".join(rng.choice(pool) if rng.random() < 0.6 else str(rng.random()) for _ in range(rng.randrange(0, 9)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "a" * 500), (203, "ab" * 200), (204, docs[3][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, start int")
    expected = kept_bytes(docs, 30)
    # Sorted groups; single strings for common anchors; long texts in pieces; common anchors dealt out in some chunks.
    for options in ({}, {"max_segments": 3}, {"chunk_bytes": 70}, {"chunk_bytes": 900, "many": 1}):
        left = repeats.remove_repeats(table, 30, gram=8, **options).collect()
        assert {r.doc_id: bytes(r.kept) for r in left} == expected
        assert all(r.n_bytes - r.n_removed == len(r.kept) for r in left)


def test_segments_around_a_common_line_spread(spark):
    line = "a line that every document of the collection holds somewhere in its text, word for word, as a footer does, and then some more"
    docs = spark.range(1, 3001).selectExpr("id as doc_id", f"concat(sha2(string(id), 512), '{line}', sha2(string(-id), 512)) as text")
    rows = repeats.find_segments(docs.repartition(8), repeats.LENGTH, repeats.GRAM).where("anchor is not null")
    left = rows.where(F.col("shape") < repeats.DEALT).groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert rows.groupBy("anchor").count().agg(F.max("count")).first()[0] > 1000
    assert left <= 8 * (repeats.MANY + 1)
    removed = repeats.remove_repeats(docs).groupBy("n_removed").count().collect()
    assert sorted(map(tuple, removed))[0] == (0, 1) and all(r.n_removed >= len(line) for r in removed if r.n_removed)


def test_rows_that_share_an_id_are_compared_too(spark):
    text = "the same passage in every row, and long enough to count"
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (3, text)], "doc_id bigint, text string")
    left = sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(table, 30, gram=8).collect())
    assert left == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0), (3, 0)]
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_a_table_loaded_twice_loses_the_same_passages(spark):
    rng = random.Random(9)
    pool = ["".join(rng.choice("abcé \n") for _ in range(rng.randrange(20, 70))) for _ in range(9)]
    docs = [(i - 40, "".join(rng.choice([*pool, str(rng.random())]) for _ in range(rng.randrange(0, 7)))) for i in range(80)]
    expected = kept_bytes(docs, 30)
    table = spark.createDataFrame(docs * 2, "doc_id bigint, text string").repartition(5)
    left = repeats.remove_repeats(table, 30, gram=8).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in left) == sorted([*expected.items()] * 2)


def test_different_texts_of_one_id_keep_a_shared_passage_once(spark):
    passage = "a passage that both versions of the page hold in full"
    table = spark.createDataFrame([(1, passage + " old"), (1, "new " + passage), (2, passage)], "doc_id bigint, text string")
    left = repeats.remove_repeats(table, 30, gram=8).collect()
    assert sum(passage.encode() in bytes(r.kept) for r in left) == 1
    assert [len(r.kept) for r in left if r.doc_id == 2] == [0]


def test_segments_with_colliding_hashes_are_no_repeats(monkeypatch):
    class Colliding(repeats.PrefixHashes):
        def of(self, start, length):
            return super().of(start, length) if np.isscalar(length) else np.zeros(len(start), np.uint64)

    monkeypatch.setattr(repeats, "PrefixHashes", Colliding)
    texts = [b"one text of thirty characters.", b"another, just as long as that.", b"one text of thirty characters."]
    found = repeats.segments_of(np.arange(3), texts, 30, 8)
    assert [(d, a is None) for d, a in zip(found["doc_id"].tolist(), found["anchor"].to_pylist())] == [(0, False), (1, False), (2, True)]
    assert len(set(found["segment"].to_pylist()[:2])) == 2


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicate_groups(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(300)}" for _ in range(150)] for _ in range(12)]
    docs = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(0, 3)):
            words[rng.randrange(150)] = "Neu"
        docs.append((i, " ".join(words)))
    docs += [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one\ttwo")]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, component_id int")
    prints = {i: fingerprint(t) for i, t in docs}
    found = simhash.near_duplicate_groups(table).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(prints)
    one_each = simhash.keep_one_of_each_group(table)
    assert one_each.columns == table.columns
    assert sorted(r.doc_id for r in one_each.collect()) == sorted(set(groups_by_brute_force(prints).values()))


def test_links_survive_the_splitting_of_full_buckets(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 6))) for _ in range(250)}
    prints |= {rng.getrandbits(64) for _ in range(50)}
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print bigint"), max_bucket=30)
    found = {p: p for p in signed} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: g for i, g in groups_by_brute_force({p: p % 2**64 for p in signed}).items()}


def test_near_duplicates_of_odd_tables(spark):
    table = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id bigint, text string")
    assert sorted(str(r.component_id) for r in simhash.near_duplicate_groups(table).collect()) == ["1", "1", "None"]
    assert simhash.keep_one_of_each_group(table).count() == 2
    assert simhash.near_duplicate_groups(table.limit(0)).count() == 0


def test_unrelated_texts_of_one_id_both_stay(spark):
    old, new = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(0, new.upper()), (1, old), (1, new), (2, old.upper()), (3, "c d"), (3, "e f"), (3, "e f")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(tuple(r) for r in simhash.keep_one_of_each_group(table).collect())
    assert kept == [(0, new.upper()), (1, old), (3, "c d"), (3, "e f")]
