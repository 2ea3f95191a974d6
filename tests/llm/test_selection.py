"""Importance resampling, ranked search and source mixes against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from aviary.llm import importance, mixing, ranked_search, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_text(rng, length, vocabulary):
    return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(length))


VOCABULARY = [f"W{i}" for i in range(30)] + ["É", "ñu", "x9", "漢字"] + ["the"] * 12


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    docs = [(i, made_up_text(rng, rng.randrange(0, 120), VOCABULARY), f"s{i % 3}") for i in range(300)]
    docs += [(500, None, None), (501, "", ""), (502, "!?", None), (None, docs[0][1], "s1"), (7, docs[7][1], "s1"), (7, "the end", "s9")]
    docs += [(600 + i, "the the W1", "s0") for i in range(90)]
    items = [(i, made_up_text(rng, rng.randrange(1, 25), VOCABULARY)) for i in range(15)]
    items += [(20, None), (21, "..."), (None, "W1 W2"), (3, "W4 unheard"), (3, items[3][1])]
    return docs, items


@pytest.mark.parametrize("size", [1, 7, 100])
def test_pieces_hold_all_words(size):
    text = "  One two,three É" * 9 + "end"
    pieces = list(words.word_pieces(text.encode(), size))
    assert [w.decode() for piece in pieces for w in piece] == words_of(text)
    assert list(words.word_pieces(None)) == []


def features(text):
    own = words_of(text)
    return Counter(crc32(" ".join(own[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(own) - n + 1))


def test_features_do_not_depend_on_the_pieces(monkeypatch):
    text = "One two three four five six " * 20
    monkeypatch.setattr(importance, "word_pieces", lambda t: words.word_pieces(t, 9))
    n_words, counts = importance.bucket_counts(text.encode())
    assert n_words == 120 and {b: c for b, c in enumerate(counts.tolist()) if c} == features(text)


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    for top in (1, 2, 900, 10**7):
        counts, gains = rng.integers(0, top, 10_000), rng.integers(-top, top, 10_000)
        assert importance.weight_of(counts, *importance.gain_planes(gains)) == int(counts @ gains)
    assert importance.weight_of(np.zeros(10_000, np.int64), *importance.gain_planes(gains)) == 0


def drawn_by_hand(docs, items, share, min_words):
    corpus, target = Counter(), Counter()
    for row in docs:
        corpus += features(row[1])
    for row in items:
        target += features(row[1])
    size, wanted = sum(corpus.values()), sum(target.values())
    out = []
    for doc_id, text, *_ in docs:
        weight = sum(
            n * math.floor(1000 * math.log((target[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (wanted + 10_000))))
            for b, n in features(text).items()
        )
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(words_of(text)), sum(features(text).values()), weight, score])
    order = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    return out, order[: share * len(order) // 100]


@pytest.mark.parametrize("share", [5, 60, 100])
def test_importance_resampling(spark, corpus, share):
    docs, items = corpus
    table = spark.createDataFrame(docs, "doc_id bigint, text string, rank string")
    found = importance.resample(table, spark.createDataFrame(items, "item_id bigint, text string"), share).collect()
    rows, order = drawn_by_hand(docs, items, share, 20)
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((key(r[:5]) for r in found)) == sorted(map(key, rows))
    got = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(order) + 1))
    assert [(r.doc_id, r.score) for r in got] == [(r[0], r[4]) for r in order]


def test_importance_of_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id bigint, text string, source string")
    none = docs.limit(0)
    assert importance.resample(none, docs).count() == 0
    assert importance.resample(docs, none).where("rank is not null").count() > 0


def ranked_by_hand(docs, items, top):
    terms = defaultdict(set)
    for item_id, text in items:
        if text is not None:
            terms[item_id] |= set(words_of(text))
    counted = [(doc_id, Counter(words_of(text))) for doc_id, text, *_ in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for t, f in frequency.items()}
    out = []
    for item_id, own in terms.items():
        scores = []
        for doc_id, count in counted:
            m = 50 + 50 * count.total() * n_docs // total
            score = sum(weight[t] * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in own if count[t])
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("max_bytes", [10_000, 200])
def test_ranked_search(spark, corpus, max_bytes):
    docs, items = corpus
    table = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string").repartition(5)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked_search.search(table, queries, 20, max_bytes).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(ranked_by_hand(docs, items, 20), key=repr)
    assert ranked_search.search(table.limit(0), queries).count() == 0
    assert ranked_search.search(table, queries.limit(0)).count() == 0


@pytest.mark.parametrize("shared_groups", [0, 5, 2000])
def test_shared_sums_add_up_to_every_query(shared_groups):
    rng = random.Random(4)
    queries = [{b"w%d" % rng.randrange(60) for _ in range(rng.randrange(0, 40))} for _ in range(30)] * 2
    shared = ranked_search.share_sums(queries, shared_groups)
    holds = [Counter() for _ in range(shared.groups)]
    for term, number in shared.terms.items():
        holds[shared.group[number]][term] += 1
    for a, b in shared.pairs:
        holds.append(holds[a] + holds[b])
    for terms, parts in zip(queries, shared.parts):
        assert sum((holds[p] for p in parts), Counter()) == Counter(terms)
    if shared_groups == 2000:  # Half of the queries repeat the others and share everything with them.
        assert all(len(parts) <= 1 for parts in shared.parts)


def targets_by_hand(sizes, weights, most):
    total, capped = sum(sizes.values()), {}
    while True:
        open_sources = {s: w for s, w in weights.items() if s not in capped}
        left = total - sum(capped.values())
        share = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        over = {s: most * sizes[s] for s in share if share[s] > most * sizes[s] + 1e-9}
        if not over:
            return capped | share
        capped |= over


def test_source_mix(spark, corpus):
    rng = random.Random(6)
    docs = [(i, "x  y\tz\n" * rng.randrange(0, 9) + "é", f"s{min(i % 40, 9)}") for i in range(4000)] + corpus[0]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string").withColumn("size", mixing.word_count(mixing.F.col("text")))
    sizes = mixing.cycled_weights(mixing.source_sizes(table), (1, 2, 3))
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    by_hand = Counter()
    for _, text, source in docs:
        by_hand[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(by_hand, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    want = targets_by_hand(by_hand, weights, 3)
    assert {s: r.source_size for s, r in targets.items()} == dict(by_hand)
    assert {s: r.target for s, r in targets.items()} == pytest.approx(want)
    assert any(w == 3 * by_hand[s] for s, w in want.items() if w) and any(w < 3 * by_hand[s] for s, w in want.items())

    mixed = mixing.with_copies(table, mixing.source_targets(sizes))
    rows = mixed.collect()
    assert len(rows) == len(docs) and sorted(rows, key=repr) == sorted(mixed.repartition(3).collect(), key=repr)
    taken = Counter()
    for r in rows:
        rate = r.target / r.source_size if r.source_size else 0
        assert math.floor(rate) <= r.copies <= math.ceil(rate) <= 3
        taken[r.source] += r["size"] * r.copies
    for source in order[:-2]:
        if by_hand[source] > 1000:
            assert taken[source] == pytest.approx(want[source], rel=0.15)
    emitted = mixing.emit(mixed)
    assert emitted.columns == table.columns and emitted.count() == sum(r.copies for r in rows)
    none = table.limit(0)
    assert mixing.with_copies(none, mixing.source_targets(mixing.cycled_weights(mixing.source_sizes(none), (1,)))).count() == 0
