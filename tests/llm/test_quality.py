"""Quality measures, rules and ranking against plain Python versions."""

import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from aviary.llm import jobs, quality_ranking, quality_rules
from aviary.llm.measures import MEASURES, measure_text

DOCS = "doc_id bigint, text string, lang string, kept string, measures string"
#: Invented junk for the test.
JUNK = " ".join(f"buy$$$ now{i}###" for i in range(40))


def prose(seed: int, words: int = 80) -> str:
    return " ".join(f"word{(seed * 7919 + i * i) % 9973}" for i in range(words)) + "."


@pytest.mark.parametrize("text", ["", " \n\t", "a b a b a b a", "x\n\nx\n x\nx", "é#ü |\x0b<b>\x1c", "to be or not to be or not"])
def test_measures_match_their_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    got = dict(zip(MEASURES, measure_text(text.encode())))
    assert got["n_words"] == len(words)
    assert got["word_chars"] == sum(map(len, words))
    assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert got["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
    assert got["n_repeat_words"] == len(covered)


def test_binomial_tail_is_exact():
    exact = sum(comb(40, i) * 0.1**i * 0.9 ** (40 - i) for i in range(4))
    assert quality_rules.binomial_tail(3, 40, 0.1) == pytest.approx(exact)


def test_levels_stop_where_the_bound_fails():
    # 1,000 good documents and none above severity 2: everything above it may go.
    assert quality_rules.strictest_level({0: 900, 2: 100}, 0.01, 0.05) == 3
    # Too few labels prove nothing.
    assert quality_rules.strictest_level({0: 50}, 0.01, 0.05) == quality_rules.LEVELS + 1


def test_rules_drop_junk_and_keep_the_columns(spark):
    good = [(i, prose(i), "en", "mine", None) for i in range(700)]
    odd = [(900, None, None, None, None), (901, "", "en", None, None), (902, JUNK, "en", "x", "y"), (902, JUNK, "en", "x", "y"), (903, JUNK, "fr", "x", "y"), (904, prose(904), None, "x", "y")]
    docs = spark.createDataFrame(good + odd, DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(700)] + [(902, 0), (None, None)], "doc_id bigint, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    # No French document has a label, so only the base rules hold there.
    assert ids == set(range(700)) | {903, 904}
    assert quality_rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_ranking_separates_held_out_labels(spark, data_root):
    labels = jobs.read(spark, f"{data_root}/sf0.01", "labels")
    ranked = jobs.rank_document_quality(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id")
    right, rows = ranked.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert rows > 50 and right / rows > 0.93


def test_ranking_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, JUNK), (3, JUNK), (None, prose(1))], "doc_id bigint, text string")
    none = quality_ranking.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    one = quality_ranking.train(docs, spark.createDataFrame([(3, 1), (None, 0)], "doc_id bigint, quality int"))
    both = quality_ranking.train(docs, spark.createDataFrame([(3, 0), (2, 1), (1, None)], "doc_id bigint, quality int"))
    for ranking in (none, one, both):
        scores = [row.score for row in quality_ranking.rank(docs, ranking).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


def test_repeated_rows_prove_nothing_more(spark):
    labels = spark.createDataFrame([(i, 1) for i in range(700)], "doc_id bigint, quality int")
    once = spark.createDataFrame([(1, "en", 0)], "doc_id bigint, stratum string, severity int")
    many = spark.createDataFrame([(i, "en", 0) for i in range(700)], "doc_id bigint, stratum string, severity int")
    level = lambda table: quality_rules.calibrate(table, labels).first().reject_from
    repeated = once.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(700)))).drop("n")
    assert level(repeated) == level(once) == quality_rules.LEVELS + 1 > level(many)


def test_rows_of_one_id_count_once_in_the_fit(spark):
    rows = [(i, prose(i) if i % 2 else JUNK + str(i)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, quality int")
    ranking = [quality_ranking.train(spark.createDataFrame(r, "doc_id bigint, text string"), labels) for r in (rows, rows + [rows[3]] * 90)]
    assert ranking[0] == ranking[1]


def test_pair_weights_have_the_lowest_loss():
    rng = np.random.default_rng(3)
    differences = rng.normal(size=(400, 4)) + [0.5, 0, -1, 0.1]
    weights = quality_ranking.fit_pairs(differences)

    def loss(w):
        return np.log1p(np.exp(-differences @ w)).mean() + quality_ranking.RIDGE / 2 * w @ w

    assert all(loss(weights) < loss(weights + step) for step in rng.normal(scale=0.05, size=(200, 4)))


def test_verdicts_match_a_loop_over_all_documents(spark):
    marks = lambda n: "".join(f" #{k}$" for k in range(n))
    docs = [(i, prose(i) + marks(i // 9 if i % 197 == 0 else 0), "en" if i % 2 else "fr") for i in range(1500)]
    docs += [(i, prose(i) + marks(i - 1500), "en" if i % 2 else "fr") for i in range(1500, 1620)]
    docs += [(1700, "same words " * 40, "en"), (1701, "few words", "en"), (1702, prose(5) + " !" * 70, "fi")]
    labelled = set(range(1500))
    severity, base_failed = {}, {}
    for doc_id, text, _ in docs:
        m = dict(zip(MEASURES, measure_text(text.encode())))
        m["n_letters"] = m["n_upper"] + m["n_lower"]
        severity[doc_id] = max(sum(m[a] > cutoff * m[b] for cutoff in cutoffs) for a, b, cutoffs in quality_rules.SHARES)
        base_failed[doc_id] = m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]
    reject_from = {"fi": 99}
    for lang in ("en", "fr"):
        good = Counter(severity[i] for i, _, own in docs if own == lang and i in labelled)
        n, level = good.total(), quality_rules.LEVELS + 1
        while level > 1:
            gone = sum(count for found, count in good.items() if found >= level - 1)
            if sum(comb(n, k) * 0.01**k * 0.99 ** (n - k) for k in range(gone + 1)) > 0.05 / 2:
                break
            level -= 1
        reject_from[lang] = level
    expected = {i for i, _, lang in docs if not base_failed[i] and severity[i] < reject_from[lang]}
    assert 1702 in expected and all(any(not base_failed[i] and i not in expected for i, _, own in docs if own == lang) for lang in ("en", "fr"))

    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in labelled], "doc_id bigint, quality int")
    assert {r.doc_id for r in quality_rules.keep_good(table, labels).collect()} == expected
