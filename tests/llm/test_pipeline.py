"""What each stage of the corpus pipeline keeps and changes, on made-up documents with odd rows among them."""

import corpus_pipeline
from aviary.llm import byte_pairs
from aviary.llm.jobs import vocabulary


def prose(seed, words=90):
    return " ".join(f"word{seed}x{i * i % 9973}" for i in range(words)) + "."


def test_every_stage_does_its_part(spark, tmp_path):
    passage = " ".join(f"item{i}" for i in range(15))
    # The password is made up for the test.
    secret = prose(3) + " password=abcdefgh99 " + prose(30)
    docs = [
        (0, prose(0)), (1, prose(0)), (2, f"{prose(2)} {passage} {prose(20)}"), (3, secret), (4, "too short"), (5, None), (6, ""),
        (None, prose(7)), (8, prose(8)), (8, prose(8)), (9, prose(9, 9000)), (10, "over and over again " * 60),
    ]
    table = spark.createDataFrame(
        [(i, text, "en" if i != 9 else None, "web", len(text or "")) for i, text in docs],
        "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table.write.parquet(str(tmp_path / "documents.parquet"))

    good = [(None, prose(7)), (0, prose(0)), (1, prose(0)), docs[2], docs[3], docs[8], docs[8], docs[10]]
    distinct = [row for row in dict.fromkeys(good) if row[0] != 1]
    clean = [row for row in distinct if row[0] != 2]
    masked = [(i, secret.replace("password=abcdefgh99", "[SECRET]") if i == 3 else text) for i, text in clean]
    left = table
    for (name, stage), expected in zip(corpus_pipeline.STAGES[:-1], (good, distinct, clean, masked), strict=True):
        left = stage(spark, left, str(tmp_path))
        assert left.columns == table.columns
        assert sorted(map(repr, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(repr, expected)), name

    decode = byte_pairs.decode(vocabulary())
    ids = corpus_pipeline.run(spark, str(tmp_path)).withColumn("text", decode("ids")).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in ids))) == sorted(map(repr, masked))
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in ids)
