"""Token ids, web archives and shards: exact round trips and limits."""

import gc
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aviary.llm import byte_pairs, jobs, shards, web_archive

ALPHABET = ["a", "A", "the", " the", "1", "²", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u200b", "\u3000", "<|endoftext|>", "<|",
            "'s", "'LL", "'ll", "_", "-", "字", "🙂", "\u0301", "ⅷ", "٣", "\x00", "\ufeff", "aaaa"]


def test_ids_equal_the_tokenizers_library_and_decode_back(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += ["", "a" * 3000, "word " * 5000, "\n" * 999]
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    source = byte_pairs.read_vocabulary(path)
    table = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id bigint, text string")
    coded = table.withColumn("ids", byte_pairs.encode(source)("text")).withColumn("back", byte_pairs.decode(source)("ids"))
    rows = sorted(coded.collect(), key=lambda r: r.doc_id)
    assert [memoryview(r.ids).cast("I").tolist() for r in rows] == [*expected, []]
    assert [r.back for r in rows] == [*texts, ""]
    assert table.limit(0).select(byte_pairs.encode(source)("text")).count() == 0


def test_encoding_holds_few_texts_at_once_and_no_words_afterwards():
    source = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    parts = byte_pairs.encode(source).func(iter([pa.array(["word " * 100_000] * 6)]))
    assert [len(part) for part in parts] == [2, 2, 2]
    del parts
    assert not any(isinstance(thing, byte_pairs.Encoder) for thing in gc.get_objects())


def test_archives_give_back_every_page(spark):
    pages = [(i, f"https://example.org/{i}", f"<p>{i % 7}</p>" * (i % 5) + "\r\n\r\n") for i in range(60)]
    pages += [(60, None, None), (61, "x\ny", ""), (62, "", "é" * 70_000), (None, "u", "gone")]
    table = spark.createDataFrame([(*p, "own") for p in pages], "page_id bigint, url string, html string, frame string")
    records = {r.page_id: r for r in web_archive.archive(table.repartition(3)).collect()}
    assert len(records) == 64 and bytes(records[None].payload) == b"gone"
    for page_id, _, html in pages[:-1]:
        payload, record = (html or "").encode(), records[page_id]
        first = min(p[0] for p in pages[:-1] if (p[2] or "").encode() == payload)
        assert (record.payload_bytes, record.payload_digest) == (len(payload), web_archive.payload_digest(payload))
        assert (record.record_type, record.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert bytes(records[first].payload) == payload
    assert web_archive.archive(table.limit(0)).count() == 0


def test_damaged_records_are_noticed():
    record = web_archive.write_record(5, "https://example.org/", b"<p>text</p>", 5, "2020-01-01T00:00:00Z")
    assert web_archive.read_record(record)["payload"] == b"<p>text</p>"
    for damaged in (record[:-1], record + b"x", record.replace(b"text", b"TEXT"), record.replace(b"WARC-Date", b"Date"), b"WARC/1.1\r\n"):
        with pytest.raises(ValueError):
            web_archive.read_record(damaged)
    with pytest.raises(ValueError):
        list(web_archive.split_frames(memoryview(record)))


def test_pages_without_an_id_are_archived(spark):
    pages = [(None, "https://a.org/", "one"), (None, "https://b.org/", "one"), (None, None, "two"), (None, None, "two"), (4, "c", "one"), (9, "d", "one")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    records = web_archive.archive(table).select("page_id", "url", "record_type", "refers_to").collect()
    assert sorted(map(tuple, records), key=repr) == sorted([
        (None, "https://a.org/", "revisit", 4), (None, "https://b.org/", "revisit", 4), (None, "", "response", None),
        (None, "", "response", None), (4, "c", "response", None), (9, "d", "revisit", 4)], key=repr)


def test_equal_rows_part_where_they_fill_a_shard(spark, tmp_path):
    rows = [(1, "x" * 30, "copy")] * 200 + [(i, "y" * (i % 40), None) for i in range(300)] + [(5, "z" * 500, "long")] * 2
    table = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(7)
    path = str(tmp_path / "shards")
    sizes = shards.write_shards(table, "text", path, max_bytes=400).collect()
    assert all(r.shard_bytes <= 400 or r.shard_rows == 1 for r in sizes) and sum(r.over_limit for r in sizes) == 2
    written = spark.read.parquet(path)
    assert sorted(map(repr, written.select(*table.columns).collect())) == sorted(map(repr, table.collect()))
    held = {str(r[0] or ""): (r.n, r.rows) for r in written.groupBy(written.columns[-1]).agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("rows")).collect()}
    assert {n for n in held.values()} == {(r.shard_bytes, r.shard_rows) for r in sizes} and len(held) == len(sizes)


def test_shards_fit_their_limit(spark):
    rows = [(i % 3, "x" * (i % 50), i) for i in range(900)] + [(7, "y" * 900, 0), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, shard bigint")
    placed = shards.assign_shards(table, F.octet_length("text"), max_bytes=400).collect()
    assert len(placed) == len(rows) and sum(r.n_bytes for r in placed) == sum(len(r[1] or "") for r in rows)
    names = {r.shard for r in placed}
    for name in names:
        own = [r for r in placed if r.shard == name]
        assert sum(r.n_bytes for r in own) == own[0].shard_bytes and len(own) == own[0].shard_rows
        # Only the one text above the limit fills a shard beyond it.
        assert own[0].over_limit == (max(r.n_bytes for r in own) == 900)
        # No shard is a part of another, and a split was needed: both halves together don't fit.
        assert not any(other != name and other.startswith(name) for other in names)
        if name:
            assert sum(r.n_bytes for r in placed if r.shard.startswith(name[:-1])) > 400
    whole = shards.assign_shards(table, F.octet_length("text")).select("shard", "over_limit").distinct().collect()
    assert [tuple(r) for r in whole] == [("", False)]
    assert shards.assign_shards(table.limit(0), F.octet_length("text")).count() == 0


def test_equal_rows_fit_the_limit_too(spark):
    table = spark.createDataFrame([(1, "z" * 60)] * 5 + [(2, "a" * 60)], "doc_id bigint, text string")
    placed = shards.assign_shards(table, F.octet_length("text"), max_bytes=100).collect()
    assert sorted((r.doc_id, r.shard_bytes, r.over_limit) for r in placed) == [(1, 60, False)] * 5 + [(2, 60, False)]
