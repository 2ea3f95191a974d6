"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.llm import (
    byte_pairs,
    decontaminate,
    host_reputation,
    importance,
    mixing,
    quality_ranking,
    quality_rules,
    ranked_search,
    repeats,
    secrets,
    shards,
    simhash,
    web_archive,
)
from aviary.llm.storage import stored

HOLDOUT_FOLDS = 5
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Weights of the sources in a mix, in turn.
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def rank_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold.

    A fifth of the ids, by checksum, is held out to measure accuracy on.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_FOLDS == 0
    ranking = quality_ranking.train(docs, labels.where(~held_out))
    ranked = quality_ranking.rank(docs, ranking)
    return ranked.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    table = stored(quality_rules.measured(docs), "quality_measures")
    thresholds = quality_rules.calibrate(quality_rules.with_severity(table), labels).checkpoint()
    judged = quality_rules.judge(table, thresholds, "measures", "stratum")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col(f"measures.{name}").alias(name) for name in counts),
        quality_rules.base_failed(F.col("measures")).alias("base_failed"),
        "kept",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to benchmark passages, and the items they come from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_ids"))
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        F.col("matches.n_hit").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("matches.n_hit") > 0).alias("contaminated"),
        F.col("matches.longest").alias("longest_match"),
        F.col("matches.spans").alias("hit_spans"),
    )


def written_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined with commas."""
    names = F.array(*map(F.lit, secrets.KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, where, and which of them look like credentials in use."""
    found = secrets.scan(read(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    added = F.filter("live", lambda s: s["kind"] == secrets.KINDS.index("mixed"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written_spans(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written_spans(F.array_sort(F.concat("base", added))).alias("spans"),
        written_spans(F.col("live")).alias("live_spans"),
    )


def vocabulary(path: str | None = None) -> str:
    return byte_pairs.read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    source = vocabulary()
    docs = read(spark, data_dir, "documents").select("doc_id", byte_pairs.encode(source)("text").alias("ids"))
    decoded = docs.withColumn("decoded", byte_pairs.decode(source)("ids"))
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records."""
    records = web_archive.archive(read(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or by what the labels say of its host.

    A page's outcome is the quality label of the document with its id.
    """
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("outcome"))
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    labelled = pages.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id", "left")
    return host_reputation.judge_urls(labelled, URL_RULES)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none above the size limit."""
    return shards.assign_shards(read(spark, data_dir, "documents"), F.octet_length("text"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    left = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def draw_benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the rank of those drawn."""
    drawn = importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of the sources takes every document, and how many words that makes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = stored(docs, "document_sizes")
    targets = mixing.source_targets(mixing.cycled_weights(mixing.source_sizes(docs), SOURCE_WEIGHTS)).checkpoint()
    mixed = mixing.with_copies(docs, targets)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
