"""Queries over a folder of tables that apply the training-data operators to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    fingerprints,
    infill,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
    web_archive,
)
from meterline.llm.texts import fold
from meterline.session import new_run_dir
from meterline.sources.sinks import stored
from meterline.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str | Column) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language_id.train(docs.where(fold("doc_id", 4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.size("lang_spans").alias("n_spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbols and length of every document, and whether it and its source pass."""
    docs = _table(spark, data_dir, "documents", "doc_id", "source", "text")
    return quality_rules.judge(docs, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack(docs, _tokenizer("word_bpe_49k.json"), end_id=2, with_ids=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    labels = _table(spark, data_dir, "labels", "doc_id", "toxic").where(fold("doc_id", 4) != 2)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    counted = token_counts.with_token_counts(docs, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mixture of sources weighing 1, 2, 3, 1, ... takes of each document."""
    docs = _table(spark, data_dir, "documents", "doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text that ends as the next document
    begins, with their likeness."""
    docs = _table(spark, data_dir, "documents", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = fingerprints.with_next(docs, "doc_id", ["text", "own"],
                                   lambda rows: fingerprints.with_signature(rows, "text", "own"))
    n = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 2).cast("int")),
                      F.substring("next_text", F.lit(1), F.floor(n / 2).cast("int")))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    done = fingerprints.with_signature(pairs, "edited", "edited_own")
    return done.select(
        "doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_own")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every page, read back from an archive written for it."""
    path = new_run_dir(spark, "web-archive")
    web_archive.write_archive(_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.sha2("record", 256).alias("record_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, at a similarity of 0.85."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates.near_duplicates(docs, percent=85)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model learnt from six sevenths of them."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    scored = language_model.score(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", fold("doc_id", 7) == 2)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines of its middle moved to the end, and rebuilt from that."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    moved = infill.move_middles(docs, unit="line")
    return moved.select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"), F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents", "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                  F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = sharding.with_shards(docs, 40, F.col("size"), F.col("text_hash"), ["doc_id", "text_hash"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common each document's token links are."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    found = token_alignment.align(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("alignment", 256)).otherwise("")
    found = stored(found.withColumn("groups_sha256", digest).drop("text", "alignment"), "aligned-texts")
    counts = stored(token_alignment.pair_counts(found), "token-pairs")
    return token_alignment.with_link_counts(found, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
