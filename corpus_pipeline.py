"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that its predecessor kept, written as Parquet and read
again, so a stage that fails can be run anew from its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import language_id, mixing, near_duplicates, packing, quality_rules
from meterline.sources.sinks import stored
from meterline.sources.tables import table_path

#: A document whose main language has a smaller share of its words is a jumble.
MIN_LANGUAGE_SHARE = 0.4


def keep_sound_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves, and suspect ones of bad sources."""
    return quality_rules.judge(docs, "source").where("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; fill in missing languages."""
    found = language_id.identify(docs, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that their sources come near their target shares."""
    return mixing.repeat_documents(mixing.mix(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_sound_documents),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
