"""Corpus queries over the ``corpus_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import text
from meterline.sources.tables import read_corpus_lines, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_lines(spark, table_path(data_dir, "corpus_lines"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tokens with their line and position."""
    return text.tokenize_corpus(_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word."""
    return text.word_counts(_lines(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent words with 0-based ranks."""
    return text.vocabulary(text.word_counts(_lines(spark, data_dir)), 5000)


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary ranks of the probe words."""
    vocab = text.vocabulary(text.word_counts(_lines(spark, data_dir)), 5000)
    return text.word_positions(vocab, text.probe_frame(spark))


def split_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten cleaned pages in file order."""
    return text.split_pages(_lines(spark, data_dir), 10)


def corpus_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned pages."""
    return text.corpus_pages(_lines(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 5,000-word vocabulary with a bounded shuffle."""
    return text.approx_vocabulary(_lines(spark, data_dir), 5000)
