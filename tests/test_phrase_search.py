"""Phrase search over made-up pages."""

from __future__ import annotations

from meterline.operators.pages import find_phrases, page_word_index
from meterline.plans.jobs import index_phrases
from meterline.sources.tables import CORPUS_LINES_SCHEMA


def corpus(spark, *lines, step=1):
    return spark.createDataFrame([(i * step, "made-up.txt", line) for i, line in enumerate(lines)], CORPUS_LINES_SCHEMA)


def search(lines, *phrases):
    return {(r.phrase, r.page_id): r.n for r in find_phrases(page_word_index(lines), list(phrases)).collect()}


def test_phrases_run_across_lines_but_not_across_texts(spark):
    lines = ['<doc id="1" title="x">Over the', "", "42 --", "RED, fox</doc> red fox", 'red <doc id="2">the</doc><doc id="2">red fox',
             '<doc id="3">red</doc>', "fox"]
    for step in (1, 1 << 16):  # neighbouring lines in one block, and each in a block of its own
        found = search(corpus(spark, *lines, step=step), "the red", "Red fox!", "fox", "over the red fox", "42", "red red")
        assert found == {("the red", "1"): 1, ("Red fox!", "1"): 1, ("Red fox!", "2"): 1, ("fox", "1"): 1, ("fox", "2"): 1,
                         ("over the red fox", "1"): 1}


def test_overlapping_matches_count_each(spark):
    lines = corpus(spark, '<doc id="1">the the the THE</doc>', '<doc id="1">the the</doc>')
    assert search(lines, "the the", "the the the") == {("the the", "1"): 4, ("the the the", "1"): 2}
    assert search(corpus(spark), "the") == {}


def test_index_answers_further_phrases(spark, scratch):
    corpus(spark, '<doc id="7">one two three</doc>').write.parquet(f"{scratch}/corpus")
    index_phrases(spark, f"{scratch}/corpus", f"{scratch}/out")
    again = spark.read.parquet(f"{scratch}/out/index")
    assert [tuple(r) for r in find_phrases(again, ["two three", "two three"]).collect()] == [("two three", "7", 1)]


def test_votes_are_spread_before_they_are_counted(spark):
    found = find_phrases(page_word_index(corpus(spark, '<doc id="1">the the</doc>')).localCheckpoint(), ["the the"])
    plan = found._jdf.queryExecution().executedPlan().toString()  # the last step first
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(phrase")
