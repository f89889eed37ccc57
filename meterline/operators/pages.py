"""Pages of a wiki dump put together from its lines, the words that set each apart, and phrase search.

A page opens with ``<doc id="N" ...>`` and ends at ``</doc>``, the next opening tag or the
end of its file; it may run over many lines. Each line is cut at these marks. What comes
before a line's first mark belongs to the page still open there, found from the last mark
before it: within a block of lines, then from block to block, so no task sees a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.text import word_tokens
from meterline.operators.joins import with_facts
from meterline.operators.ranking import top_k_per_group

_OPENING = '<doc id="([0-9]+)"'
_CLOSING = "</doc>"
_BLOCK_LINES = 1 << 16


def _after_tag(text: Column) -> Column:
    """What follows the first ``>``; nothing without one."""
    return F.when(text.contains(">"), F.regexp_replace(text, r"\A[^>]*>", "")).otherwise("")


def page_pieces(lines: DataFrame) -> DataFrame:
    """``page_id, piece``: the parts of every page's text, one or more per page and line. Every page
    has at least one, if an empty one. ``text`` tells apart texts that share a page id; each has one
    piece per line, in order of ``line_id``."""
    parts = F.split("line", f"(?={_OPENING})|(?={_CLOSING})", -1)
    rows = lines.select("file_name", "line_id", F.floor(F.col("line_id") / _BLOCK_LINES).alias("block"),
                        F.inline(F.array(F.struct(parts.alias("parts")))))
    last = F.element_at("parts", -1)
    opened = F.regexp_extract(last, f"^{_OPENING}", 1)
    mark = F.when((opened != "") | last.startswith(_CLOSING),
                  F.struct("line_id", opened.alias("page_id"), last.contains(">").alias("ended"),
                           (F.size("parts") - 1).alias("part_no")))
    rows = rows.withColumns({"mark": mark, "tag_end": F.when(
        F.exists("parts", lambda p: p.contains(">")), F.col("line_id"))})
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = before(Window.partitionBy("file_name", "block").orderBy("line_id"))
    of_blocks = before(Window.partitionBy("file_name").orderBy("block"))
    blocks = rows.groupBy("file_name", "block").agg(F.max("mark").alias("mark"), F.max("tag_end").alias("tag_end"))
    blocks = blocks.select("file_name", "block", F.max("mark").over(of_blocks).alias("block_mark"),
                           F.max("tag_end").over(of_blocks).alias("block_end"))
    known = rows.withColumns({"mark": F.max("mark").over(in_block), "tag_end": F.max("tag_end").over(in_block)})
    known = known.join(blocks, ["file_name", "block"]).select(
        "line_id",
        F.coalesce("mark", "block_mark").alias("mark"), F.coalesce("tag_end", "block_end").alias("tag_end"),
        F.posexplode("parts").alias("part_no", "part"))
    own = F.regexp_extract("part", f"^{_OPENING}", 1)
    in_text = F.col("mark.ended") | F.coalesce(F.col("tag_end") > F.col("mark.line_id"), F.lit(False))
    pieces = known.select(
        F.when(own != "", own).when(F.col("part").startswith(_CLOSING), "").otherwise(F.col("mark.page_id")).alias("page_id"),
        F.when((own == "") & in_text, F.col("part")).otherwise(_after_tag(F.col("part"))).alias("piece"),
        F.when(own != "", F.struct("line_id", "part_no")).otherwise(F.struct("mark.line_id", "mark.part_no")).alias("text"),
        "line_id")
    return pieces.where("page_id <> ''")


def page_word_counts(lines: DataFrame) -> DataFrame:
    """``page_id, word, n``. A page with a piece without words also has a row with a null word."""
    words = page_pieces(lines).select("page_id", F.explode_outer(word_tokens(F.col("piece"))).alias("word"))
    return words.groupBy("page_id", "word").agg(F.count(F.lit(1)).alias("n"))


def page_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each page with the highest ``n * ln(pages / pages with the word)``,
    from :func:`page_word_counts`; ties by word."""
    words = counts.where(F.col("word").isNotNull())
    pages = words.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("_pages"))
    total = counts.agg(F.count_distinct("page_id").alias("_total"))
    # The total is a single row.
    scored = with_facts(words, "word", pages, "_word", count_col="_pages").join(F.broadcast(total)).select(
        "page_id", "word", "n", F.round(F.col("n") * F.log(F.col("_total") / F.col("_pages")), 6).alias("score"))
    best = top_k_per_group(scored, k, ["page_id"], [F.desc("score"), F.asc("word")])
    return best.select("page_id", "rank", "word", "n", "score")


def page_word_index(lines: DataFrame) -> DataFrame:
    """``word, page_id, text, pos``: every word of every page with its place in the text it belongs to.

    Places run on across line ends. They are summed up within blocks of lines, then from block to
    block, so no task sees a whole text of very many lines."""
    pieces = page_pieces(lines).select(
        "page_id", "text", "line_id", F.floor(F.col("line_id") / _BLOCK_LINES).alias("block"), word_tokens(F.col("piece")).alias("words"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = before(Window.partitionBy("text", "block").orderBy("line_id"))
    of_text = before(Window.partitionBy("text").orderBy("block"))
    blocks = pieces.groupBy("text", "block").agg(F.sum(F.size("words")).alias("n"))
    blocks = blocks.select("text", "block", F.coalesce(F.sum("n").over(of_text), F.lit(0)).alias("block_start"))
    placed = pieces.withColumn("start", F.coalesce(F.sum(F.size("words")).over(in_block), F.lit(0)))
    return placed.join(blocks, ["text", "block"]).select(
        "page_id", "text", (F.col("start") + F.col("block_start")).alias("start"), F.posexplode("words").alias("i", "word")).select(
        "word", "page_id", "text", (F.col("start") + F.col("i")).alias("pos"))


def find_phrases(index: DataFrame, phrases: list[str]) -> DataFrame:
    """``phrase, page_id, n``: how often each page holds each phrase, from :func:`page_word_index`.

    Phrases become words as the pages do; one without words is found nowhere. Each word found votes
    for the place where its phrase would start, and a start with the votes of all words is a match.
    So a common word is spread over many tasks by its places, before the votes are counted: almost every
    word votes for a start of its own, and the files of a common word would fill a task's memory."""
    asked = index.sparkSession.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string")
    words = asked.select("phrase", word_tokens(F.col("phrase")).alias("words")).select(
        "phrase", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    wanted = sorted({row.word for row in words.collect()})  # as few as the phrases have
    found = index.where(F.col("word").isin(wanted)).join(F.broadcast(words), "word")
    start = ["phrase", "page_id", "text", "n_words", "start"]
    n_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    votes = found.withColumn("start", F.col("pos") - F.col("place")).select(*start).repartition(n_tasks, *start)
    starts = votes.groupBy(*start).agg(F.count(F.lit(1)).alias("votes"))
    return starts.where("votes = n_words").groupBy("phrase", "page_id").agg(F.count(F.lit(1)).alias("n"))
