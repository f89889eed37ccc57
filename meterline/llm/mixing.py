"""Mixing sources to target weights by capped water-filling.

Each source gets a share of all words by its weight, but no more than ``max_epochs``
times its own size. What a capped source leaves is dealt to the others by weight until
none is above its cap. A source is then repeated whole as often as its target allows,
and the rest is a seeded sample of its documents. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.texts import words
from meterline.operators.joins import with_facts
from meterline.sources.sinks import stored

MAX_EPOCHS = 3
#: Slices of a source's documents in random order. The sample ends inside one slice.
SLICES = 4096


def _slice(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(SLICES))


def fill_level(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> float:
    """The words per unit of weight at which the capped targets add up to all words.

    ``sources`` has ``source_size`` and ``weight``. Each pass caps the sources that the
    last level overfills; only two sums reach the driver."""
    cap = max_epochs * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        capped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                     F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        risen = (total - capped) / weight if weight else level
        if risen <= level * (1 + 1e-12):
            return level
        level = risen


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``weights`` has ``source`` and ``weight``, one row per source; a source missing there
    gets nothing. Without it the sources weigh 1, 2, 3, 1, ... in code point order, null
    last. ``taken`` counts words with repeats: one slice of each source's sample is taken
    in part, so that the sum meets the target; ``copies`` rounds that part, by a hash, to
    whole documents. Empty texts have size 0. Every input row comes back once; columns
    with these names are replaced. The choice depends on ids and ``seed`` alone.
    """
    sized = docs.drop("source_size", "target", "taken", "copies").withColumn(
        "size", F.size(words(F.col(text_col))).cast("long"))
    slices = stored(sized.groupBy(F.col(source_col).alias("_source"), _slice(id_col, seed).alias("_slice"))
                    .agg(F.sum("size").alias("_words")), "source-slices")
    sources = slices.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    if weights is None:
        # One row per source, so this ordering is small however many documents there are.
        rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last()))
        sources = sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))
    else:
        named = weights.select(F.col("source").alias("_name"), F.col("weight").cast("double"))
        sources = sources.join(named, F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name").fillna(
            0.0, ["weight"])
    sources = stored(sources, "source-weights")
    level = fill_level(sources, max_epochs)
    target = F.least(max_epochs * F.col("source_size"), level * F.col("weight"))
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = sources.withColumn("target", target).withColumn("_whole", F.floor(epochs)).withColumn(
        "_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    # Words before each slice, over at most SLICES rows a source; the sample ends where they reach the rest.
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("_words")
    last = slices.withColumn("_before", before).withColumnRenamed("_source", "_s").join(
        plan.select("_source", "_rest"), F.col("_s").eqNullSafe(F.col("_source")))
    last = last.where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words")))
    last = last.select("_s", F.col("_slice").alias("_last"),
                       ((F.col("_rest") - F.col("_before")) / F.col("_words")).alias("_part"))
    plan = plan.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        "_source", "source_size", "target", "_whole", F.coalesce("_last", F.lit(0)).alias("_last"),
        F.coalesce("_part", F.lit(0.0)).alias("_part"))
    own = _slice(id_col, seed)
    part = F.when(own < F.col("_last"), 1.0).when(own == F.col("_last"), F.col("_part")).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed + 1)), F.lit(1 << 20)) / (1 << 20)
    mixed = with_facts(sized, source_col, plan, "_source")
    return mixed.withColumn("taken", (F.col("size") * F.col("_whole") + F.round(F.col("size") * part)).cast("long")
                            ).withColumn("copies", (F.col("_whole") + (chance < part).cast("int")).cast("int")
                                         ).drop("_whole", "_last", "_part")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` as often as ``copies`` says."""
    return mixed.where("copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")
