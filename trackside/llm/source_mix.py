"""Mixing sources to target weights by capped water-filling.

Sources share the words of the whole corpus by weight. A source stops at a
maximum number of epochs over its own words; what it can't give is shared
among the others by weight until no source is above its limit. Each document
is then taken a whole number of times, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.storage import stored

MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Groups by hash that the documents of a source and size class are drawn in.
BUCKETS = 64


def word_count(text: F.Column) -> F.Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def alternating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source`` and ``weight``: 1, 2, ... ``cycle``, repeating over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sources.select("source").distinct().select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def water_filled_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``source``, ``source_size`` and ``weight``.

    Targets add up to all sizes. With the final level, a source gets its weight
    times the level, or ``max_epochs`` times its size if that is less.
    """
    limit = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("weight") * level >= limit
        row = sources.agg(
            F.sum(F.when(full, limit)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if not row["open"]:
            break
        # The level only rises, so a source that is full stays full.
        next_level = (total - (row["given"] or 0)) / row["open"]
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def _cell(doc_id: str, size: F.Column, seed: int) -> F.Column:
    """Size class and hash bucket of a document as one number; larger classes come first."""
    size_class = F.lit(63) - F.length(F.bin(size))
    return (size_class * BUCKETS + F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(BUCKETS))).cast("int")


def _once_more(cells: F.Column, part: F.Column) -> F.Column:
    """The cells to take once more so that their sizes add up to ``part`` of all.

    Cells are visited from the largest documents to the smallest. One is taken
    when at least half of it is owed, so what large documents leave over or
    short is made good by small ones.
    """
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("taken"))

    def visit(state: F.Column, cell: F.Column) -> F.Column:
        owed = state["owed"] + cell["size"] * part
        take = (part > 0) & (cell["size"] > 0) & (owed >= cell["size"] / 2)
        return F.struct(
            F.when(take, owed - cell["size"]).otherwise(owed).alias("owed"),
            F.when(take, F.concat(state["taken"], F.array(cell["cell"]))).otherwise(state["taken"]).alias("taken"),
        )

    return F.aggregate(cells, start, visit, lambda state: state["taken"])


def repetitions(sized: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often documents are taken, by ``source`` and ``cell``.

    ``sized`` has ``source``, ``size`` and ``cell``; ``weights`` has ``source`` and
    ``weight`` (by default 1, 2, 3, repeating). Returns also the source's
    ``source_size`` and ``target``.
    """
    cells = stored(sized.groupBy("source", "cell").agg(F.sum("size").alias("size")), "cells")
    by_source = cells.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sort_array(F.collect_list(F.struct("cell", "size"))).alias("cells")
    )
    weights = alternating_weights(cells) if weights is None else weights
    weighted = by_source.join(weights.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
    targets = water_filled_targets(stored(weighted.drop("_name"), "sources"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A target a rounding error below a whole number of epochs is that number.
    whole = F.floor(epochs + 1e-9)
    part = F.greatest(epochs - whole, F.lit(0.0))
    part = F.when(part < 1e-9, 0.0).otherwise(part)
    return stored(
        targets.withColumn("_whole", whole)
        .withColumn("_more", _once_more(F.col("cells"), part))
        .select("source", "source_size", "target", "_whole", "_more", F.explode("cells.cell").alias("cell"))
        .select(
            "source",
            "cell",
            "source_size",
            "target",
            (F.col("_whole") + F.array_contains("_more", F.col("cell")).cast("int")).cast("int").alias("times"),
        ),
        "repetitions",
    )


def _same_cell(left: DataFrame, right: DataFrame, source: str, cell: str) -> F.Column:
    return left[source].eqNullSafe(right["source"]) & (left[cell] == right["cell"])


def words_taken(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each document.

    Size is the number of words, ``taken`` that times how often the mix takes the
    document. Null texts have size 0; a null source is a source of its own. The
    same documents give the same mix in any order.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = stored(sized.withColumn("cell", _cell("doc_id", F.col("size"), seed)), "sizes")
    plan = repetitions(sized, seed=seed)
    return sized.join(plan, _same_cell(sized, plan, "source", "cell")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The documents of the mix, each row as often as it is taken; columns stay as they are."""
    cell = _cell(doc_id, word_count(F.col(text)), seed)
    plan = repetitions(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), cell.alias("cell")), seed=seed)
    plan = plan.select(F.col("source").alias("_source"), F.col("cell").alias("_cell"), F.col("times").alias("_times"))
    taken = docs.join(plan.where("_times > 0"), F.col(source).eqNullSafe(F.col("_source")) & (cell == F.col("_cell")))
    return taken.select(docs["*"], F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")).drop("_copy")
