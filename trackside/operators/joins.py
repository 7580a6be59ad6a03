"""Joins against lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that `with_likely_match` keeps of all numbers, as a power of two; they take at most a million rows of 64.
FILTER_BITS = 26


def rows_without_match(left: DataFrame, lookup: DataFrame, on: Column) -> DataFrame:
    """Left rows with no equal key in the lookup; NULL keys never match."""
    return left.join(lookup, on, "left_anti")


def with_likely_match(rows: DataFrame, name: str, number: Column, numbers: DataFrame) -> DataFrame:
    """Add ``name``: true where ``number`` is one of the whole numbers of a one-column table, and for a few other rows.

    What goes to every task has a fixed size, however many numbers there are. So
    a join that concerns few rows can leave all others out of its shuffle.
    """
    bit = F.pmod(F.col(numbers.columns[0]), F.lit(1 << FILTER_BITS))
    words = (
        numbers.select(bit.alias("_bit"))
        .groupBy(F.shiftright("_bit", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(_bit % 64 AS INT)))").alias("_bits"))
    )
    marked = rows.withColumn("_at", F.pmod(number, F.lit(1 << FILTER_BITS)))
    found = marked.join(F.broadcast(words), F.shiftright("_at", 6) == F.col("_word"), "left")
    hit = F.getbit("_bits", (F.col("_at") % 64).cast("int")) == 1
    return found.select(*rows.columns, F.coalesce(hit, F.lit(False)).alias(name))
