"""Site-relative boilerplate lines: a line on many of a host's pages is dropped.

Pages are counted per host and line; a line goes if the share of the host's
pages that hold it exceeds a ratio. Exact copies of a page count once, so a
page that is copied often doesn't turn its own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import stored

RATIO = 0.1
#: Pages that don't count among those that hold a line, so that one page or a pair of them is never emptied.
FREE_PAGES = 2


def _lines(text: F.Column) -> F.Column:
    return F.split(text, "\n")


def _key(line: F.Column) -> F.Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str, text: str, ratio: float = RATIO, free_pages: int = FREE_PAGES) -> DataFrame:
    """``host`` and ``lines``, the hashes of its boilerplate lines, for hosts that have any.

    A host has at most the mean number of lines of its pages divided by
    ``ratio`` such lines, however many pages it has. Blank lines never count.
    """
    full = F.filter(_lines(F.col(text)), lambda line: F.trim(line) != "")
    pages = (
        docs.where(F.col(text).isNotNull())
        .select(
            F.struct(F.col(host).alias("host")).alias("site"),
            F.xxhash64(text).alias("page"),
            F.array_distinct(F.transform(full, _key)).alias("lines"),
        )
        .dropDuplicates(["site", "page"])
    )
    pages = stored(pages, "pages")
    totals = stored(pages.groupBy("site").agg(F.count("*").alias("pages")), "page-totals")
    holding = (
        pages.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("holding"))
        .where(F.col("holding") > free_pages)
    )
    common = stored(holding, "common-lines").join(totals, "site").where(F.col("holding") - free_pages > ratio * F.col("pages"))
    return stored(common.groupBy("site").agg(F.collect_list("line").alias("lines")), "boilerplate").select(
        F.col("site.host").alias("host"), "lines"
    )


def without_boilerplate(
    docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, free_pages: int = FREE_PAGES
) -> DataFrame:
    """The documents with ``_clean``, ``_n_lines`` and ``_n_dropped`` added; no document goes.

    A null host is a host of its own; a null text stays null and has no lines.
    Columns of the input that have one of the added names are replaced.
    """
    found = boilerplate_lines(docs, host, text, ratio, free_pages).alias("_site")
    docs = docs.drop(*[name for name in ("_clean", "_n_lines", "_n_dropped") if name not in (host, text)]).alias("_docs")
    boilerplate, lines = F.col("_site.lines"), _lines(F.col(f"_docs.{text}"))
    kept = F.when(
        boilerplate.isNotNull(), F.filter(lines, lambda line: ~F.array_contains(boilerplate, _key(line)))
    ).otherwise(lines)
    cleaned = docs.join(found, F.col(f"_docs.{host}").eqNullSafe(F.col("_site.host")), "left").select(
        "_docs.*", kept.alias("_clean"), F.coalesce(F.size(lines), F.lit(0)).alias("_n_lines")
    )
    dropped = F.coalesce(F.col("_n_lines") - F.size("_clean"), F.lit(0))
    return cleaned.withColumns({"_clean": F.array_join("_clean", "\n"), "_n_dropped": dropped})
