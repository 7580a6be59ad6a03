"""How the sources of a language differ in their words, audited from merged runs of term counts.

Each task indexes its documents in memory, in a single pass, until a block is
full, and then sends the block off as runs sorted by term, one per language and
hash shard. A shard merges its runs with a heap into the frequencies of each
term. From these follow smoothed shares per source, in whole billionths. The
distance of two sources starts from the shares of terms that neither has; terms
then stream by, and each corrects the pairs whose shares it changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import merge
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches, stored
from trackside.llm.text import folded_terms, hashed_words, row_slices, utf8_bytes

#: A term has to be in so many documents of its language.
MIN_DOCUMENTS = 30
#: Bytes of text that a task indexes before it sends their terms off, about; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
#: Bytes of text whose terms go to one shard, about.
SHARD_BYTES = 8 << 20
#: Frequencies in one part of the pair corrections, about, and sources compared with all others in one task.
PART_ROWS = 100_000
SOURCE_BLOCK = 1024
SCALE, SMOOTHING = 1_000_000_000, 5
_RUN = "lang string, shard int, terms array<string>, sources array<string>, counts array<long>, documents array<long>"


def _numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number, and the distinct values in the order of their numbers."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each term's text, by its place in ``texts``, and the terms themselves."""
    data, bounds = utf8_bytes(texts)
    folded = folded_terms(data)
    letter = (folded != 32) & ((folded < 48) | (folded > 57))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    first[starts] = letter[starts]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(np.flatnonzero(first), bounds)))
    edges = np.append(np.flatnonzero(first[letter]), np.count_nonzero(letter))
    terms = pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(folded[letter]))
    return text, terms


def _runs(block: pa.Table, shards: int) -> pa.RecordBatch:
    """The term counts of a block's texts as runs sorted by term and source, one per language and shard."""
    text, terms = _terms(block["text"])
    term, names = _numbered(terms)
    lang, langs = _numbered(block["lang"].combine_chunks())
    source, sources = _numbered(block["source"].combine_chunks())
    shard = (hashed_words(names)[0] % np.uint64(shards)).astype(np.int32)
    order = pc.sort_indices(pa.table({"shard": shard, "term": names}), [("shard", "ascending"), ("term", "ascending")]).to_numpy()
    place = np.empty_like(order, np.int64)
    place[order] = np.arange(len(order))
    term = place[term]

    def posting(text: np.ndarray, term: np.ndarray) -> np.ndarray:
        return (lang[text] * len(names) + term) * len(sources) + source[text]

    found, counts = np.unique(posting(text, term), return_counts=True)
    # Asked for counts, numpy sorts, which is far faster here than the hash table that it uses otherwise.
    in_text, _ = np.unique(text * len(names) + term, return_counts=True)
    _, documents = np.unique(posting(*np.divmod(in_text, max(1, len(names)))), return_counts=True)
    found, source = np.divmod(found, len(sources))
    lang, term = np.divmod(found, max(1, len(names)))
    term = order[term]
    shard = shard[term]
    starts = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0))
    offsets = pa.array(np.append(starts, len(found)).astype(np.int32))
    columns = [names.take(pa.array(term)).cast(pa.string()), sources.take(pa.array(source)), pa.array(counts), pa.array(documents)]
    return pa.RecordBatch.from_arrays(
        [langs.take(pa.array(lang[starts])), pa.array(shard[starts]), *(pa.ListArray.from_arrays(offsets, c) for c in columns)],
        names=["lang", "shard", "terms", "sources", "counts", "documents"],
    )


def _index_blocks(batches: Iterator[pa.RecordBatch], shards: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of the term counts of rows of (lang, source, text)."""
    block, size = [], 0
    for batch in batches:
        _, bounds = utf8_bytes(batch.column(2))
        for low, high in row_slices(bounds, block_bytes):
            block.append(batch.slice(low, high - low))
            size += int(bounds[high] - bounds[low])
            if size >= block_bytes:
                yield _runs(pa.Table.from_batches(block), shards)
                block, size = [], 0
    if size:
        yield _runs(pa.Table.from_batches(block), shards)


def _merged_runs(table: pa.Table, min_documents: int) -> pa.Table:
    """The frequencies by source of a shard's terms in at least ``min_documents`` documents, with the term's total."""
    columns = [column.combine_chunks() for column in table.columns[2:]]
    run = np.repeat(np.arange(len(table)), pc.list_value_length(columns[0]).to_numpy())
    postings = pa.table([*(column.flatten() for column in columns), run], names=[*table.column_names[2:], "run"])
    held = postings.group_by("terms").aggregate([("documents", "sum")])
    kept = held.filter(pc.greater_equal(held["documents_sum"], min_documents))["terms"].combine_chunks()
    postings = postings.filter(pc.is_in(postings["terms"], kept)).combine_chunks()
    terms, run = postings["terms"].combine_chunks(), postings["run"].to_numpy()

    # The heap merges each run's terms, whose postings by source follow as they are.
    new = np.ones(len(terms), bool)
    new[1:] = (run[1:] != run[:-1]) | pc.not_equal(terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)
    heads = np.flatnonzero(new)
    names = terms.take(pa.array(heads)).to_pylist()
    edges = np.searchsorted(run[heads], np.arange(len(table) + 1)).tolist()
    runs = [zip(names[low:high], range(low, high), strict=True) for low, high in pairwise(edges)]
    number, merged = np.empty(len(heads), np.int64), []
    for name, same_term in groupby(merge(*runs), itemgetter(0)):
        for _, head in same_term:
            number[head] = len(merged)
        merged.append(name)

    found = pa.table({"term": number[np.cumsum(new) - 1], "source": postings["sources"], "count": postings["counts"]})
    found = found.group_by(["term", "source"]).aggregate([("count", "sum")]).sort_by("term")
    term, count = found["term"].to_numpy(), found["count_sum"].to_numpy()
    totals = np.zeros(len(merged), np.int64)
    np.add.at(totals, term, count)
    return pa.table(
        {
            "lang": pa.repeat(table["lang"][0].as_py(), len(found)).cast(pa.string()),
            "term": pa.array(merged, pa.string()).take(pa.array(term)),
            "source": found["source"],
            "count": found["count_sum"],
            "total": pa.array(totals[term]),
            "first": pa.array(np.diff(term, prepend=-1) != 0),
        }
    )


def term_frequencies(docs: DataFrame, text_bytes: int, min_documents: int = MIN_DOCUMENTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``lang``, ``term``, ``source``, ``count``, the language's ``total`` and ``first``, true once per term.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls, ``text_bytes`` is the size of all texts.
    """
    shards = -(-text_bytes // SHARD_BYTES) or 1
    runs = docs.select("lang", "source", "text").mapInArrow(
        partial(_index_blocks, shards=shards, block_bytes=block_bytes), _RUN
    )

    def merge_shard(table: pa.Table) -> pa.Table:
        return _merged_runs(table, min_documents)

    merged = runs.groupBy("lang", "shard").applyInArrow(
        merge_shard, "lang string, term string, source string, count long, total long, first boolean"
    )
    return stored(merged, "term-frequencies")


def _share(count: str, size: str) -> F.Column:
    """A smoothed share in billionths, rounded down, plus one; null without kept terms."""
    whole = "decimal(38, 0)"
    return F.expr(
        f"1 + (({SCALE} * (cast({count} AS {whole}) + {SMOOTHING})) div nullif(cast({size} AS {whole}) + {SMOOTHING} * terms, 0))"
    )


def _pair_corrections(left: pa.Table, right: pa.Table) -> pa.Table:
    """What the terms in ``left`` add to the distances of a block's sources to all others, by pair in order of name.

    ``left`` has ``term``, ``source`` and ``share``; ``right`` has all sources, the share ``none`` of a term they lack, and
    whether they are in the ``own`` block.
    """
    order = np.argsort(right["name"].to_numpy(zero_copy_only=False).astype(object), kind="stable")
    names = right["name"].combine_chunks().take(pa.array(order))
    none, own = right["none"].to_numpy()[order], right["own"].to_numpy(zero_copy_only=False)[order]
    added = np.zeros((len(none), len(none)), np.int64)
    if len(left):
        place = {name: i for i, name in enumerate(names.to_pylist())}
        source = np.fromiter((place[s] for s in left["source"].to_pylist()), np.int64, len(left))
        _, term = np.unique(left["term"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
        share, by_term = left["share"].to_numpy(), np.argsort(term, kind="stable")
        width = max(1, (1 << 21) // len(none))
        for low in range(0, int(term.max()) + 1, width):
            start, end = np.searchsorted(term[by_term], [low, low + width])
            at = by_term[start:end]
            shares = np.repeat(none[None, :], width, axis=0)
            held = np.zeros(shares.shape, bool)
            shares[term[at] - low, source[at]] = share[at]
            held[term[at] - low, source[at]] = True
            for i in np.flatnonzero(own & held.any(axis=0)):
                rows = held[:, i]
                change = np.abs(shares[rows, i, None] - shares[rows]) - np.abs(none[i] - none)
                # A pair that both have the term is corrected once, from the first of them.
                change[:, :i][held[rows, :i]] = 0
                added[i] += change.sum(axis=0)
    a, b = np.nonzero(added)
    return pa.table({"a": names.take(pa.array(np.minimum(a, b))), "b": names.take(pa.array(np.maximum(a, b))), "change": added[a, b]})


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source) and ``value``, the sum of their shares' differences."""
    parts = -(-shares.count() // PART_ROWS) or 1
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    blocks = -(-most // SOURCE_BLOCK)

    def dealt(column: str, among: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(among)).cast("int")

    def each(among: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    left = shares.select("lang", "term", "source", "share", dealt("term", parts).alias("part"), each(blocks).alias("block"))
    right = (
        groups.where("terms > 0")
        .select("lang", F.col("source").alias("name"), "none", each(parts).alias("part"))
        .select("*", each(blocks).alias("block"))
        .withColumn("own", F.col("block") == dealt("name", blocks))
    )

    def correct(key: tuple[pa.Scalar, ...], terms: pa.Table, sources: pa.Table) -> pa.Table:
        found = _pair_corrections(terms, sources)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    keys = ("lang", "part", "block")
    changes = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(correct, "lang string, a string, b string, change long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("change").alias("change"))
    )
    one = groups.select("lang", F.col("source").alias("a"), F.col("none").alias("none_a"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("none").alias("none_b"))
    base = F.coalesce(F.col("terms") * F.abs(F.col("none_a") - F.col("none_b")), F.lit(0))
    pairs = one.join(other, "lang").where("a < b").join(changes, ["lang", "a", "b"], "left")
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select("lang", both, (base + F.coalesce("change", F.lit(0))).alias("value")).select(
        "lang", F.col("pair.a").alias("source"), F.col("pair.b").alias("item"), "value"
    )


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = 50, lang: str = "lang", source: str = "source", text: str = "text"
) -> DataFrame:
    """Which sources of a language differ most, and by which terms: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and non-ASCII characters, with A-Z as a-z; those in
    at least ``min_documents`` documents of their language are kept. A source's
    share of a term is 1 + 10^9 (count + 5) / (N + 5 V), rounded down, with N
    occurrences of the V kept terms. Part ``pair`` has the sum of the differences
    to each other source of the language, 0 without kept terms; part ``term`` the
    ``top_terms`` terms whose share exceeds that of the whole language most.

    Ranks start at 1 for the largest value, ties go to the first item by code
    point. Nulls in any column count as empty strings; a source without terms
    still has its pairs; repeated rows count each time.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    sizes = stored(rows.groupBy("lang", "source").agg(F.sum(F.octet_length("text")).alias("bytes")), "sources")
    found = term_frequencies(rows, sizes.agg(F.sum("bytes")).first()[0] or 0, min_documents)
    by_source = found.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    by_lang = found.groupBy("lang").agg(F.sum("count").alias("lang_size"), F.count_if("first").alias("terms"))
    groups = (
        sizes.select("lang", "source")
        .join(by_source, ["lang", "source"], "left")
        .join(by_lang, "lang", "left")
        .fillna(0)
        .withColumn("none", _share("0", "size"))
    )
    groups = stored(groups, "source-sizes")
    shares = stored(
        found.join(groups, ["lang", "source"]).select(
            "lang", "term", "source", _share("count", "size").alias("share"), _share("total", "lang_size").alias("usual")
        ),
        "shares",
    )
    terms = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    def ranked(values: DataFrame, part: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
        return values.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long"), place.alias("rank"))

    return ranked(_distances(shares, groups), "pair").union(ranked(terms, "term").where(F.col("rank") <= top_terms))
