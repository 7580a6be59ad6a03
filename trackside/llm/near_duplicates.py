"""Near-duplicate documents by DartMinHash signatures and a banded join.

Darts fall on the region of each element of a weighted set in an order fixed
by hashes; per coordinate of the signature the earliest dart counts. Two sets
agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Bands of coordinates nominate pairs, the exact similarity of the
word shingles decides, and connected documents form one class.

Every bucket first compares all its members with two of them (all pairs, in
buckets of up to three), which differ from band to band. That joins most copies,
with work linear in the documents. Members of a bucket that are then still in
different classes are all compared with each other, in blocks.
Documents with equal sets of shingles are one document from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import small_batches, stored
from trackside.llm.text import hashed_words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
#: Standard errors below the threshold at which a signature rules a pair out.
MARGIN = 4.5
#: Documents of either side of a block in which all are compared.
BLOCK = 128


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """One row of ``size`` 64-bit values per set; a set without weight keeps all ones.

    ``elements`` are 64-bit hashes, ``owner`` is the set of each. An element of
    weight w takes the darts that land below w. Each stretch of weight
    [0, 1), [1, 2), [2, 4), ... has its own stream of darts, so sets that
    share an element share its darts as far as both weights reach.
    """
    best = np.full(n_sets * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    total = np.bincount(owner, weights, minlength=n_sets)
    until = np.divide(size * (np.log(size) + 3), total, out=np.zeros(n_sets), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        chosen = open_sets[owner]
        low, width, level = 0.0, 1.0, 0
        while (reach := chosen & (weights > low)).any():
            seed = mix(elements[reach] + np.uint64(level * 0x632BE59BD9B4E019 % 2**64))
            weight, of, time = weights[reach], owner[reach], np.zeros(int(reach.sum()))
            while len(seed):
                seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(seed)) / width
                on = time <= until[of]
                seed, weight, of, time = seed[on], weight[on], of[on], time[on]
                dart = mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
                hit = low + width * _uniform(mix(dart)) < weight
                slot = of * size + (dart >> np.uint64(32)).astype(np.int64) % size
                value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
                    dart & np.uint64(0xFFFFFFFF)
                )
                np.minimum.at(best, slot[hit], value[hit])
            low, width, level = low + width, low + width, level + 1
        empty = (best.reshape(n_sets, size) == np.iinfo(np.uint64).max).any(axis=1)
        open_sets &= empty
        until[open_sets] *= 2
    return best.reshape(n_sets, size)


def set_digests(elements: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """A hash of each set's distinct elements, in whatever order; ``owner``, the set of each element, ascends."""
    _, first = np.unique(mix(elements + mix(owner.astype(np.uint64))), return_index=True)
    first.sort()
    sums = np.zeros(len(first) + 1, dtype=np.uint64)
    np.cumsum(mix(elements[first]), out=sums[1:])
    bounds = np.searchsorted(owner[first], np.arange(n_sets + 1))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, owner = shingles(*hashed_words(batch.column(1)), SHINGLE_WORDS)
        signature = mix(dart_signatures(runs, np.ones(len(runs)), owner, len(batch), BANDS * ROWS))
        has_words = np.bincount(owner, minlength=len(batch)) > 0
        factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        scaled = signature * factors
        bands = mix(scaled.reshape(len(batch), BANDS, ROWS).sum(axis=2, dtype=np.uint64))
        sketch = (signature & np.uint64(0xFF)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(has_words),
                pa.array(set_digests(runs, owner, len(batch)).view(np.int64)),
                pa.ListArray.from_arrays(
                    np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)
                ),
                pa.array([row.tobytes() for row in sketch], pa.binary()),
            ],
            names=["doc_id", "has_words", "digest", "bands", "sketch"],
        )


#: Bits that a filter of numbers has, as a power of two; 2 ** 26 take 8 MB.
FILTER_BITS = 26


def number_filter(numbers: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for the whole numbers of a one-column table, which also lets a few others pass.

    It has a fixed size, so it can go to every task however many numbers there
    are, and keeps most rows that a join would drop out of its shuffle.
    """
    bit = F.pmod(F.col(numbers.columns[0]), F.lit(1 << FILTER_BITS))
    pages = numbers.groupBy(F.floor(bit / 32768).alias("page")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for page, found in pages.collect():
        bits[4096 * page : 4096 * (page + 1)] = np.frombuffer(found, np.uint8)
    shared = numbers.sparkSession.sparkContext.broadcast(bits)

    def passes(values: np.ndarray) -> np.ndarray:
        at = values.astype(np.int64) & ((1 << FILTER_BITS) - 1)
        return shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0

    return passes


def _shingle_sets(batches: Iterator[pa.RecordBatch], needed: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(needed(batch.column(0).to_numpy())))
        if not len(batch):
            continue
        runs, owner = shingles(*hashed_words(batch.column(1)), SHINGLE_WORDS)
        runs = (runs >> np.uint64(32)).astype(np.uint32).view(np.int32)
        sets = np.split(runs, np.searchsorted(owner, np.arange(1, len(batch))))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([np.unique(s) for s in sets], pa.list_(pa.int32()))],
            names=["doc_id", "runs"],
        )


def _agreement(a: str, b: str) -> F.Column:
    """The share of equal bytes of two sketches, freed of chance agreement."""
    size = BANDS * ROWS
    same = sum(
        (F.substring(a, i + 1, 1) == F.substring(b, i + 1, 1)).cast("int") for i in range(size)
    )
    return (same / size - 1 / 256) / (1 - 1 / 256)


def _members(signatures: DataFrame) -> DataFrame:
    """One row per document and band; a bucket is joined in up to 16 parts, so that no task has all members of a large one."""
    return signatures.select(
        "doc_id", F.explode("bands").alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(16)).cast("int").alias("part")
    )


def bucket_members(signatures: DataFrame, buckets: DataFrame) -> DataFrame:
    """The members of the shared buckets: ``key``, ``doc_id`` and the bucket's ``first``, ``last`` and ``size``."""
    shared = number_filter(buckets.select("key"))

    def in_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            at = np.flatnonzero(shared(keys))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at // BANDS)), pa.array(keys[at])], names=["doc_id", "key"])

    part = F.pmod(F.xxhash64("doc_id"), F.lit(16)).cast("int").alias("part")
    members = signatures.select("doc_id", "bands").mapInArrow(in_shared, "doc_id long, key long").select("*", part)
    return members.join(_in_parts(buckets), ["key", "part"]).drop("part")


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """The buckets of several documents: ``key``, ``size``, two members ``first`` and ``last``, and the ``parts`` in use.

    The two are drawn by a hash of document and bucket, so a document meets others in each band.
    """
    # Whole numbers only, the parts as bits of one: this keeps one short row per band and document in the shuffle.
    drawn = F.xxhash64("doc_id", "key")
    return (
        _members(signatures)
        .groupBy("key")
        .agg(
            F.min_by("doc_id", drawn).alias("first"),
            F.max_by("doc_id", drawn).alias("last"),
            F.expr("bit_or(shiftleft(1, part))").alias("parts"),
            F.count("*").alias("size"),
        )
        .where("size > 1")
    )


def _in_parts(buckets: DataFrame) -> DataFrame:
    part = F.expr("explode(filter(sequence(0, 15), i -> getbit(parts, i) = 1))").alias("part")
    return buckets.select("key", "first", "last", "size", part)


def candidate_pairs(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` of a bucket's member and one of its drawn two that may be similar enough, with ``agreement``."""
    met = members.select(F.col("doc_id").alias("x"), F.explode(F.array("first", "last")).alias("y"))
    pairs = met.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    sketches = signatures.select("doc_id", "sketch")
    error = (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5
    return (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .select("a", "b", _agreement("sketch_a", "sketch_b").alias("agreement"))
        .where(F.col("agreement") >= SIMILARITY - MARGIN * error)
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose word shingles have a Jaccard similarity of at least 0.8."""
    needed = number_filter(pairs.select(F.explode(F.array("a", "b"))))
    sets = texts.mapInArrow(partial(_shingle_sets, needed=needed), "doc_id long, runs array<int>")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (
        pairs.select("a", "b")
        .join(sets.toDF("a", "runs_a"), "a")
        .join(sets.toDF("b", "runs_b"), "b")
        .where(shared >= SIMILARITY * (F.size("runs_a") + F.size("runs_b") - shared))
        .select("a", "b")
    )


def _links_in_block(block: pa.Table) -> pa.Table:
    """Links that join the classes of a block's documents as far as all similar pairs would."""
    ids, runs = block["doc_id"].to_numpy(), block["runs"].combine_chunks()
    sizes = pc.list_value_length(runs).to_numpy()
    _, run, holders = np.unique(runs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    order = np.argsort(run, kind="stable")
    order = order[holders[run[order]] > 1]
    owner, run = np.repeat(np.arange(len(ids)), sizes)[order], (np.cumsum(holders > 1) - 1)[run[order]]
    shared, width = np.zeros((len(ids), len(ids)), np.float32), 4096
    for low in range(0, int(run[-1]) + 1 if len(run) else 0, width):
        start, end = np.searchsorted(run, [low, low + width])
        held = np.zeros((len(ids), width), np.float32)
        held[owner[start:end], run[start:end] - low] = 1
        shared += held @ held.T
    shared = shared.astype(np.float64)
    similar = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
    classes, links = block["class_id"].to_numpy().copy(), []
    for i in range(len(ids)):
        near = np.flatnonzero(similar[i] & (classes != classes[i]))
        for other, at in zip(*np.unique(classes[near], return_index=True)):
            links.append((ids[i], ids[near[at]]))
            classes[classes == other] = classes[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def links_between_classes(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Similar pairs among the members of a bucket that are in different ``classes``, enough to join these; None if no bucket has such.

    In each bucket the members outside its largest class are compared with all
    others, in blocks of about ``BLOCK`` from either side.
    """
    members = stored(
        members.where("size > 3")
        .join(classes, "doc_id", "left")
        .select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")),
        "members",
    )
    mixed = stored(
        members.groupBy("key", "class_id")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max_by("class_id", F.struct("n", "class_id")).alias("largest"), F.max("n").alias("inner"), F.sum("n").alias("n"))
        .where("n > inner")
        .select("key", "largest", F.ceil(F.col("inner") / BLOCK).alias("inners"), F.ceil((F.col("n") - F.col("inner")) / BLOCK).alias("outers")),
        "mixed",
    )
    if mixed.isEmpty():
        return None
    # Blocks are numbered by a part of the outer members and another part, of the inner ones below 0.
    blocks = F.expr("""
        if(class_id = largest,
           transform(sequence(1, outers), o -> struct(o AS one, -1 - pmod(xxhash64(doc_id), inners) AS two)),
           concat(
             transform(sequence(1, inners), i -> struct(1 + pmod(xxhash64(doc_id), outers) AS one, -i AS two)),
             transform(sequence(1, outers), o -> struct(
               least(o, 1 + pmod(xxhash64(doc_id), outers)) AS one, greatest(o, 1 + pmod(xxhash64(doc_id), outers)) AS two))))
    """)
    placed = stored(members.join(mixed, "key").select("key", "doc_id", "class_id", F.explode(blocks).alias("block")), "placed")
    needed = number_filter(placed.select("doc_id"))
    sets = texts.mapInArrow(partial(_shingle_sets, needed=needed), "doc_id long, runs array<int>")
    return stored(
        placed.join(sets, "doc_id").groupBy("key", "block").applyInArrow(_links_in_block, "a long, b long").distinct(),
        "similar",
    )


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id it is connected with, for each document in ``links``.

    Labels spread along the links and then jump to their label's label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = stored(links.union(links.select("b", "a")).toDF("doc_id", "other"), "links")
    labels = stored(
        both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id")), "classes"
    )
    while True:
        heard = (
            both.join(labels.toDF("other", "heard"), "other").groupBy("doc_id").agg(F.min("heard").alias("heard"))
        )
        spread = labels.join(heard, "doc_id").select(
            "doc_id", F.least("class_id", "heard").alias("near"), F.col("class_id").alias("before")
        )
        jumped = stored(
            spread.join(labels.toDF("near", "far"), "near").select(
                "doc_id", F.least("near", "far").alias("class_id"), "before"
            ),
            "classes",
        )
        labels = jumped.select("doc_id", "class_id")
        if jumped.where("class_id != before").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``doc_id`` and ``class_id``, the smallest id among its near duplicates.

    Documents are near duplicates if their sets of five-word runs (A-Z as a-z)
    have a Jaccard similarity of at least 0.8; chains of them are one class.
    Texts that are null or have no words equal nothing and form a class each;
    shorter texts than five words are one run. Rows with a null id are left
    out; rows that repeat an id are kept, with the same class.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where(
        "doc_id IS NOT NULL"
    )
    signatures = stored(
        texts.mapInArrow(
            _signature_batches,
            "doc_id long, has_words boolean, digest long, bands array<long>, sketch binary",
        ),
        "signatures",
    )
    worded = signatures.where("has_words")
    heads = worded.groupBy("digest").agg(F.min("doc_id").alias("head"))
    equal = stored(
        worded.select("doc_id", "digest").distinct().join(heads, "digest").select("doc_id", "head"), "equal"
    )
    distinct = stored(
        worded.join(equal.where("doc_id = head"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).drop("has_words", "digest"), "distinct"
    )
    members = stored(bucket_members(distinct, stored(shared_buckets(distinct), "buckets")), "bucket-members")
    pairs = stored(candidate_pairs(distinct, members), "pairs")

    # The likeliest pair of each document first: most others then lie within one class and need no comparison.
    likeliest = pairs.groupBy("a").agg(F.max_by("b", "agreement").alias("b"))
    links = stored(similar_pairs(likeliest, texts), "similar")
    classes = components(links)
    apart = (
        pairs.join(likeliest, ["a", "b"], "left_anti")
        .join(classes.toDF("a", "class_a"), "a", "left")
        .join(classes.toDF("b", "class_b"), "b", "left")
        .where("class_a IS NULL OR class_b IS NULL OR class_a != class_b")
        .select("a", "b")
    )
    more = stored(similar_pairs(stored(apart, "apart"), texts), "similar")
    links = links.union(more).union(equal.where("doc_id != head"))
    classes = components(links)
    between = links_between_classes(members, classes, texts)
    if between is not None and not between.isEmpty():
        classes = components(links.union(between))
    return signatures.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one left of each class of near duplicates, the one with the smallest id.

    Columns stay as they are. Repeated rows of the remaining document are
    dropped too; rows with a null id stay.
    """
    counts = near_duplicate_classes(docs, doc_id, text).groupBy("doc_id").agg(F.count("*").alias("_rows"), F.min("class_id").alias("class_id"))
    counts = stored(counts, "decisions").withColumnRenamed("doc_id", "_kept_id")
    # Most documents stay as they are and need no join; the filter tells those that may go or are repeated.
    unsure = number_filter(counts.where("_kept_id != class_id OR _rows > 1").select("_kept_id"))

    def may_go(ids: pa.Array) -> pa.Array:
        return pa.array(unsure(ids.fill_null(0).to_numpy()))

    ids = F.col(doc_id).cast("long")
    maybe = ids.isNotNull() & F.arrow_udf(may_go, "boolean")(ids)
    kept = counts.where("_kept_id = class_id").select("_kept_id", "_rows")
    found = docs.where(maybe).join(kept, ids == F.col("_kept_id"))
    once = found.where("_rows = 1").select(docs["*"])
    repeated = found.where("_rows > 1").dropDuplicates(["_kept_id"]).select(docs["*"])
    return docs.where(~maybe).union(once).union(repeated)
