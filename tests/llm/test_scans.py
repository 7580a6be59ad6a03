"""Ranked search, the audit of sources and toxicity, against plain versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trackside.llm import lexical_search, source_divergence, toxicity

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, empty and long texts, repeated rows, ties and letters whose bytes look like spaces."""
    rng = random.Random(11)
    common = ["the", "Of", "à", "naïve", "x1", "7", "ÀB", "été", "日本"]

    def text(n):
        return "".join(rng.choice(common) + rng.choice([" ", ", ", "\n", "--", "_"]) for _ in range(n))

    rows = [(i, text(rng.choice([1, 3, 20, 80])), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ü", None])) for i in range(150)]
    rows += [(200, None, "en", "a"), (201, "", "fr", "only empty"), (202, "... \t", "de", "b"), (203, text(30_000), "en", "a"), (204, None, "de", "c")]
    return rows + [(300 + i, "The same, old words", "en", "a") for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    return table.withColumns({name: F.lit(1) for name in ("score", "rank", "term", "size", "terms", "value", "item", "toxic")})


ITEMS = [(1, "the same OLD 7"), (2, "été et naïve, naïve"), (3, None), (4, "nowhere"), (5, "à"), (5, "x1"), (None, "the")]


def plain_ranking(rows, k):
    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(FOLD))

    held = {i: Counter(terms(text)) for i, text, *_ in rows}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    documents, total = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holding = Counter(term for c in held.values() for term in c)
    wanted = defaultdict(set)
    for item, text in ITEMS:
        if item is not None:
            wanted[item] |= set(terms(text))
    out = []
    for item, asked in wanted.items():
        scores = []
        for i, found in held.items():
            length = 10 + 90 * sizes[i] * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * length))
                for t in asked & found.keys()
            )
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_ranked_documents_equal_scoring_each_pair(spark, docs, rows, block_bytes):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = lexical_search.search_documents(docs, items, 10, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == plain_ranking(rows, 10)


def plain_audit(rows, least, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(FOLD))
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        sources = [s for of, s in counts if of == lang]

        def shares(count, kept=kept):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        found = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(found[s][t] - found[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((usual[t] - found[s][t], t) for t in kept if counts[lang, s][t] and found[s][t] > usual[t])
            for part, values in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(out)


def test_divergence_equals_comparing_all_shares(docs, rows):
    got = source_divergence.audit_sources(docs, min_documents=10, top_terms=3)
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, 10, 3)


def test_frequencies_are_the_same_from_many_small_blocks(docs):
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    whole = source_divergence.term_frequencies(plain, 1, 5)
    pieces = source_divergence.term_frequencies(plain, 100 * source_divergence.SHARD_BYTES, 5, block_bytes=4)
    columns = ["lang", "term", "source", "count", "total"]
    assert sorted(map(tuple, whole.select(columns).collect())) == sorted(map(tuple, pieces.select(columns).collect()))


def test_sources_in_blocks_have_the_same_distances(docs, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(source_divergence, "PART_ROWS", 5)
    got = source_divergence.audit_sources(docs, min_documents=10, top_terms=3)
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, 10, 3)


@pytest.fixture(scope="module")
def toxic_model(spark):
    rng = random.Random(12)
    harmless = ["river", "stone", "walks", "garden", "paper", "été", "gromble"]
    texts = []
    for i in range(600):
        words = rng.choices(harmless[:6], k=rng.choice([5, 40, 200]))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["gromble", "snarfing", "snarfed", "snarfs", "snarfly"])
        elif i % 3 == 1:
            words[0:1] = ["gromble", "pie"]
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    return toxicity.train(table, table.select("doc_id", "toxic"), exceptions=("snarfed hats",))


def test_toxic_words_are_found_in_disguise_but_not_in_harmless_phrases(spark, toxic_model):
    want = {
        "you snarfing river": 1,
        "you SNARF!NG river": 1,
        "you 5n4rfing river": 1,
        "you ѕnаrfing river": 1,
        "you sn​arfing river": 1,
        # A word that the model has not seen, with a known beginning.
        "snarfiest": 1,
        "unsnarfed": 0,
        "snarfed hats in a garden": 0,
        "gromble pie": 0,
        "river 50 stone 1454": 0,
        "": 0,
        " \n ": 0,
        None: 0,
        "snarfing " + "garden " * 100: 1,
        "garden " * 300_000: 0,
    }
    texts = spark.createDataFrame(list(enumerate(want)), "i int, text string")
    got = {r.i: r.score for r in texts.select("i", toxicity.toxicity(F.col("text"), toxic_model).alias("score")).collect()}
    assert all(0 <= score <= 1 for score in got.values())
    assert [int(got[i] >= 0.5) for i in range(len(want))] == list(want.values())


def test_beginnings_stand_for_their_words_only_if_several_share_them():
    toxic = {" snar": 40, " snarf": 40, " snarfs": 20, " snarfs ": 20, " snarfed": 20, " snarfed ": 20, " grom": 9, " gromb": 9, " gromb ": 9}
    assert set(toxicity.choose_lexicon(toxic, {}, 100, 1000)) == {" snarf", " gromb "}


def test_scans_take_empty_tables_and_single_labels(spark, docs):
    none, items = docs.where("false"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search_documents(none, items).isEmpty() and lexical_search.search_documents(docs, items.where("false")).isEmpty()
    assert source_divergence.audit_sources(none).isEmpty()
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    for known, want in ((labels.where("false"), 0.0), (labels, 1.0)):
        model = toxicity.train(docs, known)
        assert {r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()} == {want}
