"""The corpus operators against plain versions, and on odd rows. All texts, URLs and vectors are made up for the tests."""

import collections
import math
import random
import string
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trackside.llm import (
    exact_search,
    katz_model,
    language_id,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    prefix_forest,
    source_mix,
    url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns of the input named like those that operators add or use.
CLASHING = ["score", "rank", "size", "words", "class_id", "digest", "cell", "times", "lines", "label", "chance"]


def some_words(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    text = some_words(rng, 60)
    rows = [
        (1, None, None, None, None),
        (2, "", "xx", "a", 0),
        (3, " \n\t ", "xx", "a", 4),
        (4, text, "yy", "a", len(text)),
        (4, text, "yy", "a", len(text)),
        (5, text, "yy", None, len(text)),
        (6, some_words(rng, 40_000), "xx", "b", None),
        (None, some_words(rng, 30), None, "b", None),
        (7, "ﬁ ½ 123 --- \u200b É", "yy", "b", 9),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


def test_operators_take_odd_rows_and_clashing_columns(spark, odd_docs, tokenizer):
    columns, n = odd_docs.columns, odd_docs.count()
    model = language_id.train(odd_docs)
    assert language_id.drop_rejected(odd_docs, model).columns == columns
    assert line_dedup.without_boilerplate(odd_docs).drop("_clean", "_n_lines", "_n_dropped").exceptAll(odd_docs).isEmpty()
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == columns
    assert sorted((r.doc_id or 0) for r in kept.select("doc_id").collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert source_mix.mix_documents(odd_docs).columns == columns
    assert source_mix.words_taken(odd_docs).count() == n
    assert license_scan.scan_licenses(odd_docs).count() == n
    assert katz_model.score_texts(odd_docs, F.lit(True)).count() == n
    pieces = packing.pack(odd_docs, tokenizer).toPandas()
    assert pieces[pieces.start == 0].shape[0] == n


def test_operators_take_empty_tables(spark, odd_docs, tokenizer):
    none = odd_docs.where("false")
    assert language_id.train(none).languages == ()
    assert language_id.drop_rejected(none, language_id.train(none)).isEmpty()
    assert line_dedup.without_boilerplate(none).isEmpty()
    assert near_duplicates.drop_near_duplicates(none).isEmpty()
    assert source_mix.words_taken(none).isEmpty() and source_mix.mix_documents(none).isEmpty()
    assert license_scan.scan_licenses(none).isEmpty()
    assert katz_model.score_texts(none, F.lit(True)).isEmpty()
    assert packing.pack(none, tokenizer).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert prefix_forest.nearest_neighbours(vectors, F.lit(True), 3).isEmpty()
    assert exact_search.largest_inner_products(vectors, F.lit(True), 3).isEmpty()
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).isEmpty()


def test_language_is_found_on_texts_left_out_of_training(spark):
    rng = random.Random(2)
    rows = [(i, some_words(rng, 30, "abcdez" if i % 2 else "uvwxyz"), "one" if i % 2 else "two") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language_id.predict_language(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang AND p.score > 0.5 AND NOT p.rejected").count() >= 195
    blank = spark.createDataFrame([("12 --",), (None,)], "text string")
    assert {r.p.lang for r in blank.select(language_id.predict_language(F.col("text"), model).alias("p")).collect()} == {"und"}


def test_a_text_of_unknown_letters_is_rejected(spark):
    rng = random.Random(4)
    rows = [(i, some_words(rng, 20, ("abcde", "klmno", "uvwxy")[i % 3]), "one two three".split()[i % 3]) for i in range(300)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_texts=200)
    letters = spark.createDataFrame([("ψ φ",), ("яблоко",), ("abcde bcd",)], "text string")
    found = [r.p for r in letters.select(language_id.predict_language(F.col("text"), model).alias("p")).collect()]
    assert [p.rejected for p in found] == [True, True, False]
    assert found[2].lang == "one"


@pytest.fixture(scope="module")
def vectors(spark):
    values = np.random.default_rng(3).standard_normal((600, 16))
    values[50:80] = values[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    bad = [(900, None), (901, [math.nan] * 16), (902, [None] * 16), (903, []), (904, [math.inf] + [0.0] * 15), (None, rows[0][1])]
    return values, spark.createDataFrame(rows + bad + rows[:3], "vec_id long, embedding array<double>")


def test_exact_search_equals_sorting_all_products(vectors):
    values, df = vectors
    whole = np.floor(64 * values)
    got = exact_search.largest_inner_products(df, F.col("vec_id") % 20 == 0, 7).toPandas().sort_values(["query_id", "rank"])
    want = []
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:7]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert list(got.itertuples(index=False, name=None)) == want


def test_forest_finds_most_of_the_nearest(vectors):
    values, df = vectors
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    got = prefix_forest.nearest_neighbours(df, F.col("vec_id") % 10 == 0, 5).toPandas()
    want = set()
    for q in range(0, 600, 10):
        order = np.lexsort((np.arange(600), -np.round(unit @ unit[q], 12)))
        want |= {(q, i) for i in [i for i in order if i != q][:5]}
    assert len(want & set(zip(got.query_id, got.vec_id))) >= 0.9 * len(want)
    # Equal vectors tie, and the smaller ids come first.
    assert got[got.query_id == 60].sort_values("rank").vec_id.tolist() == [50, 51, 52, 53, 54]


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    elements = np.arange(100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = np.linspace(0.3, 6, 100), np.linspace(6, 0.3, 100)
    size = 4000
    found = near_duplicates.dart_signatures(
        np.concatenate([elements, elements]), np.concatenate([a, b]), np.repeat([0, 1], 100), 2, size
    )
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        base = some_words(rng, 120, "abcdefghij").split()
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for at in rng.sample(range(120), rng.choice([0, 1, 2, 5])):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert got == {i: root(i) for i in range(len(texts))}


def test_a_large_group_near_the_threshold_equals_comparing_all_pairs(spark):
    rng = random.Random(9)
    base, texts = some_words(rng, 300, "abcdefghij").split(), []
    for i in range(1000):
        copy = list(base)
        for at in rng.sample(range(300), rng.choice([4, 5])):
            copy[at] = f"changed{i}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    number = {run: i for i, run in enumerate(sorted({tuple(base[i : i + 5]) for i in range(296)}))}
    held = np.zeros((len(texts), len(number)), np.float32)
    for i, runs in enumerate(sets):
        held[i, [number[run] for run in runs if run in number]] = 1
    # Changed runs differ in every copy, so only those of the first text can be shared.
    shared, sizes = (held @ held.T).astype(float), np.array([len(s) for s in sets])
    similar = shared >= 0.8 * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similar, True)
    want = np.arange(len(texts))
    while (lower := np.where(similar, want, len(texts)).min(axis=1)).tolist() != want.tolist():
        want = lower
    assert 50 < len(set(want.tolist())) < 950
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_classes(docs).collect()) == dict(enumerate(want.tolist()))


def test_a_link_to_one_of_two_copies_with_equal_signatures_counts(spark):
    words = [f"w{i}" for i in range(3604)]
    edited = [*words[:10], "edited", *words[11:]]
    # Shares 3201 of 3600 runs with the edited copy, a similarity just over 0.8, and 3196 with the other, just under.
    third = edited[:3205] + [f"v{i}" for i in range(399)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, edited, third])], "doc_id long, text string")
    signatures = near_duplicates._signature_batches(docs.toArrow().to_batches())
    sketches = [sketch for batch in signatures for sketch in batch["sketch"].to_pylist()]
    assert sketches[0] == sketches[1]
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_scores_equal_a_plain_backoff_model_and_add_up_to_one(spark):
    rng = random.Random(5)
    texts = [some_words(rng, rng.randint(0, 40), "abc") for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = katz_model.score_texts(docs, F.col("doc_id") % 4 != 0).toPandas().set_index("doc_id")
    tokens = [t.split() + ["</s>"] for t in texts]
    single, pairs = collections.Counter(), collections.Counter()
    for i, words in enumerate(tokens):
        if i % 4:
            single.update(words)
            pairs.update(zip(["<s>", *words], words))

    def factors(counts):
        return katz_model.discounts([sum(v == r for v in counts.values()) for r in range(1, 7)])

    one, two, total = factors(single), factors(pairs), sum(single.values())
    history = {**single, "<s>": single["</s>"]}
    unknown = 1 - sum(one[min(c, 6)] * c for c in single.values()) / (total + 1)

    def alone(word):
        return one[min(single[word], 6)] * single[word] / (total + 1) if word in single else unknown

    def after(before, word):
        count = pairs.get((before, word), 0)
        if count:
            return two[min(count, 6)] * count / (history[before] + 1)
        seen = [w for b, w in pairs if b == before]
        return alone(word) * (1 - sum(after(before, w) for w in seen)) / (1 - sum(map(alone, seen)))

    known = next(iter(single))
    assert sum(after(known, w) for w in single) + after(known, "unseen") == pytest.approx(1)
    for i in range(0, 80, 8):
        want = sum(math.log10(after(b, w)) for b, w in zip(["<s>", *tokens[i]], tokens[i]))
        assert got.score[i] == pytest.approx(want)
        assert got.n_known[i] == sum(w in single for w in tokens[i])


def test_licences_and_their_places(spark):
    texts = {
        1: "Released UNDER-the MIT   License. under the mit license apache license version 2",
        2: "CC_BY_nc x cc by nc",
        3: "Licensed under the GNU General Public License, version 3.",
        4: "SPDX-License-Identifier: Apache-2.0; under the GNU Lesser General Public License v2.1",
        5: "no statement",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {
        1: (3, 1, 9, "apache-2,mit", "apache-2,mit"),
        2: (2, 0, 4, "cc-by-nc", "cc-by-nc"),
        3: (0, None, None, "", "gpl-3"),
        # The longer "lesser" match suppresses the plain one within it.
        4: (0, None, None, "", "apache-2,lgpl-2.1"),
        5: (0, None, None, "", ""),
    }


def test_licences_by_short_names_and_by_their_own_sentences(spark):
    texts = {
        "Licensed under GPLv3": "gpl-3",
        "Licensed under the LGPLv3.": "lgpl-3",
        "available under AGPLv3": "agpl-3",
        "Licensed under MPLv2": "mpl-2",
        "It is under the GPL.": "gpl",
        "I have released it into the Public\nDomain.": "public-domain",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License, or any later version": "gpl-2",
        "Permission to enter the public library": "",
        # No word about licensing beside a name that means other things too.
        "It runs under X11 and under BSD.": "",
        "He studied under MIT professors.": "",
        "Use it under the BSD licence": "bsd",
        # The same words first as the beginning of a longer one.
        "under the gplx or under the gpl": "gpl",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_lines_go_by_the_share_of_their_own_host(spark):
    rows = [(i, f"menu\nstory {i}\n\nmenu", "a") for i in range(20)] + [(i, f"menu\nother {i}", "b") for i in range(20, 24)]
    # Copies of one page don't make its lines boilerplate.
    rows += [(i, "same page\nhere", "a") for i in range(30, 60)]
    rows += [(i, f"menu\npair {i}", "c") for i in (60, 61)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r["_clean"], r["_n_dropped"]) for r in line_dedup.without_boilerplate(docs).collect()}
    assert got[3] == ("story 3\n", 2)
    assert got[20] == ("other 20", 1)
    assert got[40] == ("same page\nhere", 0)
    assert got[60] == ("menu\npair 60", 0)
    clashing = docs.selectExpr("*", "source AS _host", "1 AS _kept", "2 AS _boilerplate", "3 AS lines", "4 AS host", "5 AS _clean")
    again = line_dedup.without_boilerplate(clashing)
    assert again.columns == [*clashing.columns[:-1], "_clean", "_n_lines", "_n_dropped"]
    assert {r.doc_id: (r["_clean"], r["_n_dropped"]) for r in again.collect()} == got


def test_rules_decide_and_the_rest_is_judged_by_the_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    rows = [
        (1, "http://A.Example.NET/en/x?q"), (2, "https://example.net/de"), (3, "http://notexample.com/de/x"), (4, None),
        (5, "no scheme"), (6, "x://host#a://b/"), (7, "http://example.com/de/1"),
    ]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [got[i].rule for i in range(1, 8)] == ["example.net/en/", "net/", None, None, None, None, "example.com/de/"]
    assert [got[i].verdict for i in (1, 2, 7)] == ["allow", "block", "block"]
    assert (got[1].host, got[1].path, got[4].host, got[5].path, got[6].host, got[6].path) == ("a.example.net", "/en/x", "", "", "host", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_url_model_learns_from_labels(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        bad = i % 2
        path = "".join(rng.choices("0123456789" if bad else "abcdef", k=12))
        rows.append((f"http://site{i}.test/{path}", float(bad) if i < 400 else None, bad))
    urls = spark.createDataFrame(rows, "url string, label double, truth int")
    urls = urls.withColumns({"host": url_filter.url_host(F.col("url")), "path": url_filter.url_path(F.col("url")), "rule": F.lit(None).cast("string")})
    held_out = url_filter.block_chance(urls).where("label IS NULL")
    assert held_out.where("(chance > 0.5) = (truth = 1)").count() >= 190


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, some_words(rng, rng.choice([1, 5, 30, 400])), s) for i, s in enumerate(rng.choices(["a", "b", None], [1, 30, 9], k=900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.words_taken(docs).toPandas()
    assert (got.taken <= 3 * got["size"]).all()
    sums = got.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(sums.taken - sums.target) <= 0.02 * sums.target + 5).all()
    assert sums.target.sum() == pytest.approx(got["size"].sum())
    # The first source by name is small and stops at three epochs; the others share the rest 2 to 3.
    smallest = sums.source_size.idxmin()
    assert sums.target[smallest] == pytest.approx(3 * sums.source_size[smallest])
    again = source_mix.words_taken(docs.orderBy(F.desc("doc_id"))).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))


def test_pieces_hold_every_token_once_with_little_padding(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    rows = [(i, some_words(rng, rng.choice([0, 3, 200, 900, 6000]), "abcdefghé.,'")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = packing.pack(docs, tokenizer).toPandas().sort_values(["doc_id", "start"])
    plain = Tokenizer.from_file(tokenizer)
    for i, text in rows[::7]:
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        assert b"".join(got[got.doc_id == i].ids) == ids.tobytes()
    placed = got.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all()
    used = got.groupby("sequence_id").length.sum()
    padding = sum(4096 - n for n in used if n & (n - 1))
    assert used.max() <= 4096 and padding < 0.01 * used.sum()


def test_every_letter_before_a_sign_keeps_its_tokens(tokenizer):
    from tokenizers import Tokenizer

    letters = [chr(i) for i in range(33, 0x20000) if chr(i).isalnum()]
    words = [f"a{letter}{sign}" for letter in letters for sign in (".", ",")]
    plain = Tokenizer.from_file(tokenizer).encode_batch_fast(words, add_special_tokens=False)
    ids, counts = packing.WordTokenizer(Path(tokenizer).read_text(encoding="utf-8"))(pa.array(words))
    assert counts.tolist() == [len(p.ids) for p in plain]
    assert ids.tolist() == [i for p in plain for i in p.ids]


def test_signs_and_added_tokens_in_words_keep_their_tokens(tokenizer):
    from tokenizers import Tokenizer

    words = [f"{word}{sign}{more}" for word in ("Word", "\u00c9T\u00c9", "a1", "J\u030c", "dogs'", "(x)", "") for sign in string.punctuation for more in ("", "!", ".,", "'s", "B")]
    words += ["<|endoftext|>", "<|ENDOFTEXT|>", "end<|endoftext|>", "<|endoftext|>.", "\u0130", "==="]
    plain = Tokenizer.from_file(tokenizer).encode_batch_fast(words, add_special_tokens=False)
    ids, counts = packing.WordTokenizer(Path(tokenizer).read_text(encoding="utf-8"))(pa.array(words))
    assert counts.tolist() == [len(p.ids) for p in plain]
    assert ids.tolist() == [i for p in plain for i in p.ids]


def test_frequent_words_are_encoded_once_however_many_rare_ones_come(tokenizer, monkeypatch):
    tokenize = packing.WordTokenizer(Path(tokenizer).read_text(encoding="utf-8"))
    encode, encoded = tokenize._encode, []
    monkeypatch.setattr(tokenize, "_encode", lambda parts: encoded.extend(parts) or encode(parts))
    monkeypatch.setattr(packing, "KNOWN_PARTS", 1000, raising=False)
    for k, frequent in enumerate(["the", "The,", "THE!!"]):
        rare = (f"{k}{i:x}" for i in range(70_000))
        tokenize(pa.array([f"{frequent} {' '.join(rare)}"]))
    assert [part for part in encoded if part.lower().startswith("the")] == ["the"]


def test_copies_of_a_document_are_packed_apart(spark, tokenizer):
    rng = random.Random(10)
    rows = [(i, some_words(rng, rng.choice([100, 200, 300, 900]))) for i in range(400)]
    copied = spark.createDataFrame([row for row in rows for _ in range(3)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack(copied, tokenizer).toPandas()
    starts = pieces[pieces.start == 0]
    assert len(starts) == 1200
    assert starts.duplicated(["sequence_id", "doc_id"]).sum() <= 2


def test_many_licence_statements_in_one_text_take_little_time(spark):
    text = "under the mit license, licensed under the GPLv3. " * 2000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    (row,) = license_scan.scan_licenses(docs).collect()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (2000, 0, 8 * 1999, "gpl-3,mit")
    assert time.monotonic() - started < 15


def test_a_suffix_with_labels_of_one_kind_decides_nothing(spark):
    rng = random.Random(13)
    rows = []
    for i in range(900):
        letters, digits = ("".join(rng.choices(of, k=8)) for of in ("abcdefgh", "01234567"))
        rows.append((i, f"http://{(f'bads.com/de/{digits}', f'good.org/fr/{letters}', f'{letters[:4]}.com/en/{letters}')[i % 3]}"))
    urls = spark.createDataFrame(rows, "page_id long, url string")
    got = url_filter.judge_urls(urls, {"bads.com/de/": "block", "good.org/fr/": "allow"})
    # All labelled .com pages are blocked, but these look like the allowed ones in all else.
    assert got.where("rule IS NULL AND verdict = 'allow'").count() > 250


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forest_finds_nine_of_ten_neighbours_of_stored_embeddings(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
    got = prefix_forest.nearest_neighbours(table, F.col("vec_id") % 5 == 0, 5).toPandas()
    rows = table.where("embedding IS NOT NULL").orderBy("vec_id").toPandas()
    values = np.array(rows.embedding.tolist(), dtype=np.float64)
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    want = set()
    for i in np.flatnonzero(rows.vec_id % 5 == 0):
        near = unit @ unit[i]
        near[i] = -2
        want |= {(rows.vec_id[i], rows.vec_id[j]) for j in np.argsort(-near, kind="stable")[:5]}
    assert len(want & set(zip(got.query_id, got.vec_id))) >= 0.9 * len(want)
