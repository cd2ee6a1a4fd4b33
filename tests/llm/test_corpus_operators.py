"""Corpus operators against plain Python versions, on small made-up rows and the test tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from amlwatch.llm import decontamination, language, licenses, neardup, packing, pages, quality, qualityrules, sharding, urlfilter

# Made-up texts: null, empty, blank, short, repeated, symbols, wide characters.
ODD = [None, "", " \n\t", "a", "one two", "Rain fell. " * 40, "Rain fell. " * 40, "$$$ *** &&&", "Übergröße naïve 東京 é x", "x" * 5000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, _host string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "web", None, "own", "own", "own") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def test_shards_are_even_and_gapless(spark, odd):
    for rows in (odd, spark.range(1003).withColumnRenamed("id", "doc_id")):
        found = sharding.assign_shards(rows, "doc_id", 7).collect()
        sizes = Counter(r["shard"] for r in found)
        assert len(found) == rows.count()
        assert max(sizes.values()) - min(sizes[s] for s in range(7)) <= 1
        assert {(r["shard"], r["slot"]) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sharding.assign_shards(odd.limit(0), "doc_id", 7).count() == 0


def test_ring_with_slack_moves_few_rows():
    counts = {s: 3 for s in range(0, sharding.SEGMENTS, 8)}

    def owners(shards):
        return {(s, r): shard for s, a, b, shard, _ in sharding.spread(counts, shards, 64, 0.25) for r in range(a, b)}

    before, after = owners(20), owners(21)
    assert sum(before[k] != after[k] for k in before) < 0.15 * len(before)


def test_languages_of_held_out_documents(docs):
    profiles = language.learn_profiles(docs.where(~language.held_out(3, 1)))
    found = language.identify_language(docs.where(language.held_out(3, 1) & docs["lang"].isNotNull()), profiles).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) >= 0.97


def test_texts_without_letters_have_no_language(spark, odd):
    numbers = spark.createDataFrame([("²",), ("½ ½",), ("² m",)], "text string")
    assert [r["lang_pred"] for r in language.identify_language(numbers, {"en": [109]}).collect()] == ["und", "und", "en"]
    profiles = {"en": [97, 98], "fr": [99]}
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd, profiles).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {0, 1, 2, 7}
    assert {r["lang_pred"] for r in language.identify_language(odd, {}).collect()} == {"und"}


def test_golay_keys_meet_for_every_error_of_three_bits():
    rng = np.random.default_rng(5)
    prints = rng.integers(-(2**63), 2**63 - 1, 400)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, rng.integers(0, 4), replace=False).astype(np.uint64)) if i else np.uint64(0) for i in range(400)], dtype=np.uint64)
    other = (prints.view(np.uint64) ^ flips).view(np.int64)
    home = neardup.home_keys(prints)
    rows, keys = neardup.near_keys(other)
    for i in range(len(prints)):
        assert set(home[i].tolist()) & set(keys[rows == i].tolist())


def test_links_and_components_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    base = rng.integers(0, 2**62, 12)
    prints = sorted({int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in base for x, y in rng.integers(0, 62, (12, 2))})
    want = {(j, i) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3}
    edges = neardup.links(spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long"))
    assert {tuple(r) for r in edges.collect()} == want
    least = list(range(len(prints)))
    for _ in prints:
        for a, b in want:
            least[a] = least[b] = min(least[a], least[b])
    linked = {x for pair in want for x in pair}
    got = {r["node"]: r["component"] for r in neardup.components(edges).collect()}
    assert all(got.get(i, i) == least[i] for i in linked)


def test_odd_texts_have_fingerprints(spark, odd):
    found = {r["doc_id"]: r for r in neardup.near_duplicates(odd).collect()}
    assert [found[i]["fingerprint"] for i in (0, 1, 2)] == [0, 0, 0]
    assert found[2]["component_id"] == 0 and found[6]["component_id"] == 5
    assert neardup.near_duplicates(odd.limit(0)).count() == 0


def test_passages_are_found_and_removed(spark, odd):
    item = " ".join(f"word{i}" for i in range(12))
    windows = decontamination.Windows([(1, item), (2, "short item"), (3, None), (4, "")])
    rows = [(0, f"Before, {item.upper()}! After"), (1, "a SHORT-item b"), (2, "word1 word2"), (3, " ".join(item.split()[:9])), (4, None)]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), windows, clean=True)
    got = {r["doc_id"]: (r["n_hit"], r["item_ids"], r["clean_text"]) for r in found.collect()}
    assert got[0] == (12, ["1"], "Before, ! After")
    assert got[1] == (2, ["2"], "a  b")
    assert [got[i][0] for i in (2, 3, 4)] == [0, 0, 0]
    assert decontamination.find_contamination(odd, windows).count() == len(ODD) + 1


def test_windows_equal_a_plain_search():
    rng = np.random.default_rng(3)
    sentence = lambda n: " ".join(rng.choice(["a", "b", "c"], n))  # few words, so that windows repeat within and between items
    items = [(i, sentence(n)) for i, n in enumerate([12, 3, 1, 12, 30, 0, 5, 5])] + [(9, None), (4, "b a b")]
    windows = decontamination.Windows(items, window=5)
    for text in [sentence(n) for n in (0, 1, 4, 5, 6, 40, 200)] + ["x y", "a x b"]:
        words, hit, found = text.split(), set(), set()
        for item, wording in items:
            sought = (wording or "").split()
            length = min(5, len(sought))
            for k in range(len(sought) - length + 1 if sought else 0):
                for i in range(len(words) - length + 1):
                    if words[i : i + length] == sought[k : k + length]:
                        hit.update(range(i, i + length))
                        found.add(item)
        got, owners = windows.find(decontamination.words_of(text))
        assert (set(np.flatnonzero(got).tolist()), owners) == (hit, found)


def test_windows_with_the_same_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(decontamination, "rolling", lambda ids, length: np.zeros(max(len(ids) - length + 1, 0), np.uint64))
    windows = decontamination.Windows([(1, "a b c"), (2, "b c d"), (3, "a b c")], window=3)
    hit, items = windows.find(b"x a b c b c d".split())
    assert hit.tolist() == [False] + [True] * 6 and items == {1, 2, 3}
    assert not windows.find(b"a c b".split())[1]


def test_a_benchmark_scanned_in_parts_gives_the_same_hits(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    gap = [(-1, "x a b a b c d c d y"), (-2, None), (-3, "")]  # made up: removing one item joins the other
    docs = docs.union(spark.createDataFrame(gap, docs.schema))
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text")
    benchmark = benchmark.union(spark.createDataFrame([(-1, "a b c d")], benchmark.schema))
    size = benchmark.selectExpr("sum(octet_length(text))").first()[0]
    whole = decontamination.scan_benchmark(docs, benchmark, clean=True).collect()
    parts = decontamination.scan_benchmark(docs, benchmark, clean=True, part_bytes=size // 2).select(*whole[0].__fields__).collect()
    assert sorted(map(str, parts)) == sorted(map(str, whole)) and any(r["n_hit"] for r in whole)
    assert {r["doc_id"]: r["clean_text"] for r in parts}[-1].split() == ["x", "y"]


def test_removal_leaves_no_window_across_the_gap():
    windows = decontamination.Windows([(1, "a b c d")], window=4)
    assert not windows.find(decontamination.words_of(decontamination.remove_hits("x a b a b c d c d y", windows)))[1]


def test_quality_trees_learn_a_rule_and_held_out_labels(spark, data_root):
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality.grow(x[:1500], y[:1500])
    assert np.mean((trees.predict(x[1500:]) > 0.5) == y[1500:]) > 0.95
    found = quality.document_quality(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    assert np.mean([r["predicted"] == r["quality"] for r in found.where("held_out").collect()]) > 0.93


def test_scores_of_odd_texts(odd):
    scores = [r["score"] for r in quality.score_quality(odd, quality.grow(np.zeros((0, 15)), np.zeros(0))).collect()]
    assert scores == [0.5] * (len(ODD) + 1)


def test_main_text_leaves_out_everything_else(spark):
    # Made-up pages of one site.
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><li>Menu</li></nav><div class='ad'>Buy</div>"
        "<article><h1>Title &amp;  more</h1><p>First <b>bold</b>\n part<p>Second {}</p><div class='comments'>Nice!</div></article>"
        "<footer>&copy; me</footer></body></html>"
    )
    bare = "<body><div>Welcome to our site</div><div>Story {}</div></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(2)] + [(9, None, None), (10, "x", "")]
    rows += [(20 + i, "http://b.example/", bare.format(i)) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title & more\nFirst bold part\nSecond 1"
    assert got[9] == got[10] == ""
    assert got[23] == "Story 3"


def test_repeated_blocks_leave_articles_but_copied_articles_stay(spark):
    # Made-up pages: a notice in every article, and one article at eight addresses.
    page = "<body><article><h2>Summary</h2><p>{}</p><div><p>Read us every day.</p></div><ul><li>salt</li><li>{}</li></ul></article></body>"
    rows = [(i, f"http://a.example/{i}", page.format(f"Story {i}", f"spice {i}")) for i in range(8)]
    rows += [(10 + i, f"http://b.example/{i}", page.format("Same story", "pepper")) for i in range(8)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Summary\nStory 3\nsalt\nspice 3"
    assert {got[10 + i] for i in range(8)} == {"Summary\nSame story\nRead us every day.\nsalt\npepper"}


def test_whatever_holds_the_article_is_kept():
    # Made-up pages.
    story = "<h2 id='related-work'>Related work</h2><p>Story</p>"
    for page in (
        f"<div class='layout with-sidebar'><main>{story}</main></div>",
        f"<form><div id='header-page'><article>{story}</article></div></form>",
        f"<main><div class='has sidebar'><article>{story}</article></div></main>",
        f"<body><form>{story}</form><footer>Us</footer></body>",
        f"<article>{story}</article><div class='comments'><article>Nice!</article></div>",
        f"<div class='sidebar'><article>Teaser</article></div><div class='content'><article>{story}</article></div>",
    ):
        assert pages.outline(pages.parse(page))[0] == "Related work\nStory"


def test_telling_words_in_longer_names_do_no_harm(spark):
    # Made-up pages: paragraphs that every article has, and blocks whose names only hold a telling word.
    page = (
        "<article><p>Released under the MIT License.</p><div class='market-share'>Share {0}</div><div class='social history'>Past {0}</div>"
        "<section id='notice-of-appeal'>Appeal {0}</section><div class='comments-area'>Nice {0}!</div></article>"
    )
    rows = [(i, "http://a.example/", page.format(i), "own") for i in range(8)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, _id string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"Released under the MIT License.\nShare {i}\nPast {i}\nAppeal {i}" for i in range(8)
    }
    assert {r["_id"] for r in found} == {"own"}


def test_a_block_of_one_section_goes_however_large_the_host(spark):
    # Made-up pages without articles; one in ten has the section's greeting.
    rows = [(i, "http://a.example/", f"<div>{'Hello from the north' if i % 10 == 0 else f'Greeting {i}'}</div><div>Story {i}</div>") for i in range(100)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[20] == "Story 20" and got[21] == "Greeting 21\nStory 21"


def test_longest_url_rule_wins(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": "www.example.com/en/", "https://a.example.com/en/": "example.com/en/", "http://b.com/": "com/",
        "http://b.com": None, "ftp://x.net/es/a#b": "net/es/", "http://notexample.com/en/": "com/", "no url": None, None: None, "": None,
    }
    rules = spark.createDataFrame(urlfilter.RULES, "host string, path string, verdict string")
    rows = spark.createDataFrame([(u,) for u in urls] * 2, "url string")
    found = urlfilter.judge_urls(rows, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r["url"]: r["rule"] for r in found} == urls


def test_packing_is_a_round_trip(spark, odd):
    path = packing.tokenizer_file()
    pieces = packing.token_pieces(odd, path, capacity=64)
    found = packing.pack(pieces, capacity=64).collect()
    by_doc = {}
    for r in found:
        by_doc.setdefault((r["doc_id"], r["piece"]), r)
    plain = packing.Tokenizer.from_file(path)
    for i, text in enumerate(ODD):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, at in enumerate(range(0, len(ids), 64)):
            row = by_doc[i, n]
            assert (row["start"], row["length"], row["ids_crc32"]) == (at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes()))
    ends = Counter()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64


def test_local_search_dissolves_a_bin():
    lengths = [6, 3, 5, 4, 2]  # 20 tokens for bins of 10
    fill = np.bincount(packing.improve(np.array([0, 0, 1, 1, 2]), lengths, 10), lengths)
    assert sorted(fill[fill > 0]) == [10, 10]


def test_rule_figures_equal_plain_python(docs, odd):
    for table in (docs, odd.select(docs.columns)):
        texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
        for r in qualityrules.judge_quality(table).collect():
            text = texts[r["doc_id"]]
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            windows = list(zip(words, words[1:], words[2:], strict=False))
            counts = Counter(windows)
            covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
            lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            want = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
            assert tuple(r[1:6]) == want
            assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_a_source_full_of_junk_does_not_excuse_it(spark):
    # Made-up texts: plain words, and junk with a symbol after every other word.
    plain, junk = (" ".join(f"word{i}{mark if i % 2 else ''}" for i in range(80)) for mark in ("", " #"))
    rows = [(i, plain, "en", f"site{i % 4}") for i in range(80)]
    rows += [(100 + i, junk if i % 2 else plain, "en", "half") for i in range(20)] + [(200 + i, junk, "en", "all") for i in range(8)]
    found = qualityrules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == {i for i, text, *_ in rows if text == plain}


@pytest.mark.parametrize("junk_percent", [30, 45, 60])
def test_junk_does_not_become_ordinary_by_its_number(spark, junk_percent):
    # Made-up texts: plain words of varying length, and junk with symbols.
    rows = [(i, " ".join(f"{'o' * (i % 3)}word{n}{' #*' * (n % 2) if i < junk_percent else ''}" for n in range(80)), "en", "web") for i in range(100)]
    found = qualityrules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == set(range(junk_percent, 100))


def test_licences_need_their_sentences_in_order(spark):
    grant, notice = (w for i, w in licenses.SENTENCES if i in ("mit-grant", "mit-notice"))
    rows = [
        (0, f"Intro.\n{grant}:\n\n{notice}."), (1, f"{notice}. {grant}:"), (2, "no stop here\nLicensed under CC BY-NC 4.0.\nmore"),
        (3, "A licence was lost."), (4, None), (5, ""),
    ]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: ["MIT"], 1: [], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: []}


def test_common_licences_are_told_apart(spark):
    said = {i: w for i, w in licenses.SENTENCES}
    bsd = f"{said['bsd-grant']}:\n\n1. {said['bsd-source']}.\n2. {said['bsd-binary']}.\n"
    gnu = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n"
    endorse = "3. Neither the name of Example Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission.\n"
    mit = f"MIT License\n\n{said['mit-grant']}:\n\n{said['mit-notice']}\n\nTHE SOFTWARE IS PROVIDED AS IS".replace(", ", ",\n")
    texts = {
        bsd: ["BSD-2-Clause"], bsd + endorse: ["BSD-3-Clause"], bsd + endorse + bsd: ["BSD-2-Clause", "BSD-3-Clause"],
        gnu.format("General", ";", 2): ["GPL-2.0"], gnu.format("General", ",", 3): ["GPL-3.0"], gnu.format("Lesser General", ";", 2.1): ["LGPL-2.1"],
        gnu.format("Affero General", ",", 3): ["AGPL-3.0"], said["isc-grant"] + ".": ["ISC"], "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"], "CC0 1.0 Universal": ["CC0-1.0"],
        "\n".join(f"# {line}".strip() for line in mit.split("\n")): ["MIT"],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == dict(enumerate(texts.values()))


def test_known_sentences_hold_an_anchor():
    assert all(re.search(licenses.ANCHORS, wording) for _, wording in licenses.SENTENCES)


def test_pipeline_stages_judge_each_text_once_and_keep_clashing_columns(spark, data_root, docs):
    clashing = docs.select("*", *[F.lit("own").alias(name) for name in ("score", "lang_pred", "n_words", "n_hit", "clean_text")])
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.classify_quality, corpus_pipeline.remove_benchmarks):
        found = stage(spark, clashing, f"{data_root}/sf0.001")
        assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
        assert found.columns == clashing.columns
        assert {tuple(r) for r in found.select("score", "lang_pred", "n_words", "n_hit", "clean_text").distinct().collect()} == {("own",) * 5}


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root, odd, docs):
    for table in (odd.select(docs.columns), docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table, f"{data_root}/sf0.001")
            assert found.columns == docs.columns
            assert found.count() <= table.count()
        assert corpus_pipeline.pack_sequences(spark, table, "").count() >= table.count()
