"""Corpus operators against brute force and exact rebuilds. All texts are made up for these tests."""

import hashlib
import itertools
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from innkeep.llm import edits, languages, leaks, licenses, minhash, mixing, pages, suffixes, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, starts string, n_shingles int"
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdeghilmnoprstuv", k=RANDOM.randint(2, 9))) for _ in range(900)]


def words(n):
    return RANDOM.choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def texts():
    base = words(120)
    shared = " ".join(words(90))
    near = []
    for k in range(12):
        copy = list(base)
        for at in RANDOM.sample(range(120), k % 5):
            copy[at] = "changed"
        near.append(" ".join(copy))
    rows = [*near, near[0], near[0], shared, " ".join(words(30)) + " " + shared, shared + " é " + shared, "x " * 700, "a" * 900,
            None, "", "   ", "one", "One", "two words", "two words", " ".join(words(4000)), "é" * 450, "🙂 " + shared]
    return rows + [" ".join(words(RANDOM.randint(1, 80))) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, [None, "en"][k % 2], [None, "b", "a"][k % 3], "clash", 1) for k, t in enumerate(texts)], DOCS).repartition(5)


def shingles(text, n):
    parts = (text or "").split()
    parts = "".join(c.lower() if c.isascii() else c for c in " ".join(parts)).split(" ") if parts else []
    return {tuple(parts[k : k + n]) for k in range(max(1, len(parts) - n + 1))} if parts else set()


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    sets = [shingles(t, 4) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, shingle_words=4).collect()}
    assert got == {k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def test_links_of_outsiders_are_found_once_blocks_are_small(docs, monkeypatch):
    whole = sorted(map(tuple, minhash.near_duplicates(docs).collect()))
    monkeypatch.setattr(minhash, "BLOCK", 300)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == whole


def test_alike_texts_of_widely_shared_words_are_linked(spark):
    larger = [[f"f{k}" for k in RANDOM.sample(range(770), 58)] for _ in range(40)]
    shared = [f"s{k}" for k in range(36)]
    for k, word in enumerate(shared):
        larger[k].append(word)
    own = [[f"{name}{k}" for k in range(4)] for name in "ab"]
    for k in range(8):
        larger[36 + k // 2].append(own[k // 4][k % 4])
    rows = [(k, " ".join(text)) for k, text in enumerate([shared + own[0], shared + own[1], *larger])]
    groups = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {k: 0 if k == 1 else k for k, _ in rows}


def test_repeated_bytes_match_every_window(docs, texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(t[k : k + 400] for t in data for k in range(len(t) - 399))
    for row in suffixes.measure_repeats(docs).collect():
        text = data[row.doc_id]
        covered = bytearray(len(text))
        for k in range(len(text) - 399):
            if count[text[k : k + 400]] > 1:
                covered[k : k + 400] = b"\1" * 400
        kept = bytes(c for c, gone in zip(text, covered) if not gone)
        spans = sum(gone > before for before, gone in zip(b"\0" + bytes(covered), covered))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(covered), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_cut_table_keeps_columns_and_unrelated_texts(docs, texts):
    cut = suffixes.without_repeats(docs)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert 0 not in left or "changed" not in left[0]
    assert all(left[k] == texts[k] for k in range(len(texts) - 25, len(texts)))
    assert left[texts.index(None)] is None and left[texts.index("")] == ""


@pytest.mark.parametrize("length", [51, 9])
def test_repeated_words_match_every_run(docs, texts, length):
    split = [["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] for t in texts]
    count = Counter(tuple(t[k : k + length]) for t in split for k in range(len(t) - length + 1))
    expected = {}
    for doc_id, t in enumerate(split):
        covered = {k + j for k in range(len(t) - length + 1) if count[tuple(t[k : k + length])] > 1 for j in range(length)}
        if covered:
            expected[doc_id] = len(covered)
    assert {r.doc_id: r.n_repeated_words for r in suffixes.repeated_words(docs, length).collect()} == expected
    left = {r.doc_id: len((r.text or "").split()) for r in suffixes.without_repeats(docs, length).collect()}
    assert left == {k: n for k, t in enumerate(split) if (n := len(t) - expected.get(k, 0)) or not t}


def test_repeated_passages_below_400_bytes_are_counted_in_words(spark, scratch):
    passage = " ".join(f"w{k}" for k in range(60))
    first, second, third = (" ".join(f"{name}{k}" for k in range(80)) for name in "abc")
    rows = [(1, f"{first} {passage}"), (2, f"{passage} {second}"), (3, third), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_removed, r.n_repeated_words) for r in suffixes.repeated_passages(spark, scratch).collect()}
    assert len(passage) < 400 and found == {1: (0, 60), 2: (0, 60), 3: (0, 0), 4: (0, 0)}


def test_search_for_repeats_leaves_only_its_result_on_disk(docs, scratch, monkeypatch):
    monkeypatch.setattr(suffixes, "fresh_dir", lambda spark, name: f"{scratch}/{name}")
    assert suffixes.repeated_starts(docs).count() > 0
    assert not [p for p in Path(scratch, "repeats").iterdir() if p.is_dir()]


def test_leaks_copied_and_reworded(spark, docs):
    items = [(k, " ".join(words(40))) for k in range(6)] + [(6, None), (7, "")]
    reworded = items[1][1].split()
    for at in range(0, 40, 5):
        reworded[at] = "other" if Counter(VOCABULARY)[reworded[at]] else reworded[at]
    planted = [(1000, " ".join(words(200)) + " " + items[0][1].upper() + "!! " + " ".join(words(90))), (1001, " ".join(words(50) + reworded))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (1000, 0) in found and found <= {(1000, 0), (1001, 1)}


def test_leaks_in_scripts_without_spaces_and_with_other_marks(spark, docs):
    signs = [chr(RANDOM.randint(0x4E00, 0x5E00)) for _ in range(400)]
    items = [(0, "".join(signs[:40])), (1, " ".join(words(30)))]
    quoted = "“" + items[1][1].replace(" ", "” — “") + "”"
    planted = [(3000, "".join(signs[40:90]) + items[0][1] + "。" + "".join(signs[90:200])), (3001, " ".join(words(60)) + quoted), (3002, "".join(signs[200:]))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(3000, 0), (3001, 1)}


def test_leaks_of_long_items(spark, docs):
    items = [(k, " ".join(words(size))) for k, size in enumerate((130, 400, 1500))]
    reworded = items[1][1].split()
    reworded[::6] = ["other"] * len(reworded[::6])
    planted = [(2000 + k, " ".join([*words(70), text, *words(50)])) for k, text in items] + [(2003, " ".join(words(33) + reworded))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r.overlap for r in leaks.find_leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(found) == {(2000, 0), (2001, 1), (2002, 2), (2003, 1)}
    assert found[2000, 0] == found[2001, 1] == found[2002, 2] == 1


def test_common_words_is_the_longest_common_subsequence():
    for _ in range(50):
        a, b = ([RANDOM.randint(0, 4) for _ in range(RANDOM.randint(0, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert leaks.common_words(a, b) == table[-1, -1]


MIT = """The MIT License (MIT)

Copyright (c) 2020 Somebody Made Up

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""


def test_licenses_whole_by_paragraph_and_by_line(spark):
    body = MIT.split("\n\n", 2)[2]
    program = """# Made up for this test
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
print(1)"""
    rows = [(1, MIT), (2, body), (3, " ".join(body.split())), (4, "Text.\nreleased under the MIT licence"), (5, "MIT"), (6, None), (7, ""),
            (8, "\n".join(" * " + line for line in MIT.splitlines())), (9, program), (10, MIT.replace("free of charge", "for a fee"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.whole) for r in found} == {*((k, "MIT", True) for k in (1, 2, 3, 8)), (4, "MIT", False), (9, "GPL-3.0", False)}


def test_every_license_is_found_however_it_is_wrapped(spark):
    texts = [(name, known[0]) for name, known in licenses.known_texts().items() if len(known[0]) > 500]
    rows = []
    for name, text in texts:
        kept = "\n".join(line for line in text.splitlines() if not re.match(r" *Copyright (\(C\)|\[)", line))
        rows += [f"{name}|{text}", f"{name}|" + "\n".join(textwrap.wrap(kept, 47)), f"{name}|" + " ".join(kept.split())]
    docs = spark.createDataFrame([(k, row.split("|", 1)[1]) for k, row in enumerate(rows)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect() if r.whole}
    assert len(texts) >= 10 and found == {(k, row.split("|", 1)[0]) for k, row in enumerate(rows)}


def test_fingerprints_follow_edits():
    text = " ".join(words(400))
    inserted = text[:700] + "new words here " + text[700:]
    same, near, far = (edits.fingerprints([text, other]) for other in (text, inserted, " ".join(words(400))))
    assert (same[0] == same[1]).all() and (near[0] == near[1]).mean() > 0.7 and (far[0] == far[1]).mean() < 0.2


def test_toxic_terms_are_learnt_and_empty_texts_score_low(spark):
    rows = [(k, " ".join(words(40) + ["grobian", "grobling"] * (k % 4 == 0))) for k in range(400)] + [(400, None), (401, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    scored = toxicity.score(table, toxicity.train(table, labels)).collect()
    held_out = [r.predicted == (r.doc_id % 4 == 0) for r in scored if 300 <= r.doc_id < 400]
    assert np.mean(held_out) > 0.97 and all(r.predicted == 0 for r in scored if r.doc_id >= 400)


def test_small_edits_hardly_change_fingerprints_and_short_texts_have_some():
    near, far = [], []
    for size in (400, 3000):
        for _ in range(30):
            text, other = " ".join(words(size)), " ".join(words(size))
            at = RANDOM.randint(0, len(text))
            marks = edits.fingerprints([text, "", text[:at] + "k" + text[at:], other])
            near.append((marks[0] == marks[2]).mean())
            far.append((marks[0] == marks[3]).mean())
            assert (marks[0] == edits.fingerprints([text])[0]).all()
    assert np.mean([n > 0.7 for n in near]) > 0.95 and max(far) < 0.2
    short = [edits.fingerprints([text, text + "s"]) for text in (" ".join(words(8)) for _ in range(30))]
    assert np.mean([(a == b).mean() for a, b in short]) > 0.7


def test_edit_groups_equal_all_pairs(spark, monkeypatch):
    """Texts with a common opening fall into the same bands though their groups differ."""
    monkeypatch.setattr(edits, "BLOCK", 5)
    opening, rows = " ".join(words(60)), [(90, None), (91, ""), (92, ""), (93, "short")]
    for group in range(8):
        text = opening + " " + " ".join(words(60))
        rows += [(10 * copy + group, text[: 450 + copy] + "x" * copy + text[450 + copy :]) for copy in range(4)]
    rows.append((95, rows[-1][1]))
    want = {k: k for k, _ in rows}
    distance = {(r.a, r.b): r.d for r in spark.createDataFrame([(a, s, b, t) for a, s in rows for b, t in rows if s and t and a < b], "a long, s string, b long, t string")
                .selectExpr("a", "b", "levenshtein(s, t) / greatest(length(s), length(t)) d").collect()}
    for _ in rows:
        for (a, b), d in distance.items():
            if d <= 0.1:
                want[a] = want[b] = min(want[a], want[b])
    assert len(set(want.values())) == 12
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' a")
    assert {r.doc_id: r.group_id for r in edits.edit_groups(docs).collect()} == want
    assert edits.edit_groups(docs.where("false")).isEmpty()


def test_edited_copies_take_their_end_from_the_next_document(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in edits.edited_fingerprints(spark, scratch).collect()}
    texts = [t or "" for t in texts]
    assert sorted(rows) == list(range(len(texts)))
    for k, text in enumerate(texts):
        after = texts[(k + 1) % len(texts)]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        mark, edited_mark, next_mark = edits.fingerprints([text, edited, after])
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (rows[k].fingerprint, rows[k].edited_fingerprint) == (mark.tobytes().hex(), edited_mark.tobytes().hex())
        assert (rows[k].near_edited, rows[k].near_next) == ((mark == edited_mark).mean(), (mark == next_mark).mean())


def test_pairs_decide_where_single_terms_say_nothing(spark):
    rows = []
    for k in range(4000):
        first, second = RANDOM.random() < 0.5, RANDOM.random() < 0.5
        rows.append((k, " ".join(words(20) + ["grobian"] * first + ["nachbar"] * second), int(first == second)))  # made-up words
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.train(table, table.where("doc_id < 3000"))).where("doc_id >= 3000").collect()
    assert np.mean([(r.score > 0.5) == rows[r.doc_id][2] for r in scored]) > 0.9


PAGE = """<!DOCTYPE html><html lang="en"><head><title>T</title><script>var a = "</p>";</script></head><body class="page 7"><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bold<br>part<p>Second&nbsp; part</p><aside>More</aside>
<div id="comments"><p>A reader writes</p></div></article><form>Name</form><footer>Imprint</footer>"""


def test_article_text_without_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", None), (3, None, "<p>alone"), (4, "x", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Head & line\nFirst bold part\nSecond part"
    assert got == {1: (article, len(article)), 2: ("", 0), 3: ("alone", 5), 4: ("", 0)}


def test_article_text_around_its_largest_container(spark):
    body = "A long text of the article. " * 20
    nested = f"<body><p>Our site</p><article><h1>Head</h1><p>Lead</p><ul><li><a href='/x'>Linked</a></ul><div class='content'><p>{body}</p></div></article>"
    parts = f"<body><div><section class='one'>{body}</section><section class='two'>Second part</section></div>"
    plain = f"<body><div class='text'>{body}</div>"
    noticed = f"<body><div class='box'>{'Only on this page. ' * 90}</div><div class='text'>{body}</div>"
    rows = [(1, "http://a.example/1", nested), (2, "http://b.example/1", parts), *((k, f"http://c.example/{k}", plain) for k in range(3, 6)), (6, "http://c.example/6", noticed)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    body = body.strip()
    assert got == {1: f"Head\nLead\n{body}", 2: f"{body}\nSecond part", **{k: body for k in range(3, 7)}}


def test_articles_that_names_and_templates_could_hide(spark):
    story = " ".join(["A sentence of the story."] * 40)
    named = f"<body class='has-sidebar'><div class='site-menu'>Menu</div><article class='post share-enabled no-comments'><p>{story}</p></article>"
    widget = f"<body><div class='widget'><p>{story}</p><div class='ad'>Buy</div></div><p>Imprint</p>"
    usual = f"<body><div class='text'>{story}</div><div class='more'>Teaser.</div>"
    rare = f"<body><div class='text'>Teaser.</div><div class='long-read'>{story}</div>"
    linked = f"<body><article><h1>Head</h1><p><a href='/x'>A paragraph that is a link</a></p><div class='content'>{story}</div></article>"
    form = f"<body><form><div class='page'><p>{story}</p></div></form>"
    sources = [("a", named), ("b", widget), *[("c", usual)] * 5, ("c", rare), ("d", linked), ("e", form)]
    table = spark.createDataFrame([(k, f"http://{host}.example/{k}", html) for k, (host, html) in enumerate(sources)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(table).collect()}
    assert got[7].endswith(story) and got[8] == f"Head\nA paragraph that is a link\n{story}"
    assert got[0] == got[9] == story and got[1].startswith(story) and "Buy" not in got[1] and all(story in got[k] for k in range(2, 7))


def test_unclosed_elements_take_no_more_than_their_length():
    page = pages.parse("<div class='a'>x" * 60_000 + "</section>" * 60_000)
    assert len(page.blocks) == 60_000 and max(map(len, page.paths)) <= 16


def test_url_parts_and_longest_rule(spark):
    rows = [("https://Blog.Example.ORG/es/5?x=1", "blog.example.org", "/es/5", "example.org/es/", "block"), ("http://a.org/de#t", "a.org", "/de", "org/", "allow"),
            ("http://borg/x", "borg", "/x", None, None), ("nothing", "", "", None, None), (None, "", "", None, None)]
    table = spark.createDataFrame([(r[0],) for r in rows], "url string")
    host, path = urls.url_parts(table.url)
    assert [tuple(r) for r in table.select("url", host, path, *urls.longest_rule(host, path, urls.RULES)).collect()] == rows


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    first, again = (sorted(map(str, mixing.mix_sources(docs).collect())) for _ in range(2))
    rows = mixing.mix_sources(docs).collect()
    assert first == again and {r.doc_id: r.size for r in rows} == {k: len((t or "").split()) for k, t in enumerate(texts)}
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, aim in target.items():
        sums = 1  # bit n: some choice of whole documents, each at most twice, has n words
        for r in rows:
            if r.source == source:
                sums |= sums << r.size | sums << 2 * r.size
        best = (sums & (1 << round(aim) + 1) - 1).bit_length() - 1
        assert 0.95 * best <= taken[source] <= aim + 1


def test_language_of_pages(spark):
    known = [(k, " ".join(RANDOM.choices(["the", "and", "house"] if k % 2 else ["der", "und", "haus"], k=30)), "en" if k % 2 else "de") for k in range(20)]
    table = spark.createDataFrame(known, "doc_id long, text string, lang string")
    rows = [(1, "http://a.example/", "<html lang='de'><p>the house and the house and the house</p>"), (2, None, None), (3, "http://b.example/", "<p>der haus und der haus")]
    found = {r.page_id: r.language for r in languages.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), table).collect()}
    assert found[1] == "en" and found[3] == "de" and found[2] in ("en", "de")


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    web = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (minhash.near_duplicates(none), suffixes.measure_repeats(none), leaks.find_leaks(none, items), licenses.find_licenses(none),
                   toxicity.score(none, toxicity.train(none, labels)), mixing.mix_sources(none), edits.document_fingerprints(none),
                   pages.main_text(web), languages.identify(web, none)):
        assert result.collect() == []
