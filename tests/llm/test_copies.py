"""Operators that compare texts: near duplicates, benchmark items, fingerprints, quotes, licences, pages, mixing."""

import hashlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, imatch, licenses, mixing, quotes, simhash, wrappers
from strata.llm.components import components


def reachable(values, linked):
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    assert {r["root"] for r in components(links).where("member < 300").collect()} == {0}
    assert components(links.where("false")).count() == 0


@pytest.mark.parametrize("distance,crowded", [(0, 64), (1, 64), (2, 64), (1, 2), (2, 2)])
def test_links_reach_what_brute_force_reaches(spark, distance, crowded):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 6, np.int64)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(8):
            b = int(np.int64(b) ^ np.int64(1 << int(rng.integers(0, 62))))
            prints.add(b)
    prints = sorted(prints)
    want = reachable(prints, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    frame = spark.createDataFrame([(p,) for p in prints], "f long")
    got = {p: p for p in prints} | {r["member"]: r["root"] for r in components(simhash.linked(frame, distance, crowded=crowded)).collect()}
    assert got == want


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    out = simhash.near_duplicates(odd_docs, "doc_id", "text", 3, 2).collect()
    assert len(out) == odd_docs.count()
    assert {r["component_id"] for r in out if r["fingerprint"] == "0" * 16} == {0}
    kept = simhash.one_of_each(odd_docs, "doc_id", "text", 3, 2)
    assert kept.columns == odd_docs.columns and kept.count() == len({r["component_id"] for r in out})
    assert simhash.near_duplicates(no_docs, "doc_id", "text", 3, 2).count() == 0


def test_short_items_in_long_texts(spark, odd_docs, no_docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    noise = " ".join(f"w{i}" for i in range(30_000))
    docs = spark.createDataFrame([(1, f"{noise} {item.upper()}! {noise}"), (2, noise), (3, item.replace("beta", "")), (4, None),
                                  (5, " ".join(item.split()[:8]))], "id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "two words"), (7, item)], "item long, text string")
    found = decontamination.leaks(docs, "id", "text", items, "item", "text").collect()
    assert [(r["id"], r["item_id"], r["containment"]) for r in sorted(found)] == [(1, 7, 1.0), (3, 7, 9 / 11)]
    clean = decontamination.without_leaks(odd_docs, "text", items, "item", "text")
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert decontamination.leaks(docs, "id", "text", items.where("false"), "item", "text").count() == 0


def test_every_prefix_keeps_to_the_weights():
    slots = mixing.shares({"a": 0.6, "b": 0.25, "c": 0.1499, None: 0.0001}, 1000)
    assert sum(slots.values()) == 1000 and min(slots.values()) == 1
    placed = dict.fromkeys(slots, 0)
    for now, (source, block, slot) in enumerate(mixing.schedule(slots), 1):
        assert slot == now - 1 and block == placed[source]
        placed[source] += 1
        assert all(abs(placed[s] - Fraction(n * now, 1000)) < 1 for s, n in slots.items())


def test_mixing_keeps_every_row(odd_docs, no_docs):
    out = mixing.mixed(odd_docs, "source", "doc_id", F.length("text"), block_size=50, period=10)
    assert out.select(odd_docs.columns[:4]).exceptAll(odd_docs.select(odd_docs.columns[:4])).count() == 0
    assert out.count() == odd_docs.count() and mixing.mixed(no_docs, "source", "doc_id", F.length("text")).count() == 0
    with pytest.raises(ValueError):
        mixing.mixed(odd_docs, "source", "doc_id", F.length("text"), {"a": 1.0})


def test_fingerprints_and_edits(spark, odd_docs, no_docs):
    texts = {i * i - 50: f"text number {i} with words w{i % 7} w{i % 5} and x{i} y{i} z{i}" for i in range(60)} | {10**15: None}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    ids = sorted(texts, reverse=True)
    for r in imatch.fingerprints_with_edits(docs, "id", "text").collect():
        text, after = texts[r["id"]] or "", texts[ids[(ids.index(r["id"]) + 1) % len(ids)]] or ""
        third = len(text) // 3
        assert r["edited_sha256"] == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()
    out = imatch.fingerprints_with_edits(odd_docs, "doc_id", "text").collect()
    assert len(out) == odd_docs.count() and len({r["fingerprint"] for r in out if r["n_chars"] == 96}) == 1
    assert imatch.fingerprints_with_edits(no_docs, "doc_id", "text").count() == 0


def test_quoted_messages_become_threads(spark):
    """Made-up mails."""
    mails = [(1, "Shall we meet?"), (2, "Yes,  at noon.\n> shall we MEET?"), (3, "Fine\n\n> Yes, at noon.\n>> Shall we meet?"),
             (4, "Other topic"), (5, "Reply to a lost mail\n> gone"), (6, None), (None, "x\n> Other topic"), (7, "> Other topic")]
    out = {r["id"]: r for r in quotes.threads(spark.createDataFrame(mails, "id long, body string"), "id", "body").collect()}
    assert {i: r["parent_id"] for i, r in out.items()} == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: None, None: None, 7: 4}
    assert [out[i]["thread_id"] for i in (1, 2, 3, 4, 7)] == [1, 1, 1, 4, 4]
    assert [out[i]["depth"] for i in (1, 2, 3, 5)] == [0, 1, 2, 0] and out[3]["text"] == "Fine"


def parents_of(spark, mails):
    out = quotes.threads(spark.createDataFrame(mails, "id long, body string"), "id", "body").collect()
    assert len(out) == len(mails)
    return {r["id"]: r["parent_id"] for r in out}


def test_quotes_of_parts_and_of_several_messages(spark):
    """Made-up mails."""
    greeting = "Hello to you all"
    mails = [(1, f"{greeting}\n\nThe train leaves at nine.\nBring your own lunch.\n\nRegards, Ann"),
             (2, f"{greeting}\n\nThe museum opens at ten."), (3, "On Monday Ann wrote:\n> bring your OWN lunch.\nI will"),
             (4, f"> {greeting}\n> \n> The museum opens at ten.\nGood"),
             (5, "> The museum opens at ten.\nYes\n> The train leaves at nine. Bring your own lunch.\nAlso yes"),
             (6, "So do I\n> a lost mail of four words\n>> The museum opens at ten."), (7, "Regards, Ann\n> Regards, Ann")]
    assert parents_of(spark, mails) == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 2, 7: None}


def test_quotes_find_what_comparing_all_messages_finds(spark):
    """Made-up mails of random lines, some of them common."""
    rng = np.random.default_rng(3)
    line = lambda: f"line number {int(rng.integers(0, 40) ** 2 / 40)} of all"
    own = {i: [line() for _ in range(rng.integers(1, 4))] for i in range(60)}
    cited = {i: own[int(rng.integers(0, 60))][:1] for i in own if i % 2}
    want = dict.fromkeys(own)
    for i, (quote,) in cited.items():
        holders = [j for j, lines in own.items() if quote in lines]
        others = [j for j in (min(holders), max(holders)) if j != i]
        want[i] = others[0] if others else None
    asked = spark.createDataFrame([(i, [bytes(x, "ascii") for x in set(own[i])], [bytes(x, "ascii") for x in cited.get(i, [])],
                                    [1] * len(cited.get(i, [])), [9] * len(cited.get(i, []))) for i in own],
                                  "id long, own array<binary>, quoted array<binary>, level array<int>, length array<int>")
    assert {i: None for i in own} | {r["id"]: r["parent_id"] for r in quotes.answered(asked).collect()} == want


def test_messages_without_rows_and_very_long_ones(spark):
    """Made-up mails."""
    long = "\n".join(f"this is line {i}" for i in range(50_000))
    assert parents_of(spark, [(1, long), (2, f"> this is line 49999\nright"), (2, ""), (3, ">" * 500 + " this is line 7")]) == {1: None, 2: 1, 3: 1}
    none = spark.createDataFrame([], "id long, text string, parent_id string, level string")
    assert quotes.threads(none, "id", "text").count() == 0


def test_answers_are_followed_to_the_first_message(spark):
    chain = {i: i + 1 for i in range(1, 50)}  # 50 begins
    ring = {100: 102, 102: 101, 101: 100} | {i: i + 1 for i in range(60, 99)} | {99: 102}
    side = {i: 25 for i in range(200, 230)}
    answers = chain | ring | side
    out = {r["id"]: r for r in quotes.traced(spark.createDataFrame(list(answers.items()), "id long, parent_id long")).collect()}
    assert set(out) == set(answers) and {i for i, r in out.items() if not r["ended"]} == set(ring)
    assert all((out[i]["up"], out[i]["hops"]) == (50, 50 - i) for i in chain)
    assert all((out[i]["up"], out[i]["hops"]) == (50, 26) for i in side)
    assert {out[out[i]["up"]]["low"] for i in ring} == {100}


def test_messages_that_quote_each_other(spark):
    """Made-up mails."""
    mails = [(5, "one\n> two"), (3, "two\n> one"), (8, "three\n> one\n>> two")]
    out = quotes.threads(spark.createDataFrame(mails, "id long, body string"), "id", "body").collect()
    assert {(r["id"], r["parent_id"], r["thread_id"], r["depth"]) for r in out} == {(3, None, 3, 0), (5, 3, 3, 1), (8, 5, 3, 2)}


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("LICENSE", licenses.NOTICES["MIT"]), ("a/x.py", "code"), ("a/b/COPYING", licenses.NOTICES["GPL-3.0"] + "."),
             ("a/b/c/y.py", None), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\ncode"), (None, "t")]
    files += [(f"f{i}/g.txt", f"plain text number {i} of the set") for i in range(60)]
    out = {r["path"]: (r["license"], r["inherited_from"]) for r in
           licenses.licensed(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()}
    assert out["a/x.py"] == out["f3/g.txt"] == ("MIT", "LICENSE") and out["LICENSE"] == ("MIT", None)
    assert out["a/b/c/y.py"] == ("GPL-3.0", "a/b/COPYING") and out["a/b/z.py"] == ("Apache-2.0", None)


@pytest.mark.parametrize("others", [0, 2, 40])
def test_licences_in_small_trees_and_shared_by_most_files(spark, others):
    files = [(f"{i}.py", f"# {licenses.NOTICES['MIT']}\ncode {i}") for i in range(2 + others)] + [("x/y.py", "the code of this file")]
    out = {r["path"]: r["license"] for r in
           licenses.licensed(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()}
    assert out == {path: "MIT" for path, _ in files[:-1]} | {"x/y.py": None}


def test_spdx_tags(spark):
    tag = "SPDX-License-Identifier:"
    files = [(f"{license}.c", f"// {tag} {license}\nint x;") for license in licenses.NOTICES]
    files += [("later.c", f"/* {tag} GPL-2.0-or-later */\nint x;"), ("only.py", f"#!/bin/python\n# {tag} LGPL-3.0-only\n"),
              ("page.html", f"<!-- {tag} MIT -->"), ("unlisted.c", f"// {tag} Zlib"), ("none.c", f"// {tag}\n"), ("word.txt", "mit"),
              ("both.py", f"# {tag} Apache-2.0\n# {licenses.NOTICES['MIT']}\n")]
    out = {r["path"]: r["license"] for r in
           licenses.licensed(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()}
    assert out == {f"{license}.c": license for license in licenses.NOTICES} | {
        "later.c": "GPL-2.0", "only.py": "LGPL-3.0", "page.html": "MIT", "unlisted.c": None, "none.c": None, "word.txt": None,
        "both.py": "Apache-2.0"}


def test_lines_match_notices_as_plain_cosines_do(spark):
    """Made-up lines of words from notices and others."""
    rng = np.random.default_rng(11)
    short = licenses.Templates(list(licenses.NOTICES.items()), 0.7)
    pool = list(licenses.NOTICES.values())
    lines = []
    for i in range(300):
        found = [w for w in pool[i % len(pool)].split() if rng.random() < 0.8] + [f"x{i}"] * int(rng.integers(0, 3))
        lines.append(" ".join(found))

    def best(line):
        tf = Counter(licenses.TERM.findall(line.lower()))
        mine = {w: n * short.idf.get(w, short.unknown) for w, n in tf.items()}
        # words that no template has weigh by their number
        norm = (sum(v * v for w, v in mine.items() if w in short.idf)
                + sum(n for w, n in tf.items() if w not in short.idf) * short.unknown ** 2) ** 0.5
        return max((sum(v * c[w] * short.idf[w] for w, v in mine.items() if w in c) / (n * norm or 1)
                    for c, n in zip(short.counts, short.norms)), default=0)

    files = spark.createDataFrame(list(enumerate(lines)), "path long, text string").selectExpr("string(path) path", "text")
    got = {int(r["path"]): r["similarity"] for r in licenses.matched(licenses.likely_lines(files, short), short).collect()}
    want = {i: s for i, s in enumerate(map(best, lines)) if s >= 0.7}
    assert 50 < len(want) < 300 and got == pytest.approx(want)


def test_licences_of_no_files_and_very_long_ones(spark):
    long = "\n".join(f"plain line {i}" for i in range(50_000))
    files = [("a/x", f"{long}\n{licenses.NOTICES['MIT']}"), ("b/y", long), ("b/y", long), ("c", ""), (None, None)]
    out = licenses.licensed(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()
    assert sorted((r["path"] or "", r["license"]) for r in out) == [("", None), ("a/x", "MIT"), ("b/y", None), ("c", None)]
    none = spark.createDataFrame([], "path string, text string, license string, folder string")
    assert licenses.licensed(none, "path", "text").count() == 0


def test_licence_texts_and_headers(spark):
    texts = {license: text for license, text in licenses.full_texts()}
    want = {f"{license}/LICENSE": license for license in texts} | {f"{license}/x.c": license for license in texts}
    files = [(f"{license}/LICENSE", f"Copyright (c) 2020 The authors\n\n{text}") for license, text in texts.items()]
    files += [(f"{license}/x.c", "int x;") for license in texts]
    for license, header in licenses.HEADERS.items():
        files += [(f"{license}.py", "".join(f"# {line}\n" for line in header.splitlines()) + "\nx = 1"),
                  (f"{license}.c", f"/* Copyright 2020 The authors\n{header} */\nint x;")]
        want |= {f"{license}.py": license, f"{license}.c": license}
    files.append(("other/LICENSE", "You may read this work and the notes of the authors, but not change any of it."))
    out = {r["path"]: r["license"] for r in
           licenses.licensed(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()}
    assert out == want | {"other/LICENSE": None}


def test_page_text_without_template(spark):
    """Made-up pages with unclosed elements."""
    page = ('<html><head><title>T</title></head><body><div class="site-header">Site</div><div id="main"><h1>{0} &amp; co</h1>'
            '<p>First <b>{0}</b>\n text<p>Second {0}</div><div>All rights</div><section class="comments"><p>me too</section>')
    pages = [(i, f"http://h{i % 2}.example/{i}", page.format(f"story{i}")) for i in range(12)] + [(99, None, None), (98, "x", "plain")]
    out = {r["id"]: r for r in wrappers.extracted(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html").collect()}
    assert all(out[i]["text"] == f"story{i} & co\nFirst story{i} text\nSecond story{i}" for i in range(12))
    assert out[99]["text"] == "" and out[98]["text"] == "plain" and out[98]["n_chars"] == 5


def page_text_of(spark, pages):
    rows = [(i, "http://h.example/", page) for i, page in enumerate(pages)]
    out = wrappers.extracted(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html").collect()
    return [r["text"] for r in sorted(out)]


def test_notices_on_some_pages_are_template_text(spark):
    """Made-up pages; a notice without a telling name is on every third, and a few articles are copies."""
    story = [f"Story {i} tells of {i * i} things" for i in range(30)]
    story[20:25] = story[:1] * 5
    pages = [f"<body><div>{'<div>Readers like you pay for this</div>' if i % 3 == 0 else ''}<h1>{s}</h1>"
             f"{'<p>Listen to this story</p>' if i % 4 == 0 else ''}<p>{s} at length</p><p>{s} again</p></div></body>"
             for i, s in enumerate(story)]
    assert page_text_of(spark, pages) == [f"{s}\n{s} at length\n{s} again" for s in story]


def test_names_of_large_elements_do_not_hide_the_article(spark):
    """Made-up pages."""
    page = ('<body class="has-sidebar"><div class="sidebar">Links {0}</div><article class="no-comments" id="post-{0}">'
            '<div class="entry-header"><h1>Title {0}</h1></div><p>What happened on day {0} of the year</p></article></body>')
    assert page_text_of(spark, [page.format(i) for i in range(5)]) == [
        f"Title {i}\nWhat happened on day {i} of the year" for i in range(5)]
