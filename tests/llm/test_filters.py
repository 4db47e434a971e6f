"""Leaks, toxicity, pages, licences, shards and the pipeline on made-up rows."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.llm import decontamination, html_text, licenses, sharding, toxicity
from tests.llm.odd_rows import TEXTS, documents, no_documents


def words(pick: random.Random, count: int) -> list[str]:
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(count)]


def test_edited_items_are_found_and_clean_texts_left_alone(spark):
    pick = random.Random(4)
    items = [words(pick, pick.randrange(16, 60)) for _ in range(30)]
    docs, expected = [], set()
    for n in range(120):
        item = list(items[n % 30])
        for at in pick.sample(range(len(item)), len(item) // 6):
            item[at] = f"changed{at}"
        text = words(pick, 80)
        if n % 2:
            text[40:40] = [word.title() + "," for word in item]
            expected.add((n, n % 30))
        docs.append((n, " ".join(text)))
    tests = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)] + [(98, None), (99, "two words")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), tests)
    assert {(row.doc, row.item) for row in found.collect()} == expected
    assert decontamination.find_leaks(documents(spark), tests).count() == 0
    assert decontamination.find_leaks(documents(spark), tests.limit(0)).count() == 0
    assert decontamination.find_leaks(no_documents(spark), tests).count() == 0


@pytest.mark.parametrize("edited, exact, around", [(9, 1, 0), (50, 1, 0), (50, 1, 30), (3000, 1, 5)])
def test_an_edited_item_is_found_in_every_document_that_holds_it(spark, edited, exact, around):
    pick = random.Random(5)
    item = words(pick, 40)
    copy = [f"changed{at}" if at % 5 == 4 else word for at, word in enumerate(item)]
    docs = [(n, " ".join(words(pick, around) + (copy if n < edited else item) + words(pick, around))) for n in range(edited + exact)]
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), tests)
    assert sorted(row.doc for row in found.collect()) == list(range(edited + exact))


def test_short_items_are_found_with_a_fifth_of_their_words_changed(spark):
    pick = random.Random(8)
    items, docs = [], []
    for n, changed in enumerate([(3, 7, 11), (4, 9), (3, 6), (2,), ()]):
        item = words(pick, (15, 14, 10, 5, 4)[n])
        items.append((n, " ".join(item)))
        docs.append((n, " ".join(words(pick, 20) + ["changed" if at in changed else word for at, word in enumerate(item)] + words(pick, 20))))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row.doc, row.item) for row in found.collect()) == [(n, n) for n in range(5)]


def test_alignment_scores():
    item = "a b c d".split()
    assert [decontamination.align(item, text.split()) for text in ("x a b c d y", "a b x d", "a b x c d", "x y", "")] == [1, 0.6875, 0.9375, 0, 0]


def test_folding_and_exceptions():
    assert toxicity.fold("Stupіd 1d10t!\n(b) 1057") == " stupid idiot b      "
    automaton = toxicity.Lexicon({" clown ": 2.0, " mor": 1.0}).automaton()
    assert toxicity.rate("a clown, a moron", automaton) > toxicity.rate("a clown fish, a moron", automaton) > 0
    assert toxicity.rate("nothing here", automaton) == toxicity.rate("", automaton) == 0


def test_held_out_toxicity(spark):
    pick = random.Random(6)
    rows = []
    for n in range(600):
        text, toxic = words(pick, pick.randrange(20, 200)), n % 5 == 0
        if toxic:
            text[5:5] = pick.sample(["dreadfool", "nastyword", "grumpface"], 2)
        rows.append((n, " ".join(text), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    assert {entry.strip()[:4] for entry in model.lexicon.weights} == {"drea", "nast", "grum"}
    found = toxicity.score_documents(df.where("doc_id >= 400"), model).collect()
    assert all((row.score >= toxicity.THRESHOLD) == (row.id % 5 == 0) for row in found)
    assert all(row.score < toxicity.THRESHOLD for row in toxicity.score_documents(documents(spark), model).collect())
    without = toxicity.fit(df, df.select("doc_id", "toxic").limit(0))
    assert {row.score < toxicity.THRESHOLD for row in toxicity.score_documents(df, without).collect()} == {True}


@pytest.mark.parametrize("html, text", [
    ("<body><nav><a>Menu</a></nav><article><h1>T &amp; U</h1><p>One <b>bold</b>\n word<p>Two<br>lines</article><footer>F</footer>", "T & U One bold word Two lines"),
    ("<main><div class='share-buttons'>Share</div><p>Text</p><div id=comments><p>Nice!</p></div><aside>Also</aside></main>", "Text"),
    ("<div class='cookie-notice'>We use cookies</div><div><p>A &lt;p&gt; tag</p><script>var x='<p>no</p>'</script></div>", "A <p> tag"),
    ("<div class=sidebar><p>Side<div>deep</div></div><p>Left <!-- <p>gone</p> --> over", "Left over"),
    ("<body class='comments-open'><header>Site</header><article><header><h1>Title</h1></header>Body", "Title Body"),
    ("", ""), ("plain  text", "plain text"), ("<p", ""),
    ("<p><a title=don't href=/x>Hello</a> world. It's fine.</p>", "Hello world. It's fine."),
    ('<p>Pic<img alt="5"" src=a>ture</p>', "Picture"), ('<p data-x="class=hidden">Shown</p>', "Shown"),
    ("<article>Short teaser</article><div>" + "The long text of the page itself. " * 9 + "</div>", ("The long text of the page itself. " * 9).strip()),
])
def test_page_text(html, text):
    assert html_text.main_text(html_text.parse_page(html), set()) == text


def test_text_that_a_site_repeats_is_removed(spark):
    page = "<div class=a1>Welcome to our site</div><div class=b2><p>{0}</p><p>{0} again</p></div>"
    rows = [(n, "https://x.example/" + str(n), page.format(f"story {n}")) for n in range(12)]
    rows += [(50, None, None), (51, "https://y.example/", page.format("only page")), (52, "https://y.example/", "")]
    found = {row.id: row.text for row in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[n] == f"story {n} story {n} again" for n in range(12))
    assert (found[50], found[51], found[52]) == ("", "Welcome to our site only page only page again", "")


def test_copies_of_an_article_keep_all_its_parts(spark):
    article = "<article><div class=a1><p>First part</p></div><blockquote>Quoted words</blockquote><div class=b2><p>Second part</p></div></article>"
    pages = [(n, f"https://x.example/{n}", article) for n in range(10)]
    pages += [(n, f"https://y.example/{n}", article.replace("article", "section")) for n in range(10, 20)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 20 and {row.text for row in found} == {"First part Quoted words Second part"}


GNU_NOTICE = """ * This {0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2}
 * License as published by the Free Software Foundation{3} either
 * version {4} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("expected, texts", [
    ("MIT", ["This project is licensed under the MIT License - see the LICENSE.md file for details.",
             "This source code is licensed under the MIT license found in the\nLICENSE file in the root directory of this source tree."]),
    ("Apache-2.0", ["The ASF licenses this file to You under the Apache License, Version 2.0\n(the \"License\"); you may not use this file except in compliance with\nthe License."]),
    ("GPL-2.0", [GNU_NOTICE.format("program", ";", "General Public", ";", 2)]),
    ("GPL-3.0", [GNU_NOTICE.format("program", ":", "General Public", ",", 3), "Foo is released under the GPLv3."]),
    ("LGPL", [GNU_NOTICE.format("library", ";", "Lesser General Public", ";", 2.1), GNU_NOTICE.format("library", ":", "Lesser General Public", ",", 3)]),
    ("AGPL-3.0", [GNU_NOTICE.format("program", ":", "Affero General Public", ",", 3)]),
    ("MPL-2.0", ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
                 " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"]),
    ("EPL-2.0", ["This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org/legal/epl-2.0/"]),
    ("BSL-1.0", ["Distributed under the Boost Software License, Version 1.0."]),
    ("BSD", ["Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice appear."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-NC-SA-4.0", ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."]),
])
def test_standard_notices(spark, expected, texts):
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((row.id, row.license, row.times) for row in found) == [(n, expected, 1) for n in range(len(texts))]


def test_short_notices_titles_and_versions(spark):
    texts = {
        "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"], "Text under CC BY-SA.": [], "Licensed under CC BY-SA.": ["CC-BY-SA"],
        "License: MIT": ["MIT"], "This software is licensed under the GPL.": ["GPL"], "You can use this code under the terms of the MIT license.": ["MIT"],
        "Dual-licensed under MIT or Apache-2.0.": ["Apache-2.0", "MIT"],
        "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0"],
        "We do not accept code that is released under the MIT License.": [], "MIT": [], "The license of MIT students is blue.": [],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [sorted(row.license for row in found if row.id == n) for n in range(len(texts))] == list(texts.values())


def test_spdx_lines_name_their_licences(spark):
    texts = ["// SPDX-License-Identifier: MIT\nint x;", "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */",
             "# SPDX-License-Identifier: (Apache-2.0 OR BSD-3-Clause)", "<!-- SPDX-License-Identifier: Zlib -->\n<!-- SPDX-License-Identifier: Zlib -->"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((row.id, row.license, row.times) for row in found) == [
        (0, "MIT", 1), (1, "GPL-2.0", 1), (2, "Apache-2.0", 1), (2, "BSD", 1), (3, "Zlib", 2)]


def test_licences(spark):
    texts = {
        1: "Intro.\nReleased under the MIT License.", 2: "This work is licensed under the GNU General Public License, version 3.",
        3: "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.",
        4: "Copyright (c) 2020 Jane Roe. All rights reserved.", 5: "I lost my driving license in 2019.", 6: None, 7: "",
        8: "Licensed under CC BY-NC 4.0. Text between. Licensed under CC BY-NC 4.0.",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(row.id, row.license, row.times) for row in licenses.scan_licenses(df).collect()}
    assert found == {(1, "MIT", 1), (2, "GPL-3.0", 1), (3, "Apache-2.0", 1), (4, "all-rights-reserved", 1), (8, "CC-BY-NC-4.0", 2)}
    assert licenses.scan_licenses(df.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<b>", "</i>", "<a x='", "<!-- ", "<div><i>", "<noscript>", "<p>"])
def test_malformed_pages_take_linear_time(piece):
    began = time.process_time()
    html_text.parse_page("<i><div>" + "<b>" * 30_000 + piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 8


def test_shards_hold_every_row_once(spark, scratch):
    df = documents(spark).selectExpr("*", "1 AS _slot", "2 AS _at", "'a b' AS slot")
    written = sharding.write_shards(df.union(df), "doc_id", f"{scratch}/shards", sharding.shard_names(5))
    expected = sharding.assign_shards(df, "doc_id", sharding.shard_names(5))
    assert written.columns == expected.columns and written.exceptAll(expected.union(expected)).isEmpty()
    assert written.count() == 2 * len(TEXTS) and written.where("shard_name != concat('shard-0000', shard)").isEmpty()
    assert sharding.write_shards(no_documents(spark), "doc_id", f"{scratch}/none").isEmpty()


def test_other_forms_of_letters_are_folded():
    assert toxicity.fold("\uff29\uff44\uff49\uff4f\uff54 \U0001d422\U0001d41d\U0001d422\U0001d428\U0001d42d") == " idiot idiot "


def test_shards_are_even_and_stable(spark):
    names = sharding.shard_names(40)
    table = sharding.fill_table(names, 4001)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(table, sharding.fill_table(names[:-1], 4001)))
    assert moved < 0.1 * 4001
    placed = sharding.assign_shards(documents(spark), "doc_id", names, 4001)
    assert placed.count() == len(TEXTS)
    assert all(row.shard == table[row.slot] and row.shard_name == names[row.shard] for row in placed.collect())
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(wrong)


def test_pipeline_stages_drop_only_what_they_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = documents(spark).select(F.col("doc_id") + 1_000_000, "text").toDF("doc_id", "text")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.agg(F.sum("length")).first()[0] > 0


def test_columns_of_any_name_pass_the_pipeline(spark):
    docs = documents(spark).selectExpr("*", "1 AS _id", "2 AS picked", "3 AS component")
    kept = corpus_pipeline._only(docs, spark.createDataFrame([(1,), (2,)], "id long"), "left_anti")
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2
