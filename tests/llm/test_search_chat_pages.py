"""Top-k search, chat transcripts, licences and page texts on small invented rows."""

import numpy as np

from corpus import documents
from retailkit.llm.chat import maximal_conversations, render
from retailkit.llm.licenses import SENTENCES, licences
from retailkit.llm.pages import lines, main_texts, shared_lines
from retailkit.llm.topk import top_k


def test_top_k_equals_full_sort_with_ties(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-600, 600, (700, 16))
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (None, [1], "x"), (900, None, "x"), (901, [], "x"), (902, [1, None], "x")], "id bigint, vector array<bigint>, score string")
    found = top_k(table, table.filter("id % 50 = 0"), 10).collect()
    for query in range(0, 700, 50):
        scores = vectors @ vectors[query]
        others = np.array([i for i in range(700) if i != query])
        best = others[np.lexsort((others, -scores[others]))[:10]]
        assert [(r.id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [(i, scores[i]) for i in best]
    assert {r.query_id for r in found} == set(range(0, 700, 50))
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_snapshots_of_longer_conversations_go(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(1, k, *t) for k, t in enumerate(turns)] + [(2, k, *t) for k, t in enumerate(turns[:2])]
    rows += [(3, k + 5, *t) for k, t in enumerate(turns)] + [(4, 0, "user", "hello"), (4, 0, "user", "hello"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in render(maximal_conversations(table)).collect()}
    assert {i: (r.n_copies, r.n_turns) for i, r in found.items()} == {1: (2, 4), 4: (1, 1)}
    assert found[4].text == "<|im_start|>user\nhello<|im_end|>\n"


def test_licences_by_notice_and_by_wrapped_text(spark):
    grant, condition = (w for i, w in SENTENCES if i in ("mit-grant", "mit-condition"))
    wrapped = "\n".join(f"{grant} Some other sentence. {condition}".split(" "))
    texts = {1: "First line\nReleased under the MIT license\nlast", 2: wrapped, 3: condition + "\n" + grant, 4: None, 5: ""}
    texts[6] = "Text. Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."
    found = sorted((r.doc_id, r.licence) for r in licences(documents(spark, texts)).collect())
    assert found == [(1, "MIT"), (2, "MIT"), (6, "Apache-2.0"), (6, "CC-BY-NC-4.0")]


def test_licences_of_source_files(spark):
    # File headers as projects write them; the holders are made up for the test.
    gnu = " * Copyright (C) 2020 Some One\n *\n * This {0} is free software{1} you can redistribute it and/or modify\n * it under the terms of the GNU {2} as published by\n * the Free Software Foundation{3} version {4} of the License{5}.\n"
    later = ", or\n * (at your option) any later version"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
    endorse = "3. Neither the name of Some Firm Inc. nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    advert = "3. All advertising materials mentioning features or use of this software\n   must display the following acknowledgement:\n   This product has parts by Some Firm.\n"
    cases = [
        (gnu.format("program", ";", "General Public License", "; either", "2", later), {"GPL-2.0-or-later"}),
        (gnu.format("program", ":", "General Public License", ", either", "3", later), {"GPL-3.0-or-later"}),
        (gnu.format("program", ";", "General Public License", ";", "2", ""), {"GPL-2.0-only"}),
        (gnu.format("library", ";", "Lesser General Public License", "; either", "2.1", later), {"LGPL-2.1-or-later"}),
        (gnu.format("program", ":", "Affero General Public License", ", either", "3", later), {"AGPL-3.0-or-later"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0-only"}),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", {"MPL-2.0"}),
        (bsd, {"BSD-2-Clause"}),
        (bsd + endorse, {"BSD-3-Clause"}),
        (bsd + advert + endorse, {"BSD-4-Clause"}),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free", {"Unlicense"}),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", {"CC0-1.0"}),
        ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}),
        ("/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-2-Clause */", {"GPL-2.0-only", "BSD-2-Clause"}),
        ("// SPDX-License-Identifier: LGPL-2.1+ and more", {"LGPL-2.1-or-later"}),
        ("Each file has an SPDX-License-Identifier: line. All rights reserved.", set()),
    ]
    found = [(r.doc_id, r.licence) for r in licences(documents(spark, {k: text for k, (text, _) in enumerate(cases)})).collect()]
    assert {k: {x for i, x in found if i == k} for k in range(len(cases))} == {k: names for k, (_, names) in enumerate(cases)}
    assert len(found) == len(set(found))


def test_short_notices_and_titles_of_licences(spark):
    cases = {
        "This code is licensed under the MIT License.": {"MIT"},
        "This project is licensed under the MIT License - see the LICENSE file for details.": {"MIT"},
        "Text before.\nLicense: MIT\n": {"MIT"},
        "Released under the terms of the GNU GPL v3.": {"GPL-3.0-only"},
        "This library is released under GPLv3+.": {"GPL-3.0-or-later"},
        "All code in this repository is distributed under the terms of the Apache License, Version 2.0.": {"Apache-2.0"},
        "It is free software, available under the GNU Lesser General Public License v2.1 or later.": {"LGPL-2.1-or-later"},
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n": {"Apache-2.0"},
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation": {"GPL-3.0-only"},
        # Sentences that speak about a licence grant nothing.
        "The MIT License is short and permissive.": set(),
        "This code is not licensed under the MIT License.": set(),
        "We ask whether it is licensed under the MIT License.": set(),
        "If your code is released under the GNU GPL v3, tell us.": set(),
        "The GNU General Public License was written by a foundation.": set(),
    }
    found = [(r.doc_id, r.licence) for r in licences(documents(spark, dict(enumerate(cases)))).collect()]
    assert {text: {x for i, x in found if i == k} for k, text in enumerate(cases)} == cases


def test_frames_and_names_do_not_hide_an_article():
    def text(page):
        return [x.text for x in lines(page) if not x.aside]

    article = "<article><h1>Title</h1><p>Body</p></article>"
    both = ["Title", "Body"]
    assert text(f'<nav>menu</nav><div class="content with-sidebar">{article}</div>') == both
    assert text(f'<form id="page"><nav>menu</nav>{article}<p>after</p></form>') == [*both, "after"]
    assert text(f'<div class="modal">{article}</div><div class="modal">Sign in</div>') == both
    assert text('<article><h2 class="section-header">Part</h2><p>Body</p></article>') == ["Part", "Body"]
    assert text('<article><header><h1>Title</h1></header><section id="related-work"><p>Body</p></section></article>') == both
    assert text("<article><p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds</p></article>") == ["So a=1 holds"]
    assert text("<article><p>One <button>Buy <b>now</b></button>two</p></article>") == ["One two"]
    assert text('<article><p>One <span class="advert">Buy <span>now</span></span> two <span class="ad">three</p></article>') == ["One two three"]
    assert text(f'{article}<section class="comments"><article>Nice</article></section><div class="ad-slot">Buy</div><div id="siteFooter">f</div>') == both
    assert text("<article><p>Body</p><form><label>Mail</label></form></article>") == ["Body"]


def test_blocks_of_malformed_pages():
    page = '<head><title>t</title></head><nav>menu</nav><article><h1>A &amp;\n b</h1><p><b>one<br>two<p>three<script>"</p>"</script></article><footer>f'
    assert [x.text for x in lines(page) if x.main and not x.aside] == ["A & b", "one two", "three"]
    assert [x.text for x in lines(page) if x.aside] == ["menu", "f"]
    assert lines("<<a <p") and not lines("<!-- open")


def test_longest_common_subsequence():
    assert shared_lines([1, 2, 3, 4, 5], [9, 2, 4, 3, 5]) in (([1, 2, 4], [1, 3, 4]), ([1, 3, 4], [1, 2, 4]))
    assert shared_lines([], [1]) == ([], [])


def test_text_outside_articles_is_judged_by_the_neighbours(spark):
    def card(k):
        return f"<div>Site name</div><div>body {k}</div><article>card {k}</article><div>All rights</div>"

    def main(k):
        return f"<main><div>Site name</div><p>body {k}</p><div>All rights</div></main>"

    copy = "<main><p>the same long text under two addresses</p></main>"
    rows = [(k, f"http://a.example/{k}", card(k)) for k in range(10, 20)] + [(k, f"http://b.example/{k}", main(k)) for k in range(20, 30)]
    rows += [(k, f"http://c.example/{k}", copy) for k in (30, 31)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    expected = {k: f"body {k}\ncard {k}" for k in range(10, 20)} | {k: f"body {k}" for k in range(20, 30)}
    assert found == expected | dict.fromkeys((30, 31), "the same long text under two addresses")


def test_neighbours_are_compared_as_in_a_plain_program(spark):
    pick = np.random.default_rng(4)
    frame = [f"site line {k}" for k in range(6)]
    pages = {}
    for k in range(120):
        kept = [x for x in frame if pick.random() < 0.6]
        at = pick.integers(0, len(kept) + 1)
        pages[k] = (f"http://h{k % 3}.example/{pick.integers(10**9)}", [*kept[:at], f"own {k}", *kept[at:]])
    order = sorted(pages, key=lambda k: (pages[k][0].split("/")[2], pages[k][0]))
    shared = {k: set() for k in pages}
    for a, b in zip(order, order[1:], strict=False):
        if pages[a][0].split("/")[2] == pages[b][0].split("/")[2]:
            both = set(pages[a][1]) & set(pages[b][1])  # site lines keep their order, so all common ones align
            shared[a] |= both
            shared[b] |= both
    rows = [(k, url, "".join(f"<div>{x}</div>" for x in text)) for k, (url, text) in pages.items()]
    table = spark.createDataFrame([*rows, *rows[:5]], "page_id bigint, url string, html string")
    found = [(r.page_id, r.text) for r in main_texts(table).collect()]
    expected = {k: "\n".join(x for x in text if x not in shared[k]) for k, (_, text) in pages.items()}
    assert dict(found) == expected and len(found) == 125
    assert main_texts(table.limit(0)).count() == 0


def test_lines_shared_with_neighbours_go(spark):
    def page(k):
        return f"<div>Site name</div><div>own text {k}</div><div>All rights</div>"

    rows = [(k, f"http://a.example/{k}", page(k), "x") for k in range(30)]
    rows += [(50, "http://b.example/", page(50), "x"), (51, None, None, "x"), (52, "http://a.example/z", "<article>own text 3</article>", "x")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = {r.page_id: r.text for r in main_texts(table).collect()}
    assert found == {k: f"own text {k}" for k in range(30)} | {50: "Site name\nown text 50\nAll rights", 51: "", 52: "own text 3"}
