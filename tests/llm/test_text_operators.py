"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from seekframe.llm import bpe, chat, decontaminate, html, jaccard, licenses, quality, suffixes, tokenfile, topk
from seekframe.llm.components import connected_components

DOCS = "doc_id bigint, text string, extra string, found string, kept string, judged string"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", "f", "k", "j") for i, t in enumerate(texts)], DOCS)


def prose(seed: int, words: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


ODD_TEXTS = [None, "", " \n\t ", "One", "Σας ΟΔΟΣ İx é é", "a" * 3000, "same text", "same text", "don't <|endoftext|>stop 12½", "漢字 👩‍👩‍👧 \x01 end"]


# tokens

def test_encoding_equals_the_library(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation()
    library.no_padding()
    texts = [*ODD_TEXTS, " ".join(prose(1, 4000))]
    got = {r.doc_id: r for r in bpe.encode_texts(docs(spark, texts), tokenizer_file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_encoding_an_empty_table(spark, tokenizer_file):
    assert bpe.encode_texts(docs(spark, ["x"]).limit(0), tokenizer_file).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_round_trip(bits):
    ids = np.random.RandomState(bits).randint(0, 1 << bits, 1003, dtype=np.int64)
    packed = tokenfile.pack(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits
    assert (tokenfile.unpack(packed, bits, 1003) == ids).all()


def test_token_file_random_access(tmp_path):
    ids = np.random.RandomState(3).randint(0, 50_000, 10_000).astype(np.int32)
    path = tmp_path / "x.ids"
    with open(path, "wb") as sink:
        writer = tokenfile.TokenWriter(sink, 16, block_ids=64)
        writer.add(np.array([5, 9]), np.array([4000, 6000]), ids)
        writer.close()
    import pyarrow.fs as pafs

    with pafs.LocalFileSystem().open_input_file(str(path)) as source:
        reader = tokenfile.TokenReader(source)
        assert reader.keys.tolist() == [5, 9] and reader.starts.tolist() == [0, 4000, 10_000]
        for start, end in [(0, 1), (63, 65), (3999, 4001), (9_990, 10_000), (7, 7)]:
            assert (reader.ids(start, end) == ids[start:end]).all()


def test_token_files_hold_all_documents_in_order(spark, tokenizer_file, tmp_path):
    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation()
    files = tokenfile.write_token_files(docs(spark, ODD_TEXTS).repartition(3), f"file://{tmp_path}/ids", tokenizer_file, end_id=1)
    start = 0
    rows = sorted(tokenfile.read_token_files(files).collect())
    assert len(rows) == len(ODD_TEXTS)
    for row, text in zip(rows, ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


# benchmark text

@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_words(spark, block_bytes):
    words = prose(2, 60)
    bench = spark.createDataFrame([("a", " ".join(words[:20])), ("a", " ".join(words[:20])), ("b", "Short item"), ("c", None), ("d", "..."), (None, " ".join(words[30:45]))], "item_id string, text string")
    texts = [None, "", "x " + " ".join(words[:13]).upper() + " y", " ".join(words[:12]), "a short-item here", " ".join(words[2:18] + ["z"] + words[30:45])]
    got = decontaminate.find_benchmark_text(docs(spark, texts), bench, into="hits", block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in got] == [(0, 0, []), (0, 0, []), (15, 13, ["a"]), (12, 0, []), (4, 2, ["b"]), (32, 31, ["a"])]
    assert got[0].found == "f"
    kept = decontaminate.without_benchmark_spans(docs(spark, texts), bench, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [None, "", "x  y", texts[3], "a  here", " z "]
    left = decontaminate.without_benchmark_documents(docs(spark, texts), bench)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3]


def test_empty_benchmark_finds_nothing(spark):
    bench = spark.createDataFrame([], "item_id string, text string")
    assert [r.hits.n_hit for r in decontaminate.find_benchmark_text(docs(spark, ["a b"]), bench, into="hits").collect()] == [0]


# near copies

def near_copies() -> list[str | None]:
    draw, texts = random.Random(5), [None, "", "one", "ONE", "one two"]
    for family in range(4):
        base = prose(family, 120)
        for edits in range(12):
            copy = list(base)
            for _ in range(draw.randrange(0, edits + 1)):
                copy[draw.randrange(len(copy))] = f"e{draw.random()}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("width", "percent", "region"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 80, 900)])
def test_similar_documents_equal_all_pairs(spark, width, percent, region):
    texts = near_copies()

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = jaccard.similar_documents(docs(spark, texts), width=width, percent=percent, region_shingles=region).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group)]


def test_large_regions_are_dealt_into_parts_that_fit_and_hold_every_pair(spark):
    rows = spark.createDataFrame([(p, d, 10) for p, size in ((1, 300), (2, 20)) for d in range(size)], "pivot bigint, doc bigint, n bigint")
    parts = {}
    for r in jaccard.in_blocks(rows, 1000, 10_000).collect():
        parts.setdefault((r.pivot, r.part), []).append(r.doc)
    assert sum(p == 2 for p, _ in parts) == 1
    assert max(map(len, parts.values())) < 150  # 100 but for uneven hashes
    assert len({pair for (p, _), held in parts.items() if p == 1 for pair in itertools.combinations(sorted(held), 2)}) == 300 * 299 // 2


def test_components_of_a_path_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(20)] + [(3, 2), (7, 7), (30, 31), (31, 30)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, 31: 30}


# repeated strings

@pytest.mark.parametrize(("length", "hot"), [(12, 20_000), (100, 20_000), (12, 4), (100, 4)])
def test_repeats_equal_brute_force(spark, monkeypatch, length, hot):
    monkeypatch.setattr(suffixes, "HOT_TIMES", hot)  # so few make a gram one that is filed string by string
    shared = " ".join(prose(9, 40))
    texts = [None, "", "é" * 70, shared, "x" * 400, "start " + shared + " end", shared, "ö" + "é" * 70, "ab" * 130 + shared[50:190] + "ab" * 90]
    texts += [" ".join(prose(20 + i, i)) + shared[i : 200 - i] + " ".join(prose(40 + i, i)) for i in range(12)]
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        want.append((len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    got = suffixes.without_repeats(docs(spark, texts).repartition(3), length=length, into="left").orderBy("doc_id").collect()
    assert [(r.left.n_bytes, r.left.n_removed, bytes(r.left.bytes)) for r in got] == want
    assert got[0].kept == "k"


def test_repeats_of_repeated_rows_and_missing_keys(spark):
    one, two, three = (" ".join(prose(i, 50)) for i in range(3))
    rows = [(1, one), (1, one), (2, two), (2, three), (3, three + one), (None, one), (None, two), (4, None), (4, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id or 0, r.text or "", r.kept.text) for r in suffixes.without_repeats(table.repartition(4)).collect()))
    assert got == sorted([(1, one, one), (1, one, one), (2, two, two), (2, three, three), (3, three + one, ""), (0, one, one), (0, two, two), (4, "", ""), (4, "", "")])
    assert suffixes.without_repeats(table.limit(0)).count() == 0


def test_merge_carries_prefixes():
    runs = [["a", "ab", "abc", "b"], ["ab", "abd", "c"], ["abc"], []]

    def coded(words):
        shared = [0, *(len(os.path.commonprefix(p)) for p in zip(words, words[1:]))]
        n = len(words)
        return {"shared": shared[:n], "rest": [w[s:].encode() for w, s in zip(words, shared)], "before": [b""] * n, "doc": [0] * n, "copy": [0] * n, "start": [0] * n}

    got = [(shared, entry.suffix.decode()) for shared, entry in suffixes.merged([suffixes.Run(coded(r)) for r in runs])]
    words = sorted(w for r in runs for w in r)
    assert got == [(len(os.path.commonprefix(p)), p[1]) for p in zip(["", *words], words)]


# quality

def test_classifier_on_held_out_documents(spark):
    draw, texts, labels = random.Random(1), [], []
    for i in range(900):
        words = prose(1000 + i, 60, 800)
        kind = i % 3
        if kind == 1:  # a word that only a reviewer can tell is abusive
            words[draw.randrange(60)] = "grolbik"
        text = " ".join(words)
        texts.append(" ".join(w.upper() + "!!" for w in words) if kind == 2 else text)
        if i < 600:
            labels.append((i, int(kind != 2), int(kind == 1)))
    labels += [(0, None, None), (5000, 1, 0)]
    rows = quality.judge(docs(spark, texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), into="verdict").where("doc_id >= 600").collect()
    assert len(rows) == 300
    assert np.mean([r.verdict.keep == (r.doc_id % 3 == 0) for r in rows]) > 0.98


def test_classifier_without_labels_and_with_odd_texts(spark):
    assert quality.judge(docs(spark, ODD_TEXTS), into="verdict").count() == len(ODD_TEXTS)
    assert quality.judge(docs(spark, ODD_TEXTS).limit(0), into="verdict").count() == 0


def test_classifier_with_few_reviews(spark):
    texts = [" ".join(w.upper() + "!!" if i % 3 == 2 else w for w in prose(3000 + i, 60, 800)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 != 2), 0) for i in range(12)], "doc_id bigint, quality int, toxic int")
    rows = quality.judge(docs(spark, texts), labels, into="verdict").collect()
    assert np.mean([r.verdict.keep == (r.doc_id % 3 != 2) for r in rows]) > 0.98


# pages

def test_main_text_of_a_page():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="content"><h1>The  title</h1><p>A long first paragraph with <b>bold</b> words &amp; marks,<br>and more of them.<p>Short.
      <div class="ad-box">Buy now</div><script>var t = "</p>";</script><p>Last one.</p></div>
      <div class="sidebar">Other things to read</div><section id="comments"><p>I do not agree with any of this long text at all.</p></section><footer>Foot</footer>"""
    assert html.main_text(page) == "The title A long first paragraph with bold words & marks, and more of them. Short. Last one."
    assert [html.main_text(x) for x in (None, "", "<p>", "just text")] == ["", "", "", "just text"]


def test_main_text_keeps_all_regions_of_a_page():
    long, short = " ".join(prose(1, 190)), " ".join(prose(2, 10))
    assert html.main_text(f"<body><h1>Title</h1><div><p>{long}</p></div><div><p>{short}</p></div></body>") == f"Title {long} {short}"
    parts = [" ".join(prose(i, 80)) for i in range(3)]
    page = f"<body><nav>Menu</nav><h1>Title</h1><article><p>{parts[0]}</p></article><h2>Next</h2><article><header><h2>Two</h2></header><p>{parts[1]}</p><p>End.</p></article><div>{parts[2]}</div><footer>Foot</footer></body>"
    assert html.main_text(page) == f"Title {parts[0]} Next Two {parts[1]} End. {parts[2]}"


def test_main_text_keeps_sections_named_after_their_headings():
    texts = [" ".join(prose(i, 60)) for i in range(4)]
    page = f"""<article><h1>Title</h1><p>{texts[0]}</p><section id="related-work"><h2>Related work</h2><p>{texts[1]}</p></section><h2 id="social-history">Social history</h2><p>{texts[2]}</p>
      <section id="notice"><h2>Notice</h2><p>{texts[3]}</p></section><div class="share-buttons">Share</div><div class="cookie-notice"><p>{texts[0]}</p></div><div id="comments"><p>{texts[1]}</p></div></article>"""
    want = f"Title {texts[0]} Related work {texts[1]} Social history {texts[2]} Notice {texts[3]}"
    assert html.main_text(page) == want
    assert html.main_text(page.replace("article>", "div>").replace('id="notice"', "")) == want


def test_main_text_leaves_out_marked_adverts_and_notices():
    # pages made up for the test
    text = [" ".join(prose(i, 90)) for i in range(3)]
    assert html.main_text(f'<p>{text[0]} <span class="ad">Buy <span>now</span> <b>so</b> cheap</span>and more.</p>') == f"{text[0]} and more."
    assert html.main_text(f'<article><p>{text[0]}</p><a class="ad" href="x">Buy <i>shoes</i></a><p>{text[1]}</p><a id="x" href="y">Read on</a></article>') == f"{text[0]} {text[1]} Read on"
    notice = " ".join(prose(9, 25))
    assert html.main_text(f"<body><article><h1>T</h1><p>{text[0]}</p><p>{text[1]}</p></article><p>Share</p><div>{notice}</div></body>") == f"T {text[0]} {text[1]}"
    code = '<pre><code><span class="token comment"># why</span>\nx = <span class="notice">1</span></code></pre><p>Use <code>x</code>, <code class="ad">y</code>.</p>'
    assert html.main_text(f"<body><p>{text[0]}</p>{code}<p>{text[1]}</p></body>") == f"{text[0]} # why x = 1 Use x, y. {text[1]}"


# conversations

def test_conversations_read_back(spark):
    rows = [(1, i, ["system", "user", "assistant"][i and 1 + i % 2], f"turn {i} <|end|> </s> <\\/s> \\ [INST] " + "word " * (i % 50)) for i in range(700)]
    rows += [(2, 0, "assistant", None), (2, 0, "assistant", None), (2, None, None, "odd"), (3, 5, "user", "<|text|>")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), budget=400, history=80)
    said, learnt = {}, {}
    for r in chat.read_windows(windows).orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        learnt[r.conv_id] = learnt.get(r.conv_id, "") + r.learnt
    for conv in (1, 2, 3):
        want = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == conv)
        assert said[conv] == [x[1:] for x in want]
        assert learnt[conv] == "".join(x[2] for x in want if x[1] == "assistant")
    later = windows.where("conv_id = 1 and repeated > 0").collect()
    assert len(later) > 10 and all(r.text.startswith("<|turn|>system") for r in later)
    digest = chat.conversation_digests(windows).where("conv_id = 3").first()
    assert digest.turns_sha256 == hashlib.sha256(b"user\n<|text|>\n").hexdigest()


@pytest.mark.parametrize("step", [1, 10])
def test_windows_keep_to_their_budgets(spark, step):
    rows = [(1, 0, "system", "be brief")] + [(1, step * i, ["assistant", "user"][i % 2], " ".join(["word"] * (1 + i % 3))) for i in range(1, 900)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), budget=60, history=25).orderBy("place").collect()
    size = lambda turns: sum(len(t.split("<|text|>")[1].split()) for t in turns)
    held = [w.text.split("<|end|>")[:-1] for w in windows]
    assert all(size(turns) <= 60 for turns in held)
    for turns, w, before in zip(held[1:], windows[1:], held):
        repeated = turns[1 : w.repeated]  # the system turn comes first
        assert turns[0] == held[0][0] and repeated == before[-len(repeated) :]
        assert size(repeated) <= 25 < size(before[-len(repeated) - 1 :])  # one more would not fit
    assert sum(len(turns) - w.repeated for turns, w in zip(held, windows)) == 900


# search

def test_top_k_equals_brute_force(spark):
    draw = np.random.RandomState(4)
    vectors = [[float(x) for x in draw.normal(size=6)] for _ in range(300)] + [[1.0] * 6] * 40 + [None, [float("nan")] * 6, [1.0, None], [2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = topk.top_k(rows, (rows.vec_id % 50 == 0), k=5, block=3).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_top_k_of_few_vectors_and_of_ten_copies(spark):
    few = spark.createDataFrame([(i, [float(i), -1.0]) for i in range(5)], "vec_id bigint, embedding array<double>").coalesce(1)
    got = topk.top_k(few, few.vec_id >= 0, scale=1).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(q, i, q * i + 1) for q in range(5) for i in (range(4, -1, -1) if q else range(5)) if i != q]
    vectors = [[3.0, 3.0]] * 10 + [[1.0, float(i % 3)] for i in range(30)]
    copies = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>").coalesce(1)
    got = topk.top_k(copies, copies.vec_id == 4, scale=1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 18) for i in range(10) if i != 4] + [(12, 9)]


def test_top_k_without_queries(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id bigint, embedding array<double>")
    assert topk.top_k(rows, rows.vec_id > 9).count() == 0
    assert topk.top_k(rows.limit(0), rows.vec_id > 0).count() == 0


# licences

def test_licences_and_directories(spark):
    files = [
        (1, "a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        (2, "a/b/c/x.py", "print(1)"), (3, "a/b/y.c", '/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.\n */\nint x;'),
        (4, "z.txt", None), (5, None, "nothing"), (6, "ab/x.py", "plain"), (7, "d/q.txt", "words\nLicensed under CC BY-NC 4.0."), (8, "a/b/COPYING", "All rights reserved."), (9, "a/b/c/d.txt", "")]
    got = licenses.scan_licenses(spark.createDataFrame(files, "file_id int, path string, text string")).collect()
    assert {r.file_id: (r.license, r.found_in) for r in got} == {
        1: ("MIT", "a/LICENSE"), 2: ("Proprietary", "a/b/COPYING"), 3: ("Apache-2.0", "a/b/y.c"), 4: (None, None), 5: (None, None), 6: (None, None),
        7: ("CC-BY-NC-4.0", "d/q.txt"), 8: ("Proprietary", "a/b/COPYING"), 9: ("Proprietary", "a/b/COPYING")}


def test_licences_in_usual_words(spark):
    # notices made up for the test
    want = {
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "// Frobnicates widgets quickly\n// SPDX-License-Identifier: LGPL-2.1-only\n// Copyright 2020 Some Body": "LGPL-2.1", "This file is licensed under the MIT license.": "MIT", "Available under CC BY 4.0.": "CC-BY-4.0",
        "Copyright (c) 2019 Some Body. All rights reserved.\nUse of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD-3-Clause",
        "This project is released under GPLv2.": "GPL-2.0", "Distributed under the terms of the GNU Affero General Public License v3.0": "AGPL-3.0", "You may use it under the Mozilla Public License 2.0": "MPL-2.0",
        "The photos are under a Creative Commons Attribution-ShareAlike 4.0 licence.": "CC-BY-SA-4.0", "SPDX-License-Identifier: Foo-7.0": None, "She studied at MIT and has a driving license.": None, "The license fee is due in May.": None,
    }
    files = spark.createDataFrame([(i, f"{i}/x.txt", text) for i, text in enumerate(want)], "file_id int, path string, text string")
    got = {r.file_id: r.license for r in licenses.scan_licenses(files).collect()}
    assert {text: got[i] for i, text in enumerate(want)} == want
    files = spark.createDataFrame([(1, "LICENSE", "    GNU GENERAL PUBLIC LICENSE\n       Version 2, June 1991\n\n Everyone is permitted to copy"), (2, "x.py", "")], "file_id int, path string, text string")
    assert {r.license for r in licenses.scan_licenses(files).collect()} == {"GPL-2.0"}
