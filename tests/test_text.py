"""Text jobs: SQL statements where they exist, brute force in Python otherwise."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from seekframe.functions import text as tx
from seekframe.plans import listing_text as lt

from comparing import duck_for, rows_of_duck, rows_of_spark

CASES = [
    (lt.text_tokenize, lt.TOKENS_SQL),
    (lt.match_terms, lt.TERMS_IN_TITLE_OR_SUBTITLE_SQL),
    (lt.match_field, lt.TITLE_VALUE_GROUPS_SQL),
    (lt.match_in_fields, lt.TERMS_IN_SUBTITLE_SQL),
    (lt.match_phrase, lt.SUBTITLE_PHRASE_SQL),
    (lt.match_not_phrase, lt.SUBTITLE_WITHOUT_PHRASE_SQL),
    (lt.match_prefix, lt.TITLE_PREFIXES_SQL),
    (lt.match_wildcard, lt.TITLE_SUFFIX_SQL),
    (lt.match_proximity, lt.SUBTITLE_PROXIMITY_SQL),
    (lt.text_stopwords, lt.STOP_WORD_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), sql)
    assert got == want
    assert len(got) > 0


WS = re.compile(r"[ \t\n\r\f]+")


def py_tokens(s):
    return None if s is None else [t for t in WS.split(s.lower()) if t]


def visible_rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/listings.parquet").where("fake_delete = 0").collect()


def test_highlight_brute_force(spark, sf001):
    terms = set(lt.HIGHLIGHT_TERMS)
    want = {}
    for r in visible_rows(spark, sf001):
        toks = py_tokens(r.title) or []
        if terms & set(toks):
            want[r.listing_id] = re.sub(
                r"[^ \t\n\r\f]+", lambda m: f"<b>{m.group(0)}</b>" if m.group(0).lower() in terms else m.group(0), r.title
            )
    got = {r.listing_id: r.highlighted for r in lt.text_highlight(spark, sf001).collect()}
    assert got == want and got


def py_summary(text, terms, block=20, frags=3, sep="... "):
    ps = [p for p in WS.split(text) if p]
    blocks = [ps[i : i + block] for i in range(0, max(len(ps), 1), block)] or [[]]
    hits = [sum(1 for p in b if p.lower() in terms) for b in blocks]
    if sum(hits) == 0:
        return " ".join(blocks[0])
    best = sorted(range(len(blocks)), key=lambda i: (-hits[i], i))[:frags]
    return sep.join(" ".join(blocks[i]) for i in sorted(best))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summarize_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    terms = set(lt.HIGHLIGHT_TERMS)
    want = {}
    for r in visible_rows(spark, data_dir):
        toks = set((py_tokens(r.title) or []) + (py_tokens(r.subtitle) or []))
        if r.subtitle is not None and terms & toks:
            want[r.listing_id] = py_summary(r.subtitle, terms)
    got = {r.listing_id: r.summary for r in lt.text_summarize(spark, data_dir).collect()}
    assert got == want and got


def py_words(s):
    out = []
    for t in py_tokens(s) or []:
        w = re.sub(r"^[^\w]+|[^\w]+$", "", t).strip("_")
        if w:
            out.append(w)
    return out


def test_stem_match_small_rows(spark):
    rows = [(1, "Motoring, fast!"), (2, "motor relational"), (3, "relate motors"), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "listing_id long, title string")
    words = lt._title_words(df)
    got = {r.listing_id for r in lt.stem_match(words, ["motored", "relations"]).collect()}
    assert got == {2, 3}
    got2 = {r.listing_id for r in lt.stem_match(words, ["motoring"]).collect()}
    assert got2 == {1, 2, 3}


def test_slop_and_order_small_rows(spark):
    rows = [(1, "a x x b"), (2, "a x x x b"), (3, "b a"), (4, None), (5, "a a b")]
    df = spark.createDataFrame(rows, "id long, t string").withColumn("toks", tx.tokens("t"))
    toks = F.col("toks")
    slop = {r.id for r in df.where(tx.within_slop(toks, ["a", "b"], 2)).collect()}
    assert slop == {1, 3, 5}
    ordered = {r.id for r in df.where(tx.within_slop(toks, ["a", "b"], 2, in_order=True)).collect()}
    assert ordered == {1, 5}
    tight = {r.id for r in df.where(tx.within_slop(toks, ["a", "b"], 0)).collect()}
    assert tight == {3, 5}
    anydist = {r.id for r in df.where(tx.within_order(toks, ["a", "b"])).collect()}
    assert anydist == {1, 2, 5}


def test_wildcard_forms(spark):
    rows = [(1, "anton"), (2, "iliyan"), (3, "krasi"), (4, "iliyan-1"), (5, "Iliyan")]
    df = spark.createDataFrame(rows, "id long, t string").withColumn("s", tx.spaced("t"))
    ids = lambda p: {r.id for r in df.where(tx.match_wildcard(F.col("s"), p)).collect()}
    assert ids("*iyan") == {2, 5}
    assert ids("iliya*") == {2, 4, 5}
    assert ids("*liya*") == {2, 4, 5}


def test_stop_words_both_sides(spark):
    df = spark.createDataFrame([(1, "the tor zubelux"), (2, "tor the")], "id long, t string")
    got = {r.id: r.k for r in df.select("id", tx.remove_stop_words(tx.tokens("t"), lt.STOP_WORDS).alias("k")).collect()}
    assert got == {1: ["zubelux"], 2: []}
    assert tx.query_without_stop_words("The and TOR", lt.STOP_WORDS) == []
    assert tx.query_without_stop_words(lt.STOP_QUERY, lt.STOP_WORDS) == ["zubelux", "bribri"]
