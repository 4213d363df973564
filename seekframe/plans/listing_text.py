"""Text jobs over the listing index: tokenising, matching, stop words,
stemming, highlighting and summaries.

Matching uses the spaced form of a field (see :mod:`seekframe.functions.text`)
so that token, phrase, prefix and wildcard tests are substring tests inside
generated code.  Position-based tests (proximity) and presentation (highlight,
summary) run only on rows that already passed the cheap token tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.functions import filters as fl
from seekframe.functions import stem as st
from seekframe.functions import text as tx
from seekframe.plans.common import VISIBLE_SQL, listings, sp, sql_tokens, visible_listings, with_spaced

MATCH_QUERY = "Zubelux  TOR"
PHRASE = "zubelux tor"
FIELD_VALUES = ("zubelux tor", "zen")
PREFIX_QUERY = "zub t tor"
WILDCARD = "*bel"
PROXIMITY_TERMS = ("zubelux", "bribri")
PROXIMITY_SLOP = 2
# Stop words of the listing index used by the stop-word job.
STOP_WORDS = ("the", "tor", "do", "and")
STOP_QUERY = "the tor Zubelux and bribri"
STEM_QUERY = ("toring", "zubeluxed")
LANGUAGE_QUERY = ("zubeluxes",)
HIGHLIGHT_TERMS = ("zubelux", "tor")
# Language used for rows whose own language is unset.
DEFAULT_LANGUAGE = "en"


def _ids(df: DataFrame) -> DataFrame:
    return df.select("listing_id")


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token arrays of title and subtitle for every listing row."""
    return listings(spark, data_dir).select(
        "listing_id", tx.tokens("title").alias("title_tokens"), tx.tokens("subtitle").alias("subtitle_tokens")
    )


TOKENS_SQL = f"SELECT listing_id, {sql_tokens('title')}, {sql_tokens('subtitle')} FROM listings"


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query term is a token of the title or the subtitle."""
    df = with_spaced(visible_listings(spark, data_dir), "title", "subtitle")
    return _ids(df.where(tx.match_terms([sp("title"), sp("subtitle")], tx.query_terms(MATCH_QUERY))))


def _all_terms_sql(terms, fields) -> str:
    return " AND ".join(
        "(" + " OR ".join(f"coalesce(list_contains({sql_tokens(f)}, '{t}'), false)" for f in fields) + ")" for t in terms
    )


TERMS_IN_TITLE_OR_SUBTITLE_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE {_all_terms_sql(['zubelux', 'tor'], ['title', 'subtitle'])}"
)


def match_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title holds both 'zubelux' and 'tor', or holds 'zen'."""
    df = with_spaced(visible_listings(spark, data_dir), "title")
    return _ids(df.where(tx.match_field(sp("title"), FIELD_VALUES)))


TITLE_VALUE_GROUPS_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE ({_all_terms_sql(['zubelux', 'tor'], ['title'])}) "
    f"OR ({_all_terms_sql(['zen'], ['title'])})"
)


def match_in_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both terms in the subtitle; the title is not searched."""
    df = with_spaced(visible_listings(spark, data_dir), "subtitle")
    return _ids(df.where(tx.match_terms([sp("subtitle")], ["zubelux", "tor"])))


TERMS_IN_SUBTITLE_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE {_all_terms_sql(['zubelux', 'tor'], ['subtitle'])}"


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtitle holds 'zubelux' immediately followed by 'tor'."""
    df = visible_listings(spark, data_dir)
    return _ids(df.where(tx.has_phrase(tx.spaced("subtitle"), PHRASE)))


_PHRASE_SQL = f"(' ' || array_to_string({sql_tokens('subtitle')}, ' ') || ' ') LIKE '% zubelux tor %'"
SUBTITLE_PHRASE_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE {_PHRASE_SQL}"


def match_not_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtitle does not hold the phrase; NULL subtitles are kept."""
    df = visible_listings(spark, data_dir)
    return _ids(df.where(fl.negate(tx.has_phrase(tx.spaced("subtitle"), PHRASE))))


SUBTITLE_WITHOUT_PHRASE_SQL = f"SELECT listing_id FROM {VISIBLE_SQL} WHERE NOT coalesce({_PHRASE_SQL}, false)"


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of 'zub t tor' of two or more bytes prefixes a title token."""
    df = visible_listings(spark, data_dir)
    return _ids(df.where(tx.match_prefix(tx.spaced("title"), PREFIX_QUERY)))


TITLE_PREFIXES_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE "
    f"len(list_filter({sql_tokens('title')}, lambda x: starts_with(x, 'zub'))) > 0 AND "
    f"len(list_filter({sql_tokens('title')}, lambda x: starts_with(x, 'tor'))) > 0"
)


def match_wildcard(spark: SparkSession, data_dir: str, pattern: str = WILDCARD) -> DataFrame:
    """A title token fits the wildcard pattern (default: ends with 'bel')."""
    df = visible_listings(spark, data_dir)
    return _ids(df.where(tx.match_wildcard(tx.spaced("title"), pattern)))


TITLE_SUFFIX_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE len(list_filter({sql_tokens('title')}, lambda x: ends_with(x, 'bel'))) > 0"
)


def match_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """'zubelux' and 'bribri' within a run of 4 subtitle tokens (slop 2)."""
    df = with_spaced(visible_listings(spark, data_dir), "subtitle")
    candidates = df.where(tx.match_terms([sp("subtitle")], PROXIMITY_TERMS)).withColumn("_toks", tx.tokens("subtitle"))
    return _ids(candidates.where(tx.within_slop(F.col("_toks"), PROXIMITY_TERMS, PROXIMITY_SLOP)))


SUBTITLE_PROXIMITY_SQL = f"""
WITH t AS (
  SELECT listing_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
  FROM (SELECT listing_id, {sql_tokens('subtitle')} AS toks FROM {VISIBLE_SQL})
)
SELECT DISTINCT a.listing_id FROM t a JOIN t b
  ON a.listing_id = b.listing_id AND a.tok = 'zubelux' AND b.tok = 'bribri' AND abs(a.pos - b.pos) <= 3
"""


def text_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term query with the index's stop words removed from query and documents.

    Stop words are removed at match time, so a query can opt out of them
    without rebuilding anything.  A query left with no term matches nothing.
    Since every remaining query term is a non-stop word, a document token
    equal to it is a non-stop token, so the documents need no rewriting.
    """
    terms = tx.query_without_stop_words(STOP_QUERY, STOP_WORDS)
    df = with_spaced(visible_listings(spark, data_dir), "title", "subtitle")
    return _ids(df.where(tx.match_terms([sp("title"), sp("subtitle")], terms)))


STOP_WORD_QUERY_SQL = (
    f"SELECT listing_id FROM {VISIBLE_SQL} WHERE {_all_terms_sql(['zubelux', 'bribri'], ['title', 'subtitle'])}"
)


def _title_words(df: DataFrame) -> DataFrame:
    """``(listing_id, word)`` for the distinct words of each title."""
    return df.select("listing_id", F.explode(F.array_distinct(st.words(tx.tokens("title")))).alias("word"))


def _query_stems(query_words) -> "F.Column":
    """Per row language: the stems of the query words (the words themselves
    for languages without stemming rules)."""
    qs = list(dict.fromkeys(w.lower() for w in query_words))
    out = F.array(*[F.lit(q) for q in qs])
    for lg in sorted(st.STEMMERS):
        stems = list(dict.fromkeys(st.stem_for(lg, q) for q in qs))
        out = F.when(F.col("_lang") == F.lit(lg), F.array(*[F.lit(s) for s in stems])).otherwise(out)
    return out


def stem_match(words: DataFrame, query_words, lang_col: str | None = None) -> DataFrame:
    """Keys whose words cover the stem of every query word.

    ``words`` holds ``(listing_id, word[, lang])``.  The stemmer runs once per
    distinct (language, word) of the vocabulary; only vocabulary entries whose
    stem is a query stem are joined back to the words, so the join's small
    side is tiny and Spark broadcasts it at run time.
    """
    lang = F.col(lang_col) if lang_col else F.lit(DEFAULT_LANGUAGE)
    w = words.withColumn("_lang", lang)
    vocab = w.select("_lang", "word").distinct().withColumn("stem", st.stem_column("word", "_lang"))
    wanted = vocab.where(F.array_contains(_query_stems(query_words), F.col("stem")))
    hits = w.join(wanted, on=["_lang", "word"], how="inner")
    covered = F.forall(_query_stems(query_words), lambda s: F.array_contains(F.col("_stems"), s))
    return (
        hits.groupBy("listing_id", "_lang")
        .agg(F.collect_set("stem").alias("_stems"))
        .where(covered)
        .select("listing_id", F.col("_lang").alias("language"))
    )


def text_stem_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose title words share the English stem of every query word."""
    words = _title_words(visible_listings(spark, data_dir))
    return stem_match(words, STEM_QUERY).select("listing_id")


def resolved_language(lang_col: str, default: str = DEFAULT_LANGUAGE):
    """A row's language code, trimmed and lower-cased, else the index default."""
    code = F.lower(F.trim(F.col(lang_col)))
    return F.coalesce(F.nullif(code, F.lit("")), F.lit(default))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem matching in each row's own language, falling back to the default.

    Languages without stemming rules are matched on the words themselves.
    Returns the matching listings and the language used for each.
    """
    df = visible_listings(spark, data_dir).withColumn("_row_lang", resolved_language("lang"))
    words = df.select(
        "listing_id", "_row_lang", F.explode(F.array_distinct(st.words(tx.tokens("title")))).alias("word")
    )
    return stem_match(words, LANGUAGE_QUERY, lang_col="_row_lang")


def text_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding a query term, with matching pieces wrapped in <b>...</b>."""
    df = with_spaced(visible_listings(spark, data_dir), "title")
    rows = df.where(tx.any_of(tx.has_token(sp("title"), t) for t in HIGHLIGHT_TERMS))
    return rows.select("listing_id", tx.highlight("title", HIGHLIGHT_TERMS).alias("highlighted"))


def text_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtitles replaced by their best 20-piece blocks around query terms."""
    df = with_spaced(visible_listings(spark, data_dir), "title", "subtitle")
    hit = tx.any_of(tx.has_token(sp(f), t) for t in HIGHLIGHT_TERMS for f in ("title", "subtitle"))
    rows = df.where(F.col("subtitle").isNotNull() & hit)
    return rows.select("listing_id", tx.summarize("subtitle", HIGHLIGHT_TERMS).alias("summary"))
