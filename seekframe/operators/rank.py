"""TF-IDF relevance, field weights, document scores and score explanations.

    score(d) = doc_score(d) * sum over terms t and fields f of
               weight(f) * tf(t, f, d) * ln(1 + N / df(t))

``N`` counts the documents of the corpus and ``df(t)`` those holding ``t``
in any scored field; both are computed over the whole visible corpus before
any filter, in one global aggregate that Spark evaluates once as a scalar
subquery (a single struct), so scoring the matches needs no join.
``tf`` counts a term's occurrences in a field's token array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.functions import text as tx


def corpus_stats(corpus: DataFrame, spaced_fields: Sequence[Column], terms: Sequence[str]) -> Column:
    """A struct scalar ``(N, df_0, df_1, ...)`` over the corpus."""
    cols = [F.count(F.lit(1)).alias("N")]
    for i, t in enumerate(terms):
        hit = tx.any_of(F.coalesce(tx.has_token(f, t), F.lit(False)) for f in spaced_fields)
        cols.append(F.count(F.when(hit, F.lit(1))).alias(f"df_{i}"))
    agg = corpus.agg(*cols)
    return agg.select(F.struct(*agg.columns).alias("s")).scalar()


def idf(stats: Column, i: int) -> Column:
    """``ln(1 + N / df)``; NULL when no document holds the term."""
    return F.log(F.lit(1.0) + F.try_divide(stats["N"].cast("double"), stats[f"df_{i}"].cast("double")))


def tfidf(
    token_fields: Mapping[str, Column],
    terms: Sequence[str],
    stats: Column,
    weights: Mapping[str, float] | None = None,
    doc_score: Column | None = None,
) -> Column:
    """The score of a row from its token arrays (``field -> tokens``)."""
    weights = weights or {}
    parts = []
    for i, t in enumerate(terms):
        w_idf = idf(stats, i)
        for name, toks in token_fields.items():
            w = float(weights.get(name, 1.0))
            parts.append(F.lit(w) * tx.term_frequency(toks, t).cast("double") * w_idf)
    total = F.lit(0.0)
    for p in parts:
        total = total + F.coalesce(p, F.lit(0.0))
    if doc_score is not None:
        total = doc_score * total
    return total


def explain(
    matches: DataFrame,
    key: str,
    token_fields: Mapping[str, Column],
    terms: Sequence[str],
    stats: Column,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """One row per match, term and field with ``tf > 0``:
    ``(key, term, field, tf, idf, weight, part)``; parts sum to the score."""
    weights = weights or {}
    entries = []
    for i, t in enumerate(terms):
        for name, toks in token_fields.items():
            entries.append(
                F.struct(
                    F.lit(t).alias("term"),
                    F.lit(name).alias("field"),
                    tx.term_frequency(toks, t).alias("tf"),
                    idf(stats, i).alias("idf"),
                    F.lit(float(weights.get(name, 1.0))).alias("weight"),
                )
            )
    rows = matches.select(F.col(key), F.explode(F.array(*entries)).alias("e")).select(key, "e.*")
    return rows.where(F.col("tf") > 0).withColumn("part", F.col("weight") * F.col("tf") * F.col("idf"))


def rank_score(score: Column, digits: int = 9) -> Column:
    """Score rounded for ordering, so sums taken in another order still tie."""
    return F.round(score, digits)
