"""Quality classifier trained on weak labels.

Several labellers vote on each document: keep, reject, or no opinion.  They
overlap and err.  Some look at the text's form; one scores its words, as learnt
from a reviewer's votes on other documents; and there are the reviewer's own.
Expectation-maximisation over the counts of vote patterns estimates how each
labeller votes on documents worth keeping and on others, and from that the
probability that a document is worth keeping.  These probabilities train a
linear scorer over hashed words, which then judges every document, also those on
which no labeller has an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from seekframe.llm import bytehash
from seekframe.llm.decontaminate import SEPARATOR
from seekframe.llm.tables import bound_batches, lean, saved, unused_name

NOT_ASKED, NO_OPINION, REJECT, KEEP = -1, 0, 1, 2

#: How often a labeller that has an opinion is believed right at first, and how many documents' evidence that belief is worth.
LABELLERS = {"symbols": 0.8, "capitals": 0.8, "repetition": 0.8, "prose": 0.6, "reviewer": 0.95, "words": 0.9}
BELIEF_WEIGHT = 5
#: The first labellers look at a text's form, the others at what it says.
FORM_LABELLERS = 4
#: A document's words are an opinion if they score so far from zero.
CLEAR_SCORE = 1.0

#: How many reviewed documents all others together count as in training, at most, so that enough reviews outweigh the heuristics.
OTHERS_COUNT_AS = 500

FEATURE_BITS = 20
#: Byte classes: letters and all of non-ASCII text, capitals, symbols other than common punctuation.
LETTER = np.array([i > 127 or chr(i).isalpha() for i in range(256)])
CAPITAL = np.array([65 <= i <= 90 for i in range(256)])
SYMBOL = np.array([32 < i < 127 and not chr(i).isalnum() and chr(i) not in ".,;:'\"-()?" for i in range(256)])


class Looks(NamedTuple):
    """For each text: its hashed features, and the votes of the labellers that look at its form."""

    features: list[np.ndarray]
    votes: np.ndarray


def look(column: pa.Array) -> Iterator[Looks]:
    """Features: distinct words, first five bytes of words, and the shares of
    symbols, capitals and repeated words in steps."""
    for block in bytehash.text_blocks(column):
        found = bytehash.words(block, SEPARATOR)
        sums = bytehash.prefix_sums(bytehash.BYTE_VALUES[bytehash.LOWER[block.data]])
        stem = bytehash.mix(bytehash.range_hash(sums, found.start, np.minimum(found.start + 5, found.end)))
        counts = [np.concatenate([[0], np.cumsum(kind[block.data])])[block.offsets] for kind in (LETTER, CAPITAL, SYMBOL)]
        letters, capitals, symbols = (np.diff(c) for c in counts)
        features, votes = [], np.zeros((len(letters), 4), np.int8)
        for i, (a, b) in enumerate(zip(found.of_text.tolist(), found.of_text[1:].tolist())):
            distinct = np.unique(found.hash[a:b])
            shares = (symbols[i] / max(1, symbols[i] + letters[i]), capitals[i] / max(1, letters[i]), 1 - len(distinct) / max(1, b - a))
            steps = [np.uint64(k * 64 + min(20, int(20 * x))) for k, x in enumerate(shares)]
            words = np.concatenate([distinct, stem[a:b], bytehash.mix(np.array(steps, np.uint64))])
            features.append(np.unique((words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)))
            odd = [shares[0] > 0.1, shares[1] > 0.4, shares[2] > 0.8]
            votes[i, :3] = np.where(odd, REJECT, NO_OPINION)
            votes[i, 3] = KEEP if b - a >= 5 and not any(odd) else NO_OPINION
        yield Looks(features, votes)


def keep_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of ``patterns``) that
    occur ``counts`` times: each pattern's probability of being worth keeping,
    and how often each labeller votes NO_OPINION, REJECT and KEEP on documents
    to reject (``habits[0]``) and to keep (``habits[1]``).

    Documents to reject are of two kinds, ill-formed and well-formed but
    unwanted, on which labellers vote differently: most see only one of them.
    Having no opinion is a vote as well; NOT_ASKED says nothing.
    """
    patterns, of = np.unique(patterns, axis=0, return_inverse=True)
    of = of.reshape(-1)
    counts = np.bincount(of, counts, len(patterns))
    right = np.array(list(LABELLERS.values()))
    of_form = np.arange(len(right)) < FORM_LABELLERS
    votes = patterns[:, :, None] == np.array([NO_OPINION, REJECT, KEEP])
    usual = np.einsum("p,plv->lv", counts, votes) + 1
    rejects = np.stack([right, np.where(of_form, 1 - right, right), 1 - right])  # ill-formed, unwanted, to keep
    believed = usual * np.stack([np.full_like(rejects, 0.5), rejects, 1 - rejects], axis=2)
    believed *= BELIEF_WEIGHT / believed.sum(axis=2, keepdims=True)
    side = np.where(patterns == KEEP, 1, np.where(patterns == REJECT, -1, 0)) * np.log(right / (1 - right))
    ill_formed, unwanted = (1 / (1 + np.exp(side @ which + 2)) for which in (of_form, ~of_form))
    kinds = np.stack([ill_formed, (1 - ill_formed) * unwanted, (1 - ill_formed) * (1 - unwanted)])
    for _ in range(rounds):
        seen = np.einsum("kp,plv->klv", kinds * counts, votes) + believed
        seen[1:, of_form] = seen[1:, of_form].sum(axis=0)  # both are well-formed
        habits = seen / seen.sum(axis=2, keepdims=True)
        share = (kinds @ counts + 1) / (counts.sum() + 3)
        evidence = np.einsum("plv,klv->kp", votes, np.log(habits)) + np.log(share)[:, None]
        kinds = np.exp(evidence - evidence.max(axis=0))
        kinds /= kinds.sum(axis=0)
    reject = np.einsum("k,klv->lv", share[:2] / share[:2].sum(), habits[:2])
    return kinds[2][of], np.stack([reject, habits[2]])


class Scorer(NamedTuple):
    """Linear scorer: a text's score is ``bias`` plus the weights of its features; above 0 it is kept."""

    weights: np.ndarray
    bias: float

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum(dtype=np.float64) + self.bias for f in features])


def fit_scorer(features: list[np.ndarray], keep: np.ndarray, weight: np.ndarray, rounds: int = 60, least_z: float = 4.0) -> Scorer:
    """Logistic regression on the features that clearly tell the two kinds
    apart; texts count by ``weight``.

    A feature counts if its share among kept and rejected texts differs by
    ``least_z`` standard errors, so rare words of long texts add no noise.
    """
    size, owner = 1 << FEATURE_BITS, np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate([np.zeros(0, np.int32), *features])
    weight = weight / max(1e-9, weight.mean()) if len(weight) else weight
    kept, rejected = float(weight @ keep), float(weight @ (1 - keep))
    if min(kept, rejected) < 1:
        return Scorer(np.zeros(size, np.float32), 1.0 if kept >= rejected else -1.0)
    good, all_of = np.bincount(flat, (weight * keep)[owner], size), np.bincount(flat, weight[owner], size)
    share = all_of / len(features)
    apart = good / kept - (all_of - good) / rejected
    telling = np.abs(apart) > least_z * np.sqrt(np.maximum(share * (1 - share), 1 / len(features)) * (weight**2 @ keep / kept**2 + weight**2 @ (1 - keep) / rejected**2))
    used = telling[flat]
    flat, owner = flat[used], owner[used]
    weights, bias, pace = np.zeros(size), float(np.log(kept / rejected)), np.full(size, 1e-8)
    pace_bias = 1e-8
    for _ in range(rounds):
        score = np.bincount(owner, weights[flat], len(features)) + bias
        wrong = weight * (keep - 1 / (1 + np.exp(-np.clip(score, -30, 30))))
        step = np.bincount(flat, wrong[owner], size) - 0.5 * weights
        pace += step**2
        pace_bias += wrong.sum() ** 2
        weights += 0.5 * step / np.sqrt(pace)
        bias += 0.5 * wrong.sum() / pace_bias**0.5
    return Scorer(weights.astype(np.float32), float(bias))


def words_votes(features: list[np.ndarray], reviewer: np.ndarray) -> np.ndarray:
    """What the words of each text say, learnt from the reviewer's votes on one
    half of the texts for the other, so that the two stay independent."""
    votes, half = np.full(len(features), NO_OPINION), np.arange(len(features)) % 2
    for side in (0, 1):
        known = np.flatnonzero((half != side) & (reviewer != NOT_ASKED))
        scorer = fit_scorer([features[i] for i in known.tolist()], (reviewer[known] == KEEP).astype(float), np.ones(len(known)))
        if scorer.weights.any():
            own = np.flatnonzero(half == side)
            scores = scorer.scores([features[i] for i in own.tolist()])
            votes[own] = np.where(scores > CLEAR_SCORE, KEEP, np.where(scores < -CLEAR_SCORE, REJECT, NO_OPINION))
    return votes


def judge(docs: DataFrame, labels: DataFrame | None = None, *, key: str = "doc_id", text: str = "text", into: str = "judged", train_documents: int = 20_000) -> DataFrame:
    """``docs`` with a struct column ``into`` added: ``score``, above 0 for
    documents worth keeping, and ``keep``, whether it is.

    ``labels`` (``key``, ``quality`` 0 or 1, ``toxic`` 0 or 1) are a reviewer's
    votes on some documents; a vote is to keep what is of quality and not
    toxic, and a null in either column is no opinion.  Where a document is
    labelled twice, a vote to reject wins.  All documents' vote patterns are
    counted; the scorer is trained on about ``train_documents``, chosen by a
    hash of the key: up to three quarters have a reviewer's vote, the rest are
    drawn from all documents.

    Every row stays, with its other columns.  A null text is empty; an empty
    text gets the scorer's bias.  An empty table gives an empty one.
    """
    if into != unused_name(docs, into):
        raise ValueError(f"the documents already have a column {into}")
    bound_batches(docs.sparkSession)
    spark, names = docs.sparkSession, ["doc", "votes", "features"]
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    if labels is None:
        votes = texts.select("doc", F.lit(NO_OPINION).alias("reviewer"))
    else:
        vote = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), REJECT).when((F.col("quality") == 1) & (F.col("toxic") == 0), KEEP)
        votes = labels.groupBy(F.col(key).alias("doc")).agg(F.min(vote).alias("reviewer"))
    reviewed = votes.join(texts.select("doc"), "doc", "left_semi").where(F.col("reviewer") != NO_OPINION)
    n_reviewed, slot = reviewed.count(), F.pmod(F.xxhash64("doc"), F.lit(1 << 30))
    of_reviewed = min(n_reviewed, train_documents * 3 // 4)
    drawn = slot < min(1 << 30, ((train_documents - of_reviewed) << 30) // max(1, texts.count()))
    chosen = reviewed.where(slot < (of_reviewed << 30) // max(1, n_reviewed)).select("doc", F.lit(True).alias("chosen"))  # few enough to go to every task

    def vote_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sampled, at = np.asarray(batch.column(2).cast(pa.int8())) > 0, 0
            for looks in look(batch.column(1)):
                n = len(looks.features)
                features = [f if s else None for f, s in zip(looks.features, sampled[at : at + n])]
                code = looks.votes.astype(np.int64) @ 3 ** np.arange(looks.votes.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(code), pa.array(features, pa.list_(pa.int32()))], names)
                at += n

    schema = T.StructType([texts.schema["doc"], T.StructField("votes", T.LongType()), T.StructField("features", T.ArrayType(T.IntegerType()))])
    seen = texts.join(F.broadcast(chosen), "doc", "left").select("doc", "text", (F.col("chosen").isNotNull() | drawn).alias("sampled")).mapInArrow(lean(vote_all), schema)
    seen = saved(seen.join(votes, "doc", "left").fillna(NO_OPINION, ["reviewer"]), "votes")
    sample = seen.where("features IS NOT NULL").orderBy("doc").select("votes", "reviewer", "features").toArrow()
    features = [np.asarray(x.values) for x in sample.column("features")]
    others = seen.where("features IS NULL").groupBy("votes", "reviewer").count().collect()  # 3^5 patterns at most

    def decoded(votes: np.ndarray, reviewer: np.ndarray, words: np.ndarray) -> np.ndarray:
        asked = np.where(reviewer == NO_OPINION, NOT_ASKED, reviewer)
        return np.column_stack([votes[:, None] // 3 ** np.arange(len(LABELLERS) - 2) % 3, asked, words]).astype(int)

    reviewer = np.asarray(sample.column("reviewer"))
    said = words_votes(features, np.where(reviewer == NO_OPINION, NOT_ASKED, reviewer))
    drawn = decoded(np.asarray(sample.column("votes")), reviewer, said)
    rest = decoded(*(np.array([r[c] for r in others], np.int64) for c in ("votes", "reviewer")), np.full(len(others), NOT_ASKED))
    keep = keep_probabilities(np.vstack([drawn, rest]), np.array([1.0] * len(drawn) + [r["count"] for r in others]))[0][: len(drawn)]
    unseen = reviewer == NO_OPINION
    weight = np.where(unseen, min(1, OTHERS_COUNT_AS / max(1, unseen.sum())), 1.0)
    scorer = spark.sparkContext.broadcast(fit_scorer(features, keep, weight))
    judged = pa.struct([("score", pa.float64()), ("keep", pa.bool_())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text)).cast(pa.string())
            scores = np.concatenate([np.zeros(0), *(scorer.value.scores(x.features) for x in look(column))])
            added = pa.StructArray.from_arrays([pa.array(scores), pa.array(scores > 0)], fields=list(judged))
            yield pa.RecordBatch.from_arrays([*batch.columns, added], [*batch.schema.names, into])

    return docs.mapInArrow(lean(score), docs.select("*", F.lit(None).cast("struct<score: double, keep: boolean>").alias(into)).schema)


def worth_keeping(docs: DataFrame, labels: DataFrame | None = None, **options) -> DataFrame:
    """Rows of ``docs`` that the classifier keeps, unchanged."""
    into = unused_name(docs, "judged")
    return judge(docs, labels, into=into, **options).where(f"`{into}`.keep").drop(into)
