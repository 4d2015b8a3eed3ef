"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts without a toxic label are not clean examples: some are toxic, too. Non-negative
positive-unlabelled learning corrects for this. With the share of toxic texts `prior`, the risk of
calling a clean text toxic is the risk over unlabelled texts less `prior` times that over toxic
ones. Where a batch's estimate falls below zero, the step undoes the overfit instead of adding to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many toxic and unlabelled texts are learned from, those with the smallest hash of their doc_id.
MAX_TOXIC, MAX_UNLABELLED = 2000, 8000
# A word gets a weight if toxic texts hold it clearly more often than clean ones would: by this many
# standard deviations, and by LEAST_TEXTS texts. Other words would only be memorized.
# The least share of toxic texts keeps out words that only a group of near copies has in common.
DEVIATIONS, LEAST_TEXTS, LEAST_SHARE = 8.0, 4, 0.02
EPOCHS, BATCH, RATE, DECAY = 20, 1024, 0.05, 1e-4


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of each distinct word, in order, with A-Z lower-cased and punctuation at its ends removed."""
    words = (text or "").encode().lower().split()
    return np.unique(np.array([zlib.crc32(w.strip(b".,;:!?\"'()")) for w in words], dtype=np.int64))


def _places(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the hashes that are among the sorted keys stand there."""
    at = np.searchsorted(keys, hashes)
    at = at[at < len(keys)] if len(keys) else at[:0]
    return np.unique(at[np.isin(keys[at], hashes)])


class ToxicityModel:
    """Scores a text by the summed weights of its distinct words; only words in `keys` have one."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, bias: float):
        self.keys, self.weights, self.bias = keys, weights, bias

    def score(self, text: str | None) -> float:
        total = float(self.weights[_places(self.keys, word_hashes(text))].sum()) + self.bias
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def fit_nonnegative_pu(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 1) -> ToxicityModel:
    """Fit weights on distinct word hashes by the non-negative risk estimator with the logistic loss."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0)
    rng = np.random.default_rng(seed)
    # Each text counts once, however many copies there are.
    toxic, unlabelled = [list({r.tobytes(): r for r in rows}.values()) for rows in (toxic, unlabelled)]
    keys, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    in_unlabelled = np.bincount(np.concatenate([_places(keys, r) for r in unlabelled]), minlength=len(keys)) * len(toxic) / len(unlabelled)
    by_chance = np.maximum(0, in_unlabelled - prior * in_toxic) / (1 - prior)  # toxic texts among the unlabelled taken out
    usable = in_toxic > by_chance + DEVIATIONS * np.sqrt(by_chance) + max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    keys, in_toxic, by_chance = keys[usable], in_toxic[usable], by_chance[usable]
    toxic, unlabelled = [_places(keys, r) for r in toxic], [_places(keys, r) for r in unlabelled]
    # The bias stays: a text without telling words is as likely toxic as any.
    # Start from how much likelier a word makes a text toxic when seen alone; the steps below weigh words together.
    weights, bias = np.log((in_toxic + 0.5) / (by_chance + 0.5)), np.log(prior / (1 - prior))
    squares = np.full(len(keys), 1e-8)
    toxic_share = max(1, BATCH // 4)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def outputs(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.concatenate(rows)
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return np.bincount(owner, weights[flat], len(rows)) + bias, flat, owner

    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(len(unlabelled)), max(1, len(unlabelled) // BATCH)):
            z_toxic, flat_toxic, owner_toxic = outputs([toxic[i] for i in rng.integers(len(toxic), size=toxic_share)])
            z_other, flat_other, owner_other = outputs([unlabelled[i] for i in part])
            clean_risk = np.logaddexp(0, z_other).mean() - prior * np.logaddexp(0, z_toxic).mean()
            # Slopes of the two parts of the risk: calling clean texts toxic, and toxic texts clean.
            slope_other = sigmoid(z_other) / len(z_other)
            slope_toxic = -prior * sigmoid(z_toxic) / len(z_toxic)
            if clean_risk < 0:
                slope_other, slope_toxic = -slope_other, -slope_toxic
            else:
                slope_toxic = slope_toxic - prior * sigmoid(-z_toxic) / len(z_toxic)
            flat = np.concatenate([flat_toxic, flat_other])
            slopes = np.concatenate([slope_toxic[owner_toxic], slope_other[owner_other]])
            touched, at = np.unique(flat, return_inverse=True)
            gradient = np.bincount(at, slopes) + DECAY * weights[touched]
            squares[touched] += gradient**2
            weights[touched] -= RATE * gradient / np.sqrt(squares[touched])
    return ToxicityModel(keys, weights, float(bias))


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED
) -> ToxicityModel:
    """Learn from the documents that `labels` marks toxic and from documents as they come.

    `labels` has `doc_id` and `toxic` (0 or 1). Labels of 0 only serve to estimate the share of toxic
    texts. Training reads at most `max_toxic` and `max_unlabelled` of them, and the same rows give the same model.
    Of rows that repeat a `doc_id`, the one with the smallest text counts.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    prior = min(0.5, max(1e-3, counts.toxic / max(1, counts.n)))

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(word_hashes)

    def sample(rows: DataFrame, most: int) -> list[np.ndarray]:
        # Choose by id alone, then fetch the texts of the bounded choice.
        chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        texts = documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
        found = texts.select("doc_id", hashes("text").alias("hashes")).toPandas()
        return [np.asarray(h, np.int64) for h in found.sort_values("doc_id", kind="stable")["hashes"]]

    toxic = documents.select("doc_id").join(known.where("toxic = 1"), "doc_id", "left_semi")
    return fit_nonnegative_pu(sample(toxic, max_toxic), sample(documents, max_unlabelled), prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """`documents` with `score` (0 to 1, higher is more likely toxic) and `predicted` (1 from `threshold` on).

    A null or empty text gets the score of a text without known words. Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few weights per telling word, from bounded samples

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(shared.value.score).astype("float64")

    scored = documents.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_nontoxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model doesn't call toxic, with their own columns, whatever those are named."""
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    return score_toxicity(documents.select(whole, "text"), model).where("predicted = 0").select("document.*")


def is_held_out(doc_id) -> "F.Column":
    """Whether a document's label stays out of training: crc32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
