"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no labelled negatives.

It is a logistic model over word stems that minimises the non-negative positive-unlabelled risk (Kiryo et al., 2017)

    prior * loss(positives as toxic) + max(0, loss(unlabelled as clean) - prior * loss(positives as clean))

The loss is the squared error of the score. It is bounded, so a few confident scores cannot cancel out the others in
that difference, and it yields scores that are probabilities. Bagging makes use of every unlabelled text: each task fits
a classifier to one bag of unlabelled texts plus all sampled positives, and the parameters are averaged.
"""

from collections.abc import Callable
from itertools import batched
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import text_or_empty
from tallyfield.llm.stems import LEVELS, count_stems, stem_features
from tallyfield.operators.lookups import get_shuffle_partitions
from tallyfield.operators.numbering import add_row_index
from tallyfield.shared import scratch_table

MAX_POSITIVES = 5_000
# Initial learning rate, decayed linearly to 0 during training.
_LEARNING_RATE = 0.3
_TRAINING_STEPS = 400


class ToxicityModel(NamedTuple):
    """A logistic model in which a text's log-odds of being toxic are ``bias`` plus the weights of its stems.

    Each stem has one weight per evidence level (``LEVELS``), since a single occurrence in a long text may be benign.
    """

    weights: dict[str, tuple[float, ...]]
    bias: float


class Presence(NamedTuple):
    """A sparse binary feature matrix for ``count`` texts, stored as (text index, feature index) pairs."""

    texts: np.ndarray
    stems: np.ndarray
    count: int

    @classmethod
    def of(cls, features: pa.ListArray) -> "Presence":
        """Build the matrix from one list of feature indices per text."""
        return cls(
            np.repeat(np.arange(len(features)), features.value_lengths()),
            features.flatten().to_numpy(),
            len(features),
        )

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each text. The last element of ``parameters`` is the bias."""
        log_odds = (
            np.bincount(self.texts, parameters[self.stems], self.count) + parameters[-1]
        )
        return 1 / (1 + np.exp(-log_odds))

    def mean_gradient(self, logit_gradients: np.ndarray, n_params: int) -> np.ndarray:
        """Return the mean parameter gradient, given the loss gradient with respect to each text's log-odds."""
        return (
            np.append(
                np.bincount(self.stems, logit_gradients[self.texts], n_params - 1),
                logit_gradients.sum(),
            )
            / self.count
        )


def estimate_negative_risk(
    positives: Presence, unlabelled: Presence, prior: float, parameters: np.ndarray
) -> float:
    """Estimate the negative-class risk as the loss on unlabelled texts minus the prior-weighted loss on positives."""
    return np.mean(unlabelled.scores(parameters) ** 2) - prior * np.mean(
        positives.scores(parameters) ** 2
    )


def _loss_gradients(scores: np.ndarray, label: int) -> np.ndarray:
    return 2 * (scores - label) * scores * (1 - scores)


def fit_non_negative_pu(
    positives: Presence, unlabelled: Presence, prior: float, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the non-negative risk with Adam and per-weight L2 penalties. Return the weights followed by the bias.

    The true risk is never negative. When ``estimate_negative_risk`` is, the model is overfitting the positives, so the
    step does gradient ascent on that estimate instead. Weights are clipped at 0, so no word can offset a toxic one.
    """
    n_params = len(penalties) + 1
    parameters, first_moment, second_moment = np.zeros((3, n_params))
    parameters[-1] = np.log(prior / (1 - prior))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_scores = positives.scores(parameters)
        gradient = unlabelled.mean_gradient(
            _loss_gradients(unlabelled.scores(parameters), 0), n_params
        )
        gradient -= prior * positives.mean_gradient(
            _loss_gradients(positive_scores, 0), n_params
        )
        if estimate_negative_risk(positives, unlabelled, prior, parameters) < 0:
            gradient = -gradient
        else:
            gradient += prior * positives.mean_gradient(
                _loss_gradients(positive_scores, 1), n_params
            )
        gradient[:-1] += penalties * parameters[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters


def _select_informative_stems(
    positives: DataFrame,
    unlabelled: DataFrame,
    size_ratio: float,
    max_candidates: int,
    max_stems: int,
) -> dict[str, float]:
    """Return the stems most significantly over-represented among the positives, with their log-likelihood ratios."""
    with scratch_table(
        count_stems(positives, "seen").filter(col("seen") > 1), "toxic-stems"
    ) as positive_counts_df:
        frequent_df = positive_counts_df.orderBy(desc("seen"), "stem").limit(
            max_candidates
        )
        candidates = frequent_df.toArrow()["stem"].combine_chunks()
        counts_df = frequent_df.join(
            count_stems(unlabelled, "usual", candidates), "stem", "left"
        )
        observed = col("seen")
        expected = (coalesce("usual", lit(0)) + 1) * size_ratio
        llr = (observed * log(observed / expected) - observed + expected).alias(
            "surprise"
        )
        scored_df = (
            counts_df.filter(observed > expected)
            .select("stem", llr)
            .filter(col("surprise") > 0)
        )
        return dict(scored_df.orderBy(desc("surprise"), "stem").take(max_stems))


def _fit_with_bagging(
    df: DataFrame, n_bags: int, fit: Callable[[Presence], np.ndarray]
) -> list[float]:
    """Fit each bag and average the parameters. Sorted rows are assigned round-robin to spread duplicates evenly."""

    def fit_bag(bag: pa.Table) -> pa.Table:
        parameters = fit(Presence.of(bag.sort_by("turn")["stems"].combine_chunks()))
        return pa.table({"position": np.arange(len(parameters)), "value": parameters})

    with scratch_table(df, "unlabelled-stems") as features_df:
        indexed_df, _ = add_row_index(features_df, [col("text_hash")], "turn")
    bagged_df = indexed_df.withColumn("bag", col("turn") % n_bags).repartition(
        get_shuffle_partitions(df.sparkSession), "bag"
    )
    parameters_df = bagged_df.groupBy("bag").applyInArrow(
        fit_bag, "position long, value double"
    )
    return [
        value
        for _, value in sorted(
            parameters_df.groupBy("position").agg(F.round(avg("value"), 6)).collect()
        )
    ]


def sample_by_id(
    documents: DataFrame, ids: DataFrame, max_ids: int, doc_id: str = "doc_id"
) -> DataFrame:
    """Return the documents for up to ``max_ids`` ids, sampled by hash.

    The limit bounds the size of the broadcast, and no text is shuffled.
    """
    sampled_ids = (
        ids.select(quoted(doc_id))
        .distinct()
        .orderBy(xxhash64(quoted(doc_id)), quoted(doc_id))
        .limit(max_ids)
    )
    return documents.join(broadcast(sampled_ids), doc_id, "left_semi")


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_positives: int = MAX_POSITIVES,
    max_stems: int = 1_000,
    candidate_stems: int = 200_000,
    bag_rows: int = 20_000,
    shrinkage: float = 20.0,
    text: str = "text",
) -> ToxicityModel:
    """Train a model on toxic ``positives`` and on ``unlabelled`` texts, of which a fraction ``prior`` is toxic.

    At most ``max_positives`` positives are used, sampled by hash. All unlabelled texts are used, in bags of about
    ``bag_rows``. The model uses the ``max_stems`` most informative of the ``candidate_stems`` most frequent stems
    among the positives, and ``shrinkage`` regularises those with weak evidence.

    Only the text column is read; nulls are treated as empty and duplicates are kept. If either input is empty, or the
    prior is 0 or 1, there is nothing to learn and the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1.")
    valid_text = make_valid_utf8(text_or_empty(text)).alias("text")
    positives = positives.select(valid_text)
    unlabelled = unlabelled.select(valid_text)
    indexed_df, n_positives = add_row_index(positives, [xxhash64("text")], "draw")
    sample_df = indexed_df.filter(col("draw") < max_positives)
    n_positives = min(n_positives, max_positives)
    n_unlabelled = unlabelled.count()
    if not n_positives or not n_unlabelled or prior in (0, 1):
        with np.errstate(divide="ignore"):
            return ToxicityModel({}, float(np.log(prior) - np.log(1 - prior)))

    stems = _select_informative_stems(
        sample_df, unlabelled, n_positives / n_unlabelled, candidate_stems, max_stems
    )
    features = stem_features(col("text"), list(stems)).alias("stems")
    positive_features = Presence.of(
        sample_df.select("draw", features)
        .toArrow()
        .sort_by("draw")["stems"]
        .combine_chunks()
    )
    penalties = (
        shrinkage * prior / n_positives / np.repeat(list(stems.values()), LEVELS) ** 2
    )

    def fit(bag: Presence) -> np.ndarray:
        return fit_non_negative_pu(positive_features, bag, prior, penalties)

    features_df = unlabelled.select(xxhash64("text").alias("text_hash"), features)
    *weights, bias = _fit_with_bagging(features_df, ceil(n_unlabelled / bag_rows), fit)
    return ToxicityModel(
        {
            stem: stem_weights
            for stem, stem_weights in zip(stems, batched(weights, LEVELS))
            if any(stem_weights)
        },
        bias,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the full, untruncated text is toxic.

    Null and empty texts are scored from the bias alone. No other column is read or changed, so duplicate texts get the
    same score. Empty input gives an empty result.
    """
    weights = lit(np.append(list(model.weights.values()), 0.0))
    features = stem_features(make_valid_utf8(text_or_empty(text)), list(model.weights))
    features_df = documents.withColumn("score", features)
    log_odds = aggregate(
        "score", lit(model.bias), lambda acc, index: acc + weights[index]
    )
    return features_df.withColumn("score", 1 / (1 + exp(-log_odds)))
