"""A document quality classifier trained with positive-unlabelled (PU) learning.

Training minimises the non-negative risk of Kiryo et al. (2017), where ``prior`` is the fraction of
good documents and losses are averaged over the trusted positives P and over all documents U:

    prior * loss_P(good) + max(0, loss_U(bad) - prior * loss_P(bad))

The model is linear in ``text_signals`` and uses logistic loss, so the risk is convex. Text is read
once. Each Newton step then aggregates small matrices over the signals of all documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, tanh

from fadeout.llm.batches import add_package_to_worker_path, to_matrix
from fadeout.llm.corpus import materialize_and_release_shuffle, sanitized_text
from fadeout.llm.text_signals import SIGNALS, text_signals

THRESHOLD = 0.3

_WIDTH = len(SIGNALS) + 1
_RISK_TOLERANCE = 1e-5
_RATIO_RIDGE = 1e-2
_RATIO_CUTS = np.linspace(0, 2, 257)
_PRIOR_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A logistic model: a weight for each of ``SIGNALS``, a bias, and the assumed class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, signals: Column) -> Column:
        """Return the probability that a document with these signals is high quality."""
        terms = (signals[i] * weight for i, weight in enumerate(self.weights))
        return (1 + tanh(sum(terms, lit(self.bias)) / 2)) / 2

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, without a shuffle."""
        with_signals = docs.select(
            struct("*").alias("row"), text_signals(sanitized_text()).alias("s")
        )
        return with_signals.filter(self.score(col("s")) >= threshold).select("row.*")


def build_quality_examples(docs: DataFrame, positives: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``signals`` and ``trusted`` flag (id is in ``positives``).

    Null text is treated as empty and scored normally. A null id is never trusted. Duplicate
    documents are preserved, while positives are deduplicated. Signals are computed on the full
    text, other columns are ignored, and empty input produces empty output.
    """
    doc_signals = docs.select("doc_id", text_signals(sanitized_text()).alias("signals"))
    trusted_ids = positives.select("doc_id", lit(True).alias("trusted")).distinct()
    return materialize_and_release_shuffle(
        doc_signals.join(trusted_ids, "doc_id", "left").fillna({"trusted": False})
    )


def train_quality_model(
    examples: DataFrame, prior: float | None = None, l2_penalty: float = 1e-5
) -> QualityModel:
    """Fit an L2-regularised model on all rows from ``build_quality_examples``.

    The prior is estimated unless given. With no trusted examples the model cannot be trained, so
    every document scores 0.5 and is accepted.
    """
    moments = _compute_means(examples, lambda signals: signals.T @ signals)
    if moments is None:
        return QualityModel((0.0,) * len(SIGNALS), 0.0, 0.5 if prior is None else prior)
    positive_mean = moments.positive[-1]
    if prior is None:
        prior = _estimate_prior(examples, positive_mean, moments.unlabelled)

    weights = np.zeros(_WIDTH)
    step = np.zeros(_WIDTH)
    best_risk = np.inf
    expected_gain = np.inf
    while expected_gain > _RISK_TOLERANCE:
        branches = _risk_branches(
            examples, weights + step, positive_mean, prior, l2_penalty
        )
        risk = max(branch.value for branch in branches)
        if risk < best_risk:
            weights, best_risk = weights + step, risk
            predicted_risk, step = _newton_step(*branches)
            expected_gain = risk - predicted_risk
        else:
            step, expected_gain = step / 2, expected_gain / 2
    return QualityModel(tuple(weights[:-1].tolist()), float(weights[-1]), prior)


class _Means(NamedTuple):
    positive: np.ndarray
    unlabelled: np.ndarray


class _Quadratic(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def _compute_means(
    examples: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> _Means | None:
    """Average a statistic over trusted rows and over all rows; return None if no row is trusted.

    ``sum_fn`` receives a signal matrix with a trailing column of ones for the bias. One partial sum
    per core is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + np.prod(shape)))
        for batch in batches:
            signals = np.c_[
                to_matrix(batch["signals"], len(SIGNALS)), np.ones(len(batch))
            ]
            for group, rows in enumerate(
                (signals[np.asarray(batch["trusted"])], signals)
            ):
                sums[group] += np.r_[len(rows), sum_fn(rows).ravel()]
        yield pa.record_batch({"sums": [sums.ravel()]})

    add_package_to_worker_path()
    shape = sum_fn(np.empty((0, _WIDTH))).shape
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    coalesced = examples.select("signals", "trusted").coalesce(num_cores)
    partial_sums = [
        row.sums
        for row in coalesced.mapInArrow(sum_partition, "sums array<double>").collect()
    ]
    sums = np.reshape(partial_sums, (-1, 2, 1 + np.prod(shape))).sum(axis=0)
    return (
        _Means(*(totals[1:].reshape(shape) / totals[0] for totals in sums))
        if sums[0, 0]
        else None
    )


def _estimate_prior(
    examples: DataFrame, positive_mean: np.ndarray, moments: np.ndarray
) -> float:
    """Estimate the class prior using best-bin estimation (Garg et al., 2021).

    Documents are scored by a least-squares fit of the density ratio P/U. Above a threshold that
    excludes all negatives, the fraction of U divided by the fraction of P equals the prior.
    """
    ridge = _RATIO_RIDGE * np.diag([1] * len(SIGNALS) + [0])
    ratio_weights = np.linalg.solve(moments + ridge, positive_mean)

    def compute_histogram(signals: np.ndarray) -> np.ndarray:
        bins = np.digitize(signals @ ratio_weights, _RATIO_CUTS)
        return np.bincount(bins, minlength=len(_RATIO_CUTS) + 1)

    positive_tail, unlabelled_tail = (
        np.cumsum(freqs[::-1]) for freqs in _compute_means(examples, compute_histogram)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    sample_sizes = np.array(examples.agg(count_if("trusted"), count("*")).first())
    confidence_margin = np.sqrt(
        np.log(4 / _PRIOR_CONFIDENCE_DELTA) / (2 * sample_sizes)
    ).sum()
    best_bin = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return min(1.0, float(unlabelled_tail[best_bin] / positive_tail[best_bin]))


def _risk_branches(
    examples: DataFrame,
    weights: np.ndarray,
    positive_mean: np.ndarray,
    prior: float,
    l2_penalty: float,
) -> tuple[_Quadratic, _Quadratic]:
    """Return quadratic approximations of the clamped and unclamped risk around ``weights``.

    The clamped branch sets the second term to 0. The risk is the maximum of the two branches.
    """

    def sum_negative_class_loss(signals: np.ndarray) -> np.ndarray:
        margins = signals @ weights
        probs = (1 + np.tanh(margins / 2)) / 2
        hessian = signals.T * (probs * (1 - probs)) @ signals
        return np.r_[np.logaddexp(0, margins).sum(), probs @ signals, hessian.ravel()]

    def build_branch(loss: np.ndarray) -> _Quadratic:
        # An example's positive-class loss equals its negative-class loss minus its margin.
        return _Quadratic(
            loss[0]
            - prior * positive_mean @ weights
            + l2_penalty * weights @ weights / 2,
            loss[1 : 1 + _WIDTH] - prior * positive_mean + l2_penalty * weights,
            loss[1 + _WIDTH :].reshape(_WIDTH, _WIDTH) + l2_penalty * np.eye(_WIDTH),
        )

    losses = _compute_means(examples, sum_negative_class_loss)
    return build_branch(prior * losses.positive), build_branch(losses.unlabelled)


def _newton_step(
    clamped: _Quadratic, unclamped: _Quadratic
) -> tuple[float, np.ndarray]:
    """Minimise the maximum of two quadratics, returning the minimum and the step that reaches it.

    By duality, this equals the largest minimum over their convex combinations.
    """

    def minimise_combination(alpha: float) -> tuple[float, np.ndarray]:
        value, gradient, hessian = (
            a + alpha * (b - a) for a, b in zip(clamped, unclamped)
        )
        step = -np.linalg.solve(hessian, gradient)
        return value + gradient @ step / 2, step

    return max(
        map(minimise_combination, np.linspace(0, 1, 501)), key=lambda result: result[0]
    )
