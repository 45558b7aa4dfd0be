"""Classifier chains over sparse binary features (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression that also takes the probabilities of the preceding categories as features.
Training uses out-of-fold predictions for these, so that their weights reflect their accuracy on unseen texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tidymart.llm.arrays import Ragged, sigmoid

# Critical value of the log-likelihood ratio statistic (G-test) at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ClassifierChain:
    """Chain weights, one row per category. ``earlier_weights[c, e]`` weights the probability of ``e`` in model ``c``."""

    feature_weights: np.ndarray
    earlier_weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, rows: Ragged) -> np.ndarray:
        """Predict probabilities, one column per category, for rows of distinct feature indices."""
        probs = np.zeros((len(rows), len(self.biases)))
        for category, weights in enumerate(self.feature_weights):
            margins = (
                rows.reduce(np.add, weights[rows.values])
                + probs @ self.earlier_weights[category]
            )
            probs[:, category] = sigmoid(margins + self.biases[category])
        return probs


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_weights: int
) -> np.ndarray:
    """Run L-BFGS to convergence on a strictly convex objective that returns its value and gradient."""
    weights, history = np.zeros(n_weights), []
    value, gradient = objective(weights)
    while True:
        step, alphas = -gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (weight_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step = (
                step
                + (alpha - grad_delta @ step / (weight_delta @ grad_delta))
                * weight_delta
            )
        while (trial := objective(weights + step))[0] > value + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if value - trial[0] <= _TOLERANCE * value:
            return weights + step
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        weights, (value, gradient) = weights + step, trial


def _feature_scales(
    rows: Ragged, n_features: int, targets: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the log-count ratio of the features most significantly associated with class 1, and 0 for the rest.

    Scaling by this ratio lets a model learn a predictive word from few examples (Wang and Manning, 2012). Features
    associated with class 0 are excluded, since enough benign text around an insult would otherwise cancel it out.
    """
    class_counts = np.zeros((2, n_features), np.int64)
    for label, counts in enumerate(class_counts):
        np.add.at(counts, rows.values[np.repeat(targets == label, rows.lengths)], 1)
    class_sizes = np.array([[np.sum(targets == 0)], [np.sum(targets == 1)]])
    candidates = np.flatnonzero(
        class_counts[1] * class_sizes[0] > class_counts[0] * class_sizes[1]
    )
    observed = np.array(
        [class_counts[:, candidates], class_sizes - class_counts[:, candidates]]
    )
    expected = (
        observed.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    g_scores = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    top = np.argsort(-g_scores, kind="stable")[:max_features]
    selected = candidates[top[g_scores[top] >= _SIGNIFICANCE_THRESHOLD]]
    rates = (
        class_counts[:, selected] + class_sizes / max(class_sizes.sum(), 1)
    ) / np.maximum(class_sizes, 1)
    scales = np.zeros(n_features)
    scales[selected] = np.log(rates[1] / rates[0])
    return scales


def _fit_classifier(
    rows: Ragged,
    n_features: int,
    prev_probs: np.ndarray,
    targets: np.ndarray,
    max_features: int,
    l2: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a logistic regression on the rows whose target is not -1.

    Return the feature weights, the weights of ``prev_probs`` followed by the bias, and probabilities for all rows.
    """
    scales = _feature_scales(rows, n_features, targets, max_features)
    selected = np.flatnonzero(scales)
    sparse = rows.where((scales != 0)[rows.values])
    columns = np.searchsorted(selected, sparse.values)
    dense = np.column_stack([prev_probs, np.ones(len(rows))])
    # The preceding probabilities and the bias are few and well supported by data, so they are only weakly regularized.
    weight_scales = np.concatenate([scales[selected], np.full(dense.shape[1], 10.0)])
    is_labelled = targets >= 0

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (
            sparse.reduce(np.add, weights[columns]) + dense @ weights[len(selected) :]
        )

    def compute_loss_and_gradient(unscaled: np.ndarray) -> tuple[float, np.ndarray]:
        margins = compute_margins(unscaled * weight_scales)
        errors = is_labelled * (sigmoid(margins) - targets)
        gradient = np.concatenate(
            [np.bincount(columns, errors[sparse.owners], len(selected)), errors @ dense]
        )
        loss = (
            is_labelled @ (np.logaddexp(0, margins) - targets * margins)
            + l2 / 2 * unscaled @ unscaled
        )
        return loss, gradient * weight_scales + l2 * unscaled

    weights = _minimize(compute_loss_and_gradient, len(weight_scales)) * weight_scales
    scales[selected] = weights[: len(selected)]
    return scales, weights[len(selected) :], sigmoid(compute_margins(weights))


def fit_chain(
    rows: Ragged,
    n_features: int,
    targets: np.ndarray,
    folds: np.ndarray,
    max_features: int = 4096,
    l2: float = 2.0,
) -> ClassifierChain:
    """Fit a chain on one target column per category (0, 1, or -1 for unlabelled). ``folds`` holds each row's fold.

    A category with no positive examples always gets probability 0.
    """
    n_categories = targets.shape[1]
    chain = ClassifierChain(
        np.zeros((n_categories, n_features)),
        np.zeros((n_categories,) * 2),
        np.full(n_categories, -np.inf),
    )
    out_of_fold = np.zeros(targets.shape)
    for category in np.flatnonzero((targets == 1).any(axis=0)):
        prev_probs = out_of_fold[:, :category]
        labels = targets[:, category]
        chain.feature_weights[category], dense, _ = _fit_classifier(
            rows, n_features, prev_probs, labels, max_features, l2
        )
        chain.earlier_weights[category, :category], chain.biases[category] = (
            dense[:-1],
            dense[-1],
        )
        for fold in np.unique(folds) if category < n_categories - 1 else []:
            held_out = folds == fold
            *_, probs = _fit_classifier(
                rows,
                n_features,
                prev_probs,
                np.where(held_out, -1, labels),
                max_features,
                l2,
            )
            out_of_fold[held_out, category] = probs[held_out]
    return chain
