"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximise a class bigram model's likelihood."""

from __future__ import annotations

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int = 8
) -> np.ndarray:
    """Assign each token a class based on the bigram count matrix. Class 0 is reserved for token 0.

    Each sweep visits tokens in descending frequency and moves each to the class with the largest likelihood gain.
    The likelihood never decreases, and the search stops early when a sweep changes no assignments.
    """
    token_counts = bigrams.sum(axis=1)
    sorted_tokens = 1 + np.argsort(-token_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[sorted_tokens] = 1 + np.arange(len(sorted_tokens)) % (n_classes - 1)
    pair_counts = class_bigrams(bigrams, classes, n_classes)

    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for token in sorted_tokens[token_counts[sorted_tokens] > 0]:
            old_class = classes[token]
            self_loops = bigrams[token, token]
            outgoing, incoming = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[token], bigrams[:, token])
            )
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            _add_unit(pair_counts, old_class, -outgoing, -incoming, -self_loops)
            gains = _log_likelihood_gains(
                pair_counts,
                outgoing,
                incoming,
                self_loops,
                np.bincount(classes, token_counts, n_classes),
                old_class,
                token_counts[token],
            )
            best_class = 1 + gains[1:].argmax()
            classes[token] = (
                best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
            )
            _add_unit(pair_counts, classes[token], outgoing, incoming, self_loops)
        if np.array_equal(prev_classes, classes):
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate token bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def _add_unit(
    pair_counts: np.ndarray,
    target_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    pair_counts[target_class] += outgoing
    pair_counts[:, target_class] += incoming
    pair_counts[target_class, target_class] += self_loops


def _log_likelihood_gains(
    pair_counts: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
    class_counts: np.ndarray,
    old_class: int,
    token_count: float,
) -> np.ndarray:
    """Return the change in log-likelihood from adding a token, just removed from `old_class`, to each class."""
    class_counts[old_class] -= token_count
    baseline = _n_log_n(pair_counts)
    row_gains = _n_log_n(pair_counts + outgoing) - baseline
    col_gains = _n_log_n(pair_counts + incoming[:, None]) - baseline
    within_class = (
        _n_log_n(pair_counts.diagonal() + outgoing + incoming + self_loops)
        - baseline.diagonal()
    )
    between_class = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
    )
    return (
        between_class
        + within_class
        - 2 * (_n_log_n(class_counts + token_count) - _n_log_n(class_counts))
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
