"""A linear-chain conditional random field (CRF) with binary labels, vectorised over sequences.

Sequences are concatenated: sequence ``i`` occupies rows ``bounds[i]:bounds[i + 1]``.
"""

from dataclasses import dataclass

import numpy as np

from judgeworks.llm.fitting import minimise_bfgs
from judgeworks.llm.texts import sizes_to_bounds, bounds_to_group_ids


@dataclass(frozen=True)
class ChainCrf:
    """A CRF whose emission score for label 1 is ``features @ weights + bias``.

    ``moves[a, b]`` is the transition score from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each label for each row."""
        return np.column_stack(
            [np.zeros(len(features)), features @ self.weights + self.bias]
        )

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the best labelling of each sequence by Viterbi decoding. Ties go to label 1."""
        best_scores = self.emissions(features)
        backpointers = np.zeros(best_scores.shape, np.int8)
        steps = _rows_by_step(bounds)
        for rows in steps:
            path_scores = best_scores[rows - 1, :, None] + self.moves
            backpointers[rows] = path_scores[:, 1] >= path_scores[:, 0]
            best_scores[rows] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = (best_scores[:, 1] >= best_scores[:, 0]).astype(np.int8)
        for rows in reversed(steps):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCrf:
    """Fit a CRF by L2-regularised maximum likelihood. All sequences must be non-empty."""
    steps = _rows_by_step(bounds)
    sequence_ids = bounds_to_group_ids(bounds)
    next_rows = np.setdiff1d(np.arange(len(labels)), bounds)
    transition_counts = np.bincount(
        2 * labels[next_rows - 1] + labels[next_rows], minlength=4
    )
    observed = np.concatenate([labels @ features, [labels.sum()], transition_counts])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = _unpack_params(params)
        emissions = model.emissions(features)
        forward, backward = _forward_backward(emissions, model.moves, steps)
        log_partition = np.logaddexp(*forward[bounds[1:] - 1].T)
        forward -= log_partition[sequence_ids, None]
        marginals = np.exp(forward[:, 1] + backward[:, 1])
        pair_log_probs = (
            forward[next_rows - 1, :, None]
            + model.moves
            + (emissions + backward)[next_rows, None, :]
        )
        expected = np.concatenate(
            [
                marginals @ features,
                [marginals.sum()],
                np.exp(pair_log_probs).sum(0).ravel(),
            ]
        )
        loss = (
            log_partition.sum() - observed @ params + l2_penalty / 2 * params @ params
        )
        return loss, expected - observed + l2_penalty * params

    return _unpack_params(
        minimise_bfgs(loss_and_gradient, len(observed), tolerance=1e-6)
    )


def _unpack_params(params: np.ndarray) -> ChainCrf:
    return ChainCrf(params[:-5], params[-5], params[-4:].reshape(2, 2))


def _rows_by_step(bounds: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, skipping the first position."""
    positions = np.arange(bounds[-1]) - bounds[bounds_to_group_ids(bounds)]
    return np.split(
        np.argsort(positions, kind="stable"),
        sizes_to_bounds(np.bincount(positions))[1:-1],
    )[1:]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-space forward and backward scores. Only forward includes the row's own emission."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for rows in steps:
        path_scores = forward[rows - 1, :, None] + transitions
        forward[rows] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for rows in reversed(steps):
        path_scores = (emissions[rows] + backward[rows])[:, None, :] + transitions
        backward[rows - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    return forward, backward
