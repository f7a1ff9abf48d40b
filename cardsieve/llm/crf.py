"""A batched linear-chain conditional random field (CRF).

Emission scores have shape (step, tag, sequence) and tags have shape (step, sequence). A path's score is the sum of
its emission scores and of `transitions[a, b]` for each tag `b` that follows a tag `a`. Tag 0 is the background.
"""

from __future__ import annotations

import numpy as np


def decode_best_paths(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence.

    Viterbi decoding is skipped when the background tag leads at every step by more than the maximum transition
    gain, since the all-background path is then provably optimal.
    """
    gains = transitions - transitions[0, 0]
    max_gains = np.maximum(gains.max(axis=0), 0) + np.maximum(gains[:, 0], 0)
    needs_decoding = np.zeros(emissions.shape[2], bool)
    for tag in range(1, len(transitions)):
        needs_decoding |= (emissions[:, tag] - emissions[:, 0]).max(axis=0) + max_gains[
            tag
        ] > 0
    tags = np.zeros(emissions[:, 0].shape, np.uint8)
    if needs_decoding.any():
        tags[:, needs_decoding] = viterbi(
            np.ascontiguousarray(emissions[:, :, needs_decoding]), transitions
        )
    return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    best_scores = emissions.copy()
    for step in range(1, len(emissions)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty(emissions[:, 0].shape, np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for step in reversed(range(len(emissions) - 1)):
        tags[step] = (best_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def compute_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Return the loss for the true `tags` and its gradients with respect to `emissions` and `transitions`.

    The loss is the path's negative log-likelihood plus a per-step cross-entropy. The second term makes the
    emissions meaningful without the transitions, which speeds up both training and `decode_best_paths`.
    """
    one_hot = np.eye(len(transitions), dtype=emissions.dtype)[tags].mT
    # Clip low scores: smaller weights are negligible, and their products would be subnormal floats, which are slow.
    shifted = np.maximum(emissions - emissions.max(axis=1, keepdims=True), -20)
    weights = np.exp(shifted)
    transition_weights = np.exp(transitions)

    # Forward-backward algorithm, rescaled at every step to prevent overflow.
    forward = weights.copy()
    backward = np.ones_like(weights)
    scales = np.empty_like(weights[:, :1])
    for step in range(len(emissions)):
        if step:
            forward[step] *= transition_weights.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    weighted_backward = weights / scales
    for step in reversed(range(1, len(emissions))):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = transition_weights @ weighted_backward[step]

    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = transition_weights * (
        forward[:-1] @ weighted_backward[1:].mT
    ).sum(axis=0)
    normalizers = weights.sum(axis=1, keepdims=True)
    loss = (
        np.log(scales * normalizers).sum()
        - 2 * (one_hot * shifted).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        float(loss),
        forward * backward + weights / normalizers - 2 * one_hot,
        expected_counts - observed_counts,
    )
