"""Aggregate noisy labels without ground truth, using Dawid-Skene (1979) expectation-maximization (EM)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = range(3)

# Prior pseudocounts, indexed by true class and vote. They assume that a labeller is better than chance, which
# prevents label switching and defines the rates of votes never observed. The data alone can do neither.
_VOTE_PSEUDOCOUNTS = np.array([[1.0, 0.2, 0.5], [0.05, 1.0, 0.5]])
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LabelModel:
    """Class `priors` for `BAD` and `GOOD`, and confusion matrices (`rates`) indexed by labeller, true class and vote."""

    priors: np.ndarray
    rates: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of `GOOD` for each row of votes, assuming conditionally independent labellers."""
        log_joint = np.log(self.priors) + np.log(self.rates)[
            np.arange(votes.shape[1]), :, votes
        ].sum(axis=1)
        return np.exp(
            log_joint[:, GOOD] - np.logaddexp(log_joint[:, BAD], log_joint[:, GOOD])
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_probs = self.priors[:, None] * self.rates[:, :, :ABSTAIN]
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts, initializing EM with a soft majority vote."""
    one_hot_votes = np.eye(3)[patterns]
    prob_good = (one_hot_votes[:, :, GOOD].sum(axis=1) + 0.005) / (
        one_hot_votes[:, :, :ABSTAIN].sum(axis=(1, 2)) + 0.01
    )
    for _ in range(_MAX_ITERATIONS):
        expected_counts = np.stack([1 - prob_good, prob_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->lcv", expected_counts, one_hot_votes)
            + _VOTE_PSEUDOCOUNTS
        )
        class_counts = expected_counts.sum(axis=1) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_prob_good = prob_good
        prob_good = model.posteriors(patterns)
        if np.abs(prob_good - prev_prob_good).max(initial=0) < _TOLERANCE:
            break
    return model
