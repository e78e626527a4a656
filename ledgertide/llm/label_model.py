"""Estimate the accuracy of rules that vote on documents, without ground-truth labels.

Each document is good or bad. Rules are conditionally independent given that class, and each has a separate
accuracy on good and bad documents (Dawid and Skene, 1979). Abstentions carry no information.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: rules rarely reject a good document, and each misses half of the bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.5}
# Prior strength as a fraction of the corpus. It preserves the meaning of the classes when one is absent.
_PRIOR_WEIGHT = 0.02
_MIN_PRIOR_DOCUMENTS = 5
# Initialize so that two BAD votes outweigh the other rules, and every type of low-quality document starts as bad.
_INITIAL_ACCURACY = {GOOD: 0.98, BAD: 0.4}
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        least_on_good: float = 0,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the document count of each vote pattern.

        `least_on_good` is a lower bound on each rule's accuracy on good documents. Without it, a corpus with
        several types of low-quality documents can be fitted as one of those types versus everything else.
        """
        model = cls(
            _PRIOR_GOOD_SHARE,
            {
                label: [accuracy] * n_rules
                for label, accuracy in _INITIAL_ACCURACY.items()
            },
        )
        sorted_counts = sorted(pattern_counts.items())
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._improved(sorted_counts, least_on_good)
            if math.dist(previous._parameters(), model._parameters()) < 1e-7:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule, log_ratios in enumerate(self._evidence()):
            vote = votes[rule]
            log_odds += (
                F.when(vote == GOOD, log_ratios[GOOD])
                .when(vote == BAD, log_ratios[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def _improved(
        self,
        pattern_counts: Sequence[tuple[tuple[int, ...], int]],
        least_on_good: float,
    ) -> "LabelModel":
        log_ratios = self._evidence()
        n_docs = sum(count for _, count in pattern_counts)
        pseudocount = max(_MIN_PRIOR_DOCUMENTS, _PRIOR_WEIGHT * n_docs)
        n_votes = {label: [pseudocount] * len(log_ratios) for label in _PRIOR_ACCURACY}
        n_correct = {
            label: [pseudocount * accuracy] * len(log_ratios)
            for label, accuracy in _PRIOR_ACCURACY.items()
        }
        total_good = pseudocount * _PRIOR_GOOD_SHARE
        for votes, count in pattern_counts:
            log_odds = self._prior_log_odds() + sum(
                log_ratios[rule][vote] for rule, vote in enumerate(votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            total_good += expected_good
            for label, expected_count in (
                (GOOD, expected_good),
                (BAD, count - expected_good),
            ):
                for rule, vote in enumerate(votes):
                    n_votes[label][rule] += expected_count * (vote != ABSTAIN)
                    n_correct[label][rule] += expected_count * (vote == label)
        accuracies = {
            label: [
                hits / n
                for hits, n in zip(n_correct[label], n_votes[label], strict=True)
            ]
            for label in n_votes
        }
        accuracies[GOOD] = [
            max(least_on_good, accuracy) for accuracy in accuracies[GOOD]
        ]
        return LabelModel(total_good / (n_docs + pseudocount), accuracies)

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for each possible vote."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracies[GOOD], self.accuracies[BAD], strict=True
            )
        ]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> list[float]:
        return [self.good_share, *self.accuracies[GOOD], *self.accuracies[BAD]]
