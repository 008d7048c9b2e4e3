"""Estimate labeler accuracy from votes alone, without ground truth (Dawid and Skene, 1979).

Each item belongs to one latent class, and labelers are conditionally independent given that class.
The first class is positive and all others are negative. Labelers with correlated NO votes form a
*family*, which gets its own class. This keeps their agreement from being counted as independent
evidence, and keeps an item of a rare negative class from being scored as positive just because it
passes the labelers that detect a common one.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from placeloom.functions.sql import literal

YES, ABSTAIN, NO = 1, 0, -1

MAX_LABELERS = 12
PRIOR_VOTES = 20
# Priors: a labeler's NO rate on another family's class, and its coverage (how often it does not abstain).
STRAY_OBJECTIONS, TURNOUT = 0.1, 1 / 3
_MAX_ROUNDS, _TOLERANCE = 2000, 1e-10


class LabelerAccuracy(NamedTuple):
    """A labeler's accuracy on positive items (sensitivity) and negative items (specificity), excluding abstentions."""

    on_yes: float
    on_no: float


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A Dawid-Skene model over the labelers named in `voters`.

    `shares` holds class priors by (kind, class), `turnout` holds coverage by (kind, class, labeler),
    and `assent` holds the YES rate, excluding abstentions, by (class, labeler).
    """

    voters: tuple[str, ...]
    kinds: tuple[str | None, ...]
    shares: np.ndarray
    turnout: np.ndarray
    assent: np.ndarray

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        labelers: Sequence[str],
        prior_accuracy: LabelerAccuracy,
        assumed_share: float,
        families: Sequence[Collection[str]] = (),
        kinds: Sequence[str] = (),
    ) -> "LabelModel":
        """Fit the model to the `votes` array column using expectation-maximization (EM).

        EM only needs the count of each distinct vote pattern, which is aggregated in Spark. There are
        at most 3 ** `MAX_LABELERS` patterns per kind, regardless of row count. `prior_accuracy` and
        `assumed_share` (the prior positive rate) initialize the model and carry the weight of
        `PRIOR_VOTES` items per class, so they dominate when data is sparse. Labelers are constrained
        to be no worse than chance.

        Without `kinds`, abstentions are uninformative. With `kinds`, the input needs a `kind` column,
        and each kind gets its own positive rate and its own labeler abstention rates on positive and
        negative items.
        """
        if len(labelers) > MAX_LABELERS:
            raise ValueError(f"at most {MAX_LABELERS} voters are supported")
        families, kind_names = families or [labelers], tuple(kinds) or (None,)
        no_rates = [
            [
                prior_accuracy.on_no if name in family else STRAY_OBJECTIONS
                for name in labelers
            ]
            for family in families
        ]
        class_priors = np.tile(
            [assumed_share, *[(1 - assumed_share) / len(families)] * len(families)],
            (len(kind_names), 1),
        )
        yes_rates = np.vstack(
            [np.full(len(labelers), prior_accuracy.on_yes), 1 - np.array(no_rates)]
        )
        model = prior = cls(
            tuple(labelers),
            kind_names,
            class_priors,
            np.full((len(kind_names), *yes_rates.shape), TURNOUT),
            yes_rates,
        )

        patterns = sorted(
            votes_df.groupBy("votes", *["kind"] * bool(kinds)).count().collect()
        )
        votes = np.array([row["votes"] for row in patterns], int).reshape(
            len(patterns), len(labelers)
        )
        kind_ids = np.array(
            [kind_names.index(row["kind"]) if kinds else 0 for row in patterns], int
        )
        counts = (
            np.eye(len(kind_names))[kind_ids]
            * np.array([row["count"] for row in patterns])[:, None]
        )
        posterior = np.inf
        for _ in range(_MAX_ROUNDS):
            joint = np.exp(model._log_joint(kind_ids, votes))
            prev_posterior = posterior
            posterior = joint / joint.sum(axis=1, keepdims=True)
            if np.all(np.abs(posterior - prev_posterior) <= _TOLERANCE):
                break
            model = prior._updated(counts, posterior, votes)
            model = model if kinds else replace(model, turnout=prior.turnout)
        return model

    @property
    def yes_share(self) -> float:
        return float(self.shares[:, 0].mean())

    @property
    def accuracies(self) -> dict[str, LabelerAccuracy]:
        specificity = 1 - np.average(
            self.assent[1:], axis=0, weights=self.shares[:, 1:].mean(axis=0)
        )
        return dict(
            zip(
                self.voters,
                map(LabelerAccuracy, self.assent[0].tolist(), specificity.tolist()),
            )
        )

    def log_odds(self, votes: Sequence[int], kind: str | None = None) -> float:
        """Return the posterior log-odds of the positive class."""
        (log_joint,) = self._log_joint(
            np.array([self.kinds.index(kind)]), np.array([votes])
        )
        return float(log_joint[0] - np.logaddexp.reduce(log_joint[1:]))

    def probability(self, votes_column: str, kind: str | None = None) -> Column:
        """Return the posterior probability of the positive class, given a column of vote arrays."""
        log_priors = np.log(self.shares[self.kinds.index(kind)])
        log_probs = self._log_chances()[self.kinds.index(kind)]

        def build_odds_sql(class_id: int) -> str:
            log_ratios = (
                ", ".join(map(literal, by_vote))
                for by_vote in (log_probs[class_id] - log_probs[0]).tolist()
            )
            terms = (
                f"array({by_vote})[{votes_column}[{i}] - {NO}]"
                for i, by_vote in enumerate(log_ratios)
            )
            return f"exp({' + '.join([literal(float(log_priors[class_id] - log_priors[0])), *terms])})"

        return expr(
            f"1 / (1 + {' + '.join(map(build_odds_sql, range(1, len(log_priors))))})"
        )

    def _log_chances(self) -> np.ndarray:
        """Return vote log-probabilities indexed by (kind, class, labeler, vote), in NO, ABSTAIN, YES order."""
        return np.log(
            np.stack(
                [
                    self.turnout * (1 - self.assent),
                    1 - self.turnout,
                    self.turnout * self.assent,
                ],
                -1,
            )
        )

    def _log_joint(self, kind: np.ndarray, votes: np.ndarray) -> np.ndarray:
        log_probs = self._log_chances()[
            kind[:, None], :, np.arange(len(self.voters)), votes - NO
        ]
        return np.log(self.shares[kind]) + log_probs.sum(axis=1)

    def _updated(
        self, counts: np.ndarray, posterior: np.ndarray, votes: np.ndarray
    ) -> "LabelModel":
        """Run the M-step with this model as the prior. `counts` is indexed by (pattern, kind)."""
        n_items = counts.T @ posterior
        n_voted, n_yes = (
            np.einsum("pk,pc,pv->kcv", counts, posterior, mask)
            for mask in (votes != 0, votes == YES)
        )
        class_counts = n_items + PRIOR_VOTES * len(self.assent) * self.shares
        yes_rates = (n_yes.sum(axis=0) + PRIOR_VOTES * self.assent) / (
            n_voted.sum(axis=0) + PRIOR_VOTES
        )
        return replace(
            self,
            shares=class_counts / class_counts.sum(axis=1, keepdims=True),
            assent=np.minimum(yes_rates, yes_rates[0]),
            turnout=(n_voted + PRIOR_VOTES * self.turnout)
            / (n_items[..., None] + PRIOR_VOTES),
        )
