"""Quality filtering by weak supervision, with rule weights learned from agreement between rules.

Each rule labels a document good or bad, or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and on bad documents without ground-truth labels (Dawid and Skene,
"Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979). A document is
then classified by its posterior probability of being good, so no single noisy rule can veto it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one row per distinct vote pattern, so at most 3**MAX_RULES rows.
MAX_RULES = 12

# Priors and their weight as a document pseudo-count. They assume that most documents are good, and
# that a rule rarely flags a good document and detects only one kind of bad document.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.35
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates. ``bad`` takes precedence; if neither is true, the rule abstains."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """The rule's vote for each row: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# These rules use the columns added by ``with_text_statistics``. The constant offsets make them
# abstain on texts that are too short to classify.
RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words + 3"),
    Rule(
        "letters", "n_letters > 0.9 * word_chars", "n_letters < 0.8 * word_chars - 20"
    ),
    Rule(
        "capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters + 10"
    ),
    Rule(
        "plain_words",
        "n_plain_words > 0.85 * n_words",
        "n_plain_words < 0.7 * n_words - 2",
    ),
    Rule(
        "function_words",
        "n_short_words > 0.15 * n_words",
        "n_short_words < 0.1 * n_words - 2",
    ),
    Rule(
        "sentences",
        "n_sentence_ends > n_words / 40",
        "n_sentence_ends < n_words / 100 - 0.5",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines < 0.1 * n_lines - 0.2",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < n_words / 20 - 1",
        "n_repeat_words > n_words / 5",
    ),
    Rule(
        "doubled_words",
        "n_doubled_words < n_words / 20",
        "n_doubled_words > n_words / 5 + 1",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words) - 1",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The good-class prior and each rule's per-class accuracy when it does not abstain."""

    rules: Sequence[Rule]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def judge(self, df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add ``quality_probability``, ``kept`` and ``objections`` (names of rules voting ``BAD``).

        Existing columns with those names are replaced. ``min_probability`` is inclusive. If all
        rules abstain, as they do on nulls, the probability is the good-class prior. Duplicate rows
        get the same result, and empty input stays empty. Of the default rules, only ``length``
        flags an empty text, so a minimum length must be enforced separately.
        """
        log_odds = F.lit(self._prior_log_odds)
        for rule, weights in zip(self.rules, self._vote_weights.tolist()):
            log_odds += F.lit(weights)[rule.vote - BAD]
        probability = 1 / (1 + F.exp(-log_odds))
        failed_rules = F.array(
            *(F.when(rule.vote == BAD, rule.name) for rule in self.rules)
        )
        return df.withColumns(
            {
                "kept": probability >= min_probability,
                "quality_probability": probability,
                "objections": F.array_join(failed_rules, ","),
            }
        )

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of a vote matrix."""
        evidence = self._vote_weights[np.arange(len(self.rules)), votes - BAD].sum(
            axis=1
        )
        return 1 / (1 + np.exp(-self._prior_log_odds - evidence))

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _vote_weights(self) -> np.ndarray:
        """Each rule's log-likelihood ratios (good to bad) for ``BAD``, ``ABSTAIN`` and ``GOOD``."""
        bad_vote_weights = np.log((1 - self.on_good) / self.on_bad)
        good_vote_weights = np.log(self.on_good / (1 - self.on_bad))
        return np.column_stack(
            [bad_vote_weights, np.zeros(len(self.rules)), good_vote_weights]
        )


def fit_label_model(df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, including duplicates.

    EM needs only the count of each vote pattern, which takes a single aggregation. For empty input,
    the model falls back to the priors.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_df = df.select(
        *(rule.vote.alias(f"vote_{index}") for index, rule in enumerate(rules))
    )
    pattern_counts = votes_df.groupBy(*votes_df.columns).count().toArrow()
    patterns = pattern_counts.sort_by(
        [(name, "ascending") for name in votes_df.columns]
    )
    votes = np.column_stack([patterns[name].to_numpy() for name in votes_df.columns])
    return _maximise_likelihood(rules, votes, patterns["count"].to_numpy())


def _maximise_likelihood(
    rules: Sequence[Rule],
    votes: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 1000,
) -> LabelModel:
    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    def run_m_step(good: np.ndarray, bad: np.ndarray) -> LabelModel:
        sensitivity = estimate_rate(
            good @ (votes == GOOD), good @ (votes != ABSTAIN), _PRIOR_ON_GOOD
        )
        specificity = estimate_rate(
            bad @ (votes == BAD), bad @ (votes != ABSTAIN), _PRIOR_ON_BAD
        )
        good_prior = estimate_rate(
            good.sum(), good.sum() + bad.sum(), _PRIOR_GOOD_SHARE
        )
        # Constrain each rule to be no worse than chance, otherwise the two classes could swap.
        return LabelModel(
            rules,
            float(good_prior),
            sensitivity,
            np.maximum(specificity, 1 - sensitivity),
        )

    model = run_m_step(np.zeros(len(counts)), np.zeros(len(counts)))
    posteriors = model.probabilities(votes)
    for _ in range(max_iterations):
        model = run_m_step(counts * posteriors, counts * (1 - posteriors))
        previous_posteriors = posteriors
        posteriors = model.probabilities(votes)
        if np.allclose(previous_posteriors, posteriors, rtol=0, atol=1e-9):
            break
    return model
