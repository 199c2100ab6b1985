"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule labels a text good or bad, or abstains. Expectation-maximization (EM) estimates each
rule's accuracy from agreement between the rules alone, and a text is kept if it is likely good.
A single failed rule therefore does not drop a text that the other rules label good.

Text signals are computed once with built-in expressions. Spark counts the texts per vote pattern
(there are at most ``3 ** n_rules`` patterns), and the model is fitted on those counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text, row_as_struct
from courtform.llm.signals import text_signals
from courtform.session import snapshot

MAX_RULES = 12

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20

# Clamp accuracies so that no rule is worse than chance or strong enough to decide on its own.
ACCURACY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL predicates on text signals; abstains if neither holds."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good or 0 to abstain."""
        return (
            F.when(F.expr(self.bad_if), -1).when(F.expr(self.good_if), 1).otherwise(0)
        )


RULES = (
    Rule(
        "symbols",
        bad_if="n_symbols > 0.1 * n_words",
        good_if="n_symbols < 0.01 * n_words",
    ),
    Rule("capitals", bad_if="n_capitals > 0.4 * n_letters"),
    Rule("duplicate_lines", bad_if="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad_if="n_repeat_words > 0.2 * n_words"),
    Rule("vocabulary", bad_if="n_distinct_words < 2 * sqrt(n_words)"),
    Rule("word_length", bad_if="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "letters",
        bad_if="n_letters < 0.8 * word_chars",
        good_if="n_letters > 0.9 * word_chars",
    ),
    Rule(
        "function_words",
        bad_if="n_short_words - n_symbols < 0.05 * n_words",
        good_if="n_short_words - n_symbols BETWEEN 0.15 * n_words AND 0.6 * n_words",
    ),
    Rule(
        "sentences",
        bad_if="n_sentence_lines < 0.12 * n_lines",
        good_if="n_sentence_lines > 0.7 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple, int],
        n_rules: int,
        max_iter: int = 200,
        tolerance: float = 1e-7,
    ) -> "LabelModel":
        """Fit the model with EM, given the number of texts per vote pattern."""
        model = cls(0.5, (PRIOR_ACCURACY,) * n_rules)
        for _ in range(max_iter):
            prev_model = model
            model = model._refitted(sorted(pattern_counts.items()))
            if math.dist(prev_model._log_odds(), model._log_odds()) < tolerance:
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        prior, *weights = self._log_odds()
        log_odds = sum(
            (votes[i] * weight for i, weight in enumerate(weights)), F.lit(prior)
        )
        return 1 / (1 + F.exp(-log_odds))

    def _log_odds(self) -> list[float]:
        return [math.log(p / (1 - p)) for p in (self.good_share, *self.accuracies)]

    def _refitted(self, pattern_counts: Sequence[tuple[tuple, int]]) -> "LabelModel":
        """Run one EM step: compute each vote pattern's posterior and re-estimate the parameters."""
        prior, *weights = self._log_odds()
        n_correct = [PRIOR_ACCURACY * PRIOR_VOTES] * len(weights)
        n_votes = [PRIOR_VOTES] * len(weights)
        n_good, n_texts = PRIOR_VOTES / 2, PRIOR_VOTES
        for votes, count in pattern_counts:
            p_good = 1 / (1 + math.exp(-prior - math.sumprod(votes, weights)))
            n_good = n_good + count * p_good
            n_texts = n_texts + count
            for i, vote in enumerate(votes):
                if vote:
                    n_correct[i] += count * (p_good if vote > 0 else 1 - p_good)
                    n_votes[i] += count
        lower, upper = ACCURACY_RANGE
        accuracies = (
            min(upper, max(lower, correct / total))
            for correct, total in zip(n_correct, n_votes)
        )
        return LabelModel(n_good / n_texts, tuple(accuracies))


@dataclass(frozen=True)
class QualityRules:
    """Keeps texts that pass the base checks and have a posterior of at least ``threshold``.

    A text fails the base checks if it has fewer than ``min_words``, or over ``max_repeat_percent``
    of its words in repeated passages. Null and empty texts have no words and are always dropped.
    """

    rules: Sequence[Rule] = RULES
    threshold: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def __post_init__(self):
        if not 1 <= len(self.rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")

    def judge(
        self, docs: DataFrame, keep_cols: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``keep_cols``, signals, ``votes``, ``base_failed``, ``posterior`` and
        ``kept``. Rule accuracies are fitted on all of ``docs``, including duplicates.
        """
        votes_df = snapshot(self.vote(docs, keep_cols))
        scored = votes_df.withColumn(
            "posterior", self.fit(votes_df).posterior(F.col("votes"))
        )
        is_likely_good = F.col("posterior") >= self.threshold
        return scored.withColumn("kept", ~F.col("base_failed") & is_likely_good)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`judge` marks as ``kept``, unchanged."""
        return self.judge(docs, [row_as_struct()]).filter("kept").select("row.*")

    def vote(
        self, docs: DataFrame, keep_cols: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``keep_cols``, signals, per-rule ``votes`` and ``base_failed``."""
        signals = docs.select(*keep_cols, F.inline(F.array(text_signals(clean_text()))))
        n_words = F.col("n_words")
        n_repeated = F.col("n_repeat_words")
        failed = (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )
        votes = F.array(*(rule.vote() for rule in self.rules))
        return signals.withColumns({"votes": votes, "base_failed": failed})

    def fit(self, votes_df: DataFrame) -> LabelModel:
        """Fit a label model on the ``votes`` of all rows."""
        pattern_counts = votes_df.groupBy("votes").count().collect()
        return LabelModel.fit(
            {tuple(votes): count for votes, count in pattern_counts}, len(self.rules)
        )
