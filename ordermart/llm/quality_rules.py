"""Score document quality with heuristic rules whose accuracies are learned without labels.

Each rule votes good, votes bad or abstains. Assuming the votes are independent given the true quality,
expectation-maximisation estimates each rule's accuracy from their agreement (Dawid and Skene, 1979).
Documents are then filtered on their posterior probability of being good, so a single bad vote from a
weak rule does not reject one. All per-document steps use built-in Spark expressions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import alias_columns
from ordermart.llm.documents import select_id_and_text, row_key, exclude_rows
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted on the counts of distinct vote patterns, of which there are at most 3 ** rules.
MAX_RULES = 12

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A labelling rule defined by SQL predicates on `text_statistics` columns. Abstains if neither is true."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column, abstaining on texts with no words."""
        abstain_if_empty = F.when(F.col("n_words") == 0, ABSTAIN)
        return (
            abstain_if_empty.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# Intended for prose in writing systems that separate words with spaces.
PROSE_RULES = (
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words >= 0.85 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_short_words < 0.08 * n_words",
        good="n_short_words >= 0.15 * n_words",
    ),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters >= 0.9 * word_chars",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * n_letters"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """A label model parameterised by the fraction of good documents and the accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    # Initial estimate and its pseudo-count in documents, which smooths rules that rarely vote.
    PRIOR, PRIOR_DOCUMENTS = 0.8, 10

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        num_rules: int,
        max_iterations: int = 500,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the document count of each vote pattern."""
        model = cls(cls.PRIOR, (cls.PRIOR,) * num_rules)
        for _ in range(max_iterations):
            previous = model
            model = model._improved(sorted(pattern_counts.items()))
            if (
                math.dist(
                    (previous.good_share, *previous.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < 1e-9
            ):
                break
        return model

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the posterior log-odds that a document is good. Votes may be integers or columns."""
        weighted_votes = (
            vote * _logit(accuracy)
            for vote, accuracy in zip(votes, self.accuracies, strict=True)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> "LabelModel":
        posteriors = [
            (votes, count, 1 / (1 + math.exp(-self.log_odds(votes))))
            for votes, count in pattern_counts
        ]

        def estimate_accuracy(rule_index: int) -> float:
            correctness = [
                (count, p_good if votes[rule_index] == GOOD else 1 - p_good)
                for votes, count, p_good in posteriors
                if votes[rule_index]
            ]
            # Clamp at 0.5 so that a rule no better than chance is ignored rather than inverted.
            return max(0.5, self._smoothed_mean(correctness))

        good_share = self._smoothed_mean(
            [(count, p_good) for _, count, p_good in posteriors]
        )
        return LabelModel(
            good_share, tuple(map(estimate_accuracy, range(len(self.accuracies))))
        )

    def _smoothed_mean(self, weighted_values: Sequence[tuple[int, float]]) -> float:
        total = (
            sum(count * value for count, value in weighted_values)
            + self.PRIOR * self.PRIOR_DOCUMENTS
        )
        return total / (
            sum(count for count, _ in weighted_values) + self.PRIOR_DOCUMENTS
        )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's `text_statistics` plus `votes`, `quality_probability`, `base_failed` and `kept`.

    `base_failed` flags texts with fewer than `min_words` words (null and empty texts have none) or more
    than `max_repeat_percent` of their words in repeated trigrams. Other texts are kept if their probability
    is at least `min_probability`. Rows with null or duplicate ids are each evaluated on their own text.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    votes = F.struct(*alias_columns({rule.name: rule.vote() for rule in rules}))
    votes_df = materialize(text_statistics(documents), "text-statistics").withColumn(
        "votes", votes
    )
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in votes_df.groupBy("votes").count().collect()
    }
    log_odds = LabelModel.fit(pattern_counts, len(rules)).log_odds(
        [F.col("votes")[rule.name] for rule in rules]
    )

    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    scored_df = votes_df.withColumns(
        {"quality_probability": 1 / (1 + F.exp(-log_odds)), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def drop_low_quality(documents: DataFrame, **options: object) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with the given options, preserving all columns."""
    return exclude_rows(
        documents, evaluate_quality(documents, **options).filter(~F.col("kept"))
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `row_key` and full-text counts for each row. Words are split on ASCII whitespace.

    `n_lines` counts non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words`
    counts words in any trigram that occurs more than once in the text. A plain word consists of letters with
    ordinary punctuation. A short word has up to three lowercase letters, like most function words.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    split_exprs = {
        "words": F.regexp_extract_all(text, F.lit(r"\S+"), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
    }
    tokenized_df = select_id_and_text(documents).select(
        "*", with_optimizer_barrier(split_exprs)
    )
    tokenized_df = tokenized_df.withColumn("hashes", _sorted_ngram_hashes(words))
    tokenized_df = tokenized_df.select(
        "*",
        with_optimizer_barrier(
            {"phrases": _candidate_duplicate_ngrams(words, F.col("hashes"))}
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("phrases")),
        "n_letters": F.length(text) - F.regexp_count(text, F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_plain_words": _count_matching_words(
            text, r"""["'(“‘«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[")”»]?[.,;:!?]?[")”»]?"""
        ),
        "n_short_words": _count_matching_words(text, r"[\p{Ll}\p{Lo}]{1,3}+[.,]?"),
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    return tokenized_df.select(
        "doc_id", row_key().alias("row_key"), *alias_columns(long_counts)
    )


def _count_matching_words(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(rf"(?:^|\s){pattern}(?!\S)"))


def _sorted_ngram_hashes(words: Column) -> Column:
    """Return sorted longs that pack each n-gram's hash in the high 32 bits and its start index in the low 32."""

    def pack_ngram(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, _REPEAT_WINDOW))
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32).bitwiseOR(start)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.sort_array(F.transform(first_words, pack_ngram))


def _candidate_duplicate_ngrams(words: Column, hashes: Column) -> Column:
    """Return the text and start index of each n-gram whose hash is not unique, sorted by text."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        text = F.array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    return F.sort_array(
        F.transform(
            _filter_adjacent_duplicates(
                hashes, lambda packed: F.shiftright(packed, 32)
            ),
            unpack_ngram,
        )
    )


def _count_words_in_repeats(ngrams: Column) -> Column:
    def get_word_positions(ngram: Column) -> Column:
        return F.array(*(ngram.start + offset for offset in range(_REPEAT_WINDOW)))

    duplicate_ngrams = _filter_adjacent_duplicates(ngrams, lambda ngram: ngram.text)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_ngrams, get_word_positions)))
    )


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items of a sorted array that have the same key as an adjacent item."""
    return F.filter(
        items,
        lambda item, i: key(item).isin(
            key(F.get(items, i - 1)), key(F.get(items, i + 1))
        ),
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
