"""Check documents against quality thresholds, compiled into one projection of built-in functions.

The metrics follow Rae et al., "Scaling language models" (2021), appendix A.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stopwise.llm.columns import WORD, let, whole_text, with_fields, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se un una y
""".split()

# Ratios available to rules, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or one of the ``RATIOS``, for texts of ``from_words``+ words."""

    measure: str
    least: float = 0
    most: float = float("inf")
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Return whether the counts violate the rule. Ratios with a zero denominator are 0."""
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = counts[numerator] / greatest(counts[denominator], lit(1))
        else:
            value = counts[self.measure]
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.least, self.most
        )


RULES = (
    Rule("n_words", most=100_000),
    Rule("mean_word_length", least=2.5, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.03, from_words=50),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9, from_words=50),
    Rule("ellipsis_line_ratio", most=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add text counts and rule results to each document, without a shuffle or UDF.

    Words are split on ASCII whitespace, and blank lines are ignored. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (duplicates of an earlier line), ``n_repeat_words`` (words covered by a repeated 5-gram),
    ``n_stop_words``, ``n_lines``, ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Regardless of ``rules``, ``base_failed`` is true if a text has fewer than ten words or more than
    20% repeated words. ``failed_rules`` lists the metrics of the violated rules, and ``kept`` is
    true if the text passes both the base check and all rules.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Bounds are inclusive.
    Rows are evaluated independently on their full text, including duplicates and null ids, and
    empty input returns no rows. Other columns are preserved unless an output column has the same
    name.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def evaluate_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        n_repeats = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        violations = [when(rule.is_broken(counts), rule.measure) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        result = counts.withField("base_failed", base_failed).withField(
            "failed_rules", failed_rules
        )
        return result.withField("kept", ~base_failed & (size(failed_rules) == 0))

    counts = let(whole_text(), lambda text: _compute_text_counts(text, stop_word_forms))
    return with_fields(docs, let(counts, evaluate_rules))


def _compute_text_counts(text: Column, stop_words: list[str]) -> Column:
    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return right(line, lit(8)).rlike(r"(\.\.\.|…)\s*$")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is packed into an integer with its hash in the high bits and its position in the
    low bits. Sorting these finds the few candidate duplicates, and only those are built as strings
    and compared.
    """

    def hash_ngram(start: Column) -> Column:
        return (
            shiftleft(xxhash64(*(words[start + k] for k in range(REPEAT_WINDOW))), 31)
            + start
        )

    def extract_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(ngram.alias("window"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        covered_counts = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(covered_counts, lit(0), lambda total, count: total + count)

    last_start = size(words) - REPEAT_WINDOW
    keys = transform(sequence(lit(0), last_start), hash_ngram)
    candidates = _find_duplicate_items(keys, lambda key: shiftright(key, 31))
    duplicates = _find_duplicate_items(
        transform(candidates, extract_ngram), lambda candidate: candidate["window"]
    )
    return when(
        last_start >= 0, let(sort_array(duplicates["at"]), count_covered_words)
    ).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Sorting the items must order them by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
