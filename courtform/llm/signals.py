"""Text signals used by the quality rules, computed with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtform.llm.columns import WORD, let

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""(?U)(?<![.!?])[.!?。]["'”»)]?\s*+\z"""
WINDOW_WORDS = 8
SHORT_WORD_CHARACTERS = 3


def text_signals(text: Column) -> Column:
    """Return a struct of counts over an entire non-null text. All are zero for an empty text.

    - ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points;
    - ``n_symbols`` counts characters in ``#*$%&|<>``;
    - ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line;
    - ``n_repeat_words`` counts words in an eight-word window that occurs more than once;
    - ``n_distinct_words``, ``n_short_words`` (up to three characters), ``n_letters``,
      ``n_capitals`` and ``n_sentence_lines`` (lines ending in a single sentence terminator)
      describe the prose.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_short_words": _count_where(
                words, lambda word: F.length(word) <= SHORT_WORD_CHARACTERS
            ),
            "n_letters": F.length(
                F.regexp_replace(F.array_join(words, ""), r"[^\p{L}\p{M}]+", "")
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_sentence_lines": _count_where(
                lines, lambda line: line.rlike(SENTENCE_END)
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_signals(words, lines)),
    )


def _count_where(values: Column, predicate) -> Column:
    return F.size(F.filter(values, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Most texts have no duplicates, which a hash check confirms. Only the rest compare window text.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)

    def slice_window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def to_window_struct(start: Column) -> Column:
        return F.struct(
            F.array_join(slice_window(start), " ").alias("text"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(slice_window(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    dup_starts = let(
        F.sort_array(F.transform(starts, to_window_struct)), _duplicate_window_starts
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(all_distinct, 0)
        .otherwise(_count_covered_words(dup_starts))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of duplicate windows, given windows sorted by text."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = F.get(windows, index - 1)
        following = F.get(windows, index + 1)
        return (window["text"] == previous["text"]) | (
            window["text"] == following["text"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given ascending start positions."""

    def add_window(acc: Column, start: Column) -> Column:
        new_words = F.least(F.lit(WINDOW_WORDS), start - acc["last"])
        return F.struct((acc["words"] + new_words).alias("words"), start.alias("last"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(starts, initial, add_window)["words"]
