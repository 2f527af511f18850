"""Counts and ratios that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.llm.expressions import (
    bind_once,
    count_characters,
    ratio_or_zero,
    split_words,
)

REPEAT_WINDOW = 8
SYMBOLS = r"#*$%\&|<>"


def _count_duplicates(values: Column) -> Column:
    return bind_once(
        values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound))
    )


def _window_hashes(hashes: Column) -> Column:
    return F.transform(
        hashes, lambda _, at: F.xxhash64(F.slice(hashes, at + 1, REPEAT_WINDOW))
    )


def _count_repeated_window_words(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(text.alias("text"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window.text.isin(
                F.get(windows, at - 1).text, F.get(windows, at + 1).text
            )

        return F.sort_array(F.filter(windows, has_twin).start)

    def covered(starts: Column) -> Column:
        def newly_covered(start: Column, at: Column) -> Column:
            return F.least(start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, newly_covered), F.lit(0), lambda a, b: a + b
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return bind_once(
        bind_once(F.sort_array(F.transform(starts, window_at)), repeated_starts),
        covered,
    )


def text_counts(text: Column) -> Column:
    """A struct of long counts for a text that is not null.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    words inside any 8-word window that occurs twice or more, its first occurrence included.
    """

    def counts(words: Column, hashes: Column, lines: Column, marks: Column) -> Column:
        # Hashes show cheaply that most texts repeat nothing; the others are compared as text.
        repeats = (
            F.when(F.size(words) <= REPEAT_WINDOW, 0)
            .when(_count_duplicates(_window_hashes(hashes)) == 0, 0)
            .otherwise(_count_repeated_window_words(words))
        )
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_characters(marks, SYMBOLS),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": repeats,
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_capitals": count_characters(marks, r"\p{Lu}"),
            "n_digits": count_characters(marks, r"\p{Nd}"),
            "n_punctuation": count_characters(marks, r"\p{P}\p{S}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def parts(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
            F.regexp_replace(text, r"[\p{Ll}\x20]+", "").alias("marks"),
        )

    return bind_once(
        bind_once(split_words(text), parts),
        lambda p: counts(p.words, p.hashes, p.lines, p.marks),
    )


def text_features(counts: Column) -> Column:
    """A struct of the doubles that quality models read, from the struct of ``text_counts``."""
    fields = {
        "n_words": counts.n_words,
        "mean_word_length": ratio_or_zero(counts.word_chars, counts.n_words),
        "words_per_line": ratio_or_zero(counts.n_words, counts.n_lines),
        "symbols_per_word": ratio_or_zero(counts.n_symbols, counts.n_words),
        "duplicate_line_share": ratio_or_zero(counts.n_dup_lines, counts.n_lines),
        "repeated_word_share": ratio_or_zero(counts.n_repeat_words, counts.n_words),
        # Unlike the plain share of distinct words, this hardly falls as a text grows.
        "word_variety": ratio_or_zero(
            F.log1p(counts.n_distinct_words), F.log1p(counts.n_words)
        ),
        "capital_share": ratio_or_zero(counts.n_capitals, counts.word_chars),
        "digit_share": ratio_or_zero(counts.n_digits, counts.word_chars),
        "punctuation_share": ratio_or_zero(counts.n_punctuation, counts.word_chars),
    }
    return F.struct(
        *(value.cast("double").alias(name) for name, value in fields.items())
    )
