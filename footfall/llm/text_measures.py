"""Document-level text measures, implemented as built-in column expressions.

Each measure declares its dependency through its parameter name: either `text`, which must not be
null, or another measure.
"""

import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN

REPEAT_WINDOW = 5

MeasureColumns = Mapping[str, Column]


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    """Return the non-blank lines of the text."""
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def n_words(words: Column) -> Column:
    """Count the words."""
    return F.size(words)


def word_chars(words: Column) -> Column:
    """Count the code points in all words."""
    return F.length(F.concat_ws("", words))


def n_symbols(text: Column) -> Column:
    """Count the symbols that are typical of menus, tables and spam rather than prose."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def n_capitals(text: Column) -> Column:
    """Count the uppercase letters."""
    return F.length(F.regexp_replace(text, r"\P{Lu}+", ""))


def n_non_letters(text: Column) -> Column:
    """Count the code points in words that are neither letters nor combining marks."""
    return F.length(
        F.regexp_replace(text, rf"[a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]+", "")
    )


def n_lines(lines: Column) -> Column:
    """Count the non-blank lines."""
    return F.size(lines)


def n_dup_lines(lines: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def n_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated five-word windows, including the first occurrence.

    Windows are compared as strings. They are sorted only if a hash set finds duplicates, so a
    text of n words takes at most O(n log n) time.
    """

    def count_repeated_words(windows: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates, _count_covered_words(_repeated_window_starts(windows))
        ).otherwise(0)

    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.when(n_windows > 0, F.sequence(F.lit(1), n_windows))
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return _bind_once(windows, count_repeated_words)


_ARRAY_MEASURES = (words, lines)
_COUNT_MEASURES = (
    n_words,
    word_chars,
    n_symbols,
    n_capitals,
    n_non_letters,
    n_lines,
    n_dup_lines,
    n_repeat_words,
)
MEASURES = {
    measure.__name__: measure for measure in (*_ARRAY_MEASURES, *_COUNT_MEASURES)
}


def get_required_measures(func: Callable[..., Column]) -> list[str]:
    """Return the measures that `func` depends on, as given by its parameter names."""
    return list(inspect.signature(func).parameters)


def with_measures(
    names: Sequence[str],
    resolved: MeasureColumns,
    build_expr: Callable[[MeasureColumns], Column],
) -> Column:
    """Call `build_expr` with the already `resolved` measures plus those listed in `names`.

    Each measure is computed once, and only for the rows on which this expression is evaluated.
    """
    name = next((name for name in names if name not in resolved), None)
    if name is None:
        return build_expr(resolved)
    if name not in MEASURES:
        raise ValueError(f"unknown measure {name}; use text, {', '.join(MEASURES)}")
    measure = MEASURES[name]
    (dependency,) = get_required_measures(measure)
    if dependency not in resolved:
        return with_measures([dependency, *names], resolved, build_expr)
    value = measure(resolved[dependency])
    return _bind_once(
        value if measure in _ARRAY_MEASURES else value.cast("bigint"),
        lambda bound_value: with_measures(
            names, {**resolved, name: bound_value}, build_expr
        ),
    )


def _bind_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Return `build_expr(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), build_expr)[0]


def _repeated_window_starts(windows: Column) -> Column:
    """Return the positions of all windows that occur more than once, in ascending order."""

    def get_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_windows, index + offset)["words"] for offset in (-1, 1)
            )
            return (entry["words"] == prev_words) | (entry["words"] == next_words)

        return F.filter(sorted_windows, is_duplicate)["at"]

    indexed_windows = F.transform(
        windows, lambda words, i: F.struct(words.alias("words"), i.alias("at"))
    )
    return F.sort_array(
        _bind_once(F.sort_array(indexed_windows), get_duplicate_positions)
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at `starts`, which must be sorted ascending."""

    def make_state(covered: Column, end: Column) -> Column:
        return F.struct(covered.alias("covered"), end.alias("end"))

    def add_window(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return make_state(acc["covered"] + end - F.greatest(start, acc["end"]), end)

    return F.aggregate(starts, make_state(F.lit(0), F.lit(0)), add_window)["covered"]
