"""Document-level text statistics as native Spark expressions, with no Python UDFs or shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from nichegrid.llm.tables import let

WORD_REGEX = r"[^\x20\x09-\x0D]+"

# Window size in words. Must be a power of two, because window hashes are built by repeatedly doubling the width.
REPEAT_WINDOW = 8


def text_counts(text: Column) -> Column:
    """Return a struct of bigint counts, all 0 for a null text.

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: characters from ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any repeated eight-word window, including its first occurrence;
    - ``n_distinct_words``, ``n_short_words`` (at most three characters), ``n_capitals``, ``n_digits``, and
      ``n_stops`` (runs of full stops, question marks and exclamation marks).
    """
    text = F.coalesce(text, F.lit(""))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_window_words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_short_words": F.size(F.filter(words, lambda word: F.length(word) <= 3)),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_stops": count_matches("[.!?]+"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_REGEX), 0), build_counts)


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each element and the element ``offset`` positions after it."""

    def zip_slices(arr: Column) -> Column:
        length = F.greatest(F.size(arr) - offset, F.lit(0))
        return F.zip_with(
            F.slice(arr, 1, length), F.slice(arr, 1 + offset, length), combine
        )

    return let(values, zip_slices)


def _window_hashes(words: Column) -> Column:
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        hashes = _zip_with_offset(
            hashes, width, lambda left, right: F.xxhash64(left, right)
        )
        width = 2 * width
    return hashes


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, using an O(n log n) sort that is skipped if there are no repeats."""
    ordered = F.sort_array(
        F.transform(
            windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))
        )
    )
    dup_pairs = _zip_with_offset(
        ordered,
        1,
        lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])),
    )
    starts = F.sort_array(F.flatten(F.array_compact(dup_pairs)))
    increments = _zip_with_offset(
        starts, 1, lambda prev, curr: F.least(curr - prev, F.lit(REPEAT_WINDOW))
    )
    n_covered = F.aggregate(increments, F.lit(REPEAT_WINDOW), lambda acc, x: acc + x)
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)
