"""Tokenisers. Each lowercases and processes the full text, and returns an empty array for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyworks.functions.numeric import as_column, let

# Matches a line starting with a URL (only LF counts as a line terminator) or a run of digits.
_URL_LINE_OR_DIGITS_PATTERN = r"(?md)^https?://.*|[0-9]+"


def _lower_or_empty(text: Column | str) -> Column:
    return lower(coalesce(as_column(text), lit("")))


def tokenize_letters(text: Column | str) -> Column:
    """Extract maximal runs of letters."""
    return regexp_extract_all(_lower_or_empty(text), lit(r"\p{L}+"), 0)


def terms(text: Column | str) -> Column:
    """Extract maximal runs of two or more letters, numbers or underscores."""
    return regexp_extract_all(_lower_or_empty(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def clean_and_tokenize(text: Column | str) -> Column:
    """Remove ASCII digits and lines starting with a URL, then extract runs of letters, numbers and underscores."""
    cleaned = regexp_replace(_lower_or_empty(text), _URL_LINE_OR_DIGITS_PATTERN, "")
    return regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}_]+"), 0)


def ngram_starts(tokens: Column | str, n: Column) -> Column:
    """Return the one-based start position of each n-gram, or null if there are fewer than `n` tokens."""
    return when(size(tokens) >= n, sequence(lit(1), size(tokens) - n + 1))


def pad_or_truncate(values: Column | str, length: int, pad_value: Column) -> Column:
    """Pad or truncate the array to exactly `length` elements."""
    return F.slice(concat(values, array_repeat(pad_value, length)), 1, length)


def bag_of_words(tokens: Column | str) -> Column:
    """Return per-row term frequencies as an array of (``term``, ``occurrences``) structs."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_tokens,
                lambda token, i: when(~token.eqNullSafe(get(sorted_tokens, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, run_index: struct(
                    sorted_tokens[end].alias("term"),
                    (end - coalesce(get(ends, run_index - 1), lit(-1)))
                    .cast("bigint")
                    .alias("occurrences"),
                ),
            ),
        )

    return let(sort_array(tokens), run_length_encode)
