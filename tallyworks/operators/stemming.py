"""The Porter stemmer ("An algorithm for suffix stripping", 1980) as a chain of regular expressions.

A y that acts as a consonant is temporarily replaced with Y, so that character classes alone can
distinguish vowels from consonants.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from tallyworks.functions.numeric import constant

# Suffix replacement rules for each step in the paper.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_ANY_STEM = "^"
_MEASURE_ABOVE_0 = _VOWEL + _CONSONANT
_MEASURE_ABOVE_1 = f"{_VOWEL}{_CONSONANT}++{_VOWEL}++{_CONSONANT}"
_SHORT_SYLLABLE = f"^{_CONSONANT}+{_VOWEL}[^aeiouywxY]$"


def _replace_longest_suffix(
    word: Column, rules: Mapping[str, str], stem_pattern: str
) -> Column:
    suffix_pattern = f"(?:{'|'.join(rules)})$"
    suffix = regexp_extract(word, suffix_pattern, 0)
    stem = regexp_replace(word, suffix_pattern, "")
    replaced = concat(stem, constant(rules, "map<string,string>")[suffix])
    return when((suffix != "") & stem.rlike(stem_pattern), replaced).otherwise(word)


def _strip_participle(word: Column) -> Column:
    stem = regexp_replace(word, "(?:ed|ing)$", "")
    normalized_stem = when(
        stem.rlike(f"(?:at|bl|iz)$|{_SHORT_SYLLABLE}"), concat(stem, lit("e"))
    ).otherwise(regexp_replace(stem, r"([^aeiouylsz])\1$", "$1"))
    return (
        when(
            word.endswith("eed"),
            _replace_longest_suffix(word, {"eed": "ee"}, _MEASURE_ABOVE_0),
        )
        .when((stem != word) & stem.rlike(_VOWEL), normalized_stem)
        .otherwise(word)
    )


def _strip_last_suffix(word: Column) -> Column:
    return when(word.rlike("[^st]ion$"), word).otherwise(
        _replace_longest_suffix(word, _STEP_4, _MEASURE_ABOVE_1)
    )


def _strip_final_e(word: Column) -> Column:
    stem = regexp_replace(word, "e$", "")
    return when(
        stem.rlike(_MEASURE_ABOVE_0) & ~stem.rlike(_SHORT_SYLLABLE), stem
    ).otherwise(word)


def _undouble_final_l(word: Column) -> Column:
    return when(
        word.rlike(_MEASURE_ABOVE_1), regexp_replace(word, "ll$", "l")
    ).otherwise(word)


def with_stem(df: DataFrame, word_col: str, output_col: str = "stem") -> DataFrame:
    """Add the stem of each word of three or more letters a-z. Other words pass through unchanged."""
    current = col(output_col)
    steps = [
        regexp_replace(word_col, f"(^|{_VOWEL})y", "$1Y"),
        _replace_longest_suffix(current, _STEP_1A, _ANY_STEM),
        _strip_participle(current),
        _replace_longest_suffix(current, {"y": "i", "Y": "i"}, _VOWEL),
        _replace_longest_suffix(current, _STEP_2, _MEASURE_ABOVE_0),
        _replace_longest_suffix(current, _STEP_3, _MEASURE_ABOVE_0),
        _strip_last_suffix(current),
        _strip_final_e(current),
        _undouble_final_l(current),
        when(
            col(word_col).rlike(r"\A[a-z]{3,}\z"), translate(current, "Y", "y")
        ).otherwise(col(word_col)),
    ]
    for step in steps:
        df = df.withColumn(output_col, step)
    return df
