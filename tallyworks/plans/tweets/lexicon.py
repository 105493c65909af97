"""Lexicon table lookups for polarity, stop words, lemmas, vocabulary indices and word vectors."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    forall,
    lit,
    size,
    try_divide,
    when,
    zip_with,
)

from tallyworks.functions.numeric import is_finite
from tallyworks.functions.text import tokenize_letters, clean_and_tokenize
from tallyworks.operators.dictionary import WordDictionary
from tallyworks.operators.embeddings import WordVectors
from tallyworks.sources.tables import load_table

NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2

# A text is neutral if the absolute value of its mean polarity is at most this threshold.
NEUTRAL_POLARITY = 0.5

VECTOR_WIDTH = 50


class Lexicon:
    """Word lookups over a table with ``word``, ``idx``, ``vector``, ``polarity``, ``is_stop`` and ``lemma``.

    Each lookup is loaded lazily and reads only the columns and words it needs.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Lexicon":
        return cls(load_table(spark, data_dir, "lexicon"))

    @property
    def stop_list(self) -> DataFrame:
        return self.table.filter("is_stop").select("word")

    @cached_property
    def stop_words(self) -> WordDictionary:
        return WordDictionary(self.stop_list.withColumn("listed", lit(True)))

    @cached_property
    def polarities(self) -> WordDictionary:
        return WordDictionary(
            self.table.filter(is_finite("polarity")).select("word", "polarity")
        )

    @cached_property
    def replacements(self) -> WordDictionary:
        """Token replacements for text cleaning: an empty array for a stop word, otherwise its lemma."""
        replaceable = self.table.filter(col("is_stop") | col("lemma").isNotNull())
        return WordDictionary(
            replaceable.selectExpr("word", "if(is_stop, array(), array(lemma))")
        )

    @cached_property
    def numbers(self) -> WordDictionary:
        return WordDictionary(self.table.select("word", "idx"))

    @property
    def content_vectors(self) -> DataFrame:
        """Word vectors with the expected dimension and only finite values, excluding stop words."""
        is_valid = (
            ~col("is_stop")
            & (size("vector") == VECTOR_WIDTH)
            & forall("vector", is_finite)
        )
        return self.table.filter(is_valid).select("word", "vector")

    @cached_property
    def vectors(self) -> WordVectors:
        return WordVectors(self.content_vectors, VECTOR_WIDTH)

    def without_stop_words(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Remove stop words from the array column `tokens_col`."""
        flagged = self.stop_words.with_values(df, tokens_col, "_stops")
        masked_tokens = zip_with(
            tokens_col, "_stops", lambda word, is_stop: when(is_stop.isNull(), word)
        )
        return flagged.withColumn(tokens_col, array_compact(masked_tokens)).drop(
            "_stops"
        )

    def with_clean_words(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add the lemmatized tokens of `text_col`, with URL lines, digits and stop words removed."""
        enriched = self.replacements.with_values(
            df.withColumn(output_col, clean_and_tokenize(text_col)),
            output_col,
            "_instead",
        )
        replaced = zip_with(
            "_instead",
            output_col,
            lambda replacement, word: coalesce(replacement, array(word)),
        )
        return enriched.withColumn(output_col, flatten(replaced)).drop("_instead")

    def with_sentiment_code(
        self, df: DataFrame, text_col: str, output_col: str = "code"
    ) -> DataFrame:
        """Add a sentiment code based on the mean polarity of the words found in the lexicon; null for null text."""
        enriched = self.polarities.with_values(
            df.withColumn("_words", tokenize_letters(text_col)), "_words", "_found"
        )
        compacted = enriched.withColumn("_found", array_compact("_found"))
        polarity = try_divide(
            aggregate("_found", lit(0.0), lambda acc, x: acc + x), size("_found")
        )
        sentiment = (
            when(polarity < -NEUTRAL_POLARITY, NEGATIVE)
            .when(polarity > NEUTRAL_POLARITY, POSITIVE)
            .when(col(text_col).isNotNull(), NEUTRAL)
        )
        return compacted.withColumn(output_col, sentiment).drop("_words", "_found")
