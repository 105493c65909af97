"""Map the words of a text to values from a lookup table, preserving word order."""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_list,
    crc32,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from tallyworks.functions.numeric import constant
from tallyworks.storage import materialize

INLINE_LIMIT_SETTING = "spark.tallyworks.inlineWords"
DEFAULT_INLINE_WORDS = 50_000


class WordDictionary:
    """A two-column lookup table of unique words and their values.

    A table within the size limit is inlined into the query as a hash table. Lookups are then a plain
    projection, which avoids a shuffle and also works on streaming DataFrames. Falls back to a join
    if the table exceeds the limit or `inline` is false.
    """

    def __init__(self, table: DataFrame, inline: bool = True):
        self._table = table.toDF("_word", "_value")
        self._value_type = self._table.schema["_value"].dataType
        limit = int(
            table.sparkSession.conf.get(INLINE_LIMIT_SETTING, str(DEFAULT_INLINE_WORDS))
        )
        entries = (
            self._table.select("_word", to_json(array("_value"))).take(limit + 1)
            if inline
            else []
        )
        self.inline = inline and len(entries) <= limit
        if self.inline:
            # Spark map lookups are linear scans, so hash the words into many small buckets.
            self._buckets = [{} for _ in range(len(entries) // 2 + 1)]
            for word, value in entries:
                self._buckets[zlib.crc32(word.encode()) % len(self._buckets)][word] = (
                    json.loads(value)[0]
                )

    def with_values(self, df: DataFrame, words_col: str, output_col: str) -> DataFrame:
        """Add the array column `output_col` with the value of each word in `words_col`, or null for unknown words."""
        if self.inline:
            return df.withColumn(output_col, transform(words_col, self._value_of))
        texts = df.withColumn("_text", unhex(sha2(to_json(words_col), 256)))
        lookup = materialize(self._values_by_join(texts, words_col, output_col))
        empty = array().cast(ArrayType(self._value_type))
        return (
            texts.join(lookup, "_text", "left")
            .withColumn(output_col, coalesce(output_col, empty))
            .drop("_text")
        )

    def _value_of(self, word: Column) -> Column:
        buckets = constant(
            self._buckets, ArrayType(MapType(StringType(), self._value_type))
        )
        return buckets[(crc32(word) % len(self._buckets)).cast("int")][word]

    def _values_by_join(
        self, texts: DataFrame, words_col: str, output_col: str
    ) -> DataFrame:
        """Deduplicate texts and join their words to the table. Adaptive execution handles skew from frequent words."""
        distinct = texts.select("_text", words_col).distinct()
        occurrences = distinct.select(
            "_text", posexplode(words_col).alias("_place", "_word")
        )
        ordered_values = array_sort(collect_list(struct("_place", "_value")))["_value"]
        return (
            occurrences.join(self._table, "_word", "left")
            .groupBy("_text")
            .agg(ordered_values.alias(output_col))
        )
