"""Text embeddings computed by averaging word vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    arrow_udf,
    greatest,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from tallyworks.operators.batches import from_matrix, to_matrix, to_vector
from tallyworks.operators.dictionary import WordDictionary

BROADCAST_LIMIT_SETTING = "spark.tallyworks.broadcastVectorValues"
DEFAULT_BROADCAST_VALUES = 25_000_000


class WordVectors:
    """A two-column table of unique words and their vectors of `width` finite values.

    A table within the size limit is broadcast as a matrix, which avoids a shuffle and also works on
    streaming DataFrames. Larger tables fall back to a join.
    """

    def __init__(self, table: DataFrame, width: int):
        spark = table.sparkSession
        self.width = width
        self._table = table.toDF("word", "vector")
        max_words = (
            int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_VALUES)))
            // width
        )
        entries = self._table.limit(max_words + 1).toArrow()
        self.inline = len(entries) <= max_words
        if self.inline:
            words, vectors = (column.combine_chunks() for column in entries.columns)
            matrix = to_matrix(vectors) if len(words) else np.zeros((0, width))
            self._shared = spark.sparkContext.broadcast(
                (words, np.ascontiguousarray(matrix.T))
            )

    def with_mean(self, df: DataFrame, words_col: str) -> DataFrame:
        """Add ``known_words``, the number of in-vocabulary tokens in `words_col`, and their mean ``vector``.

        The vector is all zeros if no token is in the vocabulary.
        """
        averaged = (
            self._by_broadcast(df, words_col)
            if self.inline
            else self._by_join(df, words_col)
        )
        return averaged.select(*df.columns, "_mean.known_words", "_mean.vector")

    def _by_broadcast(self, df: DataFrame, words_col: str) -> DataFrame:
        broadcast_vectors = self._shared

        @arrow_udf("known_words int, vector array<double>")
        def mean_vector(texts: pa.Array) -> pa.Array:
            vocabulary, matrix = broadcast_vectors.value
            matches = pc.index_in(pc.list_flatten(texts), value_set=vocabulary)
            row_indices = to_vector(
                pc.list_parent_indices(texts).filter(matches.is_valid())
            )
            word_indices = to_vector(matches.drop_null())
            known_counts = np.bincount(row_indices, minlength=len(texts)).astype(
                np.int32
            )
            sums = np.stack(
                [
                    np.bincount(row_indices, values[word_indices], len(texts))
                    for values in matrix
                ],
                axis=1,
            )
            means = from_matrix(sums / np.maximum(known_counts, 1)[:, None])
            return pa.StructArray.from_arrays(
                [known_counts, means], ["known_words", "vector"]
            )

        # Mark the UDF nondeterministic so the optimiser does not duplicate it in every expression that uses its result.
        return df.withColumn("_mean", mean_vector.asNondeterministic()(words_col))

    def _by_join(self, df: DataFrame, words_col: str) -> DataFrame:
        joined = WordDictionary(self._table, inline=False).with_values(
            df, words_col, "_vectors"
        )
        vectors = array_compact("_vectors")
        mean = aggregate(
            vectors,
            array_repeat(lit(0.0), self.width),
            lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
            lambda acc: transform(
                acc, lambda value: value / greatest(size(vectors), lit(1))
            ),
        )
        return joined.withColumn(
            "_mean", struct(size(vectors).alias("known_words"), mean.alias("vector"))
        )
