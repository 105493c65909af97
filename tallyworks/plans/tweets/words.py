"""Tweet text processing: cleaning, word counts, stemming, token encoding and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    length,
    lit,
    size,
    transform,
    when,
)

from tallyworks.functions.text import tokenize_letters, pad_or_truncate
from tallyworks.operators.ordering import top_k
from tallyworks.operators.stemming import with_stem
from tallyworks.operators.summaries import frequencies
from tallyworks.plans import command
from tallyworks.plans.tweets.lexicon import VECTOR_WIDTH, Lexicon
from tallyworks.sources.tables import load_table
from tallyworks.sources.word_vectors import read_word_vectors
from tallyworks.storage import JobOutputs

# Number of token IDs per encoded tweet, and the IDs for out-of-vocabulary words and padding.
SEQUENCE_LENGTH = 10
UNKNOWN_WORD_ID = 399_999
PADDING_ID = 0


def count_content_words(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count ``occurrences`` per ``word``, excluding stop words. Aggregating first keeps the anti join small."""
    words = tweets.select(explode(tokenize_letters("full_text")).alias("word"))
    word_counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    return word_counts.join(lexicon.stop_list, "word", "left_anti")


def encode_tweets(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each tweet's leading cleaned tokens as a fixed-length ID array and count out-of-vocabulary ones."""
    cleaned = lexicon.with_clean_words(tweets, "full_text", "clean").select(
        "id",
        size("clean").alias("words"),
        F.slice("clean", 1, SEQUENCE_LENGTH).alias("leading"),
    )
    token_ids = transform(
        "numbers", lambda token_id: coalesce(token_id, lit(UNKNOWN_WORD_ID))
    )
    encoded = lexicon.numbers.with_values(cleaned, "leading", "numbers").select(
        "id",
        pad_or_truncate(
            token_ids, SEQUENCE_LENGTH, lit(PADDING_ID).cast("bigint")
        ).alias("token_ids"),
        "words",
        size(F.filter("numbers", isnull)).alias("unknown_words"),
    )
    return encoded.withColumn(
        "unknown_pct", expr("100 * unknown_words div greatest(words, 1)").cast("int")
    )


@command
def tweet_clean_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalise each tweet for modelling and report the distribution of cleaned text lengths."""
    outputs = JobOutputs(spark, output, "tweet_clean_text")
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    cleaned = (
        Lexicon.load(spark, data_dir)
        .with_clean_words(tweets, "full_text", "clean")
        .select(
            "id",
            array_join("clean", " ").alias("clean_text"),
            size("clean").alias("words"),
        )
    )
    cleaned = outputs.save(
        "clean_tweets", cleaned.withColumn("clean_length", length("clean_text"))
    )
    outputs.save("length_counts", frequencies(cleaned, "clean_length"))
    return cleaned


@command
def tweet_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each tweet as ten token IDs and report the distribution of out-of-vocabulary rates."""
    outputs = JobOutputs(spark, output, "tweet_token_ids")
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    encoded = outputs.save(
        "encoded_tweets", encode_tweets(tweets, Lexicon.load(spark, data_dir))
    )
    outputs.save("unknown_counts", frequencies(encoded, "unknown_pct"))
    return encoded


@command
def tweet_word_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word form and its Porter stem. Each distinct word is stemmed once."""
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    stemmed = with_stem(
        count_content_words(tweets, Lexicon.load(spark, data_dir)), "word"
    )
    # The stemmer strips a fixed set of suffixes, which bounds the size of each window partition.
    stem_occurrences = expr("sum(occurrences) over (partition by stem)")
    return stemmed.select(
        "word", "stem", "occurrences", stem_occurrences.alias("stem_occurrences")
    )


@command
def tweet_top_words(spark: SparkSession, data_dir: str, words: int = 100) -> DataFrame:
    """Return the most frequent words for a word cloud, weighted relative to the highest count."""
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    word_counts = count_content_words(tweets, Lexicon.load(spark, data_dir)).filter(
        length("word") > 1
    )
    top_words = top_k(word_counts, words, [desc("occurrences"), "word"])
    return top_words.selectExpr(
        "word",
        "rank",
        "occurrences",
        "occurrences / max(occurrences) over () as weight",
    )


@command
def tweet_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each tweet as the mean vector of its in-vocabulary words, or null if it has none."""
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    tokenized = tweets.select("id", tokenize_letters("full_text").alias("words"))
    embedded = Lexicon.load(spark, data_dir).vectors.with_mean(tokenized, "words")
    return embedded.select(
        "id", "known_words", when(col("known_words") > 0, col("vector")).alias("vector")
    )


@command
def load_word_vectors(
    spark: SparkSession, path: str, output: str | None = None, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Load a word-vector text file into a table, saving malformed lines separately."""
    outputs = JobOutputs(spark, output, "load_word_vectors")
    vectors, rejected = read_word_vectors(spark, path, width)
    outputs.save("rejected_lines", rejected)
    return outputs.save("word_vectors", vectors)
