"""Train the sentiment model and score tweets with both the model and the lexicon."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    least,
    lit,
    regexp_replace,
    struct,
    when,
)

from tallyworks.functions.calendar import parse_timestamp
from tallyworks.functions.hashing import is_holdout_30, uniform_int
from tallyworks.functions.numeric import argmax, constant, dot_product, softmax
from tallyworks.functions.text import tokenize_letters
from tallyworks.models.discriminant import fit_discriminant
from tallyworks.operators.embeddings import WordVectors
from tallyworks.operators.frames import collect_bounded, create_local_df
from tallyworks.operators.summaries import frequencies
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.tweets.lexicon import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    VECTOR_WIDTH,
    Lexicon,
)
from tallyworks.plans.tweets.words import SEQUENCE_LENGTH
from tallyworks.sources.files import read_csv
from tallyworks.sources.tables import load_table, read_parquet
from tallyworks.storage import JobOutputs, materialize

SEED = 42
CLASSES = {NEGATIVE: "negative", NEUTRAL: "neutral", POSITIVE: "positive"}

MODEL_SCHEMA = "label int, intercept double, weights array<double>"
SCORED_SCHEMA = (
    "tweetid bigint, friendname string, profilename string, text string, date timestamp_ntz, "
    "sentiment struct<sentiment int, psentiment int, ngsentiment int, nsentiment int, "
    "lex_sentiment int, lex_psentiment int, lex_ngsentiment int, lex_nsentiment int>"
)


def _with_leading_tokens(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    tokenized = df.withColumn(
        "_words", tokenize_letters(regexp_replace(text_col, "[0-9]+", ""))
    )
    return lexicon.without_stop_words(tokenized, "_words").withColumn(
        "_words", F.slice("_words", 1, SEQUENCE_LENGTH)
    )


class SentimentModel:
    """A linear softmax classifier on the mean lexicon vector of a text's first ten content words."""

    def __init__(
        self,
        intercepts: Sequence[float],
        weights: Sequence[Sequence[float]],
        lexicon: Lexicon,
    ):
        self._intercepts = intercepts
        self._weights = weights
        self._lexicon = lexicon

    @classmethod
    def fit(cls, examples: DataFrame, lexicon: Lexicon) -> "SentimentModel":
        """Fit a model on the ``full_text`` and ``label`` columns."""
        tokenized = _with_leading_tokens(examples, "full_text", lexicon).select(
            "label", "_words"
        )
        intercepts, weights = fit_discriminant(
            lexicon.vectors.with_mean(tokenized, "_words"), len(CLASSES), VECTOR_WIDTH
        )
        return cls(intercepts.tolist(), weights.tolist(), lexicon)

    @classmethod
    def load(cls, path: str, lexicon: Lexicon) -> "SentimentModel":
        coefficients = lexicon.table.sparkSession.read.schema(MODEL_SCHEMA).parquet(
            path
        )
        _, intercepts, weights = zip(
            *sorted(collect_bounded(coefficients, len(CLASSES), "classes")), strict=True
        )
        return cls(intercepts, weights, lexicon)

    def save(self, path: str) -> None:
        rows = zip(CLASSES, self._intercepts, self._weights, strict=True)
        create_local_df(self._lexicon.table.sparkSession, rows, MODEL_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    @cached_property
    def _word_scores(self) -> WordVectors:
        """Per-class scores for each word. The model is linear, so a text's score is the mean of its word scores."""
        class_scores = [
            dot_product(col("vector"), constant(weights, "array<double>"))
            for weights in self._weights
        ]
        return WordVectors(
            self._lexicon.content_vectors.select("word", array(*class_scores)),
            len(CLASSES),
        )

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the three class ``probabilities`` and the most likely label as ``prediction``."""
        mean_scores = self._word_scores.with_mean(
            _with_leading_tokens(df, text_col, self._lexicon), "_words"
        )
        logits = [
            col("vector")[label] + intercept
            for label, intercept in enumerate(self._intercepts)
        ]
        probabilities = mean_scores.select(
            *df.columns, softmax(logits).alias("probabilities")
        )
        return probabilities.withColumn("prediction", argmax("probabilities"))


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read hand-labelled tweets (id, text, label) from CSV files with a header. Supports gzip and bzip2."""
    return read_csv(
        spark, path, "id bigint, full_text string, hand_label int", multiLine=True
    )


def build_labelled_examples(tweets: DataFrame) -> DataFrame:
    """Deduplicate hand-labelled tweets by ID. Labellers use both 2 and 3 for positive; ``label`` merges them."""
    labelled = tweets.filter(
        col("full_text").isNotNull() & col("hand_label").between(0, 3)
    )
    deduplicated = labelled.groupBy("id").agg(
        F.min(struct("hand_label", "full_text")).alias("chosen")
    )
    return deduplicated.select("id", "chosen.*").withColumn(
        "label", least("hand_label", lit(POSITIVE))
    )


def _build_sentiment_columns(sentiment_code: Column, prefix: str) -> list[Column]:
    flag_codes = {
        "psentiment": POSITIVE,
        "ngsentiment": NEGATIVE,
        "nsentiment": NEUTRAL,
    }
    return [
        sentiment_code.alias(f"{prefix}sentiment"),
        *(
            (sentiment_code == code).cast("int").alias(prefix + name)
            for name, code in flag_codes.items()
        ),
    ]


def score_tweets(
    tweets: DataFrame, lexicon: Lexicon, model: SentimentModel | None = None
) -> DataFrame:
    """Score fetched or ingested tweets and return rows matching the scored table's schema.

    The ``sentiment`` struct holds the model's sentiment code and a one-hot flag per class, plus the same
    four fields from the lexicon, prefixed with ``lex_``. The model fields are null if no model is given,
    and all eight fields are null if the text is null.
    """
    created_at = (
        col("created_at") if "created_at" in tweets.columns else parse_timestamp("date")
    )
    projected = tweets.select(
        col("id").alias("tweetid"),
        col("sent_by").alias("friendname"),
        col("friend_of").alias("profilename"),
        col("full_text").alias("text"),
        created_at.alias("date"),
    )
    predictions = (
        model.predict(projected, "text")
        if model
        else projected.withColumn("prediction", lit(None).cast("int"))
    )
    model_code = when(col("text").isNotNull(), col("prediction"))
    sentiment = struct(
        *_build_sentiment_columns(model_code, ""),
        *_build_sentiment_columns(col("code"), "lex_"),
    )
    return lexicon.with_sentiment_code(predictions, "text").select(
        *projected.columns, sentiment.alias("sentiment")
    )


@command
def tweet_sentiment_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labelled_csv: str | None = None,
) -> DataFrame:
    """Train and save the sentiment model, then reload it and return its test set predictions.

    Of the non-test tweets, 20% are held out for validation. Labels come from the tweets table
    unless `labelled_csv` is given.
    """
    outputs = JobOutputs(spark, output, "tweet_sentiment_training")
    lexicon = Lexicon.load(spark, data_dir)
    tweets = (
        read_labelled_csv(spark, labelled_csv)
        if labelled_csv
        else load_table(spark, data_dir, "tweets")
    )
    split = when(is_holdout_30("id"), "test").when(
        uniform_int(5, SEED, "id") == 0, "validation"
    )
    examples = materialize(
        build_labelled_examples(tweets).withColumn("split", split.otherwise("training"))
    )

    def train_and_save() -> None:
        SentimentModel.fit(examples.filter("split = 'training'"), lexicon).save(
            outputs.path("model")
        )

    run_concurrently(
        spark,
        [
            train_and_save,
            lambda: outputs.save(
                "class_counts", frequencies(examples, "hand_label", "label")
            ),
        ],
    )
    reloaded_model = SentimentModel.load(outputs.path("model"), lexicon)
    predictions = outputs.save(
        "predictions", reloaded_model.predict(examples, "full_text").drop("full_text")
    )
    is_correct = (col("prediction") == col("label")).cast("int")
    outputs.save(
        "accuracy", predictions.groupBy("split").agg(avg(is_correct).alias("accuracy"))
    )
    probability_columns = [
        col("probabilities")[label].alias(f"p_{name}")
        for label, name in CLASSES.items()
    ]
    return predictions.filter("split = 'test'").select(
        "id", "label", "prediction", *probability_columns
    )


@command
def score_texts(
    spark: SparkSession, texts: Sequence[str], lexicon: str, model: str
) -> DataFrame:
    """Score sample texts to check a saved model and a lexicon table before using them in a stream."""
    loaded_lexicon = Lexicon(read_parquet(spark, lexicon, "lexicon"))
    predictions = SentimentModel.load(model, loaded_lexicon).predict(
        create_local_df(spark, zip(texts), "text string"), "text"
    )
    return loaded_lexicon.with_sentiment_code(
        predictions.withColumnRenamed("prediction", "sentiment"),
        "text",
        "lex_sentiment",
    )
