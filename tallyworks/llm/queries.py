"""Jobs that run the corpus operators on the ``documents``, ``labels``, ``benchmark`` and ``conversations`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from tallyworks.llm.chat import format_conversations
from tallyworks.llm.decontamination import with_contamination
from tallyworks.llm.jaccard_join import with_duplicate_class
from tallyworks.llm.language_model import score_documents, train_language_model
from tallyworks.llm.line_templates import drop_recurring_lines
from tallyworks.llm.passages import drop_repeated_passages
from tallyworks.llm.piece_model import PieceModel, load_piece_model
from tallyworks.llm.pieces import with_token_ids
from tallyworks.llm.quality import with_quality
from tallyworks.llm.secret_scan import GENERIC_RULES, with_secrets
from tallyworks.llm.toxicity import sample_labelled_texts, train_toxicity, with_toxicity
from tallyworks.plans import command
from tallyworks.sources.tables import load_table

TOXICITY_THRESHOLD = 0.7


def load_default_piece_model() -> PieceModel:
    """Load the 32,000-piece model from the directory set in the TOKENIZER_DIR environment variable."""
    return load_piece_model(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text", *extra_columns
    )


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Return a reproducible holdout flag based on the CRC32 of ``doc_id``. Rows with a null id are not held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False)
    ).alias("held_out")


@command
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on 6/7 of the documents, then score all documents with it and a unigram baseline."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_holdout(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


@command
def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on the labels of 2/3 of the documents, then score all documents."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_holdout(3, 1)
    model = train_toxicity(
        sample_labelled_texts(
            docs, load_table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    scored = with_toxicity(docs, model).select(
        "doc_id", held_out, col("toxicity").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@command
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents similar to it."""
    return with_duplicate_class(_load_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


@command
def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and report their source documents."""
    deduplicated = drop_repeated_passages(_load_documents(spark, data_dir))
    source_ids = array_sort(array_distinct("passages.source_id")).alias("source_ids")
    return deduplicated.select(
        "doc_id", "removed_words", source_ids, "passages", "text"
    )


@command
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents to keep based on their distance to the corpus language references."""
    return with_quality(_load_documents(spark, data_dir, "lang")).drop("text", "lang")


@command
def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations as training examples with turn spans and a loss mask."""
    return format_conversations(load_table(spark, data_dir, "conversations"))


@command
def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(_load_documents(spark, data_dir)).select(
        "doc_id", "n_dropped_lines", "text"
    )


@command
def token_digests(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests for comparing tokenizer outputs."""
    model = load_piece_model(model_file) if model_file else load_default_piece_model()
    return with_token_ids(_load_documents(spark, data_dir), model, decode=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@command
def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans for each document, with counts and a digest of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return with_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


@command
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    return with_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).drop("text")
