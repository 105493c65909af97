"""Corpus preprocessing pipeline: remove toxic text, boilerplate, near duplicates and benchmark leaks, then tokenise.

Each stage takes the SparkSession, the previous stage's output and the directory containing the other input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    when,
)

from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.jaccard_join import drop_near_duplicates
from tallyworks.llm.line_templates import (
    NearDuplicateConfig,
    TemplateTreeConfig,
    drop_recurring_lines,
)
from tallyworks.llm.pieces import with_token_ids
from tallyworks.llm.queries import TOXICITY_THRESHOLD, load_default_piece_model
from tallyworks.llm.texts import temp_column_name, valid_utf8_text
from tallyworks.llm.toxicity import drop_toxic, sample_labelled_texts, train_toxicity
from tallyworks.sources.tables import load_table
from tallyworks.storage import new_scratch_path, scratch_scope, write_table

# Minimum word count for a trimmed benchmark item to be used in contamination matching.
MIN_REMAINING_WORDS = 8

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset. The operators process small blocks, so large batches only waste memory."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the ``labels`` table. Keep all if there are no labels."""
    _set_default_arrow_batch_size(spark)
    model = train_toxicity(
        sample_labelled_texts(docs, load_table(spark, sf_dir, "labels"))
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines and update ``n_chars``. No documents are dropped, and null texts remain null.

    The first document with a template keeps its lines, as do its near duplicates, which the next stage deduplicates.
    Lines found in only a few documents are kept because later stages use them to detect near duplicates and leaks.
    """
    dropped_count_col = temp_column_name()
    tree_config = TemplateTreeConfig(long_tokens=None)
    cleaned_df = drop_recurring_lines(
        docs,
        tree_config,
        keep_first=True,
        spare=NearDuplicateConfig(),
        count_as=dropped_count_col,
    )
    n_chars = when(col(dropped_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(dropped_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Texts without words form one group."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Keep all if there are no items.

    Boilerplate removal has already stripped the inner lines of items that leaked into many documents, so each item is
    also matched using only its first and last lines.
    """
    _set_default_arrow_batch_size(spark)
    benchmark_df = load_table(spark, sf_dir, "benchmark").select("item_id", "text")
    trimmed_df = benchmark_df.withColumn(
        "text", regexp_replace("text", r"(?s)\n.*\n", "\n")
    )
    eligible_trimmed_df = trimmed_df.filter(
        regexp_count("text", lit(r"\S+")) >= MIN_REMAINING_WORDS
    )
    return drop_contaminated(docs, benchmark_df.union(eligible_trimmed_df))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, treating null as empty. ``lossless`` is true if decoding reproduces the text."""
    _set_default_arrow_batch_size(spark)
    return with_token_ids(docs, load_default_piece_model(), decode=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == valid_utf8_text()).alias("lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in shared storage."""
    docs = load_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
