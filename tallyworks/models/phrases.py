"""Naive Bayes counts for every phrase (n-gram) in a corpus, aggregated into per-text scores.

Most long phrases occur once, so a phrase table would be many times the size of the corpus. Instead, occurrences are
shuffled in compressed bundles to the task that counts their phrase, and only the counts are shuffled back.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    size,
    xxhash64,
)

from tallyworks.functions.text import ngram_starts
from tallyworks.operators.packed import (
    BUNDLE_SCHEMA,
    pack_bundles,
    hash_to_group,
    required_group_count,
    map_groups,
    iter_record_chunks,
    find_runs,
)
from tallyworks.storage import materialize

# Record field indices. ``kind`` is bit-packed: 4 * n-gram length, plus 2 for a null text key and 1 for a true label.
_PHRASE, _CHECK, _TEXT, _KIND, _IN_TRUE, _IN_FALSE = range(6)

_TOTALS_TYPE = pa.list_(pa.list_(pa.int64()))


def _group_by_phrase(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by phrase hash, with the start offset and length of each phrase's run."""
    records = records.take(np.argsort(records[:, _PHRASE]), axis=0)
    starts, sizes = find_runs(records[:, _PHRASE], records[:, _CHECK])
    if not np.diff(records[starts, _PHRASE]).all():
        records = records[np.lexsort((records[:, _CHECK], records[:, _PHRASE]))]
        starts, sizes = find_runs(records[:, _PHRASE], records[:, _CHECK])
    return records, starts, sizes


def _argsort_by_text(records: np.ndarray) -> np.ndarray:
    """Return the records sorted by text key, which gives the best compression."""
    return records.take(np.argsort(records[:, _TEXT]), axis=0)


def _bundle_phrase_occurrences(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    """Bundle occurrences by phrase hash, pre-aggregating each chunk's counts into one leading record per phrase."""
    for records, starts, _ in map(_group_by_phrase, iter_record_chunks(batches)):
        leading = records[starts]
        trailing = _argsort_by_text(np.delete(records[:, :_IN_TRUE], starts, axis=0))
        leading[:, _IN_TRUE:] = np.add.reduceat(records[:, _IN_TRUE:], starts)
        for subset, is_trailing in (
            (_argsort_by_text(leading), False),
            (trailing, True),
        ):
            yield pack_bundles(
                subset, hash_to_group(subset[:, _PHRASE], groups), is_trailing
            )


def _emit_phrase_counts(
    leading: np.ndarray, trailing: Iterator[np.ndarray], groups: int
) -> Iterator[pa.RecordBatch]:
    """Emit (text, kind, in_true, in_false) per occurrence, bundled by text. Only the first bundle has ``totals``."""
    records, starts, sizes = _group_by_phrase(leading)
    unique_phrases = records[starts]
    unique_phrases[:, _IN_TRUE:] = np.add.reduceat(records[:, _IN_TRUE:], starts)
    records[:, _IN_TRUE:] = unique_phrases[:, _IN_TRUE:].repeat(sizes, axis=0)
    counts_by_length = (
        np.bincount(unique_phrases[:, _KIND] // 4, weights)
        for weights in (None, *unique_phrases[:, _IN_TRUE:].T)
    )
    totals = np.column_stack(list(counts_by_length)).astype(np.int64).tolist()
    counts_pdf = pd.DataFrame(unique_phrases).drop(columns=[_TEXT, _KIND])
    joined_trailing = (
        pd.DataFrame(chunk).merge(counts_pdf, on=[_PHRASE, _CHECK]).to_numpy()
        for chunk in trailing
    )
    for counted_records in map(_argsort_by_text, chain([records], joined_trailing)):
        bundles = pack_bundles(
            counted_records[:, _TEXT:], hash_to_group(counted_records[:, _TEXT], groups)
        )
        yield bundles.append_column(
            "totals", pa.array([totals] + [None] * (len(bundles) - 1), _TOTALS_TYPE)
        )
        totals = None


def _aggregate_by_text(
    answers: np.ndarray, _: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    answers = answers[answers[:, 1] % 4 < 2]
    text_keys, kind, in_true, in_false = answers.take(
        np.lexsort((answers[:, 1], answers[:, 0])), axis=0
    ).T
    starts, sizes = find_runs(text_keys, kind)
    evidence = np.add.reduceat(np.log((in_true + 1) / (in_false + 1)), starts)
    n, label = np.divmod(kind[starts], 4)
    yield pa.record_batch(
        {
            "text": text_keys[starts],
            "label": label > 0,
            "n": n,
            "phrases": sizes,
            "evidence": evidence,
        }
    )


def compute_phrase_evidence(
    tokenised_df: DataFrame,
    key_col: str,
    label_col: str,
    is_training: Column,
    max_ngram_length: int,
) -> tuple[list[Row], DataFrame]:
    """Count n-grams of 1 to `max_ngram_length` ``terms`` in a materialised table of texts with an integer `key_col`.

    Returns, for each length ``n``, the number of distinct phrases and their occurrences in positive and negative
    training texts. Also returns a DataFrame of (`key_col`, `label_col`, n, phrases, evidence) with each text's phrase
    count and the sum of ln((in_true + 1) / (in_false + 1)) over those phrases. Texts with a null key contribute to
    the counts but are excluded from that DataFrame.
    """
    # Identify each phrase by a 96-bit hash, which keeps collisions unlikely even with a trillion phrases.
    phrase = F.slice("terms", "start", "n")
    is_positive = col(label_col)
    kind = (
        4 * col("n") + 2 * col(key_col).isNull().cast("int") + is_positive.cast("int")
    )
    fields = (
        xxhash64(phrase),
        F.hash(phrase).cast("bigint") + (1 << 31),
        col(key_col),
        kind,
    )
    fields += is_training & is_positive, is_training & ~is_positive
    occurrences_df = (
        tokenised_df.withColumn("n", explode(lit(list(range(1, max_ngram_length + 1)))))
        .withColumn("start", explode(ngram_starts("terms", col("n"))))
        .select(
            *(
                coalesce(field.cast("bigint"), lit(0)).alias(f"_{i}")
                for i, field in enumerate(fields)
            )
        )
    )
    groups = required_group_count(
        max_ngram_length * (tokenised_df.agg(F.sum(size("terms"))).first()[0] or 0)
    )
    bundles_df = occurrences_df.mapInArrow(
        partial(_bundle_phrase_occurrences, groups=groups), BUNDLE_SCHEMA
    )
    counts_schema = f"{BUNDLE_SCHEMA}, totals array<array<bigint>>"
    counts_df = materialize(
        map_groups(
            bundles_df,
            groups,
            partial(_emit_phrase_counts, groups=groups),
            counts_schema,
        )
    )
    by_length = counts_df.select(posexplode("totals").alias("n", "figures")).groupBy(
        "n"
    )
    totals = by_length.agg(*(F.sum(col("figures")[i]) for i in range(3))).collect()
    evidence_schema = (
        "text bigint, label boolean, n bigint, phrases bigint, evidence double"
    )
    evidence_df = map_groups(
        counts_df.drop("totals"), groups, _aggregate_by_text, evidence_schema
    )
    return totals, evidence_df.toDF(key_col, label_col, *evidence_df.columns[2:])
