"""Test helpers for reading results and comparing them with independent reference implementations."""

import math
import os
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import dictionary, embeddings, joins

# Treat every lookup table as too large to broadcast or inline.
NO_BROADCAST_CONFIG = {
    joins.BROADCAST_LIMIT_SETTING: "0",
    dictionary.INLINE_LIMIT_SETTING: "0",
    embeddings.BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_table(table_name: str) -> pa.Table:
    return pq.read_table(f"{get_test_data_dir('sf0.001')}/{table_name}.parquet")


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, read_sample_table(table_name).schema)


def source(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_report(output_dir: str, report_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{output_dir}/{report_name}")


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 3, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and expected is not None:
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-7, abs_tol=2e-9)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order and within floating-point tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        assert sorted(result.columns) == sorted(df.columns)
        expected = result.select(*(f'"{column}"' for column in df.columns)).fetchall()
    assert expected, "the comparison would be empty"
    assert_rows(df, expected)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Run ``action`` on a local session and return its task count (``tasks``) and shuffle write bytes (``shuffled``)."""
    context = spark.sparkContext._jsc.sc()

    def snapshot_metrics() -> dict[str, int]:
        context.listenerBus().waitUntilEmpty()
        summary = context.statusStore().executorSummary("driver")
        return {"tasks": summary.totalTasks(), "shuffled": summary.totalShuffleWrite()}

    baseline = snapshot_metrics()
    action()
    return {name: total - baseline[name] for name, total in snapshot_metrics().items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def generate_reviews(count: int, words: int) -> list[dict]:
    """Generate synthetic reviews with a long-tailed word frequency distribution."""
    rng = random.Random(0)
    quotes = (
        " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(words))
        for _ in range(count)
    )
    return [
        {
            "review_id": review_id,
            "rtid": 1,
            "fresh": rng.choice(["fresh", "rotten"]),
            "quote": quote,
        }
        for review_id, quote in enumerate(quotes)
    ]


def job_name(value: object) -> str:
    return getattr(value, "__name__", "sql")
