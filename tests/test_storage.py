from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tallyworks import cli, storage
from tallyworks.parallel import run_concurrently
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.topics import from_kafka_records, parse_kafka_location
from tests.support import assert_rows, get_physical_plan


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_save_does_not_overwrite_existing_output(spark, output):
    outputs = storage.JobOutputs(spark, output, "job")
    saved = outputs.save("numbers", spark.range(2))
    with pytest.raises(AnalysisException, match="already exists"):
        outputs.save("numbers", spark.range(5))
    assert saved.count() == 2


def test_ensure_parallelism_repartitions_only_tables_with_too_few_files(spark):
    cores = spark.sparkContext.defaultParallelism
    single_file, multi_file = (
        storage.ensure_parallelism(storage.materialize(spark.range(0, 1000, 1, n)))
        for n in (1, cores)
    )
    assert single_file.rdd.getNumPartitions() == cores
    assert "Exchange" not in get_physical_plan(multi_file)


def test_keyed_table_merges_upserts_and_ignores_uncommitted_write(spark, output):
    for version in range(9):
        updates = spark.sql(
            f"values ('shared', {version}), ('own {version}', {version}) as t(key, value)"
        )
        KeyedTable(spark, output, ["key"]).upsert(updates.coalesce(1))
    uncommitted_dir = Path(output, "0000000009-0000000009-crashed")
    uncommitted_dir.mkdir()
    pd.DataFrame({"key": ["shared"], "value": [-1]}).to_parquet(
        uncommitted_dir / "part-0.parquet"
    )
    table = KeyedTable(spark, output, ["key"])
    assert len(table.live_folders()) == 2
    assert_rows(
        table.read(),
        [("shared", 8), *((f"own {version}", version) for version in range(9))],
    )


def test_parses_kafka_locations_and_records(spark):
    assert parse_kafka_location("kafka://a:9092,b:9092/tweets") == (
        "a:9092,b:9092",
        "tweets",
    )
    assert parse_kafka_location("/data/topic") is None
    with pytest.raises(ValueError, match="host:port/topic"):
        parse_kafka_location("kafka://a:9092")
    records = spark.createDataFrame(
        [(0, 5, "é".encode()), (1, 5, None)],
        "partition int, offset bigint, value binary",
    )
    assert_rows(from_kafka_records(records), [(5, "é"), (2**48 + 5, None)])


def test_cli_exposes_job_parameters_as_options(spark, monkeypatch, rough, output):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "housing_ridge_fit",
            "--data-dir",
            rough,
            "--penalties",
            "0.5",
            "2",
            "--result",
            output,
        ]
    )
    assert set(pd.read_parquet(output).penalty) == {0.5, 2.0}


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_commands() if f"`{name}`" not in readme] == []


def test_concurrent_actions_do_not_share_local_properties(spark):
    barrier = Barrier(2)

    def set_and_get_owner(value: str) -> str:
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait(timeout=30)
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        spark, [lambda: set_and_get_owner("a"), lambda: set_and_get_owner("b")]
    ) == ["a", "b"]
