from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session
from tests.odd_rows import HOT_KEYS, EDGE_CASE_ROWS
from tests.support import get_test_data_dir, read_sample_table, to_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical() -> str:
    """Return a data directory with tables large enough for model training."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with the smallest sample tables plus edge-case rows.

    Some tables are skewed by assigning a third of their rows to one hot key.
    """
    data_dir = tmp_path_factory.mktemp("rough")
    for table_name, edge_case_rows in EDGE_CASE_ROWS.items():
        rows = read_sample_table(table_name).to_pylist()
        for row in rows[::3]:
            row.update(HOT_KEYS.get(table_name, {}))
        pq.write_table(
            to_arrow_table(table_name, rows + edge_case_rows),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a function that appends a Parquet file to each named table in a temporary data directory.

    Omitted columns are null.
    """

    def append_rows(**rows_by_table: list[dict] | pa.Table) -> str:
        for table_name, rows in rows_by_table.items():
            table_dir = tmp_path / "data" / f"{table_name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            table = (
                rows if isinstance(rows, pa.Table) else to_arrow_table(table_name, rows)
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
        return str(tmp_path / "data")

    return append_rows


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
