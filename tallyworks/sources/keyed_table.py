"""An append-only, merge-on-read Parquet table with one current row per key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tallyworks.operators.frames import union_all
from tallyworks.storage import exists, list_subfolders

# Compact this many folders with equal-length version ranges into one, so reads stay fast on long-running streams.
_COMPACTION_INTERVAL = 8


def _parse_version_range(folder: str) -> tuple[int, int]:
    start_version, end_version, _ = folder.split("-")
    return int(start_version), int(end_version)


class KeyedTable:
    """A plain Parquet table that supports upserts from one writer at a time.

    Each upsert writes a new folder, named after the version range it covers, that becomes visible
    only once it is complete. Write cost is therefore proportional to the upserted rows, and upserts
    are atomic and idempotent. For each key, reads return the row with the highest `precedence`
    values, breaking ties by the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._precedence = precedence
        self._written: list[str] = []

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        folders = self._written or self.live_folders()
        version = _parse_version_range(folders[-1])[1] + 1 if folders else 0
        folders = [*folders, self._write(df, version, version)]
        while (
            len(candidates := folders[-_COMPACTION_INTERVAL:]) == _COMPACTION_INTERVAL
        ):
            if (
                len(
                    {
                        end - start
                        for start, end in map(_parse_version_range, candidates)
                    }
                )
                > 1
            ):
                break
            folders[-_COMPACTION_INTERVAL:] = [
                self._write(
                    self._current(candidates),
                    _parse_version_range(candidates[0])[0],
                    version,
                )
            ]
        self._written = folders

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = self.live_folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been written to {self._path}.")
        return self._current(folders)

    def live_folders(self) -> list[str]:
        """List the folders in the current snapshot, oldest first. A retention policy may expire all others."""
        live: list[str] = []
        sorted_folders = sorted(
            list_subfolders(self._spark, self._path),
            key=lambda f: (_parse_version_range(f)[0], -_parse_version_range(f)[1]),
        )
        for folder in sorted_folders:
            is_superseded = (
                live
                and _parse_version_range(folder)[1] <= _parse_version_range(live[-1])[1]
            )
            if not is_superseded and exists(
                self._spark, f"{self._path}/{folder}/_SUCCESS"
            ):
                live.append(folder)
        return live

    def _write(self, df: DataFrame, start_version: int, end_version: int) -> str:
        folder = f"{start_version:010d}-{end_version:010d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self._path}/{folder}")
        return folder

    def _current(self, folders: Sequence[str]) -> DataFrame:
        dfs = [self._spark.read.parquet(f"{self._path}/{folder}") for folder in folders]
        if len(dfs) == 1:
            return dfs[0]
        row_versions = union_all(
            df.withColumn("_age", lit(index)) for index, df in enumerate(dfs)
        )
        current_row = max_by(struct(*dfs[0].columns), struct(*self._precedence, "_age"))
        return (
            row_versions.groupBy(*self._keys)
            .agg(current_row.alias("_row"))
            .select("_row.*")
        )
