"""Persistent commit log that tracks which tables in an output folder are complete."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tidymart.sources.files import exists, list_names, write_json_atomically, read_json


class RunLedger:
    """Commit log in which a run registers the tables it will write and then commits each one.

    A table is complete if the latest run that registered it also committed it. The log is append-only and
    entries are written atomically, so it stays consistent if a run crashes at any point.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/_ledger"

    def _runs(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in list_names(self._spark, f"{self._folder}/started")
        ]

    def start(self, tables: Iterable[str]) -> int:
        """Register a run and return its ID. Its tables are considered incomplete until committed."""
        run_id = max(self._runs(), default=0) + 1
        write_json_atomically(
            self._spark, f"{self._folder}/started/{run_id}.json", list(tables)
        )
        return run_id

    def finish(self, run_id: int, table: str, metadata: dict) -> None:
        """Commit a table. Call this only after all of its results have been written."""
        write_json_atomically(
            self._spark,
            f"{self._folder}/finished/{run_id}-{table}.json",
            {"run": run_id, **metadata},
        )

    def finished(self, table: str) -> dict | None:
        """Return the table's commit metadata, including its ``run`` ID, or ``None`` if it is incomplete."""
        for run_id in sorted(self._runs(), reverse=True):
            if table in read_json(self._spark, f"{self._folder}/started/{run_id}.json"):
                commit_path = f"{self._folder}/finished/{run_id}-{table}.json"
                return (
                    read_json(self._spark, commit_path)
                    if exists(self._spark, commit_path)
                    else None
                )
        return None
