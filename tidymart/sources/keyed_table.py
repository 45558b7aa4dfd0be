"""A Parquet table with atomic upserts whose cost scales with the batch size."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidymart.functions.names import columns
from tidymart.operators.joins import fits_broadcast, lookup
from tidymart.sources.files import exists, list_names, write_json_atomically, read_json
from tidymart.sources.parquet import write_table


class KeyedTable:
    """A merge-on-read table that supports one writer at a time.

    ``combine`` must merge only rows with equal ``keys``, and must be commutative, associative and idempotent, as
    "earliest", "latest", min and max are. Late and replayed batches are then safe to upsert.

    As in an LSM tree, the table is a short list of layers, each an immutable Parquet folder with more than twice the
    rows of the next. A batch is written as a new layer and compacted only with layers of similar size, so a large
    load is not rewritten until half as many rows have been added after it. A new list of layers is committed by
    writing its version file, so a failed upsert leaves the table readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._keys = keys
        self._combine = combine

    def _version_path(self, version_no: int) -> str:
        return f"{self._folder}/versions/{version_no}.json"

    def _is_free(self, version_no: int) -> bool:
        return not exists(self._spark, self._version_path(version_no))

    def _current(self) -> dict:
        """Return the latest version. Numbers are contiguous, so exponential search finds it in O(log n) probes."""
        upper_bound = next(2**power for power in count() if self._is_free(2**power))
        version_no = bisect_left(range(1, upper_bound), True, key=self._is_free)
        return (
            read_json(self._spark, self._version_path(version_no))
            if version_no
            else {"number": 0, "layers": []}
        )

    def _read_layers(self, version: dict, layers: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(version["schema"]))
        return reader.parquet(
            *[f"{self._folder}/layers/{layer['name']}" for layer in layers]
        )

    def _commit(
        self, previous_version: dict, retained_layers: list[dict], df: DataFrame
    ) -> dict:
        layer_name = uuid4().hex
        version_no = previous_version["number"] + 1
        layer = {
            "name": layer_name,
            "n_rows": write_table(df, f"{self._folder}/layers/{layer_name}").count(),
        }
        version = {
            "number": version_no,
            "schema": df.schema.jsonValue(),
            "layers": [*retained_layers, layer],
        }
        write_json_atomically(self._spark, self._version_path(version_no), version)
        return version

    def _merge(self, version: dict, n_retained: int) -> None:
        retained_layers = version["layers"][:n_retained]
        layers_to_merge = version["layers"][n_retained:]
        if len(layers_to_merge) > 1:
            self._commit(
                version,
                retained_layers,
                self._combine(self._read_layers(version, layers_to_merge)),
            )

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch into the table."""
        previous_version = self._current()
        version = self._commit(
            previous_version, previous_version["layers"], self._combine(batch)
        )
        *layer_sizes, n_rows_to_merge = (layer["n_rows"] for layer in version["layers"])
        while layer_sizes and layer_sizes[-1] <= 2 * n_rows_to_merge:
            n_rows_to_merge += layer_sizes.pop()
        self._merge(version, len(layer_sizes))

    def read(self) -> DataFrame:
        """Return a snapshot as of the last committed upsert. It stays valid during later upserts.

        If the newer layers are small enough to broadcast, only rows whose keys appear in them are shuffled.
        """
        version = self._current()
        if not version["layers"]:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder} yet")
        base = self._read_layers(version, version["layers"][:1])
        if len(version["layers"]) == 1:
            return base
        updates = self._read_layers(version, version["layers"][1:])
        if not fits_broadcast(updates):
            return self._combine(base.unionByName(updates))
        updated_keys = updates.select(*columns(self._keys))
        unmatched, matched = (
            lookup(base, updated_keys, self._keys, how, nulls_match=True)
            for how in ("left_anti", "left_semi")
        )
        return unmatched.unionByName(self._combine(matched.unionByName(updates)))

    def compact(self) -> None:
        """Merge all layers into one, so that reading is a plain scan."""
        self._merge(self._current(), 0)

    def unused_layers(self) -> list[str]:
        """List unreferenced layer folders. They are kept for readers of older snapshots until deleted manually."""
        active_names = {layer["name"] for layer in self._current()["layers"]}
        stored_names = list_names(self._spark, f"{self._folder}/layers")
        return [
            f"{self._folder}/layers/{name}"
            for name in stored_names
            if name not in active_names
        ]
