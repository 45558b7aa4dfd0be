"""Near-duplicate detection for embeddings, using binary codes to select candidate pairs for an exact cosine check.

Exact duplicates are merged first. A label too large for one task is then partitioned into cells by random-hyperplane
LSH, with enough independent *bands* that a similar pair almost certainly shares a cell in one of them. Each pair is
assigned to the first such band, so it is counted once. A cell that is still too large, such as a dense cluster, is
split into slices and searched in tiles of two slices each. Only the codes are shuffled to all tiles. Full vectors are
joined in only for tiles where their estimated similarity plus the confidence bound reaches the threshold. Those tiles
return link counts and a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.arrays import Ragged
from tidymart.llm.binary_codes import (
    Codes,
    encode,
    error_bound,
    estimate,
    normalize_rows,
)
from tidymart.llm.components import smallest_linked, label_components, with_component_id
from tidymart.llm.tiles import map_tiles
from tidymart.operators.joins import lookup
from tidymart.sources.parquet import materialize, materialize_step

_ENCODED_SCHEMA = "vec_id long, scope long, size int, signs binary, factor float, levels binary, step float, cells array<long>"
_CELL_KEYS = ["scope", "band", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "row_slice", "column_slice"]
_DIGEST_COLUMNS = ["digest_1", "digest_2"]


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search settings for embedding deduplication.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``. LSH misses a pair exactly at the
    threshold with probability at most ``miss_rate``, and more similar pairs far less often. A pair is checked exactly
    unless its estimate is more than ``deviations`` standard deviations below the threshold. Cells and slices hold about
    ``slice_rows`` vectors.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-7
    deviations: float = 6.0
    slice_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError("min_cosine must lie between 0 and 1")

    def banding(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of bands and of hyperplanes per band for a label with ``n_vectors`` vectors."""
        n_planes = math.ceil(math.log2(max(n_vectors / self.slice_rows, 1)))
        band_miss_rate = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if n_planes else 1
        ), n_planes

    def code(
        self, banding: tuple[int, int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each vector with its binary codes and its LSH cell in each band."""
        n_bands, n_planes = banding
        for batch in batches:
            for n_dims in batch["size"].unique().to_pylist():
                rows = batch.filter(batch["size"].to_numpy() == n_dims)
                unit_vectors = normalize_rows(Ragged.of_lists(rows["vector"]).padded())
                planes = np.random.default_rng([self.seed, n_dims, 1]).standard_normal(
                    (n_bands, n_dims, n_planes)
                )
                cells = np.column_stack(
                    [
                        (unit_vectors @ band > 0) @ (1 << np.arange(n_planes))
                        for band in planes
                    ]
                )
                encoded = rows.drop_columns("vector")
                for name, field in encode(unit_vectors, self.seed)._asdict().items():
                    array = (
                        Ragged.of_matrix(field).to_binary()
                        if field.ndim == 2
                        else pa.array(field, pa.float32())
                    )
                    encoded = encoded.append_column(name, array)
                yield encoded.append_column("cells", Ragged.of_matrix(cells).to_lists())

    def possible_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's left and right row indices, and a mask of the candidate pairs between them.

        Pairs that are ruled out by their codes or assigned to another tile are excluded.
        """
        slices = tile["slice"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        n_dims = tile["size"][0].as_py()
        left, right = (
            np.flatnonzero(slices == tile[side][0].as_py())
            for side in ("row_slice", "column_slice")
        )
        signs, levels = (
            Ragged.of_bytes(tile[name]).padded() for name in ("signs", "levels")
        )
        codes = Codes(signs, tile["factor"].to_numpy(), levels, tile["step"].to_numpy())
        sides = codes.take(left), codes.take(right)
        bounds = error_bound(*sides, n_dims, self.min_cosine, self.deviations)
        is_candidate = estimate(*sides, n_dims) + bounds >= self.min_cosine
        if tile["row_slice"][0] == tile["column_slice"][0]:
            is_candidate &= ids[left, None] < ids[right]
        left, right, is_candidate = _drop_unpaired(left, right, is_candidate)
        for cells in (
            Ragged.of_lists(tile["cells"]).padded().T[: tile["band"][0].as_py()]
        ):
            is_candidate &= cells[left, None] != cells[right]
        return _drop_unpaired(left, right, is_candidate)

    def candidates(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to a candidate pair."""
        left, right, _ = self.possible_pairs(tile)
        return tile.take(np.union1d(left, right))

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs, returning each linked vector's link count and minimum connected id in the tile."""
        tile = tile.sort_by("vec_id")
        left, right, is_candidate = self.possible_pairs(tile)
        unit_vectors = normalize_rows(Ragged.of_lists(tile["vector"]).padded())
        matches = np.nonzero(
            is_candidate
            & (unit_vectors[left] @ unit_vectors[right].T >= self.min_cosine)
        )
        a = left[matches[0]]
        b = right[matches[1]]
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = (
            np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ).astype(np.int64)
        summary = {
            "vec_id": ids,
            "n_links": n_links,
            "smallest": ids[label_components(len(ids), a, b)],
        }
        return pa.table(summary).filter(n_links > 0)


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows = pair_mask.any(axis=1)
    columns = pair_mask.any(axis=0)
    return left[rows], right[columns], pair_mask[np.ix_(rows, columns)]


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit digest of the label and vector. The digest is null for invalid rows, which cannot be linked."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = has_keys & is_finite & F.exists(vector, lambda component: component != 0)
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        is_valid.alias("usable"),
    )
    digests = {
        name: F.when(F.col("usable"), F.xxhash64(F.lit(name), "label", "vector"))
        for name in _DIGEST_COLUMNS
    }
    return df.withColumns(digests)


def _assign_tiles(distinct: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Encode each vector and emit one row per tile it belongs to. A ``scope`` identifies a (label, dimension) pair."""
    with_size = distinct.withColumn("size", F.size("vector"))
    scopes = materialize(
        with_size.groupBy("label", "size").agg(
            F.min("vec_id").alias("scope"), F.count("*").alias("n")
        )
    )
    banding = config.banding(scopes.agg(F.max("n")).first()[0] or 0)
    with_scope = lookup(with_size, scopes, ["label", "size"], "inner").select(
        "vec_id", "scope", "size", "vector"
    )
    encoded = materialize(
        with_scope.mapInArrow(partial(config.code, banding), _ENCODED_SCHEMA)
    )

    exploded = encoded.select("*", F.posexplode("cells").alias("band", "cell"))
    cells = exploded.groupBy(_CELL_KEYS).count().where("count > 1")
    cells = materialize(
        cells.select(
            *_CELL_KEYS, F.ceil(F.col("count") / config.slice_rows).alias("n_slices")
        )
    )
    slice_pairs = lookup(exploded, cells, _CELL_KEYS, "inner").withColumns(
        {
            "slice": F.pmod(F.xxhash64("vec_id"), "n_slices"),
            "met": F.explode(F.expr("sequence(0, n_slices - 1)")),
        }
    )
    tile_cols = {
        "row_slice": F.least("slice", "met"),
        "column_slice": F.greatest("slice", "met"),
    }
    return slice_pairs.withColumns(tile_cols).drop("met", "n_slices")


def _find_duplicate_groups(
    embeddings: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    max_digest_row = F.max(F.struct(*_DIGEST_COLUMNS, "label", "vector")).alias("row")
    df = materialize(
        _with_digests(embeddings)
        .groupBy("vec_id")
        .agg(max_digest_row)
        .select("vec_id", "row.*")
    )
    by_vector = df.where("digest_1 IS NOT NULL").groupBy(
        *_DIGEST_COLUMNS, "label", "vector"
    )
    distinct = materialize(
        by_vector.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    tiles = _assign_tiles(distinct, config)
    candidates = materialize(
        map_tiles(tiles, _TILE_KEYS, config.candidates, tiles.schema)
    )
    with_vectors = lookup(
        candidates, distinct.select("vec_id", "vector", "copies"), "vec_id", "inner"
    )
    matches = materialize(
        map_tiles(
            with_vectors,
            _TILE_KEYS,
            config.confirm,
            "vec_id long, n_links long, smallest long",
        )
    )
    edges = materialize(
        matches.where("smallest < vec_id")
        .selectExpr("vec_id AS a", "smallest AS b")
        .distinct()
    )
    link_counts = distinct.join(
        matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")),
        "vec_id",
        "left",
    )
    link_counts = link_counts.selectExpr(
        *_DIGEST_COLUMNS, "vec_id", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    groups = materialize(
        with_component_id(link_counts, "vec_id", smallest_linked(edges)).drop("vec_id")
    )
    return lookup(
        df.select("vec_id", *_DIGEST_COLUMNS), groups, _DIGEST_COLUMNS
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def find_embedding_duplicate_groups(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Only vectors with the same ``label`` and dimension are compared, and every link is verified in double precision.
    ``n_links`` counts links to other vectors, ``component_id`` is the group's minimum id, and ``kept`` flags that id.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Rows with the same id are deduplicated, choosing one vector by hash. Rows with a null id also collapse to
    one row, which is kept and has no links. Empty input produces empty output.
    """
    return materialize_step(
        embeddings.sparkSession, lambda: _find_duplicate_groups(embeddings, config)
    )
