"""Joins that balance work across tasks even when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import column, columns
from tidymart.operators.missing import require_values
from tidymart.operators.partials import partial_aggregate
from tidymart.session import shuffle_partitions
from tidymart.sources.parquet import materialize

SALTS_PER_PARTITION = 4
ROWS_PER_BUCKET = 2000

_SALT = "__salt"
_TRACKED_KEYS_PER_PARTITION = 40
_MAX_SKETCH_SIZE = 1_000_000
_MAX_CACHED_PLANS = 64
_HOT_KEY_CACHE: dict[tuple[int, int, int], list[int]] = {}


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources in bytes. A source of unknown size counts as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether even the table's unreduced input is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_if_large(summary_df: DataFrame) -> DataFrame:
    """Materialize a lookup table expected to be far smaller than its input, unless that input is broadcastable."""
    return summary_df if fits_broadcast(summary_df) else materialize(summary_df)


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill more than half of an average shuffle partition.

    There are at most two such keys per partition, and the top-k sketch is sized accordingly.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    n_tracked = min(_TRACKED_KEYS_PER_PARTITION * n_partitions, _MAX_SKETCH_SIZE)
    hashes = df.select(F.xxhash64(*columns(keys)).alias("key"))
    sketch = F.expr(f"approx_top_k_accumulate(key, {n_tracked})")
    partials = partial_aggregate(
        hashes, [], F.count("*").alias("n"), sketch.alias("sketch")
    )
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {2 * n_partitions})"
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = (
        partials.groupBy(F.lit("all"))
        .agg(F.sum("n").alias("n_rows"), top_keys.alias("frequent"))
        .collect()
    )
    return [
        key
        for row in merged
        for key, n_rows in row.frequent
        if n_rows > max(row.n_rows / n_partitions / 2, 1)
    ]


def _get_cached_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return :func:`hot_key_hashes`, cached across lookups that share a query plan."""
    cache_key = (
        df.select(*columns(keys)).semanticHash(),
        input_bytes(df),
        shuffle_partitions(df.sparkSession),
    )
    if (hot_hashes := _HOT_KEY_CACHE.get(cache_key)) is None:
        if len(_HOT_KEY_CACHE) >= _MAX_CACHED_PLANS:
            _HOT_KEY_CACHE.clear()
        hot_hashes = _HOT_KEY_CACHE[cache_key] = hot_key_hashes(df, keys)
    return hot_hashes


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate the matching ``lookup_df`` rows for each salt value.

    The salt is a hash of the row, so a retried task sends every row to the same partition.
    """
    n_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    is_hot = F.xxhash64(*columns(keys)).isin(hot_hashes)
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    row_salt = F.when(
        is_hot, F.pmod(F.hash(*columns(hashable_cols)), F.lit(n_salts))
    ).otherwise(0)
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return df.withColumn(_SALT, row_salt), lookup_df.withColumn(
        _SALT, F.explode(lookup_salts)
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on key columns with the same names on both sides, preserving the column order of ``left``."""
    aliases = {key: f"__key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        (
            column(key).eqNullSafe(F.col(alias))
            if nulls_match
            else column(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    A lookup table known to be small is broadcast. Otherwise both sides are shuffled, and the hot keys of
    ``df``, including null, are salted. Adaptive query execution alone would not handle the skew: it skips
    joins where one side is an aggregate on the join key, as most lookup tables are.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Hot key detection scans the key columns;
    if ``df`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``keys_like``.
    The choice of hot keys affects only performance, never the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types, right_types = (
        [dict(side_df.dtypes).get(key) for key in keys] for side_df in (df, lookup_df)
    )
    if None in left_types or left_types != right_types:
        raise ValueError(
            f"The keys {keys} need the same types on both sides, not {left_types} and {right_types}"
        )
    if fits_broadcast(lookup_df):
        return join_on(df, F.broadcast(lookup_df), keys, how, nulls_match)
    key_source_df = df if keys_like is None else keys_like
    drops_nulls = how in ("inner", "left_semi") and not nulls_match
    hot_hashes = _get_cached_hot_keys(
        require_values(key_source_df, keys) if drops_nulls else key_source_df, keys
    )
    if not hot_hashes:
        return join_on(df, lookup_df, keys, how, nulls_match)
    return join_on(
        *_salt_hot_keys(df, lookup_df, keys, hot_hashes),
        [*keys, _SALT],
        how,
        nulls_match,
    ).drop(_SALT)


def grid_join(
    left: DataFrame, right: DataFrame, key: str, slice_rows: int = ROWS_PER_BUCKET
) -> DataFrame:
    """An inner join in which a key may have very many distinct rows on both sides.

    Each side of a key is cut into slices of about ``slice_rows``, and every two slices meet in a cell of their own.
    A key with few rows has one cell, and one that a side lacks has none.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    row_counts = {
        "__n_left": F.count_if("is_left"),
        "__n_right": F.count_if(~F.col("is_left")),
    }
    grid = tagged_keys.groupBy(key).agg(
        *[
            F.ceil(n_rows / slice_rows).alias(name)
            for name, n_rows in row_counts.items()
        ]
    )
    grid = materialize(grid.where("__n_left > 0 AND __n_right > 0"))

    def assign_buckets(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucket_exprs = {
            f"__{side}": F.pmod(F.xxhash64(*columns(df.columns)), f"__n_{side}"),
            f"__{other_side}": F.explode(F.expr(f"sequence(0, __n_{other_side} - 1)")),
        }
        return (
            lookup(df, grid, key, "inner").withColumns(bucket_exprs).drop(*row_counts)
        )

    # Force a sort-merge join: a broadcast would produce all of a key's pairs in the task reading the streamed side.
    bucketed_dfs = assign_buckets(left, "left", "right").hint("merge"), assign_buckets(
        right, "right", "left"
    )
    return (
        bucketed_dfs[0]
        .join(bucketed_dfs[1], [key, "__left", "__right"])
        .drop("__left", "__right")
    )
