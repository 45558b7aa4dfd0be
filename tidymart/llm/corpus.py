"""Helpers for reading documents, sizing shards and passing texts to NumPy in small batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.functions.names import column
from tidymart.llm.arrays import Ragged, lengths_to_offsets, run_starts
from tidymart.session import add_library_to_worker_path

BATCH_BYTES = 1 << 19
MAX_BROADCAST_KEYS = 1_000_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Make the library importable on workers, and reduce the Arrow batch size unless it is already configured.

    Spark's default 64 MB batch is held in memory several times, in the executor and in each of its Python workers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4_000_000)
    return add_library_to_worker_path(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return configure_corpus_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def count_shards(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed to hold the output of :func:`select_texts` at about ``shard_bytes`` each."""
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0]
    return max(1, math.ceil((n_bytes or 0) / shard_bytes))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows.

    ``keys`` should be materialized and have only a few fixed-width columns. Broadcasting avoids shuffling the wide side
    of a join. With more rows, or if the session disables broadcast joins, both sides are shuffled.
    """
    broadcast_enabled = (
        keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        F.broadcast(keys)
        if broadcast_enabled and keys.count() <= MAX_BROADCAST_KEYS
        else keys
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash, returning ``doc_id``, ``text`` and a ``targets`` array.

    Each target is 0 or 1, or -1 for any other label value. Conflicting labels for an id resolve to the maximum.
    """
    values = [column(name).try_cast("double") for name in label_cols]
    targets = F.array(
        *[F.max(F.when(value.isin(0, 1), value).otherwise(-1.0)) for value in values]
    )
    doc_targets = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        targets.alias("targets")
    )
    matched = doc_targets.where("array_max(targets) >= 0").join(
        select_texts(docs).select("doc_id"), "doc_id", "left_semi"
    )
    return select_texts(docs).join(
        F.broadcast(matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)),
        "doc_id",
    )


def batch_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each. Texts are never split, so a slice's last text can be any size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = [*run_starts(starts // max_bytes).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in batch_slices(batch["text"], max_bytes)
    )


def apply_text_udf(
    func: Callable[[Ragged], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to the bytes of ``text`` as an Arrow UDF, in small batches. Nulls are treated as empty strings."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        slices = list(batch_slices(texts)) or [slice(0)]
        return pa.concat_arrays([func(Ragged.of_bytes(texts[rows])) for rows in slices])

    return F.arrow_udf(apply_in_batches, result_type)(text.cast("string"))
