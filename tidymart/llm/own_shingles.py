"""Count the shingles exclusive to each text, which gives an upper bound on its similarity to any other text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.corpus import count_shards, split_batches
from tidymart.llm.parcels import BucketCodec
from tidymart.llm.signatures import shingle_sets
from tidymart.llm.tiles import map_tiles

_BUCKET_BYTES = 4 << 20
_OWNERSHIP_CODEC = BucketCodec({"shingles": np.uint64, "text_keys": np.int64})
_MULTIPLE_OWNERS = 0


def _resolve_owners(
    shingles: np.ndarray, text_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the key of the text containing each, or ``_MULTIPLE_OWNERS`` if shared."""
    unique_shingles, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return unique_shingles, np.where(
        counts == 1, text_keys[first_indices], _MULTIPLE_OWNERS
    )


def _count_exclusive(bucket: pa.Table) -> pa.Table:
    _, owners = _resolve_owners(*_OWNERSHIP_CODEC.open(bucket))
    return pa.table(
        list(np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)),
        ["text_key", "n_own"],
    )


def count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count shingles found in no other row as ``n_own`` per ``doc_id``, taking the minimum if it has several texts."""
    n_buckets = count_shards(texts, _BUCKET_BYTES)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BUCKET_BYTES):
            sets = shingle_sets(batch["text"], shingle_words)
            shingles, owners = _resolve_owners(
                sets.values, batch["text_key"].to_numpy()[sets.owners]
            )
            yield _OWNERSHIP_CODEC.deal(shingles % n_buckets, shingles, owners)

    keyed_texts = texts.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key")
    )
    bucket_counts = map_tiles(
        keyed_texts.mapInArrow(partition_shingles, _OWNERSHIP_CODEC.schema),
        ["bucket"],
        _count_exclusive,
        "text_key long, n_own long",
    )
    text_counts = keyed_texts.join(
        bucket_counts.groupBy("text_key").agg(F.sum("n_own").alias("n_own")),
        "text_key",
        "left",
    )
    return text_counts.groupBy("doc_id").agg(
        F.min(F.coalesce("n_own", F.lit(0))).alias("n_own")
    )
