"""Flat token files for model training: concatenated token ids with a separator after each document and no index.

The files can be on any file system accessible to both Spark and ``pyarrow.fs``, such as HDFS, S3 or a shared mount.
"""

import posixpath
import re
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymart.llm.corpus import split_batches
from tidymart.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    ENCODING_BATCH_BYTES,
    sanitize_texts,
    broadcast_vocabulary,
    tokenizer_encoder,
)
from tidymart.session import shuffle_partitions
from tidymart.sources.files import create_empty_folder
from tidymart.sources.parquet import materialize

END_OF_TEXT = 50256
FILE_TOKEN_DTYPE = "<u2"

_BLOCK_KEYS = ["file", "block_start"]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    *,
    separator_id: int = END_OF_TEXT,
    dtype: str = FILE_TOKEN_DTYPE,
) -> DataFrame:
    """Tokenize documents into one file per task in a new or empty folder, and return each document's location.

    The result has ``doc_id``, ``file`` and ``doc_no``, the document's 0-based index in that file. Each file is written
    atomically, and a retried task overwrites its own file. A null or empty text is written as just the separator.
    Every row is written, including those with null or duplicate ids. Empty input produces no files.
    """
    vocabulary_bc = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )
    folder_uri = create_empty_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_uri(folder_uri)
        file_name = f"tokens-{TaskContext.get().partitionId():05}.bin"
        n_docs = 0
        temp_path = posixpath.join(path, f".{file_name}.{uuid4().hex}")
        with file_system.open_output_stream(temp_path) as stream:
            for batch in split_batches(batches, ENCODING_BATCH_BYTES):
                ids = tokenizer_encoder(vocabulary_bc.value).encode(batch["text"])
                if (
                    separator_id in ids.values
                    or ids.values.max(initial=separator_id) > np.iinfo(dtype).max
                ):
                    raise ValueError(
                        f"All ids must fit {np.dtype(dtype)}, and no text may encode to {separator_id}"
                    )
                stream.write(ids.ended_with(separator_id).values.astype(dtype))
                locations = {
                    "file": pa.repeat(file_name, len(batch)),
                    "doc_no": n_docs + np.arange(len(batch)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations})
                n_docs += len(batch)
        if n_docs:
            file_system.move(temp_path, posixpath.join(path, file_name))
        else:
            file_system.delete_file(temp_path)

    return materialize(
        sanitize_texts(docs).mapInArrow(
            write_partition, "doc_id long, file string, doc_no long"
        )
    )


def _list_file_blocks(
    spark: SparkSession, folder: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per file block, spread evenly across partitions. Reads only file names and sizes."""
    files = spark.read.format("binaryFile").load(folder)
    file_name = F.col("_metadata.file_name")
    truncation_error = F.raise_error(
        F.format_string(
            f"%s does not hold a whole number of {token_bytes}-byte ids", file_name
        )
    )
    n_tokens = F.when(
        F.col("length") % token_bytes == 0, F.expr(f"length DIV {token_bytes}")
    ).otherwise(truncation_error)
    files = files.select(
        F.col("_metadata.file_path").alias("uri"), n_tokens.alias("file_tokens")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("file_tokens") - 1, F.lit(0)), F.lit(block_tokens)
    )
    blocks = files.withColumn("block_start", F.explode(starts))
    return blocks.repartition(shuffle_partitions(spark), "uri", "block_start")


def count_tokens(
    spark: SparkSession,
    folder: str,
    *,
    separator_id: int = END_OF_TEXT,
    dtype: str = FILE_TOKEN_DTYPE,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``file``, ``doc_no``, ``start``, ``n_tokens`` and ``terminated`` per document in a folder's token files.

    ``start`` is the document's token offset in the file, and ``n_tokens`` excludes the separator. Files of any size are
    scanned for separators in independent blocks. A prefix scan over one small row per block then gives each block the
    number of documents that end before it and the last end offset, so a document may span any number of blocks.

    Two consecutive separators delimit an empty document. Ids after a file's last separator form a document with
    ``terminated`` set to false. An empty file or folder produces no rows. A file truncated mid-id raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block_start"]
            end = min(block["block_start"] + block_tokens, block["file_tokens"])
            file_system, path = _resolve_uri(block["uri"])
            with file_system.open_input_file(path) as file:
                ids = np.frombuffer(
                    file.read_at((end - start) * token_bytes, start * token_bytes),
                    dtype,
                )
            ends = start + np.flatnonzero(ids == separator_id)
            if end == block["file_tokens"] and len(ids) and ids[-1] != separator_id:
                ends = np.append(ends, end)
            metadata = {
                "file": posixpath.basename(path),
                "file_tokens": block["file_tokens"],
                "block_start": start,
            }
            yield pa.RecordBatch.from_pylist([{**metadata, "ends": ends}])

    schema = "file string, file_tokens long, block_start long, ends array<long>"
    scanned_blocks = _list_file_blocks(
        spark, folder, token_bytes, block_tokens
    ).mapInArrow(find_document_ends, schema)
    blocks = materialize(
        scanned_blocks.withColumns(
            {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        *_BLOCK_KEYS,
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )

    def build_span(end: Column, index: Column) -> Column:
        return F.struct(
            (F.coalesce(F.get("ends", index - 1), "end_before") + 1).alias("start"),
            end.alias("end"),
        )

    bounds = F.transform("ends", build_span)
    documents = blocks.join(block_offsets, _BLOCK_KEYS).select(
        "*", F.posexplode(bounds).alias("place", "bounds")
    )
    return documents.selectExpr(
        "file",
        "docs_before + place AS doc_no",
        "bounds.start",
        "bounds.end - bounds.start AS n_tokens",
        "bounds.end < file_tokens AS terminated",
    )
