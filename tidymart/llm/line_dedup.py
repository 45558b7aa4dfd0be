"""Remove blocks of lines that already appear in an earlier document, using pairwise alignment.

Shared line hashes identify overlapping documents. Each document is paired with every earlier document that shares a
rare line with it. Ignoring frequent lines would leave the most duplicated passages in place, so documents containing
one are paired with just the earliest of them. A line too short to be a block is only removed along with adjacent lines,
so each minimal run that extends it to a block is also paired with the earliest document containing that run. The number
of pairs is therefore linear in the number of lines. Each pair is aligned with patience diff.

A line that appears in only one document can never match, so alignment runs on *outlines*: a document's shared lines and
their positions. The full text is shuffled only once, to remove the duplicate blocks.
"""

from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.functions.names import quote_identifier
from tidymart.llm.arrays import Ragged
from tidymart.llm.corpus import broadcast_if_small, select_texts
from tidymart.llm.patience import find_copied_blocks
from tidymart.operators.joins import lookup
from tidymart.sources.parquet import materialize, materialize_step

BLOCK_SCHEMA = (
    "doc_id long, text_hash long, source_id long, first_line long, last_line long"
)

_WHITE_SPACE = " \t\r\x0b\x0c"
_ROW_KEYS = ["doc_id", "text_hash"]
_OUTLINE_FIELDS = ["place", "line_no", "line_hash", "n_bytes"]
_SHORT_OUTLINE_THRESHOLD = 64


@dataclass(frozen=True)
class AlignmentConfig:
    """Thresholds for selecting document pairs and accepting their common blocks as duplicates.

    A line is rare if it occurs at most ``rare_count`` times in the corpus. A block must have at least
    ``min_block_bytes``, so a short line such as "Yes." is not a duplicate on its own.
    """

    rare_count: int = 8
    min_block_bytes: int = 20

    def is_long_enough(self, lines: list[tuple[int, int]]) -> bool:
        """Return whether the lines, given as (hash, length) pairs, total at least ``min_block_bytes``."""
        return sum(n_bytes for _, n_bytes in lines) >= self.min_block_bytes

    def short_runs(self, lines: list[Hashable]) -> Iterator[slice]:
        """Yield minimal blocks that start or end with a short line. These cover the short lines of any longer block."""
        for start, line in enumerate(lines):
            if not isinstance(line, tuple) or line[1] >= self.min_block_bytes:
                continue
            for step in (1, -1):
                end, n_bytes = start + step, line[1]
                while 0 <= end < len(lines) and isinstance(lines[end], tuple):
                    if (n_bytes := n_bytes + lines[end][1]) >= self.min_block_bytes:
                        yield slice(min(start, end), max(start, end) + 1)
                        break
                    end += step


def _lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``place`` indexes non-blank lines, while ``line_no`` indexes all lines."""

    def to_line_struct(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            F.xxhash64(line).alias("line_hash"),
            F.octet_length(line).alias("n_bytes"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    lines = F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["n_bytes"] > 0
    )
    doc_lines = texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines")
    )
    # Use posexplode_outer so the optimizer does not add an emptiness check that computes the lines a second time.
    exploded = doc_lines.select(
        *_ROW_KEYS, F.posexplode_outer("lines").alias("place", "line")
    )
    return exploded.where("doc_id IS NOT NULL AND line IS NOT NULL").select(
        *_ROW_KEYS, "place", "line.*"
    )


def _build_outlines(lines: DataFrame, rare_count: int) -> DataFrame:
    """For each document with shared lines, return its flattened ``outline`` and the earlier documents to align with."""
    line_keys = ["line_hash", "n_bytes"]
    id_bounds = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    line_stats = lines.groupBy(line_keys).agg(
        *id_bounds, (F.count("*") <= rare_count).alias("is_rare")
    )
    shared_lines = lookup(
        lines,
        materialize(line_stats.where("first < last").drop("last")),
        line_keys,
        "inner",
    )
    # Collect all document ids only for rare lines. Frequent lines also partition by doc_id to keep windows small.
    doc_ids = F.collect_set("doc_id").over(
        Window.partitionBy(*line_keys, F.when(~F.col("is_rare"), F.col("doc_id")))
    )
    earlier_ids = F.filter(
        F.array_append("met", F.col("first")),
        lambda source_id: source_id < F.col("doc_id"),
    )
    grouped = shared_lines.withColumn("met", doc_ids).groupBy(_ROW_KEYS)
    return grouped.agg(
        F.flatten(F.sort_array(F.collect_set(F.array(*_OUTLINE_FIELDS)))).alias(
            "outline"
        ),
        F.array_distinct(F.flatten(F.collect_set(earlier_ids))).alias("sources"),
    )


def _insert_gap_markers(
    outline: np.ndarray, other: np.ndarray | None = None
) -> tuple[list[Hashable], list[int]]:
    """Return an outline's lines and line numbers, with a unique sentinel wherever lines were omitted.

    A long outline is first filtered to the lines that also appear in ``other``.
    """
    rows = outline.reshape(-1, len(_OUTLINE_FIELDS))
    if other is not None and len(rows) > _SHORT_OUTLINE_THRESHOLD:
        other_rows = other.reshape(-1, len(_OUTLINE_FIELDS))
        rows = rows[
            np.isin(
                *(
                    side[:, _OUTLINE_FIELDS.index("line_hash")]
                    for side in (rows, other_rows)
                )
            )
        ]
    lines, line_numbers, expected_position = [], [], 0
    for position, line_no, line_hash, n_bytes in rows.tolist():
        if position != expected_position:
            lines.append(object())
            line_numbers.append(line_no)
        lines.append((line_hash, n_bytes))
        line_numbers.append(line_no)
        expected_position = position + 1
    return lines, line_numbers


def _find_run_sources(outlines: DataFrame, method: AlignmentConfig) -> DataFrame:
    """Collect as ``holders`` the earliest sources of each document's repeated :meth:`AlignmentConfig.short_runs`."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_outlines = Ragged.of_lists(batch["outline"])
            row_indices = []
            hashes = []
            for row in range(len(batch)):
                lines, _ = _insert_gap_markers(batch_outlines[row])
                digests = {
                    blake2b(repr(lines[run]).encode(), digest_size=8).digest()
                    for run in method.short_runs(lines)
                }
                row_indices += [row] * len(digests)
                hashes += digests
            row_keys = batch.select(_ROW_KEYS).take(np.array(row_indices, np.int64))
            yield row_keys.append_column(
                "run_hash", np.frombuffer(b"".join(hashes), np.int64)
            )

    runs = outlines.select(*_ROW_KEYS, "outline").where(
        F.size("outline") > len(_OUTLINE_FIELDS)
    )
    runs = materialize(
        runs.mapInArrow(hash_runs, "doc_id long, text_hash long, run_hash long")
    )
    id_bounds = runs.groupBy("run_hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_runs = lookup(
        runs,
        materialize(id_bounds.where("first < last").drop("last")),
        "run_hash",
        "inner",
    )
    return (
        shared_runs.where("first < doc_id")
        .groupBy(_ROW_KEYS)
        .agg(F.collect_set("first").alias("holders"))
    )


def _find_pair_blocks(
    target: list[Hashable], source: list[Hashable], method: AlignmentConfig
) -> list[range]:
    """Return the aligned blocks, plus minimal common blocks that the alignment skipped in favour of other matches."""

    def find_minimal_blocks(lines: list[Hashable]) -> list[slice]:
        long_indices = (
            i
            for i, line in enumerate(lines)
            if isinstance(line, tuple) and line[1] >= method.min_block_bytes
        )
        return [*method.short_runs(lines), *(slice(i, i + 1) for i in long_indices)]

    blocks = list(find_copied_blocks(target, source, method.is_long_enough))
    covered = {position for block in blocks for position in block}
    if uncovered := [
        run
        for run in find_minimal_blocks(target)
        if not covered.issuperset(range(run.start, run.stop))
    ]:
        source_runs = {tuple(source[run]) for run in find_minimal_blocks(source)}
        blocks += dict.fromkeys(
            range(run.start, run.stop)
            for run in uncovered
            if tuple(target[run]) in source_runs
        )
    return blocks


def _find_aligned_blocks(texts: DataFrame, method: AlignmentConfig) -> DataFrame:
    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = Ragged.of_lists(batch["outline"])
            sources = Ragged.of_lists(batch["source_outline"])
            blocks = []
            for row in range(len(batch)):
                lines, line_numbers = _insert_gap_markers(targets[row], sources[row])
                pair_blocks = _find_pair_blocks(
                    lines, _insert_gap_markers(sources[row], targets[row])[0], method
                )
                blocks += [
                    (row, line_numbers[block[0]], line_numbers[block[-1]])
                    for block in pair_blocks
                ]
            row_indices, first_lines, last_lines = (
                np.array(blocks, np.int64).reshape(-1, 3).T
            )
            pair_keys = batch.select([*_ROW_KEYS, "source_id"]).take(row_indices)
            yield pair_keys.append_column("first_line", first_lines).append_column(
                "last_line", last_lines
            )

    outlines = materialize(
        _build_outlines(materialize(_lines(texts)), method.rare_count)
    )
    source_id = F.explode(
        F.array_union("sources", F.coalesce("holders", "sources"))
    ).alias("source_id")
    pairs = outlines.join(
        _find_run_sources(outlines, method), _ROW_KEYS, "left"
    ).select(*_ROW_KEYS, "outline", source_id)
    source_outlines = outlines.selectExpr(
        "doc_id AS source_id", "outline AS source_outline"
    )
    return lookup(pairs, source_outlines, "source_id", "inner").mapInArrow(
        align_pairs, BLOCK_SCHEMA
    )


def find_repeated_blocks(
    docs: DataFrame, method: AlignmentConfig = AlignmentConfig()
) -> DataFrame:
    """Return the blocks of lines in each ``doc_id`` that match an earlier document, ``source_id``.

    ``first_line`` and ``last_line`` are zero-based and inclusive. Lines are trimmed, then compared by 64-bit hash and
    length. Blank lines are skipped. Blocks may overlap. ``text_hash`` distinguishes rows with the same id.
    """
    return materialize_step(
        docs.sparkSession, lambda: _find_aligned_blocks(select_texts(docs), method)
    )


def _remove_repeated_blocks(docs: DataFrame, method: AlignmentConfig) -> DataFrame:
    """Return each ``row`` as a struct with its new ``text`` and ``n_deleted``. Unchanged rows are not shuffled."""
    blocks = find_repeated_blocks(docs, method)
    line_numbers = blocks.select(
        *_ROW_KEYS, F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    )
    deletions = materialize(
        line_numbers.groupBy(_ROW_KEYS).agg(
            F.collect_set(F.col("line_no").cast("int")).alias("deleted")
        )
    )
    affected_keys = broadcast_if_small(deletions.select(_ROW_KEYS))

    text = F.col("text").cast("string")
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias(
        "text_hash"
    )
    rows = docs.select(*key_cols, F.struct("*").alias("row"))
    unchanged = rows.join(affected_keys, _ROW_KEYS, "left_anti").select(
        "row", F.col("row.text").cast("string"), F.lit(0)
    )
    affected = rows.join(affected_keys, _ROW_KEYS, "left_semi").join(
        deletions, _ROW_KEYS
    )
    affected = affected.withColumn(
        "lines", F.split(F.col("row.text").cast("string"), "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "deleted"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return unchanged.union(
        affected.select("row", deduped_text, F.size("deleted"))
    ).toDF("row", "text", "n_deleted")


def deduplicate_lines(
    docs: DataFrame, method: AlignmentConfig = AlignmentConfig()
) -> DataFrame:
    """Remove the blocks found by :func:`find_repeated_blocks` from each document.

    Returns ``doc_id``, ``text``, ``n_lines_deleted`` and ``n_chars_deleted`` for every input row.

    Documents are ordered by id, so the first occurrence of every line is kept and an exact duplicate becomes empty.
    Lines repeated only within one document are kept. Texts are aligned in full, regardless of length.

    Null or empty texts and rows with a null id are returned unchanged. Rows with the same id are processed separately
    and are not deduplicated against each other. Empty input produces empty output.
    """
    return _remove_repeated_blocks(docs, method).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "text",
        F.col("n_deleted").cast("long").alias("n_lines_deleted"),
        F.coalesce(F.length("row.text") - F.length("text"), F.lit(0))
        .cast("long")
        .alias("n_chars_deleted"),
    )


def drop_repeated_lines(
    docs: DataFrame, method: AlignmentConfig = AlignmentConfig()
) -> DataFrame:
    """Deduplicate text as in :func:`deduplicate_lines`, keeping all columns and dropping rows that lose every line."""
    remaining = _remove_repeated_blocks(docs, method).where(
        (F.col("n_deleted") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        [
            F.col("text" if name == "text" else f"row.{quote_identifier(name)}")
            for name in docs.columns
        ]
    )
