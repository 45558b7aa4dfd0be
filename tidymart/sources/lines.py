"""Read records from delimited files of any size in parallel, keeping file order and without materializing a copy.

Files are read as plain text so that Spark can split them across tasks. A first pass collects per-split counts, which
give each split its starting line number. If no line ends inside a quoted field, each line is one record.

Otherwise, parsing a line depends on whether it starts inside quotes, which depends on the preceding lines. Each split
is therefore summarized for both initial quote states, a prefix scan over the splits resolves the actual state, and
each task merges its own lines into records. Only fragments of records that cross a split boundary are shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidymart.functions.delimited import SEPARATORS, ends_inside_quotes
from tidymart.operators.ordering import with_offset
from tidymart.session import add_library_to_worker_path
from tidymart.sources.parquet import materialize

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_SPLIT_METADATA_COLUMNS = [
    "file_path",
    "file_block_start",
    "file_block_length",
    "file_modification_time",
]
_SPLIT_TRANSITION_SCHEMA = (
    "split long, exit_0 boolean, exit_1 boolean, n_records_0 long, n_records_1 long"
)
_RECORD_FRAGMENT_SCHEMA = "file_start long, is_tab boolean, line_no long, record_no long, is_whole boolean, text string"


def _is_non_empty_line() -> Column:
    return ~F.col("text").isin("", "\r")


def _separator() -> Column:
    return F.when(F.col("is_tab"), "\t").otherwise(",")


def _strip_line_ending(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's batches of lines by file split."""

    def slice_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        split_ids = batch["split"].to_numpy()
        bounds = [
            0,
            *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1).tolist(),
            len(batch),
        ]
        return [batch[start:end] for start, end in pairwise(bounds) if start < end]

    return groupby(
        (chunk for batch in batches for chunk in slice_by_split(batch)),
        lambda chunk: chunk["split"][0].as_py(),
    )


def _get_flag_array(lines: pa.RecordBatch, name: str) -> np.ndarray:
    return lines[name].to_numpy(zero_copy_only=False)


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    Each line preserves, toggles or resets the state, so the state is the last reset value XOR all toggles since.
    """
    from_outside, from_inside = (
        np.append(starts_in_quotes, _get_flag_array(lines, name))
        for name in ("from_outside", "from_inside")
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_parity)), 0)
    )
    return from_outside[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and the number of records that start in it.

    Both are computed for a split starting outside (0) and inside (1) quotes.
    """
    for split_id, chunks in _group_by_split(batches):
        transition = {
            "split": split_id,
            "exit_0": False,
            "exit_1": True,
            "n_records_0": 0,
            "n_records_1": 0,
        }
        for lines in chunks:
            for entry_state in "01":
                in_quotes = _compute_quote_states(
                    lines, transition[f"exit_{entry_state}"]
                )
                transition[f"n_records_{entry_state}"] += int(
                    np.sum(~in_quotes[:-1] & _get_flag_array(lines, "is_filled"))
                )
                transition[f"exit_{entry_state}"] = bool(in_quotes[-1])
        yield pa.RecordBatch.from_pylist([transition])


def _merge_lines_into_fragments(
    lines: pa.RecordBatch, in_quotes: np.ndarray, records_before: int
) -> pa.RecordBatch:
    """Merge consecutive lines into record fragments. Only the first and last fragments can be incomplete records."""
    starts = np.append(0, np.flatnonzero(~in_quotes[1:-1]) + 1)
    bounds = np.append(starts, len(lines))
    is_record_start = ~in_quotes[starts] & _get_flag_array(lines, "is_filled")[starts]
    fragments = pa.record_batch(
        {
            **{
                name: lines[name].take(starts)
                for name in ("file_start", "is_tab", "line_no")
            },
            "record_no": records_before + np.cumsum(is_record_start) - 1,
            "is_whole": ~in_quotes[starts] & ~in_quotes[bounds[1:]],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(bounds, lines["text"].cast(pa.string())), "\n"
            ),
        }
    )
    return fragments.filter(is_record_start | in_quotes[starts])


def _iter_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each split's lines into record fragments, buffering an incomplete record until the next batch."""
    for _, chunks in _group_by_split(batches):
        buffer = None
        for chunk in chunks:
            if buffer is None:
                buffer = chunk[:0]
                first_row = chunk[:1].to_pylist()[0]
                starts_in_quotes = first_row["enters_inside"]
                n_records = first_row["records_before"]
            lines = pa.concat_batches([buffer, chunk])
            in_quotes = _compute_quote_states(lines, starts_in_quotes)
            if n_complete := int(np.flatnonzero(~in_quotes).max(initial=0)):
                yield (
                    fragments := _merge_lines_into_fragments(
                        lines[:n_complete], in_quotes[: n_complete + 1], n_records
                    )
                )
                starts_in_quotes = False
                n_records = (
                    fragments["record_no"][-1].as_py() + 1
                    if len(fragments)
                    else n_records
                )
            buffer = lines[n_complete:]
        if len(buffer):
            yield _merge_lines_into_fragments(
                buffer, _compute_quote_states(buffer, starts_in_quotes), n_records
            )


class DelimitedLines:
    """Reader for the delimited files in ``scan``, a text scan that uses LF as its line separator.

    If ``separator`` is omitted, it is inferred per file: tab if the first non-empty line contains one, else comma.
    Lines are numbered from 0 across all files in path order. A file is identified by its first line number,
    ``file_start``.
    """

    def __init__(self, scan: DataFrame, separator: str | None = None):
        spark = add_library_to_worker_path(scan.sparkSession)
        # Pin the minimum partition count so every pass gets the same splits, even if executors are added or removed.
        if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
            spark.conf.set(
                _MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism
            )
        line_id = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("id")
        self._lines = scan.select(
            *[f"_metadata.{name}" for name in _SPLIT_METADATA_COLUMNS],
            line_id,
            F.col("value").alias("text"),
        )
        self._splits = self._describe_splits(separator)

    def _describe_splits(self, separator: str | None) -> DataFrame:
        text = F.col("text")
        non_empty_id = F.when(_is_non_empty_line(), F.col("id"))
        has_tab = text.contains("\t") if separator is None else F.lit(separator == "\t")

        def is_multiline(candidate: str) -> Column:
            return F.lit(separator in (None, candidate)) & ends_inside_quotes(
                text, F.lit(candidate)
            )

        split_stats = self._lines.groupBy(_SPLIT_METADATA_COLUMNS).agg(
            F.count("*").alias("n_lines"),
            F.min("id").alias("first_id"),
            F.min(non_empty_id).alias("filled_id"),
            F.min_by(has_tab, non_empty_id).alias("is_tab"),
            F.min_by(F.xxhash64(text), non_empty_id).alias("header_hash"),
            F.bool_or(text.contains('"')).alias("has_quotes"),
            *[
                F.bool_or(is_multiline(candidate)).alias(f"spans_{name}")
                for name, candidate in SEPARATORS.items()
            ],
        )
        splits = with_offset(
            materialize(split_stats),
            [F.col(name) for name in _SPLIT_METADATA_COLUMNS],
            "n_lines",
        )
        first_non_empty = F.expr(
            "if(filled_id IS NULL, NULL, (filled_id + offset - first_id AS no, is_tab, header_hash))"
        )
        file_window = Window.partitionBy("file_path")
        return splits.withColumn(
            "header", F.min(first_non_empty).over(file_window)
        ).select(
            "file_path",
            "file_block_start",
            F.xxhash64(*_SPLIT_METADATA_COLUMNS).alias("split"),
            F.expr("offset - first_id AS shift"),
            F.min("offset").over(file_window).alias("file_start"),
            F.expr("header.no AS header_no"),
            "header.header_hash",
            "has_quotes",
            F.expr("coalesce(header.is_tab, false) AS is_tab"),
            F.expr("if(header.is_tab, spans_tab, spans_comma) AS spans"),
        )

    def _placed_lines(self, splits: DataFrame) -> DataFrame:
        """Join each line to its split's metadata and add ``line_no``.

        The metadata is broadcast because a shuffle would lose the line order. It takes about 60 bytes per file split,
        far less than Spark already holds per split for task planning.
        """
        split_metadata = F.broadcast(
            splits.drop(
                "file_path", "file_block_start", "header_hash", "has_quotes", "spans"
            )
        )
        lines = self._lines.select(
            F.xxhash64(*_SPLIT_METADATA_COLUMNS).alias("split"), "id", "text"
        ).join(split_metadata, "split", "left")
        file_changed_error = F.raise_error(
            "A delimited file changed while it was being read"
        )
        return lines.withColumn(
            "line_no", F.col("id") + F.coalesce("shift", file_changed_error)
        )

    @cached_property
    def _overview(self) -> Row:
        aggregates = (
            "any(spans) AS spans",
            "any(has_quotes) AS has_quotes",
            "min(header_hash) = max(header_hash) AS alike",
        )
        return self._splits.selectExpr(*aggregates).first()

    @cached_property
    def _quoted_splits(self) -> DataFrame:
        """The splits with their initial and final quote states, record offset and file-level ``is_cut_off`` flag."""
        flags = self._flagged(self._splits).select(
            "split", "from_outside", "from_inside", "is_filled"
        )
        file_window = Window.partitionBy("file_path").orderBy("file_block_start")
        reset_state = F.last(
            F.expr("if(exit_0 = exit_1, exit_0 != flipped, NULL)"), ignorenulls=True
        ).over(file_window)
        return materialize(
            self._splits.join(
                flags.mapInArrow(_compute_split_transitions, _SPLIT_TRANSITION_SCHEMA),
                "split",
            )
            .withColumn(
                "flipped",
                F.count_if(F.expr("exit_0 AND NOT exit_1")).over(file_window) % 2 == 1,
            )
            .withColumn(
                "ends_inside", F.coalesce(reset_state, F.lit(False)) != F.col("flipped")
            )
            .withColumn(
                "enters_inside", F.lag("ends_inside", 1, False).over(file_window)
            )
            .withColumn(
                "n_records", F.expr("if(enters_inside, n_records_1, n_records_0)")
            )
            .withColumn(
                "records_before",
                F.sum("n_records").over(file_window) - F.col("n_records"),
            )
            .withColumn(
                "is_cut_off",
                F.max_by("ends_inside", "file_block_start").over(
                    Window.partitionBy("file_path")
                ),
            )
            .select(
                *self._splits.columns,
                "enters_inside",
                "ends_inside",
                "records_before",
                "is_cut_off",
            )
        )

    def _flagged(self, splits: DataFrame) -> DataFrame:
        """Return the numbered lines, flagging whether each ends inside quotes for either initial quote state."""
        text = F.col("text")
        return self._placed_lines(splits).withColumns(
            {
                "from_outside": ends_inside_quotes(text, _separator()),
                "from_inside": ~text.contains('"')
                | ends_inside_quotes(F.concat(F.lit('"'), text), _separator()),
                "is_filled": _is_non_empty_line(),
            }
        )

    @property
    def spans_lines(self) -> bool:
        """Whether any record spans multiple lines."""
        return bool(self._overview.spans)

    @property
    def has_quotes(self) -> bool:
        """Whether any line contains a double quote."""
        return bool(self._overview.has_quotes)

    @property
    def start_alike(self) -> bool:
        """Whether all non-empty files have the same header line."""
        return bool(self._overview.alike)

    def files(self) -> DataFrame:
        """Return ``file_path``, ``file_start``, ``separator`` and ``is_cut_off`` for each file that has any lines."""
        file_columns = (
            "file_path",
            "file_start",
            _separator().alias("separator"),
            "is_cut_off",
        )
        return self._quoted_splits.select(*file_columns).distinct()

    def numbered_records(self) -> DataFrame:
        """Return ``file_start``, ``separator``, ``line_no``, ``record_no`` and ``text`` for each record.

        A file's header is record 0. Empty lines and truncated files are skipped.
        """
        lines = self._flagged(self._quoted_splits).where("is_cut_off IS NOT TRUE")
        lines = lines.drop("id", "shift", "header_no", "is_cut_off")
        records = (
            lines.mapInArrow(_iter_record_fragments, _RECORD_FRAGMENT_SCHEMA)
            .where("is_whole")
            .drop("is_whole")
        )
        if not self._quoted_splits.where("enters_inside").isEmpty():
            fragments = (
                lines.where("enters_inside OR ends_inside")
                .mapInArrow(_iter_record_fragments, _RECORD_FRAGMENT_SCHEMA)
                .where("NOT is_whole")
            )
            sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))[
                "text"
            ]
            aggregates = F.min("line_no").alias("line_no"), F.array_join(
                sorted_texts, "\n"
            ).alias("text")
            records = records.unionByName(
                fragments.groupBy("file_start", "is_tab", "record_no").agg(*aggregates)
            )
        return records.withColumns(
            {"separator": _separator(), "text": _strip_line_ending(F.col("text"))}
        ).drop("is_tab")

    def records(self) -> DataFrame:
        """Return ``separator``, ``line_no``, ``is_header`` and ``text`` for each record.

        If there are no multiline records, this is a plain scan.
        """
        if self.spans_lines:
            return self.numbered_records().selectExpr(
                "separator", "line_no", "record_no = 0 AS is_header", "text"
            )
        return (
            self._placed_lines(self._splits)
            .where(_is_non_empty_line())
            .select(
                _separator().alias("separator"),
                "line_no",
                F.expr("line_no <=> header_no AS is_header"),
                _strip_line_ending(F.col("text")).alias("text"),
            )
        )
