"""A language-agnostic quality classifier: gradient-boosted trees over document-level text statistics."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.llm.arrays import Ragged, run_starts
from tidymart.llm.boosting import Forest, fit_forest
from tidymart.llm.corpus import sample_labelled_documents, apply_text_udf
from tidymart.llm.words import shingles, split_words

QUALITY_THRESHOLD = 0.7

BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": punctuation.encode().translate(None, b".,;:!?"),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

_BYTE_TO_CLASS = bytes(
    next(
        (
            index
            for index, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)


def _count_byte_classes(texts: Ragged) -> dict[str, np.ndarray]:
    n_classes = len(BYTE_CLASSES) + 1
    classes = np.frombuffer(texts.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    counts = np.bincount(
        texts.owners * n_classes + classes, minlength=len(texts) * n_classes
    ).reshape(-1, n_classes)
    return dict(zip(BYTE_CLASSES, counts.T, strict=False))


def _frequencies(hashes: Ragged) -> Ragged:
    """Count the occurrences of each distinct hash within each row."""
    row_bits = np.uint64(len(hashes).bit_length() + 1)
    keys = np.sort(
        hashes.owners.astype(np.uint64) << np.uint64(64) - row_bits
        | hashes.values >> row_bits
    )
    starts = run_starts(keys)
    return Ragged(
        np.diff(starts, append=len(keys)), np.searchsorted(starts, hashes.offsets)
    )


def document_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    """Compute size, character, word, line and repetition features for each text, keyed by feature name."""
    words = split_words(texts)
    class_counts = _count_byte_classes(texts)
    hashes = words.hashes()
    trigrams = shingles(hashes, 3)
    word_counts = _frequencies(hashes)
    trigram_counts = _frequencies(trigrams)
    n_bytes, n_words, n_trigrams = (
        np.maximum(rows.lengths, 1) for rows in (texts, hashes, trigrams)
    )
    word_probs = word_counts.values / n_words[word_counts.owners]
    return {
        "n_bytes": texts.lengths,
        "n_words": hashes.lengths,
        **{f"{name}_share": count / n_bytes for name, count in class_counts.items()},
        "words_per_line": hashes.lengths / (class_counts["line_break"] + 1),
        "words_per_sentence": hashes.lengths / (class_counts["full_stop"] + 1),
        "mean_word_length": hashes.reduce(np.add, words.lengths) / n_words,
        "longest_word": hashes.reduce(np.maximum, words.lengths),
        "short_word_share": hashes.reduce(np.add, words.lengths <= 3, np.int64)
        / n_words,
        "distinct_word_share": word_counts.lengths / n_words,
        "top_word_share": word_counts.reduce(np.maximum, word_probs),
        "word_entropy": -word_counts.reduce(np.add, word_probs * np.log2(word_probs)),
        "distinct_triple_share": trigram_counts.lengths / n_trigrams,
        "top_triple_share": trigram_counts.reduce(np.maximum, trigram_counts.values)
        / n_trigrams,
    }


def _statistics_matrix(texts: Ragged) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _statistics_lists(texts: Ragged) -> pa.Array:
    return Ragged.of_matrix(_statistics_matrix(texts)).to_lists()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 50_000,
) -> Forest:
    """Train a classifier for the binary ``label_col`` of ``labels`` on at most ``max_rows`` labelled documents.

    Features are collected to the driver, but texts are not. Null labels, null ids and labels with no matching document
    are ignored. If there are no labels, the model scores every text as 1.
    """
    features = apply_text_udf(_statistics_lists, "array<double>", F.col("text"))
    sample = sample_labelled_documents(docs, labels, [label_col], max_rows).select(
        "doc_id", "targets", features.alias("row")
    )
    table = (
        sample.groupBy("doc_id", "targets")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        Ragged.of_lists(table["row"]).padded(), Ragged.of_lists(table["targets"]).values
    )


def quality_score(model: Forest, text: Column) -> Column:
    """Return the probability that a text is high quality. Never null: a null text is scored as an empty string.

    The score depends only on the full text, so identical texts get identical scores.
    """
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(_statistics_matrix(texts))),
        "double",
        text,
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``threshold``. Preserves all columns and does not shuffle."""
    return docs.where(quality_score(model, F.col("text")) >= threshold)
