"""Multi-label toxicity classification using a classifier chain over word and stem features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import quote_identifier
from tidymart.llm.arrays import Ragged
from tidymart.llm.chains import ClassifierChain, fit_chain
from tidymart.llm.corpus import sample_labelled_documents, apply_text_udf
from tidymart.llm.words import build_translation_table, split_words

TOXICITY_THRESHOLD = 0.5
STEM_BYTES = (4, 5, 6, 7, 8)

_BATCH_SIZE = 1000
_WORD_SEPARATOR_TABLE = build_translation_table(whitespace + punctuation)


def _hash_features(texts: Ragged) -> Ragged:
    """Return 32-bit hashes of each text's words and stems. Stems let inflected forms share features."""
    words = split_words(texts, _WORD_SEPARATOR_TABLE)
    hashes = [
        words.hashes(stem_len).values.astype(np.int32) ^ (stem_len or 0)
        for stem_len in (None, *STEM_BYTES)
    ]
    features = Ragged(np.column_stack(hashes).ravel(), words.offsets * len(hashes))
    return features.where(
        (words.lengths[:, None] >= np.array([0, *STEM_BYTES])).ravel()
    )


def _index_features(hashes: Ragged, vocabulary: pa.Array) -> Ragged:
    """Map each row's hashes to indices in ``vocabulary``, dropping out-of-vocabulary hashes."""
    indices = pc.index_in(hashes.values, vocabulary).fill_null(-1).to_numpy()
    return Ragged(indices, hashes.offsets).where(indices >= 0)


def _build_feature_vocabulary(hashes: pa.ChunkedArray) -> tuple[pa.Array, Ragged]:
    """Return the vocabulary and each text's indices into it. Features unique to one text add no signal, so are dropped."""
    batches = [
        Ragged.of_lists(hashes[start : start + _BATCH_SIZE])
        for start in range(0, len(hashes) + 1, _BATCH_SIZE)
    ]
    all_hashes = np.concatenate([batch.values for batch in batches])
    all_hashes.sort()
    is_duplicate = np.append(all_hashes[1:] == all_hashes[:-1], False)
    vocabulary = pa.array(all_hashes[:-1][is_duplicate[:-1] & ~is_duplicate[1:]])
    del all_hashes, is_duplicate
    return vocabulary, Ragged.concatenate(
        [_index_features(batch, vocabulary) for batch in batches]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain with its category names and vocabulary of feature hashes."""

    categories: tuple[str, ...]
    features: pa.Array
    chain: ClassifierChain

    def probabilities(self, texts: Ragged) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        feature_indices = _index_features(
            _hash_features(texts), self.features
        ).distinct()
        return pa.StructArray.from_arrays(
            list(self.chain.probabilities(feature_indices).T), self.categories
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 8_000,
    n_folds: int = 4,
) -> ToxicityModel:
    """Fit a chain to the 0/1 ``categories`` columns of ``labels``, in order, on at most ``max_rows`` labelled documents.

    Only feature hashes are collected, for one text per id. Identical texts share a fold. A row with a null label is
    still used for its other categories. Null ids and labels without a matching document are ignored. A category with
    no positive examples, as with empty input, always gets probability 0.
    """
    features = apply_text_udf(
        lambda texts: _hash_features(texts).distinct().to_lists(),
        "array<int>",
        F.col("text"),
    )
    example = F.struct(
        F.xxhash64("text").alias("text_hash"), "targets", features.alias("features")
    ).alias("example")
    sample = (
        sample_labelled_documents(docs, labels, categories, max_rows)
        .select("doc_id", example)
        .groupBy("doc_id")
    )
    table = (
        sample.agg(F.min("example").alias("example"))
        .orderBy("doc_id")
        .select("example.*")
        .toArrow()
    )

    vocabulary, feature_indices = _build_feature_vocabulary(table["features"])
    targets = Ragged.of_lists(table["targets"]).values.reshape(-1, len(categories))
    chain = fit_chain(
        feature_indices,
        len(vocabulary),
        targets,
        table["text_hash"].to_numpy() % n_folds,
    )
    active_features = np.flatnonzero(chain.feature_weights.any(axis=0))
    pruned_chain = replace(
        chain, feature_weights=chain.feature_weights[:, active_features]
    )
    return ToxicityModel(
        tuple(categories), vocabulary.take(active_features), pruned_chain
    )


def toxicity_scores(model: ToxicityModel, text: Column) -> Column:
    """Return a non-null struct of per-category probabilities. Null text is scored as an empty string.

    Each word counts once regardless of position, so an insult has the same weight at the end of a very long text.
    Identical texts get identical scores.
    """
    return apply_text_udf(
        model.probabilities,
        ", ".join(f"{quote_identifier(name)} double" for name in model.categories),
        text,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    rejected: Sequence[str] = (),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold`` in every ``rejected`` category (default: all categories)."""
    scores = toxicity_scores(model, F.col("text"))
    return docs.where(
        ~reduce(
            or_, [scores[name] >= threshold for name in rejected or model.categories]
        )
    )
