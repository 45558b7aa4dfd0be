"""Test the accuracy of the quality and toxicity classifiers on held-out rows. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    append_insults,
    random_low_quality_text,
    random_prose,
)
from tidymart.llm.arrays import Ragged, sigmoid
from tidymart.llm.boosting import fit_forest
from tidymart.llm.chains import fit_chain
from tidymart.llm.corpus import sample_labelled_documents
from tidymart.llm.quality import (
    document_statistics,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from tidymart.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_scores


def test_document_statistics_match_hand_computed_values():
    stats = document_statistics(
        Ragged.of_bytes(pa.array([None, "Go go go go\nhome!!"]))
    )
    expected = {
        "n_words": 5,
        "upper_case_share": 1 / 18,
        "exclamation_share": 2 / 18,
        "words_per_line": 2.5,
    }
    expected |= {
        "longest_word": 6,
        "top_word_share": 0.8,
        "distinct_word_share": 0.4,
        "distinct_triple_share": 2 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] for values in stats.values())


def test_forest_learns_interaction_and_vectorized_scores_match_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.3)
    forest = fit_forest(rows[:2000], targets[:2000].astype(float))
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == targets[2000:]) > 0.97

    def traverse_tree(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves, strict=True))
    margins = np.array(
        [
            forest.prior + sum(traverse_tree(row, *tree) for tree in trees)
            for row in rows[:20]
        ]
    )
    assert forest.probabilities(rows[:20]) == pytest.approx(sigmoid(margins))


def test_sample_respects_limit_and_contains_only_labelled_documents(spark, frame):
    labels = frame(
        "doc_id long, good int",
        [(0, None), (None, 1), (1, 7), *[(i, 1) for i in range(2, 500)], (2, 0)],
    )
    docs = documents(spark, [(None, "x"), *[(i, "x") for i in range(10)]])
    assert sample_labelled_documents(docs, labels, ["good"], 5).count() == 5
    assert_same_rows(
        sample_labelled_documents(docs, labels, ["good"], 50),
        [(i, "x", [1.0]) for i in range(2, 10)],
    )


def test_quality_filter_keeps_only_prose_and_handles_edge_cases(spark, frame):
    rng = random.Random(0)
    texts = [
        (
            random_prose(rng, rng.randint(1, 9))
            if doc_id % 4
            else random_low_quality_text(rng)
        )
        for doc_id in range(400)
    ]
    labels = frame(
        "doc_id long, quality int",
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)],
    )
    model = fit_quality_model(documents(spark, list(enumerate(texts))), labels)

    prose_rows = [(None, random_prose(rng, 9000)), (1, texts[1]), (1, texts[1])]
    test_docs = documents(spark, [*prose_rows, *list(enumerate(texts))[300:]])
    filtered_df = drop_low_quality(test_docs, model)
    assert filtered_df.columns == test_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        prose_rows + [(i, texts[i]) for i in range(300, 400) if i % 4],
    )
    edge_case_docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    scores = dict(
        collect_rows(edge_case_docs.select("text", quality_score(model, F.col("text"))))
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_chain_uses_earlier_classifier_only_if_predictive_out_of_fold():
    topics = np.arange(1200) % 60
    rows = Ragged(topics, np.arange(1201))
    first_target = (topics < 20).astype(float)
    targets = np.column_stack(
        [first_target, np.where(np.arange(1200) < 120, first_target, -1)]
    )
    chain = fit_chain(rows, 60, targets, folds=np.arange(1200) // 60 % 4)
    assert not chain.feature_weights[1].any()
    assert np.array_equal(chain.probabilities(rows)[:, 1] > 0.5, first_target)
    topic_fold_chain = fit_chain(rows, 60, targets, folds=topics % 4)
    assert (
        abs(topic_fold_chain.earlier_weights[1, 0]) < 0.1 * chain.earlier_weights[1, 0]
    )


def test_toxicity_model_detects_each_category_in_unseen_texts_and_inflections(
    spark, frame
):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(700):
        is_insult = doc_id % 5 == 0
        is_threat = doc_id % 7 == 0
        text = (
            append_insults(rng, random_prose(rng)) if is_insult else random_prose(rng)
        )
        texts.append(
            (doc_id, append_insults(rng, text, ["zonkwa"]) if is_threat else text)
        )
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    train_labels = frame(
        "doc_id long, insult int, threat int, toxic int",
        [*labels[:500], (3, None, 0, None)],
    )
    model = fit_toxicity_model(
        documents(spark, texts), train_labels, train_labels.columns[1:]
    )

    scores = toxicity_scores(model, F.col("text"))
    flags = [(scores[name] > 0.5).cast("int") for name in model.categories]
    predictions_df = documents(spark, texts[500:]).select("doc_id", *flags)
    assert_same_rows(predictions_df, labels[500:])
    long_text = random_prose(rng, 9000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), texts[1], texts[1]]
    docs = documents(spark, [*clean_rows, (None, append_insults(rng, long_text))])
    assert drop_toxic(docs, model).columns == docs.columns
    assert_same_rows(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)
