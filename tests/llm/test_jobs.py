"""End-to-end tests for the corpus jobs and the five-stage pipeline."""

import hashlib
import math
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    append_insults,
    random_low_quality_text,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)
from tidymart.definitions import definition_path
from tidymart.llm import jobs

JOBS_WITH_SQL = [
    jobs.near_duplicates,
    jobs.nearest_vectors,
    jobs.near_duplicate_embeddings,
]
JOBS_WITHOUT_SQL = [
    jobs.deduplicated_lines,
    jobs.packed_sequences,
    jobs.bpe_round_trip,
    jobs.toxic_documents,
    jobs.language_model_scores,
    jobs.quality_scores,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return dict(
        pd.read_parquet(
            f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
        ).itertuples(index=False)
    )


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def get_labelled_holdout(scores_df, data_dir):
    scores_pdf = scores_df.toArrow().to_pandas()
    assert scores_pdf.held_out.tolist() == [
        get_fold(doc_id, 4) == 2 for doc_id in scores_pdf.doc_id
    ]
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet")
    return scores_pdf[scores_pdf.held_out].merge(
        labels_pdf, on="doc_id", suffixes=("", "_label")
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), definition_path(job).read_text(), sample_dir
    )


def test_jobs_return_no_rows_for_empty_tables(spark, tokenizer_dir, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    with ThreadPoolExecutor(5) as pool:
        assert not any(
            pool.map(
                lambda job: job(spark, data_dir).collect(),
                JOBS_WITH_SQL + JOBS_WITHOUT_SQL,
            )
        )


def test_checksums_match_reference_token_ids(
    spark, sample_dir, sample_texts, plain_ids
):
    ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            i,
            len(ids[i]) - 1,
            hashlib.sha256(ids[i][:-1]).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for i, text in sample_texts.items()
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_classifiers_meet_holdout_accuracy_thresholds(spark, sample_dir):
    quality = get_labelled_holdout(jobs.quality_scores(spark, sample_dir), sample_dir)
    assert (quality.predicted == quality.quality).mean() >= 0.97
    toxicity = get_labelled_holdout(jobs.toxic_documents(spark, sample_dir), sample_dir)
    assert (
        toxicity.toxic == toxicity.toxic_label
    ).mean() >= 0.93 and toxicity.toxic_label[toxicity.toxic].all()


@pytest.mark.parametrize(
    ("job", "untaught_score"), [(jobs.quality_scores, 1.0), (jobs.toxic_documents, 0.0)]
)
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, job, untaught_score):
    labels = [(doc_id, 0, 1) for doc_id in range(40) if get_fold(doc_id, 4) == 2]
    data_dir = write_corpus(
        tmp_path, [(doc_id, "some text") for doc_id in range(40)], labels
    )
    assert (
        collect_rows(job(spark, data_dir).select("score")) == [(untaught_score,)] * 40
    )


def test_unigram_baseline_uses_only_training_data_and_tree_model_outperforms_it(
    spark, sample_dir, sample_texts
):
    tokens = {
        doc_id: [*text.encode().lower().split(), None]
        for doc_id, text in sample_texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if get_fold(doc_id, 5) != 1
        for token in tokens[doc_id]
    )
    normalizer = (total := counts.total()) + 0.5 * (len(counts) + 1)
    baseline = {
        i: sum(math.log10((counts[token] + 0.5) / normalizer) for token in row)
        for i, row in tokens.items()
    }
    n_known = {i: sum(token in counts for token in row) for i, row in tokens.items()}
    expected = [
        (i, get_fold(i, 5) == 1, len(row), n_known[i], total, baseline[i])
        for i, row in tokens.items()
    ]
    scores_df = jobs.language_model_scores(spark, sample_dir)
    assert_same_rows(scores_df.drop("score"), expected)
    assert (
        sum(row.score - row.base_score for row in scores_df.where("held_out").collect())
        > 0
    )


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, plain_ids
):
    rng = random.Random(0)
    clean = {doc_id: random_prose(rng, 1 + doc_id % 9) for doc_id in range(150)}
    clean |= {
        doc_id: random_prose(rng, 9).replace("\n", " ") for doc_id in range(150, 160)
    }
    toxic = {
        doc_id: append_insults(rng, random_prose(rng)) for doc_id in range(200, 250)
    }
    low_quality = {doc_id: random_low_quality_text(rng) for doc_id in range(300, 350)}
    unique_text = random_prose(rng)
    duplicates = {
        400: clean[5],
        401: f"{unique_text}\n{clean[3]}",
        402: f"{clean[150]} Kari.",
    }
    labels = [
        (i, int(i not in low_quality), int(i in toxic))
        for i in clean | toxic | low_quality
        if i % 5
    ]
    data_dir = write_corpus(
        tmp_path / "in",
        list((clean | toxic | low_quality | duplicates).items()),
        labels,
    )

    pieces_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    expected_by_stage = {
        "toxicity": clean | low_quality | duplicates,
        "quality": clean | duplicates,
        "line_dedup": clean | {401: unique_text, 402: duplicates[402]},
        "near_dedup": clean | {401: unique_text},
    }
    for stage, texts in expected_by_stage.items():
        expected = [
            (doc_id, text, None, "test", len(text)) for doc_id, text in texts.items()
        ]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/out/{stage}"), expected)
    lengths = [
        (doc_id, len(plain_ids(text)) + 1)
        for doc_id, text in expected_by_stage["near_dedup"].items()
    ]
    assert_same_rows(pieces_df.groupBy("doc_id").sum("length"), lengths)


def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path, tokenizer_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, random_prose(random.Random(0), 3000)),
    ]
    data_dir = write_corpus(tmp_path, rows, [(0, None, None), (None, 0, 1)])
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, data_dir)
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(filtered_df.select("doc_id", "text"), rows)
    assert pack(spark, docs, data_dir).where("start = 0").count() == len(rows)
