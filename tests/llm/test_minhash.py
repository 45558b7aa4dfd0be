"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_words,
)
from tidymart.llm import minhash
from tidymart.llm.components import EDGE_SCHEMA, smallest_linked
from tidymart.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tidymart.llm.signatures import min_required_matches
from tidymart.llm.tiles import map_tiles


def brute_force_groups(rows, shingle_size):
    words = {doc_id: (text or "").encode().lower().split() for doc_id, text in rows}
    shingles = {
        i: {
            tuple(w[pos : pos + shingle_size])
            for pos in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for i, w in words.items()
    }
    non_empty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    edges = [
        (a, b)
        for a, b in combinations(non_empty_ids, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (i, len(shingles[i]), min_id, i == min_id)
        for i, min_id in reference_connected_components(shingles, edges).items()
    ]


def changed(rng, words, n_changes):
    mutated = list(words)
    for pos in rng.sample(range(len(mutated)), n_changes):
        mutated[pos] = f"changed{rng.randrange(3)}"
    return mutated


@pytest.mark.parametrize(
    ("session", "slice_seats"), [("spark", 256), ("spark_at_scale", 16)]
)
def test_groups_match_brute_force_near_similarity_threshold(
    request, session, slice_seats
):
    rng = random.Random(slice_seats)
    base_doc = random_words(rng, 100)
    shared_prefix = random_words(rng, 60)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [changed(rng, base_doc, rng.randint(1, 4)) for _ in range(150)]
    texts += [shared_prefix + random_words(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [unique_words[start : start + 93] for start in range(0, 300, 10)]
    texts += [random_words(rng, 30)] * 120 + [
        random_words(rng, rng.randint(1, 80)) for _ in range(40)
    ]
    texts += [
        long_doc := random_words(rng, 30_000),
        changed(rng, long_doc, 300),
        long_doc[:20_000] + random_words(rng, 10_000),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    docs = documents(request.getfixturevalue(session), rows)
    groups_df = find_near_duplicate_groups(
        docs, MinHashConfig(4, slice_seats=slice_seats)
    )
    assert_same_rows(groups_df, brute_force_groups(rows, 4))


@pytest.fixture
def n_seated(monkeypatch):
    """Record the number of rows sent to ``map_tiles`` in each pass."""
    row_counts = []

    def map_tiles_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return map_tiles(tiles_df, *args)

    monkeypatch.setattr(minhash, "map_tiles", map_tiles_spy)
    return row_counts


def test_avoids_all_pairs_comparison_with_shared_template_or_dissimilar_representative(
    spark, n_seated
):
    template, article = ([f"{prefix}{pos}" for pos in range(83)] for prefix in "ta")
    pages = [
        template + [f"p{page}w{pos}" for pos in range(14 + page % 16)]
        for page in range(500)
    ]
    partial_match = article + template[:40]
    near_duplicates = [[*article, f"issue{issue}"] for issue in range(500)]
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    partial_match,
                    *near_duplicates,
                    *pages,
                    pages[5] + ["more"],
                    pages[30][:-2],
                ],
            )
        )
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHashConfig(4, slice_seats=8)
    )
    assert_same_rows(groups_df, brute_force_groups(rows, 4))
    assert sum(n_seated) < 30 * len(rows)


def test_keeps_one_document_per_group_and_preserves_null_ids_and_empty_texts(spark):
    text = " ".join(random_words(random.Random(0), 80))
    expected = [
        (1, text),
        (1, text),
        (1, "another text"),
        (None, text),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs = documents(
        spark,
        [*expected, (2, f"{text} more"), (2, f"{text} more"), (3, "Another  TEXT")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_connected_components_match_when_edges_span_multiple_tasks(frame):
    rng = random.Random(0)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    expected = [
        (node, min_id)
        for node, min_id in reference_connected_components(range(60), edges).items()
        if node != min_id
    ]
    assert_same_rows(smallest_linked(frame(EDGE_SCHEMA, edges)), expected)
    assert_same_rows(
        smallest_linked(frame(EDGE_SCHEMA, edges), links_per_task=10), expected
    )


def test_match_threshold_is_derived_from_false_negative_rate():
    assert [min_required_matches(3, 0.5, rate) for rate in (0.1, 0.125, 0.5, 0.9)] == [
        0,
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="4 coordinates cannot"):
        MinHashConfig(n_coordinates=4)
