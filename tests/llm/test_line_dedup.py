"""Test that line deduplication removes only the blocks that align with an earlier document."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose
from tidymart.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    find_repeated_blocks,
)
from tidymart.llm.patience import align, find_copied_blocks

LINES = st.lists(st.integers(0, 8), max_size=25)


def test_alignment_prefers_unique_lines_as_anchors():
    assert align("}}}ab", "ab}}}") == [(3, 0), (4, 1)]
    assert align("x}a}y", "z}a}w") == [(1, 1), (2, 2), (3, 3)]


@settings(deadline=None)
@given(LINES, LINES)
def test_alignment_matches_equal_lines_in_order_and_blocks_cover_shared_lines_once(
    later, earlier
):
    matches = align(later, earlier)
    assert all(later[i] == earlier[j] for i, j in matches)
    assert all(
        i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:], strict=False)
    )
    covered = sorted(
        pos for block in find_copied_blocks(later, earlier, bool) for pos in block
    )
    assert covered == [pos for pos, line in enumerate(later) if line in earlier]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_keeps_long_lines_only_in_their_first_document(request, session):
    rng = random.Random(0)
    header, *line_pool = random_prose(rng, 150).split("\n")
    texts = [
        [header] * (i % 3 == 0) + rng.choices(line_pool, k=4) + [random_prose(rng, 1)]
        for i in range(200)
    ]
    texts += [texts[7]] * 100 + [
        long_doc := random_prose(rng, 3000).split("\n"),
        long_doc[1500:] + long_doc[:1500],
        [header] * 5000,
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        new_lines = [line for line in lines if line not in seen]
        expected.append(
            (
                doc_id,
                "\n".join(new_lines),
                len(lines) - len(new_lines),
                len("\n".join(lines)) - len("\n".join(new_lines)),
            )
        )
        seen.update(lines)
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    assert_same_rows(
        deduplicate_lines(documents(request.getfixturevalue(session), rows[::-1])),
        expected,
    )


def test_matches_short_lines_only_as_part_of_a_block(spark):
    first = "Yes.\nIts own line.\nA passage that is long enough.\nOk\nThe end"
    second = (
        "Yes.\nAnother line.\n  A passage that is long enough.\r\n\nOk\nNew\nThe end"
    )
    blocks_df = find_repeated_blocks(documents(spark, [(1, first), (2, second)]))
    assert_same_rows(blocks_df.drop("text_hash"), [(2, 1, 2, 4)])


def test_finds_block_whose_rare_lines_first_appear_in_separate_documents(spark):
    block = "twelve bytes\neleven more"
    docs = documents(
        spark, [(1, "twelve bytes"), (2, "eleven more"), (3, block), (4, block)]
    )
    assert_same_rows(find_repeated_blocks(docs).drop("text_hash"), [(4, 3, 0, 1)])


def test_finds_block_of_frequent_short_lines_in_every_duplicate(spark):
    duplicates = [(doc_id, "twelve bytes\neleven more") for doc_id in range(3, 15)]
    docs = documents(spark, [(1, "twelve bytes"), (2, "eleven more"), *duplicates])
    assert_same_rows(
        find_repeated_blocks(docs).drop("text_hash"),
        [(doc_id, 3, 0, 1) for doc_id in range(4, 15)],
    )


def test_line_deduplication_matches_brute_force(spark_at_scale):
    rng = random.Random(0)
    line_pool = [
        "Ok",
        "Yes.",
        "Thing.",
        "The end",
        "eleven more",
        "twelve bytes",
        *random_prose(rng, 3).split("\n"),
    ]
    texts = [
        rng.choices([*line_pool, f"Own {doc_id}"], k=rng.randint(1, 12))
        for doc_id in range(150)
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        blocks = {
            range(i, j): tuple(lines[i:j])
            for j in range(len(lines) + 1)
            for i in range(j)
        }
        duplicate_positions = {
            pos for span, block in blocks.items() if block in seen for pos in span
        }
        expected.append(
            (
                doc_id,
                "\n".join(
                    line
                    for pos, line in enumerate(lines)
                    if pos not in duplicate_positions
                ),
            )
        )
        seen.update(block for block in blocks.values() if len("".join(block)) >= 20)
    docs = documents(spark_at_scale, list(enumerate(map("\n".join, texts))))
    assert_same_rows(deduplicate_lines(docs).select("doc_id", "text"), expected)


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    line = "A line that is long enough to count."
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, ""),
        (21, " \t\n "),
        (1, f"{line}\n{line}"),
        (1, line),
        (None, line),
    ]
    docs = documents(
        spark,
        [
            *unchanged_rows,
            (2, f"{line}\n"),
            (3, f"x\n{line}"),
            (3, f"x\n{line}"),
            (3, f"{line}\ny"),
        ],
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [*unchanged_rows, (3, "x"), (3, "x"), (3, "y")],
    )
