"""The separator scan finds every document regardless of block boundaries."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose
from tidymart.llm.token_files import count_tokens, write_token_files


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (4, "<u4"), (1000, "<u2")]
)
def test_counts_documents_spanning_multiple_blocks(
    spark, tmp_path, block_tokens, dtype
):
    token_dir = tmp_path / "token files"
    token_dir.mkdir()
    files = {
        "a b.bin": [9, 9, 1, 2, 9, *[3] * 11, 9, 4, 4],
        "c%20.bin": [0x0900, 0, 5, 9],
        "d.bin": [7],
        "e.bin": [],
    }
    for name, token_ids in files.items():
        np.array(token_ids, dtype).tofile(token_dir / name)
    assert_same_rows(
        count_tokens(
            spark,
            str(token_dir),
            separator_id=9,
            dtype=dtype,
            block_tokens=block_tokens,
        ),
        [
            ("a b.bin", 0, 0, 0, True),
            ("a b.bin", 1, 1, 0, True),
            ("a b.bin", 2, 2, 2, True),
            ("a b.bin", 3, 5, 11, True),
            ("a b.bin", 4, 17, 2, False),
            ("c%20.bin", 0, 0, 3, True),
            ("d.bin", 0, 0, 1, False),
        ],
    )


def test_truncated_token_file_raises(spark, tmp_path):
    # Synthetic file truncated in the middle of a token ID.
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="cut.bin does not hold a whole number"):
        count_tokens(spark, str(tmp_path))


def test_token_counts_match_written_documents(spark, tmp_path, plain_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (99, random_prose(random.Random(0), 3000)),
    ]
    doc_index = write_token_files(documents(spark, rows), f"{tmp_path}/new folder")
    counts = count_tokens(spark, f"{tmp_path}/new folder", block_tokens=4096).join(
        doc_index, ["file", "doc_no"], "full"
    )
    assert_same_rows(
        counts.select("doc_id", "n_tokens"),
        [(doc_id, len(plain_ids(text))) for doc_id, text in rows],
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), f"{tmp_path}/new folder")
