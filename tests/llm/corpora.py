"""Small test corpora. All text is synthetic, including the placeholder insults."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.operators.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row tokens token shard slice component_id kept score lines deleted text_hash vector count a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  they'll 'tis\n\n\n  42 3.14 !!! \t\r\n",
    "naïve café\u00a0 \u2003 \u3000x\x1c\x1d y \u0085 日本語のテキスト 📦📦 \u200d é",
    "<|endoftext|> \x00 trailing space ",
    "a" * 5000 + " " * 700 + "=" * 900,
]
INSULTS = ["grobnik", "snarfel", "blatzo"]

_SYLLABLES = "ka ri to me nu sa lo vi de pa é ü".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_lines: int = 4) -> str:
    """Generate random text with one sentence per line."""
    return "\n".join(
        " ".join(random_words(rng, rng.randint(8, 20))).capitalize() + "."
        for _ in range(n_lines)
    )


def random_low_quality_text(rng: random.Random) -> str:
    """Generate text that is repetitive, all caps with exclamation marks, or pipe-delimited."""
    words = random_words(rng, rng.randint(30, 60))
    return rng.choice(
        [" ".join(words[:2] * 25), "!! ".join(words).upper(), " | ".join(words)]
    )


def append_insults(
    rng: random.Random, text: str, stems: Sequence[str] = INSULTS
) -> str:
    """Append two insults with random suffixes to the text."""
    return f"{text} {' '.join(rng.choice(stems) + suffix for suffix in random_words(rng, 2))}."


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. They must not affect any operator."""
    return df.select("*", *[F.lit("other").alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, coalesced to three partitions, with conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def write_corpus(
    folder: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write ``(doc_id, text)`` rows, ``(doc_id, quality, toxic)`` labels and an empty embeddings table as Parquet."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, None, "test", text and len(text) or 0)
                for doc_id, text in rows
            ],
        ),
        "labels": (
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "embeddings": (
            {
                "vec_id": long_type,
                "embedding": pa.list_(pa.float32()),
                "label": pa.int32(),
            },
            [],
        ),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, (schema, table_rows) in tables.items():
        records = [dict(zip(schema, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def reference_connected_components(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
