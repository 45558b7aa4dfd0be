"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose labelled documents
are used to train the two classifiers. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.llm.corpus import configure_corpus_session, read_corpus_table
from tidymart.llm.jobs import train_quality_model, train_toxicity_model
from tidymart.llm.line_dedup import drop_repeated_lines
from tidymart.llm.minhash import drop_near_duplicates
from tidymart.llm.packing import pack_documents
from tidymart.llm.quality import drop_low_quality
from tidymart.llm.toxicity import drop_toxic
from tidymart.sources.files import create_scratch_folder
from tidymart.sources.parquet import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier chain flags as toxic. Nothing is dropped without toxic training examples."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), rejected=["toxic"])


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the boosted tree model classifies as low quality.

    Null text is scored as an empty string. Nothing is dropped if there are no labels.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks found in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    configure_corpus_session(spark)
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Near duplicates have at least 80% Jaccard similarity on five-word shingles. Documents without words are kept.
    """
    configure_corpus_session(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 1,024, returning one row per document piece with its token ids."""
    configure_corpus_session(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written to Parquet under the stage name and read back, so losing an executor recomputes at
    most one stage. Results are written to ``output`` if given, otherwise to a scratch directory under
    ``spark.checkpoint.dir`` that exists for the lifetime of the application.
    """
    output_dir = output.rstrip("/") if output else create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
