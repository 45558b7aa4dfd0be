"""Jobs that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymart.llm.boosting import Forest
from tidymart.llm.bpe import encode_documents
from tidymart.llm.corpus import in_fold, read_corpus_table
from tidymart.llm.embedding_dedup import find_embedding_duplicate_groups
from tidymart.llm.line_dedup import deduplicate_lines
from tidymart.llm.minhash import MinHashConfig, find_near_duplicate_groups
from tidymart.llm.packing import pack_documents
from tidymart.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from tidymart.llm.search import quantize, top_inner_products
from tidymart.llm.suffix_tree import fit_suffix_tree, score_documents
from tidymart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    toxicity_scores,
)
from tidymart.sources.files import Scratch


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens, returning one row per chunk with its token ids' CRC-32."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), decode=True
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def _read_training_tables(
    spark: SparkSession, data_dir: str, held_out: Column | None
) -> tuple[DataFrame, DataFrame]:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return docs, labels if held_out is None else labels.where(~held_out)


def train_quality_model(
    spark: SparkSession, data_dir: str, held_out: Column | None = None
) -> Forest:
    """Train boosted trees on the quality labels in a data directory."""
    return fit_quality_model(*_read_training_tables(spark, data_dir, held_out))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, with a quarter of them ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    score = quality_score(train_quality_model(spark, data_dir, held_out), F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report how much was removed per document."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def train_toxicity_model(
    spark: SparkSession, data_dir: str, held_out: Column | None = None
) -> ToxicityModel:
    """Train a classifier chain on the labels in a data directory: first ``spam`` (quality 0), then ``toxic``."""
    docs, labels = _read_training_tables(spark, data_dir, held_out)
    return fit_toxicity_model(
        docs,
        labels.selectExpr("doc_id", "1 - quality AS spam", "toxic"),
        ["spam", "toxic"],
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a toxicity score and ``toxic`` flag for all documents, with a quarter ``held_out`` from training."""
    held_out = in_fold(4, 2)
    scores = toxicity_scores(
        train_toxicity_model(spark, data_dir, held_out), F.col("text")
    )
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (scores["toxic"] >= TOXICITY_THRESHOLD).alias("toxic"),
        scores["toxic"].alias("score"),
        scores["spam"].alias("spam_probability"),
        held_out.alias("held_out"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for each embedding whose id is a multiple of 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree language model, with a fifth of them ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    with Scratch(spark).gathering() as model_tables:
        tree = fit_suffix_tree(docs.where(~held_out))
    scores = score_documents(docs, tree)
    model_tables.release()
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
