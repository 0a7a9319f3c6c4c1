"""Five-stage pipeline from raw documents to packed training sequences. Part of ``doortally.llm``.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input schema.

    spark-submit corpus_pipeline.py <directory with documents.parquet> <new output directory>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from doortally.llm import jaccard, language, mixing, packing, substrings
from doortally.llm.queries import (
    MIX_MAX_COPIES,
    MIX_SCALE,
    SEQUENCE_TOKENS,
    read_table,
    source_weights,
)
from doortally.llm.runtime import store
from doortally.llm.tokens import Vocabulary
from doortally.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents that match no known language."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and drop documents left with no words."""
    return substrings.deduplicate_passages(docs, window=13)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mixing.mix_sources(docs, source_weights, MIX_SCALE, MIX_MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return each chunk's position, checksum and token ids."""
    chunks = packing.pack_documents(docs, Vocabulary.load(spark), SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), source), SEQUENCE_TOKENS
    ).write.parquet(output)
