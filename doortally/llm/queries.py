"""Queries that run each operator with production settings on a folder of ``documents``, ``pages`` and ``embeddings``.

Each query returns one compact row per document, piece or neighbour, with checksums in place of text and token ids,
so that results are easy to compare between runs.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from doortally.llm import (
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    sharding,
    substrings,
    token_store,
    warc,
)
from doortally.llm.tokens import Vocabulary
from doortally.workspace import create_scratch_folder

SEQUENCE_TOKENS = 1024
SHARDS = 40
# Per-document storage overhead in a shard, excluding the text itself.
RECORD_OVERHEAD_BYTES = 16
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1."""
    return list(islice(cycle([5, 2, 1]), len(sources)))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return the position of each piece."""
    pieces_df = packing.pack_documents(
        read_table(spark, folder, "documents"), Vocabulary.load(spark), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` from training to measure accuracy."""
    hash_bucket = crc32(col("doc_id").cast("string")) % 4
    docs_df = read_table(spark, folder, "documents").withColumn(
        "held_out", hash_bucket.eqNullSafe(2)
    )
    model = language.train_language_model(docs_df.filter(~col("held_out")))
    predictions_df = language.identify_languages(
        docs_df.select("doc_id", "held_out", "text"), model
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.similarity_components(
        read_table(spark, folder, "documents"), threshold=0.8, shingle_words=5
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard.

    Assignments are not guaranteed to be stable when a shard is added, so ``grown_shard`` is null.
    """
    sized_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(_text_or_empty()).alias("text_crc32"),
        unhex(sha2(_text_or_empty(), 256)).alias("content"),
    )
    assigned_df = sharding.assign_shards(
        sized_df, SHARDS, col("size"), group=col("content"), order=["doc_id"]
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, and return word counts and a hash of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), 13
    )
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read the records back."""
    archive_dir = create_scratch_folder(spark)
    records_df = warc.read_records(
        warc.write_archive(read_table(spark, folder, "pages"), archive_dir), archive_dir
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to entropy-coded files, then read the documents back."""
    output_dir = create_scratch_folder(spark)
    blocks = token_store.write_tokens(
        read_table(spark, folder, "documents"), output_dir, Vocabulary.load(spark)
    )
    docs_df = token_store.read_tokens(blocks, output_dir)
    return docs_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, searching all embeddings."""
    vectors_df = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df),
        vectors_df.filter(col("vec_id") % 50 == 0),
        k=5,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a source mix of 150% of the corpus, with upsampling capped at 2x."""
    plan_df = mixing.plan_mix(
        read_table(spark, folder, "documents"),
        source_weights,
        MIX_SCALE,
        MIX_MAX_COPIES,
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
