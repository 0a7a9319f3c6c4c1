"""Substring deduplication across documents, using Rabin-Karp hashes of sliding word windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType

from doortally.llm.arrays import (
    lookup_indices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    run_offsets,
    unpack,
)
from doortally.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    hash_to_bucket,
    get_source_blocks,
    pack_responses,
    pack_requests,
)
from doortally.llm.columns import unpack_row_struct, build_row_schema, pack_row_struct
from doortally.llm.words import Words

# Base of the second rolling hash, which assigns each window to a bucket. Any large odd number works.
_BUCKET_BASE = np.uint64(0xD6E8FEB86659FD93)
_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_DDL = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns all rows and columns with ``text`` updated, and adds ``n_words`` (before removal), ``n_removed`` and
    ``removed``: the merged, zero-based word index intervals, with ``end`` exclusive. Words are not normalized.
    Windows are matched against the original input, so the first occurrence of a passage is kept. The remaining
    text keeps its whitespace, and a text with all its words removed becomes empty.

    Null and empty texts, texts shorter than the window and repeats within one document are left unchanged. Rows
    with the same id are not deduplicated against each other. Rows with a null id are excluded from matching.

    A false match requires a collision in both the 64-bit hash and the bucket, which comes from a second hash.
    Bucket size does not grow with the corpus, so the collision probability per window stays below 1 in 10**13.
    """
    deduplicated_df = _remove_passages_from_rows(docs, window, block_bytes)
    return unpack_row_struct(
        deduplicated_df, {name: col(name) for name in deduplicated_df.columns[1:]}
    )


def deduplicate_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping the input columns and dropping fully removed documents.

    If a numeric ``n_chars`` column exists, it is recomputed for the modified texts.
    """
    deduplicated_df = _remove_passages_from_rows(docs, window, BLOCK_BYTES).where(
        "n_removed = 0 or n_removed < n_words"
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns and isinstance(
        data_type := docs.schema["n_chars"].dataType, NumericType
    ):
        updates["n_chars"] = when(
            col("n_removed") > 0, length("text").cast(data_type)
        ).otherwise(col("row.n_chars"))
    return unpack_row_struct(deduplicated_df, updates)


def _remove_passages_from_rows(
    docs: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    packed_df = docs.select(
        pack_row_struct(docs, blank="text"),
        col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    blocks = Blocks.of(packed_df, block_bytes)
    num_buckets = blocks.count
    result_schema = build_row_schema(packed_df, _RESULT_DDL)

    def build_requests(block: pa.Table) -> pa.Table:
        return _deduplicate_block_windows(block, window, num_buckets)

    def remove_passages(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        # The cast reconciles nullability and time zone differences between Spark and Arrow in the caller's columns.
        return _remove_passages_from_block(
            block, unpack(duplicates["hashes"], np.uint64)[0], window
        ).cast(to_arrow_schema(result_schema))

    request_ddl = "hashes binary, doc_ids binary"
    return blocks.consult(
        build_requests,
        request_ddl,
        _find_cross_block_duplicates,
        "hashes binary",
        remove_passages,
        result_schema,
    )


def _extract_windows(
    block: pa.Table, window: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the block's words and each window's start word index and row index, skipping rows with a null id."""
    words = Words.of(block["text"])
    window_starts, offsets = words.windows(window)
    row_indices = offsets_to_segment_ids(offsets)
    if block["doc_id"].null_count:
        has_id = block["doc_id"].is_valid().to_numpy()[row_indices]
        window_starts = window_starts[has_id]
        row_indices = row_indices[has_id]
    return words, window_starts, row_indices


def _deduplicate_block_windows(
    block: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Return the block's distinct window hashes, each with its minimum document id within the block."""
    words, window_starts, row_indices = _extract_windows(block, window)
    hashes = words.rolling_hashes(window_starts, window)
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[row_indices]
    min_ids, distinct_mask = _min_id_per_hash(hashes, doc_ids)
    # Preserve row order so that the ids form runs, which compress well in the shuffle.
    bucket_ids = hash_to_bucket(
        words.rolling_hashes(window_starts[distinct_mask], window, _BUCKET_BASE),
        num_buckets,
    )
    return pack_requests(
        block, bucket_ids, hashes=hashes[distinct_mask], doc_ids=min_ids[distinct_mask]
    )


def _find_cross_block_duplicates(claims: pa.Table) -> pa.Table:
    """Return, for each block, the window hashes that also occur in another block with a smaller document id."""
    hashes, offsets = unpack(claims["hashes"], np.uint64)
    doc_ids, _ = unpack(claims["doc_ids"], np.int64)
    is_duplicate = doc_ids > _min_id_per_hash(hashes, doc_ids)[0]
    return pack_responses(
        get_source_blocks(claims, offsets)[is_duplicate], hashes=hashes[is_duplicate]
    )


def _min_id_per_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id for each entry's hash, and a mask that selects one entry per distinct hash."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    min_ids = np.empty_like(doc_ids)
    distinct_mask = np.zeros(len(hashes), bool)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], offsets[:-1]), np.diff(offsets)
    )
    distinct_mask[order[offsets[:-1]]] = True
    return min_ids, distinct_mask


def _remove_passages_from_block(
    block: pa.Table, duplicate_hashes: np.ndarray, window: int
) -> pa.Table:
    words, window_starts, row_indices = _extract_windows(block, window)
    hashes = words.rolling_hashes(window_starts, window)
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[row_indices]
    is_duplicate = (doc_ids > _min_id_per_hash(hashes, doc_ids)[0]) | (
        lookup_indices(hashes, duplicate_hashes) >= 0
    )
    starts, ends, row_indices = _merge_intervals(
        window_starts[is_duplicate], row_indices[is_duplicate], window
    )

    offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
    intervals = pa.StructArray.from_arrays(
        [starts - words.offsets[row_indices], ends - words.offsets[row_indices]],
        ["start", "end"],
    )
    rows_with_text = pa.array(
        np.arange(len(block)), mask=block["text"].is_null().to_numpy()
    )
    return pa.table(
        {
            "row": block["row"],
            "text": _remove_intervals(words, starts, ends, row_indices).take(
                rows_with_text
            ),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
            "removed": pa.ListArray.from_arrays(offsets.astype(np.int32), intervals),
        }
    )


def _merge_intervals(
    window_starts: np.ndarray, row_indices: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows that overlap or are adjacent, and return each interval's start, end and row index."""
    group_ids = np.cumsum(np.diff(window_starts, prepend=window_starts[:1]) > window)
    offsets = run_offsets(group_ids, row_indices)
    return (
        window_starts[offsets[:-1]],
        window_starts[offsets[1:] - 1] + window,
        row_indices[offsets[:-1]],
    )


def _remove_intervals(
    words: Words, starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray
) -> pa.Array:
    """Remove each word interval with its trailing whitespace, or all surrounding whitespace at a text boundary."""
    at_text_start = starts == words.offsets[row_indices]
    at_text_end = ends == words.offsets[row_indices + 1]
    start_bytes = np.select(
        [at_text_start, at_text_end],
        [words.text_offsets[row_indices], words.ends[starts - 1]],
        words.starts[starts],
    )
    end_bytes = np.where(
        at_text_end,
        words.text_offsets[row_indices + 1],
        words.starts.take(ends, mode="clip"),
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([start_bytes, end_bytes]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    bytes_removed_before = lengths_to_offsets(end_bytes - start_bytes)[
        np.searchsorted(row_indices, np.arange(len(words.text_offsets)))
    ]
    return pack(words.data[keep_mask], words.text_offsets - bytes_removed_before).cast(
        pa.string()
    )
