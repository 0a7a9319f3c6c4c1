"""A compressed file format for the token ids of a corpus, with independently decodable blocks.

Folder layout:

``frequencies``
    The frequency table shared by all blocks: a little-endian 32-bit frequency per token id, zlib-compressed.
``blocks/<first token>-<digest>.rans``
    Concatenated blocks of whole documents. Sorting the files by name gives corpus order.
``index``
    One Parquet row per block, with its file location and corpus position. Only the files it lists are part of the store.

A block consists of ``_HEADER``, the arrays in ``_ARRAY_TYPES``, and a CRC-32 of both. It stores the rANS lane states
from which decoding starts, so it does not depend on earlier blocks.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from doortally.functions.numbers import array_literal
from doortally.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from doortally.llm.rans import FrequencyTable
from doortally.llm.runtime import Batches, map_batches, working_tables
from doortally.llm.task_files import TaskFile, prepare_output_folder, open_file
from doortally.llm.tokens import ID_TYPE, Vocabulary
from doortally.sources import files
from doortally.workspace import get_shuffle_partitions

_MAGIC = b"rAN1"
# Magic bytes, starting token offset, document, lane and word counts, and CRC-32s of the frequency table and token ids.
_HEADER = struct.Struct("<4sQIIIII")
# Document ids, their validity mask, document lengths, lane states and encoded words.
_ARRAY_TYPES = ("<i8", "?", "<u4", "<u8", "<u4")
_CHECKSUM = struct.Struct("<I")
_TOKENS_PER_LANE = 512
_INDEX_SCHEMA = pa.schema(
    {"file": "string", "offset": "int64", "length": "int64"}
    | {
        "start": "int64",
        "n_tokens": "int64",
        "min_doc_id": "int64",
        "max_doc_id": "int64",
    }
)
_DOCUMENTS_DDL = "doc_id long, start long, n_tokens long, ids binary"
# Tokenized documents, staged until the frequency table is built. Each partition (``section``) ends with a summary
# row that holds only its counts per token id.
_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int64", "n_tokens": "int64", "ids": "binary"}
    | {"section": "int32", "counts": pa.map_(pa.int64(), pa.int64())}
)


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, block_tokens: int = 1 << 20
) -> DataFrame:
    """Tokenize the documents, write them to a new folder in ascending ``doc_id`` order, and return the index.

    Token frequencies are computed over the whole corpus. A block holds about ``block_tokens`` tokens, or more if a
    single document exceeds that. A null or empty text is encoded as just the end-of-text token. Null ids sort last,
    and ties on ``doc_id`` are broken by a hash of the text.
    """
    spark = docs.sparkSession
    uri = prepare_output_folder(spark, folder)
    id_type = vocabulary.narrowest_type()
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    texts_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    with working_tables(spark) as materialize:
        schema = from_arrow_schema(_TOKENIZED_SCHEMA)
        tokenized_df = materialize(
            map_batches(
                texts_df,
                _tokenize_section,
                schema,
                vocabulary=vocabulary,
                id_type=id_type,
            )
        )
        counts_df = tokenized_df.select(
            "section", explode("counts").alias("id", "count")
        )
        table = FrequencyTable.from_counts(
            _collect_sums_by_key(counts_df, "id", "count")
        ).to_bytes()
        files.write_bytes(spark, f"{folder}/frequencies", table)

        partition_offsets = lengths_to_offsets(
            _collect_sums_by_key(counts_df, "section", "count")
        ).tolist()
        documents_df = tokenized_df.where(isnotnull("start")).drop("counts")
        global_offsets_df = documents_df.withColumn(
            "start",
            col("start") + array_literal(partition_offsets, "bigint")[col("section")],
        )
        options = {
            "folder": f"{uri}/blocks",
            "table": table,
            "block_tokens": block_tokens,
            "id_type": id_type,
        }
        map_batches(
            global_offsets_df,
            _write_blocks,
            from_arrow_schema(_INDEX_SCHEMA),
            **options,
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the block index: ``file``, ``offset``, ``length``, ``start``, ``n_tokens``, ``min_doc_id``, ``max_doc_id``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_tokens(index_df: DataFrame, folder: str) -> DataFrame:
    """Decode the blocks listed in ``index_df`` in parallel. A corrupt block raises an error.

    Returns each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens``, and ``ids`` as
    little-endian 32-bit integers.
    """
    spark = index_df.sparkSession
    # Repartition explicitly: index rows are tiny, so Spark would otherwise assign all blocks to a few tasks.
    index_df = index_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    table = files.read_bytes(spark, f"{folder}/frequencies")
    return map_batches(
        index_df,
        _read_blocks,
        _DOCUMENTS_DDL,
        folder=f"{files.get_qualified_uri(spark, folder)}/blocks",
        table=table,
    )


def encode_block(
    documents: pa.Table, table: FrequencyTable, id_type: np.dtype | str = ID_TYPE
) -> bytes:
    """Encode consecutive documents, given as ``doc_id``, ``start`` and ``ids`` of ``id_type``, into one block."""
    ids, offsets = unpack(documents["ids"], id_type)
    ids = ids.astype(ID_TYPE, copy=False)
    states, words = table.encode(ids, lanes=len(ids) // _TOKENS_PER_LANE + 1)
    start = documents["start"][0].as_py()
    doc_ids = documents["doc_id"]
    arrays = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(),
        np.diff(offsets),
        states,
        words,
    )
    block = _HEADER.pack(
        _MAGIC,
        start,
        len(documents),
        len(states),
        len(words),
        table.checksum,
        zlib.crc32(ids),
    )
    block += b"".join(
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _ARRAY_TYPES, strict=True)
    )
    return block + _CHECKSUM.pack(zlib.crc32(block))


def decode_block(block: bytes, table: FrequencyTable) -> pa.RecordBatch:
    body = memoryview(block)[: -_CHECKSUM.size]
    if (
        not block.startswith(_MAGIC)
        or _CHECKSUM.pack(zlib.crc32(body)) != block[len(body) :]
    ):
        raise ValueError("A block of token ids is damaged.")
    _, start, num_docs, num_lanes, num_words, table_checksum, ids_checksum = (
        _HEADER.unpack_from(body)
    )
    if table_checksum != table.checksum:
        raise ValueError(
            "A block of token ids was written with another frequency table."
        )
    arrays, byte_offset = [], _HEADER.size
    for dtype, count in zip(
        _ARRAY_TYPES, (num_docs, num_docs, num_docs, num_lanes, num_words), strict=True
    ):
        arrays.append(np.frombuffer(body, dtype, count, byte_offset).copy())
        byte_offset += arrays[-1].nbytes
    doc_ids, has_id, lengths, states, words = arrays
    offsets = lengths_to_offsets(lengths)
    ids = table.decode(states, words, offsets[-1])
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("A block of token ids doesn't decode to what was written.")
    columns = [
        pa.array(doc_ids, mask=~has_id),
        start + offsets[:-1],
        np.diff(offsets),
        pack(ids, offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _collect_sums_by_key(df: DataFrame, key_col: str, value_col: str) -> np.ndarray:
    """Collect per-key sums into a dense array. Keys must be bounded, such as token ids or shuffle partition ids."""
    sums = dict(df.groupBy(key_col).agg(F.sum(value_col)).collect())
    return np.array(
        [sums.get(key, 0) for key in range(max(sums, default=0) + 1)], np.int64
    )


def _tokenize_section(
    batches: Batches, vocabulary: Vocabulary, id_type: np.dtype
) -> Batches:
    """Yield each document's token ids and partition-local ``start``, followed by a summary row of token counts."""
    partition_id = TaskContext.get().partitionId()
    start = 0
    counts = np.zeros(0, np.int64)
    for batch, ids, offsets in vocabulary.encode(batches):
        columns = [
            batch["doc_id"],
            start + offsets[:-1],
            np.diff(offsets),
            pack(ids.astype(id_type), offsets),
        ]
        yield pa.record_batch(
            [*columns, [partition_id] * len(batch), [None] * len(batch)],
            schema=_TOKENIZED_SCHEMA,
        )
        start += len(ids)
        previous_counts = counts
        counts = np.bincount(ids, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
    counts_by_id = list(
        zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist(), strict=True)
    )
    yield pa.RecordBatch.from_pylist(
        [{"section": partition_id, "counts": counts_by_id}], _TOKENIZED_SCHEMA
    )


def _group_into_blocks(
    batches: Batches, block_tokens: int
) -> Iterator[tuple[int, pa.Table]]:
    """Group documents into blocks, yielding each with the start offset of the contiguous run of blocks it is in.

    A task may receive several non-contiguous ranges of the corpus, in any order.
    """
    buffered, run_start, block_id, end = [], 0, -1, -1
    for batch in batches:
        starts = batch["start"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        for start_row, end_row in pairwise(
            run_offsets(
                starts // block_tokens, starts - lengths_to_offsets(lengths)[:-1]
            )
        ):
            start = int(starts[start_row])
            if buffered and (start != end or start // block_tokens != block_id):
                yield run_start, pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start_row, end_row - start_row))
            run_start = run_start if start == end else start
            block_id = start // block_tokens
            end = starts[end_row - 1] + lengths[end_row - 1]
    if buffered:
        yield run_start, pa.Table.from_batches(buffered)


def _write_blocks(
    batches: Batches, folder: str, table: bytes, block_tokens: int, id_type: np.dtype
) -> Batches:
    frequency_table = FrequencyTable.from_bytes(table)
    for run_start, blocks in groupby(
        _group_into_blocks(batches, block_tokens), itemgetter(0)
    ):
        entries = []
        with TaskFile(folder, f"{run_start:020}", ".rans") as file:
            for _, documents in blocks:
                block = encode_block(documents, frequency_table, id_type)
                doc_ids = documents["doc_id"].drop_null().to_pylist()
                entries.append(
                    {
                        "offset": file.append(block),
                        "length": len(block),
                        "start": documents["start"][0].as_py(),
                        "n_tokens": documents["n_tokens"].to_numpy().sum(),
                        "min_doc_id": min(doc_ids, default=None),
                        "max_doc_id": max(doc_ids, default=None),
                    }
                )
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file.name} for entry in entries], _INDEX_SCHEMA
        )


def _read_blocks(batches: Batches, folder: str, table: bytes) -> Batches:
    frequency_table = FrequencyTable.from_bytes(table)
    for file_name, entries in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        with open_file(folder, file_name) as file:
            for entry in entries:
                yield decode_block(
                    file.read_at(entry["length"], entry["offset"]), frequency_table
                )
