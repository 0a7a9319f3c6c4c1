"""Letting every document learn something about its hashes from the whole corpus, without a row per hash.

Documents are dealt into blocks of a few megabytes, by a hash of the whole row, so that neither a source nor a
group of copies can fill one. Then:

1. ``ask`` sums up a block's hashes, one entry for each different hash, and packs them by bucket.
2. ``answer`` gets all entries of one bucket, and replies only to the blocks that have something to learn.
3. ``finish`` gets a block again, together with its replies.

A hash that is in every document thus costs one entry per block. The texts are shuffled once, since Spark reuses
that exchange for steps 1 and 3, and every step is a function of its input alone, so any task can be rerun.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from doortally.llm.arrays import group_by_label, pack, release_memory
from doortally.llm.runtime import ship_library
from doortally.workspace import get_shuffle_partitions

BLOCK_BYTES = 6 << 20


@dataclass
class Blocks:
    """Rows with a ``block`` from 0 to ``count - 1``. There are as many buckets, so these are of a like size."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Deal out rows that have a ``doc_id`` and a ``text``."""
        size = (
            rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0
        )
        count = max(get_shuffle_partitions(rows.sparkSession), size // block_bytes + 1)
        return cls(
            rows.withColumn(
                "block", pmod(xxhash64("doc_id", "text"), lit(count)).cast("int")
            ),
            count,
        )

    def consult(
        self,
        ask: Callable[[pa.Table], pa.Table],
        question: str,
        answer: Callable[[pa.Table], pa.Table],
        reply: str,
        finish: Callable[[pa.Table, pa.Table], pa.Table],
        result: StructType | str,
    ) -> DataFrame:
        """Run the three steps. ``question`` and ``reply`` declare the packed columns that follow the addresses."""
        ship_library(self.rows.sparkSession)
        ask, answer, finish = map(_releasing_memory, (ask, answer, finish))
        questions = self.rows.groupBy("block").applyInArrow(
            ask, f"bucket int, block int, {question}"
        )
        replies = questions.groupBy("bucket").applyInArrow(
            answer, f"block int, {reply}"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(finish, result)
        )


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket from the upper half of each hash, in the narrowest type, which sorts fastest."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )


def pack_requests(
    block: pa.Table, bucket: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """The questions of a block: a row for each bucket, with its entries of every column packed in their order."""
    questions = _pack_by_destination("bucket", bucket, columns)
    return questions.add_column(
        1, "block", pa.repeat(block["block"][0], len(questions))
    )


def get_source_blocks(questions: pa.Table, offsets: np.ndarray) -> np.ndarray:
    """The block that each unpacked entry came from."""
    return np.repeat(questions["block"].to_numpy(), np.diff(offsets))


def pack_responses(block: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """The replies of a bucket: a row for each block that gets any."""
    return _pack_by_destination("block", block, columns)


def _releasing_memory(step: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    def run(*tables: pa.Table) -> pa.Table:
        result = step(*tables)
        release_memory()
        return result

    # Spark counts a step's parameters, and shows its name in query plans.
    run.__signature__, run.__name__ = inspect.signature(step), step.__name__
    return run


def _pack_by_destination(
    name: str, address: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    order, addresses, offsets = group_by_label(address)
    packed = {
        column: pack(values[order], offsets) for column, values in columns.items()
    }
    return pa.table({name: addresses.astype(np.int32), **packed})
