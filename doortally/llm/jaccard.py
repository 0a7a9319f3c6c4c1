"""Exact, size-aware Jaccard similarity self-join on word shingles.

The split into small and large sets follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018).

1. Compute each shingle's document frequency. A shingle unique to one document cannot be in any intersection, so
   it is pruned, as is any set with too many unique shingles. Identical sets are deduplicated into one node.
2. Generate candidates by prefix filtering: with shingles sorted by ascending frequency, two similar sets share at
   least two prefix shingles. A *small* set enumerates every 2-subset of its prefix and is matched with sets that
   have the same subset. A *large* set has too many subsets, so it scans the inverted list of each prefix shingle.
   The small/large boundary minimizes the estimated cost. Subsets and single shingles are both called signatures.
3. Verify sets that share a signature exactly. Only connected components are needed, so the sets in a posting list
   are first compared with a pivot (its most typical set), and then only with sets in other components. The number
   of comparisons for a cluster of near-duplicates is therefore linear in its size rather than quadratic.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from doortally.functions.numbers import integer_divide
from doortally.llm.arrays import (
    lookup_indices,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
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
from doortally.llm.columns import unpack_row_struct, pack_row_struct
from doortally.llm.components import components_of
from doortally.llm.runtime import (
    Batches,
    map_batches,
    shuffles_released,
    store,
    working_tables,
)
from doortally.llm.words import Words
from doortally.operators.joins import salted_join
from doortally.operators.ordered import detect_hot_groups

PersistFn = Callable[[DataFrame], DataFrame]

_SETS_DDL = "doc_id long, digest binary, size long, shared array<long>, typicality float, scan_cost double"
_POSTINGS_DDL = (
    "signature long, node long, size long, max_partner long, typicality float"
)
# Pivot rounds continue while they find edges and the remaining candidates per posting exceed this budget.
_CANDIDATES_PER_POSTING = 32
# A posting list with more components than this is split across several tasks.
_COMPONENTS_PER_TILE = 256
_POSTINGS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as a fraction, so that all bounds use exact integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, value: float) -> "Threshold":
        if not 0 < value <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(*Fraction(value).limit_denominator(1_000_000).as_integer_ratio())

    def min_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that a set of this size shares with any similar set."""
        return -(-size * self.numerator // self.denominator)

    def max_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that is similar to one of ``size``, given ``overlap`` shared shingles."""
        return overlap * (self.numerator + self.denominator) // self.numerator - size


def similarity_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    boundary: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected when the Jaccard similarity of their shingle sets is at least ``threshold``. ASCII
    letters are lowercased, and a text with fewer than ``shingle_words`` words is one shingle. Shingles are compared
    by 64-bit hashes. Sets of ``boundary`` shingles or more are treated as large; the boundary defaults to the one
    with the lowest estimated cost and never affects the result.

    A text that is null or has no words has no shingles and forms its own component. Rows that share an id are
    separate documents. Rows with a null id are matched normally, and a component of only such rows has a null id.
    """
    bound = Threshold.of(threshold)
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    with working_tables(docs.sparkSession) as persist:
        with shuffles_released(docs.sparkSession):
            sets = persist(_build_ranked_sets(docs, bound, shingle_words, block_bytes))
        nodes = persist(_deduplicate_sets(sets))
        if boundary is None:
            boundary = find_min_cost_boundary(
                _estimate_costs_by_size(nodes, bound).collect()
            )
        postings = persist(
            map_batches(
                nodes.drop("digest"),
                _signatures,
                _POSTINGS_DDL,
                bound=bound,
                boundary=boundary,
            )
        )
        labels = _label_components(postings, nodes, bound, persist)

        members = sets.select("doc_id", "digest", col("size").alias("n_shingles"))
        digest_labels = persist(
            _join_labels(nodes.select("node", "digest"), labels).select(
                "digest", "label"
            )
        )
        min_doc_ids = (
            members.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(digest_labels, "digest")
        )
        component_ids = persist(
            min_doc_ids.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        )
        digest_labels = salted_join(
            digest_labels,
            component_ids,
            ["label"],
            detect_hot_groups(digest_labels, ["label"]),
            ["digest"],
        )
        assignments = salted_join(
            members,
            digest_labels,
            ["digest"],
            detect_hot_groups(members, ["digest"]),
            ["doc_id"],
            "left",
        )
        return store(
            assignments.select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component of ``similarity_components``, with all its columns.

    Texts without words match nothing, so they are kept. Rows with the same id and text are deduplicated to one.
    Rows that share only their id, or have a null id, are indistinguishable in the components: all are kept if any is.
    """
    components = similarity_components(docs, threshold, shingle_words)
    is_representative = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias(
        "leads"
    )
    id_stats = components.groupBy("doc_id").agg(
        is_representative, count("*").alias("rows")
    )
    flagged_ids = store(
        id_stats.filter(~col("leads") | (col("rows") > 1)).withColumnRenamed(
            "doc_id", "listed"
        )
    )

    rows = docs.select(pack_row_struct(docs), "doc_id")
    join_condition = col("doc_id").eqNullSafe(col("listed"))
    deduplicated = rows.join(flagged_ids, join_condition, "left_anti").select("row")
    if not (duplicate_ids := flagged_ids.filter("leads")).isEmpty():
        duplicate_groups = rows.join(
            duplicate_ids, join_condition, "left_semi"
        ).groupBy("doc_id", sha2(col("row.text"), 256))
        deduplicated = deduplicated.union(
            duplicate_groups.agg(
                min_by("row", col("row").cast("string")).alias("row")
            ).select("row")
        )
    return unpack_row_struct(deduplicated, {})


def find_min_cost_boundary(costs: Iterable[Row]) -> int:
    """Return the set size at which to switch from subset enumeration to list scans, given both costs per size class."""
    boundary, saving, best_saving = 0, 0.0, 0.0
    for size_class in sorted(costs, key=lambda row: row.max_size):
        saving += size_class.scan_cost - size_class.subset_cost
        if saving > best_saving:
            boundary = size_class.max_size + 1
            best_saving = saving
    return boundary


def _estimate_costs_by_size(nodes: DataFrame, bound: Threshold) -> DataFrame:
    """Estimate enumeration and scan costs for 16 size classes per power of two, a few hundred rows at most."""
    max_unmatched = integer_divide(
        col("size") * (bound.denominator - bound.numerator), bound.denominator
    ).cast("double")
    return nodes.groupBy(floor(16 * log2("size"))).agg(
        F.max("size").alias("max_size"),
        F.sum((max_unmatched + 2) * (max_unmatched + 1) / 2).alias("subset_cost"),
        F.sum("scan_cost").alias("scan_cost"),
    )


def _build_ranked_sets(
    docs: DataFrame, bound: Threshold, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Return each row's set ``size`` and ``digest`` and, if it could match, its ``shared`` shingles, rarest first."""
    blocks = Blocks.of(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text"), block_bytes
    )
    num_buckets = blocks.count

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = Words.of(block["text"], fold_case=True).shingle_sets(
            shingle_words
        )
        keys, counts = np.unique(
            _build_count_keys(shingles, num_buckets), return_counts=True
        )
        return pack_requests(
            block,
            keys >> 32,
            keys=keys.astype(np.uint32),
            counts=counts.astype(np.uint32),
        )

    def rank_shingles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _rank_shingles(block, totals, bound, shingle_words, num_buckets)

    return blocks.consult(
        count_shingles,
        "keys binary, counts binary",
        _sum_document_frequencies,
        "keys binary, totals binary",
        rank_shingles,
        _SETS_DDL,
    )


def _build_count_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Combine each shingle's bucket with the low 32 bits of its hash, which is all that is shuffled for counting.

    Key collisions are rare and only overcount, so they can retain an extra shingle but never drop one.
    """
    return hash_to_bucket(shingles, num_buckets).astype(
        np.uint64
    ) << 32 | shingles & np.uint64(0xFFFFFFFF)


def _sum_document_frequencies(counted: pa.Table) -> pa.Table:
    """Return to each block the document frequencies of its shingles that occur in more than one document."""
    keys, offsets = unpack(counted["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, unpack(counted["counts"], np.uint32)[0]).astype(
        np.float32
    )[key_indices]
    is_shared = totals > 1
    full_keys = np.uint64(counted["bucket"][0].as_py() << 32) | keys[is_shared]
    return pack_responses(
        get_source_blocks(counted, offsets)[is_shared],
        keys=full_keys,
        totals=totals[is_shared],
    )


def _rank_shingles(
    block: pa.Table,
    totals: pa.Table,
    bound: Threshold,
    shingle_words: int,
    num_buckets: int,
) -> pa.Table:
    shingles, offsets = Words.of(block["text"], fold_case=True).shingle_sets(
        shingle_words
    )
    size = np.diff(offsets)
    row = offsets_to_segment_ids(offsets)
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )

    key_indices = lookup_indices(
        _build_count_keys(shingles, num_buckets), unpack(totals["keys"], np.uint64)[0]
    )
    # Only one row per distinct set needs to store its shingles.
    stores_shingles = np.zeros(len(block), bool)
    stores_shingles[
        np.unique(digests.dictionary_encode().indices, return_index=True)[1]
    ] = True
    stores_shingles &= np.bincount(
        row[key_indices >= 0], minlength=len(block)
    ) >= bound.min_overlap(size)
    mask = (key_indices >= 0) & stores_shingles[row]
    shingles, row, frequency = (
        shingles[mask],
        row[mask],
        unpack(totals["totals"], np.float32)[0][key_indices[mask]],
    )
    # The sort is stable and each set is already sorted by hash, so frequency ties break the same way in every set.
    order = np.lexsort([frequency, row])
    shingles, log_frequency = shingles[order], np.log2(frequency[order])

    counts = np.bincount(row, minlength=len(block))
    offsets = lengths_to_offsets(counts)
    in_prefix = offsets[row + 1] - np.arange(len(row)) >= bound.min_overlap(size)[row]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "digest": digests,
            "size": size,
            "shared": pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            ),
            "typicality": (
                np.bincount(row, log_frequency, len(block)) / np.maximum(size, 1)
            ).astype(np.float32),
            # A scan skips already connected sets in one step, so its cost is far below the posting list's length.
            "scan_cost": np.bincount(
                row, (1 + log_frequency) * in_prefix, len(block)
            ).astype(np.float64),
        }
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct set that could match. The ids are stable only once materialized."""
    distinct_sets = (
        sets.filter(col("scan_cost") > 0).drop("doc_id").dropDuplicates(["digest"])
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _signatures(batches: Batches, bound: Threshold, boundary: int) -> Batches:
    """Emit a posting for each signature of each set.

    If a signature is the first that two sets share, their overlap is at most that signature plus the shingles
    after it. This positional filter gives ``max_partner``, an upper bound on the size of a matching set.
    """
    for batch in batches:
        shingles = batch["shared"].flatten().to_numpy().view(np.uint64)
        size = batch["size"].to_numpy()
        offsets = lengths_to_offsets(batch["shared"].value_lengths().to_numpy())
        prefix_lengths = np.diff(offsets) - bound.min_overlap(size) + 1
        positions, row = ranges(offsets[:-1], prefix_lengths), offsets_to_segment_ids(
            lengths_to_offsets(prefix_lengths)
        )

        # The inverted lists also include small sets that could be similar to a large one.
        is_indexed = size[row] >= bound.min_overlap(boundary)
        yield _build_postings(
            batch,
            row[is_indexed],
            shingles[positions[is_indexed]],
            (offsets[row + 1] - positions)[is_indexed],
            bound,
        )

        positions, row = positions[size[row] < boundary], row[size[row] < boundary]
        pair_counts = (offsets[:-1] + prefix_lengths)[row] - positions
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(pair_counts)[:-1] // _POSTINGS_PER_BATCH)
        ):
            first_pos, pair_row = (
                np.repeat(column[start:end], pair_counts[start:end])
                for column in (positions, row)
            )
            second_pos = ranges(positions[start:end] + 1, pair_counts[start:end])
            # When one shared shingle can be enough, the second element may be an end-of-set sentinel (0).
            second_hash = np.where(
                second_pos < offsets[pair_row + 1],
                shingles.take(second_pos, mode="clip"),
                np.uint64(0),
            )
            yield _build_postings(
                batch,
                pair_row,
                mix64(shingles[first_pos]) + second_hash,
                1 + offsets[pair_row + 1] - second_pos,
                bound,
            )


def _build_postings(
    sets: pa.RecordBatch,
    row: np.ndarray,
    signature: np.ndarray,
    max_overlap: np.ndarray,
    bound: Threshold,
) -> pa.RecordBatch:
    size = sets["size"].to_numpy()[row]
    return pa.record_batch(
        {
            "signature": signature.view(np.int64),
            "node": sets["node"].take(row),
            "size": size,
            "max_partner": bound.max_partner(size, max_overlap),
            "typicality": sets["typicality"].take(row),
        }
    )


def _label_components(
    postings: DataFrame, nodes: DataFrame, bound: Threshold, persist: PersistFn
) -> DataFrame:
    """Return the component ``label`` of each ``node``, omitting the smallest node of each component."""
    postings = postings.withColumn("label", col("node"))
    labels = postings.select("node", "label").limit(0)
    budget = _CANDIDATES_PER_POSTING * postings.count()

    def is_within_budget(rows: DataFrame) -> bool:
        return (rows.agg(F.sum("meetings")).first()[0] or 0) <= budget

    while True:
        pairs, postings = _pair_with_pivots(postings, persist)
        edges = persist(_similar(pairs, nodes, bound))
        if not (no_new_edges := edges.isEmpty()):
            labels = persist(_merge_components(labels, edges))
            postings = persist(_join_labels(postings.drop("label"), labels))
        groups, lists = _find_unresolved_lists(postings, persist)
        if no_new_edges or is_within_budget(lists):
            probes = persist(_visits(postings, groups, lists))
            if no_new_edges or is_within_budget(probes):
                break
    edges = persist(_similar(_generate_remaining_pairs(probes, postings), nodes, bound))
    return labels if edges.isEmpty() else _merge_components(labels, edges)


def _pair_with_pivots(
    postings: DataFrame, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Pair each posting list's pivot (its most typical set) with its other sets. Also return the non-pivot postings."""
    pivot = F.max(struct("typicality", "node", "label", "size", "max_partner")).alias(
        "other"
    )
    is_unresolved = (F.min("label") < F.max("label")).alias("open")
    lists = persist(
        postings.groupBy("signature")
        .agg(pivot, is_unresolved, count("*").alias("sets"))
        .filter("open")
    )
    hot_keys = detect_hot_groups(lists, ["signature"], "sets")
    remaining = salted_join(
        postings, lists.select("signature", "other"), ["signature"], hot_keys, ["node"]
    )
    remaining = persist(remaining.filter(col("node") != col("other.node")))
    return _select_distinct_pairs(
        remaining.filter((col("label") != col("other.label")) & _passes_size_filter())
    ), remaining.drop("other")


def _find_unresolved_lists(
    postings: DataFrame, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Return the loosest size bounds of index candidates per list and component, and the lists left to compare."""
    candidate_aggs = [
        count_if(_is_index_candidate()).cast("double").alias("hosts"),
        F.min(when(_is_index_candidate(), col("size"))).alias("size"),
        F.max(when(_is_index_candidate(), col("max_partner"))).alias("max_partner"),
    ]
    groups = persist(
        postings.groupBy("signature", "label").agg(
            *candidate_aggs, count("*").cast("double").alias("sets")
        )
    )
    has_candidates = col("hosts") > 0
    lists = groups.groupBy("signature").agg(
        ceil(count_if(has_candidates) / _COMPONENTS_PER_TILE).alias("tiles"),
        (
            F.sum("sets") * count_if(has_candidates)
            - F.sum(when(has_candidates, col("sets")))
        ).alias("meetings"),
    )
    return groups.filter(has_candidates), persist(lists.filter("meetings > 0"))


def _visits(postings: DataFrame, groups: DataFrame, lists: DataFrame) -> DataFrame:
    """Return the components each posting must probe: others in its list whose index candidates pass the size filter."""
    postings, groups = (
        df.join(lists.select("signature", "tiles"), "signature")
        for df in (postings, groups)
    )
    tile = pmod(xxhash64("label"), col("tiles")).alias("tile")
    components = groups.select(
        "signature",
        tile,
        struct("label", "size", "max_partner", "hosts").alias("other"),
    )
    label = col("label")
    other_label = col("other.label")
    return (
        postings.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .join(components, ["signature", "tile"])
        .filter(
            when(_is_index_candidate(), label > other_label).otherwise(
                label != other_label
            )
            & _passes_size_filter()
        )
        .withColumns({"visited": other_label, "meetings": col("other.hosts")})
        .select(
            "signature", "node", "label", "size", "max_partner", "visited", "meetings"
        )
    )


def _generate_remaining_pairs(visits: DataFrame, postings: DataFrame) -> DataFrame:
    """Return all remaining candidate pairs that pass the size filter."""
    other = struct("node", "label", "size", "max_partner").alias("other")
    index_candidates = postings.filter(_is_index_candidate()).select(
        "signature", col("label").alias("visited"), other
    )
    return _select_distinct_pairs(
        visits.join(index_candidates, ["signature", "visited"]).filter(
            _passes_size_filter()
        )
    )


def _is_index_candidate() -> Column:
    """Return whether a set can be the smaller side of a matching pair in this posting list.

    Pages that share a template but little else fail this check, so they are never compared with each other,
    however many there are.
    """
    return col("max_partner") >= col("size")


def _passes_size_filter() -> Column:
    return (col("size") <= col("other.max_partner")) & (
        col("other.size") <= col("max_partner")
    )


def _select_distinct_pairs(meetings: DataFrame) -> DataFrame:
    other_cols = [
        col("other.node").alias("other_node"),
        col("other.label").alias("other_label"),
    ]
    return meetings.select("node", "label", *other_cols).distinct()


def _similar(pairs: DataFrame, nodes: DataFrame, bound: Threshold) -> DataFrame:
    """Verify candidate pairs exactly and return the edges between their components, as ``node`` and ``other``."""
    sets = nodes.select("node", "size", "shared")
    joined = pairs.join(sets, "node").join(
        sets.toDF("other_node", "other_size", "other_shared"), "other_node"
    )
    overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
    total_size = col("size") + col("other_size")
    matches = joined.filter(
        overlap * (bound.numerator + bound.denominator) >= total_size * bound.numerator
    )
    return matches.select(col("label").alias("node"), col("other_label").alias("other"))


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated labels after merging the components connected by ``edges``."""
    label_mapping = components_of(edges).withColumnRenamed("component", "label")
    relabelled = _join_labels(labels.toDF("member", "node"), label_mapping).select(
        col("member").alias("node"), "label"
    )
    return relabelled.unionByName(label_mapping)


def _join_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
