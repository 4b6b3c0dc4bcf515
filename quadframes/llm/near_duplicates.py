"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard similarity.

Documents that share an LSH bucket are candidates. Candidate pairs are filtered with odd sketches,
then verified on their full shingle sets. Buckets are never truncated or expanded into all pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket member is compared with the bucket's pivot (its smallest id). This connects a large
   cluster of near-duplicates with one comparison per member, and resolves every bucket of size two.
3. Buckets that still span several components are split into blocks of bounded size. Each tile (a
   pair of blocks) compares unconnected documents and emits only edges that merge components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.llm import minhash
from quadframes.llm.batches import (
    matrix_to_list_column,
    list_column_to_matrix,
    slice_text_batches,
)
from quadframes.llm.corpus import select_docs_with_id, filter_to_ids, exclude_ids
from quadframes.llm.minhash import LshParams
from quadframes.operators.components import connected_components
from quadframes.plans.lineage import TempTableScope, materialize
from quadframes.plans.skew import prepare_for_skew_join

# Approximate block size in documents or shingles, whichever limit is reached first.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2**20

_TILE = ["bucket", "band", "left", "right"]


def _compute_signatures(
    docs: DataFrame, width: int, lsh_params: LshParams
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, row_bytes=minhash.SKETCH_BITS):
            shingle_sets = minhash.shingle_sets(batch["text"], width)
            signatures = minhash.minhash_signatures(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": matrix_to_list_column(
                        minhash.band_keys(signatures, lsh_params)
                    ),
                    "sketch": matrix_to_list_column(minhash.odd_sketches(signatures)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    return docs.mapInArrow(hash_batches, schema)


def _compute_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded = [
                shingles.tobytes()
                for shingles in minhash.shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "shingles": encoded}
            )

    return docs.dropDuplicates(["doc_id"]).mapInArrow(
        shingle_batches, "doc_id long, shingles binary"
    )


def _decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in column]


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= percent * (len(merged) - intersection_size)


def _assign_representatives(signatures: DataFrame) -> DataFrame:
    """Assign each document a ``representative``: the smallest id with the same non-empty set."""
    digests = signatures.select("doc_id", "n_shingles", "digest")
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    return (
        digests.join(prepare_for_skew_join(min_ids), "digest")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(representative).alias("representative"),
        )
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Pair each bucket's ``pivot`` (its smallest id) with every other member of the bucket."""
    members = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n_members")
    )
    shared_buckets = prepare_for_skew_join(pivots.filter(F.col("n_members") > 1))
    return members.join(shared_buckets, "bucket").filter(
        F.col("doc_id") != F.col("pivot")
    )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, column: str
) -> DataFrame:
    for side in "ab":
        side_df = attributes.select(
            F.col("doc_id").alias(side), F.col(column).alias(f"{side}_{column}")
        )
        pairs = pairs.join(side_df, side)
    return pairs


def _find_pivot_edges(
    members: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    lsh_params: LshParams,
) -> DataFrame:
    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sketches = list_column_to_matrix(batch["a_sketch"]), list_column_to_matrix(
                batch["b_sketch"]
            )
            is_candidate = (
                minhash.estimate_similarity(*sketches) >= lsh_params.least_estimate
            )
            yield batch.select(["a", "b"]).filter(is_candidate)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pairs = zip(
                _decode_shingle_sets(batch["a_shingles"]),
                _decode_shingle_sets(batch["b_shingles"]),
                strict=True,
            )
            is_match = np.array(
                [_meets_jaccard_threshold(a, b, lsh_params.percent) for a, b in pairs]
            )
            yield batch.select(["a", "b"]).filter(is_match)

    pairs = members.select(
        F.col("doc_id").alias("a"), F.col("pivot").alias("b")
    ).distinct()
    candidates = _join_pair_attributes(pairs, signatures, "sketch").mapInArrow(
        filter_by_sketch, "a long, b long"
    )
    return _join_pair_attributes(candidates, shingle_sets, "shingles").mapInArrow(
        verify_pairs, "a long, b long"
    )


def _with_components(df: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Add ``component``: the smallest id in the connected component of each ``node`` value."""
    members = connected_components(edges).toDF(node, "root")
    min_ids = members.groupBy("root").agg(F.min(node).alias("component"))
    components = members.join(prepare_for_skew_join(min_ids), "root").drop("root")
    return df.join(components, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each multi-component bucket into blocks and replicate them to their tiles.

    The bucket's largest component gets dedicated blocks, which need no comparison with each other.
    """
    doc_load = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    components = members.groupBy("bucket", "component").agg(
        F.sum(doc_load).alias("load")
    )
    layouts = components.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    is_main = F.col("component") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")

    def hash_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), num_blocks)

    block = F.when(is_main, other_blocks + hash_block(main_blocks)).otherwise(
        hash_block(other_blocks)
    )
    num_partners = F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
    replicated = members.join(
        prepare_for_skew_join(layouts.filter(other_blocks > 0)), "bucket"
    ).select(
        *("doc_id", "component", "bucket"),
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_keys).drop("partner")


def _find_candidate_pairs(
    tile: pa.Table, lsh_params: LshParams
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices, each with the later rows in other components that pass the sketch filter.

    A pair that collides in several bands is only considered in the first of them.
    """
    band, left, right = (tile[name][0].as_py() for name in ("band", "left", "right"))
    components = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    sketches = list_column_to_matrix(tile["sketch"])
    earlier_keys = list_column_to_matrix(tile["bands"])[:, :band]
    for row in range(len(tile) - 1):
        is_eligible = (components != components[row]) & (
            (blocks != blocks[row]) | (left == right)
        )
        candidates = row + np.flatnonzero(is_eligible[row:])
        candidates = candidates[
            (earlier_keys[candidates] != earlier_keys[row]).all(axis=1)
        ]
        if len(candidates):
            estimates = minhash.estimate_similarity(sketches[row], sketches[candidates])
            yield row, candidates[estimates >= lsh_params.least_estimate]


def _find_tile_edges(
    tiles: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    lsh_params: LshParams,
) -> DataFrame:
    """Find edges within each tile, filtering by sketch before joining the full shingle sets."""

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in _find_candidate_pairs(tile, lsh_params):
            is_candidate[candidates] = True
            is_candidate[row] |= len(candidates) > 0
        return tile.filter(is_candidate)

    def verify_pairs(tile: pa.Table) -> pa.Table:
        shingles = _decode_shingle_sets(tile["shingles"])
        components = tile["component"].to_numpy().copy()
        edges = []
        for row, candidates in _find_candidate_pairs(tile, lsh_params):
            for candidate in candidates.tolist():
                a, b = components[row], components[candidate]
                if a != b and _meets_jaccard_threshold(
                    shingles[row], shingles[candidate], lsh_params.percent
                ):
                    edges.append((a, b))
                    components[components == b] = a
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    band = F.array_position("bands", F.col("bucket")) - 1
    enriched = tiles.join(signatures.select("doc_id", "bands", "sketch"), "doc_id")
    enriched = enriched.withColumn("band", band)
    filtered = enriched.groupBy(_TILE).applyInArrow(filter_by_sketch, enriched.schema)
    return (
        filtered.join(shingle_sets, "doc_id")
        .groupBy(_TILE)
        .applyInArrow(verify_pairs, "a long, b long")
    )


def group_near_duplicates(
    docs: DataFrame, *, percent: int = 80, width: int = 5
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. ``component_id`` is the smallest id in the connected component, and
    that document is kept. Every match is verified on the full sets. The false negative rate is
    about one in a million at the threshold, and far lower above it.

    A null or wordless text has no shingles and never matches, even against another such text.
    Duplicate rows are collapsed, rows with a null id are dropped, and other columns are ignored.
    """
    docs = select_docs_with_id(docs)
    lsh_params = minhash.choose_lsh_params(percent)
    with TempTableScope() as scope:
        signatures = scope.save(_compute_signatures(docs, width, lsh_params))
        representatives = scope.save(_assign_representatives(signatures))
        duplicate_or_empty = representatives.filter(
            "doc_id != representative OR n_shingles = 0"
        )
        members = scope.save(
            _find_bucket_collisions(exclude_ids(signatures, duplicate_or_empty))
        )
        candidate_ids = members.select(
            F.explode(F.array("doc_id", "pivot")).alias("doc_id")
        ).distinct()
        signatures = scope.save(
            filter_to_ids(signatures, scope.save(candidate_ids)).dropDuplicates(
                ["doc_id"]
            )
        )
        shingle_sets = scope.save(
            _compute_shingle_sets(filter_to_ids(docs, signatures), width)
        )
        edges = scope.save(
            _find_pivot_edges(members, signatures, shingle_sets, lsh_params)
        )

        doc_components = _with_components(
            signatures.select("doc_id", "n_shingles"), edges, "doc_id"
        )
        large_buckets = members.filter(F.col("n_members") > 2).select(
            "doc_id", "bucket"
        )
        large_buckets = scope.save(
            large_buckets.join(doc_components, "doc_id").distinct()
        )
        edges = edges.union(
            scope.save(
                _find_tile_edges(
                    _assign_tiles(large_buckets), signatures, shingle_sets, lsh_params
                )
            )
        )
        grouped = _with_components(representatives, edges, "representative").select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            (F.col("doc_id") == F.col("component")).alias("kept"),
        )
        return materialize(grouped)


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop the near-duplicates flagged in ``groups`` and deduplicate the rest by ``doc_id``.

    All columns are preserved. Rows with a null id belong to no group and are all retained.
    """
    retained = exclude_ids(docs, groups.filter(~F.col("kept")))
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    return exclude_ids(retained, duplicate_ids).union(
        filter_to_ids(retained, duplicate_ids).dropDuplicates(["doc_id"])
    )
