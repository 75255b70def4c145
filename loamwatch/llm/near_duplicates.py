"""Near-duplicate grouping with MinHash LSH, a sequential Bayesian test and exact verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Nodes that share an LSH band form a *bucket*. Each is compared only with the bucket's
   representative (*hub*), which connects most of a group of any size in a linear number of
   comparisons.
3. If a bucket still contains several groups, all cross-group pairs are compared in *tiles* of
   bounded size. No candidate is dropped, and pairs within a group are never generated. Buckets with
   very many groups, typically caused by boilerplate, are first pruned of nodes that cannot match.

Each comparison tests signatures batch by batch, then verifies the remaining pairs on their full
shingle sets. Verification runs in *cells* of bounded size. A set is shuffled to a cell only once,
however many pairs it appears in there, and each cell emits one edge per matched node.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    split_by_weight,
    concat_ranges,
    run_lengths,
    run_starts,
)
from loamwatch.llm.frames import (
    broadcast_if_small,
    explode_range,
    num_chunks,
    row_key,
    temp_column_name,
)
from loamwatch.llm.minhash import SIGNATURE_TYPE, SimilaritySettings
from loamwatch.llm.tasks import (
    map_batches,
    map_column,
    map_groups,
    map_texts,
    to_struct_array,
)
from loamwatch.llm.words import pack_binary, unpack_binary
from loamwatch.operators.components import (
    connected_components,
    local_connected_components,
)
from loamwatch.workspace import materialize

# Shingles per side of a cell (8 MB), and nodes per side of a tile or cell.
CELL_SHINGLES = 2**20
TILE_NODES = 1024

# Above this many slices of nodes outside a bucket's largest group, pruning by shingle counts is
# cheaper than comparing signatures.
_CROWDED_SLICES = 2
_PAIRS_AT_ONCE = 2**16
_REQUESTS = "cell long, node long, partners array<long>"


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size becomes a single shingle. Near duplicates form connected components; ``component_id`` is
    the minimum id in the component, and the document with that id is marked ``kept``.

    Null texts and texts without words match nothing. Rows are matched on text only, regardless of
    id: duplicate rows get the same result, and a row with a null id is kept only if all ids in its
    group are null.
    """
    return _assign_duplicate_groups(documents, similarity).select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate to a single row per group, the one with the minimum id, keeping all columns."""
    key_col = temp_column_name()
    duplicate_keys = materialize(
        _assign_duplicate_groups(documents, similarity)
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("kept"))
        .count()
        .where(~F.col("kept") | (F.col("count") > 1)),
        "surplus",
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select(F.col("key").alias(key_col)))
        return documents.withColumn(key_col, row_key()).join(keys, key_col, how)

    deduplicated = join_documents(
        duplicate_keys.where("kept"), "left_semi"
    ).dropDuplicates([key_col])
    return join_documents(duplicate_keys, "left_anti").union(deduplicated).drop(key_col)


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's canonical key (``keeper``)."""
    texts = documents.select(row_key().alias("key"), "text")
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    nodes = materialize(_build_nodes(sketches), "nodes")
    candidates = _candidates(nodes, similarity)
    sets = _build_shingle_sets(texts, candidates, similarity)

    groups = _merge_stars(
        _verify_pairs(_build_hub_requests(candidates, similarity), sets, similarity)
    )
    tiles = _tiles(candidates, groups, sets, similarity)
    requests = map_groups(tiles, "tile", partial(_compare_tiles, similarity), _REQUESTS)
    cross_group_edges = _verify_pairs(requests, sets, similarity)
    groups = _merge_stars(groups.union(cross_group_edges))

    members = materialize(
        nodes.join(groups, "node", "left")
        .where(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("fingerprint", "key", F.coalesce("root", "node").alias("root")),
        "members",
    )
    canonical_keys = materialize(
        members.groupBy("root").agg(_min_key().alias("keeper")), "keepers"
    )
    canonical_by_fingerprint = members.join(canonical_keys, "root").select(
        "fingerprint", "keeper"
    )
    return sketches.join(canonical_by_fingerprint, "fingerprint", "left").select(
        "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )


def _min_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set fingerprint and MinHash signature."""

    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return pack_binary(
            Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
        )

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(chunk)
        hash_sums = np.column_stack(
            [sets.reduce(), sets.holding(mix64(sets.values)).reduce()]
        )
        return to_struct_array(
            n_shingles=sets.lengths,
            fingerprint=pack_rows(hash_sums),
            signature=pack_rows(similarity.signatures(sets)),
        )

    schema = "n_shingles long, fingerprint binary, signature binary"
    return texts.withColumn("sketch", map_texts(sketch_chunk, schema)).select(
        "key", "sketch.*"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set. Node ids are stable only once materialized."""
    return (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            _min_key().alias("key"),
            F.count("*").alias("copies"),
            F.any_value("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _candidates(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return nodes that share an LSH bucket, with their memberships (``places``) and ``block``.

    A bucket's hub is its most duplicated node, which is likely to be the original. Ties are broken
    consistently across buckets, so a group has few hubs. A block is one side of a cell: nodes whose
    largest buckets have the same hub, split into chunks of bounded size.
    """
    num_bands, band_width = similarity.bands
    band_bytes = band_width * SIGNATURE_TYPE.itemsize
    band_values = F.substring(
        "signature", F.col("band").cast("int") * band_bytes + 1, band_bytes
    )
    hub_priority = F.col("copies") + F.xxhash64("fingerprint") / 2.0**64
    banded = nodes.withColumn("band", explode_range(F.lit(num_bands))).select(
        "node",
        hub_priority.alias("standing"),
        "band",
        F.xxhash64("band", band_values).alias("bucket"),
    )
    buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.max_by("node", "standing").alias("hub"))
        .where(F.col("size") > 1),
        "buckets",
    )
    node_buckets = materialize(
        banded.join(broadcast_if_small(buckets), "bucket")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("bucket", "band", "hub", "size")).alias("places"),
            F.max(F.struct("size", "hub"))["hub"].alias("family"),
        )
        .join(nodes.select("node", "key", "n_shingles", "signature"), "node"),
        "places",
    )
    blocks_by_size = num_chunks(F.sum("n_shingles"), CELL_SHINGLES)
    num_blocks = F.greatest(blocks_by_size, num_chunks(F.count("*"), TILE_NODES)).alias(
        "blocks"
    )
    skewed_hubs = materialize(
        node_buckets.groupBy("family").agg(num_blocks).where("blocks > 1"), "families"
    )
    salt = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return node_buckets.join(
        broadcast_if_small(skewed_hubs), "family", "left"
    ).withColumn("block", F.xxhash64("family", salt))


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute each candidate's full shingle set. Other documents are not shingled again."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key", "node")), "key"
    )
    packed = map_texts(
        lambda chunk: pack_binary(similarity.shingle_sets(chunk)), "binary"
    )
    sets = (
        candidate_texts.select("node", "text")
        .distinct()
        .select("node", packed.alias("shingles"))
    )
    return materialize(sets, "sets")


def _build_hub_requests(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build verification requests for the node-hub pairs that pass the signature test."""

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.vstack(
                [similarity.unpack(batch[side]) for side in ("signature", "other")]
            )
            rows = np.arange(len(batch))
            passed = batch.take(
                similarity.survivors(signatures, rows, rows + len(batch))
            )
            yield _build_verification_requests(
                *(passed[name].to_numpy() for name in ("block", "node", "hub"))
            )

    hubs = candidates.select(
        F.col("node").alias("hub"), F.col("signature").alias("other")
    )
    pairs = (
        candidates.withColumn("hub", F.explode(F.array_distinct("places.hub")))
        .where(F.col("hub") != F.col("node"))
        .join(hubs, "hub")
    )
    return map_batches(
        pairs.select("block", "node", "hub", "signature", "other"),
        filter_pairs,
        _REQUESTS,
    )


def _tiles(
    candidates: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Assign the nodes of multi-group buckets to tiles, returning one row per node and ``tile``.

    Nodes outside a bucket's largest group are split into ``stray_slices`` slices, and the rest into
    ``other_slices``. A tile pairs a slice from outside the largest group with any slice.
    """
    members = materialize(
        candidates.where(F.array_max("places.size") > 2)
        .join(groups, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .select("node", "root", "block", "n_shingles", "signature", "places"),
        "members",
    )
    bucket_members = members.select("*", F.inline("places")).where(
        "size > 2 AND hub != node"
    )
    multi_group_buckets = _find_multi_group_buckets(bucket_members)
    skewed_buckets = multi_group_buckets.where(F.col("stray_slices") > _CROWDED_SLICES)
    if not skewed_buckets.isEmpty():
        prunable = _find_prunable_nodes(
            bucket_members.join(skewed_buckets, "bucket", "left_semi"), sets, similarity
        )
        bucket_members = bucket_members.join(prunable, ["bucket", "node"], "left_anti")
        multi_group_buckets = _find_multi_group_buckets(bucket_members)

    minor_slices = F.col("stray_slices")
    major_slices = F.col("other_slices")
    node_hash = F.xxhash64("node")
    in_minor_group = F.col("root") != F.col("largest")
    slice_id = F.when(in_minor_group, F.pmod(node_hash, minor_slices)).otherwise(
        minor_slices + F.pmod(node_hash, major_slices)
    )
    paired_slice_id = F.col("met")
    return (
        bucket_members.join(broadcast_if_small(multi_group_buckets), "bucket")
        .withColumn(
            "met",
            explode_range(
                F.when(in_minor_group, minor_slices + major_slices).otherwise(
                    minor_slices
                )
            ),
        )
        .select(
            F.xxhash64(
                "bucket",
                F.least(slice_id, paired_slice_id),
                F.greatest(slice_id, paired_slice_id),
            ).alias("tile"),
            # Nodes with the same "camp" value are not compared. It is the slice id, or the group
            # root when a slice is paired with itself.
            F.when(slice_id == paired_slice_id, F.col("root"))
            .otherwise(slice_id)
            .alias("camp"),
            *("band", "node", "root", "block", "signature"),
        )
    )


def _find_multi_group_buckets(bucket_members: DataFrame) -> DataFrame:
    """Return buckets that contain several groups, with their ``largest`` group and slice counts."""
    return materialize(
        bucket_members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", "count").alias("largest"),
            num_chunks(F.sum("count") - F.max("count"), TILE_NODES).alias(
                "stray_slices"
            ),
            num_chunks(F.max("count"), TILE_NODES).alias("other_slices"),
        )
        .where(F.col("stray_slices") > 0),
        "buckets",
    )


def _find_prunable_nodes(
    bucket_members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return (``bucket``, ``node``) rows where the node cannot match another group in the bucket.

    Only shingles that occur in more than one group can contribute to a cross-group overlap. A node
    with too few of them, relative to its own size or to its union with the bucket's smallest
    eligible node, cannot reach the threshold.
    """
    shingle_array = map_column(
        "shingles", lambda s: unpack_binary(s, np.int64).to_arrow(), "array<long>"
    )
    node_sets = bucket_members.select("node", "root").distinct().join(sets, "node")
    shingles = node_sets.withColumn("shingles", shingle_array).withColumn(
        "shingle", F.explode("shingles")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_common")
    )
    common_shingles = materialize(shingle_flags.where("is_common"), "shingles")
    common_counts = (
        shingles.join(common_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("common"))
    )
    node_stats = bucket_members.select("bucket", "node", "n_shingles").join(
        common_counts, "node", "left"
    )
    node_stats = materialize(node_stats, "members")

    max_overlap = F.zeroifnull("common")
    size = F.col("n_shingles")
    percent = similarity.percent
    is_eligible = 100 * max_overlap >= percent * size
    min_sizes = node_stats.groupBy("bucket").agg(
        F.min(F.when(is_eligible, size)).alias("least")
    )
    can_reach_threshold = 100 * max_overlap >= percent * (
        size + F.col("least") - max_overlap
    )
    with_min_size = node_stats.join(materialize(min_sizes, "buckets"), "bucket")
    return materialize(
        with_min_size.where(~(is_eligible & can_reach_threshold)).select(
            "bucket", "node"
        ),
        "members",
    )


def _compare_tiles(
    similarity: SimilaritySettings, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    batch = batch.sort_by([("tile", "ascending"), ("camp", "ascending")])
    tile, exclusion_key, band, node, root, block = (
        column.to_numpy() for column in batch.columns[:6]
    )
    signatures = similarity.unpack(batch["signature"])
    candidate_starts = _run_ends(run_starts(tile, exclusion_key), len(batch))
    candidate_counts = _run_ends(run_starts(tile), len(batch)) - candidate_starts
    for rows in split_by_weight(candidate_counts, _PAIRS_AT_ONCE):
        left = np.repeat(np.arange(rows.start, rows.stop), candidate_counts[rows])
        pairs = np.stack(
            [left, concat_ranges(candidate_starts[rows], candidate_counts[rows])]
        )
        pairs = pairs[:, np.not_equal(*root[pairs])]
        pairs = pairs[:, similarity.survivors(signatures, *pairs)]
        # Deduplicate pairs that share several buckets: emit them only for the first matching band.
        pairs = pairs[
            :, similarity.first_shared_band(*signatures[pairs]) == band[pairs[0]]
        ]
        cells = (
            mix64(block[pairs].view(np.uint64) + GOLDEN_RATIO_64)
            .sum(axis=0)
            .view(np.int64)
        )
        yield _build_verification_requests(cells, *node[pairs])


def _run_ends(starts: np.ndarray, total: int) -> np.ndarray:
    lengths = run_lengths(starts, total)
    return np.repeat(starts + lengths, lengths)


def _build_verification_requests(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Encode pairs as adjacency lists, one row per cell and node whose shingle set it needs."""
    cell = np.tile(cells, 2)
    node = np.concatenate([left, right])
    order = np.lexsort((node, cell))
    starts = run_starts(cell[order], node[order])
    pair_indices = Ragged(order, np.append(starts, len(order))).where(order < len(left))
    adjacency = pair_indices.holding(right[pair_indices.values]).to_arrow()
    first_rows = order[starts]
    return pa.record_batch(
        {"cell": cell[first_rows], "node": node[first_rows], "partners": adjacency}
    )


def _verify_pairs(
    requests: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return the matches as star graphs.

    Each matched ``node`` points to ``root``, the minimum node of its component within a cell. The
    output does not depend on row order or batching, so task retries are deterministic.
    """

    def verify(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.sort_by([("cell", "ascending"), ("node", "ascending")])
        node = batch["node"].to_numpy()
        shingles = unpack_binary(batch["shingles"], np.uint64)
        adjacency = Ragged.from_arrow(batch["partners"])
        starts = run_starts(batch["cell"].to_numpy())
        lengths = run_lengths(starts, len(node))
        edges = [np.empty((2, 0), np.int64)]
        cell_starts, cell_ends = np.repeat([starts, starts + lengths], lengths, axis=1)
        for row in np.flatnonzero(adjacency.lengths):
            candidate_rows = cell_starts[row] + np.searchsorted(
                node[cell_starts[row] : cell_ends[row]], adjacency.row(row)
            )
            matches = candidate_rows[
                similarity.are_near(shingles.row(row), shingles.take(candidate_rows))
            ]
            edges.append(np.stack([np.full(len(matches), row), matches]))
        matched_rows, roots = local_connected_components(*np.hstack(edges))
        yield pa.record_batch({"node": node[matched_rows], "root": node[roots]})

    cells = requests.groupBy("cell", "node").agg(
        F.flatten(F.collect_list("partners")).alias("partners")
    )
    return map_groups(cells.join(sets, "node"), "cell", verify, "node long, root long")


def _merge_stars(stars: DataFrame) -> DataFrame:
    """Merge overlapping star graphs, running connected components on their roots only."""
    stars = materialize(stars.distinct(), "stars")
    min_roots = materialize(
        stars.groupBy("node").agg(F.min("root").alias("least")), "stars"
    )
    root_edges = stars.join(min_roots, "node").select(
        F.lit(0).alias("graph"),
        F.col("root").alias("node"),
        F.col("least").alias("other"),
    )
    components = connected_components(root_edges, ["graph"]).withColumnRenamed(
        "node", "least"
    )
    merged = min_roots.join(materialize(components, "roots"), "least", "left")
    root = F.coalesce("component", "least").alias("root")
    return materialize(merged.select("node", root), "stars")
