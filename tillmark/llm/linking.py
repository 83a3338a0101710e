"""Similarity linking within groups of any size without generating all pairs, and connected components."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.runtime import map_batches, materialize_aggregate
from tillmark.session import store

# Target total member `weight` per block. A task compares at most two blocks at a time. Blocks that must be paired
# can grow up to `MAX_BLOCK_WEIGHT` to reduce member replication.
BLOCK_WEIGHT = 128
MAX_BLOCK_WEIGHT = 2048
_BLOCKS_PER_SIDE = 4

# Members are bucketed into rings by distance from the leader. By the triangle inequality, linked members are at most
# `_MAX_RING_GAP` rings apart. Distances of `_MAX_DISTANCE` or more fall into the last ring.
_RING_WIDTH = 0.13
_MAX_RING_GAP = 8
_MAX_DISTANCE = 4.0

# Outliers get their own leader if both they and the previous leader's core reach this weight, and the core covers at
# least `_MIN_CORE_SHARE` of the group. The minimum share keeps the total work across all passes linear.
LARGE_GROUP_WEIGHT = _BLOCKS_PER_SIDE * MAX_BLOCK_WEIGHT
_MIN_CORE_SHARE = 1 / 64

# Builds a pairwise distance function from row payloads. The distance must be a metric that is at most 1 if and only
# if the rows are similar. For distances above the given limit, it may return any value above that limit.
Comparison = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray, float], np.ndarray]]


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `block` so that no block spans two batches."""
    pending = []
    for batch in filter(len, batches):
        block_ids = batch["block"].to_numpy()
        if last_block_start := np.searchsorted(block_ids, block_ids[-1]):
            yield pa.concat_batches([*pending, batch[:last_block_start]])
            pending = []
        pending.append(batch[last_block_start:])
    if pending:
        yield pa.concat_batches(pending)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in a union-find forest where every element points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _min_connected_nodes(batch: pa.RecordBatch, distance: Callable) -> np.ndarray:
    """Return the smallest `node` reachable from each row through similar pairs within blocks.

    Comparisons are vectorised across all blocks, one row offset at a time. Already connected pairs are skipped.
    """
    block_ids = batch["block"].to_numpy()
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(block_ids))
    remaining_in_block = np.searchsorted(block_ids, block_ids, side="right") - 1 - rows
    for offset in range(1, remaining_in_block.max() + 1):
        rows = rows[remaining_in_block[rows] >= offset]
        unconnected = rows[roots[node_idx[rows]] != roots[node_idx[rows + offset]]]
        if len(unconnected):
            linked = unconnected[distance(unconnected, unconnected + offset, 1) <= 1]
            roots = _union_sets(roots, node_idx[linked], node_idx[linked + offset])
    return nodes[roots[node_idx]]


def _link_blocks(
    assignments: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Link similar rows within blocks, returning each row's `root`, `with_leader` flag and `ring`.

    `assignments` has `block`, `group`, `id`, `node` and `leader`. `with_leader` marks rows with the leader's root.
    """

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _align_batches_to_blocks(batches):
            distance = comparison(batch["payload"])
            roots = _min_connected_nodes(batch, distance)
            ids = batch["id"].to_numpy()
            leaders = batch["leader"].fill_null(-1).to_numpy()
            order = np.argsort(ids)
            ring_rows = np.flatnonzero(leaders >= 0)
            rings = np.zeros(len(ids), np.int32)
            leader_rows = order[np.searchsorted(ids[order], leaders)]
            rings[ring_rows] = (
                np.minimum(
                    distance(ring_rows, leader_rows[ring_rows], _MAX_DISTANCE),
                    _MAX_DISTANCE,
                )
                // _RING_WIDTH
            )
            yield [
                batch["group"],
                batch["node"],
                batch["leader"],
                roots,
                roots == roots[leader_rows],
                rings,
            ]

    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = assignments.join(payloads, "id").repartitionById(
        num_partitions, F.pmod("block", F.lit(num_partitions)).cast("int")
    )
    sorted_rows = partitioned.sortWithinPartitions("block")
    return map_batches(
        sorted_rows,
        link_batches,
        "group long, node long, leader long, root long, with_leader boolean, ring int",
    )


def _block_id(block_index: Column) -> Column:
    """Build block ids that are consecutive within a group, so its blocks are spread across partitions."""
    return (F.shiftright(F.xxhash64("group"), 1) + block_index).alias("block")


def _assign_leader_blocks(members: DataFrame, member_count: int) -> DataFrame:
    """Hash each group into blocks. If there are several, replicate the most central member to each as the leader."""
    leader = F.max_by(
        "id", F.col("centrality") * 2**20 + F.pmod(F.xxhash64("id"), F.lit(2**20))
    )
    num_blocks = F.ceil(F.sum("weight") / BLOCK_WEIGHT)
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), num_blocks.alias("blocks"), leader.alias("leader")
    )
    with_stats = members.join(
        materialize_aggregate(group_stats.where("size > 1"), "groups", member_count),
        "group",
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("group", "id"), "blocks"))
    assignments = with_stats.withColumn(
        "number",
        F.explode(
            F.when(F.col("id") == F.col("leader"), all_blocks).otherwise(hashed_block)
        ),
    )
    return assignments.select(
        _block_id(F.col("number")),
        "group",
        "id",
        F.col("id").alias("node"),
        F.when(F.col("blocks") > 1, F.col("leader")).alias("leader"),
    )


def _ring_layout(members: DataFrame) -> DataFrame:
    """Compute cumulative weight offsets that split each group with outliers into blocks of `size`.

    Outliers (`strays`) come first, then the core, each ordered by ring. For each ring and side, the result has the
    ring's `start` and `weight`, and the offset range from `low` to `high` of the rings close enough to link to.
    """
    in_core = F.col("with_leader").cast("int")
    group_window = Window.partitionBy("group")
    ring_weights = members.groupBy("group", "ring").agg(
        F.sum(F.col("weight") * (1 - in_core)).alias("strays"),
        F.sum(F.col("weight") * in_core).alias("core"),
    )
    totals = ring_weights.withColumns(
        {
            "all_strays": F.sum("strays").over(group_window),
            "all_core": F.sum("core").over(group_window),
        }
    )
    outlier_weight = F.col("all_strays")
    core_weight = F.col("all_core")
    balanced_size = F.ceil(
        F.sqrt(outlier_weight.cast("double") * (outlier_weight + core_weight))
        / _BLOCKS_PER_SIDE
    )
    block_size = F.least(
        F.greatest(balanced_size, F.lit(BLOCK_WEIGHT)), F.lit(MAX_BLOCK_WEIGHT)
    )
    core_start = F.ceil(outlier_weight / block_size) * block_size

    def build_ring_bounds(side: str, base_offset: Column | int) -> Column:
        start, low, high = (
            base_offset
            + F.zeroifnull(
                F.sum(side).over(
                    group_window.orderBy("ring").rangeBetween(
                        Window.unboundedPreceding, frame_end
                    )
                )
            )
            for frame_end in (-1, -_MAX_RING_GAP - 1, _MAX_RING_GAP)
        )
        return F.struct(
            start.alias("start"),
            F.col(side).alias("weight"),
            low.alias("low"),
            high.alias("high"),
        )

    return totals.where(outlier_weight > 0).select(
        "group",
        "ring",
        block_size.alias("size"),
        F.ceil((core_start + core_weight) / block_size).alias("blocks"),
        build_ring_bounds("strays", 0).alias("strays"),
        build_ring_bounds("core", core_start).alias("core"),
        (
            (F.least(outlier_weight, core_weight) >= LARGE_GROUP_WEIGHT)
            & (core_weight >= _MIN_CORE_SHARE * (outlier_weight + core_weight))
        ).alias("led_anew"),
    )


def _pair_outlier_blocks(with_layout: DataFrame) -> DataFrame:
    """Pair outlier blocks with core blocks in range, and with each other unless the outliers get a new leader."""
    is_outlier = ~F.col("with_leader")
    block_size = F.col("size")

    def get_blocks_in_range(bounds: Column, condition: Column) -> Column:
        block_indices = F.sequence(
            F.floor(bounds.low / block_size), F.floor((bounds.high - 1) / block_size)
        )
        return F.when(condition & (bounds.high > bounds.low), block_indices).otherwise(
            F.array()
        )

    ring_bounds = F.when(is_outlier, F.col("strays")).otherwise(F.col("core"))
    block_index = F.floor(
        (ring_bounds.start + F.pmod(F.xxhash64("id"), ring_bounds.weight)) / block_size
    )
    outlier_blocks = get_blocks_in_range(
        F.col("strays"), ~(is_outlier & F.col("led_anew"))
    )
    return with_layout.withColumn(
        "partner",
        F.explode(
            F.concat(outlier_blocks, get_blocks_in_range(F.col("core"), is_outlier))
        ),
    ).select(
        _block_id(
            F.least(block_index, "partner") * F.col("blocks")
            + F.greatest(block_index, "partner")
        ),
        "group",
        "id",
        F.when(is_outlier, F.col("root")).otherwise(F.col("leader")).alias("node"),
        F.lit(None).cast("long").alias("leader"),
    )


def spanning_links(
    members: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return materialized links with the same connectivity as the set of all similar pairs within groups.

    Each link points from a `node` to a smaller `root`. `members` is a materialized table of `group`, a non-negative
    `id`, a positive integer `weight` and an integer `centrality`. `payloads` maps each `id` to its `payload`.

    Each group is split into blocks, with its leader replicated to all of them. In a large group of near duplicates,
    most members connect to the leader within their block at linear cost; these form the core. To avoid missing links,
    the remaining outliers are compared, two blocks per task, with every member whose distance from the leader allows
    a link. A large set of outliers, such as a second cluster of near duplicates, is linked around its own leader.
    """
    member_count = members.count()
    first_pass = _link_blocks(
        _assign_leader_blocks(members, member_count), payloads, comparison
    )
    first_pass = store(first_pass.where("node != root OR leader IS NOT NULL"), "links")
    links = first_pass.select("node", "root")

    multi_block_members = first_pass.where("leader IS NOT NULL").withColumnRenamed(
        "node", "id"
    )
    if not multi_block_members.where("NOT with_leader").isEmpty():
        weighted_members = materialize_aggregate(
            multi_block_members.dropDuplicates(["group", "id"]), "split", member_count
        ).join(members, ["group", "id"])
        layout = materialize_aggregate(
            _ring_layout(weighted_members), "rings", member_count
        )
        with_layout = weighted_members.join(layout, ["group", "ring"])
        links = links.union(
            _link_blocks(
                _pair_outlier_blocks(with_layout), payloads, comparison
            ).select("node", "root")
        )
        if not layout.where("led_anew").isEmpty():
            outliers = store(
                with_layout.where("led_anew AND NOT with_leader").select(
                    *members.columns
                ),
                "strays",
            )
            links = links.union(spanning_links(outliers, payloads, comparison))
    return materialize_aggregate(
        links.where("node != root").distinct(), "links", member_count
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to the smallest node in its component, its `root`. Links must have `root` < `node`.

    Each iteration moves both endpoints of every link to their smallest neighbour, roughly halving path lengths until
    only star graphs remain. Only minima and counts are aggregated, so high-degree nodes do not become hot keys.
    Every iteration is materialized.
    """
    link_count = links.count()
    while True:
        endpoints = links.select("node", "root").union(
            links.select("root", F.lit(None))
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("near"), F.count("*").alias("degree")
        )
        min_neighbours = materialize_aggregate(
            node_stats.where("near IS NOT NULL"), "least-neighbours", link_count
        )
        if min_neighbours.where("degree > 1").isEmpty():
            return links
        neighbour_lookup = min_neighbours.drop("degree")
        joined = links.join(neighbour_lookup, "node").join(
            neighbour_lookup.toDF("root", "far"), "root", "left"
        )
        low = F.least("near", "far")
        high = F.greatest("near", F.coalesce("far", "root"))
        updated_links = joined.select(
            F.explode(F.array("node", high)).alias("node"), low.alias("root")
        )
        links = materialize_aggregate(
            updated_links.where("node != root").distinct(), "links", link_count
        )
