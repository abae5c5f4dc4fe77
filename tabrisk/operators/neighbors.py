"""Distributed k-nearest-neighbour search that avoids comparing all pairs.

1. Identical points are capped at the k + 1 smallest ids, which supply the neighbours of the remaining duplicates.
2. A partition tree, built from samples, splits the space into cells of a few thousand points.
3. Each point finds its k nearest neighbours in its own cell. The farthest of these bounds its search radius.
4. Only the cells within that radius are then searched, and the top k of all candidates are kept.

The result is exact, but with many dimensions of equal scale the radius reaches nearly every cell. The approximate
search therefore skips step 4. It builds several random-projection trees and keeps the best candidates from a point's
own cell in each tree. Its cost per point does not depend on the size or distribution of the data.

Shuffling a large dataset once per tree is expensive, so in that case several trees share their upper splits. Each set
of shared splits, called a division, partitions the space into regions. Points are shuffled to their regions in
compressed blocks and split further locally. A brute-force search for a few probe points first estimates how many
divisions are needed for true neighbours to share a region.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions import sql
from tabrisk.functions.draws import (
    DEFAULT_SEED,
    random_sort_key,
    uniform,
    uniform_index,
)
from tabrisk.functions.geometry import (
    Cuts,
    generate_median_splits,
    find_nearest_neighbours,
    find_approximate_neighbours,
    project_points,
)
from tabrisk.operators.lookup import (
    ENTRY_BYTES,
    LookupTable,
    broadcast_if_small,
    with_lookup_columns,
)
from tabrisk.operators.ordering import take_top_n
from tabrisk.runtime import checkpoint, map_concurrently

POINTS_PER_CELL = 4096
VISITORS_PER_TASK = 32768

NUM_PROJECTION_TREES = 8
PROJECTION_CELL_POINTS = 2048

# A division has at least 2**5 regions, for parallelism, and a region at most 2**5 cells, to bound the task size.
MIN_SHARED_LEVELS = 5
MAX_LOCAL_LEVELS = 5
TARGET_BATCH_BYTES = 32 * 2**20

# A task can deduplicate and rank this many candidates in about 200 MB, without spilling.
FINDS_PER_TASK = 1_000_000

# Divisions are added, up to one per tree, until this fraction of true neighbours shares a region with their probe.
N_PROBES = 256
TARGET_REGION_RECALL = 0.99

# Splits are sent to every executor, so their number is capped: 2**22 take 56 MB. Deeper levels halve cells at random.
STORED_LEVELS = 22
LEVELS_PER_PASS = 9
SAMPLE_PER_CELL = 64

_CANDIDATE_SCHEMA = "neighbor_id long, neighbor_label long, distance double"
_SPLIT_FIELDS = {
    "node": pa.int64(),
    "axis": pa.int64(),
    "position": pa.float64(),
    "tie": pa.float64(),
}


def to_points(
    df: DataFrame,
    key: str,
    label: str,
    feature_cols: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Convert rows to ``id``, ``label`` and ``point``, an array of unscaled features with missing values set to 0."""
    # Adding zero turns -0.0 into 0.0, so that equal points have the same hash.
    point_expr = (
        sql.array(f"coalesce({sql.as_double(name)}, 0) + 0" for name in feature_cols)
        + " AS point"
    )
    return df.selectExpr(
        f"bigint({sql.quoted(key)}) AS id",
        f"bigint({sql.quoted(label)}) AS label",
        point_expr,
        *passthrough_cols,
    )


def unpack_point_exprs(feature_cols: Sequence[str]) -> list[str]:
    """Return SQL expressions that unpack ``point`` into named feature columns."""
    return [
        f"point[{position}] AS {sql.quoted(name)}"
        for position, name in enumerate(feature_cols)
    ]


def nearest_neighbors(
    points: DataFrame, k: int, approximate: bool = False, cell_points: int | None = None
) -> DataFrame:
    """Find each point's ``k`` nearest other points by Euclidean distance, breaking ties by smaller id. Ids must be unique.

    Output columns: ``id``, ``label``, ``neighbor_no`` (1-based), ``neighbor_id``, ``neighbor_label`` and ``distance``.
    An ``approximate`` search also returns ``k`` neighbours per point with exact distances, but may miss nearer ones.
    It scans the points several times, so persist them first if they are expensive to compute.
    """
    infrequent_df, n_infrequent, remaining_df = (
        _split_duplicate_points(points, k) if approximate else (None, 0, points)
    )
    duplicate_window = Window.partitionBy(F.xxhash64("point"), "point").orderBy("id")
    numbered_df = checkpoint(
        remaining_df.withColumn(
            "copy_no", F.row_number().over(duplicate_window)
        ).filter(f"copy_no <= {k + 2}")
    )
    n_points, n_capped_groups = numbered_df.selectExpr(
        f"count(*) + {n_infrequent}", f"count_if(copy_no = {k + 2})"
    ).collect()[0]
    search_df = numbered_df.filter(f"copy_no <= {k + 1}").drop("copy_no")
    if infrequent_df is not None:
        search_df = infrequent_df.unionByName(search_df)
    if approximate:
        candidates_df = _search_approximate(
            search_df, n_points, cell_points or PROJECTION_CELL_POINTS, k
        )
    else:
        candidates_df = _search_exact(
            search_df,
            _build_partition_tree(search_df, n_points, cell_points or POINTS_PER_CELL),
            k,
        )
    neighbors_df = _select_top_k_candidates(candidates_df, k)
    if n_capped_groups:
        neighbors_df = neighbors_df.unionByName(
            _find_duplicate_neighbors(points, numbered_df, k)
        )
    return neighbors_df.select(
        "id", "label", "neighbor_no", "neighbor_id", "neighbor_label", "distance"
    )


def _select_top_k_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    return candidates_df.withColumn(
        "neighbor_no", F.row_number().over(distance_window)
    ).filter(f"neighbor_no <= {k}")


def _split_duplicate_points(
    points: DataFrame, k: int
) -> tuple[DataFrame | None, int, DataFrame]:
    """Return the points known to have at most k duplicates, their count, and the rest. Only hashes are shuffled."""
    counts_df = points.groupBy(F.xxhash64("point").alias("hash")).count()
    frequent_hash = F.when(F.col("count") > k + 1, F.col("hash")).alias("hash")
    totals_df = checkpoint(
        counts_df.groupBy(frequent_hash).agg(F.sum("count").alias("n"))
    )
    n_frequent_hashes, n_infrequent = totals_df.selectExpr(
        "count(hash)", "coalesce(sum(IF(hash IS NULL, n, 0)), 0)"
    ).collect()[0]
    if n_frequent_hashes == 0:
        return points, n_infrequent, points.limit(0)
    hashes = LookupTable(totals_df.select("hash"), n_frequent_hashes * ENTRY_BYTES)
    if not hashes.is_small:
        return None, 0, points
    join_hashes = partial(
        points.join,
        F.broadcast(hashes.rows),
        F.xxhash64("point") == hashes.rows["hash"],
    )
    return join_hashes("left_anti"), n_infrequent, join_hashes("left_semi")


def _find_duplicate_neighbors(
    points: DataFrame, numbered_df: DataFrame, k: int
) -> DataFrame:
    """Return neighbours for duplicates excluded from the search: the first k identical points, at distance 0."""
    members = F.sort_array(F.collect_list(F.struct("id", "label")))
    groups_df = numbered_df.groupBy(F.col("point").alias("entry")).agg(
        members.alias("value")
    )
    capped_groups_df = checkpoint(groups_df.filter(f"size(value) = {k + 2}"))
    (n_bytes,) = capped_groups_df.selectExpr(
        f"sum(8 * size(entry) + 32 * size(value) + {ENTRY_BYTES})"
    ).collect()[0]
    return (
        with_lookup_columns(
            points,
            "id",
            {"crowd": (F.col("point"), LookupTable(capped_groups_df, n_bytes))},
        )
        .filter(f"id > crowd[{k}].id")
        .selectExpr(
            "id", "label", f"posexplode(slice(crowd, 1, {k})) AS (position, other)"
        )
        .selectExpr(
            "id",
            "label",
            "position + 1 AS neighbor_no",
            "other.id AS neighbor_id",
            "other.label AS neighbor_label",
            "0D AS distance",
        )
    )


def _build_partition_tree(
    points: DataFrame,
    n_points: int,
    cell_points: int,
    seed: int | None = None,
    start: float = 0,
) -> Cuts:
    """Build the tree several levels per pass, splitting each current leaf cell in a task that receives its sample."""
    required_depth = _compute_tree_depth(n_points, cell_points)
    stored_depth = min(STORED_LEVELS, required_depth)
    splits = pa.schema(_SPLIT_FIELDS).empty_table()
    cuts = replace(
        Cuts.of(0, *(array.to_numpy() for array in splits.columns)), seed=seed
    )
    while cuts.depth < stored_depth:
        levels = min(LEVELS_PER_PASS, stored_depth - cuts.depth)
        fraction = SAMPLE_PER_CELL * 2 ** (cuts.depth + levels) / n_points
        sample_df = _with_cell(_sample_slice(points, fraction, start), cuts)
        new_splits_df = sample_df.groupBy("cell").applyInArrow(
            lambda cell: _split_cell(cell, levels, seed),
            "node long, axis long, position double, tie double",
        )
        splits = pa.concat_tables([splits, new_splits_df.toArrow()])
        cuts = replace(
            Cuts.of(
                cuts.depth + levels, *(array.to_numpy() for array in splits.columns)
            ),
            seed=seed,
        )
    return replace(cuts, blind_levels=required_depth - stored_depth)


def _compute_tree_depth(n_points: int, cell_points: int) -> int:
    return math.ceil(math.log2(max(1, n_points / cell_points)))


def _sample_slice(points: DataFrame, fraction: float, start: float = 0) -> DataFrame:
    """Sample a slice of a fixed random ordering of the points. Non-overlapping slices give disjoint samples."""
    return points.filter(
        F.pmod(uniform("id", "cut sample", DEFAULT_SEED) - start, 1) < fraction
    )


def _build_projection_forest(
    points: DataFrame, n_points: int, cell_points: int, separate: bool
) -> tuple[list[Cuts], DataFrame]:
    """Return the splits of every random-projection tree and a sample of the points, scanning the input once.

    With ``separate`` samples, trees that split along similar directions still split at different positions, and the
    returned sample is held out from all of them.
    """
    fraction = (
        SAMPLE_PER_CELL
        * 2 ** min(STORED_LEVELS, _compute_tree_depth(n_points, cell_points))
        / max(1, n_points)
    )
    n_trees = NUM_PROJECTION_TREES if n_points > cell_points else 1
    step = fraction if separate else 0
    sample_df = checkpoint(_sample_slice(points, fraction + n_trees * step))
    build_tree = partial(_build_partition_tree, sample_df, n_points, cell_points)
    forest = map_concurrently(
        points.sparkSession, range(n_trees), lambda seed: build_tree(seed, seed * step)
    )
    return list(forest.values()), _sample_slice(sample_df, fraction, n_trees * step)


def _split_cell(sample: pa.Table, levels: int, seed: int | None) -> pa.Table:
    sample = sample.sort_by("id")
    points = project_points(_to_numpy_matrix(sample["point"]), seed)
    splits = generate_median_splits(
        points, sample["tie"].to_numpy(), sample["cell"][0].as_py(), levels
    )
    return pa.Table.from_pylist(
        [dict(zip(_SPLIT_FIELDS, split)) for split in splits], pa.schema(_SPLIT_FIELDS)
    )


def _with_cell(points: DataFrame, cuts: Cuts) -> DataFrame:
    @F.arrow_udf("long")
    def assign_cell(point: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        return pa.array(cuts.cell_of(_to_numpy_matrix(point), tiebreaker.to_numpy()))

    cell = assign_cell("point", "tie") if cuts.depth else F.lit(1).cast("long")
    return points.withColumn("tie", uniform("id", "cut side", DEFAULT_SEED)).withColumn(
        "cell", cell
    )


def assign_projection_cells(
    points: DataFrame, n_points: int, cell_points: int
) -> DataFrame:
    """Return one row per point and random-projection ``tree``, with its ``cell``, partitioned by tree and cell."""
    forest, _ = _build_projection_forest(points, n_points, cell_points, separate=False)
    n_trees = len(forest)

    @F.arrow_udf("array<long>")
    def assign_cells(point: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        cells = np.column_stack(
            [
                cuts.cell_of(_to_numpy_matrix(point), tiebreaker.to_numpy())
                for cuts in forest
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(point) + 1) * n_trees, cells.ravel()
        )

    cells = F.posexplode(
        assign_cells("point", uniform("id", "cut side", DEFAULT_SEED))
    ).alias("tree", "cell")
    return points.select("*", cells).repartition(
        _get_num_partitions(points, n_trees * 2 ** forest[0].depth), "tree", "cell"
    )


def _search_approximate(
    points: DataFrame, n_points: int, cell_points: int, k: int
) -> DataFrame:
    """Return up to k candidate neighbours from each cell or region that a point is assigned to."""
    schema = f"id long, label long, {_CANDIDATE_SCHEMA}"
    local_levels = min(
        MAX_LOCAL_LEVELS, _compute_tree_depth(n_points, cell_points) - MIN_SHARED_LEVELS
    )
    if local_levels > 0:
        blocks_df, n_divisions = build_region_blocks(
            points, n_points, cell_points * 2**local_levels, k
        )
        n_trees = math.ceil(NUM_PROJECTION_TREES / n_divisions)
        regions = blocks_df.groupBy("division", "region")
        candidates_df = regions.applyInArrow(
            lambda region: _search_region(region, n_trees, cell_points, k), schema
        )
        n_partitions = math.ceil(n_points * n_divisions * k / FINDS_PER_TASK)
        return candidates_df.repartition(
            max(points.sparkSession.sparkContext.defaultParallelism, n_partitions), "id"
        ).distinct()
    cells = assign_projection_cells(points, n_points, cell_points).groupBy(
        "tree", "cell"
    )
    candidates_df = cells.applyInArrow(
        lambda cell: _build_candidate_table(
            cell, np.full(cell.num_rows, np.inf), cell, k
        ),
        schema,
    )
    return candidates_df.repartition("id").distinct()


def build_region_blocks(
    points: DataFrame, n_points: int, region_points: int, k: int
) -> tuple[DataFrame, int]:
    """Return blocks of points, partitioned by ``division`` and ``region``, and the number of divisions used."""
    point = F.col("point").cast("array<double>")
    prepared_df = points.select(
        "id", "label", point, uniform("id", "cut side", DEFAULT_SEED).alias("tie")
    )
    forest, sample_df = _build_projection_forest(
        prepared_df, n_points, region_points, separate=True
    )
    probes = take_top_n(
        sample_df, [random_sort_key("id", "probe", DEFAULT_SEED)], N_PROBES
    ).toArrow()
    divisions = forest[: _estimate_required_divisions(prepared_df, probes, forest, k)]
    blocks_df = prepared_df.mapInArrow(
        lambda batches: (
            _packed(part, *division)
            for part in _coalesce_batches(batches)
            for division in enumerate(divisions)
        ),
        "division long, region long, ids array<long>, labels array<long>, n_bytes long, coordinates binary",
    )
    n_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        len(divisions) * 2 ** forest[0].depth // 2,
    )
    return blocks_df.repartition(n_partitions, "division", "region"), len(divisions)


def _estimate_required_divisions(
    points: DataFrame, probes: pa.Table, forest: Sequence[Cuts], k: int
) -> int:
    """Estimate how many divisions are needed to reach ``TARGET_REGION_RECALL`` on the probes' exact neighbours."""

    def assign_regions(table: pa.Table) -> np.ndarray:
        return np.column_stack(
            [
                cuts.cell_of(_to_numpy_matrix(table["point"]), table["tie"].to_numpy())
                for cuts in forest
            ]
        )

    def find_probe_candidates(part: pa.Table) -> Iterator[pa.RecordBatch]:
        query_idx, candidates = _find_nearest_in_cell(
            probes, np.full(probes.num_rows, np.inf), part, k
        )
        if len(query_idx):
            same_region = assign_regions(probes)[query_idx] == assign_regions(
                part.take(pc.index_in(candidates["neighbor_id"], part["id"]))
            )
            n_required = np.where(
                same_region.any(axis=1), same_region.argmax(axis=1) + 1, len(forest)
            )
            columns = {name: candidates[name] for name in ("neighbor_id", "distance")}
            yield pa.record_batch(
                {
                    "id": probes["id"].to_numpy()[query_idx],
                    **columns,
                    "needed": n_required,
                }
            )

    candidates_df = points.mapInArrow(
        lambda batches: (
            batch
            for part in _coalesce_batches(batches)
            for batch in find_probe_candidates(part)
        ),
        "id long, neighbor_id long, distance double, needed long",
    )
    division_counts = sorted(
        row.needed
        for row in _select_top_k_candidates(candidates_df, k).select("needed").collect()
    )
    return (
        division_counts[math.ceil(TARGET_REGION_RECALL * len(division_counts)) - 1]
        if division_counts
        else len(forest)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``TARGET_BATCH_BYTES``."""
    pending, n_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= TARGET_BATCH_BYTES:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, n_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _packed(part: pa.Table, division: int, cuts: Cuts) -> pa.RecordBatch:
    """Pack points into one block per region. Column-major order keeps similar values adjacent for better compression."""
    points = _to_numpy_matrix(part["point"])
    regions = cuts.cell_of(points, part["tie"].to_numpy())
    order = np.argsort(regions, kind="stable")
    unique_regions, starts = np.unique(regions[order], return_index=True)
    offsets = np.append(starts, len(order))
    coordinate_blocks = (
        points[indices].T.tobytes() for indices in np.split(order, starts[1:])
    )
    return pa.record_batch(
        {
            "division": np.full(len(unique_regions), division),
            "region": unique_regions,
            "ids": pa.ListArray.from_arrays(
                offsets, part["id"].take(order).combine_chunks()
            ),
            "labels": pa.ListArray.from_arrays(
                offsets, part["label"].take(order).combine_chunks()
            ),
            "n_bytes": np.diff(offsets) * points[0].nbytes,
            "coordinates": [
                pa.compress(block, "zstd", asbytes=True) for block in coordinate_blocks
            ],
        }
    )


def _search_region(
    blocks: pa.Table, n_trees: int, cell_points: int, k: int
) -> pa.Table:
    ids, labels = (
        blocks[name].combine_chunks().flatten() for name in ("ids", "labels")
    )
    compressed = zip(
        blocks["coordinates"].to_pylist(),
        blocks["n_bytes"].to_pylist(),
        map(len, blocks["ids"]),
    )
    coordinate_blocks = [
        np.frombuffer(pa.decompress(block, n_bytes, "zstd")).reshape(-1, n)
        for block, n_bytes, n in compressed
    ]
    # Blocks arrive in arbitrary order, so sort the points by id to make the splits deterministic.
    order = np.argsort(ids.to_numpy())
    points = np.hstack(coordinate_blocks).T[order]
    ids = ids.to_numpy()[order]
    labels = labels.take(order)
    first_seed = NUM_PROJECTION_TREES + blocks["division"][0].as_py() * n_trees
    query_idx, neighbor_idx, distances = find_approximate_neighbours(
        points, ids, k, cell_points, range(first_seed, first_seed + n_trees)
    )
    columns = [
        ids[query_idx],
        labels.take(query_idx),
        ids[neighbor_idx],
        labels.take(neighbor_idx),
        distances,
    ]
    return pa.table(
        columns, ["id", "label", "neighbor_id", "neighbor_label", "distance"]
    )


def _get_num_partitions(points: DataFrame, n_cells: int) -> int:
    """Return an explicit partition count, since AQE would coalesce these small but compute-heavy partitions."""
    return max(points.sparkSession.sparkContext.defaultParallelism, n_cells // 32)


def _search_exact(points: DataFrame, cuts: Cuts, k: int) -> DataFrame:
    """Return up to k candidate neighbours from a point's own cell and from each other cell within its search radius."""
    n_partitions = _get_num_partitions(points, 2**cuts.depth)
    search_cell = partial(_search_own_cell, cuts=cuts, k=k)
    own_cell_df = checkpoint(
        _with_cell(points, cuts)
        .drop("tie")
        .repartition(min(n_partitions, 4**cuts.depth), "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: search_cell(cell),
            "id long, label long, point array<double>, cell long, "
            f"radius double, finds array<struct<{_CANDIDATE_SCHEMA}>>, visits array<long>",
        )
    )
    own_cell_candidates_df = own_cell_df.select("id", "label", F.inline("finds"))
    if cuts.depth == 0:
        return own_cell_candidates_df

    # Replicate heavily queried cells across salt buckets (the "lane" column) to limit the queries per task.
    queries_df = own_cell_df.select(
        "id", "label", "point", "radius", F.explode("visits").alias("cell")
    )
    salt_counts_df = queries_df.groupBy("cell").agg(
        F.ceil(F.count("*") / VISITORS_PER_TASK).alias("n_lanes")
    )
    salt_counts_df = broadcast_if_small(salt_counts_df, 2**cuts.depth, row_bytes=16)
    salt = uniform_index("id", F.col("n_lanes"), "lane", DEFAULT_SEED)
    queries_df = queries_df.join(salt_counts_df, "cell").withColumn("lane", salt)
    references_df = own_cell_df.join(salt_counts_df, "cell").selectExpr(
        "cell AS host_cell",
        "explode(sequence(0, n_lanes - 1)) AS host_lane",
        "struct(id, label, point) AS resident",
    )
    adjacent_candidates_df = (
        queries_df.repartition(n_partitions, "cell", "lane")
        .groupBy("cell", "lane")
        .cogroup(
            references_df.repartition(n_partitions, "host_cell", "host_lane").groupBy(
                "host_cell", "host_lane"
            )
        )
        .applyInArrow(
            lambda queries, cell: _search_adjacent_cell(queries, cell, k),
            f"id long, label long, {_CANDIDATE_SCHEMA}",
        )
    )
    return own_cell_candidates_df.unionByName(adjacent_candidates_df)


def _search_own_cell(cell: pa.Table, cuts: Cuts, k: int) -> pa.Table:
    points = _to_numpy_matrix(cell["point"])
    radii = np.full(cell.num_rows, np.inf)
    query_idx, candidates = _find_nearest_in_cell(cell, radii, cell, k)
    offsets = np.searchsorted(query_idx, np.arange(cell.num_rows + 1))
    has_k_neighbors = np.diff(offsets) == k
    radii[has_k_neighbors] = candidates["distance"].to_numpy()[
        offsets[1:][has_k_neighbors] - 1
    ]
    point_idx, cells = cuts.cells_within(points, radii)
    is_other_cell = cells != cell["cell"][0].as_py()
    other_cell_offsets = np.searchsorted(
        point_idx[is_other_cell], np.arange(cell.num_rows + 1)
    )
    return (
        cell.set_column(
            cell.column_names.index("point"),
            "point",
            cell["point"].cast(pa.list_(pa.float64())),
        )
        .append_column("radius", pa.array(radii))
        .append_column(
            "finds", pa.ListArray.from_arrays(offsets, candidates.to_struct_array())
        )
        .append_column(
            "visits", pa.ListArray.from_arrays(other_cell_offsets, cells[is_other_cell])
        )
    )


def _search_adjacent_cell(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    references = pa.Table.from_struct_array(cell["resident"].combine_chunks())
    return _build_candidate_table(queries, queries["radius"].to_numpy(), references, k)


def _build_candidate_table(
    queries: pa.Table, radii: np.ndarray, references: pa.Table, k: int
) -> pa.Table:
    query_idx, candidates = _find_nearest_in_cell(queries, radii, references, k)
    query_rows = queries.select(["id", "label"]).take(query_idx)
    return pa.table(
        [*query_rows.columns, *candidates.columns],
        [*query_rows.column_names, *candidates.column_names],
    )


def _find_nearest_in_cell(
    queries: pa.Table, radii: np.ndarray, references: pa.Table, k: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    ids = references["id"].to_numpy()
    labels = references["label"].to_numpy()
    query_idx = np.empty(0, int)
    neighbor_idx = np.empty(0, int)
    distances = np.empty(0)
    if queries.num_rows and references.num_rows:
        query_points = _to_numpy_matrix(queries["point"])
        points = _to_numpy_matrix(references["point"])
        query_idx, neighbor_idx, distances = find_nearest_neighbours(
            query_points, queries["id"].to_numpy(), radii, points, ids, k
        )
    return query_idx, pa.record_batch(
        {
            "neighbor_id": ids[neighbor_idx],
            "neighbor_label": labels[neighbor_idx],
            "distance": distances,
        }
    )


def _to_numpy_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)
