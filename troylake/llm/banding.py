"""Near-duplicate clustering with LSH banding, for any sketch whose per-position match rate is the Jaccard similarity.

Documents with identical shingle sets are merged first. The sketches of the distinct sets are split into bands, and
sets that match in a band share a bucket. The full list of pairs in a bucket is never materialized:

1. Each set is compared with one pivot per bucket it belongs to. This connects almost all near-duplicates in linear time.
2. If a bucket still contains several components, the sets outside the largest one are compared with the rest, so
   that no edge is missed. This step scales with the number of those sets times the bucket size.

Both steps run on tiles of bounded size. Candidate pairs are first filtered by their sketches. Texts are fetched and full
sets compared only for pairs that pass, and each tile emits only the edges needed to connect its sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from troylake.llm.batches import (
    to_list_array,
    map_groups,
    map_slices,
    pack_rows,
    split_by_size,
    concat_ranges,
    run_starts,
    unpack_rows,
)
from troylake.llm.corpus import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    identity_columns,
    unnest_columns,
    nest_columns,
)
from troylake.llm.words import ShingleSets, combine
from troylake.operators.components import component_roots
from troylake.operators.relational import broadcast_if_small, join_null_safe
from troylake.session import Workspace, spool

# When sizing tiles, this many shingles count as one additional set.
_SHINGLES_PER_SET = 4096
_PAIR_BATCH_SIZE = 8192
_EDGE_BATCH_SIZE = 1_000_000
# Skip verifying a pair if its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_SKETCHES_SCHEMA = (
    "doc_id long, doc_key long, n_shingles long, digest binary, sketch binary"
)
_EDGES_SCHEMA = "node long, root long"
_CANDIDATES_SCHEMA = "tile long, node long, component long, partners array<long>"


class Sketcher(Protocol):
    """Interface for summarizing a set as a sketch of `size` values of type `dtype`."""

    size: int
    dtype: str

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """Return a matrix with one sketch row per set."""

    def samples(self, sketches: np.ndarray) -> np.ndarray:
        """Return the values to band. Two sets match at each position with probability equal to their Jaccard similarity."""

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        """Estimate the row-wise Jaccard similarity between `left` and `right`."""


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching texts whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    `miss_rate` bounds the probability that a pair exactly at the threshold shares no band; more similar pairs are missed
    far less often. `tile_sets` is the number of sets along each side of a tile and does not affect the result.
    """

    sketcher: Sketcher
    shingle_words: int
    threshold: float
    miss_rate: float
    tile_sets: int

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_sets < 1
            or not 0 < self.threshold <= 1
            or not self.band_width
        ):
            raise ValueError(f"no banding meets these demands: {self}")

    @property
    def band_width(self) -> int:
        """The largest band width that satisfies the miss rate, which minimizes false positives."""
        size = self.sketcher.size
        valid_widths = (
            n
            for n in range(size, 0, -1)
            if (1 - self.threshold**n) ** (size // n) <= self.miss_rate
        )
        return next(valid_widths, 0)

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified."""
        return self.threshold - _STANDARD_ERRORS * math.sqrt(
            self.threshold * (1 - self.threshold) / self.sketcher.size
        )

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hashes, with one row per sketch and one column per band."""
        width = self.band_width
        num_bands = self.sketcher.size // self.band_width
        bands = self.sketcher.samples(sketches)[:, : width * num_bands].reshape(
            -1, num_bands, width
        )
        band_ids = np.tile(
            np.arange(1, num_bands + 1, dtype=np.uint64), (len(sketches), 1)
        )
        return reduce(combine, np.moveaxis(bands, 2, 0), band_ids).view(np.int64)


def cluster_by_similarity(docs: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each row's `IDENTITY_COLUMNS` and `n_shingles`, and its cluster's `component_id` and `component_key`.

    A cluster is a connected component of the similarity graph, identified by its first document. A text with no words
    forms its own cluster.
    """
    texts = select_identity_and_text(docs)
    with Workspace("near-duplicates") as workspace:
        sketches = workspace.spool(
            map_slices(texts, partial(_compute_sketches, search), _SKETCHES_SCHEMA)
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), *IDENTITY_COLUMNS)
        sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        sets = sets.agg(F.min(sort_key).alias("first"), first("sketch").alias("sketch"))
        # Materializing the table makes the generated node ids stable, regardless of task retries.
        sets = workspace.spool(sets.withColumn("node", monotonically_increasing_id()))

        components = workspace.spool(
            _with_component(
                sets.select("node", "digest", "first"),
                _link_similar_sets(texts, sets, search),
            )
        )
        representatives = workspace.spool(
            components.groupBy("component").agg(F.min("first").alias("first"))
        )
        clusters = components.drop("first").join(representatives, "component")
        first_doc = coalesce("first", sort_key)
        component_columns = [
            first_doc["doc_id"].alias("component_id"),
            first_doc["doc_key"].alias("component_key"),
        ]
        return spool(
            sketches.join(clusters, "digest", "left").select(
                *IDENTITY_COLUMNS, "n_shingles", *component_columns
            ),
            "classes",
        )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row of `docs` per cluster from `cluster_by_similarity`, choosing the cluster's first document."""
    is_first = col("doc_id").eqNullSafe(col("component_id")) & (
        col("doc_key") == col("component_key")
    )
    first_counts = clusters.groupBy(*IDENTITY_COLUMNS).agg(
        count_if(is_first).alias("firsts")
    )
    duplicate_keys = broadcast_if_small(
        spool(first_counts.filter("firsts != 1"), "copies")
    )
    joined = join_null_safe(
        nest_columns(docs, *identity_columns()),
        duplicate_keys,
        IDENTITY_COLUMNS,
        "left",
    )
    deduplicated = joined.filter("firsts IS NULL")
    if not duplicate_keys.filter("firsts > 1").isEmpty():
        exact_duplicates = joined.filter("firsts > 1").groupBy(
            *IDENTITY_COLUMNS, "firsts"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.agg(min_by("row", to_json("row")).alias("row"))
        )
    return unnest_columns(deduplicated)


def _link_similar_sets(
    texts: DataFrame, sets: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a node with a smaller id."""
    with Workspace("buckets") as workspace:
        bucketed = map_slices(
            sets.select("node", "sketch"),
            partial(_assign_lsh_buckets, search),
            "bucket long, node long",
        )
        pivots = bucketed.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("count")
        )
        members = workspace.spool(
            bucketed.join(
                workspace.spool(pivots.filter("count > 1").drop("count")), "bucket"
            )
        )
        candidates = sets.join(members.select("node").distinct(), "node")
        candidates = workspace.spool(
            candidates.select(
                "node", "first.doc_id", "first.doc_key", "n_shingles", "sketch"
            )
        )
        candidate_keys = broadcast_if_small(
            candidates.select("node", *IDENTITY_COLUMNS)
        )
        texts = workspace.spool(
            join_null_safe(texts, candidate_keys, IDENTITY_COLUMNS)
            .select("node", "text")
            .dropDuplicates(["node"])
        )

        def find_edges(comparisons: DataFrame) -> DataFrame:
            comparisons = workspace.spool(
                comparisons.join(candidates.select("node", "n_shingles"), "node")
            )
            tiles = _assign_tiles(comparisons, search.tile_sets, workspace).join(
                candidates.select("node", "sketch"), "node"
            )
            filtered = map_groups(
                tiles,
                "tile",
                ["probing"],
                partial(_filter_candidates, search),
                _CANDIDATES_SCHEMA,
            )
            return map_groups(
                filtered.join(texts, "node"),
                "tile",
                [],
                partial(_verify_candidates, search),
                _EDGES_SCHEMA,
            )

        non_pivots = members.filter("node != pivot")
        roots = _connected_components(
            find_edges(_pivot_comparisons(non_pivots)), workspace
        )
        member_components = workspace.spool(
            _with_component(non_pivots.drop("pivot"), roots)
        )
        return _connected_components(
            find_edges(
                _mixed_bucket_comparisons(member_components, workspace)
            ).unionByName(roots),
            workspace,
        )


def _connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Run `component_roots` after contracting bounded batches of edges in each task, which avoids most iterations."""
    edges = workspace.spool(edges)
    return component_roots(
        edges.coalesce(1 + edges.count() // _EDGE_BATCH_SIZE).mapInArrow(
            _contract_edges, _EDGES_SCHEMA
        )
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.concat_batches(buffered))
            buffered, num_rows = [], 0
    if buffered:
        yield _to_star_edges(pa.concat_batches(buffered))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node in its connected component within `edges`."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while np.not_equal(*roots[endpoints]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch([nodes, nodes[roots]], ["node", "root"])


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _pivot_comparisons(members: DataFrame) -> DataFrame:
    """Build comparison rows. In each `group`, `probing` nodes are compared with non-probing nodes of a smaller `component`."""
    pivot_groups = members.select(
        "pivot", explode(array("node", "pivot")).alias("node")
    ).distinct()
    return pivot_groups.selectExpr(
        "pivot AS group",
        "CAST(NULL AS LONG) AS bucket",
        "node",
        "node AS component",
        "node != pivot AS probing",
    )


def _mixed_bucket_comparisons(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Build comparison rows in the format of `_pivot_comparisons` for buckets with more than one component."""
    component_counts = members.groupBy("bucket", "component").count().groupBy("bucket")
    mixed_buckets = component_counts.agg(
        max_by("component", "count").alias("largest"), count("*").alias("parts")
    ).filter("parts > 1")
    is_outside_largest = col("component") != col("largest")
    return members.join(workspace.spool(mixed_buckets), "bucket").select(
        col("bucket").alias("group"),
        "bucket",
        "node",
        when(is_outside_largest, col("component")).otherwise(-1).alias("component"),
        explode(array_distinct(array(lit(False), is_outside_largest))).alias("probing"),
    )


def _assign_tiles(
    comparisons: DataFrame, tile_sets: int, workspace: Workspace
) -> DataFrame:
    """Hash-partition both sides of each group into blocks, and replicate each node to one tile per block of the other side."""
    is_probe = col("probing")
    weight = (1 + col("n_shingles") / _SHINGLES_PER_SET) / tile_sets
    num_rows, num_columns = (
        ceil(F.sum(when(side, weight))) for side in (is_probe, ~is_probe)
    )
    grids = workspace.spool(
        comparisons.groupBy("group").agg(
            num_rows.alias("rows"), num_columns.alias("columns")
        )
    )
    block = pmod(
        xxhash64("node"), when(is_probe, col("rows")).otherwise(col("columns"))
    )
    other_blocks = sequence(
        lit(0), when(is_probe, col("columns")).otherwise(col("rows")) - 1
    )
    tile = when(is_probe, xxhash64("group", block, "other")).otherwise(
        xxhash64("group", "other", block)
    )
    replicated = comparisons.join(grids, "group").withColumn(
        "other", explode(other_blocks)
    )
    return replicated.select(
        tile.alias("tile"), "bucket", "node", "component", "probing", "n_shingles"
    )


def _compute_sketches(search: SearchConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    sets = ShingleSets.of(docs["text"], search.shingle_words)
    digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(docs.num_rows)]
    columns = [
        *docs.select(IDENTITY_COLUMNS).columns,
        sets.sizes,
        digests,
        pack_rows(search.sketcher.sketch(sets)),
    ]
    return pa.record_batch(
        columns, [*IDENTITY_COLUMNS, "n_shingles", "digest", "sketch"]
    )


def _assign_lsh_buckets(search: SearchConfig, sets: pa.RecordBatch) -> pa.RecordBatch:
    buckets = search.buckets(unpack_rows(sets["sketch"], search.sketcher.dtype))
    return pa.record_batch(
        {
            "bucket": buckets.ravel(),
            "node": np.repeat(sets["node"].to_numpy(), buckets.shape[1]),
        }
    )


def _filter_candidates(search: SearchConfig, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Keep rows that belong to a pair with sufficiently similar sketches. Probe rows list their candidates in `partners`."""
    tile_ids, components, sizes = (
        tiles[name].to_numpy() for name in ("tile", "component", "n_shingles")
    )
    is_probe = tiles["probing"].to_numpy(zero_copy_only=False)
    sketches = unpack_rows(tiles["sketch"], search.sketcher.dtype)
    buckets = None if tiles["bucket"].null_count else search.buckets(sketches)

    probes = np.flatnonzero(is_probe)
    tile_starts = run_starts(tile_ids)
    probe_tiles = np.searchsorted(tile_starts, probes, side="right") - 1
    target_starts = tile_starts[probe_tiles]
    target_counts = np.add.reduceat(~is_probe, tile_starts, dtype=np.int64)[probe_tiles]
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for chunk in split_by_size(target_counts, _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [
                np.repeat(probes[chunk], target_counts[chunk]),
                concat_ranges(target_starts[chunk], target_counts[chunk]),
            ]
        )
        passes_size_filter = sizes[pairs].min(axis=0) + 1 > search.threshold * sizes[
            pairs
        ].max(axis=0)
        pairs = pairs[:, passes_size_filter & np.greater(*components[pairs])]
        if buckets is not None:
            # A pair can share many buckets, so only compare it in the first one.
            first_shared = buckets[pairs[0], np.equal(*buckets[pairs]).argmax(axis=1)]
            pairs = pairs[:, first_shared == tiles["bucket"].to_numpy()[pairs[0]]]
        candidate_pairs.append(
            pairs[
                :,
                search.sketcher.estimate(*sketches[pairs], *sizes[pairs])
                >= search.lowest_estimate,
            ]
        )

    left, right = np.concatenate(candidate_pairs, axis=1)
    partners = to_list_array(
        tiles["node"].take(right), np.bincount(left, minlength=tiles.num_rows)
    )
    return (
        tiles.select(["tile", "node", "component"])
        .append_column("partners", partners)
        .take(np.union1d(left, right))
    )


def _verify_candidates(search: SearchConfig, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected within the tile."""
    sets = ShingleSets.of(tiles["text"], search.shingle_words)
    threshold = Fraction(str(search.threshold))
    tile_ids, nodes, components = (
        tiles[name].to_pylist() for name in ("tile", "node", "component")
    )
    row_by_key = {key: row for row, key in enumerate(zip(tile_ids, nodes))}
    parents: dict[tuple[int, int], tuple[int, int]] = {}

    def find_root(row: int) -> tuple[int, int]:
        root = (tile_ids[row], components[row])
        while root in parents:
            root = parents[root]
        components[row] = root[1]
        return root

    edges = []
    for row, partners in enumerate(tiles["partners"]):
        for partner in partners.values.to_numpy().tolist():
            partner_row = row_by_key[tile_ids[row], partner]
            probe_root = find_root(row)
            partner_root = find_root(partner_row)
            if probe_root != partner_root and _is_similar(
                sets[row], sets[partner_row], threshold
            ):
                parents[probe_root] = partner_root
                edges.append((nodes[row], partner))
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
    )


def _is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    intersection_size = int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )
    return (
        intersection_size * threshold.denominator
        >= (len(left) + len(right) - intersection_size) * threshold.numerator
    )
