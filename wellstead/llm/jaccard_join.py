"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A to Z lowercased. Each document becomes a set of
distinct shingle hashes; a document with too few words uses the whole sequence as its only shingle.
Null text, or text without words, produces an empty set and matches nothing.

Identical sets are deduplicated into one node. Nodes are assigned to bounded-size buckets (the
``bundle`` column), which are joined on their prefix shingles, ordered rarest first. Each matching
pair of buckets forms a tile, which receives each relevant node once and filters and verifies its
candidate pairs locally. Every pair belongs to exactly one tile, and candidate pairs are never
materialized as rows. Dense clusters of near-duplicates (the ``crowd`` column) are connected first,
so intra-cluster pairs that cannot affect the result are never generated.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from wellstead.llm.arrays import concat_ranges, split_text_batches
from wellstead.llm.cliques import find_clique_members
from wellstead.llm.corpus import (
    MaterializedTable,
    pack_row_struct,
    row_key,
    select_texts,
)
from wellstead.llm.prefix_filter import SetSimilarityJoin, prefix_length
from wellstead.llm.shingle_sets import build_ordered_sets, unpack_binary_column
from wellstead.operators.graphs import connected_components
from wellstead.operators.joins import lookup_join
from wellstead.runtime import (
    CheckpointFn,
    checkpoint_as_table,
    checkpoint_with_metrics,
    scratch_tables,
)

_TOKENS_PER_BUCKET = 1 << 19
# An anchor that spans this many buckets is skewed and may indicate a cluster of near-duplicates.
_SKEW_CONDITION = "parts > 4"


class SimilarityConfig(NamedTuple):
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``words`` is the shingle length. ``block_bytes`` (text bytes per block) and ``bundle_nodes``
    (nodes per bucket) only affect task size.
    """

    threshold: float = 0.8
    words: int = 5
    block_bytes: int = 6 << 20
    bundle_nodes: int = 192

    @property
    def ratio(self) -> Fraction:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and words at least 1."
            )
        return Fraction(self.threshold).limit_denominator(10**6)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct sets as ``doc_a``, ``doc_b`` and ``jaccard``.

    Documents with identical sets are represented by their lowest id.
    """

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _find_tile_pairs(tile, config.ratio)

    with scratch_tables(docs.sparkSession) as save:
        _, nodes = _build_nodes(docs, config, save)
        tiles = _build_tiles(nodes, _assign_buckets(nodes, config), config, save)
        return checkpoint_as_table(
            tiles.applyInArrow(find_pairs, "doc_a bigint, doc_b bigint, jaccard double")
        )


def find_similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the lowest non-null id in the row's connected component, including its own.
    ``n_links`` counts the other rows that match this one, including identical sets and duplicate rows.
    """
    with scratch_tables(docs.sparkSession) as save:
        members, nodes = _build_nodes(docs, config, save)
        edges = _compute_all_edges(nodes, config, save, counted=True)
        degrees = edges.groupBy(col("a").alias("node")).agg(
            F.sum("partners").alias("partners")
        )
        labeled = save(
            _assign_components(nodes.drop("tokens"), edges).join(
                degrees, "node", "left"
            )
        )
        component_ids = labeled.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        n_links = coalesce("partners", lit(0)) + col("copies") - 1
        groups = lookup_join(labeled, component_ids, "component").withColumn(
            "n_links", n_links
        )
        groups = groups.select("digest", "component_id", "n_links")
        matchable = lookup_join(members.filter(isnotnull("digest")), groups, "digest")
        singletons = members.filter(isnull("digest"))
        return checkpoint_as_table(
            matchable.unionByName(singletons, allowMissingColumns=True).select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of ``find_similarity_groups``, preserving all columns.

    The lowest id is kept (nulls last), with ties broken by a hash of the text. Among rows with the
    same id and text, the one that sorts first as JSON is kept. Rows without words are always kept.
    """
    with scratch_tables(docs.sparkSession) as save:
        members, nodes = _build_nodes(docs, config, save)
        labeled = _assign_components(
            nodes, _compute_all_edges(nodes, config, save, counted=False)
        )
        matchable = members.filter(isnotnull("digest"))
        rank = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
        rows = lookup_join(
            matchable, labeled.select("digest", "component"), "digest", "inner"
        )
        rows = save(rows.groupBy("component", rank.alias("rank")).count())
        representatives = rows.groupBy("component").agg(F.min("rank").alias("keeper"))
        duplicates = lookup_join(rows, representatives, "component").filter(
            "rank != keeper OR count > 1"
        )
        duplicates = MaterializedTable.store(
            duplicates.selectExpr("rank.row_key", "rank = keeper AS keep_one")
        )
    keyed_docs = pack_row_struct(docs, row_key())
    deduplicated = duplicates.onto(keyed_docs, "left_anti").select("row")
    tied_keys = duplicates._replace(rows=duplicates.rows.filter("keep_one"))
    if not tied_keys.rows.isEmpty():
        tied_rows = tied_keys.onto(keyed_docs, "left_semi").groupBy("row_key")
        deduplicated = deduplicated.union(
            tied_rows.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _build_nodes(
    docs: DataFrame, config: SimilarityConfig, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set size and digest, and the distinct sets that may have matches."""
    texts = select_texts(docs).select("*", row_key(), lit(1).alias("rows"))
    # Add a fixed per-row overhead so that empty texts also count toward the block size.
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + 64
    rows = save(texts.select("doc_id", "row_key", row_bytes.alias("weight")))
    bytes_per_key = rows.groupBy("row_key").agg(
        F.max("weight").alias("once"), F.sum("weight").alias("all")
    )
    distinct_bytes, max_duplicate_bytes = (
        bytes_per_key.selectExpr("sum(once)", "max(all - once)").fillna(0).first()
    )
    if max_duplicate_bytes > config.block_bytes:
        texts = texts.groupBy("row_key").agg(
            count("*").alias("rows"), first("text").alias("text")
        )
    n_blocks = (
        distinct_bytes // config.block_bytes
        + docs.sparkSession.sparkContext.defaultParallelism
    )
    shingle_sets = save(build_ordered_sets(texts, config.words, config.ratio, n_blocks))
    set_metadata = shingle_sets.select("row_key", "node", "size", "digest")
    members = save(lookup_join(rows.drop("weight"), set_metadata, "row_key", "inner"))
    by_digest = members.filter(isnotnull("digest")).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    representatives = MaterializedTable.store(distinct_sets, save=save)
    matchable = shingle_sets.filter(isnotnull("anchor")).drop("row_key", "digest")
    return members, representatives.onto(matchable, "inner", "node")


def _assign_buckets(
    nodes: DataFrame, config: SimilarityConfig, draw: int = 0
) -> DataFrame:
    """Assign each node a bucket (``bundle``) by salting its anchor into as many ``parts`` as needed."""
    buckets_needed = greatest(
        count("*") / config.bundle_nodes, F.sum("size") / _TOKENS_PER_BUCKET
    )
    bucket_counts = nodes.groupBy("anchor").agg(ceil(buckets_needed).alias("parts"))
    bucket_id = xxhash64(
        "anchor", lit(draw), pmod(xxhash64("node", lit(draw)), "parts")
    )
    return lookup_join(
        nodes.drop("tokens"), bucket_counts, "anchor", "inner"
    ).withColumn("bundle", bucket_id)


def _build_tiles(
    nodes: DataFrame, buckets: DataFrame, config: SimilarityConfig, save: CheckpointFn
) -> GroupedData:
    """Group nodes by tile. Nodes in the same dense cluster (``settled``) are not compared."""
    numerator, denominator = config.ratio.as_integer_ratio()

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _prefixes(batch, config.ratio)
            for batch in split_text_batches(batches, "tokens")
        )

    has_crowds = "settled" in buckets.columns
    if not has_crowds:
        buckets = buckets.withColumn("settled", lit(None).cast("bigint"))
    assignments = MaterializedTable.store(
        buckets.select("node", "bundle", "settled"), save=save
    )
    nodes = assignments.onto(nodes, "inner", "node")
    prefix_tokens = nodes.select(
        "node", "bundle", "settled", "size", "tokens"
    ).mapInArrow(
        explode_prefixes,
        "node bigint, bundle bigint, settled bigint, size bigint, token bigint, rest bigint",
    )
    postings = prefix_tokens.groupBy("token", "bundle", "settled").agg(
        sort_array(collect_list("node")).alias("nodes"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("rest").alias("rest"),
    )
    postings = save(postings)
    # Apply the length and positional filters to the best-case bounds of each pair of postings.
    is_candidate = expr(
        f"""{denominator} * least(largest, other.largest) >= {numerator} * greatest(smallest, other.smallest)
        AND {numerator + denominator} * least(rest, other.rest) >= {numerator} * (smallest + other.smallest)
        AND (bundle != other.bundle OR size(nodes) > 1)"""
    )
    tile_nodes = (
        _meetings(postings, has_crowds)
        .filter(is_candidate)
        .groupBy(sort_array(array("bundle", "other.bundle")).alias("tile"))
        .agg(explode(array_distinct(flatten(collect_set("nodes")))).alias("node"))
    )
    tiles_by_node = tile_nodes.groupBy("node").agg(collect_list("tile").alias("tiles"))
    tiles_by_node = MaterializedTable.store(tiles_by_node, 48 * size("tiles"), save)
    return _group_by_tile(tiles_by_node.onto(nodes, "inner", "node"), explode("tiles"))


def _meetings(postings: DataFrame, has_crowds: bool) -> DataFrame:
    """Self-join postings on token, excluding pairs within the same dense cluster."""
    other = struct("bundle", "smallest", "largest", "rest").alias("other")
    if not has_crowds:
        return lookup_join(postings, postings.select("token", other), "token", "inner")
    # Include the cluster in the join key. A post-join filter would still enumerate all its pairs.
    cluster_key = coalesce("settled", lit(-1)).alias("side")
    probes = lookup_join(
        postings, postings.select("token", cluster_key).distinct(), "token", "inner"
    )
    probes = probes.filter("settled IS DISTINCT FROM side")
    return lookup_join(
        probes, postings.select("token", cluster_key, other), ["token", "side"], "inner"
    )


def _group_by_tile(nodes: DataFrame, tile: Column) -> GroupedData:
    required_columns = ("node", "bundle", "first_id", "copies", "size", "tokens")
    return nodes.select(tile.alias("tile"), *required_columns).groupBy("tile")


def _prefixes(nodes: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Emit one row per prefix token, with the number of tokens from that position onward."""
    tokens, offsets = unpack_binary_column(nodes["tokens"], np.int64)
    prefix_lengths = prefix_length(
        np.diff(offsets), np.asarray(nodes["size"]), threshold
    )
    positions = concat_ranges(offsets[:-1], prefix_lengths)
    rows = nodes.drop_columns("tokens").take(
        np.arange(len(nodes)).repeat(prefix_lengths)
    )
    remaining = pa.array(offsets[1:].repeat(prefix_lengths) - positions)
    return rows.append_column("token", pa.array(tokens[positions])).append_column(
        "rest", remaining
    )


def _join_tile(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join a tile's two buckets, or self-join its only one. The tile must be sorted by bucket."""
    bucket_ids = np.asarray(tile["bundle"])
    join = SetSimilarityJoin(
        *unpack_binary_column(tile["tokens"], np.int64),
        np.asarray(tile["size"]),
        threshold,
    )
    indexed, probes = (
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in bucket_ids[[0, -1]]
    )
    return join.similar(probes, indexed)


def _find_tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("bundle")
    matches = [
        np.broadcast_arrays(*probe_result)
        for probe_result in _join_tile(tile, threshold)
    ]
    a, b, overlap = np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)
    sizes = np.asarray(tile["size"])
    id_ranks = np.asarray(pc.rank(tile["first_id"]))
    return pa.table(
        {
            "doc_a": tile["first_id"].take(np.where(id_ranks[a] < id_ranks[b], a, b)),
            "doc_b": tile["first_id"].take(np.where(id_ranks[a] < id_ranks[b], b, a)),
            "jaccard": overlap / (sizes[a] + sizes[b] - overlap),
        }
    )


def _compute_tile_edges(tiles: GroupedData, config: SimilarityConfig) -> DataFrame:
    """Return one edge per tile and matched node ``a``, regardless of its number of matches.

    ``b`` is the root of its component within the tile; ``partners`` counts the matching documents.
    """

    def summarize_matches(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("bundle")
        nodes = np.asarray(tile["node"])
        doc_counts = np.asarray(tile["copies"])
        roots = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for probe, neighbors, _ in _join_tile(tile, config.ratio):
            degrees[probe] += doc_counts[neighbors].sum()
            degrees[neighbors] += doc_counts[probe]
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[neighbors]] = True
            roots[merge_mask[roots]] = roots[probe]
        return pa.table({"a": nodes, "b": nodes[roots], "partners": degrees}).filter(
            degrees > 0
        )

    return tiles.applyInArrow(summarize_matches, "a bigint, b bigint, partners bigint")


def _assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labeled = lookup_join(nodes, connected_components(edges.filter("a != b")), "node")
    return labeled.withColumn("component", coalesce("component", "node"))


def _compute_all_edges(
    nodes: DataFrame, config: SimilarityConfig, save: CheckpointFn, counted: bool
) -> DataFrame:
    """Return enough edges for exact components and, if ``counted``, exact ``partners`` counts.

    Nodes in a dense cluster are already connected, so they are marked ``settled`` and not compared
    with each other. If ``counted``, this only applies to nodes known to form a clique.
    """
    buckets, n_skewed = checkpoint_with_metrics(
        _assign_buckets(nodes, config), count_if(expr(_SKEW_CONDITION)), save=save
    )
    if not n_skewed:
        return save(
            _compute_tile_edges(_build_tiles(nodes, buckets, config, save), config)
        )
    clusters, cluster_edges = _find_dense_clusters(nodes, buckets, config, save)
    if counted:
        clusters, cluster_edges = _find_cliques(nodes, clusters, config, save)
    labeled = lookup_join(
        nodes.drop("tokens"), clusters.selectExpr("node", "crowd AS settled"), "node"
    )
    buckets = _assign_buckets(
        labeled.withColumn("anchor", xxhash64("anchor", "settled")), config
    )
    return save(
        cluster_edges.union(
            _compute_tile_edges(_build_tiles(nodes, buckets, config, save), config)
        )
    )


def _find_dense_clusters(
    nodes: DataFrame, buckets: DataFrame, config: SimilarityConfig, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster id (``crowd``) of each node in a large component, and the edges found.

    Skewed nodes are bucketed once per anchor, and each bucket is self-joined. At linear cost, this
    also connects near-duplicates in which an edit changed one of the anchors.
    """
    spare_buckets = _assign_buckets(
        nodes.withColumn("anchor", col("spare_anchor")), config, draw=1
    )
    skewed_buckets = (
        buckets.unionByName(spare_buckets)
        .filter(_SKEW_CONDITION)
        .select("node", "bundle")
    )
    skewed_nodes = MaterializedTable.store(skewed_buckets, save=save).onto(
        nodes, "inner", "node"
    )
    edges = save(
        _compute_tile_edges(_group_by_tile(skewed_nodes, col("bundle")), config)
    )
    labeled = _assign_components(nodes.select("node", "size"), edges)
    labeled = save(labeled.withColumnRenamed("component", "crowd"))
    large_clusters = (
        labeled.groupBy("crowd").count().filter(col("count") >= config.bundle_nodes)
    )
    return lookup_join(labeled, large_clusters.select("crowd"), "crowd", "inner"), edges


def _find_cliques(
    nodes: DataFrame, clusters: DataFrame, config: SimilarityConfig, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that form a clique within each cluster, and their aggregated edges."""
    buckets = _assign_buckets(clusters.withColumn("anchor", col("crowd")), config)
    assignments = MaterializedTable.store(
        buckets.select("node", "crowd", "bundle"), save=save
    )
    members = find_clique_members(
        assignments.onto(nodes, "inner", "node"), config.ratio, save
    )
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("b"), F.sum("copies").alias("total")
    )
    edges = lookup_join(members, totals, "crowd", "inner")
    return members, edges.selectExpr("node AS a", "b", "total - copies AS partners")
