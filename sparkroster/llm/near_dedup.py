"""Near-duplicate detection using DartMinHash signatures and LSH banding.

Texts whose signatures match on an entire band share a bucket. Two texts in a bucket are connected
by an edge if their exact similarity meets the threshold, and each connected component is a cluster
(a "class" in the output columns). Connectivity within a bucket is fully recovered without
enumerating all of its pairs:

1. Texts with identical shingles are collapsed into one node.
2. Each bucket member is compared with the bucket's pivot, its most central member. This resolves
   a group of near-identical texts of any size with one comparison per member.
3. If a bucket still spans several clusters, members outside its largest cluster are compared with
   all others, in bounded-size tiles that return only a spanning forest. If that would take many
   tiles, members with too many unique shingles to match any other text are pruned first. Buckets
   with the same largest cluster are merged to avoid shuffling its texts once per band.

A single bucket or cluster may hold much of the corpus, so joins on these skewed keys are salted
unless the other side is measured to be small enough to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.arrays import min_component_labels
from sparkroster.llm.buffers import slice_batches
from sparkroster.llm.corpus import valid_utf8_text, document_key, select_documents
from sparkroster.llm.dart_minhash import (
    band_hashes,
    paired_similarities,
    shingle_regions,
    signatures,
    similarity_matrix,
)
from sparkroster.operators.components import label_components
from sparkroster.operators.joins import StoredLookup, join_salted, join_summary
from sparkroster.sources.storage import materialize, materialize_with_metrics, release

# Shingles per unit of tile capacity. A text's size in these units is its `places`.
SHINGLES_PER_PLACE = 1000
_SLICE_BYTES = 2**18
# Even the shortest text needs hundreds of darts, so slices are capped by rows as well as bytes.
_SLICE_ROWS = 512


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH parameters for near-duplicate detection.

    With the default bands, the probability that two texts share no bucket is 1 in 20,000 at the
    threshold and 1 in 2 million at similarity 0.85. `block_places` only bounds per-task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_places: int = 512


DEFAULT_SETTINGS = NearDedupSettings()


def group_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster documents by the weighted Jaccard similarity of their word shingles.

    Returns one row per input row (none for empty input) with `doc_id`, its `document_key` as
    `key`, `class_id`, `class_size` and `kept`. Exactly one row per cluster is kept, even among
    duplicate rows: the one with the smallest id, nulls last. That id becomes the `class_id`.
    A text that is null or has no words matches nothing and forms a singleton cluster.
    """
    texts = docs.select(
        "doc_id", document_key().alias("key"), valid_utf8_text().alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    doc_signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, settings=settings),
            f"doc_id {id_type}, key binary, shingles binary, weight bigint, buckets array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "signatures",
    )
    first_copy = F.min(F.struct(F.col("row").alias("node"), "key", "weight", "buckets"))
    nodes = materialize(
        doc_signatures.filter(F.col("weight") > 0)
        .groupBy("shingles")
        .agg(first_copy.alias("first"), F.count("*").alias("copies"))
        .select("shingles", "first.*", "copies"),
        "distinct-signatures",
    )
    labels = (
        nodes.join(_label_nodes(texts, nodes, settings), "node", "left")
        .filter(F.isnotnull("label") | (F.col("copies") > 1))
        .select("shingles", F.coalesce("label", "node").alias("label"))
    )
    rows = materialize(
        join_summary(doc_signatures, labels, ["shingles"], "left").select(
            "doc_id", "key", "row", "label"
        ),
        "classes",
    )
    release(doc_signatures, nodes)
    return _select_representatives(rows)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full input rows that `group_near_duplicates` marks as kept."""
    return select_documents(docs, group_near_duplicates(docs, settings).filter("kept"))


def _select_representatives(rows: DataFrame) -> DataFrame:
    """Compute `class_id`, `class_size` and `kept`. Unlabelled singletons skip the shuffle."""
    members = rows.filter(F.isnotnull("label"))
    clusters = members.groupBy("label").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key", "row")).alias("keeper"),
        F.count("*").alias("class_size"),
    )
    clustered = join_summary(members, clusters, ["label"]).select(
        "doc_id",
        "key",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
    )
    singletons = rows.filter(F.isnull("label")).select(
        "doc_id", "key", "doc_id", F.lit(1), F.lit(True)
    )
    return clustered.union(singletons)


def _label_nodes(
    texts: DataFrame, nodes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the connected component `label` of each `node` that has at least one edge."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    collisions = materialize(
        join_summary(node_buckets, bucket_sizes, ["bucket"]), "shared-buckets"
    )

    centrality = collisions.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidate_nodes = nodes.select("node", "key", "weight").join(centrality, "node")
    candidates = materialize(
        texts.drop("doc_id")
        .dropDuplicates(["key"])
        .join(candidate_nodes, "key")
        .drop("key"),
        "candidates",
    )
    members = collisions.drop("count").join(candidates.drop("text"), "node")
    pivots = members.groupBy("bucket").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("pivot")
    )
    with_pivots = StoredLookup.of(pivots).join(
        members, ["bucket"], "inner", census=collisions
    )
    non_pivots = materialize(
        with_pivots.filter(F.col("node") != F.col("pivot")), "members"
    )

    labels = label_components(_link_to_pivots(non_pivots, candidates, settings))
    tile_edges = _link_in_tiles(_with_label(non_pivots, labels), candidates, settings)
    merged_labels = label_components(tile_edges).toDF("label", "merged")
    release(collisions, candidates, non_pivots)
    # Nodes connected only in the tile pass used their own node id as their label.
    tile_only_labels = merged_labels.join(
        labels.select("label").distinct(), "label", "left_anti"
    )
    return (
        join_summary(labels, merged_labels, ["label"], "left")
        .select("node", F.coalesce("merged", "label").alias("label"))
        .union(tile_only_labels)
    )


def _with_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _link_to_pivots(
    non_pivots: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the verified edges (`a`, `b`) between bucket members and their pivots."""
    texts = candidates.select("node", "text")
    pairs = non_pivots.select("node", "pivot").distinct().join(texts, "node")
    pivot_texts = texts.toDF("pivot", "pivot_text")
    return join_salted(pairs, pivot_texts, ["pivot"], census=non_pivots).mapInArrow(
        partial(_verify_pairs, settings=settings), "a bigint, b bigint"
    )


def _link_in_tiles(
    members: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the edges (`a`, `b`) between cluster labels that the pivot comparisons missed."""
    texts = candidates.select("node", "text")
    size_units = F.ceil(F.col("weight") / SHINGLES_PER_PLACE).alias("places")
    members = materialize(
        members.select("bucket", "node", "label", size_units), "labelled-members"
    )
    buckets, has_skew = _plan_blocks(members, settings)
    if has_skew:
        members = _prune_skewed_buckets(members, buckets, texts, settings)
        buckets, _ = _plan_blocks(members, settings)
    members, buckets = _merge_buckets(members, buckets, settings)

    # The largest cluster's blocks are numbered last and are not compared with each other.
    outer = F.col("outer_blocks")
    inner = F.col("inner_blocks")
    node_hash = F.xxhash64("node")
    is_inner = F.col("label") == F.col("largest")
    own_block = F.when(is_inner, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    last_paired_block = F.when(is_inner, outer).otherwise(outer + inner) - 1
    paired_blocks = F.array_remove(F.sequence(F.lit(0), last_paired_block), own_block)
    return (
        join_summary(members, buckets, ["bucket"])
        .join(texts, "node")
        .select(
            "bucket",
            "label",
            "text",
            own_block.alias("own"),
            F.explode(paired_blocks).alias("to"),
        )
        .withColumns({"low": F.least("own", "to"), "high": F.greatest("own", "to")})
        .groupBy("bucket", "low", "high")
        .applyInArrow(lambda tile: _verify_tile(tile, settings), "a bigint, b bigint")
    )


def _plan_blocks(
    members: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, bool]:
    """Return the buckets that span multiple clusters, and whether any has multiple outer blocks.

    A bucket's `largest` cluster is split into `inner_blocks` and its other members into
    `outer_blocks`. `traffic` is its shuffle cost: the total `places` across all of its tiles.
    Buckets with identical members are deduplicated.
    """
    clusters = members.groupBy("bucket", "label").agg(
        F.sum("places").alias("places"), F.bit_xor(F.xxhash64("node")).alias("roll")
    )
    inner_size = F.max("places")
    outer_size = F.sum("places") - F.max("places")
    inner, outer = (
        F.ceil(size / settings.block_places) for size in (inner_size, outer_size)
    )
    shuffle_cost = inner_size * outer.cast("double") + outer_size * (
        inner + outer - 1.0
    )
    buckets, metrics = materialize_with_metrics(
        clusters.groupBy("bucket")
        .agg(
            F.max_by("label", F.struct("places", "label")).alias("largest"),
            inner.alias("inner_blocks"),
            outer.alias("outer_blocks"),
            shuffle_cost.alias("traffic"),
            F.bit_xor("roll").alias("roll"),
        )
        .filter(F.col("outer_blocks") > 0)
        .groupBy("largest", "inner_blocks", "outer_blocks", "traffic", "roll")
        .agg(F.min("bucket").alias("bucket")),
        "open-buckets",
        crowds=F.count_if(F.col("outer_blocks") > 1),
    )
    return buckets, bool(metrics["crowds"])


def _merge_buckets(
    members: DataFrame, buckets: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Merge buckets with the same largest cluster when doing so lowers the shuffle cost.

    Merging preserves every candidate pair. Returns the members and the buckets to search.
    """
    merged_id = F.xxhash64("largest")
    rebucketed = join_summary(members, buckets, ["bucket"]).withColumn(
        "bucket", merged_id
    )
    merged_members = materialize(
        rebucketed.select(members.columns).distinct(), "pooled-members"
    )
    merged, _ = _plan_blocks(merged_members, settings)
    unmerged_costs = buckets.groupBy(merged_id.alias("pool")).agg(
        F.sum("traffic").alias("traffic_apart")
    )
    merged = merged.join(unmerged_costs, F.col("bucket") == F.col("pool")).filter(
        "traffic < traffic_apart"
    )
    unmerged = buckets.join(
        merged.select("pool"), merged_id == F.col("pool"), "left_anti"
    )
    selected_buckets = materialize(
        unmerged.unionByName(merged.select(buckets.columns)), "pooled-buckets"
    )
    return members.unionByName(merged_members), selected_buckets


def _prune_skewed_buckets(
    members: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Return the members of unresolved buckets, dropping isolated nodes from the skewed ones."""
    is_skewed = F.col("outer_blocks") > 1
    skewed, unskewed = (
        join_summary(members, buckets.filter(condition), ["bucket"], "left_semi")
        for condition in (is_skewed, ~is_skewed)
    )
    isolated = _find_isolated_nodes(
        texts.join(skewed.select("node").distinct(), "node"), settings
    )
    return materialize(
        unskewed.unionByName(skewed.join(isolated, "node", "left_anti")),
        "thinned-members",
    )


def _find_isolated_nodes(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each `node` that shares too few shingles with other texts to meet the threshold."""
    regions = texts.mapInArrow(
        partial(_list_regions, settings=settings),
        "region bigint, node bigint, weight bigint",
    )
    unique_counts = (
        regions.groupBy("region")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("node", "weight")),
        )
        .filter(F.col("holders") == 1)
        .groupBy("node", "weight")
        .count()
    )
    similarity_upper_bound = (F.col("weight") - F.col("count")) / F.col("weight")
    return unique_counts.filter(similarity_upper_bound < settings.threshold).select(
        "node"
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    small_batches = (
        part for batch in batches for part in pa.table(batch).to_batches(_SLICE_ROWS)
    )
    for batch in slice_batches(small_batches, "text", _SLICE_BYTES):
        regions = shingle_regions(batch["text"], settings.shingle_words)
        signature_rows = signatures(regions, settings.bands * settings.band_size)
        buckets = band_hashes(signature_rows, settings.bands).ravel()
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "shingles": [xxhash.xxh3_128_digest(row) for row in regions.rows()],
                "weight": regions.lengths,
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
            }
        )


def _list_regions(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        regions = shingle_regions(batch["text"], settings.shingle_words)
        row_indices = regions.owners
        yield pa.record_batch(
            {
                "region": regions.values.view(np.int64),
                "node": batch["node"].take(row_indices),
                "weight": regions.lengths[row_indices],
            }
        )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(
        slice_batches(batches, "text", _SLICE_BYTES), "pivot_text", 2 * _SLICE_BYTES
    ):
        similarities = paired_similarities(
            shingle_regions(batch["text"], settings.shingle_words),
            shingle_regions(batch["pivot_text"], settings.shingle_words),
        )
        pairs = pa.record_batch({"a": batch["node"], "b": batch["pivot"]})
        yield pairs.filter(similarities >= settings.threshold)


def _verify_tile(tile: pa.Table, settings: NearDedupSettings) -> pa.Table:
    similarities = similarity_matrix(
        shingle_regions(tile["text"], settings.shingle_words)
    )
    src, dst = np.nonzero(similarities >= settings.threshold)
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = labels[
        min_component_labels(len(labels), label_indices[src], label_indices[dst])
    ]
    return pa.table({"a": labels[roots != labels], "b": roots[roots != labels]})
