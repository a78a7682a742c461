"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Texts with identical words are deduplicated after sketching. Texts that share a sketch key are
candidates. Each key's bucket selects a *pivot*, and the buckets with the same pivot form a
*candidate group*. A group is compared in blocks of bounded size, with the pivot replicated to
each block. A block emits at most one link per text rather than all matching pairs.

This resolves single-block groups, and all members of a larger group that link to its pivot. The
remaining members are *unmatched* (the ``stray`` column), and their groups are resolved exactly,
with no size cap:

1. The members are rekeyed by their rarest k-mers, at least one of which near duplicates must share
   (the prefix filter), and compared again. This separates texts that only share a common passage.
2. If unmatched texts remain, the links so far are merged into connected components, which unites a
   cluster even if its pivot was a poor choice. Texts outside their group's largest component are
   then compared with all members of the group, in tiles.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeway.graph.components import connected_components
from gaugeway.llm.layout import repartition_for_text_udf
from gaugeway.llm.order_minhash import TOLERANCE, OrderMinHash
from gaugeway.llm.texts import iter_word_hashes, iter_text_slices, sanitize_text
from gaugeway.operators.joins import lookup_join
from gaugeway.plans.reuse import materialize, materialize_with
from gaugeway.plans.sizing import get_shuffle_partitions

# A block holds about this many texts, or fewer if they have more than `_MAX_COMMON_KMERS` k-mers.
MAX_TEXTS_PER_BLOCK = 256
_MAX_COMMON_KMERS = 2048

# A k-mer is frequent if at least this many texts in one slice contain it. The list sent to tasks
# is capped; this affects how well the prefix filter prunes, never the results.
_MIN_SLICE_FREQUENCY = 8
_MAX_FREQUENT_KMERS = 1_000_000

_BUCKET_KEYS_SCHEMA = "id long, kmers long, unusual long, keys array<long>"
_COMPARISON_SCHEMA = (
    "pivot long, id long, kmers long, label long, stray boolean, text string"
)


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = MAX_TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id) and ``class_size``.

    A cluster is a connected component of near duplicates, as defined by `OrderMinHash`. Case and
    whitespace differences are ignored. Null, empty and blank texts form one cluster. Rows with
    the same id are treated as one document with multiple texts. Rows with a null id are not
    compared and belong to no cluster.
    """
    links = find_near_duplicate_links(docs, method, block_texts)
    clusters = connected_components(links).toDF("doc_id", "class_id", "class_size")
    clustered = (
        docs.select("doc_id").join(clusters, "doc_id", "left").fillna(1, "class_size")
    )
    return clustered.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one unchanged row per cluster, with the smallest id, plus all rows with a null id."""
    duplicates = connected_components(find_near_duplicate_links(docs, method)).where(
        "id != component_id"
    )
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).dropna(
        subset="id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = (
        rows.join(duplicates, "id", "anti")
        .withColumn("repeat", row_number)
        .where("repeat = 1")
    )
    return deduplicated.select("row.*").union(docs.where(F.col("doc_id").isNull()))


def find_near_duplicate_links(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = MAX_TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``src``/``dst`` id pairs that connect each cluster, with only a few per document."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text()
    ).dropna(subset="id")
    sketches = repartition_for_text_udf(texts, "id").mapInArrow(
        partial(_compute_sketches, method), f"{_BUCKET_KEYS_SCHEMA}, digest binary"
    )
    sketches = materialize(sketches)
    min_aggs = (F.min(name).alias(name) for name in ("id", "kmers", "unusual", "keys"))
    distinct_sketches = materialize(
        sketches.groupBy("digest").agg(F.count("*").alias("copies"), *min_aggs)
    )
    canonical_ids = distinct_sketches.where("copies > 1").selectExpr(
        "digest", "id AS label"
    )
    exact_links = _labels_to_links(
        lookup_join(sketches.select("digest", "id"), canonical_ids, ["digest"])
    )
    return materialize(
        exact_links.union(
            _link_candidates(distinct_sketches, texts, method, block_texts)
        )
    )


def _labels_to_links(labelled: DataFrame) -> DataFrame:
    return labelled.where("id != label").selectExpr("id AS src", "label AS dst")


def _link_candidates(
    bucket_keys: DataFrame, texts: DataFrame, method: OrderMinHash, block_texts: int
) -> DataFrame:
    # The fraction of a block's capacity that a text occupies.
    room = F.least(
        F.greatest("kmers", F.lit(_MAX_COMMON_KMERS)) / _MAX_COMMON_KMERS / block_texts,
        F.lit(1),
    )
    pass_results = []
    can_match = F.lit(True)
    rekey_threshold = math.inf
    while True:
        # Only pivots skew this join, with one row per block, and adaptive execution splits those.
        blocks = _assign_blocks(
            _group_by_pivot(bucket_keys, room, can_match), room, len(pass_results)
        ).join(texts, "id")
        compared = _compare_candidates(blocks.withColumn("label", F.col("id")), method)
        compared, stats = materialize_with(compared, strays=F.count_if("stray"))
        pass_results.append(compared)
        links = _labels_to_links(reduce(DataFrame.union, pass_results))
        divided = compared.dropna(subset="text")
        if not stats["strays"]:
            return links
        if stats["strays"] >= rekey_threshold:
            return links.union(
                _labels_to_links(_compare_in_tiles(divided, links, room, method))
            )
        unresolved_pivots = materialize(
            compared.where("stray").select("pivot").distinct()
        )
        unresolved_members = materialize(
            lookup_join(divided, unresolved_pivots, ["pivot"])
        )
        frequent = _find_frequent_kmers(unresolved_members, method)
        # A full list may omit frequent k-mers, so rekey again while the unmatched count decreases.
        rekey_threshold = stats["strays"] if len(frequent) == _MAX_FREQUENT_KMERS else 0
        texts = materialize(unresolved_members.select("id", "text").distinct())
        bucket_keys = materialize(
            texts.mapInArrow(
                partial(_compute_prefix_filter_keys, method, frequent),
                _BUCKET_KEYS_SCHEMA,
            )
        )
        # Positional filter: two texts only need comparing under their first shared key, so the
        # k-mers before it cannot count towards their overlap.
        min_union_size = F.col("place") + F.col("least_kmers")
        can_match = (
            F.col("kmers") - F.col("place")
            >= (method.similarity - TOLERANCE) * min_union_size
        )


def _group_by_pivot(
    bucket_keys: DataFrame, room: Column, can_match: Column
) -> DataFrame:
    """Pair each text with the ``pivot`` and number of ``shards`` of each bucket that it shares.

    The pivot is the text with the fewest rare k-mers, as the original of a set of copies would be.
    """
    members = bucket_keys.select(
        "id", "kmers", "unusual", F.posexplode("keys").alias("place", "key")
    )
    # Round down to a power of 8, so that a pivot's buckets with similar members are sharded alike.
    num_shards = F.pow(8, F.greatest(F.floor(F.log(8.0, F.sum(room))), F.lit(0)))
    buckets = members.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min_by("id", F.struct("unusual", "kmers", "id")).alias("pivot"),
        F.min("kmers").alias("least_kmers"),
        num_shards.cast("long").alias("shards"),
    )
    candidates = lookup_join(members, buckets.where("members > 1"), ["key"])
    return candidates.where(can_match).select("pivot", "shards", "id", "kmers")


def _assign_blocks(candidates: DataFrame, room: Column, salt: int) -> DataFrame:
    """Split each shard of a candidate group into as many blocks as its actual size requires."""

    def explode_buckets(count: str) -> Column:
        is_pivot = F.col("id") == F.col("pivot")
        return F.explode(
            F.when(is_pivot, _all_buckets(count)).otherwise(_pick_bucket(count, salt))
        )

    shard_cols = ["pivot", "shards", "shard"]
    return (
        candidates.withColumn("shard", explode_buckets("shards"))
        .repartition(*shard_cols)
        .distinct()
        .withColumn("blocks", F.ceil(F.sum(room).over(Window.partitionBy(*shard_cols))))
        .withColumn("block", explode_buckets("blocks"))
        .withColumns(
            {
                "block": F.struct(*shard_cols, "block"),
                "divided": F.expr("shards * blocks > 1"),
            }
        )
    )


def _find_frequent_kmers(members: DataFrame, method: OrderMinHash) -> pd.Index:
    """Return the k-mers common among candidate group members, in ascending order of frequency."""
    partial_counts = members.select("text").mapInArrow(
        partial(_count_kmers, method), "kmer long, texts long"
    )
    kmer_counts = partial_counts.groupBy("kmer").agg(F.sum("texts").alias("texts"))
    top_kmers = (
        kmer_counts.orderBy(F.desc("texts"), "kmer")
        .limit(_MAX_FREQUENT_KMERS)
        .toArrow()
    )
    return pd.Index(top_kmers["kmer"].to_numpy()[::-1])


def _compare_in_tiles(
    divided: DataFrame, links: DataFrame, room: Column, method: OrderMinHash
) -> DataFrame:
    """Compare all members of a group with those outside its largest component under ``links``."""

    def assign_tiles(df: DataFrame, rows: Column, columns: Column) -> DataFrame:
        return df.withColumn("row", F.explode(rows)).withColumn(
            "column", F.explode(columns)
        )

    labelled = divided.join(connected_components(links), "id", "left")
    labelled = materialize(
        labelled.withColumn("label", F.coalesce("component_id", "id"))
    )
    component_sizes = labelled.groupBy("pivot", "label").agg(F.sum(room).alias("room"))
    grids = component_sizes.groupBy("pivot").agg(
        F.max_by("label", F.struct("room", "label")).alias("largest"),
        F.ceil(F.sum("room") - F.max("room")).alias("down"),
        F.ceil(F.sum("room")).alias("across"),
    )
    members = lookup_join(labelled, materialize(grids.where("down > 0")), ["pivot"])
    probe_tiles = assign_tiles(
        members.where("label != largest"), _pick_bucket("down"), _all_buckets("across")
    )
    tiles = probe_tiles.union(
        assign_tiles(members, _all_buckets("down"), _pick_bucket("across"))
    )
    tile_key = F.struct("pivot", "row", "column")
    return _compare_candidates(
        tiles.withColumns({"block": tile_key, "divided": F.lit(False)}), method
    )


def _pick_bucket(count: str, salt: int = 0) -> Column:
    return F.array(F.pmod(F.xxhash64("id", "pivot", F.lit(f"{count}:{salt}")), count))


def _all_buckets(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _compare_candidates(blocks: DataFrame, method: OrderMinHash) -> DataFrame:
    return (
        blocks.select("block", "divided", "pivot", "id", "kmers", "label", "text")
        .repartition(get_shuffle_partitions(blocks.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(lambda block: _compare_block(method, block), _COMPARISON_SCHEMA)
    )


def _compare_block(method: OrderMinHash, block: pa.Table) -> pa.Table:
    """Give linked texts one label. Retain text only for non-pivots in multi-block groups."""
    texts = block["text"].combine_chunks()
    labels = method.link(texts, block["label"].to_numpy())
    is_pivot = block["id"].to_numpy() == block["pivot"].to_numpy()
    retain_text = ~is_pivot & np.asarray(block["divided"])
    return pa.table(
        {
            **{name: block[name] for name in ("pivot", "id", "kmers")},
            "label": labels,
            "stray": retain_text & ~np.isin(labels, labels[is_pivot]),
            "text": pc.if_else(retain_text, texts, None),
        }
    )


def _compute_sketches(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        entries, digests = [], []
        for words in iter_word_hashes(batch["text"]):
            kmers = method.kmers(words)
            entries.append((len(kmers), 0, method.sketch(kmers)))
            digests.append(hashlib.blake2b(words, digest_size=16).digest())
        yield _build_keys_batch(batch["id"], entries).append_column(
            "digest", pa.array(digests)
        )


def _count_kmers(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        all_kmers = np.concatenate(
            [method.kmers(words) for words in iter_word_hashes(batch["text"].unique())]
        )
        kmers, counts = np.unique(all_kmers.view(np.int64), return_counts=True)
        yield pa.record_batch({"kmer": kmers, "texts": counts}).filter(
            counts >= _MIN_SLICE_FREQUENCY
        )


def _compute_prefix_filter_keys(
    method: OrderMinHash, frequent: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Key each text by enough of its rarest k-mers that any near duplicate must share one."""
    for batch in iter_text_slices(batches):
        entries = []
        for words in iter_word_hashes(batch["text"]):
            kmers = method.kmers(words).view(np.int64)
            ranks = frequent.get_indexer(kmers)
            max_missing = int((1 - method.similarity + TOLERANCE) * len(kmers))
            prefix = kmers[np.lexsort((kmers, ranks))[: max_missing + 1]]
            entries.append((len(kmers), np.count_nonzero(ranks < 0), prefix))
        yield _build_keys_batch(batch["id"], entries)


def _build_keys_batch(
    ids: pa.Array, entries: list[tuple[int, int, np.ndarray]]
) -> pa.RecordBatch:
    kmer_counts, rare_counts, keys = zip(*entries)
    keys = pa.array(keys, pa.list_(pa.int64()))
    return pa.record_batch(
        {"id": ids, "kmers": kmer_counts, "unusual": rare_counts, "keys": keys}
    )
