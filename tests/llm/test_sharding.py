"""Test that shards are balanced, cover every document and co-locate linked documents."""

import random
import zlib
from collections import Counter, defaultdict

from gaugeway.llm import queries
from gaugeway.llm.sharding import balanced_partition, shard_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows


def compute_shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row["size"]
    return sizes


def assert_sharding_complete(rows, input_rows):
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in input_rows]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents
    )
    assert Counter(row[:3] for row in rows) == expected
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert_sharding_complete(
        rows, [(doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir)]
    )
    sizes = compute_shard_sizes(rows)
    shards_by_checksum = defaultdict(set)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    for row in rows:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert len(shards_by_checksum) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_checksum.values()
    )


def test_oversized_group_fills_one_shard_and_overflows(spark):
    input_rows = [(n, generate_text(n if n % 3 else 0, 100)[:300]) for n in range(1200)]
    rows = shard_documents(documents(spark, input_rows), 6, iterations=3).collect()
    sizes = compute_shard_sizes(rows).values()
    assert max(sizes) < 1.03 * min(sizes)
    assert (
        max(Counter(row.shard for row in rows if row.doc_id % 3 == 0).values()) >= 195
    )


def test_full_shards_swap_vertices_to_reduce_edge_cut(spark, as_if_large):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(600) for _ in range(2)
    ]
    edges += [(n, n ^ 1) for n in range(600)] + [(0, 9999), (None, 1)]
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    vertices_df = spark.range(600).selectExpr("id", "10L AS size")

    def count_cut_edges(shard_by_vertex):
        return sum(
            shard_by_vertex[src] != shard_by_vertex[dst] for src, dst in edges[:-2]
        )

    initial, refined = (
        dict(balanced_partition(vertices_df, edges_df, 3, 0.01, n).collect())
        for n in (0, 4)
    )
    assert count_cut_edges(refined) < 0.5 * count_cut_edges(initial)
    assert all(198 <= size <= 202 for size in Counter(refined.values()).values())


def test_preserves_all_edge_case_rows(spark):
    rows = shard_documents(documents(spark, EDGE_CASE_ROWS), 3).collect()
    assert_sharding_complete(rows, EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []
