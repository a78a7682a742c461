"""Test vectorised text helpers against plain Python, plus prefix sums and range partitioning."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeway.llm import texts
from gaugeway.llm.layout import (
    repartition_for_text_udf,
    compute_range_bounds,
    find_range_index,
    with_prefix_sum,
)
from gaugeway.llm.word_inputs import MAX_WORD_BYTES, extract_words
from tests.support import rows_of

TEXTS = st.lists(
    st.text("abAÉé霧 \t\n\x1c .1\x00", max_size=60), min_size=2, max_size=6
)
hypothesis_settings = settings(deadline=None, database=None)


def to_nested_lists(words, arrow_type=pa.large_string()):
    values = words.values.cast(arrow_type).to_pylist()
    return [values[start:stop] for start, stop in itertools.pairwise(words.bounds)]


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_matches_regex(input_texts):
    sliced_array = pa.array(input_texts)[1:]
    sliced_texts = input_texts[1:]
    assert to_nested_lists(texts.split_on_whitespace(sliced_array)) == [
        re.findall(r"[^ \t-\r]+", text) for text in sliced_texts
    ]
    letter_words = [re.findall(r"[^\W\d]+", text.lower()) for text in sliced_texts]
    assert to_nested_lists(texts.extract_letter_words(sliced_array)) == letter_words
    word_chunks = [
        re.findall(b"[^ ]{1,%d}" % MAX_WORD_BYTES, " ".join(words).encode())
        for words in letter_words
    ]
    assert (
        to_nested_lists(extract_words(sliced_array), pa.large_binary()) == word_chunks
    )


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * n + infix + "a" * m
        for n in range(20)
        for m in range(20)
        for infix in ("", "b", "\0")
    }
    hashes = texts.hash_strings(pa.array([*words, *words]))
    assert len(set(hashes)) == len(words)
    assert (hashes[: len(words)] == hashes[len(words) :]).all()


def test_bounded_ranges_cover_all_items():
    ranges = texts.iter_bounded_ranges(np.array([3, 0, 4, 50, 1, 1]), 10)
    assert list(ranges) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_full_cache_still_returns_all_values():
    cache_misses = []

    def compute_lengths(keys):
        cache_misses.extend(keys.to_pylist())
        return pc.utf8_length(keys)

    cache = texts.StringCache(compute_lengths, limit=50)
    for keys in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"], []):
        assert cache(pa.array(keys, pa.large_string())).to_pylist() == list(
            map(len, keys)
        )
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert rows_of(invalid_df.select(texts.sanitize_text())) == [("a�",)]


def test_text_udf_batch_size_is_bounded(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 200, 1, 1).selectExpr("repeat(string(id), 50000) AS text")
    largest_batch = max(
        repartition_for_text_udf(df)
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    )
    assert texts.SLICE_BYTES < largest_batch["size"] < 2 * texts.SLICE_BYTES


def test_prefix_sum_follows_sort_order_in_skewed_group(spark):
    df = spark.range(600).selectExpr(
        "id", "id < 500 AS hot", "id % 3 AS tier", "xxhash64(id) AS lot"
    )
    actual = with_prefix_sum(df, F.col("id"), "before", ["hot"], ["tier"]).collect()
    for is_hot in (True, False):
        group_rows = sorted(
            (row.tier, row.lot, row.id, row.before)
            for row in actual
            if row.hot == is_hot
        )
        assert [row[3] for row in group_rows] == [
            0,
            *itertools.accumulate(row[2] for row in group_rows),
        ][:-1]


def test_range_partitions_are_balanced_for_skewed_ids(spark):
    ids_df = spark.range(400).selectExpr(
        "nullif(id * id * id * id * id * id * id, 0) AS id"
    )
    upper_bounds = compute_range_bounds(ids_df, "id", 4)
    sizes = rows_of(ids_df.groupBy(find_range_index("id", upper_bounds)).count())
    assert upper_bounds[-1] == 399**7
    assert [range_index for range_index, size in sizes if 98 <= size <= 102] == [
        0,
        1,
        2,
        3,
    ]
