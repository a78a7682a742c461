"""Test sketch estimates against metrics computed from exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from gaugeway.llm import fingerprints as fp
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows_of


def build_shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compute_sketch_estimates(spark, pairs, sketch_size):
    sketches_df = (
        spark.createDataFrame(pairs, "one string, other string")
        .coalesce(1)
        .select(
            fp.fingerprint("one", sketch_size).alias("a"),
            fp.fingerprint("other", sketch_size).alias("b"),
        )
    )
    metrics = fp.jaccard_similarity("a", "b", sketch_size), fp.containment(
        "a", "b", sketch_size
    )
    return sketches_df.select(
        *metrics, fp.distinct_shingles("a", sketch_size)
    ).collect()


def compute_exact_metrics(left_text, right_text):
    a = build_shingles(left_text)
    b = build_shingles(right_text)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(1, 120)
    pairs = [
        (text, apply_random_edits(text, 6, 1)),
        (text[:200], text),
        (text, text.upper()),
        ("a b", "a  b"),
    ]
    pairs += [(None, ""), (" ", text), (text, None), ("x " * 500, "x " * 9)]
    assert compute_sketch_estimates(spark, pairs, 128) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    text = generate_text(2, 20_000)
    pairs = [
        (text, apply_random_edits(text, num_edits, num_edits))
        for num_edits in (0, 300, 2000, 8000)
    ]
    pairs += [
        (text[-30_000:], text),
        (text, text[:30_000]),
        (text, generate_text(3, 5000)),
    ]
    for actual, pair in zip(
        compute_sketch_estimates(spark, pairs, 1024), pairs, strict=True
    ):
        assert actual[:2] == pytest.approx(compute_exact_metrics(*pair)[:2], abs=0.05)
        assert actual[2] == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(spark):
    words = generate_text(4, 3000).split()
    chunks = [(None, " ".join(words[n : n + 1004])) for n in (0, 1000, 2000)] + [
        ("blank", None)
    ]
    df = spark.createDataFrame(chunks, "hash string, text string").coalesce(1)
    sketches_df = df.withColumn("fingerprint", fp.fingerprint())
    partial_sketches = (
        fp.fingerprint(F.lit(" ".join(chunk))) for chunk in (words[:54], words[50:])
    )
    full_sketch, merged_sketch = df.select(
        fp.fingerprint(F.lit(" ".join(words))), fp.merge(*partial_sketches)
    ).first()
    assert merged_sketch == full_sketch
    assert dict(fp.merge_sketches_by_group(sketches_df, ["hash"]).collect()) == {
        None: full_sketch,
        "blank": [],
    }


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = documents(spark, EDGE_CASE_ROWS).select(
        "text", fp.fingerprint().alias("sketch")
    )
    rows = sketches_df.select(
        "*", fp.sketch_from_hex(fp.sketch_to_hex("sketch"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, sketch, restored in rows:
        assert sketch == restored == sorted(set(sketch))
        assert len(sketch) == min(len(build_shingles(text)), fp.SKETCH_SIZE)
    assert rows_of(documents(spark, []).select(fp.fingerprint())) == []
