"""Bottom-k sketches of a text's word shingles (Broder, 1997; Beyer et al., 2007).

A fingerprint is the sorted array of the ``size`` smallest distinct 63-bit shingle hashes. It is
a uniform sample of the shingles that is consistent across texts, so fingerprints can be merged
and compared without the original texts. Estimation error is at most about ``1 / sqrt(size)``,
and results are exact for texts with fewer than ``size`` shingles. All functions must be called
with the same ``size``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.llm.texts import iter_word_hashes, hash_shingles, sanitize_text
from gaugeway.operators.ranking import top_n_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

Sketch = str | Column


def fingerprint(
    text: str | Column = "text", size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of all ``width``-word shingles, ignoring case and whitespace differences.

    A text with fewer words forms one shingle. Null, empty or blank text gives an empty sketch.
    """

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        sketches = [
            _bottom_k_hashes(hash_shingles(words, width), size)
            for words in iter_word_hashes(texts)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return bottom_k(sanitize_text(text))


def merge(left: Sketch, right: Sketch, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    If two parts of a text overlap by one word less than the shingle width, the result equals
    the sketch of the full text.
    """
    return F.slice(_sorted_union(left, right), 1, size)


def merge_sketches_by_group(
    df: DataFrame,
    keys: Sequence[str],
    sketch_col: str = "fingerprint",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return one merged sketch per group, such as a document's parts or a source's documents.

    Null keys form a group, and null sketches count as empty. A skewed group is distributed
    across tasks by hash value, and each task emits at most ``size`` of its hashes.
    """
    group = F.struct(*keys).alias("group")
    hashes = df.select(group, F.explode_outer(sketch_col).alias("hash")).distinct()
    smallest = top_n_per_group(hashes, ["group"], [F.asc_nulls_last("hash")], size)
    merged = smallest.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("merged")
    )
    return merged.select("group.*", F.col("merged").alias(sketch_col))


def jaccard_similarity(left: Sketch, right: Sketch, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts give 1."""
    sample_size = _count_hashes_up_to(
        F.array_union(left, right), _shared_hash_threshold(left, right, size)
    )
    return F.coalesce(
        F.try_divide(_intersection_size(left, right), sample_size), F.lit(1.0)
    )


def containment(part: Sketch, whole: Sketch, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``part``'s shingles that occur in ``whole``. An empty part gives 1.

    The result is null if ``whole`` is so much longer that none of ``part``'s hashes fall within
    the range covered by its sketch.
    """
    sample_size = _count_hashes_up_to(part, _shared_hash_threshold(part, whole, size))
    return F.when(F.size(part) == 0, 1.0).otherwise(
        F.try_divide(_intersection_size(part, whole), sample_size)
    )


def distinct_shingles(sketch: Sketch, size: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    hash_space_fraction = F.get(sketch, size - 1) / 2.0**63
    return F.coalesce((size - 1) / hash_space_fraction, F.size(sketch).cast("double"))


def sketch_to_hex(sketch: Sketch) -> Column:
    """Serialize a sketch as space-separated hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), " ")


def sketch_from_hex(text: str | Column) -> Column:
    """Parse a sketch serialized by `sketch_to_hex`."""
    values = F.regexp_extract_all(text, F.lit(r"(\w+)"))
    return F.transform(values, lambda value: F.conv(value, 16, 10).cast("long"))


def _bottom_k_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    ordered = np.sort(hashes >> np.uint64(1))
    return np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1]))[
        :size
    ].astype(np.int64)


def _shared_hash_threshold(left: Sketch, right: Sketch, size: int) -> Column:
    """Return the hash up to which both sketches are complete, or null if neither is full."""
    return F.least(F.get(left, size - 1), F.get(right, size - 1))


def _count_hashes_up_to(hashes: Sketch, threshold: Column) -> Column:
    num_below = (
        F.array_position(_sorted_union(hashes, F.array(threshold)), threshold) - 1
    )
    return F.coalesce(
        num_below + F.array_contains(hashes, threshold).cast("int"), F.size(hashes)
    )


def _intersection_size(left: Sketch, right: Sketch) -> Column:
    return F.size(F.array_intersect(left, right))


def _sorted_union(left: Sketch, right: Sketch) -> Column:
    return F.sort_array(F.array_union(left, right))
