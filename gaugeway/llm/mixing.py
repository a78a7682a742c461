"""Temperature mixing: compute a sampling weight per source and select the documents to train on.

A source's weight is its share of the tokens raised to an exponent between 0 (uniform) and 1
(proportional to size), then normalised. Its documents are hashed into blocks. Its stream
concatenates one seeded permutation of the blocks per epoch and is truncated at the source's share
of the token budget. No document repeats until every document in its source has been used once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.llm.layout import with_prefix_sum
from gaugeway.operators.joins import lookup_join
from gaugeway.plans.reuse import materialize


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a mixture.

    ``entropy_bits`` is the target entropy of the weights. If it is unset, ``evenness``
    interpolates the target between the corpus's own entropy (0) and that of uniform weights (1).
    The limit of ``max_epochs`` passes over any source takes precedence over both. ``budget`` is
    the number of tokens to sample and defaults to the corpus's token count.
    """

    evenness: float = 0.8
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A planned mixture.

    ``sources`` has each ``source``'s ``tokens``, ``weight``, ``budget`` and number of ``blocks``.
    ``schedule`` has one row per occurrence of a document: its ``epoch`` and ``block``, its
    ``start`` offset in the source's stream, and a ``position`` from 0 to 1. Ordering by position
    interleaves the sources in proportion to their weights.
    """

    exponent: float
    seed: int
    sources: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled documents' rows unchanged, once per occurrence in the schedule.

        Each row's occurrences are derived from its source's last scheduled sort key, so no text
        is shuffled unless there are too many sources to broadcast.
        """
        sort_key = F.struct("epoch", _block_hash(self.seed), "doc_id")
        cutoffs = self.schedule.withColumn("key", _source_join_key()).groupBy(
            "key", "blocks"
        )
        cutoffs = materialize(cutoffs.agg(F.max(sort_key).alias("last")))
        rows = docs.select(F.struct("*").alias("row"), "doc_id", _source_join_key())
        occurrences = _explode_epochs(
            lookup_join(rows, cutoffs, ["key"]), F.col("last.epoch"), self.seed
        )
        return occurrences.filter(sort_key <= F.col("last")).select("row.*")


def plan_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> Mixture:
    """Compute a weight for each ``source`` and schedule its documents up to its token budget.

    ``tokens`` is a row's token count, by default its word count plus one end token; null or less
    than 1 counts as 1. Budgets are met to the nearest whole document. Null is treated as a
    separate source. Rows with the same ``doc_id`` and source, including nulls, are scheduled
    together. Empty input produces an empty plan.
    """
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(r"\S+")) + 1
    n_tokens = F.sum(F.greatest(tokens, F.lit(1))).alias("n_tokens")
    doc_tokens = materialize(
        docs.groupBy("doc_id", "source", _source_join_key()).agg(n_tokens)
    )
    source_tokens = materialize(
        doc_tokens.groupBy("source", "key").agg(F.sum("n_tokens").alias("tokens"))
    )
    # Safe to collect: n tokens allow at most sqrt(2n) distinct sizes, whatever the source count.
    sizes, counts = (
        c.to_numpy() for c in source_tokens.groupBy("tokens").count().toArrow().columns
    )
    exponent = choose_exponent(sizes, counts, target)
    weight = F.pow("tokens", exponent) / float(counts @ sizes**exponent or 1)
    sources = source_tokens.withColumns(
        {
            "weight": weight,
            "budget": F.round(
                weight * _resolve_token_budget(sizes, counts, target)
            ).cast("long"),
            "blocks": F.ceil(F.col("tokens") / target.block_tokens),
        }
    )
    schedule = _build_schedule(doc_tokens, sources, target.seed)
    return Mixture(exponent, target.seed, sources.drop("key"), schedule)


def choose_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Choose the mixing exponent, given ``counts[i]`` sources with ``sizes[i]`` tokens each.

    Both the entropy and the epochs over the smallest source decrease as the exponent grows, so
    each constraint is solved by bisection. Raises ValueError if no exponent can meet the budget.
    """
    budget = _resolve_token_budget(sizes, counts, target)
    if len(sizes) and budget > target.max_epochs * (counts @ sizes):
        raise ValueError(
            f"{budget} tokens take more than {target.max_epochs} passes over all"
        )
    if len(sizes) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log2(weights(exponent)))

    def max_source_epochs(exponent: float) -> float:
        return (weights(exponent) * budget / sizes).max()

    target_bits = target.entropy_bits
    if target_bits is None:
        target_bits = entropy(1.0) + target.evenness * (
            math.log2(counts.sum()) - entropy(1.0)
        )
    return max(
        _bisect(entropy, target_bits), _bisect(max_source_epochs, target.max_epochs)
    )


def _bisect(decreasing_fn: Callable[[float], float], limit: float) -> float:
    """Return the smallest x in [0, 1] with ``decreasing_fn(x) <= limit``, or 1 if there is none."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if decreasing_fn(middle) <= limit else (middle, high)
    return high


def _resolve_token_budget(
    sizes: np.ndarray, counts: np.ndarray, target: MixTarget
) -> int:
    return int(counts @ sizes) if target.budget is None else target.budget


def _build_schedule(doc_tokens: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    weighted_docs = lookup_join(
        doc_tokens, sources.drop("source").filter("budget > 0"), ["key"]
    )
    last_epoch = F.expr("int((budget - 1) div tokens)")
    occurrences = _explode_epochs(weighted_docs, last_epoch, seed)
    occurrences = occurrences.select(
        _block_hash(seed), "doc_id", *occurrences.drop("doc_id").columns
    )
    with_offsets = with_prefix_sum(
        occurrences, F.col("n_tokens"), "start", ["key"], ["epoch"]
    )
    position = (F.col("start") + F.col("n_tokens") / 2) / F.col("budget")
    return with_offsets.filter(position < 1).select(
        *(
            "doc_id",
            "source",
            "n_tokens",
            "weight",
            "epoch",
            "block",
            "blocks",
            "start",
        ),
        position.alias("position"),
    )


def _explode_epochs(df: DataFrame, last_epoch: Column, seed: int) -> DataFrame:
    with_block = df.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks")
    )
    return with_block.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))


def _block_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "key", "epoch", "block").alias("lot")


def _source_join_key() -> Column:
    """Encode the source as a non-null string, for use as a null-safe join key."""
    return F.to_json(F.array("source")).alias("key")
