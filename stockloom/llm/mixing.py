"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated for a number of epochs. A copy's virtual
finish time is its queue's cumulative word count, including that copy, divided by the source weight.
Copies are scheduled in finish-time order until the budget is exhausted. Every prefix of the mix
therefore has the target proportions, and an exhausted source's share is redistributed to the rest.

All running totals are computed over range partitions, on rows without their text, so neither a
large source nor the global sort ends up in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.expressions import (
    row_key,
    unique_column_name,
    text_or_empty,
    split_words,
)
from stockloom.operators.keyed import null_safe_join
from stockloom.operators.ordered import with_preceding_sums
from stockloom.sources.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """A mix plan. Rows with the same id, text and source are sampled together as one ``item``.

    ``sizes`` has one row per document, ``targets`` one per source and ``schedule`` one per
    scheduled item and epoch.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its sampled word count."""
        copy_counts = self.schedule.groupBy("item").agg(F.count("*").alias("copies"))
        joined = null_safe_join(self.sizes, copy_counts, ["item"], "left")
        copies = F.coalesce("copies", F.lit(0))
        return null_safe_join(joined, self.targets, ["source"]).select(
            "item.row_key.doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with its scheduled ``epoch`` and ``word_offset``."""
        item_col = unique_column_name(self.docs, "item")
        position_col = unique_column_name(self.docs, "turn")
        positions = self.schedule.select(
            F.col("item").alias(item_col),
            F.struct("epoch", "word_offset").alias(position_col),
        )
        sampled_docs = self.docs.withColumn(item_col, _item_key()).join(
            positions, item_col
        )
        schedule_cols = {
            name: F.col(position_col)[name] for name in ("epoch", "word_offset")
        }
        return sampled_docs.withColumns(schedule_cols).drop(item_col, position_col)


def _item_key() -> Column:
    return F.struct(row_key().alias("row_key"), "source")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unknown", F.col("source").isNull())
    )
    ranked = with_preceding_sums(sources, [], ["unknown", "source"], rank=F.lit(1))
    weight = F.lit([float(value) for value in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's epoch limit.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming all earlier ones are saturated gives a candidate level (words per unit weight) for the
    rest. The actual level is the maximum candidate.
    """
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    active_sources = sources.filter(weight > 0).withColumn("full_at", capacity / weight)
    total_weight = active_sources.agg(F.sum(weight)).first()[0]
    running_totals = with_preceding_sums(
        active_sources, [], ["full_at", "source"], filled=capacity, used=weight
    )
    candidate_level = F.try_divide(
        budget - F.col("filled"), F.lit(total_weight) - F.col("used")
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), level * weight)
    )


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    items = (
        sizes.filter("size > 0")
        .groupBy("source", "item")
        .agg(F.sum("size").alias("words"))
    )
    hashed_items = items.withColumn("draw", F.xxhash64(F.lit(seed), "item"))
    queues = with_preceding_sums(
        hashed_items, ["source"], ["draw", "item"], queued="words"
    )

    # Cap each queue at its target so it cannot overshoot while another waits on a long document.
    preceding_words = F.col("epoch") * F.col("source_size") + F.col("queued")
    finish_time = (preceding_words + F.col("words")) / F.col("weight")
    copies = (
        null_safe_join(queues, targets, ["source"])
        .withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
        .filter(preceding_words < F.col("target"))
        .select("item", "epoch", "words", "draw", finish_time.alias("finish"))
    )
    scheduled = with_preceding_sums(
        copies, [], ["finish", "draw", "item"], word_offset="words"
    )
    within_budget = scheduled.filter(F.col("word_offset") + F.col("words") <= budget)
    return within_budget.select("item", "epoch", "word_offset")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count from ``weights(source, weight)``.

    No document is sampled more than ``max_epochs`` times, the budget is never exceeded, and each
    source ends within one of its documents of its target. Null is treated as a regular source.
    Sources without a positive weight and texts without words are excluded. The seed determines the
    sampling order and tie-breaking, so results are deterministic regardless of partitioning. An
    empty corpus produces an empty mix.
    """
    word_count = F.size(split_words(text_or_empty())).cast("long")
    sizes = materialize(
        docs.select(_item_key().alias("item"), "source", word_count.alias("size"))
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    joined = null_safe_join(source_sizes, source_weights, ["source"], "left")
    sources = materialize(joined.withColumn("weight", F.greatest("weight", F.lit(0.0))))

    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _with_targets(sources, budget, max_epochs)
    return MixPlan(
        docs, sizes, targets, _build_schedule(sizes, targets, budget, max_epochs, seed)
    )
