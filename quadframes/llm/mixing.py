"""Mix sources to target weights using Pareto order sampling.

Each document first gets one copy for every time its whole source fits in the source's target. The
remainder of the target is a fixed-size sample, measured in words. Documents are ranked by random
odds divided by their inclusion odds and selected in rank order (Rosén, "On sampling with
probability proportional to size", 1997).

To avoid sorting a source in a single task, its n ranks are aggregated into about √n bands, and only
the band where the sample reaches its size is sorted. This yields one rank cutoff per source, which
is compared with each document's rank. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframes.llm.corpus import uniform, document_struct, text_or_empty
from quadframes.plans.lineage import TempTableScope, materialize
from quadframes.plans.numbering import add_row_index
from quadframes.plans.skew import join_aggregate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Null or smaller priorities are clamped to this value so that every document can be sampled.
MIN_PRIORITY = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    indexed, _ = add_row_index(sources.orderBy(F.asc_nulls_last("source")), "turn")
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed.withColumn(
        "weight", weight_array[F.col("turn") % len(weights)]
    ).drop("turn")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (max_copies * size).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - max_copies * capped_words) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(weight * words_per_weight, cap)
    base_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.withColumns(
        {
            "target": target,
            "certain": base_copies,
            "sample_size": target - base_copies * size,
        }
    )


def _sampling_rank(seed: int) -> Column:
    """Return the Pareto rank: random odds divided by inclusion odds, or 0 if inclusion is certain."""
    inclusion_prob = F.least(
        F.col("sample_size") * F.col("priority") / F.col("mass"), F.lit(1.0)
    )
    draw = uniform("mixing", seed)
    is_eligible = (F.col("size") > 0) & (F.col("sample_size") > 0)
    return F.when(
        is_eligible, draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
    )


def _find_first_overflow(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find each source's first ``order_col`` value to overflow ``room``, and the capacity before it."""
    totals = candidates.groupBy("source", "room", order_col).agg(
        F.sum("size").alias("size")
    )
    remaining = F.col("room") - F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    )
    capacities = totals.select(
        "source", order_col, "size", (remaining + F.col("size")).alias("room")
    )
    return capacities.filter("room >= 0 AND room < size").drop("size")


def _with_rank_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, seed: int, temp_tables: TempTableScope
) -> DataFrame:
    """Add each source's exclusive rank cutoff and the rank that best fills the remaining capacity."""
    rank = F.col("rank")
    ranked = join_aggregate(doc_sizes, sources, ["source"]).withColumn(
        "rank", _sampling_rank(seed)
    )
    band = F.floor(F.sqrt("n_docs") * rank / (1 + rank))
    candidates = temp_tables.save(
        ranked.filter(rank.isNotNull())
        .groupBy(
            "source", F.floor("sample_size").alias("room"), band.alias("band"), "rank"
        )
        .agg(F.sum("size").alias("size"))
    )
    cutoff_bands = temp_tables.save(_find_first_overflow(candidates, "band"))
    cutoff_band_rows = join_aggregate(
        candidates.drop("room"), cutoff_bands, ["source", "band"]
    )
    cutoffs = temp_tables.save(
        _find_first_overflow(cutoff_band_rows, "rank").withColumnRenamed("rank", "cut")
    )
    size_error = F.abs(F.col("size") - F.col("room"))
    reduces_error = (rank >= F.col("cut")) & (size_error < F.col("room"))
    cutoffs_with_filler = (
        join_aggregate(candidates.drop("room"), cutoffs, ["source"])
        .groupBy("source", "cut")
        .agg(
            F.min(F.when(reduces_error, F.struct(size_error, rank)))["rank"].alias(
                "filler"
            )
        )
    )
    return join_aggregate(sources, cutoffs_with_filler, ["source"], "left")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mix of the sources.

    Returns ``doc_id, size, source_size, target, taken, source, copies, document`` per input row.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to the sources by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed. ``weights`` is either a mapping from source to weight (0 for unlisted sources) or
    a sequence cycled over the sources in code point order, nulls last.

    Within a source, the probability of an extra copy is proportional to ``priority``, which
    defaults to the log of the size. Documents are never split: sampling stops before the first one
    that does not fit, then adds the one that best fills the remaining capacity. A source deviates
    from its target by at most half a document plus one word. The result is deterministic for a
    given seed, regardless of partitioning.

    A null source is treated as its own source. A text with no words has size 0 and gets no copies.
    Duplicate rows are counted separately but sampled together, as are rows with a null id and equal
    priority. All input columns are preserved in the ``document`` struct.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in [*values, budget, max_copies]
    ):
        raise ValueError(
            "give weights, a budget and a number of copies, each 0 or more"
        )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    input_priority = (
        F.lit(None)
        if priority is None
        else F.nanvl(priority.cast("double"), F.lit(0.0))
    )
    docs_with_size = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        input_priority.alias("priority"),
        document_struct(),
    )
    resolved_priority = F.log1p("size") if priority is None else F.col("priority")
    docs_with_size = docs_with_size.withColumn(
        "priority", F.greatest(resolved_priority, F.lit(MIN_PRIORITY))
    )
    # Decimal sums are order-independent, so ranks do not depend on partitioning.
    weighted_size = F.sum(
        (F.col("priority") * F.col("size")).cast("decimal(38, 12)")
    ).cast("double")
    with TempTableScope() as temp_tables:
        doc_sizes = temp_tables.save(docs_with_size.drop("document"))
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.count("*").alias("n_docs"),
            weighted_size.alias("mass"),
        )
        sources = _with_targets(
            temp_tables.save(_with_weights(totals, weights)), budget, max_copies
        )
        sampling_plan = materialize(
            _with_rank_cutoffs(doc_sizes, sources, seed, temp_tables).hint("rebalance")
        )
    is_sampled = (_sampling_rank(seed) < F.col("cut")) | (
        _sampling_rank(seed) == F.col("filler")
    )
    extra_copy = F.when(is_sampled, 1).otherwise(0)
    copies = (
        F.when(F.col("size") > 0, F.col("certain") + extra_copy)
        .otherwise(0)
        .cast("int")
    )
    mixed = join_aggregate(docs_with_size, sampling_plan, ["source"]).withColumn(
        "copies", copies
    )
    words_taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken,
        "source",
        "copies",
        "document",
    )


def expand_mix_to_documents(mix: DataFrame) -> DataFrame:
    """Explode the mix into one row per document copy, with the original columns."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix.select("document", repeats).select("document.*")
