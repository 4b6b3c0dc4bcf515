"""Incrementally maintain counts over a two-pattern chain as transactions commit.

For ``?work first_predicate ?person . ?person second_predicate ?org``, ``view`` holds the distinct
work and person counts per org. Each batch matches only the chains through the affected people,
before and after the patch. The delta is merged into ``support``, which counts the chains supporting
each work and person of an org. The view changes only when a support count goes to or from zero
(Gupta, Mumick and Subrahmanian, "Maintaining views incrementally", 1993).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframes.operators.joins import join_patterns
from quadframes.operators.patterns import match_links
from quadframes.operators.statements import STATEMENT_COLUMNS
from quadframes.operators.updates import apply_patch
from quadframes.plans.lineage import TempTableScope
from quadframes.plans.pruning import split_by_keys
from quadframes.plans.skew import join_aggregate
from quadframes.sources.buckets import BucketSpec
from quadframes.sources.versions import DraftVersion
from quadframes.streaming.batches import publish_initial_version
from quadframes.streaming.commits import ReleaseResult, stream_commits
from quadframes.streaming.store import resolve_patch, initialize_from_snapshot

SUPPORT_LAYOUT = BucketSpec("support", ("org", "role", "member"))
VIEW_LAYOUT = BucketSpec("view", ("org",))


def _merge_counts(keys: Sequence[str], counts: DataFrame, more: DataFrame) -> DataFrame:
    """Sum two count tables by key and drop keys whose counts are all zero."""
    count_cols = counts.drop(*keys).columns
    totals = (
        counts.unionByName(more)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in count_cols))


def _count_support(
    statements: DataFrame, first_predicate: str, second_predicate: str
) -> DataFrame:
    chains = join_patterns(
        match_links(statements, "?work", first_predicate, "?person"),
        match_links(statements, "?person", second_predicate, "?org"),
    )
    unpivot_expr = "stack(2, 'works', work, 'people', person) AS (role, member)"
    members = chains.selectExpr("org", unpivot_expr)
    return members.groupBy(*SUPPORT_LAYOUT.keys).agg(F.count("*").alias("chains"))


def _sum_deltas_by_org(member_deltas: DataFrame) -> DataFrame:
    """Sum member additions (``turn`` = 1) and removals (-1) per org and role."""
    roles = "works", "people"
    agg_exprs = (
        F.expr(f"sum(if(role = '{role}', turn, 0)) AS {role}") for role in roles
    )
    return member_deltas.groupBy("org").agg(*agg_exprs)


def maintain_chain_counts(
    snapshot: DataFrame,
    change_log: DataFrame,
    first_predicate: str,
    second_predicate: str,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``view`` as ``(org, works, people)``, storing only links of the two predicates."""
    is_relevant = F.col("dt").isNull() & F.col("p").isin(
        first_predicate, second_predicate
    )
    person_col = F.when(F.col("p") == first_predicate, F.col("o")).otherwise(F.col("s"))
    links_layout = BucketSpec("links", STATEMENT_COLUMNS, spread=lambda: person_col)

    def initialize_tables(draft: DraftVersion) -> None:
        initialize_from_snapshot(draft, links_layout, snapshot.filter(is_relevant))
        SUPPORT_LAYOUT.write(
            draft,
            _count_support(
                draft.read(links_layout.table), first_predicate, second_predicate
            ),
        )
        VIEW_LAYOUT.write(
            draft,
            _sum_deltas_by_org(
                draft.read(SUPPORT_LAYOUT.table).withColumn("turn", F.lit(1))
            ),
        )

    def on_release(release: ReleaseResult, draft: DraftVersion) -> None:
        with TempTableScope() as temp_tables:
            filtered_release = ReleaseResult(
                *(df.filter(is_relevant) for df in release)
            )
            patch = resolve_patch(filtered_release, draft, links_layout, temp_tables)
            bucket_links = links_layout.read(
                draft, links_layout.touched(draft, patch)
            ).withColumn("person", person_col)
            affected_links, _ = split_by_keys(
                bucket_links, patch.withColumn("person", person_col), ["person"]
            )
            old_links = temp_tables.save(affected_links.drop("person"))
            retractions = _count_support(
                old_links, first_predicate, second_predicate
            ).withColumn("chains", -F.col("chains"))
            additions = _count_support(
                apply_patch(old_links, patch), first_predicate, second_predicate
            )
            support_deltas = temp_tables.save(
                _merge_counts(SUPPORT_LAYOUT.keys, retractions, additions)
            )
            old_support = SUPPORT_LAYOUT.get(draft, support_deltas).withColumnRenamed(
                "chains", "before"
            )
            delta_expr = F.expr(
                "CASE WHEN before IS NULL THEN 1 WHEN before = -chains THEN -1 END"
            )
            member_deltas = join_aggregate(
                support_deltas, old_support, SUPPORT_LAYOUT.keys, "left"
            ).withColumn("turn", delta_expr)
            VIEW_LAYOUT.merge(
                draft,
                _sum_deltas_by_org(member_deltas.dropna(subset="turn")),
                partial(_merge_counts, VIEW_LAYOUT.keys),
            )
            SUPPORT_LAYOUT.merge(
                draft, support_deltas, partial(_merge_counts, SUPPORT_LAYOUT.keys)
            )
            links_layout.merge(draft, patch, apply_patch)

    if first_predicate == second_predicate:
        raise ValueError("the two predicates of the chain must differ")
    publish_initial_version(change_log.sparkSession, output_path, initialize_tables)
    return stream_commits(change_log, output_path, trigger_interval, on_release)
