"""Jobs that run the corpus operators on stored tables. Each takes ``(spark, tables)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.llm import (
    credentials,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    toxicity,
    url_lists,
    vector_index,
)
from quadframes.sources.tables import Tables, read_table

# Default mix: weights cycle over the sources in name order; the budget is a multiple of corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def select_by_importance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute importance weights against the documents labelled good and flag the selected ones."""
    docs = read_table(spark, tables, "documents")
    return quality.resample_by_importance(docs, read_table(spark, tables, "labels"))


def filter_captures(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check each row of ``captures`` against the ``url_lists`` entries active at its fetch time."""
    captures, entries = (
        read_table(spark, tables, name) for name in ("captures", "url_lists")
    )
    return url_lists.apply_url_lists(captures, entries)


def scan_secrets(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the secrets in each document, treating it as a repository owned by its source."""
    docs = read_table(spark, tables, "documents")
    return credentials.summarize_secrets(docs, credentials.find_secrets(docs))


def scan_licenses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Label each document with the licenses that it names or quotes."""
    return licenses.scan_licenses(read_table(spark, tables, "documents")).documents


def pack_sequences(
    spark: SparkSession, tables: Tables, *, window: int = 1024
) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each chunk's token ids."""
    chunks = packing.pack_documents(
        read_table(spark, tables, "documents"), window=window
    )
    return packing.with_checksums(chunks).drop("ids")


def fingerprint_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute an edit-tolerant fuzzy fingerprint for each document."""
    fingerprint = fingerprints.fingerprint("text").alias("fingerprint")
    return read_table(spark, tables, "documents").select("doc_id", fingerprint)


def find_neighbours(
    spark: SparkSession, tables: Tables, *, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, tables, "embeddings")
    queries = vectors.filter(F.col("vec_id") % every == 0)
    result = neighbours.nearest_neighbours(
        vector_index.build_index(vectors), queries, k
    )
    return result.neighbours.withColumn("sample_recall", F.lit(result.recall))


def mix_sources(
    spark: SparkSession,
    tables: Tables,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, tables, "documents")
    return mixing.mix_sources(docs, weights, budget=budget).drop("document")


def group_near_duplicates(
    spark: SparkSession, tables: Tables, *, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    docs = read_table(spark, tables, "documents")
    return near_duplicates.group_near_duplicates(docs, percent=percent)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_toxicity(
    spark: SparkSession, tables: Tables, *, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, holding a quarter out of training for evaluation."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, tables, "labels").filter(~_is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
