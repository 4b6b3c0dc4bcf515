"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of ids to broadcast, at 8 bytes each. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 5_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_docs_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` from rows that have an id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_or_empty().alias("text"), *extra_cols
    )


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid collisions with internal names."""
    return F.struct("*").alias("document")


def uniform(salt: str, seed: int, key: str = "doc_id") -> Column:
    """Return a uniform value in (0, 1) that is deterministic across reruns and task retries.

    Each ``salt`` gives independent values, so one sampling step does not bias the next.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 12)
    return (bits + 0.5) / float(2**52)


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, key: str = "doc_id"
) -> DataFrame:
    """Return a reproducible random sample of up to ``max_rows`` rows, or all rows if they fit."""
    random_value = uniform("sample", seed, key)
    # Pre-filter so that each partition does not send ``max_rows`` rows to the global limit.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value, key).limit(max_rows)


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids = ids_df.select("doc_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    join_condition = F.col("docs.doc_id") == F.col("ids.doc_id")
    return docs.alias("docs").join(ids.alias("ids"), join_condition, how)


def filter_to_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df``. Texts are shuffled only for large id sets."""
    return _filter_by_ids(docs, ids_df, "semi")


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_to_ids`` drops, including those with a null id."""
    return _filter_by_ids(docs, ids_df, "anti")
