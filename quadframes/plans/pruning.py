"""Pre-filtering of large tables so that unaffected rows are not shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.plans.skew import join_aggregate

# Maximum number of row hashes to broadcast. Each takes 8 bytes, regardless of row width.
MOST_HASHES = 5_000_000

# Maximum size in bytes of full keys to broadcast, including per-key hash table overhead.
MOST_KEY_BYTES = 128 * 2**20
_BYTES_PER_KEY = 64


def split_by_hashes(
    df: DataFrame, lookup: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches with ``lookup`` on ``columns`` and definite non-matches.

    Neither output is shuffled. If ``lookup`` is too large, every row counts as a possible match.
    """
    if lookup.count() > MOST_HASHES:
        return df, df.limit(0)
    key_hash = F.xxhash64(*columns)
    lookup_hashes = F.broadcast(lookup.select(key_hash.alias("_hash")))
    is_match = key_hash == F.col("_hash")
    return df.join(lookup_hashes, is_match, "semi"), df.join(
        lookup_hashes, is_match, "anti"
    )


def split_by_keys(
    df: DataFrame, lookup: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows by a null-safe join to ``lookup`` on ``columns``.

    Each output takes one scan, and is shuffled only if the lookup keys are too large to broadcast.
    """
    keys = lookup.select(*columns)
    key_bytes = F.octet_length(F.concat_ws("", *columns)) + _BYTES_PER_KEY
    can_broadcast = (keys.agg(F.sum(key_bytes)).first()[0] or 0) <= MOST_KEY_BYTES
    keys = F.broadcast(keys) if can_broadcast else keys.distinct()
    return join_aggregate(df, keys, columns, "semi"), join_aggregate(
        df, keys, columns, "anti"
    )
