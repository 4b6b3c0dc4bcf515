"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the columns of ``docs``. Each stage's output is written as Parquet to the shared
checkpoint directory and read by the next stage, so executor loss recomputes at most one stage.

Every stage handles empty input, null values and extra columns, and treats null text as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.llm import credentials, jobs, mixing, near_duplicates, packing, quality
from quadframes.plans.lineage import TempTableScope
from quadframes.session import apply_runtime_defaults
from quadframes.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    decisions = quality.resample_by_importance(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.drop_rejected(docs, decisions)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with 5-word shingle similarity >= 80%, keeping the first per group."""
    apply_runtime_defaults(spark)
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.group_near_duplicates(docs)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except for widely copied example values. No documents are dropped."""
    apply_runtime_defaults(spark)
    masked = credentials.redact_secrets(docs, credentials.find_secrets(docs))
    if "n_chars" not in docs.columns:
        return masked
    new_length = F.when(F.col("text").contains(credentials.MASK), F.length("text"))
    return masked.withColumn("n_chars", F.coalesce(new_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    apply_runtime_defaults(spark)
    mix = mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, budget=jobs.MIX_BUDGET)
    return mixing.expand_mix_to_documents(mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into segments packed into sequences of at most 1,024 tokens."""
    apply_runtime_defaults(spark)
    return packing.with_checksums(packing.pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_text),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    with TempTableScope() as temp_tables:
        for _, stage in STAGES:
            docs = temp_tables.save(stage(spark, docs, sf_dir))
        return temp_tables.keep(docs)
