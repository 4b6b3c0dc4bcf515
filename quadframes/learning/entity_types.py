"""Predict the RDF class of a resource from the other statements that mention it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.functions.terms import is_blank
from quadframes.learning import bayes
from quadframes.vocabulary import RDF_TYPE

SMOOTHING = 0.3
MIN_SUPPORT = 5


def get_subject_labels(quads: DataFrame) -> DataFrame:
    """Return ``(id, label)`` per IRI subject: its class that sorts first, or null if untyped."""
    asserted_type = F.when((F.col("p") == RDF_TYPE) & F.col("dt").isNull(), F.col("o"))
    subjects = quads.filter(~is_blank(F.col("s"))).groupBy(F.col("s").alias("id"))
    return subjects.agg(F.min(asserted_type).alias("label"))


def extract_resource_features(quads: DataFrame) -> DataFrame:
    """Return ``(id, feature)`` for outgoing and incoming predicates and predicate-object pairs.

    Type statements are excluded to prevent label leakage.
    """
    features = F.stack(
        F.lit(3),
        *("s", F.xxhash64(F.lit("uses"), "p")),
        *("s", F.xxhash64(F.lit("value"), "p", "o")),
        *(
            F.when(F.col("dt").isNull(), F.col("o")),
            F.xxhash64(F.lit("target of"), "p"),
        ),
    )
    facts = quads.filter(F.col("p") != RDF_TYPE)
    return (
        facts.select(features.alias("id", "feature"))
        .filter(~is_blank(F.col("id")))
        .distinct()
    )


def train(features: DataFrame, subjects: DataFrame) -> DataFrame:
    """Train on the labelled subjects and return the model table."""
    with_folds = subjects.withColumns(
        {"fold": bayes.fold_of(F.col("id")), "items": F.lit(1)}
    )
    return bayes.fit(
        features, with_folds.dropna(subset="label"), SMOOTHING, MIN_SUPPORT
    )


def classify(features: DataFrame, subjects: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(s, label, predicted, confidence)``, scoring labelled subjects out of fold."""
    is_labelled = F.col("label").isNotNull()
    held_out = F.when(is_labelled, bayes.fold_of(F.col("id"))).otherwise(
        bayes.FULL_MODEL
    )
    probabilities = bayes.predict(
        features, subjects.withColumn("held_out", held_out), model
    )
    best = F.max(F.struct("probability", "label"))
    predictions = probabilities.groupBy("id").agg(
        best["label"].alias("predicted"), best["probability"].alias("confidence")
    )
    return subjects.join(predictions, "id", "left").withColumnRenamed("id", "s")


def classify_new(quads: DataFrame, model: DataFrame) -> DataFrame:
    """Score the subjects of new statements with a saved model."""
    return classify(extract_resource_features(quads), get_subject_labels(quads), model)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out ``accuracy`` and the majority-class ``baseline``."""
    per_class = (
        predictions.dropna(subset="label")
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("predicted") == F.col("label")).alias("hits"),
        )
    )
    return per_class.agg(
        F.sum("n").alias("labelled"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("baseline"),
    )
