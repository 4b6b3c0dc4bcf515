"""Toxicity scoring with gradient-boosted trees over a small set of dense features.

The features are term densities for a built-in and a learned lexicon, the proximity of those terms
to second-person pronouns, and the rates of uppercase words, punctuation and obfuscated words.
Isotonic regression calibrates the margins into probabilities. Scoring is one pass with no shuffle.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframes.llm.batches import (
    build_byte_mask,
    matrix_to_list_column,
    slice_text_batches,
    tokenize,
    to_utf8_buffers,
)
from quadframes.llm.boosting import Classifier, fit_classifier
from quadframes.llm.corpus import bounded_sample, select_docs_with_id
from quadframes.llm.lexicon import (
    NUM_FOLDS,
    Lexicon,
    learn_lexicons,
    normalize_words,
    strip_edge_punctuation,
)
from quadframes.plans.lineage import TempTableScope

# Common English insults and profanity. Other words and languages are learned from the labels.
INSULTS = """
    asshole bastard bitch clown creep cretin dickhead disgusting dumb dumbass filth fool freak fuck
    fucker fucking garbage idiot idiotic imbecile jerk loser lowlife moron moronic pathetic prick
    scum scumbag shit slut stupid trash ugly vermin vile whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

# A lexicon term within this many words of a second-person pronoun counts as targeting the reader.
MAX_TARGET_DISTANCE = 5

FEATURES = (
    "log_words",
    "insults",
    "insult_density",
    "strongest_term",
    "term_weight",
    "term_density",
    "second_person_rate",
    "second_person_nearness",
    "aimed_weight",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "disguised_weight",
)

_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL|^[0-9@$]\pL{3}|^(\pL[-._*]){3}"
_IS_PUNCTUATION = build_byte_mask(string.punctuation.encode())


class ToxicityModel(NamedTuple):
    """The fitted lexicon and classifier. Model size is independent of corpus size."""

    lexicon: Lexicon
    classifier: Classifier


def _to_numpy_mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _nearest_token_distances(
    positions: np.ndarray, targets: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text."""
    distances = np.full(len(positions), np.inf)
    if len(targets):
        next_idx = np.searchsorted(targets, positions)
        for target_idx in (next_idx - 1, next_idx):
            target = targets[np.clip(target_idx, 0, len(targets) - 1)]
            is_same_text = row_idx[target] == row_idx[positions]
            distances = np.minimum(
                distances, np.where(is_same_text, np.abs(target - positions), np.inf)
            )
    return distances


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text. Rates are per word, or 0 with no words."""
    tokens = tokenize(texts)
    codes = tokens.codes
    row_idx = tokens.rows()
    num_texts = len(texts)
    num_words = np.maximum(np.diff(tokens.offsets), 1)
    stripped = strip_edge_punctuation(tokens.vocabulary)
    words = normalize_words(stripped)
    plurals = [f"{insult}s" for insult in INSULTS]
    is_insult = _to_numpy_mask(pc.is_in(words, pa.array(INSULTS + plurals, words.type)))
    is_pronoun = _to_numpy_mask(pc.is_in(words, pa.array(SECOND_PERSON, words.type)))
    is_obfuscated = _to_numpy_mask(
        pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
    )
    is_all_caps = _to_numpy_mask(
        pc.and_(pc.utf8_is_upper(stripped), pc.greater(pc.utf8_length(stripped), 1))
    )
    data, offsets = to_utf8_buffers(tokens.vocabulary)
    punctuation_counts = np.diff(
        np.concatenate([[0], np.cumsum(_IS_PUNCTUATION[data])])[offsets]
    )
    learned_weights = lexicon.weigh(words)
    weights = np.maximum(learned_weights, is_insult)
    hits = np.flatnonzero((weights > 0)[codes])
    distances = _nearest_token_distances(
        hits, np.flatnonzero(is_pronoun[codes]), row_idx
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((word_values != 0)[codes])
        return np.bincount(row_idx[positions], word_values[codes[positions]], num_texts)

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(num_texts)
        np.maximum.at(maxima, row_idx[hits], hit_values)
        return maxima

    targeted_weights = weights[codes[hits]] * (distances <= MAX_TARGET_DISTANCE)
    columns = {
        "log_words": np.log(num_words),
        "insults": sum_per_text(is_insult),
        "insult_density": sum_per_text(is_insult) / num_words,
        "strongest_term": max_per_text(learned_weights[codes[hits]]),
        "term_weight": sum_per_text(learned_weights),
        "term_density": sum_per_text(learned_weights) / num_words,
        "second_person_rate": sum_per_text(is_pronoun) / num_words,
        "second_person_nearness": max_per_text(weights[codes[hits]] / (1 + distances)),
        "aimed_weight": np.bincount(row_idx[hits], targeted_weights, num_texts),
        "capitals_rate": sum_per_text(is_all_caps) / num_words,
        "punctuation_rate": sum_per_text(punctuation_counts) / num_words,
        "exclamation_rate": sum_per_text(
            pc.count_substring(tokens.vocabulary, "!").to_numpy()
        )
        / num_words,
        "disguise_rate": sum_per_text(is_obfuscated) / num_words,
        "disguised_weight": sum_per_text(is_obfuscated * weights),
    }
    return np.stack([columns[name] for name in FEATURES], axis=1)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by (text, label) and assign folds."""
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    sampled_labels = bounded_sample(
        valid_labels.agg(F.max("toxic").cast("long").alias("label")), max_examples, seed
    )
    return (
        select_docs_with_id(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("doc_id").cast("long").alias("doc_id"))
        .withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(NUM_FOLDS)))
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 30_000, seed: int = 0
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` rows of ``labels`` ``(doc_id, toxic)``.

    Features are derived from the text only. Labels other than 0 and 1, and labels for unknown
    documents, are ignored; conflicting labels for a document resolve to 1. If there are no toxic
    examples, the model scores every text 0.
    """
    with TempTableScope() as scope:
        examples = scope.save(
            _sample_training_examples(docs, labels, max_examples, seed)
        )
        lexicon, out_of_fold_lexicons = learn_lexicons(examples)

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                for fold in batch["fold"].unique().to_pylist():
                    held_out = batch.filter(pc.equal(batch["fold"], fold))
                    features = matrix_to_list_column(
                        extract_text_features(
                            held_out["text"], out_of_fold_lexicons[fold]
                        )
                    )
                    yield held_out.select(["doc_id", "label", "fold"]).append_column(
                        "row", features
                    )

        featurized = examples.mapInArrow(
            featurize_batches, "doc_id long, label long, fold long, row array<double>"
        )
        table = featurized.toArrow().sort_by("doc_id")
    feature_matrix = pc.list_flatten(table["row"]).to_numpy().reshape(-1, len(FEATURES))
    classifier = fit_classifier(
        feature_matrix, table["label"].to_numpy(), table["fold"].to_numpy()
    )
    return ToxicityModel(lexicon, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for every row.

    Null text is treated as empty, identical texts get the same score, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = model.classifier.scores(
                extract_text_features(batch["text"], model.lexicon)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "score": scores}
            )

    return docs.select("doc_id", "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )
