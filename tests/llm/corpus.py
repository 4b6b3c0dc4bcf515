"""Small test corpora. All text is synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de ki lo mu na pe ri so tu".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    kept size target taken copies copy rank count document fold label score start end kind priority
    component bucket words block range letters gaps last n sha256 _hash
""".split()

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def words(seed, num_words):
    """Sample words uniformly so that unrelated texts share no phrases."""
    return random.Random(seed).choices(WORDS, k=num_words)


def generate_text(seed, num_words):
    """Generate sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        map(str.__add__, rng.choices(WORDS, ZIPF, k=num_words), separators)
    ).strip()


def documents(records):
    """Build a multi-partition DataFrame of ``(doc_id, text[, source])`` plus colliding columns."""
    df = make_df(DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in records])
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def make_edge_case_rows(first_id):
    """Build rows with null, empty, blank and long text, a null source, a duplicate and a null ID."""
    duplicate_row = (first_id + 4, generate_text("repeated", 30), None)
    texts = [None, "", " \n\t", generate_text("long", 120_000)]
    records = [(doc_id, text, "odd") for doc_id, text in enumerate(texts, first_id)]
    return [
        *records,
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless", 30), "odd"),
    ]
