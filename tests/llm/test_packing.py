import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadframes.llm import packing
from quadframes.llm.encoding import CachingEncoder
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SPACES = " \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000"
FRAGMENTS = [*SPACES, *".,!?;:'\"asZ9é😀", "'ll", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], packing.DEFAULT_TOKENIZER).read_text()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return CachingEncoder(definition)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | EDGE_CASE_TEXTS, min_size=1))
def test_caching_encoder_matches_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("seed", range(30))
def test_split_cost_matches_brute_force_optimum(seed):
    rng, window = random.Random(seed), 10
    positions = list(accumulate(rng.randint(1, 7) for _ in range(11)))
    penalties = {position: rng.choice([0, 2, 15]) for position in positions}

    def compute_cost(splits):
        lengths = np.diff([0, *splits])
        total = (window - lengths).sum() + sum(penalties[split] for split in splits)
        return (
            total if lengths.max() <= window and splits[-1] == positions[-1] else np.inf
        )

    candidates = (
        [*subset, positions[-1]]
        for n in range(11)
        for subset in combinations(positions[:-1], n)
    )
    actual = packing.find_optimal_splits(positions, list(penalties.values()), window)
    assert compute_cost(actual) == min(map(compute_cost, candidates))


@pytest.mark.parametrize("window", [1024, 7])
def test_chunks_reconstruct_documents_in_order_and_fill_sequences(
    configure, ids_of, window
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [(n, generate_text(n, 1 + n % 9 * 150)) for n in range(99, 0, -1)] + [
        (0, "x7" * 3000)
    ]
    records += make_edge_case_rows(1000) if window > 7 else []
    chunks = packing.with_checksums(
        packing.pack_documents(documents(records), window=window)
    )
    sequence_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    token_counts = {}
    for chunk in sorted(
        chunks.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        doc_key = chunk.doc_id, chunk["copy"]
        assert (chunk.offset, chunk.start) == (
            sequence_lengths[chunk.sequence_id],
            len(tokens_by_doc[doc_key]),
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids) and 0 < 4 * chunk.length == len(
            chunk.ids
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        tokens_by_doc[doc_key] += np.frombuffer(chunk.ids, "<u4").tolist()
        token_counts[doc_key] = chunk.doc_tokens
    sorted_records = sorted(records, key=lambda row: -1 if row[0] is None else row[0])
    assert [(doc_key[0], ids) for doc_key, ids in tokens_by_doc.items()] == [
        (row[0], [*ids_of(row[1]), 0]) for row in sorted_records
    ]
    assert token_counts == {doc_key: len(ids) for doc_key, ids in tokens_by_doc.items()}
    assert max(sequence_lengths.values()) <= window
    assert window < 1024 or sequence_lengths.total() > 0.97 * window * len(
        sequence_lengths
    )


def test_splits_prefer_document_and_sentence_boundaries(ids_of):
    sentence = "We walk to the old mill. "
    records = [(0, (sentence * 140).strip()), (1, (sentence * 400).strip())]
    chunks = packing.pack_documents(documents(records)).collect()
    assert [chunk.length for chunk in chunks if chunk.doc_id == 0] == [140 * 7 + 1]
    assert {np.frombuffer(chunk.ids, "<u4")[-1] for chunk in chunks} == {
        0,
        *ids_of("."),
    }


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer():
    assert packing.pack_documents(documents([])).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack_documents(
            documents([]), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
