import random

import pytest

from quadframes.llm import fingerprints
from quadframes.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_column, make_df, rows

PAIRS_SCHEMA = "a string, b string"


def reference_fingerprint(data):
    """Compute the expected fingerprint with a linear search over block sizes."""
    hashes = fingerprints._rolling_hashes(data).tolist()

    def compute_signature(block_size):
        seen, chars, chunk_hash = set(), [], 0
        for position, value in enumerate(hashes, 1):
            chunk_hash += value
            if position == len(hashes) or (
                value < 2**64 // block_size and value not in seen
            ):
                chars.append(fingerprints._BASE64_ALPHABET[chunk_hash % 64])
                chunk_hash = 0
            seen.add(value)
        return bytes(chars).decode()

    block_size = next(
        2**level for level in range(64) if len(compute_signature(2**level)) <= 64
    )
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def test_fingerprints_match_reference():
    texts = [generate_text(n, n * n) for n in range(1, 30)] + [
        "a",
        "é😀",
        "a" * 5000,
        generate_text(0, 50) * 90,
    ]
    actual = dict(
        rows(documents(enumerate(texts)).select("doc_id", fingerprint("text")))
    )
    assert actual == {
        n: reference_fingerprint(text.encode()) for n, text in enumerate(texts)
    }


def test_edge_case_rows_get_bounded_length_fingerprints():
    actual = rows(
        documents(make_edge_case_rows(0)).select("doc_id", fingerprint("text"))
    )
    assert len(actual) == 7 and len(set(actual)) == 6
    assert (
        dict(actual)[0] == dict(actual)[1] == "1::"
        and max(len(row[1]) for row in actual) < 140
    )
    assert documents([]).select(fingerprint("text")).isEmpty()


def test_similarity_is_one_minus_normalized_edit_distance():
    rng = random.Random(0)
    pairs = [
        ["SAME" + "".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in "ab"]
        for _ in range(700)
    ]
    pairs_df = make_df(
        PAIRS_SCHEMA, [(f"4:x:{a}", f"8:{b}:y") for a, b in pairs]
    ).coalesce(1)
    expected = [2 * lcs_length(a, b) / len(a + b) for a, b in pairs]
    assert collect_column(pairs_df, fingerprint_similarity("a", "b")) == pytest.approx(
        expected
    )


def test_similarity_edge_cases():
    cases = {
        ("1::", "1::"): 1,
        ("1::", "1:a:a"): 0,
        ("2:abcd:ab", "8:abcd:ab"): 0,
        ("2:a1b2c3d4e5:x", "2:a6b7c8d9e0:y"): 0,
        (None, "1::"): None,
    }
    assert collect_column(
        make_df(PAIRS_SCHEMA, cases), fingerprint_similarity("a", "b")
    ) == list(cases.values())


def test_similarity_reflects_edit_size_regardless_of_position():
    text = generate_text(1, 20_000)
    other_text = generate_text(2, 20_000)
    midpoint = len(text) // 2
    variants = [
        text,
        "A new start. " + text,
        text[:midpoint] + other_text[midpoint:],
        other_text,
    ]
    pairs_df = make_df(PAIRS_SCHEMA, [(text, variant) for variant in variants])
    identical, shifted, half_replaced, unrelated = collect_column(
        pairs_df, fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.25 < half_replaced < 0.8
        and unrelated == 0
    )
