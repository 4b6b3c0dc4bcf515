import random
import re
import textwrap

import pytest

from quadframes.llm import jobs
from quadframes.llm.license_texts import PHRASES, TEMPLATES
from quadframes.llm.licenses import scan_licenses
from tests.llm.corpus import WORDS, ZIPF, collect_by_id, documents, make_edge_case_rows
from tests.support import connect_duckdb, rows


def reference_license_matches(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for phrase_words in [phrase.encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return len(words), len(matches), min(starts), max(starts), labels


def test_phrases_match_consecutive_words():
    vocabulary = "MIT mit License LICENSE apache general public mİt licensé x9 MIT_license".split()
    rng = random.Random(0)

    def make_random_text():
        separators = rng.choices([" ", "-", ".\n", "\n\n", "\xa0"], k=40)
        return "".join(rng.choice(vocabulary) + separator for separator in separators)

    records = [(n, make_random_text()) for n in range(200)] + make_edge_case_rows(1000)
    actual = collect_by_id(scan_licenses(documents(records + records[:9])).documents)
    assert {n: row[1:6] for n, row in actual.items()} == {
        row[0]: reference_license_matches(row[1])
        for row in records
        if row[0] is not None
    }
    for row in actual.values():
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))
    assert {actual[n][6:] for n in range(1000, 1005)} == {("", 0.0)}


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_template_join_matches_brute_force(percent):
    rng = random.Random(percent)

    def sample_words(max_words):
        return rng.choices(WORDS[:30], ZIPF[:30], k=rng.randint(1, max_words))

    templates = [sample_words(15) for _ in range(25)]
    texts = [[sample_words(60) for _ in range(4)] for _ in range(60)]
    expected = [
        (
            n,
            block_index,
            template_id,
            len(set(block) & set(template)) / len(set(template)),
        )
        for n, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if 100 * len(set(block) & set(template)) >= percent * len(set(template))
    ]
    docs = documents(
        [(n, ".\n".join(map(" ".join, blocks))) for n, blocks in enumerate(texts)] * 2
    )
    scan = scan_licenses(
        docs, [("x", " ".join(words)) for words in templates], {}, percent / 100
    )
    assert sorted(rows(scan.matches.drop("label"))) == expected and expected


def test_notices_are_labelled_by_most_specific_template():
    mit_text = next(
        text for _, text in TEMPLATES if text.startswith("Permission is hereby")
    )
    license_header = textwrap.indent(
        textwrap.fill(mit_text.replace("merge", "combine"), 50), "# "
    )
    cases = {
        f"import os\n#\n{license_header}\n#\nprint()": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
        "Released under the Apache License. All rights reserved.": "apache,proprietary",
        "All of it.\nRights are\nreserved.": "",
    }
    actual = collect_by_id(scan_licenses(documents(enumerate(cases))).documents)
    assert [actual[n].labels for n in range(len(cases))] == list(cases.values())
    assert 0.9 <= actual[0].score < 1 == actual[1].score and actual[0].base_labels == ""


def test_handles_empty_input_and_rejects_invalid_templates():
    assert scan_licenses(documents([])).documents.isEmpty()
    for templates in ([], [("x", "...")]):
        with pytest.raises(ValueError, match="word"):
            scan_licenses(documents([]), templates)


def test_job_matches_reference_on_stored_documents(spark, data):
    actual = collect_by_id(jobs.scan_licenses(spark, str(data / "sf0.01")))
    records = (
        connect_duckdb(data / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert {n: row[1:6] for n, row in actual.items()} == {
        n: reference_license_matches(text) for n, text in records
    }
