import random
import re
from collections import Counter
from itertools import combinations

import pytest

from ledgertide.llm.license_notices import PHRASES, TEMPLATES
from ledgertide.llm.licenses import block_stride, scan_licenses
from ledgertide.llm.queries import license_labels
from ledgertide.llm.tables import read_table
from tests.llm.support import documents, generate_prose, with_clashing_columns


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def expected_phrase_positions(doc_id, text, *_):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def is_coherent(template, block, sentence_ids, percent):
    template_words = list(dict.fromkeys(tokenize_words(template)))
    for subset in combinations(
        template_words, -(-percent * len(template_words) // 100)
    ):
        remaining, word_sentence_pairs = iter(block), set(
            zip(block, sentence_ids, strict=True)
        )
        if all(word in remaining for word in subset) or any(
            all((w, s) in word_sentence_pairs for w in subset) for s in sentence_ids
        ):
            return True
    return False


def expected_template_matches(rows, templates, percent):
    for (doc_id, text), template in (
        (row, template) for row in rows for template in templates
    ):
        template_words = set(tokenize_words(template))
        stride = block_stride(len(tokenize_words(template)))
        words = tokenize_words(text)
        sentence_ids = [
            index
            for index, sentence in enumerate(re.split(r"[.!?]\s", text))
            for _ in tokenize_words(sentence)
        ]
        for start in range(0, max(1, len(words) - stride), stride):
            block = words[start : start + 2 * stride]
            block_sentence_ids = sentence_ids[start : start + 2 * stride]
            overlap = len(template_words & set(block))
            if 100 * overlap >= percent * len(template_words) and (
                stride > 8 or is_coherent(template, block, block_sentence_ids, percent)
            ):
                yield doc_id, start, len(block), template, templates[
                    template
                ], overlap / len(template_words)


def test_sample_labels_match_licenses_named_in_text(spark, sample_dir):
    docs = sorted(read_table(spark, sample_dir, "documents").collect())
    scanned = sorted(license_labels(spark, sample_dir).collect())
    assert [row[:6] for row in scanned] == [
        expected_phrase_positions(*doc) for doc in docs
    ]
    for label, name in {
        "mit": "MIT License",
        "apache-2.0": "Apache License",
        "cc-by-nc": "CC BY-NC",
    }.items():
        assert [label in row.labels.split(",") for row in scanned] == [
            name in doc.text for doc in docs
        ]
    assert all((row.score == 0) == (row.labels == "") for row in scanned)


@pytest.mark.parametrize("stops", [[], [". ", "?\n", "! "]])
@pytest.mark.parametrize("percent", [55, 80, 100])
def test_template_join_matches_brute_force(either_spark, percent, stops):
    rng = random.Random(percent)
    separators = [*" " * 20, ",", "\n", *stops]

    def generate_text(n_words):
        return "".join(
            f"w{int(rng.expovariate(0.15))}" + rng.choice(separators)
            for _ in range(n_words)
        )

    templates = {generate_text(n_words): "x" for n_words in (1, 3, 5, 8, 9, 12, 20, 40)}
    rows = [
        (
            n,
            f"{generate_text(n)} {rng.choice(list(templates))} {generate_text(n % 7 * 30)}",
        )
        for n in range(60)
    ]
    matches = scan_licenses(
        documents(either_spark, rows), templates, percent=percent
    ).matches.collect()
    assert (
        sorted(map(tuple, matches))
        == sorted(expected_template_matches(rows, templates, percent))
        != []
    )


def test_detects_notices_regardless_of_line_wrapping(spark):
    # Text from standard license notices, with synthetic line breaks and leading words.
    notices = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "mpl-2.0",
        "modify it under the terms of the GNU Lesser General Public License as published by": "gpl,lgpl",
        "Apache License, Version 2.0": "apache-2.0",
        "the 3-Clause BSD License": "bsd",
    }
    expected_labels = {
        f"{'word ' * index}{notice[: space.start()]}\n * {notice[space.end() :]}": label
        for notice, label in notices.items()
        for index, space in enumerate(re.finditer(" ", notice))
    }
    rows = list(enumerate(expected_labels))
    scan = scan_licenses(documents(spark, rows))
    assert [
        row.doc_id
        for row in scan.documents.collect()
        if row.labels != expected_labels[rows[row.doc_id][1]]
    ] == []
    assert sorted(map(tuple, scan.matches.collect())) == sorted(
        expected_template_matches(rows, TEMPLATES, 90)
    )


def test_labels_edge_case_documents(spark):
    # A standard license notice, line-wrapped and modified for this test.
    modified_notice = (
        "# Permission is hereby granted, free of charge, to any person\n# receiving a copy of this software and\n"
        "# associated documentation files, to deal in the Software without restriction"
    )
    expected_labels = {
        None: "",
        "": "",
        "by cc, public general license, ccby, cc\u00a0by, ALL RIGHTſ RESERVED": "",
        "CC-BY cc_by\nAll\nRights\nReserved": "cc-by,reserved",
        "GNU Lesser General Public License; CC BY-NC-SA": "cc-by,cc-by-nc,cc-by-sa,gpl,lgpl",
        "Komm mit.\nLicensed under the Apache License, Version 2.0.": "apache-2.0",
        f"{generate_prose(1, 100_000)}\n{modified_notice}": "mit",
    }
    rows = [*enumerate(expected_labels), (None, ""), (1, "")]
    scanned = scan_licenses(
        with_clashing_columns(documents(spark, rows))
    ).documents.collect()
    assert Counter(row[:7] for row in scanned) == Counter(
        (*expected_phrase_positions(*row), expected_labels[row[1]]) for row in rows
    )
    assert 0.9 <= next(row.score for row in scanned if row.labels == "mit") < 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).documents.collect() == []
