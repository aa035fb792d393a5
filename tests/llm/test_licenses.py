"""The repositories, files and copyright holders here are made up for the tests."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from feedlens.llm.license_templates import TEMPLATES, Template
from feedlens.llm.licenses import detect_licenses, scan_licenses
from feedlens.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns, documents, generate_words
from tests.support import collect_sorted_rows

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
MIT = "Released under the MIT License."
GPL = "SPDX-License-Identifier: GPL-3.0"


def run_license_detection(spark, texts, **options) -> list[tuple]:
    result_df = detect_licenses(
        documents(spark, dict(enumerate(texts))), ["doc_id"], **options
    )
    return [row[1:] for row in collect_sorted_rows(result_df)]


def test_identifies_every_template_in_header_comment(spark):
    def make_source_file(notice: str) -> str:
        header = f"Copyright 2020 Velmora Mills. All rights reserved.\n{notice}"
        return "\n".join(f" * {line}" for line in header.splitlines()) + "\nimport mill"

    actual = run_license_detection(
        spark, [make_source_file(template.text) for template in TEMPLATES]
    )
    assert [name for name, _ in actual] == [template.license for template in TEMPLATES]


def test_matches_reworded_notices_and_ignores_incidental_mentions(spark):
    cases = {
        "This project is distributed under the terms of the MIT license, see below.": "MIT",
        "This library is released under the Apache License 2.0": "Apache-2.0",
        f"{' '.join(generate_words(1, 80_000))}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "She studied at MIT, and wrote of the Apache in version 2 of the book.": None,
        "Er kam mit the others; the MIT team had left.": None,
        "Licensed under the Velmora Mills License.": None,
        "": None,
        None: None,
    }
    assert [name for name, _ in run_license_detection(spark, cases)] == list(
        cases.values()
    )


def test_score_is_tf_idf_cosine_similarity(spark):
    def count_terms(text: str) -> Counter:
        words = brute_force.split_alphanumeric_words(text)
        return Counter([*words, *pairwise(words)])

    def compute_idf(term) -> float:
        return math.log(6 / (1 + sum(term in count_terms(text) for text in corpus))) + 1

    def compute_tf_idf(text: str) -> dict:
        return {
            term: (1 + math.log(n)) * compute_idf(term)
            for term, n in count_terms(text).items()
        }

    templates = [
        Template("A", "use it and share it freely", "share"),
        Template("B", "keep it", "keep"),
    ]
    texts = ["it and share it", "and so on", "use it"]
    corpus = [*texts, *(template.text for template in templates)]
    doc_vector = compute_tf_idf(texts[0])
    template_vector = compute_tf_idf(templates[0].text)
    norm_product = math.hypot(*doc_vector.values()) * math.hypot(
        *template_vector.values()
    )
    cosine = (
        sum(doc_vector[term] * template_vector[term] for term in doc_vector)
        / norm_product
    )
    assert run_license_detection(spark, texts, templates=templates)[0] == (
        "A",
        pytest.approx(cosine),
    )


def test_file_inherits_from_nearest_ancestor_with_license_file(spark):
    cases = [
        ("a", "LICENSE.txt", MIT, "MIT", "license_file", "LICENSE.txt"),
        ("a", "main.py", "x = 1", "MIT", "inherited", "LICENSE.txt"),
        ("a", "src/deep/er/license.py", None, "MIT", "inherited", "LICENSE.txt"),
        ("a", "src/own.py", f"# {GPL}", "GPL-3.0", "notice", "src/own.py"),
        ("a", "lib/COPYING", GPL, "GPL-3.0", "license_file", "lib/COPYING"),
        ("a", "/./lib//x/y.c", "", "GPL-3.0", "inherited", "lib/COPYING"),
        ("a", "library/z.c", "", "MIT", "inherited", "LICENSE.txt"),
        (
            "a",
            "odd/Licence",
            "Ask first.",
            "NOASSERTION",
            "license_file",
            "odd/Licence",
        ),
        ("a", "odd/z.c", "", "NOASSERTION", "inherited", "odd/Licence"),
        ("b", "lib/y.c", "", None, "none", None),
        ("c", "LICENSE-A", MIT, "MIT", "license_file", "LICENSE-A"),
        ("c", "LICENSE-B", GPL, "GPL-3.0", "license_file", "LICENSE-B"),
        ("c", "tied.c", "", "MIT", "inherited", "LICENSE-A"),
        ("a", None, "", None, "none", None),
        (None, "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        (None, "y.c", "", None, "none", None),
    ]
    cases = [
        (None, *cases[1]),
        (0, *cases[0]),
        *((n, *case) for n, case in enumerate(cases)),
    ]
    result_df = scan_licenses(
        add_conflicting_columns(
            create_literal_df(spark, [case[:4] for case in cases], FILES_SCHEMA)
        )
    )
    expected = [(case[0], *case[4:]) for case in cases]
    assert (
        collect_sorted_rows(result_df, "doc_id", "license", "basis", "license_path")
        == expected
    )


def test_long_copyright_holder_name_does_not_split_license(spark):
    holder = (
        "the Velmora Mills Institute for Grain Studies, Upper Tarnwick Valley Campus"
    )
    text = next(
        template.text for template in TEMPLATES if "endorse" in template.keywords
    )
    text = text.replace("the copyright holder", holder)
    code = " ".join(
        f"{word} {' '.join(generate_words(2, 20))} this list of"
        for word in generate_words(1, 50)
    )
    files = [
        (1, "a", "LICENSE", text),
        (2, "a", "x.c", ""),
        (3, "b", "y.c", f"{text}\n{code}"),
    ]
    assert collect_sorted_rows(
        scan_licenses(create_literal_df(spark, files, FILES_SCHEMA)),
        "doc_id",
        "license",
    ) == [(doc_id, "BSD-3-Clause") for doc_id in (1, 2, 3)]


def test_license_file_is_scored_on_full_text(spark):
    templates = [Template("A", "use it and copy it as you like but share", "share")]
    files = [(1, "a", "LICENSE", "Use it and copy it as you like, Tarnwick: share.")]
    assert collect_sorted_rows(
        scan_licenses(create_literal_df(spark, files, FILES_SCHEMA), templates),
        "license",
    ) == [("A",)]


def test_handles_empty_input(spark):
    assert scan_licenses(create_literal_df(spark, [], FILES_SCHEMA)).isEmpty()
