"""Test the license classifier on notices not seen in training. All notices and the names in them are synthetic."""

import random
import re

import pytest

from sightmill.llm import queries
from sightmill.llm.licenses import classify, fit_license_model, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_docs_df,
    assign_doc_ids,
    get_executed_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_records

LICENSE_NOTICES = {
    "Copyright 2020 Example Ltd. The code may be used under the MIT license, see LICENSE.txt.": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY OF THIS SOFTWARE, to deal": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Widget is open source under the Apache 2.0 License.": "Apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3, or any later version.": "GPL",
    "The library is offered under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server comes under the GNU Affero General Public License v3.": "AGPL",
    "Provided under the BSD 3-Clause license by its authors.": "BSD",
    "Photo by A. Person, shared under CC BY-SA 3.0": "CC-BY-SA",
    "Text is offered under CC BY 4.0; other terms may apply.": "CC-BY",
    "Slides: under CC BY-NC-SA 4.0": "CC-BY-NC-SA",
    "Usable under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
    "You may use it under the Mozilla Public License, version 2.0.": "MPL",
    "© 1999-2024 Example Corp. ALL RIGHTS RESERVED": "proprietary",
    "© Beispiel GmbH – alle Rechte vorbehalten": "proprietary",
    "To the extent possible, this work is dedicated to the public domain worldwide.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "Her fishing license expired under the old rules.",
    "We reserved all the seats on the right.",
    "The general public may visit version 2 of the exhibition.",
    "Licensed under the Frobnicator Community License, Version 7.",
    "Ich komme mit dem Zug.",
    "Apache helicopters flew under the bridge.",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    texts = [
        f"{' '.join(generate_words(rng, 30))} of the day\n{' '.join(generate_words(rng, 9))}"
        for _ in range(300)
    ]
    return fit_license_model(
        with_conflicting_columns(
            make_docs_df(
                spark,
                assign_doc_ids([*texts, *EDGE_CASE_TEXTS, "All rights reserved."]),
            )
        )
    )


def test_classifies_unseen_notices_by_family_and_other_texts_as_unknown(spark, model):
    rows = [
        *assign_doc_ids([*LICENSE_NOTICES, *NON_LICENSE_TEXTS]),
        (None, next(iter(LICENSE_NOTICES))),
        (0, next(iter(LICENSE_NOTICES))),
    ]
    result = scan_licenses(
        with_conflicting_columns(make_docs_df(spark, rows), "license"), model
    )
    actual = collect_dicts(result)
    expected = [(text, LICENSE_NOTICES.get(text, "unknown")) for _, text in rows]
    assert [(row["text"], row["license"]) for row in actual] == expected
    assert not re.search("Python|Pandas|MapInArrow|Exchange", get_executed_plan(result))
    assert_conflicting_columns_preserved(actual)


def test_classifies_every_paragraph_of_long_text(spark, model):
    rng = random.Random(14)
    lines = [
        "Released under the MIT License.",
        *(" ".join(generate_words(rng, 10)) for _ in range(3000)),
    ]
    lines += [f"{' '.join(generate_words(rng, 5000))} All rights reserved.", lines[0]]
    (row,) = collect_dicts(
        scan_licenses(make_docs_df(spark, [(1, "\n".join(lines))]), model)
    )
    assert row["licenses"] == ["MIT", "proprietary"]
    assert [
        (notice["paragraph"], notice["similarity"]) for notice in row["notices"]
    ] == [(0, 1), (3001, 1), (3002, 1)]


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    text = "forms binary source and in redistribution; modification without, provided conditions following met"
    (row,) = collect_dicts(
        scan_licenses(
            make_docs_df(spark, [(1, f"BSD clause {text}")]),
            model,
            min_probability=0.01,
        )
    )
    assert [(notice["family"], notice["confirmed"]) for notice in row["notices"]] == [
        ("BSD", False)
    ]
    assert (row["license"], row["licenses"]) == ("unknown", [])


def test_custom_separator_splits_wrapped_text_on_blank_lines(spark, model):
    docs = make_docs_df(spark, [(1, "Intro\n\n# All\n# rights\n# reserved.\n\ncode")])
    assert (
        scan_licenses(docs, model, separator=r"\n\s*\n").first().notices[0].paragraph
        == 1
    )


def test_probabilities_are_calibrated(spark, model):
    texts = [*LICENSE_NOTICES, *filter(None, NON_LICENSE_TEXTS)]
    actual = (
        make_docs_df(spark, assign_doc_ids(texts))
        .select("text", classify("text", model)["probability"])
        .collect()
    )
    assert (
        sum(
            (probability - (text in LICENSE_NOTICES)) ** 2
            for text, probability in actual
        )
        / len(texts)
        < 0.03
    )


def test_fits_model_on_empty_corpus(spark):
    model = fit_license_model(make_docs_df(spark, []), family_examples=60)
    assert scan_licenses(make_docs_df(spark, []), model).isEmpty()
    assert (
        scan_licenses(
            make_docs_df(spark, [(1, "Licensed under the ISC License.")]), model
        )
        .first()
        .license
        == "ISC"
    )


def test_query_detects_exactly_the_expected_licenses(spark, sample_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Lic",
        "proprietary": "rights reserved",
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, sample_dir).collect()
    } == expected
