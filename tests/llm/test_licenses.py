"""Test license detection on synthetic notices that are not among the templates."""

import numpy as np
import pytest

from erapanel.llm import licenses
from erapanel.llm.softmax_regression import SoftmaxModel, SparseRows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text, texts_by_id

UNSEEN_NOTICES = {
    "Copyright 2031 Nobody Ltd. All rights reserved.": "Proprietary",
    "This little tool is released under the MIT licence, so enjoy.": "MIT",
    "# LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache",
    "Our code is distributed under the\nterms of the GNU General Public License, version 3": "GPL",
    "The parser is available under the GNU Lesser General Public License.": "LGPL",
    "Photos: licensed under CC BY-SA 4.0 by their authors.": "CC-BY-SA",
    "Text licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "These maps are released under CC BY 4.0!": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "He lost his fishing license last year.": "unknown",
    "An Apache helicopter flew over MIT.": "unknown",
    "Licensed under the Moonbeam License.": "unknown",
    "We reserved a table and read about civil rights.": "unknown",
}
MULTI_LICENSE_TEXT = (
    f"All rights reserved.\n{random_text(60_000, 0)}\n\nReleased under the MIT License."
)
ROWS = [
    *(
        (n, f"{random_text(30, n)}.\n{line}\nMore {random_text(9, -n)}")
        for n, line in enumerate(UNSEEN_NOTICES)
    ),
    (50, MULTI_LICENSE_TEXT),
    *((n, random_text(40, n)) for n in range(100, 200)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    return licenses.train_license_model(
        licenses.build_training_examples(
            create_corpus_df(spark, ROWS[len(UNSEEN_NOTICES) + 1 :])
        )
    )


@pytest.fixture(scope="module")
def found(spark, model) -> dict:
    rows = licenses.scan_licenses(create_corpus_df(spark, ROWS), model).collect()
    assert sorted(row.doc_id for row in rows) == list(texts_by_id(ROWS))
    return {row.doc_id: row for row in rows}


def test_classifies_unseen_notices_without_false_positives(found):
    assert {
        line: found[n].license for n, line in enumerate(UNSEEN_NOTICES)
    } == UNSEEN_NOTICES
    assert found[0].paragraph_no == 1 and found[0].similarity == 1.0


def test_detects_line_wrapped_notices_with_comment_prefixes(spark, model):
    wrapped_notices = {
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:": [
            "BSD"
        ],
        "The parser is available under the GNU Lesser\nGeneral Public License.": [
            "LGPL"
        ],
        "All rights reserved\nReleased under the MIT\nLicense.": ["MIT", "Proprietary"],
    }
    cases = [
        (prefix + notice.replace("\n", f"\n{prefix}"), families)
        for prefix in ("", "# ", " * ", "// ", "-- ", ";; ")
        for notice, families in wrapped_notices.items()
    ]
    docs_df = create_corpus_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    rows = licenses.scan_licenses(docs_df, model).orderBy("doc_id").collect()
    assert [(cases[row.doc_id][0], row.families) for row in rows] == cases


def test_detects_notices_at_both_ends_of_long_text(found):
    assert found[50].families == ["MIT", "Proprietary"]


def test_random_and_edge_case_texts_have_no_license(found):
    for doc_id, row in found.items():
        if not 0 <= doc_id <= 50:
            assert row[1:] == ("unknown", None, None, None, [], 0)


def test_paragraph_without_features_is_classified_as_unknown(model):
    assert model.families[model.classifier.bias.argmax()] == licenses.UNKNOWN


def test_predicted_family_requires_template_match(spark, model):
    docs_df = create_corpus_df(spark, [(1, "GNU Affero General")])
    assert licenses.classify_paragraphs(docs_df, model).first().family == "AGPL"
    row = licenses.scan_licenses(docs_df, model).first()
    assert (row.license, row.n_unconfirmed) == ("unknown", 1)


def test_calibration_corrects_overconfident_model():
    features = SparseRows.of([[0]] * 500 + [[1]] * 500)
    labels = np.repeat([0, 1, 0, 1], [400, 100, 100, 400])
    logits = (
        SoftmaxModel(4 * np.eye(2), np.zeros(2))
        .calibrated(features, labels)
        .logits(features)
    )
    assert 1 / (1 + np.exp(logits[1, 0] - logits[0, 0])) == pytest.approx(0.8, abs=0.03)


def test_empty_corpus_trains_model_and_returns_no_rows(spark):
    empty_df = create_corpus_df(spark, [])
    model = licenses.train_license_model(
        licenses.build_training_examples(empty_df, variants=2)
    )
    assert licenses.scan_licenses(empty_df, model).collect() == []
