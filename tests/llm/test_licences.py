"""Tests for licence detection on wordings not seen in training. All notices are synthetic test data."""

from random import Random

import pyarrow as pa
import pytest

from gatehouse.llm.licence_templates import TEMPLATES
from gatehouse.llm.licences import (
    fit_licence_model,
    find_licence_notices,
    scan_licences,
)
from tests.llm.support import documents, random_prose
from tests.support import rows_of

UNSEEN_LICENCE_NOTICES = {
    "# Licensed under the Apache\n# License, Version 2.0 (the 'License');\n# see NOTICE.": "Apache",
    "THIS PROJECT IS RELEASED UNDER THE MIT LICENCE": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Our tool is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photos licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "This page is licensed under a Creative Commons Attribution-ShareAlike 4.0 International licence.": "CC-BY-SA",
    "© 2024 Example Ltd - all rights reserved": "proprietary",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Licensed under the Mozilla Public License, version 1.1.": "MPL",
    "Licensed under CC BY 2.5.": "CC-BY",
    "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
    "All text is available under the terms of the GNU Free Documentation License.": "GFDL",
    "The plug-in is licensed under the Eclipse Public License 1.0.": "EPL",
    "Distributed under the ISC license.": "ISC",
}

# Licences outside the supported families, phrased the same way as the templates.
UNSUPPORTED_LICENCE_NOTICES = [
    "Licensed under the Common Public License, version 2.0.",
    "Licensed under the Artistic License, Version 2.0",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Licensed under the Server Side Public License, version 1.",
    "Released under the Boost 1.0 license.",
    "Released under the zlib License.",
    "SPDX-License-Identifier: Artistic-2.0",
    "SPDX-License-Identifier: OSL-3.0",
]

NON_LICENCE_TEXTS = [
    "My driving license expired last May.",
    "The general public has rights, and all of them matter.",
    "An Apache helicopter, version 2, flew under the bridge.",
    "She was released from hospital and went back to MIT.",
]


@pytest.fixture(scope="module")
def docs(spark):
    random = Random(1)
    lines = [*UNSEEN_LICENCE_NOTICES, *NON_LICENCE_TEXTS, *[""] * 200]
    return documents(
        spark,
        [
            f"{random_prose(random, 12)}\n{line}\n\n{random_prose(random, 12)}"
            for line in lines
        ],
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_licence_model(docs)


def test_classifies_unseen_notices_by_family_and_other_text_as_unknown(docs, model):
    expected = [
        *UNSEEN_LICENCE_NOTICES.values(),
        *["unknown"] * (len(NON_LICENCE_TEXTS) + 200),
    ]
    assert rows_of(scan_licences(docs, model), "doc_id", "licence") == list(
        enumerate(expected)
    )


def test_classifies_templates_and_plain_prose_with_high_confidence(model):
    for family, texts in (
        TEMPLATES | {"unknown": [random_prose(Random(seed), 3) for seed in range(100)]}
    ).items():
        predictions = model.classify(pa.array(texts)).to_pylist()
        assert {
            (prediction["family"], prediction["similarity"])
            for prediction in predictions
        } == {(family, family != "unknown")}
        assert min(prediction["probability"] for prediction in predictions) > 0.8


def test_prediction_with_low_template_similarity_is_reported_as_unconfirmed(
    spark, model
):
    docs = documents(
        spark,
        [
            "Intro.\nGNU Affero General Public.\nAll rights reserved.\nLicensed under CC BY-ND 4.0."
        ],
    )
    expected_notices = [
        (1, "AGPL", False),
        (2, "proprietary", True),
        (3, "CC-BY-ND", True),
    ]
    assert (
        rows_of(find_licence_notices(docs, model), "position", "family", "confirmed")
        == expected_notices
    )
    summary = rows_of(
        scan_licences(docs, model), "families", "n_confirmed", "n_unconfirmed"
    )
    assert summary == [(["CC-BY-ND", "proprietary"], 2, 1)]


def test_unsupported_licence_is_not_confirmed_by_shared_boilerplate(spark, model):
    assert (
        rows_of(
            find_licence_notices(
                documents(spark, UNSUPPORTED_LICENCE_NOTICES), model
            ).where("confirmed"),
            "paragraph",
            "family",
        )
        == []
    )


def test_detects_notice_at_end_of_long_document(spark, model):
    docs = documents(
        spark, [random_prose(Random(3), 20_000) + "\nReleased under the MIT License."]
    )
    assert rows_of(scan_licences(docs, model), "licence") == [("MIT",)]


def test_fit_and_scan_handle_edge_case_and_empty_input(odd_docs, no_docs):
    doc_ids = rows_of(odd_docs.select("doc_id").distinct())
    licences_df = scan_licences(odd_docs, fit_licence_model(no_docs))
    assert rows_of(licences_df) == [
        (doc_id, "unknown", None, [], 0, 0) for (doc_id,) in doc_ids
    ]
    assert scan_licences(no_docs, fit_licence_model(odd_docs)).count() == 0
