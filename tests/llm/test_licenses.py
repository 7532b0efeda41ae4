import textwrap
from pathlib import Path

import pytest

from tallyfield.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENCES,
    standard_licenses,
)
from tallyfield.llm.licenses import canonicalise_lines, scan_licenses
from tests.llm.corpus import (
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LICENSE_TEXTS = dict(reversed(standard_licenses()))
# Location and file names of the official license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Apache-2.0": "Apache-2.0",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3-only": "GFDL-1.3",
    "GPL-2.0-only": "GPL-2",
    "GPL-3.0-only": "GPL-3",
    "LGPL-2.1-only": "LGPL-2.1",
    "LGPL-3.0-only": "LGPL-3",
    "MPL-2.0": "MPL-2.0",
}


@pytest.mark.parametrize(
    "variant, plain",
    [
        ("This  LICENCE, “as is”!", "this license as is"),
        (
            "Copyright (c) 2021 Jo Example\n© Example Ltd\n// Copyright [yyyy] [name]\nterms",
            "terms",
        ),
        (" * 1. to sub-\n * licence & use", "(a) to sublicense and use"),
        (
            "the copyright\nowner at https://example.org",
            "the copyright holder at http://example.org",
        ),
    ],
)
def test_equivalent_texts_have_same_canonical_form(variant, plain):
    assert "".join(canonicalise_lines(variant)) == "".join(canonicalise_lines(plain))


def test_detects_full_texts_passages_and_notices(spark):
    # The copyright holders are fictional.
    respelled = LICENSE_TEXTS["MIT"].replace("sublicense", "sub-licence")
    rewrapped = "\n".join(f"# {line}" for line in textwrap.wrap(respelled, 37))
    texts = [
        f"The MIT Licence (MIT)\n\nCopyright (c) 2020 Jo Example\n\n{rewrapped.upper()}",
        f"Copyright 1999 Example Ltd\nAll rights reserved.\n{LICENSE_TEXTS['BSD-3-Clause']}",
        f"{generate_text(1)}\nReleased under the MIT Licence\nLicensed under CC BY-NC 4.0.\n{generate_text(2)}",
        f"{generate_text(1)}\nAll rights reserved.",
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        "It was not released under the MIT License.\nLicensed under CC BY-NC 9.0.",
        f"{generate_text(3, 70_000)}\n/* SPDX-License-Identifier: GPL-2.0-or-later */",
    ]
    findings = {
        row.doc_id: row
        for row in scan_licenses(
            make_documents_df(spark, [*map(document, range(7), texts)])
        ).collect()
    }
    assert [
        (findings[n].whole_text_license, findings[n].licenses) for n in range(7)
    ] == [
        ("MIT", ["MIT"]),
        ("BSD-3-Clause", ["BSD-3-Clause"]),
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, [ALL_RIGHTS_RESERVED]),
        (None, []),
        (None, []),
        (None, ["GPL-2.0-or-later"]),
    ]
    assert [tuple(match) for match in findings[2].matches] == [
        (5, 5, "MIT"),
        (6, 6, "CC-BY-NC-4.0"),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the system's copies of the licences"
)
def test_detects_long_licenses_in_full_without_appendix_and_embedded(spark):
    texts = {
        spdx_id: (SYSTEM_LICENSES_DIR / file_name).read_text()
        for spdx_id, file_name in FILE_NAMES.items()
    }
    rows = [
        (spdx_id, text.upper().replace("LICENSE ", "licence "))
        for spdx_id, text in texts.items()
    ]
    rows += [
        (spdx_id, "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]))
        for spdx_id, text in texts.items()
    ]
    # The copyright holder is fictional.
    apache_text = texts["Apache-2.0"].replace(
        "[yyyy] [name of copyright owner]", "2020 Example Ltd"
    )
    other_rows = [
        ("quoted", f"{generate_text(1)}\n{apache_text}\n{generate_text(2)}"),
        ("edited", texts["CC0-1.0"].replace("not ", "nor ")),
    ]
    findings = scan_licenses(
        spark.createDataFrame(rows + other_rows, "doc_id string, text string")
    ).collect()

    full_matches = [row for row in findings if row.doc_id in texts]
    assert all(
        (row.whole_text_license, row.licenses) == (row.doc_id, [row.doc_id])
        for row in full_matches
    )
    assert {row.digest for row in full_matches} == {
        entry.digest for entry in LONG_LICENCES
    }
    other_findings = {
        row.doc_id: (row.whole_text_license, row.licenses)
        for row in findings
        if row not in full_matches
    }
    assert other_findings == {"quoted": (None, ["Apache-2.0"]), "edited": (None, [])}


def test_each_canonical_text_maps_to_one_license():
    canonical = {
        (spdx_id, "".join(canonicalise_lines(text)))
        for spdx_id, text in standard_licenses()
    }
    assert len({text for _, text in canonical}) == len(canonical)


def test_handles_edge_case_rows_and_conflicting_columns_with_custom_catalogue(spark):
    documents = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    findings = scan_licenses(
        documents, [("B", generate_text(9)), ("A", generate_text(9).upper())]
    ).collect()
    assert len(findings) == len({row[:2] for row in make_edge_case_documents()})
    matched = [
        (row.doc_id, row.whole_text_license, row.licenses)
        for row in findings
        if row.licenses
    ]
    assert sorted(matched, key=str) == [(9, "A", ["A", "B"]), (None, "A", ["A", "B"])]
    assert scan_licenses(documents, []).filter("size(licenses) = 0").count() == len(
        findings
    )
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(documents, [("Blank", "Copyright 2020")])
