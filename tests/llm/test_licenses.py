"""The copyright holders here are made up."""

from __future__ import annotations

import hashlib
import re
import textwrap

from equitide.llm.license_texts import APACHE_HEADER, MIT, LICENSE_TEXTS
from equitide.llm.licenses import canonical_digest, known_licenses, scan_licenses
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

BSD = LICENSE_TEXTS["BSD-3-Clause"][1]
# Each case is (text, license matching the whole text, licenses contained in the text).
CASES = [
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2021 A. Person\r\n\r\n{MIT.upper()}",
        "MIT",
        ["MIT"],
    ),
    (textwrap.indent(textwrap.fill(MIT, 21).replace('"', "”"), " * "), "MIT", ["MIT"]),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT", ["MIT"]),
    (MIT.replace("free of charge", "for a charge"), None, []),
    (f"{MIT}\nDo no harm.", None, []),
    (
        "© 1999 Some Firm\nAll rights reserved.\n"
        + re.sub(r"(?m)^\d\.", "*", BSD.replace("copyright holder", "copyright owner")),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (APACHE_HEADER.replace("http:", "https:"), "Apache-2.0", ["Apache-2.0"]),
    (f"{generate_text(1, 50_000)}\nReleased under the ISC licence!", None, ["ISC"]),
    (
        "Intro\n \nThis file is distributed under\nCC BY-SA 4.0\n\n# SPDX-License-Identifier: MIT",
        None,
        ["CC-BY-SA-4.0", "MIT"],
    ),
    ("This is not released under the MIT License.", None, []),
]


def test_only_substantive_changes_affect_license_matching(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    actual = collect_sorted_rows(
        scan_licenses(documents_df), "doc_id", "license", "licenses"
    )
    assert actual == [(n, *case[1:]) for n, case in enumerate(CASES)]


def test_each_canonical_digest_maps_to_one_license(spark):
    digest_license_pairs = set(
        collect_sorted_rows(
            known_licenses(spark).select(canonical_digest("text"), "license")
        )
    )
    assert len(digest_license_pairs) == len(dict(digest_license_pairs))


def test_handles_edge_cases_with_custom_catalogue(spark):
    license_rows = [("B", "Use it."), ("A", "use it"), ("C", None), ("D", "...")]
    catalogue_df = create_df(spark, license_rows, "license string, text string")
    rows = [
        (None, "USE IT"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "Copyright 2020 A. Person"),
    ]
    assert collect_sorted_rows(scan_licenses(create_df(spark, rows), catalogue_df)) == [
        (None, hashlib.sha256(b"useit").hexdigest(), "A", ["A", "B"]),
        *[(doc_id, None, None, []) for doc_id in (1, 2, 3)],
    ]
    assert scan_licenses(create_df(spark, []), catalogue_df).collect() == []
