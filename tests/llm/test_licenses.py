import re
import textwrap
from pathlib import Path

import pytest

from leadflow.llm import license_texts, queries
from leadflow.llm.licenses import builtin_catalogue, scan_licenses
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import documents, prose, stored, with_conflicting_columns

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

# Location of the standard license texts on Debian-based systems, and each file's SPDX identifier.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_IDS = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}
requires_system_licenses = pytest.mark.skipif(
    not all((SYSTEM_LICENSES_DIR / name).exists() for name in SYSTEM_LICENSE_IDS),
    reason="no published texts here",
)


def rewrap_paragraphs(text: str, width: int) -> str:
    """Rewrap each paragraph to ``width``, except those containing a copyright line."""
    return "\n\n".join(
        (
            paragraph
            if re.search(r"(?im)^\W*copyright [(\[]", paragraph)
            else textwrap.fill(
                " ".join(paragraph.split()), width, break_long_words=False
            )
        )
        for paragraph in re.split(r"\n\s*\n", text)
    )


def test_detects_all_sample_notices_without_false_positives(spark, corpus_dir):
    expected = [
        (
            doc["doc_id"],
            ",".join(
                sorted(
                    {
                        NOTICES[line]
                        for line in (doc["text"] or "").split("\n")
                        if line in NOTICES
                    }
                )
            ),
        )
        for doc in stored(corpus_dir, "documents")
    ]
    scanned_df = queries.document_licenses(spark, corpus_dir)
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "Arrow" not in get_physical_plan(scanned_df)
    assert rows(scanned_df, "doc_id", "licenses") == sorted(expected)


def test_matching_ignores_layout_spelling_and_copyright_lines_but_not_wording(
    spark, long_text
):
    # The copyright holders are fictional.
    mit = license_texts.MIT
    bsd = license_texts.BSD_3_CLAUSE
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
    )
    bulleted = bsd.replace("1. ", " * ").replace("2. ", " (b) ").replace("3. ", " - ")
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{mit}", "MIT", "text"),
        (
            "© Bo Sample\r\n"
            + textwrap.fill(respelled.upper(), 31).replace("\n", "\r\n"),
            "MIT",
            "text",
        ),
        (
            f"Copyright 1999 Acme. All rights reserved.\n{bulleted}",
            "BSD-3-Clause",
            "text",
        ),
        (
            f"(c) 2004 Acme\nAll rights reserved.\n\n{license_texts.BSD_2_CLAUSE}",
            "BSD-2-Clause",
            "text",
        ),
        (
            textwrap.indent(license_texts.MPL_NOTICE, "// ") + "\n//\nint main() {}",
            "MPL-2.0",
            "paragraph",
        ),
        (f"{long_text}\n# SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1", "line"),
        (
            f"{prose(1)}\nCopyright 2020 Acme. Licenced under the ISC licence",
            "ISC",
            "line",
        ),
        (mit.replace("free of charge", "for a fee"), None, None),
        ("This is not released under the MIT License.", None, None),
    ]
    actual = rows(
        scan_licenses(documents(spark, enumerate(text for text, *_ in cases))),
        "doc_id",
        "license",
        "scope",
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


@requires_system_licenses
def test_system_licenses_match_as_full_text_with_or_without_appendix(spark):
    records = []
    for name, license_id in SYSTEM_LICENSE_IDS.items():
        terms, end_marker, appendix = (
            (SYSTEM_LICENSES_DIR / name)
            .read_text()
            .partition("END OF TERMS AND CONDITIONS")
        )
        commented = textwrap.indent(terms.replace("License", "LICENCE"), "# ").replace(
            "\n", "\r\n"
        )
        records += [
            (license_id, text)
            for text in (
                terms + end_marker + appendix,
                terms + end_marker,
                terms,
                commented,
            )
        ]
    scanned_df = scan_licenses(
        spark.createDataFrame(records, "doc_id string, text string")
    )
    assert rows(scanned_df, "doc_id", "licenses", "scope") == sorted(
        (name, name, "text") for name, _ in records
    )


@requires_system_licenses
def test_system_licenses_match_at_any_line_width(spark):
    records = [
        (license_id, rewrap_paragraphs((SYSTEM_LICENSES_DIR / name).read_text(), width))
        for name, license_id in SYSTEM_LICENSE_IDS.items()
        for width in (1, 23, 40, 57, 72, 100, 10_000)
    ]
    scanned_df = scan_licenses(
        spark.createDataFrame(records, "doc_id string, text string")
    )
    assert rows(scanned_df, "doc_id", "licenses", "scope") == sorted(
        (name, name, "text") for name, _ in records
    )


def test_normalization_strips_list_markers_and_copyright_lines_but_keeps_versions(
    spark,
):
    # The copyright holders are fictional.
    cases = [
        (" ".join(license_texts.BSD_3_CLAUSE.split()), "BSD-3-Clause", "text"),
        ("\n".join(license_texts.BSD_2_CLAUSE.split()), "BSD-2-Clause", "text"),
        ("1. Released under the MIT License.", "MIT", "text"),
        (
            f"Copyright 2019 Acme,\nCopyright 2020 Bo Sample\n{license_texts.MIT}",
            "MIT",
            "text",
        ),
        (
            "A widget,\nCopyright 2020 Acme. Released under the MIT License.",
            "MIT",
            "line",
        ),
        ("Terms\n1. Released under the MIT License.", "MIT", "line"),
        (
            "This work is licensed under the GNU General Public License, version\n3. ",
            "GPL-3.0",
            "text",
        ),
        (f"Licensed under the GPL v. 2.\n{prose(1)}", "GPL-2.0", "line"),
        (f"Licensed under the LGPL 2.1.\n{prose(1)}", "LGPL-2.1", "line"),
    ]
    actual = rows(
        scan_licenses(documents(spark, enumerate(text for text, *_ in cases))),
        "doc_id",
        "license",
        "scope",
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_matching_allows_named_copyright_holder_but_rejects_extra_clauses(spark):
    # The copyright holder is fictional.
    bsd_with_holder = (
        license_texts.BSD_3_CLAUSE.replace(
            "the copyright holder", "Example Widgets,\nInc."
        )
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE WIDGETS")
        .replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "EXAMPLE WIDGETS")
    )
    texts = [
        f"Copyright (c) 2009 Example Widgets\nAll rights reserved.\n\n{bsd_with_holder}",
        f"{prose(1)}\n\n{bsd_with_holder}",
        license_texts.BSD_2_CLAUSE.replace(
            "THIS SOFTWARE IS", "3. It may not be sold.\n\nTHIS SOFTWARE IS"
        ),
    ]
    assert rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "category", "scope"
    ) == [
        (0, "permissive", "text"),
        (1, "permissive", "paragraph"),
        (2, None, None),
    ]


def test_all_rights_reserved_is_overridden_by_full_license_but_not_by_notice(spark):
    texts = [
        f"All rights reserved.\n\n{grant}\n\n{prose(1)}"
        for grant in (license_texts.BSD_3_CLAUSE, "License: MIT")
    ]
    assert rows(
        scan_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "license",
        "licenses",
    ) == [
        (0, "BSD-3-Clause", "BSD-3-Clause,LicenseRef-All-Rights-Reserved"),
        (1, "LicenseRef-All-Rights-Reserved", "LicenseRef-All-Rights-Reserved,MIT"),
    ]


def test_selects_most_restrictive_license_and_preserves_all_rows(spark):
    multi_license = "Released under the MIT License.\ntext\nLicensed under CC BY-NC 4.0.\nLicense: MIT"
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, multi_license), (1, multi_license), (1, ""), (None, None)]
        )
    )
    assert rows(scan_licenses(docs_df), "doc_id", "category", "licenses") == [
        (None, None, ""),
        (1, None, ""),
        *[(1, "non_commercial", "CC-BY-NC-4.0,MIT")] * 2,
    ]


def test_each_catalogue_text_matches_its_own_license(spark):
    scanned_df = scan_licenses(
        builtin_catalogue(spark).filter("text IS NOT NULL"), id_col="license"
    )
    assert rows(scanned_df.filter("doc_id != licenses OR scope != 'text'")) == []


def test_supports_custom_catalogue(spark):
    catalogue_df = spark.sql(
        "VALUES ('House', 'internal', 'For staff only.'), ('Blank', null, null) AS t(license, category, text)"
    )
    docs_df = documents(spark, [(1, "FOR STAFF\nONLY"), (2, "")])
    assert rows(scan_licenses(docs_df, catalogue_df), "doc_id", "license") == [
        (1, "House"),
        (2, None),
    ]
    assert rows(scan_licenses(docs_df.limit(0), catalogue_df)) == []
    digests_df = scan_licenses(docs_df, catalogue_df).selectExpr(
        "'Seen' AS license", "category", "canonical_sha256 AS digest"
    )
    assert rows(scan_licenses(docs_df, digests_df), "doc_id", "license") == [
        (1, "Seen"),
        (2, None),
    ]
