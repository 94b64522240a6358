import textwrap
from pathlib import Path

import pytest

from holdercheck.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from holdercheck.llm.licenses import scan_licenses
from tests.llm.corpora import documents
from tests.support import rows

# Debian's common licenses directory, and the SPDX identifiers for the files in it that are named differently.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SPDX_IDS = {
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
}


def run_license_scan(spark, texts, **options):
    return [
        row[1:]
        for row in rows(scan_licenses(documents(spark, texts), **options).drop("text"))
    ]


def test_ignores_layout_copyright_lines_and_spelling_variants(spark):
    def perturb(text):
        text = (
            text.replace("License", "Licence")
            .replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER")
            .replace(" and ", " & ")
        )
        clauses = [
            textwrap.fill(clause, 61)
            for clause in text.replace("\n1. ", "\n(a) ").upper().splitlines()
        ]
        header = "Copyright (c) 2019-2024 A Made-Up Firm. All rights reserved.\n© 2001 Nobody\n\n"
        return textwrap.indent(header + "\r\n".join(clauses), " * ")

    assert run_license_scan(
        spark, [perturb(text) for text in LICENSE_TEXTS.values()]
    ) == [(name, [name]) for name in LICENSE_TEXTS]


def test_matches_only_full_texts_and_full_lines(spark):
    cases = {
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"): (None, []),
        LICENSE_TEXTS["MIT"] + "The Software shall be used for good.": (None, []),
        "This was never released under the MIT License.": (None, []),
        "Intro.\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.": (
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        "A story.\nCopyright 2020 Nobody. All rights reserved.": (
            None,
            [ALL_RIGHTS_RESERVED],
        ),
        "// SPDX-License-Identifier: ISC": ("ISC", ["ISC"]),
        "Copyright 2020 Nobody": (None, []),
        "": (None, []),
        None: (None, []),
    }
    assert run_license_scan(spark, list(cases)) == list(cases.values())


def test_custom_catalog_with_ties_and_blank_entries(spark):
    catalog = documents(
        spark, ["Do as you please", "do as you please!", "...", None], license="BACD"
    )
    docs = documents(
        spark,
        [(1, "DO AS\nYOU PLEASE")] * 2 + [(None, "?")],
        licenses="xxx",
        digest="ddd",
    )
    assert rows(
        scan_licenses(docs, catalog), "doc_id", "text_license", "licenses", "digest"
    ) == [
        (None, None, [], "d"),
        *[(1, "A", ["A", "B"], "d")] * 2,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no licence texts"
)
def test_identifies_common_licenses_even_when_rewrapped_with_copyright_header(spark):
    def make_variants(text):
        header = "Copyright (c) 2024 A Made-Up Firm\nAll rights reserved.\n\n"
        rewrapped = "\n\n".join(
            textwrap.fill(paragraph, 53) for paragraph in text.split("\n\n")
        )
        placeholders_filled = text.replace(
            "[yyyy] [name of copyright owner]", "2024 Nobody"
        )
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        return text, header + rewrapped, placeholders_filled, without_appendix

    files = [path for path in SYSTEM_LICENSES_DIR.iterdir() if not path.is_symlink()]
    cases = [
        (text, SPDX_IDS.get(path.name, path.name))
        for path in files
        for text in make_variants(path.read_text())
    ]
    result = run_license_scan(spark, [text for text, _ in cases])
    assert [name for name, _ in result] == [name for _, name in cases]
    assert not any(ALL_RIGHTS_RESERVED in licenses for _, licenses in result)


def test_allows_named_holders_and_ignores_all_rights_reserved_before_license_grant(
    spark,
):
    bsd = (
        "Copyright (c) 2005, Made-Up Developers.\nAll rights reserved.\n"
        + LICENSE_TEXTS["BSD-3-Clause"]
    )
    with_named_holder = bsd.replace("the copyright holder", "Made-Up, Inc.").replace(
        "THE COPYRIGHT HOLDER", "THE REGENT"
    )
    result = run_license_scan(
        spark, [with_named_holder, f"{bsd}\nThis package also bundles other software."]
    )
    assert result == [("BSD-3-Clause", ["BSD-3-Clause"]), (None, [])]
