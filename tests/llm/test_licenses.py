from __future__ import annotations

import textwrap
from importlib.resources import files

from stagewright.llm import jobs
from stagewright.llm.license_texts import RIGHTS_RESERVED, TEXTS, iter_license_texts
from stagewright.llm.licenses import known_licenses, read_catalogue, scan_licenses
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_rows_equal, get_data_folder

MIT, BSD, ZLIB = (TEXTS[name][0] for name in ("MIT", "BSD-3-Clause", "Zlib"))


def scan(frame, texts: list[str], catalogue_df=None) -> list[tuple]:
    documents_df = frame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    return [
        row[1:]
        for row in scan_licenses(documents_df, catalogue_df).orderBy("doc_id").collect()
    ]


def test_each_catalogue_text_matches_only_its_own_license(frame):
    entries = list(iter_license_texts())
    expected = [([license_id], category, True) for license_id, category, _ in entries]
    assert scan(frame, [text for _, _, text in entries]) == expected


def test_ignores_formatting_spelling_and_copyright_lines(frame, no_broadcast):
    # The copyright holders are fictional.
    variants = {
        f"MIT Licence\r\n\r\nCopyright (c) 2021 Ada Example\r\n{MIT.upper()}": "MIT",
        f"# © Example Ltd\n{textwrap.indent(textwrap.fill(MIT, 31), '# ')}": "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "): "MIT",
        f"Copyright 1999 Example\nAll rights reserved.\n\n{BSD}": "BSD-3-Clause",
        f"/* Copyright (C) Example. All rights reserved.\n{BSD} */": "BSD-3-Clause",
        BSD.replace("1.", " * ")
        .replace("2.", "(b)")
        .replace("HOLDER", "OWNER"): "BSD-3-Clause",
        ZLIB.replace("acknowledgment", "acknowledgement"): "Zlib",
    }
    expected = [([name], "permissive", True) for name in variants.values()]
    assert scan(frame, list(variants)) == expected


def test_default_catalogue_matches_full_text_of_long_licenses(frame):
    categories = {"Apache-2.0": "permissive", "CC0-1.0": "public_domain"}
    categories |= dict.fromkeys(
        ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"], "copyleft"
    )
    expected = {}
    for name, category in categories.items():
        text = (
            files("stagewright.llm")
            .joinpath("full_licenses", f"{name}.txt")
            .read_text("utf-8")
        )
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for variant in (
            text,
            terms,
            textwrap.indent(text.upper(), "# ").replace("\n", "\r\n"),
        ):
            expected[variant] = ([name], category, True)
        # The modified terms are synthetic test data.
        expected[text.replace(" not ", " ")] = ([], None, False)
    assert scan(frame, list(expected)) == list(expected.values())


def test_modified_terms_and_incidental_mentions_do_not_match(frame):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT}\nThe Software shall be used for good.",
        MIT[:-200],
        "It was never released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "copyright notice\nCopyright 2020 Example",
    ]
    assert scan(frame, texts) == [([], None, False)] * len(texts)


def test_detects_notices_anywhere_and_selects_most_restrictive_category(frame):
    texts = [
        f"{random_text(1, 200_000)}\n// SPDX-License-Identifier: GPL-2.0-or-later\nmore",
        "Released under the MIT licence\nx\nThis work is licensed under CC BY-NC 4.0.",
        "Copyright 2020 Example. All rights reserved.\nx\nLicensed under the MIT License.",
        "x\n© 2020 Example. All rights reserved.",
    ]
    assert scan(frame, texts) == [
        (["GPL-2.0"], "copyleft", False),
        (["CC-BY-NC-4.0", "MIT"], "noncommercial", False),
        (["MIT"], "permissive", False),
        ([RIGHTS_RESERVED], "proprietary", False),
    ]


def test_supports_custom_catalogue(frame):
    entries = [
        ("House-1", "internal", "Staff only."),
        ("Open-1", "permissive", "Use it!"),
    ]
    entries += [(None, "internal", "Use it"), ("Blank-1", None, None), entries[0]]
    catalogue_df = frame(entries, "license string, category string, text string")
    actual = scan(frame, ["use it\nSTAFF ONLY", MIT, ""], catalogue_df)
    assert actual == [
        (["House-1", "Open-1"], "internal", False),
        *[([], None, False)] * 2,
    ]


def test_reads_catalogue_from_license_directory(spark, frame, tmp_path):
    # The license texts are synthetic test data.
    filenames = ["GPL-3.0-or-later.txt", "House 1+.txt", "Other-2.0"]
    texts = [
        "\n".join(random_text(1000 * n + line, 12) for line in range(600))
        for n in range(3)
    ]
    for filename, text in zip(filenames, texts):
        (tmp_path / filename).write_text(f"Copyright (C) 2007 Example\n\n{text}\n")
    catalogue_df = read_catalogue(spark, str(tmp_path), {"House 1+": "proprietary"})
    rewrapped = [textwrap.fill(text.upper(), 50) for text in texts]
    assert scan(
        frame, [*rewrapped, MIT], catalogue_df.union(known_licenses(spark))
    ) == [
        (["GPL-3.0-or-later"], "copyleft", True),
        (["House 1+"], "proprietary", True),
        (["Other-2.0"], "unreviewed", True),
        (["MIT"], "permissive", True),
    ]


def test_handles_edge_case_rows_and_empty_input(frame):
    documents_df = frame([*EDGE_CASE_ROWS, (903, MIT)], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS lines", "2 AS digest"
    )
    expected = [(doc_id, [], None, False) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        scan_licenses(documents_df), [*expected, (903, ["MIT"], "permissive", True)]
    )
    assert scan(frame, []) == []


def test_job_detects_notices_in_sample_data(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            [name for notice, name in notices.items() if notice in text.split("\n")],
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01")
    ]
    assert any(names for _, names in expected)
    result_df = jobs.license_scan(spark, get_data_folder("sf0.01"))
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
