import re
import textwrap
from functools import reduce
from itertools import accumulate
from pathlib import Path

import pytest

from quillwort.llm import jobs, licence_texts
from quillwort.llm.licence_texts import BSD_3_CLAUSE, MIT, MPL_HEADER
from quillwort.llm.licences import (
    EQUIVALENT_SPELLINGS,
    compute_licence_digests,
    scan_licences,
)
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import assert_native_plan, documents, add_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, query_duckdb, tuples

# Location of the standard licence texts on Debian-based systems, and each file's SPDX identifier.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
LICENCE_IDS_BY_FILE = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def iter_licence_variants():
    for file, licence in LICENCE_IDS_BY_FILE.items():
        full_text = (SYSTEM_LICENCE_DIR / file).read_text()
        terms, end_marker, _ = full_text.partition("END OF TERMS AND CONDITIONS")
        for text in dict.fromkeys([full_text, terms + end_marker, terms]):
            yield licence, text
            yield licence, re.sub(r"(?<=\w|,) *\n *(?=\S)", " ", text)


def test_each_known_licence_matches_only_itself(spark):
    result_df = scan_licences(
        documents(spark, enumerate(licence_texts.LICENCE_TEXTS.values()))
    )
    assert_same_rows(
        result_df,
        [(i, name, [name]) for i, name in enumerate(licence_texts.LICENCE_TEXTS)],
    )


def test_ignores_only_cosmetic_differences(spark):
    # The copyright holders are fictional.
    titled = f"The MIT Licence\r\n\r\nCopyright (c) 2031 Ana Example\r\n{MIT}"
    commented = textwrap.indent(
        f"© 2030 Example Ltd\n{textwrap.fill(MIT.upper(), 31)}", " * "
    )
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    bulleted = "Copyright 2029 Example\nAll rights reserved.\n" + BSD_3_CLAUSE.replace(
        "\n2. ", "\n- "
    )
    cases = [
        (titled, "MIT", ["MIT"]),
        (commented, "MIT", ["MIT"]),
        (respelled, "MIT", ["MIT"]),
        (bulleted, "BSD-3-Clause", ["BSD-3-Clause", "LicenseRef-all-rights-reserved"]),
        (MIT.replace("is hereby granted", "is not hereby granted"), None, []),
        (MIT + "Except on Sundays.", None, []),
        (
            f"Code.\n{MPL_HEADER.replace('https', 'http')}\nMore code.",
            None,
            ["MPL-2.0"],
        ),
        (
            "word " * 300_000 + "\nLicensed under CC BY-SA 4.0\nreleased under ISC",
            None,
            ["CC-BY-SA-4.0", "ISC"],
        ),
        ("It is not licensed under the MIT License.", None, []),
        ("Copyright 2031 Ana Example", None, []),
        ("", None, []),
        (None, None, []),
    ]
    result_df = scan_licences(
        add_conflicting_columns(documents(spark, enumerate(case[0] for case in cases)))
    )
    assert_same_rows(result_df, [(i, *case[1:]) for i, case in enumerate(cases)])
    assert_native_plan(result_df)


def test_custom_licences_with_ties_and_duplicate_rows(spark, as_if_large):
    custom_licences = [
        ("B", "Use freely."),
        ("A", "use FREELY"),
        ("A", "use freely"),
        ("C", ""),
        ("D", None),
    ]
    docs_df = documents(
        spark, [(1, "Use, freely!"), (1, "Use, freely!"), (None, "usefreely"), (2, "")]
    )
    result_df = scan_licences(
        docs_df,
        create_df_from_rows(spark, "licence string, text string", custom_licences),
    )
    assert_same_rows(
        result_df, [(1, "A", ["A", "B"]), (None, "A", ["A", "B"]), (2, None, [])]
    )


def test_handles_empty_tables(spark):
    empty_licences_df = create_df_from_rows(spark, "licence string, text string", [])
    assert scan_licences(documents(spark, [])).isEmpty()
    assert_same_rows(
        scan_licences(documents(spark, [(1, MIT)]), empty_licences_df), [(1, None, [])]
    )


def test_detects_spdx_tags_and_full_headers_in_source_files(spark):
    # The files are synthetic.
    header = licence_texts.GPL_GRANT.format(3) + licence_texts.GPL_HEADER_END
    texts = [
        "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}",
        "# SPDX-License-Identifier: MIT OR Proprietary\nimport this",
        header.replace("\n", "\n# "),
        licence_texts.UNLICENSE.replace("https", "http").replace(
            "recognize", "recognise"
        ),
    ]
    assert_same_rows(
        scan_licences(documents(spark, enumerate(texts))),
        [
            (0, None, ["GPL-2.0-only"]),
            (1, None, []),
            (2, "GPL-3.0-or-later", ["GPL-3.0-or-later"]),
            (3, "Unlicense", ["Unlicense"]),
        ],
    )


def test_detects_multi_paragraph_licences_embedded_in_files(spark):
    # The files are synthetic and their copyright holders are fictional.
    templates = [
        lambda text: f"Copyright 2031 A. N. Example\n\n{text}\n\nint main() {{}}",
        lambda text: "/*\n * " + text.replace("\n", "\n * ") + "\n */\nint main() {}",
        lambda text: "#!/bin/sh\n# " + text.replace("\n", "\n# ") + "\nexit 0",
        lambda text: "// " + text.replace("\n", "\r\n// ") + "\r\n#include <a.h>",
        lambda text: "A paragraph.\n\n" * 3000 + f"{text}\n\nThe end.",
    ]
    cases = [
        (name, render(text.strip()))
        for name, text in licence_texts.LICENCE_TEXTS.items()
        for render in templates
    ]
    result_df = scan_licences(documents(spark, enumerate(text for _, text in cases)))
    assert_same_rows(
        result_df, [(i, None, [name]) for i, (name, _) in enumerate(cases)]
    )


def test_ignores_only_the_copyright_sentence(spark):
    # The copyright holders are fictional.
    cases = [
        ("Copyright 2020 X. Licensed under the MIT License.", "MIT"),
        (f"Copyright 2020 X. Commercial use is forbidden.\n{MIT}", None),
        (f"Copyright 2020 Example. Noncommercial only.\n{MIT}", None),
        (f"Copyright 2020 J. R. Example, Inc. and its many affiliates.\n{MIT}", "MIT"),
    ]
    result_df = scan_licences(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(
        result_df,
        [
            (i, whole_text_licence, ["MIT"])
            for i, (_, whole_text_licence) in enumerate(cases)
        ],
    )


def test_sample_documents_match_brute_force_python_scan(spark):
    def normalise(text):
        text = re.sub(r"(?m)^(copyright ?(\(c\)|\d{4})|©).*?(\. |$)", "", text.lower())
        alnum_text = "".join(filter(str.isalnum, text.replace("&", "and")))
        alnum_text = alnum_text.replace("allrightsreserved", "") or alnum_text
        return reduce(
            lambda text, pair: text.replace(*pair),
            EQUIVALENT_SPELLINGS.items(),
            alnum_text,
        )

    licence_by_text = {
        normalise(text): licence
        for licence, text in licence_texts.build_licence_variants()
    }
    data_dir, expected = get_data_dir("sf0.01"), []
    for doc_id, text in tuples(
        query_duckdb(data_dir, "SELECT doc_id, text FROM documents")
    ):
        paragraphs = list(map(normalise, re.split(r"\n\W*\n", text)))
        spans = (
            span
            for i in range(len(paragraphs))
            for span in accumulate(paragraphs[i:][:12])
        )
        matches = licence_by_text.keys() & {*spans, *map(normalise, text.split("\n"))}
        expected.append(
            (
                doc_id,
                licence_by_text.get(normalise(text)),
                sorted({licence_by_text[m] for m in matches}),
            )
        )
    assert any(licences for *_, licences in expected)
    assert_same_rows(jobs.document_licences(spark, data_dir), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(), reason="this system has no published licence texts"
)
def test_long_licences_match_on_full_text(spark):
    variants = list(iter_licence_variants())
    digests_df = compute_licence_digests(
        create_df_from_rows(spark, "licence string, text string", variants)
    )
    assert_same_rows(
        digests_df.drop("opening").distinct(), licence_texts.LONG_LICENCE_DIGESTS
    )

    # The copyright holder and the modified term are fictional.
    apache = (SYSTEM_LICENCE_DIR / "Apache-2.0").read_text()
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2031 Ana Example"
    )
    variants.append(
        (
            "Apache-2.0",
            textwrap.indent(apache_with_holder.replace("icense", "icence"), "# "),
        )
    )
    variants.append((None, apache.replace("irrevocable", "revocable")))
    result_df = scan_licences(documents(spark, enumerate(text for _, text in variants)))
    expected = enumerate(licence for licence, _ in variants)
    assert_same_rows(result_df.select("doc_id", "whole_text_licence"), expected)
    embedded_texts = (
        f"Notes.\n\n{(SYSTEM_LICENCE_DIR / file).read_text()}\n\nMore."
        for file in LICENCE_IDS_BY_FILE
    )
    result_rows = sorted(
        scan_licences(documents(spark, enumerate(embedded_texts))).collect()
    )
    assert all(
        name in row.licences
        for row, name in zip(result_rows, LICENCE_IDS_BY_FILE.values())
    )


def test_loads_custom_licences_from_directory(spark, tmp_path):
    # The licences are fictional.
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "House 1.0.txt").write_text("Use freely.\n\nShare alike.\n")
    (tmp_path / "own" / "Closed").write_text("Do not use.")
    texts = ["USE FREELY; share alike", "Code.\nDo not use!", MIT, None]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.document_licences(
        spark, str(tmp_path), licence_dir=str(tmp_path / "own")
    )
    expected_matches = [(0, "House 1.0", ["House 1.0"]), (1, None, ["Closed"])]
    assert_same_rows(result_df, [*expected_matches, (2, None, []), (3, None, [])])
