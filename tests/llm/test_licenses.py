import hashlib
import re
import textwrap
from pathlib import Path

import pandas as pd
import pytest

from lossbook.llm import licenses, queries
from lossbook.llm.license_text import EQUIVALENT_WORDS, canonicalise_line
from lossbook.llm.licenses import (
    RIGHTS_RESERVED_ID,
    build_builtin_catalog,
    scan_licenses,
)
from lossbook.operators.skew import HOT_KEY_ROWS_CONF
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import make_df, session_conf

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def catalog(spark):
    return build_builtin_catalog(spark)


@pytest.fixture(scope="module")
def full_text(catalog):
    """Map each license ID to its bundled text, if any, excluding the title."""
    rows = catalog.where("text is not null").collect()
    return {row.license_id: row.text for row in reversed(rows) if "\n" in row.text}


def collect_license_matches(spark, catalog, texts) -> list[tuple]:
    matches_df = scan_licenses(
        create_documents_df(spark, [*enumerate(texts)]), catalog
    ).orderBy("doc_id")
    return [
        tuple(row)
        for row in matches_df.select("text_license", "licenses", "category").collect()
    ]


@pytest.mark.parametrize(
    ("line", "canonical"),
    [
        (
            "  // The “LICENCE”—whilst non-commercial & free ",
            "thelicensewhilenoncommercialandfree",
        ),
        (" * (b) Copyright owners, see https://x", "copyrightholdersseehttpx"),
        ("# Copyright (c) 2019-2024 Made-Up Ltd.", ""),
        ("© Made-Up Ltd. All Rights Reserved.", "allrightsreserved"),
        ("copyright notice, this list", "copyrightnoticethislist"),
    ],
)
def test_canonicalise_line(line, canonical):
    assert canonicalise_line(line) == canonical


def test_detects_full_license_regardless_of_formatting(spark, catalog, full_text):
    mit = full_text["MIT"]
    bsd = full_text["BSD-3-Clause"]
    british_mit = textwrap.fill(
        mit.replace("sublicense", "sub-licence"), 40, break_on_hyphens=False
    )
    bulleted_bsd = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER OR", "OWNER OR")
    )
    texts = [
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2024 Made-Up Ltd.\r\n\r\n{mit}",
        textwrap.indent(british_mit.upper(), " * "),
        f"Copyright 1999 Nobody\nAll rights reserved.\n\n{bulleted_bsd}",
        full_text["BSD-2-Clause"],
        mit.replace("free of charge", "for a fee"),
    ]
    assert collect_license_matches(spark, catalog, texts) == [
        *(
            (name, [name], "permissive")
            for name in ("MIT", "MIT", "BSD-3-Clause", "BSD-2-Clause")
        ),
        (None, [], None),
    ]


def test_ignores_holder_names_and_copyright_lines_of_any_length(
    spark, catalog, full_text
):
    mit, bsd3, bsd4 = (
        full_text[name] for name in ("MIT", "BSD-3-Clause", "BSD-4-Clause")
    )
    bsd3_with_holder = re.sub(
        r"(?i)the copyright holders?", "Made-Up & Sons,\nInc.", bsd3
    )
    many_holders = ", ".join(f"Nobody {i}" for i in range(2000))
    expected_by_text = {
        f"Copyright Made-Up, Inc. and other contributors.\n\n{mit}": "MIT",
        f"Copyright (c) 2020 {many_holders}\n\n{mit}": "MIT",
        " ".join(f"Copyright 2020 Nobody. All rights reserved. {mit}".split()): "MIT",
        f"Copyright The Made-Up Authors\nAll rights reserved.\n\n{bsd3_with_holder}": "BSD-3-Clause",
        bsd4.replace("the copyright holder", "the Made-Up University"): "BSD-4-Clause",
        full_text["ISC"].replace("AUTHOR", "MADE-UP TRUST"): "ISC",
        bsd3_with_holder.replace("may be used", "must be used"): None,
        mit.replace("HOLDERS BE", "HOLDERS, UNLESS THEY WERE PAID, BE"): None,
        f"{mit}\nCopyright holders may revoke this.": None,
    }
    assert [
        row[0] for row in collect_license_matches(spark, catalog, expected_by_text)
    ] == list(expected_by_text.values())


def test_license_query_matches_reference_implementation(
    spark, small_dir, tmp_path, catalog
):
    def normalise(text):
        text = re.sub(r"(?im)^copyright (\(c\)|\d{4}).*$|^\d\. ", "", text).replace(
            "&", "and"
        )
        words = (
            EQUIVALENT_WORDS.get(word, word)
            for word in re.findall(r"[^\W_]+", text.lower())
        )
        return "".join(words).replace("madeupltd", "thecopyrightholder")

    catalog_rows = catalog.where("text is not null").collect()
    license_by_text = {normalise(row.text): row.license_id for row in catalog_rows}
    license_texts = [
        row.text.replace("the copyright holder", "Made-Up Ltd.").upper()
        for row in catalog_rows
    ]
    license_texts = [
        f"Copyright (c) Made-Up Ltd.\n\n{text}"
        for text in license_texts
        if "\n" in text
    ]
    texts = [*pd.read_parquet(f"{small_dir}/documents.parquet").text, *license_texts]
    texts += [text.replace("\n\n", "\n") + " Or not." for text in license_texts]
    create_documents_df(spark, [*enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.license_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(actual, texts, strict=True):
        segments = (
            [text]
            if normalise(text) in license_by_text
            else [*text.split("\n\n"), *text.splitlines()]
        )
        expected = sorted(
            {license_by_text.get(normalise(segment)) for segment in segments} - {None}
        )
        assert (row.text_license, row.licenses) == (
            license_by_text.get(normalise(text)),
            expected,
        )


def test_notices_match_only_whole_paragraphs_or_lines(spark, catalog, full_text):
    texts = [
        f"{generate_text(1)}\n\n{full_text['MPL-2.0']}\n{generate_text(2)}\n// SPDX-License-Identifier: MIT",
        f"{generate_text(3, 60_000)}\nlicenced under cc by-nc 4.0",
        "All rights reserved.",
        "It was never released under the MIT License.",
    ]
    assert collect_license_matches(spark, catalog, texts) == [
        (None, ["MIT", "MPL-2.0"], "copyleft"),
        (None, ["CC-BY-NC-4.0"], "restricted"),
        (None, [RIGHTS_RESERVED_ID], "proprietary"),
        (None, [], None),
    ]


def test_handles_non_broadcast_catalog_with_duplicates_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_BYTES", 0)
    entries = [
        ("B", "permissive", "Use it."),
        ("A", "house rules", "USE IT"),
        ("C", None, "Mine."),
    ]
    entries += [
        *entries,
        ("D", "copyleft", None),
        ("E", "copyleft", "Copyright 2020 Nobody"),
    ]
    catalog = make_df(spark, "license_id string, category string, text string", entries)
    assert collect_license_matches(spark, catalog, ["use it!", "mine", ""]) == [
        ("A", ["A", "B"], "house rules"),
        ("C", ["C"], None),
        (None, [], None),
    ]


def test_edge_case_documents_yield_one_row_each_with_no_matches(
    odd_documents, no_documents, catalog
):
    rows = scan_licenses(odd_documents, catalog).collect()
    assert len(rows) == len({*edge_case_rows()})
    assert not any(row.licenses for row in rows)
    assert {row.doc_id: row.digest for row in rows}[4] == hashlib.sha256(
        b"twowords"
    ).hexdigest()
    assert scan_licenses(no_documents, catalog).isEmpty()


def test_detects_all_notice_lines_in_corpus(spark, small_dir):
    documents_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    result_pdf = (
        queries.license_findings(spark, small_dir).toPandas().merge(documents_pdf)
    )
    assert len(result_pdf) == len(documents_pdf)
    has_notice = result_pdf.text.str.contains(
        "licensed under|released under|rights reserved", case=False
    )
    assert has_notice.any() and result_pdf.category.notna().equals(has_notice)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the system's licence texts"
)
def test_matches_long_licenses_by_digest(spark, catalog):
    gpl, apache = (
        (SYSTEM_LICENSES_DIR / name).read_text() for name in ("GPL-3", "Apache-2.0")
    )
    header = next(
        paragraph
        for paragraph in gpl.split("\n\n")
        if "This program is free software" in paragraph
    )
    texts = [
        textwrap.indent(gpl.upper().replace("HTTPS:", "HTTP:"), "# "),
        apache.replace("[yyyy] [name of copyright owner]", "2021 Made-Up Ltd."),
        apache.partition("APPENDIX")[0],
        gpl.replace("free, copyleft", "costly, copyleft"),
        f"{header}\n\n{generate_text(1)}\n# SPDX-License-Identifier: LGPL-2.1-or-later",
        (SYSTEM_LICENSES_DIR / "BSD").read_text(),
    ]
    assert collect_license_matches(spark, catalog, texts) == [
        ("GPL-3.0", ["GPL-3.0"], "copyleft"),
        *[("Apache-2.0", ["Apache-2.0"], "permissive")] * 2,
        # The modified text fails the full-text match, but the file header in its appendix matches.
        (None, ["GPL-3.0"], "copyleft"),
        (None, ["GPL-3.0", "LGPL-2.1"], "copyleft"),
        ("BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    ]


def test_matches_hot_key_line_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_BYTES", 0)
    entry = ("A", "permissive", None, hashlib.sha256(b"useit").hexdigest())
    schema = "license_id string, category string, text string, digest string"
    texts = [f"{generate_text(i, 20)}\nUse it." for i in range(60)]
    with session_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_CONF: 10}
    ):
        actual = collect_license_matches(spark, make_df(spark, schema, [entry]), texts)
    assert actual == [(None, ["A"], "permissive")] * 60
