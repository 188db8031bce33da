"""Tests for matching licence notices in source files. All copyright holders and files are fictional."""

import textwrap

import pytest

from lossbook.llm.license_text import LINE, PARAGRAPH, iter_scope_digests
from lossbook.llm.licenses import GNU_HEADER_TEMPLATE

GPL_HEADER = GNU_HEADER_TEMPLATE.format(work="program", name="General", version="3")
APACHE_NOTICE = "Licensed under the Apache License, Version 2.0."


def first_unit_digest(text: str) -> bytes:
    return next(iter_scope_digests(text))[1]


@pytest.mark.parametrize("mark", ["#", " *", "//", "--"])
def test_comment_block_and_its_sections_are_hashed_as_paragraphs(mark):
    block = f"Copyright 2020 Ann Other\n\n{textwrap.fill(GPL_HEADER)}\n\nThere is no warranty."
    commented = "\n".join(f"{mark} {line}" for line in block.splitlines())
    scope_digests = set(iter_scope_digests(f"{commented}\n\nmain()\n"))
    assert {
        (PARAGRAPH, first_unit_digest(GPL_HEADER)),
        (PARAGRAPH, first_unit_digest(block)),
    } <= scope_digests


@pytest.mark.parametrize(
    "line",
    [
        "Copyright (c) 2020 Acme Inc. {}",
        "/* © Acme | {} */",
        "# Copyright 2020 A. N. Other; {} Enjoy.",
    ],
)
def test_detects_notice_on_copyright_line_but_excludes_line_from_text_digest(line):
    text = f"{line.format(APACHE_NOTICE)}\nmain()"
    assert (LINE, first_unit_digest(APACHE_NOTICE)) in set(iter_scope_digests(text))
    assert first_unit_digest(text) == first_unit_digest("main()")


def test_ignores_notice_quoted_in_prose():
    scope_digests = iter_scope_digests(
        f"This is what theirs says. {APACHE_NOTICE} Ours does not.\nmain()"
    )
    assert first_unit_digest(APACHE_NOTICE) not in {
        digest for _, digest in scope_digests
    }
