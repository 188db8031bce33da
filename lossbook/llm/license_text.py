"""Canonicalise licence texts based on the SPDX matching guidelines and compute their digests."""

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa

TEXT = "text"
PARAGRAPH = "paragraph"
LINE = "line"

# Maps spellings that licences use interchangeably to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# After "copyright", these words indicate a sentence of the licence terms rather than a holder name.
COPYRIGHT_TERMS = (
    "and",
    "as",
    "disclaimer",
    "doctrines",
    "for",
    "holder",
    "holders",
    "if",
    "in",
    "interest",
    "is",
    "law",
    "laws",
    "licence",
    "license",
    "line",
    "notice",
    "notices",
    "of",
    "on",
    "or",
    "owner",
    "owners",
    "ownership",
    "permission",
    "statement",
    "the library",
    "the software",
    "to",
    "treaty",
)

# Phrases that start the licence terms, and therefore end a copyright notice on the same line.
TERMS_PREFIXES = (
    "permission is hereby granted",
    "permission to use",
    "redistribution and use",
    "this software is provided",
)

# The (prefix, suffix) phrases around each position where a licence may name its copyright holder.
HOLDER_CONTEXTS = (
    ("neither the name of", "nor the names of"),
    ("includes software developed by", "neither the name of"),
    ("software is provided by", "as is and any"),
    ("is provided as is and", "disclaims all warranties"),
    ("in no event shall", "be liable for any"),
    ("in no event will", "be held liable for any"),
)

# Holder names never contain these words, so finding one in a holder context means a modified clause.
CLAUSE_WORDS = (
    "developed",
    "except",
    "if",
    "may",
    "must",
    "neither",
    "not",
    "only",
    "provided",
    "shall",
    "unless",
    "when",
)

_HOLDER_PLACEHOLDER = "<holder>"
_RIGHTS_RESERVED = "all rights reserved"
_LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")
_SENTENCE_BREAK = re.compile(r"[.;|]\s")
_LIST_MARKER = re.compile(r"[^\w(]*+(?:\d{1,2}[.)]|\(?[a-z]\)|\(\d{1,2}\))\s+(?=\S)")
_COPYRIGHT_NOTICE = re.compile(
    r"[^\w(©]*+(?:©|\(c\)\s*+\d{4}|copyright:?\s*+(?:©|\(c\)|\d{4}|[<\[{])"
    rf"|copyright:?\s++(?!(?:{'|'.join(COPYRIGHT_TERMS)})\b)\w)"
    rf"(?:(?!{'|'.join(TERMS_PREFIXES)}).)*+"
)
_NAME_PATTERN = rf"(?: (?!(?:{'|'.join(CLAUSE_WORDS)}|no event) )\S++)+?"
_HOLDER_NAME_PATTERNS = [
    re.compile(rf"({prefix}){_NAME_PATTERN}(?= {suffix})")
    for prefix, suffix in HOLDER_CONTEXTS
]


def canonicalise_line(line: str) -> str:
    """Reduce a line to lowercase letters and digits, with canonical spelling and no spaces.

    List markers are dropped. A copyright notice of any length is removed, except for "all rights
    reserved". A holder name in one of the ``HOLDER_CONTEXTS`` is replaced with a placeholder.
    """
    return _remove_spaces(_mask_holder_names(_words(line)))


def iter_scope_digests(text: str) -> Iterator[tuple[str, bytes]]:
    """Yield (scope, SHA-256) for the full text, then for each distinct paragraph and line.

    A comment block is a paragraph, as is each section of it delimited by lines containing only
    comment markers. Each sentence after the first on a copyright line is treated as a separate
    line. "All rights reserved" is part of the copyright notice, so it only counts at line scope.
    """
    raw_lines = text.splitlines()
    lines = list(map(_words, raw_lines))
    blocks = _split_paragraphs(lines, (not line.strip() for line in raw_lines))
    sections = _split_paragraphs(lines, (not line for line in lines))
    trailing_sentences = chain.from_iterable(map(_sentences_after_copyright, raw_lines))
    unmasked_text = " ".join(filter(None, blocks))
    masked_text = _mask_holder_names(unmasked_text)
    yield TEXT, _digest(_remove_spaces(masked_text))
    seen = {unmasked_text, ""}
    has_holders = masked_text != unmasked_text
    for scope, units in (
        (PARAGRAPH, blocks + sections),
        (LINE, chain(lines, trailing_sentences)),
    ):
        for unit in units:
            if unit not in seen:
                seen.add(unit)
                yield scope, _digest(
                    _remove_spaces(_mask_holder_names(unit) if has_holders else unit)
                )


def digests_of_units(texts: pa.Array) -> pa.Array:
    unit_type = pa.struct({"scope": pa.string(), "digest": pa.binary()})
    return pa.array(
        [list(iter_scope_digests(text)) for text in texts.to_pylist()],
        pa.list_(unit_type),
    )


def digests_of_licenses(texts: pa.Array) -> pa.Array:
    """Return the lookup digest of each known licence text, or null if it canonicalises to empty."""
    empty_digest = _digest("")
    digests_by_text = (iter_scope_digests(text) for text in texts.to_pylist())
    first_digests = (
        next((digest for _, digest in digests if digest != empty_digest), None)
        for digests in digests_by_text
    )
    return pa.array(first_digests, pa.binary())


def _words(line: str) -> str:
    """Return the canonical words of a line, separated by single spaces."""
    line = unicodedata.normalize("NFKC", line).casefold().replace("&", " and ")
    notice_match = _COPYRIGHT_NOTICE.match(line)
    is_only_notice = notice_match and notice_match.end() == len(line)
    prefix_match = None if is_only_notice else notice_match or _LIST_MARKER.match(line)
    tokens = _LETTERS_AND_DIGITS.findall(
        line, prefix_match.end() if prefix_match else 0
    )
    words = " ".join(map(EQUIVALENT_WORDS.get, tokens, tokens))
    if is_only_notice:
        return _RIGHTS_RESERVED if words.endswith(_RIGHTS_RESERVED) else ""
    return words


def _mask_holder_names(words: str) -> str:
    for pattern in _HOLDER_NAME_PATTERNS:
        words = pattern.sub(rf"\1 {_HOLDER_PLACEHOLDER}", words)
    return words


def _remove_spaces(words: str) -> str:
    return words.replace(" ", "")


def _split_paragraphs(lines: list[str], break_flags: Iterable[bool]) -> list[str]:
    groups = groupby(zip(break_flags, lines, strict=True), lambda line: line[0])
    excluded_lines = ("", _RIGHTS_RESERVED)
    return [
        " ".join(line for _, line in group if line not in excluded_lines)
        for _, group in groups
    ]


def _sentences_after_copyright(line: str) -> Iterator[str]:
    """Yield the canonical words of each sentence after the first, for copyright lines only."""
    if _COPYRIGHT_NOTICE.match(line.casefold()):
        yield from map(_words, _SENTENCE_BREAK.split(line)[1:])


def _digest(canonical_text: str) -> bytes:
    return hashlib.sha256(canonical_text.encode()).digest()
