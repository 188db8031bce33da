"""License detection by hash-joining canonical text digests to a catalog of known licenses."""

import csv
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from lossbook.llm.frames import BROADCAST_BYTES, whole_text
from lossbook.llm.license_text import TEXT, digests_of_licenses, digests_of_units
from lossbook.llm.workers import apply_to_texts
from lossbook.operators.joins import find_hot_keys_if_large, lookup
from lossbook.storage import checkpoint, estimated_bytes

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each SPDX ID to its category, followed by the aliases used in license notices.
KNOWN_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "0BSD": ("permissive", "BSD Zero Clause"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "BSD-4-Clause": ("permissive", "4-Clause BSD", "Original BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive",),
    "Zlib": ("permissive",),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPL v3"),
    "Artistic-1.0-Perl": ("copyleft", "Perl Artistic"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GPL v2",
        "GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GPL v3",
        "GNU GPL v3",
    ),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPL v2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPL v3"),
    "MPL-1.1": ("copyleft", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-NC-ND-4.0": ("restricted",),
}
RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Phrases that precede the license name in a one-line notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
)

# The standard GNU file header, and the name and version to substitute for each license.
GNU_HEADER_TEMPLATE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {name} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}


def build_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalog of common licenses and notices.

    Each row has a ``license_id``, a ``category`` and either a ``text`` or a ``digest``. Short
    licenses, file headers and one-line notices are stored as text. Long licenses, such as the
    GPL, are stored as digests of their published text, with and without the "how to apply"
    appendix. To add a license, append a row with its text or with the ``digest`` that
    ``scan_licenses`` reports for it.
    """
    entries = [
        {"license_id": license_id, "category": category, "text": text}
        for license_id, (category, *names) in KNOWN_LICENSES.items()
        for text in (
            *_iter_license_texts(license_id, names),
            *_iter_notices(license_id, names),
        )
    ]
    entries.append(
        {
            "license_id": RIGHTS_RESERVED_ID,
            "category": "proprietary",
            "text": "All rights reserved.",
        }
    )
    digests_csv = (files(__package__) / "license_texts" / "digests.csv").read_text(
        encoding="utf-8"
    )
    for entry in csv.DictReader(digests_csv.splitlines()):
        entries.append(entry | {"category": KNOWN_LICENSES[entry["license_id"]][0]})
    schema = pa.schema(
        dict.fromkeys(("license_id", "category", "text", "digest"), pa.string())
    )
    return spark.createDataFrame(pa.Table.from_pylist(entries, schema))


def scan_licenses(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Detect known licenses that match a document's full text or one of its paragraphs or lines.

    Matching ignores case, punctuation, whitespace, list numbering, equivalent spellings, copyright
    lines of any length, and the copyright holder's name where it appears in the terms. Any other
    difference, even a single word, prevents a match. See ``iter_scope_digests`` for how comments
    and copyright notices are split into paragraphs and lines.

    Returns one row per distinct ``doc_id`` and canonical text, including null IDs, with:

    * ``digest`` of the full canonical text, and ``text_license`` if it matches a known license;
    * ``licenses``, the sorted IDs matched at any scope, and their most restrictive ``category``.
      A full-text match takes precedence, so paragraph and line matches are then ignored.

    Null or empty text matches nothing. Other columns are ignored, and empty input gives an empty
    result. Only each document's digest and matches are shuffled.

    Args:
        catalog: Known license texts, in the schema returned by ``build_builtin_catalog``. A text
            listed under several IDs matches all of them, and the smallest is its ``text_license``.
            A category not in ``CATEGORIES`` is treated as the most restrictive.
    """
    spark = documents.sparkSession
    digest = apply_to_texts(spark, digests_of_licenses, whole_text(), "binary")
    if "digest" in catalog.columns:
        digest = coalesce(digest, unhex("digest"))
    catalog_digests = checkpoint(
        catalog.select(digest.alias("digest"), "license_id", "category").distinct()
    )

    units_schema = "array<struct<scope: string, digest: binary>>"
    doc_digests = documents.select(
        "doc_id",
        apply_to_texts(spark, digests_of_units, whole_text(), units_schema).alias(
            "units"
        ),
    )
    scope_digests = doc_digests.select(
        "doc_id", col("units")[0]["digest"].alias("whole"), inline("units")
    )
    if estimated_bytes(catalog_digests) <= BROADCAST_BYTES:
        joined = scope_digests.join(broadcast(catalog_digests), "digest", "left")
    else:
        # A single line can appear in a large fraction of documents, so salt hot keys to avoid skew.
        scope_digests = checkpoint(scope_digests)
        joined = lookup(
            scope_digests,
            catalog_digests,
            ["digest"],
            hot=find_hot_keys_if_large(scope_digests, ["digest"]),
        )

    is_full_text = col("scope") == TEXT
    permissiveness = array_position(lit(list(reversed(CATEGORIES))), col("category"))
    category_sort_key = when(
        col("category").isNotNull(), struct(permissiveness, "category")
    )
    full_text_ids = collect_set(when(is_full_text, col("license_id")))
    license_ids = when(size(full_text_ids) > 0, full_text_ids).otherwise(
        collect_set("license_id")
    )
    most_restrictive = coalesce(
        F.min(when(is_full_text, category_sort_key)), F.min(category_sort_key)
    )
    return (
        joined.filter(is_full_text | col("license_id").isNotNull())
        .groupBy("doc_id", lower(F.hex("whole")).alias("digest"))
        .agg(
            array_min(full_text_ids).alias("text_license"),
            sort_array(license_ids).alias("licenses"),
            most_restrictive["category"].alias("category"),
        )
    )


def _iter_license_texts(license_id: str, names: list[str]) -> Iterator[str]:
    """Yield the bundled license text or standard header, if any, with and without a title."""
    resource = files(__package__) / "license_texts" / f"{license_id}.txt"
    if resource.is_file():
        yield (text := resource.read_text(encoding="utf-8"))
        for name in (license_id, *names):
            for title_template in (
                "{} License",
                "The {} License",
                "The {0} License ({0})",
            ):
                yield f"{title_template.format(name)}\n\n{text}"


def _iter_notices(license_id: str, names: list[str]) -> Iterator[str]:
    is_gnu = license_id.startswith(("AGPL", "GFDL", "GPL", "LGPL"))
    for suffix in ("", "-only", "-or-later") if is_gnu else ("",):
        yield f"SPDX-License-Identifier: {license_id}{suffix}"
    if license_id in GNU_LICENSES:
        name, version = GNU_LICENSES[license_id]
        for work_type in ("program", "library", "file"):
            yield GNU_HEADER_TEMPLATE.format(work=work_type, name=name, version=version)
    for prefix in NOTICE_PREFIXES:
        for name in (license_id, *names):
            for name_template in ("{}", "the {}", "the {} License", "a {} License"):
                yield f"{prefix} {name_template.format(name)}."
