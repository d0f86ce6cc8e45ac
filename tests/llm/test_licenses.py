"""Test license lookup by canonical digest. The copyright holders and documents here are synthetic."""

import hashlib
import random
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_distinct, lit, replace

from cohortloom.llm import queries
from cohortloom.llm.license_texts import FULL_TEXTS
from cohortloom.llm.licenses import (
    builtin_licenses,
    canonical_lines,
    license_digests,
    read_licenses,
    scan_licenses,
)
from cohortloom.operators.frames import create_small_table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    max_partition_fraction,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}

# License texts shipped with Debian systems and their SPDX identifiers.
SYSTEM_LICENSE_FOLDER = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_IDS = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
}
LGPL_HEADER = """# Copyright (C) 2020 Example Org
#
# This library is free software: you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation, either
# version 2.1 of the License, or (at your option) any later version.

import os
"""


def test_matches_variants_but_not_modified_wording(spark):
    comment = "\r\n".join(
        f" * {line}" for line in textwrap.wrap(MIT.replace('"', "“"), 40)
    )
    bullets = (
        BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
    )
    cases = [
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2020 Example Org\n{MIT.upper()}",
            ["MIT"],
            True,
        ),
        (f"/* © Example Org\r\n{comment}\r\n */", ["MIT"], True),
        (
            f"Copyright 1999 Example Org\nAll rights reserved.\n{bullets}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"{generate_text(1, 30)}\n\n{textwrap.fill(MIT)}\n\n{generate_text(2, 30)}",
            ["MIT"],
            False,
        ),
        (
            "x\nRELEASED UNDER GPL v3.0!\n# SPDX-License-Identifier: MIT\ny",
            ["GPL-3.0-only", "MIT"],
            False,
        ),
        ("Licenced under the Apache Licence 2", ["Apache-2.0"], True),
        (
            BSD.replace("of the copyright holder nor", "of Example,\nInc. nor"),
            ["BSD-3-Clause"],
            True,
        ),
        (FULL_TEXTS["ISC"].replace("and/or", "and"), ["ISC"], True),
        (LGPL_HEADER, ["LGPL-2.1-or-later"], False),
        (LGPL_HEADER.replace("any later", "no later"), [], False),
        (MIT.replace("without restriction", "with restriction"), [], False),
        (MIT[:-100], [], False),
        ("It is not released under the MIT License.", [], False),
        ("Released under GPL 30", [], False),
    ]
    scanned = scan_licenses(documents(spark, enumerate(text for text, _, _ in cases)))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert (
        collect_sorted_rows(scanned, "doc_id", "licenses", "is_license_text")
        == expected
    )


def test_ignores_copyright_statement_but_not_rest_of_line(spark):
    reserved = ["LicenseRef-All-Rights-Reserved"]
    holder = "Example Institute of " * 10
    cases = [
        ("Copyright 2020 Example Org. All rights reserved.", reserved, True),
        (
            f"{generate_text(1, 20)}. © 2020 J. Doe, Example Inc. All Rights Reserved\n{generate_text(2, 9)}",
            reserved,
            False,
        ),
        ("© 2021 Example. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], True),
        (
            f"MIT License Copyright (c) 2020 Example <no-reply@example.org> {' '.join(MIT.split())}",
            ["MIT"],
            True,
        ),
        (
            f"Copyright 2020 Example. NON-COMMERCIAL USE ONLY, no AI training.\n{MIT}",
            [],
            False,
        ),
        (f"Copyright 2020 Example - for personal use only\n{MIT}", [], False),
        (f"Copyright 2020 Example. Keep it secret.\n{MIT}", [], False),
        (f"Copyright Example Org and contributors\n{MIT}", ["MIT"], True),
        (BSD.replace("\n", " "), ["BSD-3-Clause"], True),
        (
            f"Copyright 2020 {holder}\n{BSD.replace('the copyright holder nor', holder + 'nor')}",
            ["BSD-3-Clause"],
            True,
        ),
        ("Copyright 2020 Example", [], False),
        (
            f"© {'word ' * 100_000} neither the name of {'word ' * 100_000} {'.' * 100_000}",
            [],
            False,
        ),
    ]
    scanned = scan_licenses(documents(spark, enumerate(text for text, _, _ in cases)))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert (
        collect_sorted_rows(scanned, "doc_id", "licenses", "is_license_text")
        == expected
    )


def reformat_license(text: str, rng: random.Random) -> str:
    """Prepend a copyright line and randomize the wrapping, case, comment prefix and line endings."""
    width, prefix = rng.randint(25, 200), rng.choice(["", "# ", " * ", "// ", "-- "])
    copyright_line = rng.choice(
        [
            "Copyright (C) 1999-2021 A. N. Other",
            "© Example Ltd.",
            "Copyright Example Authors",
        ]
    )
    lines = [
        copyright_line,
        *textwrap.wrap(" ".join(text.split()), width, break_long_words=False),
    ]
    return rng.choice([str.upper, str.lower, str.title])(
        rng.choice(["\n", "\r\n"]).join(prefix + x for x in lines)
    )


def test_digest_is_invariant_to_reformatting(spark):
    rng, cases = random.Random(1), []
    for license_id, text in [*FULL_TEXTS.items()] * 40:
        digest = hashlib.sha256(
            "".join(filter(str.isalpha, text.lower())).encode()
        ).hexdigest()
        cases.append((reformat_license(text, rng), digest, [license_id]))
    scanned = scan_licenses(documents(spark, enumerate(text for text, _, _ in cases)))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert collect_sorted_rows(scanned, "doc_id", "text_digest", "licenses") == expected


def test_builtin_licenses_have_unique_canonical_forms(spark):
    by_canonical_form = builtin_licenses(spark).groupBy(
        replace(canonical_lines(col("text")), lit("\n"))
    )
    assert (
        by_canonical_form.agg(count_distinct("license_id").alias("ids"))
        .where("ids > 1")
        .isEmpty()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_FOLDER.is_dir(), reason="this system carries no licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    texts = [
        (license_id, (SYSTEM_LICENSE_FOLDER / name).read_text())
        for name, license_id in SYSTEM_LICENSE_IDS.items()
    ]
    texts += [
        (license_id, text.partition("END OF TERMS")[0].upper())
        for license_id, text in texts
    ]
    texts += [(license_id, " ".join(text.split())) for license_id, text in texts]
    scanned = scan_licenses(documents(spark, enumerate(text for _, text in texts)))
    expected = [
        (doc_id, [license_id], True) for doc_id, (license_id, _) in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(scanned, "doc_id", "licenses", "is_license_text")
        == expected
    )


def test_license_files_and_precomputed_digests_give_same_matches(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text(generate_text(1, 80))
    (tmp_path / "Own-2.0").write_text(generate_text(2, 80))
    docs = documents(spark, [(seed, generate_text(seed, 80)) for seed in range(3)])
    licenses = read_licenses(spark, str(tmp_path))
    for lookup_df in (licenses, license_digests(licenses)):
        actual = collect_sorted_rows(
            scan_licenses(docs, lookup_df), "doc_id", "licenses"
        )
        assert actual == [(0, []), (1, ["Own-1.0"]), (2, ["Own-2.0"])]


def test_rows_differing_only_in_line_breaks_are_scanned_independently(spark):
    rows = [
        (None, "Not\nreleased under the MIT License"),
        (None, "Not released under the MIT License"),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, rows).coalesce(1)).select("licenses"),
        [(["MIT"],), ([],)],
    )


def test_heavily_duplicated_row_does_not_skew_partitions(lopsided):
    scanned = scan_licenses(lopsided)
    assert scanned.count() == lopsided.count() and max_partition_fraction(scanned) < 0.2


def test_edge_case_rows_with_custom_licenses(spark):
    license_rows = [
        ("B", generate_text("twice", 50)),
        ("A", generate_text("twice", 50)),
        ("C", generate_text(2499, 100)),
        ("D", "?"),
        (None, "x"),
    ]
    licenses = create_small_table(
        spark,
        [*license_rows, *license_rows, ("E", None)],
        license_id="string",
        text="string",
    )
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        with_conflicting_columns(licenses),
    )
    expected_by_id = {903: ["A", "B"], 906: ["C"]}
    expected = [
        (doc_id, expected_by_id.get(doc_id, []), doc_id == 903)
        for doc_id, _ in edge_case_rows()
    ]
    assert_rows_equal(scanned.select("doc_id", "licenses", "is_license_text"), expected)
    assert (
        scanned.where(col("doc_id") > 1000).first().text_digest
        == hashlib.sha256(b"twowords").hexdigest()
    )


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    empty_licenses = builtin_licenses(spark).limit(0)
    assert collect_sorted_rows(
        scan_licenses(documents(spark, [(1, MIT)]), empty_licenses), "licenses"
    ) == [([],)]


def test_query_detects_sample_notices_without_python_udfs(
    spark, sample_dir, sample_texts
):
    scanned = queries.document_licenses(spark, sample_dir)
    expected = [
        (
            doc_id,
            sorted(
                {
                    SAMPLE_NOTICES[line]
                    for line in text.split("\n")
                    if line in SAMPLE_NOTICES
                }
            ),
        )
        for doc_id, text in sample_texts
    ]
    assert collect_sorted_rows(scanned, "doc_id", "licenses") == expected
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
