"""Test license matching and inheritance on a synthetic directory tree."""

import math

import pyarrow as pa
import pytest

from fuelmart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fuelmart.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text

BSD = (
    "Copyright 2020 Ann Example.\nAll rights reserved.\n\n"
    + TEMPLATES["BSD-3-Clause"][1]
)
GPL_HEADER = "".join(f"# {line}\n" for line in TEMPLATES["GPL-2.0"][1].splitlines())

# Each entry is (path, text, expected license, path of the file that declares the license).
REPO_FILES = [
    (
        "p/LICENSE",
        "Copyright (c) 2021 Bo Example\n" + TEMPLATES["MIT"][1],
        "MIT",
        "p/LICENSE",
    ),
    ("p/main.py", "print(1)", "MIT", "p/LICENSE"),
    ("p/a/b/c/deep.py", None, "MIT", "p/LICENSE"),
    ("./p//a/odd.py", "", "MIT", "p/LICENSE"),
    ("p/a/own.py", GPL_HEADER + "print(1)", "GPL-2.0", "p/a/own.py"),
    (
        "p/a/own.c",
        f"/*{TEMPLATES['Apache-2.0'][1]}*/\nint x;",
        "Apache-2.0",
        "p/a/own.c",
    ),
    ("p/vendor/COPYING.txt", BSD, "BSD-3-Clause", "p/vendor/COPYING.txt"),
    ("p/vendor/x/lib.py", "pass", "BSD-3-Clause", "p/vendor/COPYING.txt"),
    ("p/vendor2/lib.py", "pass", "MIT", "p/LICENSE"),
    ("p/docs/LICENSE", "Ask us about the license.", "MIT", "p/LICENSE"),
    ("q/license.py", "# SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "q/license.py"),
    ("q/plain.txt", "She lost her driving license in public.", None, None),
    (
        "q/late",
        generate_text(1, 100_000) + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "q/late",
    ),
    ("q/by.txt", "Licensed under CC BY 4.0.", "CC-BY-4.0", "q/by.txt"),
    (
        "q/closed.txt",
        "Some words. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "q/closed.txt",
    ),
    (None, "Released under the MIT License.", "MIT", None),
    (None, None, None, None),
]


def run_license_scan(spark, rows: list[tuple], **options):
    paths = pa.array([path for _, _, path in rows], pa.string())
    return scan_licenses(documents(spark, rows, path=paths), **options).collect()


def test_file_uses_own_license_or_inherits_from_nearest_ancestor(spark):
    rows = [(doc_id, text, path) for doc_id, (path, text, *_) in enumerate(REPO_FILES)]
    actual = run_license_scan(spark, [*rows, rows[0], (None, "pass", "p/no_id.py")])
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows) + 2 and by_id[None].license == "MIT"
    for doc_id, (path, _, license_name, stated_in) in enumerate(REPO_FILES):
        origin = (
            "none"
            if license_name is None
            else "own" if stated_in == path else "inherited"
        )
        row = by_id[doc_id]
        assert (row.path, row.license, row.stated_in, row.origin) == (
            path,
            license_name,
            stated_in,
            origin,
        )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["alpha license"], "B": ["beta license"], "C": ["gamma"]}
    (row,) = run_license_scan(
        spark, [(1, "license alpha", "f")], templates=templates, min_similarity=0.1
    )
    rare, common, unknown = (
        math.log1p(3 / n_licenses) ** 2 for n_licenses in (1, 2, 3)
    )
    expected = (rare + common) / math.sqrt(
        (rare + common + unknown) * (2 * rare + common)
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(expected))


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
