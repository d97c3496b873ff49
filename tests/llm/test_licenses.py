"""License detection tests. All files and copyright holders are fictional."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpus import LONG_TEXT, sort_expected_rows, generate_text, table
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import licenses
from tillhouse.llm.__main__ import main
from tillhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    FULL_LICENSE_TEXTS,
)
from tillhouse.llm.licenses import UNRECOGNISED_LICENSE, scan_licenses

MIT_FILE = """Copyright (c) 2031 Example Makers

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files, to deal in the Software without restriction, including the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
APACHE_SOURCE = """# Copyright 2031 Example Makers. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.

print("hello")
"""
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."
OWN, INHERITED = "own", "inherited"

# Each row is (path, text, expected license, expected origin, file the license was found in).
REPO_TREE = [
    ("repo/LICENSE", MIT_FILE, "MIT", OWN, "repo/LICENSE"),
    ("repo/a.py", APACHE_SOURCE, "Apache-2.0", OWN, "repo/a.py"),
    ("repo/b.py", None, "MIT", INHERITED, "repo/LICENSE"),
    ("repo/b.py", None, "MIT", INHERITED, "repo/LICENSE"),
    ("/repo//x/./y/z/c.md", "", "MIT", INHERITED, "repo/LICENSE"),
    (
        "repo/x/license.py",
        "I lost my driving licence in Boston.",
        "MIT",
        INHERITED,
        "repo/LICENSE",
    ),
    (
        "repo/book",
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        OWN,
        "repo/book",
    ),
    ("repo/lib/COPYING", GPL_NOTICE, "GPL-3.0", OWN, "repo/lib/COPYING"),
    ("repo/lib/LICENSE-MIT", "MIT License", "MIT", OWN, "repo/lib/LICENSE-MIT"),
    ("repo/lib/deep/d.c", generate_text(1), "GPL-3.0", INHERITED, "repo/lib/COPYING"),
    ("repo/library/e.c", generate_text(2), "MIT", INHERITED, "repo/LICENSE"),
    (
        "repo/odd/Licence.txt",
        "Ask us first.",
        UNRECOGNISED_LICENSE,
        OWN,
        "repo/odd/Licence.txt",
    ),
    (
        "repo/odd/f.c",
        generate_text(3),
        UNRECOGNISED_LICENSE,
        INHERITED,
        "repo/odd/Licence.txt",
    ),
    ("repository/g.c", generate_text(4), None, None, None),
    (
        "h.c",
        "Copyright 2031 Example Makers. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        OWN,
        "h.c",
    ),
    (None, "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", OWN, None),
    (None, None, None, None, None),
    ("", "", None, None, None),
]


def create_files_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string())


def test_files_use_own_license_or_inherit_from_nearest_directory(
    spark, nothing_is_small, monkeypatch, capsys
):
    original_materialize = licenses.materialize
    monkeypatch.setattr(
        licenses, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    scanned_df = scan_licenses(
        create_files_df(spark, [(None, path, text) for path, text, *_ in REPO_TREE])
    )
    actual = collect_sorted_rows(
        scanned_df.select("path", "license", "origin", "found_in")
    )
    assert actual == sort_expected_rows(
        (path, *expected) for path, _, *expected in REPO_TREE
    )
    scanned_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_every_template_matches_its_own_license(spark):
    rows = [(n, f"{n}.txt", text) for n, (_, text) in enumerate(TEMPLATES)]
    scanned_df = scan_licenses(create_files_df(spark, rows)).select(
        "doc_id", "license", "cosine"
    )
    assert collect_sorted_rows(scanned_df) == [
        (n, name, 1) for n, (name, _) in enumerate(TEMPLATES)
    ]


def test_detects_full_license_texts_and_bare_license_names(spark):
    copyright_header = "Copyright 2031 Example Makers\n\n"
    cases = [
        (f"{name}/LICENSE", copyright_header + text, name)
        for name, text in FULL_LICENSE_TEXTS.items()
    ]
    cases += [
        ("CC0-1.0/a.txt", generate_text(1), "CC0-1.0"),
        ("b.txt", "CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ]
    cases += [
        ("c.txt", "BSD 2-Clause", "BSD-2-Clause"),
        ("d.txt", "Clause 2. Reserved", None),
    ]
    cases += [
        ("e.txt", "The MIT License (MIT)", "MIT"),
        ("f.txt", "Mit oder ohne?\nMit.", None),
    ]
    scanned_df = scan_licenses(
        create_files_df(spark, [(None, path, text) for path, text, _ in cases])
    )
    expected = sort_expected_rows((path, name) for path, _, name in cases)
    assert collect_sorted_rows(scanned_df.select("path", "license")) == expected


def test_pruning_never_skips_passages_that_reach_the_threshold(spark, monkeypatch):
    rng = random.Random(1)
    # Synthetic inputs: each template with about a third of its words dropped.
    texts = [
        " ".join(w for w in text.split() if rng.random() < 0.7) for _, text in TEMPLATES
    ]
    files_df = create_files_df(
        spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)]
    )
    result_with_pruning = collect_sorted_rows(scan_licenses(files_df))
    monkeypatch.setattr(
        licenses, "_cues", lambda _, index, __: [t.term for t in index.collect()]
    )
    monkeypatch.setattr(licenses, "_cosine_bound", lambda *_: lit(1))
    assert result_with_pruning == collect_sorted_rows(scan_licenses(files_df))


def test_score_is_tf_idf_cosine_similarity_and_root_license_is_inherited(spark):
    templates = [("A", "licence alpha"), ("B", "licence beta")]
    rows = [(1, "LICENSE", "Licence alpha alpha gamma"), (2, "a/b.txt", "")]
    scanned_df = scan_licenses(create_files_df(spark, rows), templates).selectExpr(
        "license", "round(cosine, 4)"
    )
    # The TF-IDF vectors are (1, 1.4055) and (1, 1.6931 * 1.4055, 2.0986).
    assert collect_rows(scanned_df) == [("A", 0.7571)] * 2


def test_empty_input_returns_no_licenses(spark):
    assert collect_rows(scan_licenses(create_files_df(spark, []))) == []


def test_cli_scans_files_table(spark, tmp_path):
    create_files_df(spark, [(1, "COPYING", GPL_NOTICE)]).write.parquet(
        str(tmp_path / "files.parquet")
    )
    main(["file_licenses", str(tmp_path), str(tmp_path / "scanned")])
    scanned_df = spark.read.parquet(str(tmp_path / "scanned"))
    assert collect_rows(scanned_df) == [(1, "COPYING", "GPL-3.0", 1, OWN, "COPYING")]
