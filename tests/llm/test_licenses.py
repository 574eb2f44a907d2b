"""Licences found in texts and inherited from directories. All files are made up for the tests."""

from pathlib import Path

from dimhistory.llm import licenses
from dimhistory.llm.licenses import scan_licenses

TEXTS = Path(licenses.__file__).parent / "license_texts"
GPL = """# Copyright (C) 2020 A. Writer
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.

import os
"""


def test_licenses(spark):
    filler = "river stone cloud meadow " * 30
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", filler), ("a/b/c/y.txt", None),
        ("a/b/COPYING.txt", f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}"),
        ("a/b/c/d/z.txt", f"{filler}. This work is licensed under the GNU General Public License, version 3. More"),
        ("q/w.txt", "a license to speak of other things entirely"), ("top.txt", ""), (None, "Released under the MIT License."),
        ("ab/x.txt", filler), ("long.txt", "word license " * 50_000 + "\nLicensed under CC BY-NC 4.0."), ("a/x.txt", filler),
    ]
    rows = spark.createDataFrame([(*f, "clash") for f in files], "path string, text string, license string")
    got = [(r.path, r.license, r.origin) for r in scan_licenses(rows).collect()]
    assert sorted(got, key=str) == sorted([
        ("a/LICENSE", "MIT", "text"), ("a/x.txt", "MIT", "a"), ("a/x.txt", "MIT", "a"), ("a/b/c/y.txt", "Apache-2.0", "a/b"),
        ("a/b/COPYING.txt", "Apache-2.0", "text"), ("a/b/c/d/z.txt", "GPL-3.0", "text"), ("q/w.txt", None, None),
        ("top.txt", None, None), (None, None, None), ("ab/x.txt", None, None), ("long.txt", "CC-BY-NC-4.0", "text")], key=str)
    assert scan_licenses(rows.limit(0)).count() == 0


def test_whole_licence_files_and_headers(spark):
    texts = {f.stem: f.read_text() for f in TEXTS.iterdir()}
    want = {f"{name}/LICENSE": name for name in texts}
    files = [(f"{name}/LICENSE", "Copyright (c) 2021 Some Company and its many writers\n\n" + text) for name, text in texts.items()]
    by = texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution")
    for path, license, text in [
            ("3.py", "GPL-3.0", GPL.format(3)), ("2.py", "GPL-2.0", GPL.format(2)), ("m.c", "MIT", "// SPDX-License-Identifier: MIT\nint x;"),
            ("a.c", "Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"), ("g.c", "GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later"),
            ("d.rs", "MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0"), ("by/LICENSE", "CC-BY-4.0", by),
            ("b.js", "BSD-2-Clause", "/*\n" + texts["BSD-2-Clause"] + "*/\nlet x"), ("MIT/x/y.txt", "MIT", "no notice here"),
            ("l.txt", "LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1.")]:
        files.append((path, text))
        want[path] = license
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == want


def test_short_mentions_and_names_of_licence_files(spark):
    mit = "Released under the MIT License."
    files = {
        "1.txt": ("GPL", "GNU General Public License"), "2.txt": ("GPL", "Distributed under the GNU General Public License."),
        "3.txt": ("GPL-2.0", "released under the GNU General Public License v2"), "4.txt": ("AGPL", "GNU Affero General Public License"),
        "a/license.py": ("MIT", mit), "a/x.txt": (None, "no notice"), "b/MIT-LICENSE": ("MIT", mit), "b/x.txt": ("MIT", "no notice"),
        "c/LICENSES/MIT.txt": ("MIT", mit), "c/d/x.txt": ("MIT", "no notice"), "e/LICENSE-MIT": ("MIT", mit), "e/x.txt": ("MIT", ""),
    }
    rows = spark.createDataFrame([(p, t) for p, (_, t) in files.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(rows).collect()} == {p: name for p, (name, _) in files.items()}
