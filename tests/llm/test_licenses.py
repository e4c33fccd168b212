"""Licences of made-up files."""

import re

from tablekit.llm.licenses import _SPEAKS_OF, scan_licenses, standard_texts


def test_own_notice_then_nearest_licence_file(spark):
    mit = "Released under the MIT License."
    rows = [("a/LICENSE", f"Some words\n{mit}\n"), ("a/b/x.txt", None), ("a/b/x.txt", None), ("a/b/LICENCE.md", "text without one"),
            ("a/b/y.py", "x\n# licensed under the apache license version 2.0\nmore " + "words " * 5000), ("a/bc/d/e/z", ""),
            ("top.txt", "the license of the version"), ("other/f", "Licensed under CC BY-NC 4.0."), (None, None),
            ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/d/w", "w")]
    files = spark.createDataFrame(rows, "path string, text string").selectExpr("*", "1 as license", "2 as line")
    got = {r.path: (r.license, r.license_path) for r in scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.txt": ("MIT", "a/LICENSE"), "a/b/LICENCE.md": ("MIT", "a/LICENSE"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"), "a/bc/d/e/z": ("MIT", "a/LICENSE"), "top.txt": (None, None),
        "other/f": ("CC-BY-NC-4.0", "other/f"), "": (None, None), "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
        "a/b/c/d/w": ("GPL-3.0", "a/b/c/COPYING")}
    assert scan_licenses(files.limit(0)).count() == 0


def test_whole_licences_headers_and_tags(spark):
    texts = standard_texts()
    assert all(re.search(p, text) for _, text in texts for p in _SPEAKS_OF)
    rows = [(f"{i}/LICENSE", f"Some Title\n\nCopyright (c) 2020 A. Writer\n\n{text}") for i, (_, text) in enumerate(texts)]
    rows += [(f"{i}/src/plain.c", "int x;") for i in range(len(texts))]
    commented = lambda text: "/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */\n" + "int f(int x);\n" * 300
    rows += [(f"h{i}/a.c", commented(text)) for i, (_, text) in enumerate(texts)]
    rows += [("t/a.py", "# SPDX-License-Identifier: MIT\nx = 1"), ("t/b.c", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
             ("t/c", "we distribute copies of the software under a license that comes with no warranty")]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    want = {f"{i}/{name}": license for i, (license, _) in enumerate(texts) for name in ("LICENSE", "src/plain.c")}
    want |= {f"h{i}/a.c": license for i, (license, _) in enumerate(texts)}
    assert got == want | {"t/a.py": "MIT", "t/b.c": "MIT OR Apache-2.0", "t/c": None}
