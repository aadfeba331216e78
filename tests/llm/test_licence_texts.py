"""Licences by whole texts, wrapped headers and identifiers.  The files are made up for the test."""

from __future__ import annotations

import textwrap

from corvid.llm import licences


def notice(licence: str, start: str) -> str:
    return next(text for name, text in licences.NOTICES if name == licence and text.startswith(start))


def wrapped(text: str, sign: str = "") -> str:
    return "\n".join(sign + line for line in textwrap.wrap(text, 60))


def test_texts_headers_and_identifiers(spark):
    bsd3, bsd2 = notice("BSD-3-Clause", "Redis"), notice("BSD-2-Clause", "Redis")
    files = {
        "mit/LICENSE": ("MIT", "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + wrapped(notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the"))),
        "bsd3/LICENSE.txt": ("BSD-3-Clause", "Copyright 2001 A University. All rights reserved.\n\n" + wrapped(bsd3.upper().replace("COPYRIGHT HOLDER NOR", "UNIVERSITY NOR"))),
        "bsd2/COPYING": ("BSD-2-Clause", "Copyright 2001 A. Person\n\n" + wrapped(bsd2)),
        "bsd3.c": ("BSD-3-Clause", "/*\n * Copyright 2001 A. Person\n *\n" + wrapped(bsd3, " * ") + "\n */\nint x;\n"),
        "gpl/COPYING": ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy.\n\n" + "The terms follow.\n" * 50),
        "gpl2.py": ("GPL-2.0", "#!/bin/python\n#\n" + wrapped(notice("GPL-2.0", "This program"), "# ") + "\nprint()\n"),
        "apache.js": ("Apache-2.0", "// Copyright 2020 A. Person\n//\n" + wrapped(notice("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the"), "// ") + "\n"),
        "one.rs": ("MIT", "// SPDX-License-Identifier: MIT\n"),
        "two.rs": ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */\n"),
        "three.rs": ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only\n"),
        "other.rs": (None, "// SPDX-License-Identifier: Zlib\n"),
        "prose.txt": (None, "A driving licence is not a copyright. She asked for permission; it was hereby refused."),
    }
    heirs = {f"{folder}/src/deep/file.c": (files[f"{folder}/{name}"][0], "int y;") for folder, name in (("mit", "LICENSE"), ("bsd3", "LICENSE.txt"), ("bsd2", "COPYING"), ("gpl", "COPYING"))}
    rows = [(path, text) for path, (_, text) in (files | heirs).items()]
    found = {row.path: row.licence for row in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: licence for path, (licence, _) in (files | heirs).items()}


def test_repeated_and_null_paths_and_long_texts(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/LICENSE", None), ("a/x", "x"), ("a/x", "x"), (None, "Released under the MIT License."), ("b", "# licence " * 100_000), ("c", "#\n" * 200_000 + "copyright")]
    found = licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert sorted((row.path or "", row.licence or "") for row in found) == [("", ""), ("a/LICENSE", "MIT"), ("a/LICENSE", "MIT"), ("a/x", "MIT"), ("a/x", "MIT"), ("b", ""), ("c", "")]
