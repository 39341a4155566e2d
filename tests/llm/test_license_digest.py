import hashlib
import re
import textwrap
import time
from pathlib import Path

from corpus import documents, saved
from widerow.llm.license_digest import KNOWN_DIGESTS, KNOWN_TEXTS, known_licenses, license_report, licenses

PUBLISHED = {path.stem: path.read_text() for path in (Path(__file__).parent / "licenses").glob("*.txt")}


def rewrapped(text, width):
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text))


def found(spark, texts):
    rows = licenses(documents(spark, texts), known_licenses(spark)).collect()
    return [r.license for r in sorted(rows, key=lambda r: r.doc_id)]


def test_long_licenses_match_however_they_are_wrapped(spark):
    assert set(PUBLISHED) == set(KNOWN_DIGESTS)
    for width in (50, 61, 100, 100_000):
        assert found(spark, [rewrapped(text, width) for text in PUBLISHED.values()]) == list(PUBLISHED)
    assert found(spark, list(PUBLISHED.values())) == list(PUBLISHED)


def test_only_copyright_statements_are_left_out(spark):
    apache = PUBLISHED["Apache-2.0"]
    filled = apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody")
    without_clause = re.sub(r"\(c\) You must retain.*?\n\n", "", apache, flags=re.S)
    assert filled != apache != without_clause
    assert found(spark, [filled, without_clause]) == ["Apache-2.0", None]


def test_complete_license_files(spark):
    text = {}
    for name, known in KNOWN_TEXTS:
        text.setdefault(name, known)
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", "Some Company, Inc. nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    files = {
        "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + text["MIT"]: "MIT",
        "The MIT License (MIT)\nCopyright (c) Somebody and contributors\n\n" + text["MIT"]: "MIT",
        "The ISC License\n\nCopyright (c) Somebody and Contributors\n\n" + text["ISC"]: "ISC",
        "BSD 2-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n" + text["BSD-2-Clause"]: "BSD-2-Clause",
        "Copyright 2001-2020 Some Company, Inc. All\nrights reserved.\n\n" + bsd: "BSD-3-Clause",
        text["Unlicense"] + "\n\nFor more information, please refer to <http://unlicense.org/>\n": "Unlicense",
        "MIT License\n\nCopyright (c) 2020 Somebody\n\nNot on Sundays.\n\n" + text["MIT"]: None,
    }
    assert found(spark, list(files)) == list(files.values())
    end = "END OF TERMS AND CONDITIONS"
    terms = {name: whole.partition(end)[0] + end for name, whole in PUBLISHED.items() if end in whole}
    assert len(terms) == 5 and found(spark, list(terms.values())) == list(terms)


def test_texts_match_in_any_spelling(spark):
    mit = KNOWN_TEXTS[0][1]
    texts = [
        mit,
        "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("NONINFRINGEMENT", "NON-INFRINGEMENT"),
        mit + " And more.",
        "Some text.\nReleased under the MIT Licence\nMore text.",
        "licensed under cc by 4.0",
        None,
        "",
        mit,
    ]
    rows = {r.doc_id: (r.license, r.notices) for r in licenses(documents(spark, texts), known_licenses(spark)).collect()}
    assert rows == {
        0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: ("CC-BY-4.0", ["CC-BY-4.0"]), 5: (None, []), 6: (None, []), 7: ("MIT", [])
    }


def test_repeated_rows_and_empty_table(spark):
    known = known_licenses(spark)
    assert licenses(documents(spark, ["a", "a"], ids=[1, 1]), known).count() == 2
    assert licenses(documents(spark, []), known).count() == 0


def test_notices_in_source_files(spark):
    apache = PUBLISHED["Apache-2.0"].partition("[name of copyright owner]")[2]
    gpl = re.search(r"This program is free software.*?later version\.", PUBLISHED["GPL-3.0"], re.S)[0]
    texts = {
        apache: ["Apache-2.0"],
        "/*\n * Copyright 2020 Somebody\n *\n * " + "\n * ".join(line.strip() for line in gpl.split("\n")) + "\n *\n * More.\n */\nint x;": ["GPL-3.0"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "This license is free of charge.\nThis is all.": [],
    }
    rows = licenses(documents(spark, list(texts)), known_licenses(spark)).collect()
    assert [r.notices for r in sorted(rows, key=lambda r: r.doc_id)] == list(texts.values())


def test_long_runs_after_copyright_take_seconds(spark):
    runs = [" ", "\n", "©", "(c)", "(c) ", "copyright ", "copyright\n", "© [year ", "\n \n", "© 2020 ", "2020 "]
    texts = ["Copyright" + run * (1_000_000 // len(run)) + "x" for run in runs]
    start = time.monotonic()
    assert found(spark, texts) == [None] * len(texts)
    assert time.monotonic() - start < 60


def test_report_over_tables(spark, tmp_path):
    saved(documents(spark, [None, "SPDX-License-Identifier: ISC", "", KNOWN_TEXTS[0][1]]), tmp_path, "documents")
    rows = {r.doc_id: r for r in license_report(spark, str(tmp_path)).collect()}
    assert [rows[k].license for k in range(4)] == [None, "ISC", None, "MIT"]
    assert rows[0].canonical_sha256 == rows[2].canonical_sha256 == hashlib.sha256(b"").hexdigest()
