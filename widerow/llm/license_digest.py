"""Licence texts found by the digest of their canonical form.

Texts are brought to one form: lower case, without copyright statements, with single spaces for everything that is not a
letter or digit, and with one spelling of words that licences spell differently. The SHA-256 of that form is joined to the digests of known licences. Whole documents are looked up, and so is each line
of a document that mentions a licence, since short notices are complete texts of one line.

Defined results: a null text is an empty one and matches nothing. Every document gives one row, repeated rows too. An
empty table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.sources.tables import landing

#: Texts of licences and notices, by SPDX identifier. A notice names its licence.
KNOWN_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>"""),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
#: How programs under the GNU licences name them, for each of their versions.
GNU_NOTICE = """{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by
the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."""
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Titles that may stand above the full texts.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "License: MIT", "(The MIT License)", "MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "BSD License"
    ],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
#: Canonical digests of long licences, from the texts that their authors publish.
KNOWN_DIGESTS = {
    "AGPL-3.0": "4852776855bb71387e360d4f37fd80ec81760e340bd51e973e21c218545fdbed",
    "Apache-2.0": "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543",
    "CC0-1.0": "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",
    "GPL-2.0": "0c0df65a88a31c1289c333fe88eaa5a1208319c8056ca7695fe7415c79255a0b",
    "GPL-3.0": "1c5db3a9706da330620b6cba254c3d98d654fc625c04908e63e64d0ade6861e3",
    "LGPL-2.1": "599d9303049b507aa89582ee08dd4ddaba298764648558e7bf8e78309807bfaa",
    "LGPL-3.0": "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    "MPL-2.0": "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d",
}
#: Digests of the same licences up to "END OF TERMS AND CONDITIONS", without the advice on how to apply them.
TERMS_DIGESTS = {
    "AGPL-3.0": "9e9fd46d44e1f77e094c532f0ad3d8f3125624511b7123b17ffa9aab7dbc53b0",
    "Apache-2.0": "119e2da0e9ec849d113a40405b338c1bbbd2ef9194c22bf2740fa4e195411c40",
    "GPL-2.0": "34cacbc5d4c8288f220e8dfade5276e6f76704f67150b4388c9ed3e3ff88cd90",
    "GPL-3.0": "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
    "LGPL-2.1": "a6742add8db4ff9ba6917da0bd1f95927436acfd65ae81933f1e9a859d38d9fa",
}
#: What the text after a copyright statement begins with, where no line break parts the two.
OPENINGS = r"(?=\b(?:everyone is permitted|permission is hereby|permission to use|redistribution and use|licensed under|this program)\b|$)"
#: Stands for "(c)" while copyright statements are sought, so that every copyright sign is one character.
SIGN = "\ue000"
#: A run of copyright signs, made one before the search, which would else begin anew at each of them.
SIGNS = rf"([©{SIGN}])[\s:,©{SIGN}]*+"
MARKED = rf"(?:copyright|[©{SIGN}])[\s:,©{SIGN}]*+"
#: Copyright statements: they have a placeholder, a year or a name. Comment marks may precede those that take a line.
STATEMENTS = [
    r"\ball\s+rights\s+reserved\b\.?",
    MARKED + r"\d{4}[\d,\s-]*free\s+software\s+foundation,\s+inc(?s:.{0,200}?)(?=everyone\s+is\s+permitted)",
    MARKED + r"(?:[<\[{]\s*(?:year|yyyy)[^>\]}]{0,100}[>\]}],?\s*[<\[{][^>\]}]{0,100}[>\]}]|year\s+name\s+of\s+author)",
    rf"(?m)^[^\p{{L}}\p{{N}}(©{SIGN}\n]*(?:portions )?" + MARKED + r"\d{4}.*?" + OPENINGS,
    rf"(?m)^[^\p{{L}}\p{{N}}(©{SIGN}\n]*copyright[ :]*[©{SIGN}][ :]*\p{{L}}.*?" + OPENINGS,
    r"(?m)(?:\A|\n[^\p{L}\p{N}\n]*\n)[^\p{L}\p{N}(" + SIGN + r"\n]*copyright (?:by )?"
    r"(?!(?:acts?|and|disclaimer|holders?|in|infringement|is|laws?|licen[cs]es?|notices?|of|office|or|owners?|statement|terms?|treaty)\b)\p{L}.*?" + OPENINGS,
]
#: Words with several accepted spellings, and the one that is kept. Only single spaces part the words here.
SPELLINGS = [
    (r"\blicenc", "licens"),
    (r"\bsub licens", "sublicens"),
    (r"\bnon infringement", "noninfringement"),
    (r"\bnon commercial", "noncommercial"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\backnowledgement", "acknowledgment"),
    (r"\bper cent\b", "percent"),
    (r"\bhttps\b", "http"),
    (r"\b\d (?=redistributions (?:of|in)\b|neither the name\b)", ""),
    (r"\bneither the name of .{1,100}? nor the names of (?:its|any|the) contributors", "neither the name of the copyright holder nor the names of its contributors"),
]
#: A line without letters and digits, such as one of comment marks, ends a paragraph.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
OTHER_CHARACTERS = r"[^\p{L}\p{N}]+"


def canonical(text: Column) -> Column:
    """The form of a text that its digest is taken of; it does not depend on how paragraphs are wrapped."""
    text = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("(c)"), F.lit(SIGN))
    text = F.regexp_replace(text, SIGNS, "$1 ")
    for statement in STATEMENTS:
        text = F.regexp_replace(text, statement, "\n")
    text = F.replace(text, F.lit(SIGN), F.lit("(c)"))
    text = F.regexp_replace(F.regexp_replace(text, "&", " and "), OTHER_CHARACTERS, " ")
    for spelling, kept in SPELLINGS:
        text = F.regexp_replace(text, spelling, kept)
    return F.trim(F.regexp_replace(text, " +", " "))


def canonical_digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def notices() -> list[tuple[str, str]]:
    """Licences and the short notices that name them and follow a rule."""
    names = {name for name, _ in KNOWN_TEXTS} | set(KNOWN_DIGESTS)
    found = [(name, f"SPDX-License-Identifier: {name}{kind}") for name in names for kind in ["", *(["-only", "-or-later"] if name in GNU_LICENSES else [])]]
    for name, (title, version) in GNU_LICENSES.items():
        found += [(name, GNU_NOTICE.format(work, ":", title, ",", version)) for work in ("This program", "This library", "This file", "This software")]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, digest`` of the licences and notices above; a fixed list."""
    titled = [(name, f"{title}\n\n{text}") for name, text in KNOWN_TEXTS if name in TITLES and "\n" in text for title in TITLES[name]]
    texts = spark.createDataFrame(KNOWN_TEXTS + titled + notices(), "license string, text string")
    digests = spark.createDataFrame([*KNOWN_DIGESTS.items(), *TERMS_DIGESTS.items()], "license string, digest string")
    return texts.select("license", canonical_digest(F.col("text")).alias("digest")).unionByName(digests).distinct()


def licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: ``doc_id, canonical_sha256``, ``license`` of the whole text, and ``notices``: licences of single lines and paragraphs."""
    # Numbered before the parts are unfolded, so that all of a document's parts share its number.
    numbered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row_no"))
    paragraphs = F.filter(F.split("text", PARAGRAPH_END), lambda paragraph: paragraph.contains("\n"))
    named = F.filter(F.concat(F.split("text", "\n"), paragraphs), lambda part: F.lower(part).rlike("licen[cs]e"))
    whole = F.struct(F.lit(True).alias("whole"), F.col("text").alias("text"))
    parts = F.transform(named, lambda part: F.struct(F.lit(False).alias("whole"), part.alias("text")))
    units = numbered.select("doc_id", "row_no", F.explode(F.concat(F.array(whole), parts)).alias("unit"))
    looked_up = units.select("doc_id", "row_no", "unit.whole", canonical_digest(F.col("unit.text")).alias("digest")).join(
        F.broadcast(known), "digest", "left"
    )
    return looked_up.groupBy("row_no", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("canonical_sha256"),
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    ).drop("row_no")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document of the corpus is or names."""
    return licenses(landing(spark, tables_dir, "documents"), known_licenses(spark))
