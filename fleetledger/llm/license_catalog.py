"""Default catalog of licence texts and notices for the `licenses` module, keyed by SPDX identifier."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit

# Unversioned licences and their aliases.
UNVERSIONED_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib"],
}
# Full name and versions of each licence family.
VERSIONED_NAMES = {
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
}
# Phrases that precede the licence name in one-line notices.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# Standard text of short licences and file headers, excluding the title and copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n{BSD_ENDORSEMENT}\n{BSD_DISCLAIMER}",
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MPL_HEADER,
    "GPL-2.0-or-later": GPL_HEADER.format(2),
    "GPL-3.0-or-later": GPL_HEADER.format(3),
}
# Canonical SHA-256 digests of long licences, as computed by `scan_licenses` on their published texts. A licence's
# second entry covers the text up to "END OF TERMS AND CONDITIONS", excluding the appendix on how to apply it.
LONG_TEXT_DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one (`license_id`, `text`) row for each known variant of a licence text or notice."""
    return _pairs_to_dataframe(spark, _iter_license_texts()).toDF("license_id", "text")


def known_digests(spark: SparkSession) -> DataFrame:
    """Return (`license_id`, `digest`) rows for the licence texts that are stored only as digests."""
    return _pairs_to_dataframe(spark, LONG_TEXT_DIGESTS).toDF("license_id", "digest")


def _pairs_to_dataframe(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    literal = from_json(lit(json.dumps(list(pairs))), "array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(explode(literal).alias("pair"))
        .selectExpr("pair[0]", "pair[1]")
    )


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id, text in FULL_TEXTS.items():
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, f"{title}\n{text}"
    for license_id, aliases in _build_license_aliases().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for alias in aliases:
            for phrase in (alias, f"the {alias}", f"the {alias} License"):
                yield from (
                    (license_id, f"{prefix} {phrase}.") for prefix in NOTICE_PREFIXES
                )


def _build_license_aliases() -> dict[str, list[str]]:
    aliases = dict(UNVERSIONED_NAMES)
    for family, (title, versions) in VERSIONED_NAMES.items():
        for version in versions:
            aliases[f"{family}-{version}"] = [
                alias
                for version_label in sorted({version, version.removesuffix(".0")})
                for alias in (
                    f"{family} {version_label}",
                    f"{title} {version_label}",
                    f"{title}, version {version_label}",
                )
            ]
    return aliases
