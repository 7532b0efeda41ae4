"""Default licence texts and notices for licence scanning, keyed by SPDX identifier."""

from itertools import product
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseSignature(NamedTuple):
    """A licence identifier with the prefix, length and digest of its canonical text."""

    license: str
    opening: str
    length: int
    digest: str


# Signatures precomputed with ``licenses.describe`` from the published texts of long licences. A licence's second entry
# is truncated at "END OF TERMS AND CONDITIONS", as many copies are.
_LONG_LICENCES = [
    (
        "Apache-2.0",
        "apache licen",
        9861,
        "98caed7ac35c174f1638da71c9dd6dd21d4f3652c42a48f713164c814499a5aa",
    ),
    (
        "Apache-2.0",
        "apache licen",
        8845,
        "852cc24549f646ab9b65658592005764375652e4af5ba4c7401868d63d38a4bc",
    ),
    (
        "CC0-1.0",
        "creative com",
        6655,
        "f721f189d8c3ef7e0229ef8e34b095f9b35763e79a4c1575db17797f40b51690",
    ),
    (
        "GFDL-1.3-only",
        "gnu free doc",
        21972,
        "d1cdc8cc74a75037363b54e2c501d9fae1a8ab26d8dbcd180b466cd09ff23c59",
    ),
    (
        "GPL-2.0-only",
        "gnu general ",
        17075,
        "fec7507c6e0a5956200926eb8021b50e75b7f80f9067152032c968966a58de3e",
    ),
    (
        "GPL-2.0-only",
        "gnu general ",
        14441,
        "29b7dd388e80085f0ecbea8a633e85d9cf96a855f1fa24fbcd6d5da606254504",
    ),
    (
        "GPL-3.0-only",
        "gnu general ",
        33329,
        "542a6dc36cd80af5437a4725c4d77134677df4f6455f5fb598f5847d831b6e8b",
    ),
    (
        "GPL-3.0-only",
        "gnu general ",
        30891,
        "ce135774cdcef10eae47145ca517e23cfda3b421d15817c23d1751e50536b813",
    ),
    (
        "LGPL-2.1-only",
        "gnu lesser g",
        25155,
        "904e1bbb28ed5f203d5e24b328fcf0464eb43613c5d907fb6a324540f8269aad",
    ),
    (
        "LGPL-2.1-only",
        "gnu lesser g",
        23303,
        "478c07816bddb48d206ce89c84826b3d1f0566dfd2e8255133feeebcbd210e4b",
    ),
    (
        "LGPL-3.0-only",
        "gnu lesser g",
        7065,
        "748f481aec30188d96d8cdddd8a9ccf6a702f5f2e6cb1dd8581ad5a5bc84ec8b",
    ),
    (
        "MPL-2.0",
        "mozilla publ",
        14299,
        "30e3d481eb4a8201874b4fc2fe3ecf1ae26fd2e1626f33373c0d9df1ecbd2208",
    ),
]
LONG_LICENCES = [LicenseSignature(*entry) for entry in _LONG_LICENCES]

# Published texts of short licences and standard headers of long ones, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_FULL_LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Zlib": _ZLIB,
}
# Optional lines above a full licence text, other than copyright lines: a title, then a reservation of rights.
_HEADING_PARTS = [
    ["", "{0} License", "The {0} License", "The {0} License ({0})"],
    ["", "All rights reserved."],
]
# Full name and versions of each GNU licence, keyed by short name.
_GNU = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
# Creative Commons licence conditions and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
# Aliases used for other licences in one-sentence notices.
_OTHER_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0"],
}
# Template fragments of a one-sentence notice, in order. The placeholder takes the licence name.
_NOTICE_PARTS = [
    ["", "This work is", "This project is", "This software is"],
    ["licensed", "released", "distributed", "available"],
    ["under", "under a", "under the", "under the terms of the"],
    ["{}", "{} license"],
]


def _build_license_aliases() -> dict[str, list[str]]:
    aliases = dict(_OTHER_NAMES)
    for family, (name, versions) in _GNU.items():
        for version in versions:
            aliases[f"{family}-{float(version)}-only"] = [
                f"{name}, version {version}",
                f"{family}v{version}",
            ]
    for kind, (version, scope) in product(
        _CC_KINDS, [("3.0", "Unported"), ("4.0", "International")]
    ):
        full_name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in kind.split('-'))} {version}"
        aliases[f"CC-{kind}-{version}"] = [
            f"CC {kind} {version}",
            full_name,
            f"{full_name} {scope}",
        ]
    return aliases


def standard_licenses() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for full licences, standard headers, one-sentence notices and SPDX tags."""
    texts = [
        ("Apache-2.0", _APACHE_HEADER),
        ("MPL-2.0", _MPL_HEADER),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    for (identifier, body), *heading in product(
        _FULL_LICENCE_TEXTS.items(), *_HEADING_PARTS
    ):
        texts.append(
            (identifier, "\n".join([*heading, body]).format(identifier).strip())
        )
    for family, (name, versions) in _GNU.items():
        texts += [
            (
                f"{family}-{float(ver)}-or-later",
                _GPL_HEADER.format(name=name, version=ver),
            )
            for ver in versions
        ]
    templates = [" ".join(parts) for parts in product(*_NOTICE_PARTS)]
    for identifier, aliases in _build_license_aliases().items():
        texts += [
            (identifier, template.format(alias))
            for template, alias in product(templates, aliases)
        ]
    identifiers = dict.fromkeys(
        identifier for identifier, _ in texts if identifier != ALL_RIGHTS_RESERVED
    )
    return texts + [
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in identifiers
    ]
