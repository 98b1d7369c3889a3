"""The default licence catalogue: public licence texts, keyed by SPDX identifier."""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

# Each licence's full text, or its standard header.
LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
}

# Canonical digests of long licences, precomputed from the published texts with `licences.compute_licence_digests`.
LICENCE_DIGESTS = {
    "Apache-2.0": "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589",
    "Artistic-1.0-Perl": "a39214726c05f47d077916b533faf652733fc2d88e8e742a45d26457427c43fe",
    "CC0-1.0": "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",
    "GFDL-1.2-only": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3-only": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0-only": "d8785135070290aef41fd8427be4a7a38773acd88b7e9ccb7e93dc3af324d933",
    "GPL-2.0-only": "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
    "GPL-3.0-only": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.0-only": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1-only": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0-only": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "bc8c9b3acd20fb0f96ee31abb6bbca1cf1384ddc17f02bf59632d5ce77da42b9",
    "MPL-2.0": "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200",
}

# Alternative names for each SPDX identifier.
_LICENCE_ALIASES = {
    "MIT": ["MIT License (MIT)"],
    "ISC": [],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}

# Maps each GNU licence family to its (title qualifier, versions).
_GNU_FAMILIES = {
    "GPL": ("", ["2.0", "3.0"]),
    "LGPL": ("Lesser", ["2.1", "3.0"]),
    "AGPL": ("Affero", ["3.0"]),
}

# Creative Commons licence terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Phrases that precede the licence name in a one-sentence notice. An empty string makes the phrase optional.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NOTICE_ARTICLES = ("", "the", "the terms of the")


def _build_licence_aliases() -> dict[str, list[str]]:
    aliases = dict(_LICENCE_ALIASES)
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        for version in versions:
            version_labels = sorted({version, version.removesuffix(".0")})
            titles = (
                f"GNU {qualifier} General Public License, version",
                f"GNU {qualifier} General Public License v",
                f"{family}v",
            )
            aliases[f"{family}-{version}-only"] = [
                f"{title} {label}" for title in titles for label in version_labels
            ]
    for variant in _CC_VARIANTS:
        title = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in variant.split('-'))}"
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            names = (
                f"CC {variant} {version}",
                f"{title} {version}",
                f"{title} {version} {jurisdiction}",
            )
            aliases[f"CC-{variant}-{version}"] = [
                f"{article} {name}" for article in ("", "a") for name in names
            ]
    return aliases


def build_licence_variants() -> list[tuple[str, str]]:
    """Return (licence, text) pairs for full texts, with and without a title, and common one-sentence notices."""
    prefixes = [
        f"{subject} {verb} {article}"
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for article in _NOTICE_ARTICLES
    ]
    variants = [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *LICENCE_TEXTS.items(),
    ]
    for licence, aliases in _build_licence_aliases().items():
        names = [
            f"{name}{suffix}"
            for name in (licence, *aliases)
            for suffix in ("", " License")
        ]
        variants.append((licence, f"SPDX-License-Identifier: {licence}"))
        variants += [
            (licence, f"{prefix} {name}.") for prefix in prefixes for name in names
        ]
        if licence in LICENCE_TEXTS:
            variants += [
                (licence, f"{article} {name}\n\n{LICENCE_TEXTS[licence]}")
                for article in ("", "The")
                for name in names
            ]
    return variants
