"""The bundled catalogue of known licences: licence texts, headers and one-line notices.

The texts here come from the public SPDX licence list, with copyright lines removed. Long licences
are stored in `full_licenses`, verbatim as Debian ships them. To detect other licences, pass
`scan_licenses` a DataFrame from `read_catalogue`.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Licence id -> (text, optional titles that may precede it).
TEXTS = {
    "0BSD": (_ISC.format(condition=""), ("BSD Zero Clause License", "Zero-Clause BSD")),
    "Apache-2.0": (_APACHE_HEADER, ()),
    "BSD-2-Clause": (_BSD.format(third_clause=""), ("BSD 2-Clause License",)),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ("BSD 3-Clause License",),
    ),
    "GPL-3.0": (_GPL_HEADER, ()),
    "ISC": (_ISC.format(condition=_ISC_CONDITION), ("ISC License", "The ISC License")),
    "MIT": (_MIT, ("MIT License", "The MIT License", "The MIT License (MIT)")),
    "MPL-2.0": (_MPL_HEADER, ()),
    "Zlib": (_ZLIB, ("zlib License",)),
}

# Licence id -> (category, version if any, aliases used in notices).
LICENSES = {
    "0BSD": ("permissive", "", ("Zero-Clause BSD",)),
    "AGPL-3.0": ("copyleft", "3.0", ("AGPL", "GNU AGPL", "GNU Affero General Public")),
    "Apache-2.0": ("permissive", "2.0", ("Apache",)),
    "BSD-2-Clause": ("permissive", "", ("2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": ("permissive", "", ("3-Clause BSD", "New BSD")),
    "CC-BY-4.0": ("permissive", "4.0", ("CC BY", "Creative Commons Attribution")),
    "CC-BY-NC-4.0": (
        "noncommercial",
        "4.0",
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "4.0",
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    ),
    "CC0-1.0": ("public_domain", "1.0", ("CC0", "Creative Commons Zero")),
    "GPL-2.0": ("copyleft", "2.0", ("GPL", "GNU GPL", "GNU General Public")),
    "GPL-3.0": ("copyleft", "3.0", ("GPL", "GNU GPL", "GNU General Public")),
    "ISC": ("permissive", "", ()),
    "LGPL-3.0": ("copyleft", "3.0", ("LGPL", "GNU LGPL", "GNU Lesser General Public")),
    "MIT": ("permissive", "", ()),
    "MPL-2.0": ("copyleft", "2.0", ("MPL", "Mozilla Public")),
    "Unlicense": ("public_domain", "", ()),
    "Zlib": ("permissive", "", ()),
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield `(license, category, text)` for each text variant in the catalogue."""
    yield RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for license_id, (category, version, aliases) in LICENSES.items():
        body, titles = TEXTS.get(license_id, ("", ()))
        texts = [f"{title}\n{body}" for title in ("", *titles) if body]
        texts += _load_full_texts(license_id)
        texts += [
            f"Licensed under {name}"
            for name in _spellings(license_id, version, aliases)
        ]
        suffixes = ("", "-only", "-or-later") if "GPL" in license_id else ("",)
        texts += [
            f"SPDX-License-Identifier: {license_id}{suffix}" for suffix in suffixes
        ]
        yield from ((license_id, category, text) for text in texts)


def _load_full_texts(license_id: str) -> list[str]:
    """Load the full text and terms-only variants, as copies often omit the "how to apply" appendix."""
    file = files(__package__).joinpath("full_licenses", f"{license_id}.txt")
    if not file.is_file():
        return []
    text = file.read_text(encoding="utf-8")
    terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end_marker, terms] if end_marker else [text]


def _spellings(
    license_id: str, version: str, aliases: tuple[str, ...]
) -> Iterator[str]:
    version_numbers = dict.fromkeys([version, version.removesuffix(".0")])
    version_labels = [
        f"{prefix} {n}" for n in version_numbers if n for prefix in ("", "v", "version")
    ] or [""]
    if license_id.startswith("CC-"):
        version_labels.append(f"{version} International")
    yield from (license_id, f"{license_id} License")
    for alias in aliases:
        for version_label in version_labels:
            yield f"{alias} {version_label}"
            yield f"{alias} License {version_label}"
            yield f"{alias} {version_label} License"
