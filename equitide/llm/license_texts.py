"""Texts of common public licences and their standard notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_FAMILY = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

BSD_FAMILY = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{condition}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<http://www.gnu.org/licenses/>."""

# Unversioned licences: SPDX identifier -> (title, text).
LICENSE_TEXTS = {
    "MIT": ("MIT License", MIT),
    "ISC": ("ISC License", ISC_FAMILY.format(condition=ISC_CONDITION)),
    "0BSD": ("BSD Zero Clause License", ISC_FAMILY.format(condition="")),
    "BSD-2-Clause": ("BSD 2-Clause License", BSD_FAMILY.format(condition="")),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        BSD_FAMILY.format(condition=BSD_THIRD_CONDITION),
    ),
    "Zlib": ("zlib License", ZLIB),
}

# Versioned licences: SPDX identifier prefix -> (title, versions).
LICENSE_FAMILIES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-SA": ("Creative Commons Attribution-NonCommercial-ShareAlike", ["4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["4.0"],
    ),
}

# The parts of a one-sentence notice, such as "This work is licensed under the MIT License".
NOTICE_SUBJECTS = ("", "This work is", "This file is", "This project is")
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_CONNECTORS = ("under", "under the", "under the terms of the")
ALL_RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def _iter_name_variants() -> Iterator[tuple[str, str]]:
    for identifier, (title, _) in LICENSE_TEXTS.items():
        yield from ((identifier, identifier), (identifier, title))
    for prefix, (title, versions) in LICENSE_FAMILIES.items():
        for version in versions:
            version_variants = {version, version.removesuffix(".0")}
            for name, variant in product(
                (prefix, f"{prefix} v", title, f"{title}, version"), version_variants
            ):
                yield f"{prefix}-{version}", f"{name} {variant}"


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for each known variant of a licence text or notice."""
    for identifier, (title, text) in LICENSE_TEXTS.items():
        for heading in ("", title, f"The {title}", f"The {title} ({identifier})"):
            yield identifier, f"{heading}\n\n{text}"
    yield "Apache-2.0", APACHE_HEADER
    yield "MPL-2.0", MOZILLA_HEADER
    for prefix in ("GPL", "LGPL", "AGPL"):
        yield f"{prefix}-3.0-or-later", GNU_HEADER.format(
            name=LICENSE_FAMILIES[prefix][0]
        )

    yield ALL_RIGHTS_RESERVED
    for identifier in dict(_iter_name_variants()):
        yield identifier, f"SPDX-License-Identifier: {identifier}"
    for (identifier, name), *notice_parts in product(
        _iter_name_variants(), NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_CONNECTORS
    ):
        yield identifier, " ".join([*notice_parts, name])
