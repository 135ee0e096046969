"""Templates for the license scan: the published text of licenses and their notices, by SPDX identifier.

Long licenses are stored verbatim in the ``licenses`` directory.
"""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must contain every phrase in ``marks`` verbatim, regardless of similarity.

    These required phrases distinguish licenses whose texts differ only in a name or a version.
    """

    license: str
    text: str
    marks: tuple[str, ...] = ()


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization."""

# Clauses that distinguish MIT-0, the JSON license and 0BSD from the MIT and ISC licenses.
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software"""
_JSON_CONDITION = "The Software shall be used for Good, not Evil"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to
the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you
wrote the original software. If you use this software in a product, an acknowledgment in the product documentation
would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS
IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# The name and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Creative Commons license abbreviations, mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A one-sentence notice is one of these prefixes, followed by one of the license names below.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "Text is available under",
)

_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Zlib", "the zlib License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, Version 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the GNU {name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (spdx, f"the GNU {name} v{version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (spdx, f"the {spdx.partition('-')[0]}v{version}")
        for spdx, (_, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{abbrev}-{version}", f"CC {abbrev} {version}")
        for abbrev in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
    ),
    *(
        (f"CC-{abbrev}-4.0", f"a Creative Commons {name} 4.0 International License")
        for abbrev, name in _CREATIVE_COMMONS_LICENSES.items()
    ),
)

# Licenses whose full text is stored in a file. Those that closely resemble another license require a title match.
_FULL_TEXTS = {
    "Apache-2.0": (),
    "Artistic-1.0-Perl": (),
    "CC0-1.0": (),
    "MPL-2.0": (),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3",),
    **{
        spdx: (f"GNU {name} Version {version}",)
        for spdx, (name, version) in _GNU_LICENSES.items()
        if spdx != "AGPL-3.0"
    },
}


def builtin_templates() -> list[LicenseTemplate]:
    """Return the built-in templates: full texts, file headers, one-sentence notices and SPDX tags."""
    bsd4_clauses = f"{_BSD_ADVERTISING_CLAUSE} {_BSD_THIRD_CLAUSE.replace('3.', '4.')}"
    return [
        *(
            LicenseTemplate(spdx, load_license_text(spdx), required_phrases)
            for spdx, required_phrases in _FULL_TEXTS.items()
        ),
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate(
            "MIT-0",
            _MIT.replace(_MIT_CONDITION, ""),
            ("to do so. The Software is provided",),
        ),
        LicenseTemplate(
            "JSON",
            _MIT.replace(_MIT_CONDITION, f"{_MIT_CONDITION}. {_JSON_CONDITION}"),
            ("Good, not Evil",),
        ),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate(
            "0BSD",
            _ISC.replace(_ISC_CONDITION, ""),
            ("hereby granted. The Software is provided",),
        ),
        LicenseTemplate("Zlib", _ZLIB),
        LicenseTemplate("BSD-2-Clause", _BSD.format(third_clause="")),
        LicenseTemplate("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        LicenseTemplate(
            "BSD-4-Clause",
            _BSD.format(third_clause=bsd4_clauses),
            ("All advertising materials",),
        ),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER, ("Apache License, Version 2.0",)),
        LicenseTemplate(
            "MPL-2.0", _MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",)
        ),
        LicenseTemplate(
            "Unlicense", _UNLICENSE, ("free and unencumbered", "public domain")
        ),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *(
            LicenseTemplate(
                spdx,
                _GNU_HEADER.format(name=name, version=version),
                (f"GNU {name}", f"version {version}"),
            )
            for spdx, (name, version) in _GNU_LICENSES.items()
        ),
        *(
            LicenseTemplate(spdx, f"{prefix} {name}.", (_strip_article(name),))
            for spdx, name in _LICENSE_NAMES
            for prefix in _NOTICE_PREFIXES
        ),
        *(
            LicenseTemplate(
                spdx, f"SPDX-License-Identifier: {spdx}", (f"Identifier: {spdx}",)
            )
            for spdx in dict(_LICENSE_NAMES)
        ),
    ]


def load_license_text(spdx: str) -> str:
    """Load the full text of a bundled license by its SPDX identifier."""
    return (
        files(__package__)
        .joinpath("licenses", f"{spdx}.txt")
        .read_text(encoding="utf-8")
    )


def _strip_article(name: str) -> str:
    return name.removeprefix("the ").removeprefix("a ")
