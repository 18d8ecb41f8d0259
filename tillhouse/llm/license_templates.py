"""Templates for common license texts and notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text to search for. A match must contain every word in `required`, since short notices are nearly identical."""

    license: str
    kind: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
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

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# The SPDX identifier, variant (the word before "General Public License") and version of each GNU license.
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _build_gnu_templates(
    spdx_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"GNU {variant} General Public License"
    required = f"GNU {variant} {version}"
    return [
        LicenseTemplate(
            spdx_id, "text", _GNU_HEADER.format(name=name, version=version), required
        ),
        LicenseTemplate(
            spdx_id, "notice", f"licensed under the {name}, version {version}", required
        ),
    ]


def _build_creative_commons_templates(terms: str) -> list[LicenseTemplate]:
    name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    return [
        LicenseTemplate(
            f"CC-{terms}-4.0",
            "notice",
            f"licensed under CC {terms} 4.0",
            f"CC {terms} 4",
        ),
        LicenseTemplate(
            f"CC-{terms}-4.0",
            "notice",
            f"Creative Commons {name} 4.0 International",
            f"{name} 4",
        ),
    ]


_BASE_TEMPLATES = [
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("MIT", "notice", "released under the MIT License", "MIT"),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("ISC", "notice", "released under the ISC License", "ISC"),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "text", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"
    ),
    LicenseTemplate("Apache-2.0", "text", _APACHE_HEADER, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        "notice",
        "licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate("MPL-2.0", "text", _MOZILLA_HEADER, "Mozilla 2"),
    LicenseTemplate("Unlicense", "text", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "notice", "CC0 1.0 Universal", "CC0"),
    *[
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ],
    *[
        template
        for terms in _CREATIVE_COMMONS_LICENSES
        for template in _build_creative_commons_templates(terms)
    ],
]

COMMON_LICENSES = (
    *_BASE_TEMPLATES,
    *[
        LicenseTemplate(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in dict.fromkeys(template.license for template in _BASE_TEMPLATES)
    ],
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
)
