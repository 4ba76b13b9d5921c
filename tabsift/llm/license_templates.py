"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple

# Sentinel: read the licence from the SPDX expression that follows the matched text.
LICENSE_FROM_TAG = "*"


class Template(NamedTuple):
    """One variant of a licence text or of a notice that refers to it.

    Words in ``{braces}`` are placeholders, e.g. for a name, and ``{}`` matches an optional clause
    number. A ``text`` found without its ``rest`` still matches but is reported as modified.
    """

    license: str
    text: str
    rest: str = ""


# Licence titles as they appear in one-line notices.
_TITLES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Licence texts and standard file headers, in their official wording.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {THE AUTHORS OR COPYRIGHT HOLDERS} BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND {THE AUTHOR} DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL {THE AUTHOR} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: {} Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. {}
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ADVERTISING = """{} All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by {the
organization}."""
_BSD_NAMES = [
    "{} Neither the name of {the copyright holder} nor the names of {its} contributors may",
    "{} The name of {the author} may not",
]
_BSD_ENDORSEMENT = """be used to endorse or promote products derived from this software without
specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {THE COPYRIGHT HOLDERS AND CONTRIBUTORS} "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {THE
COPYRIGHT HOLDER OR CONTRIBUTORS} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of {name} as
published by the Free Software Foundation, either {version} of the License, or (at your option) any
later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def standard_templates() -> list[Template]:
    """Return templates for common licences and notices, the SPDX tag and "All rights reserved"."""
    titles = dict(_TITLES)
    for code in _CREATIVE_COMMONS:
        full_name = "-".join(_CONDITIONS[condition] for condition in code.split("-"))
        titles[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0",
            f"a Creative Commons {full_name} 4.0",
        ]
    templates = [
        Template("MIT", _MIT, _MIT_DISCLAIMER),
        Template("ISC", _ISC, _ISC_DISCLAIMER),
        Template("BSD-2-Clause", _BSD, _BSD_DISCLAIMER),
        *[
            Template(
                spdx_id,
                f"{_BSD} {ad_clause} {name_clause} {_BSD_ENDORSEMENT}",
                _BSD_DISCLAIMER,
            )
            for spdx_id, ad_clause in (
                ("BSD-3-Clause", ""),
                ("BSD-4-Clause", _BSD_ADVERTISING),
            )
            for name_clause in _BSD_NAMES
        ],
        Template("Apache-2.0", _APACHE),
        Template("MPL-2.0", _MOZILLA),
        Template("Unlicense", _UNLICENSE),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        Template(LICENSE_FROM_TAG, "SPDX-License-Identifier:"),
    ]
    for spdx_id, names in titles.items():
        notices = [
            f"licensed under {prefix}{name}"
            for prefix in ("", "the terms of ")
            for name in names
        ]
        if "GPL" in spdx_id:
            name, version = names[0].split(", ")
            notices.append(_GNU.format(name=name, version=version))
        templates += [Template(spdx_id, notice) for notice in notices]
    return templates
