"""Templates for common public licences: full texts, short notices and SPDX tags."""

import re
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for matching a licence. Several templates may share a `license` id.

    A match must contain the `required` phrases verbatim, such as the licence name and version.
    """

    license: str
    text: str
    required: tuple[str, ...] = ()


# Published licence texts and standard headers, by SPDX id.
_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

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

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details."""

# GNU licences: SPDX id -> (full name, version).
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_REQUIRED_PHRASES = {
    **{
        license: (name, f"either {version} of")
        for license, (name, version) in _GNU.items()
    },
    "Apache-2.0": ("Apache License 2.0",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
}

NO_LICENSE = "All-Rights-Reserved"

# Long licence texts are stored verbatim in resource files named by licence id.
LONG_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in sorted(
        (resources.files(__package__) / "license_texts").iterdir(), key=str
    )
}

FULL_TEXTS = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_WARRANTY_DISCLAIMER}""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_NO_ENDORSEMENT),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    **{
        license: _GNU_HEADER.format(name=name, version=version)
        for license, (name, version) in _GNU.items()
    },
    NO_LICENSE: "All rights reserved.",
}

# Notices have the form "<subject> <verb> under <licence name>".
_SUBJECTS = ("", "This work is", "This project is", "This software is")
VERBS = ("licensed", "released", "distributed", "available")
_ARTICLE = re.compile("^(?:a|the) ")
_CC_VERSIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "GPL": ("the GNU General Public License", "the GPL"),
    **{
        license: (
            f"the {name}, version {version}",
            f"the {license.partition('-')[0]}v{version}",
        )
        for license, (name, version) in _GNU.items()
    },
    "CC0-1.0": ("CC0 1.0",),
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"a Creative Commons {terms} {version} {scope} License",
        )
        for code, terms in _CC_TERMS.items()
        for version, scope in _CC_VERSIONS.items()
    },
}

# Source files declare their licence in an SPDX tag. GNU id suffixes say if later versions apply.
TAG = "SPDX-License-Identifier:"
_GNU_SUFFIXES = ("", "-only", "-or-later")

TEMPLATES = (
    *(Template(*item) for item in LONG_TEXTS.items()),
    *(
        Template(license, text, _REQUIRED_PHRASES.get(license, ()))
        for license, text in FULL_TEXTS.items()
    ),
    *(
        Template(license, f"{TAG} {license}{suffix}", (f"{TAG} {license}",))
        for license in _NAMES
        for suffix in (_GNU_SUFFIXES if license in _GNU else [""])
    ),
    *(
        Template(license, f"{subject} {verb} under {name}", (_ARTICLE.sub("", name),))
        for license, names in _NAMES.items()
        for name in names
        for subject in _SUBJECTS
        for verb in VERBS
    ),
)
