"""Public licence texts and notices detected by the licence scanner, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

# Full texts of short licences, and the official header notices of long ones.
TEXTS = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{_MIT_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS")}""",
    "Unlicense": f"""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.

{_MIT_WARRANTY.format("AUTHORS")}

For more information, please refer to <https://unlicense.org>""",
    "ISC": _ISC.format(
        ", provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0BSD": _ISC.format(""),
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format("""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""),
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU.format("General", "2"),
    "GPL-3.0-or-later": _GNU.format("General", "3"),
    "LGPL-3.0-or-later": _GNU.format("Lesser General", "3"),
    "AGPL-3.0-or-later": _GNU.format("Affero General", "3"),
}

# Names used in titles and one-line notices, in addition to the SPDX identifiers.
_LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
}
_GNU_FAMILIES = (
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Lesser General", "3"),
    ("AGPL", "Affero General", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This software is",
    "This project is",
    "Text is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the", "the terms of the")
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _build_license_names() -> dict[str, tuple[str, ...]]:
    names = dict.fromkeys(TEXTS, ()) | _LICENSE_NAMES
    for acronym, family, version in _GNU_FAMILIES:
        titles = (f"GNU {family} Public License", f"GNU {acronym}", acronym)
        suffixes = (f"version {version}", f"v{version}", f"v{version}.0")
        names[f"{acronym}-{version}.0-only"] = tuple(
            f"{title} {suffix}" for title in titles for suffix in suffixes
        )
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            title = f"Creative Commons {' '.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} {version}"
            names[f"CC-{terms}-{version}"] = (
                title,
                f"{title} License",
                f"{title} {scope}",
                f"{title} {scope} License",
            )
    return names


def get_long_license_texts() -> dict[str, str]:
    """Load the full texts of long licences. A GNU text alone grants no later version, so it has the ``-only`` id."""
    resources = files("desklake.llm").joinpath("legal").iterdir()
    return dict(
        sorted(
            (file.name.removesuffix(".txt"), file.read_text("utf-8"))
            for file in resources
        )
    )


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every variant of each licence: full text, titled text and notice."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in get_long_license_texts().items():
        # Copies often omit the "how to apply" appendix that follows the terms.
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for variant in dict.fromkeys((text, terms + end_marker, terms)):
            yield license_id, variant
    for license_id, names in _build_license_names().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        if license_id in TEXTS:
            for title in ("", *names, *(f"The {name}" for name in names)):
                yield license_id, f"{title}\n{TEXTS[license_id]}"
        for name, subject, verb, article in product(
            (license_id, *names), _SUBJECTS, _VERBS, _ARTICLES
        ):
            yield license_id, f"{subject} {verb} under {article} {name}"
