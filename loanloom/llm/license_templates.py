"""Default license texts and notices used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, named by its SPDX identifier where available."""

    license: str
    text: str


# Published text of the short licenses, and standard notices for the long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# Prefixes and license titles used to build one-sentence notices.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
_LICENSE_TITLES = (
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("ISC", "the ISC License"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
)

TEMPLATES = (
    LicenseTemplate(
        "AGPL-3.0", _GNU_NOTICE.format(name="Affero General Public License", version=3)
    ),
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE),
    LicenseTemplate("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    LicenseTemplate("BSD-3-Clause", _BSD_ENDORSEMENT),
    LicenseTemplate(
        "GPL-2.0", _GNU_NOTICE.format(name="General Public License", version=2)
    ),
    LicenseTemplate(
        "GPL-3.0", _GNU_NOTICE.format(name="General Public License", version=3)
    ),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate(
        "LGPL-3.0", _GNU_NOTICE.format(name="Lesser General Public License", version=3)
    ),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    LicenseTemplate("MPL-2.0", _MPL_NOTICE),
    LicenseTemplate("Proprietary", "All rights reserved."),
    LicenseTemplate("Unlicense", _UNLICENSE_NOTICE),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {title}.")
        for spdx_id, title in _LICENSE_TITLES
        for prefix in _NOTICE_PREFIXES
    ),
)
