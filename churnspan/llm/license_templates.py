"""Templates for the licence scanner: published licence texts and notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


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
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"the GNU {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-{version}", f"{name} {version}")
        for terms in _CC_LICENSES
        for version in ("3.0", "4.0")
        for name in (
            f"CC {terms}",
            f"a Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))}",
        )
    ),
)

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT}"),
    Template("Apache-2.0", _APACHE),
    Template("MPL-2.0", _MPL),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("LicenseRef-Reserved", "All rights reserved."),
    *(
        Template(spdx, _GNU.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(Template(spdx, f"Licensed under {name}.") for spdx, name in _LICENSE_NAMES),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES)
    ),
)
