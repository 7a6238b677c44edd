"""Templates for common license texts and their one-line notices, labelled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. A match must include all ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_NOTICES = (
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version.""",
    "Licensed under the GNU {kind} General Public License, version {version}.",
)
_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2",
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "Dedicated to the public domain under CC0 1.0.", "CC0"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
    *(
        LicenseTemplate(
            spdx_id, notice.format(kind=kind, version=version), f"GNU {kind} {version}"
        )
        for spdx_id, (kind, version) in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", f"CC {code} 4"
        )
        for code in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-4.0",
            f"Licensed under a Creative Commons {name} 4.0 International License.",
            f"{name} 4",
        )
        for code, name in _CREATIVE_COMMONS.items()
    ),
)
