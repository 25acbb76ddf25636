"""Templates for common licenses by SPDX identifier: notices, standard headers and full texts."""

from importlib.resources import files

# Identifier for notices that grant no rights. Any actual license in the same file takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS = [
    *((code, title, "4.0", "International") for code, title in _CC_CONDITIONS.items()),
    *(
        (code, title.replace("NoDerivatives", "NoDerivs"), "3.0", "Unported")
        for code, title in _CC_CONDITIONS.items()
    ),
]

# The names used for each license in notices. Older versions must be listed too, or they would be
# misclassified as the newer version.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache License 2.0",
    ],
    "Artistic-2.0": ["Artistic License, Version 2.0", "Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {title} {version} {scope} License",
        ]
        for code, title, version, scope in _CREATIVE_COMMONS
    },
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GNU GPL v2",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GNU GPL v3",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
}
# Unversioned license names. A versioned license in the same file takes precedence.
LICENSE_FAMILIES = {
    "LicenseRef-AGPL": "GNU Affero General Public License",
    "LicenseRef-Apache": "Apache License",
    "LicenseRef-BSD": "BSD License",
    "LicenseRef-GPL": "GNU General Public License",
    "LicenseRef-LGPL": "GNU Lesser General Public License",
}
_NOTICE_TEMPLATES = [
    "{name}",
    "Licensed under {name}",
    "Licensed under the {name}",
    "Released under the {name}",
    "Distributed under the terms of the {name}",
    "This work is licensed under the {name}",
]
_TAG_TEMPLATES = ["SPDX-License-Identifier: {identifier}", "License: {identifier}"]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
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

_LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD.format(endorsement=""),
    "BSD-3-Clause": _BSD.format(endorsement=_BSD_ENDORSEMENT),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.0": _GNU_HEADER.format(kind="Library General", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "MIT": _MIT,
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Titles used to distinguish licenses whose texts are nearly identical.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    **{
        f"CC-{code}-{version}": f"{title} {version} {scope}"
        for code, title, version, scope in _CREATIVE_COMMONS
    },
}

_FULL_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in (files("fundspark.llm") / "license_texts").iterdir()
    if file.name.endswith(".txt")
)

# (license identifier, template text) pairs. A license can have multiple templates.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *_LICENSE_TEXTS.items(),
    *_FULL_TEXTS,
    *_TITLES.items(),
    *(
        (spdx_id, notice.format(name=name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
    *(
        (spdx_id, notice.format(name=name))
        for spdx_id, name in LICENSE_FAMILIES.items()
        for notice in _NOTICE_TEMPLATES
    ),
    *(
        (spdx_id, tag.format(identifier=spdx_id))
        for spdx_id in _LICENSE_NAMES
        for tag in _TAG_TEMPLATES
    ),
)
