"""Built-in license templates: notices, standard headers and full texts of common licenses.

Licenses are keyed by SPDX identifier. The templates use the published wording of each license.
"""

from __future__ import annotations

from importlib.resources import files

# Assigned to files that only reserve their rights. Any grant in the same file takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

FULL_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=str)
    if file.name.endswith(".txt")
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        key: _GNU_HEADER.format(name=name, version=v)
        for key, (name, v) in _GNU_LICENSES.items()
    },
}

_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "Unlicense": "Unlicense",
    **{
        key: f"{name}, version {version}"
        for key, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": f"Creative Commons {name} 4.0 International License"
        for code, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = (
    *_HEADERS.items(),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
    *_TITLES.items(),
    *(
        (key, f"This work is licensed under the {title}")
        for key, title in _TITLES.items()
    ),
    *((key, f"Released under the {title}") for key, title in _TITLES.items()),
    *((key, f"Licensed under {key}") for key in _TITLES),
    *((key, f"SPDX-License-Identifier: {key}") for key in _TITLES),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *FULL_LICENSE_TEXTS.items(),
    # Match on the heading, because the body of this license is nearly identical to GPL-3.0.
    ("AGPL-3.0", "GNU Affero General Public License, Version 3, 19 November 2007"),
)

# Known false positives that resemble a short template. "Mit" is German for "with".
NEGATIVE_TEMPLATES = (
    (None, "Clause 2"),
    (None, "Clause 3"),
    (None, "Mit"),
    (None, "Reserved"),
)
