"""Wording of common licences and licence notices, each under its SPDX identifier."""

# Names that contain one another, such as GPL and AGPL, all need a template: the one with most words found counts.
GNU_NOTICES = tuple(
    (
        f"{name}-{version}",
        f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
        f"License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or "
        "(at your option) any later version.",
    )
    for name, kind, version, mark in (
        ("GPL", "General", "3.0", ":"),
        ("GPL", "General", "2.0", ";"),
        ("AGPL", "Affero General", "3.0", ":"),
        ("LGPL", "Lesser General", "3.0", ":"),
        ("LGPL", "Lesser General", "2.1", ";"),
        ("LGPL", "Library General", "2.0", ";"),
    )
    for work in ("program", "library")
)
GNU_LINES = tuple(
    (f"{name}-{version}", f"This work is licensed under the GNU {kind} Public License, version {version.removesuffix('.0')}.")
    for name, kind, version in (
        ("GPL", "General", "3.0"),
        ("GPL", "General", "2.0"),
        ("AGPL", "Affero General", "3.0"),
        ("LGPL", "Lesser General", "3.0"),
        ("LGPL", "Lesser General", "2.1"),
    )
)
CREATIVE_COMMONS = tuple(
    (f"CC-{name}-{version}", text)
    for name, words in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic"))
    for text in (
        f"Licensed under CC {name} {version}.",
        f"This work is licensed under a Creative Commons {words} {version} {scope} License.",
    )
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    *GNU_LINES,
    *GNU_NOTICES,
    ("BSD-1-Clause", BSD[0]),
    ("BSD-2-Clause", " ".join(BSD[:2])),
    ("BSD-3-Clause", " ".join(BSD)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    *CREATIVE_COMMONS,
)
