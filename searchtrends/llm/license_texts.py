"""Wording of common licenses and of the notices that name them, by SPDX identifier."""

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

#: Names and versions within a wording, as a pattern over its lower-case words with single spaces.
NAMES = (
    r"\b(?:[al]?gplv\d(?: \d)?|(?:version|mit|apache|gnu|[al]?gpl|mozilla|mpl|isc|bsd|cc0?|creative)"
    r"(?: (?:license|version|v|v?\d|general|public|lesser|library|affero|[al]?gpl|clause|universal|international|unported"
    r"|by|nc|nd|sa|commons|attribution|noncommercial|noderivatives|sharealike))+)\b"
)
#: Words of a name that a notice may leave out.
OPTIONAL = {"license", "version", "v", "general", "public", "clause", "universal", "international", "unported"}
#: Words that make another license of a name when they stand within it.
CHANGES_NAME = """lesser library affero documentation nc nd sa non noncommercial commercial no noderivatives noderivs derivatives
sharealike share alike zero clear modern 0 1 2 3 4 5 6 7 8 9 v1 v2 v3 v4"""


def _notices(*names: str) -> list[str]:
    return [f"{verb} under {name}" for name in names for verb in ("Licensed", "Released")]


def _gnu(kind: str, short: str, version: str) -> list[str]:
    """Notices of a GNU license, and the header that its authors ask for in each file."""
    full = f"GNU {kind}General Public License"
    return [
        *_notices(f"the {full}, version {version}", f"the {full} v{version}", f"the GNU {short} version {version}", f"the GNU {short} v{version}"),
        *_notices(f"the {short} version {version}", f"the {short} v{version}", f"{short}v{version}", f"the {short}v{version}", f"{short}-{version}"),
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by
        the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""",
    ]


def _creative_commons() -> dict[str, list[str]]:
    long = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    out = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        words = "-".join(long[k] for k in kind.split("-"))
        for version, area in (("4.0", "International"), ("3.0", "Unported")):
            out[f"CC-{kind}-{version}"] = [
                *_notices(f"CC {kind} {version}"),
                f"This work is licensed under a Creative Commons {words} {version} {area} License",
            ]
    return out


BSD_1 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""
BSD_2 = f"""{BSD_1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3 = f"""{BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

LICENSES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software. """
        + WARRANTY,
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "GPL-3.0": _gnu("", "GPL", "3"),
    "GPL-2.0": _gnu("", "GPL", "2"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-2.0": _gnu("Library ", "LGPL", "2"),
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3"),
    "MPL-2.0": [
        *_notices("the Mozilla Public License, version 2.0", "the Mozilla Public License v2.0", "the MPL 2.0", "MPL-2.0"),
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at""",
    ],
    "MPL-1.1": [
        *_notices("the Mozilla Public License, version 1.1", "the MPL 1.1", "MPL-1.1"),
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
        file except in compliance with the License.""",
    ],
    "ISC": [
        *_notices("the ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD-3-Clause": [*_notices("the BSD 3-Clause License"), BSD_3],
    "BSD-2-Clause": [*_notices("the BSD 2-Clause License"), BSD_2],
    "BSD-1-Clause": [*_notices("the BSD 1-Clause License"), BSD_1],
    **_creative_commons(),
    "CC0-1.0": _notices("CC0 1.0 Universal"),
}
