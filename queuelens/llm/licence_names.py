"""Names of licences, and the notices that state them."""

from __future__ import annotations

from collections.abc import Iterator

# SPDX identifier: version, and the names that stand before it.
_VERSIONED = {
    "Apache-2.0": ("2.0", ["Apache License", "Apache Software License", "Apache"]),
    "Artistic-2.0": ("2.0", ["Artistic License"]),
    "BlueOak-1.0.0": ("1.0.0", ["Blue Oak Model License"]),
    "BSL-1.0": ("1.0", ["Boost Software License"]),
    "EPL-1.0": ("1.0", ["Eclipse Public License", "EPL"]),
    "EPL-2.0": ("2.0", ["Eclipse Public License", "EPL"]),
    "MPL-1.1": ("1.1", ["Mozilla Public License", "MPL"]),
    "MPL-2.0": ("2.0", ["Mozilla Public License", "MPL"]),
    "OFL-1.1": ("1.1", ["SIL Open Font License", "Open Font License", "OFL"]),
}
_GNU = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}
_UNVERSIONED = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU Library General Public License v2", "LGPL version 2", "LGPLv2", "LGPL 2.0", "LGPLv2.0"],
    "MIT": ["MIT License", "MIT License (MIT)", "Expat License"],
    "Unicode-3.0": ["Unicode License v3"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LATER = ["", " only", " or later", " or newer", " or any later version", " or (at your option) any later version"]

_GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, {version}.\n\nThis {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.\n\n"
    "You should have received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
)
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)


def _numbered(name: str, version: str) -> list[str]:
    """``name`` with its version as usually written: 2.0, v2.0, version 2, and GPLv2 for short names."""
    forms = [version, version.removesuffix(".0")]
    glued = [f"{name}v{v}" for v in forms] if name.isupper() else []
    return [f"{name} {mark}{v}" for v in forms for mark in ("", "v", "v. ", "version ")] + glued


def names() -> Iterator[tuple[str, str]]:
    """SPDX identifier and name of each licence, once for every usual spelling."""
    for licence, (version, titles) in _VERSIONED.items():
        yield from ((licence, form) for title in titles for form in _numbered(title, version))
    for licence, titles in _UNVERSIONED.items():
        yield from ((licence, title) for title in titles)
    for short, (title, versions) in _GNU.items():
        for version in versions:
            for name in (title, title.removeprefix("GNU "), f"{title} ({short})", f"GNU {short}", short):
                yield from ((f"{short}-{version}", form + later) for form in _numbered(name, version) for later in _LATER)
    for short, title in _CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            for name in (f"CC {short} {version}", f"Creative Commons {title} {version}", f"Creative Commons {title} {version} {scope}"):
                yield from ((f"CC-{short}-{version}", form) for form in (name, f"{name} License", f"{name} (CC {short} {version})"))


def notices() -> Iterator[tuple[str, str]]:
    """SPDX identifier and text of each notice: one-line statements, and the longer ones put at the head of files."""
    identifiers = set()
    for licence, name in names():
        identifiers.add(licence)
        yield licence, f"Licensed under the {name}"
    for licence in sorted(identifiers):
        yield from ((licence, f"Licensed under the {licence}{end}") for end in ("", "-only", "-or-later"))
    yield "Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'
    yield "MPL-2.0", _MPL_NOTICE
    gnu = [(f"{short}-{v}", title, v) for short, (title, versions) in _GNU.items() if short != "GFDL" for v in versions]
    for licence, name, version in [*gnu, ("LGPL-2.0", "GNU Library General Public License", "2.0")]:
        v = version.removesuffix(".0")
        for work in ("program", "library", "file", "software"):
            for extent in (f"version {v}", f"version {v} of the License", f"either version {v} of the License, or (at your option) any later version"):
                yield licence, _GNU_NOTICE.format(work=work, name=name, version=extent)
