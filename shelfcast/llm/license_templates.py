"""Default license notice templates: standard headers and short statements.

Long notices are listed both in full and by their opening text, which is often quoted on its own.
"""

from __future__ import annotations

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "no-derivatives",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One variant of a license notice, labeled with its SPDX identifier if it has one."""

    license: str
    category: str
    text: str


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) "
    "however caused and on any theory of liability, whether in contract, strict liability, or "
    "tort (including negligence or otherwise) arising in any way out of the use of this "
    "software, even if advised of the possibility of such damage."
)


def _build_notice_variants(opening: str, *endings: str) -> tuple[str, ...]:
    return (opening, *(f"{opening} {ending}" for ending in endings))


def _build_license_statements(*names: str) -> tuple[str, ...]:
    prefixes = (
        "Licensed under",
        "Released under",
        "Distributed under",
        "Available under",
        "Terms of",
    )
    return tuple(f"{prefix} {name}." for name in names for prefix in prefixes)


def _build_gnu_notices(name: str, version: str) -> tuple[str, ...]:
    def build_notices(work: str) -> tuple[str, ...]:
        disclaimer = (
            f"This {work} is distributed in the hope that it will be useful, but without any "
            "warranty; without even the implied warranty of merchantability or fitness for a "
            f"particular purpose. See the GNU {name} for more details. You should have received "
            f"a copy of the GNU {name} along with this {work}. If not,"
        )
        return _build_notice_variants(
            f"This {work} is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
            f"{disclaimer} see https://www.gnu.org/licenses.",
            f"{disclaimer} write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth "
            "Floor, Boston, MA 02110-1301 USA.",
        )

    return (
        _build_license_statements(f"the GNU {name}, version {version}")
        + build_notices("program")
        + build_notices("library")
    )


def _build_cc_notices(
    code: str, name: str, version: str, scope: str
) -> tuple[str, ...]:
    name = name.replace("Derivatives", "Derivs") if version == "3.0" else name
    return (
        f"CC {code} {version}",
        f"Creative Commons {name} {version} {scope} License.",
        f"Creative Commons {name} License {version}",
        *_build_license_statements(f"CC {code} {version}"),
    )


# Creative Commons license codes mapped to (name, category), followed by the supported versions.
_CC_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-NC": ("Attribution-NonCommercial", "non-commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non-commercial"),
    "BY-ND": ("Attribution-NoDerivatives", "no-derivatives"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "no-derivatives"),
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported"}

_LICENSE_TEXTS = {
    ("CC0-1.0", "public-domain"): ("CC0 1.0 Universal Public Domain Dedication.",),
    ("Unlicense", "public-domain"): _build_notice_variants(
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
        "software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means. In jurisdictions that recognize "
        "copyright laws, the author or authors of this software dedicate any and all copyright "
        "interest in the software to the public domain. We make this dedication for the benefit "
        "of the public at large and to the detriment of our heirs and successors. We intend this "
        "dedication to be an overt act of relinquishment in perpetuity of all present and future "
        'rights to this software under copyright law. The software is provided "as is", without '
        "warranty of any kind, express or implied, including but not limited to the warranties "
        "of merchantability, fitness for a particular purpose and noninfringement. In no event "
        "shall the authors be liable for any claim, damages or other liability, whether in an "
        "action of contract, tort or otherwise, arising from, out of or in connection with the "
        "software or the use or other dealings in the software. For more information, please "
        "refer to https://unlicense.org.",
    ),
    ("Apache-2.0", "permissive"): _build_license_statements(
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    )
    + _build_notice_variants(
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "as is" '
        "basis, without warranties or conditions of any kind, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the "
        "License.",
    ),
    ("BSD-2-Clause", "permissive"): _build_license_statements(
        "the BSD 2-Clause License"
    )
    + _build_notice_variants(_BSD_CONDITIONS, _BSD_DISCLAIMER),
    ("BSD-3-Clause", "permissive"): _build_license_statements(
        "the BSD 3-Clause License"
    )
    + _build_notice_variants(f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", _BSD_DISCLAIMER),
    ("ISC", "permissive"): _build_license_statements("the ISC License")
    + _build_notice_variants(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        'The software is provided "as is" and the author disclaims all warranties with regard to '
        "this software including all implied warranties of merchantability and fitness. In no "
        "event shall the author be liable for any special, direct, indirect, or consequential "
        "damages or any damages whatsoever resulting from loss of use, data or profits, whether "
        "in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software.",
    ),
    ("MIT", "permissive"): _build_license_statements("the MIT License")
    + _build_notice_variants(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. The Software is "
        'provided "as is", without warranty of any kind, express or implied, including but not '
        "limited to the warranties of merchantability, fitness for a particular purpose and "
        "noninfringement. In no event shall the authors or copyright holders be liable for any "
        "claim, damages or other liability, whether in an action of contract, tort or otherwise, "
        "arising from, out of or in connection with the Software or the use or other dealings in "
        "the Software.",
    ),
    ("AGPL-3.0", "copyleft"): _build_gnu_notices("Affero General Public License", "3"),
    ("GPL-2.0", "copyleft"): _build_gnu_notices("General Public License", "2"),
    ("GPL-3.0", "copyleft"): _build_gnu_notices("General Public License", "3"),
    ("LGPL-2.1", "copyleft"): _build_gnu_notices(
        "Lesser General Public License", "2.1"
    ),
    ("LGPL-3.0", "copyleft"): _build_gnu_notices("Lesser General Public License", "3"),
    ("MPL-2.0", "copyleft"): _build_license_statements("the Mozilla Public License 2.0")
    + _build_notice_variants(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0.",
    ),
    **{
        (f"CC-{code}-{version}", category): _build_cc_notices(
            code, name, version, scope
        )
        for code, (name, category) in _CC_LICENSES.items()
        for version, scope in _CC_VERSIONS.items()
    },
}

TEMPLATES = (
    *(
        LicenseTemplate(license, category, text)
        for (license, category), texts in _LICENSE_TEXTS.items()
        for text in (*texts, f"SPDX-License-Identifier: {license}")
    ),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
