"""Built-in licence catalogue: published licence texts, common aliases and notice templates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Licence categories, ordered from least to most restrictive.
CATEGORIES = [
    "public_domain",
    "permissive",
    "share_alike",
    "non_commercial",
    "no_derivatives",
    "reserved",
]

RESERVED_ID = "LicenseRef-All-Rights-Reserved"
_RESERVED_NOTICE = "All rights reserved."

_NOTICE_TEMPLATES = [
    "{} License",
    "License: {}",
    "SPDX-License-Identifier: {}",
    *[
        f"{subject}{verb} under {article}{{}}{noun}"
        for subject in (
            "",
            "This work is ",
            "This project is ",
            "This software is ",
            "Content is ",
            "Text is ",
        )
        for verb in ("licensed", "released", "distributed", "available")
        for article, noun in [
            ("", ""),
            ("the ", ""),
            ("the ", " License"),
            ("a ", " License"),
            ("the terms of the ", ""),
        ]
    ],
]

# SPDX identifier -> (category, aliases).
_SOFTWARE_LICENSES = {
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": (
        "permissive",
        ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2"],
    ),
    "MPL-2.0": (
        "share_alike",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    ),
    "Unlicense": ("public_domain", []),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"]),
}
_GNU_LICENSES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("share_alike", "Attribution-ShareAlike"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC-ND": ("no_derivatives", "Attribution-NonCommercial-NoDerivatives"),
}

# Published texts of the short licences and standard notices of the long ones.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

MIT = f"""{MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

ISC = f"""{ISC_GRANT}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
}
_PARAGRAPHS = {
    "MIT": MIT_GRANT,
    "ISC": ISC_GRANT,
    "BSD-3-Clause": _BSD_ENDORSEMENT,
    "Apache-2.0": APACHE_NOTICE,
    "MPL-2.0": MPL_NOTICE,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The ``canonical_sha256`` of each long licence's official text. Where three digests are listed, they cover the
# full text, the text up to and including "END OF TERMS AND CONDITIONS", and the text before that phrase.
_LONG_TEXT_DIGESTS = {
    ("Apache-2.0", "permissive"): [
        "03fd76d9d69405ce18cb041999723430c6bbf9b01ca6e7a545a7d4e0e67b14ed",
        "847ae0b61b16b5e3e732eceb27d6422fe2216674a86f32addb36a2f14a54285e",
        "9aea7ea0e5eae240506f81bbce5808e403cbb7b7a468ab550d77090acba17080",
    ],
    ("Artistic-1.0-Perl", "share_alike"): [
        "04c6140f678f16939dbbdc33c6b6d2a7c4ef25bdf8f18ef3c7d59759a38508b1"
    ],
    ("CC0-1.0", "public_domain"): [
        "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"
    ],
    ("GFDL-1.2", "share_alike"): [
        "dd6d1819ff4295e7a9946d8b4ee823fb77d4fb177ccff329ad356270c642decc"
    ],
    ("GFDL-1.3", "share_alike"): [
        "c021a0e3bfc005db33ca5c8a89ce76f06d32a408d8ab6d921a2db425a54cb5bd"
    ],
    ("GPL-1.0", "share_alike"): [
        "dbbc50e43faa0b03eb38009c9647cd459e10a1487e8de1bc119f67ad0cc49a84",
        "c459c505aaee035e95f796839851e837d6a6aa1b8ce16066b1d3b9d5549c88ac",
        "e18b90ff942214d3af1d3605c10996c20a3788ef228e3c504fc6b62cdd8484a7",
    ],
    ("GPL-2.0", "share_alike"): [
        "f023f08ba60d104d28c284ead697ec117531343ae2c4150923ea547590a40839",
        "d3fa282444ddfdfbb19e00867d9961734ea0a6aabfbc8b7b7b94265553eef733",
        "d15a1ef8e994aa0ca60ec3e83877cebe4187d7cce4c85ad31dd641970b5b808e",
    ],
    ("GPL-3.0", "share_alike"): [
        "a4a722bef5731f998469cfeb654df346513a2d964b1ac79d1d42605741b18978",
        "d050d0bb115a1fe14acf401a8fdfed3aa0c4ea50c877ec77cf4aee8213c9c215",
        "e8851998ede64b6085697363cacd884a4efd98352f8f772fe7efbef01ba8899a",
    ],
    ("LGPL-2.0", "share_alike"): [
        "347e98920a8ad4af8d53ed8d382f7b7fee33a39e8e8b129d74437d18ef8e456b",
        "2b255e4f0a1cd9e2eb60df7480288fdd75e5192bd3e7918b31dd3538c0fb9d37",
        "3240601e282717f45156adcd3628f182f9223116167f112dfc898e9cc6ad27e7",
    ],
    ("LGPL-2.1", "share_alike"): [
        "b8baec2a56f9b30c16db863d42bf413b6be866702400eff77df477f49a3c30fb",
        "ce0998676270507480d2bd560cb8683be3a8e2620be64291a1e2480651c7e719",
        "13a7862c689a66975aeeb7495b483f1833eb443ac2b23227cb3386f13bb950dd",
    ],
    ("LGPL-3.0", "share_alike"): [
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"
    ],
    ("MPL-1.1", "share_alike"): [
        "4e0e9e0de5caa0e45e3213fafb9cef5d7f37a7a80b4661681fb8641052e7eb5b"
    ],
    ("MPL-2.0", "share_alike"): [
        "a6c9694e00f8ba67e0de8a963004406d9a8521db9ecad41d8d728695e6e52a38"
    ],
}


def known_digests() -> Iterator[dict]:
    """Yield the ``license`` id, ``category`` and ``digest`` of each licence text too long to embed here."""
    for (license_id, category), digests in _LONG_TEXT_DIGESTS.items():
        yield from (
            {"license": license_id, "category": category, "digest": digest}
            for digest in digests
        )


def notice_patterns() -> list[str]:
    """Return the one-line notice templates, with ``{}`` as the placeholder for the licence name."""
    return list(_NOTICE_TEMPLATES)


def known_licenses() -> Iterator[dict]:
    """Yield each licence's ``license`` id, ``category``, ``names`` (id and aliases) and identifying ``texts``."""
    yield _make_entry(RESERVED_ID, "reserved", [], [_RESERVED_NOTICE])
    for license_id, (category, aliases) in _SOFTWARE_LICENSES.items():
        texts = [_PARAGRAPHS[license_id]] if license_id in _PARAGRAPHS else []
        if body := _FULL_TEXTS.get(license_id):
            titles = [
                "",
                f"{license_id} License",
                f"The {license_id} License",
                f"The {license_id} License ({license_id})",
            ]
            texts += [
                "\n".join(lines)
                for lines in product(titles, ["", _RESERVED_NOTICE], [body])
            ]
        yield _make_entry(license_id, category, aliases, texts)
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{title} {prefix}{number}"
                for title, prefix, number in product(
                    [family, f"GNU {family}", f"GNU {name}"],
                    ["", "v", "version "],
                    sorted({short_version, version}),
                )
            ]
            aliases += [f"{family}-{version}-only", f"{family}-{version}-or-later"]
            texts = [
                GNU_NOTICE.format(work=work, name=name, version=short_version)
                for work in ("program", "library")
            ]
            yield _make_entry(f"{family}-{version}", "share_alike", aliases, texts)
    for (terms, (category, name)), version in product(
        _CREATIVE_COMMONS.items(), ["2.0", "3.0", "4.0"]
    ):
        long_names = [
            f"Creative Commons {name} {version}{suffix}"
            for suffix in ("", " International", " Unported")
        ]
        yield _make_entry(f"CC-{terms}-{version}", category, long_names, [])


def _make_entry(
    license_id: str, category: str, aliases: list[str], texts: list[str]
) -> dict:
    return {
        "license": license_id,
        "category": category,
        "names": [license_id, *aliases],
        "texts": texts,
    }
