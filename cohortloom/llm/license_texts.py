"""Default reference texts for the licence scan, keyed by SPDX identifier."""

# Published texts of the short permissive licences, split into reusable clauses.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
}

# Precomputed ``license_digests`` of the long licences' published texts. A text with a "how to apply" appendix also
# has a digest without it, and a text with an address after its copyright line also has a digest of its single-line
# form. Regenerate these whenever the canonical form changes.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "af46805e958223524fa23f05678aea12e07fe9ae7f8f1fa30249ec475c5e2d85"),
    ("Apache-2.0", "a708ec017cc4b7dbb949435da7e9a8d9f019e890034d3f58ef96a1262e113f22"),
    (
        "Artistic-1.0-Perl",
        "81d7fb04a49281e9b6abcd27d8e82132fb4e4fdea6a0959d40bceae6dc798c66",
    ),
    ("CC0-1.0", "dccfd5e20f87444d557eea9eeb8559b283e4be2487b1ee64debd02eaaf7b8d85"),
    (
        "GFDL-1.2-only",
        "27d2611ca2b7c2bb36142f88445b8132f8ab98b50f16d95246ff6ebdc12119cc",
    ),
    (
        "GFDL-1.2-only",
        "7acd588a3ac11b4ba0bd2f81d0d445ea820adabdd120a7b4e0092753a02897ab",
    ),
    (
        "GFDL-1.3-only",
        "bad1f1459d1ad9bf718030c8e71afcd0b1ede3c28e24666ee17803ce534904d7",
    ),
    (
        "GFDL-1.3-only",
        "5af7eb8d68473d6dafe9d040b3c0e8e1dcd472afc1a004e8c429940287f37c32",
    ),
    (
        "GPL-1.0-only",
        "5975c9cf845cd28a00951d6b9d33fd9f1c0b6ea948ee57e76d0d19a09e4c8b5e",
    ),
    (
        "GPL-1.0-only",
        "1b7753016773eb584d1fbab6ed2b975dd133754600e0c4feb9a15b85a6e0d4fa",
    ),
    (
        "GPL-1.0-only",
        "ab8415742047f92e1b18c0dcfbcefba7a89e20d1d6c2f6badb8dd98ca45e1699",
    ),
    (
        "GPL-1.0-only",
        "e5c422aba6ed065fca97e0d08008da6ab0af591e430a465d2afdb7ab26cd2626",
    ),
    (
        "GPL-2.0-only",
        "14ff0915d4bca8843c0562714baffbca60f5598510a2ca23c29ecfcbaa098ffd",
    ),
    (
        "GPL-2.0-only",
        "0623504eef1aa83665a5864f20ccd7944235f94689c15d9ad220bf8faf1041d9",
    ),
    (
        "GPL-2.0-only",
        "d59445f56ce3ece2468c92b4891cd3afc5d75ae7ca438d42ff3afe3cbfe60a8c",
    ),
    (
        "GPL-2.0-only",
        "01b49cf1b7313e47ddf65636c2f4c30d68b894e10d83892afa9202810c76591a",
    ),
    (
        "GPL-3.0-only",
        "593b1d87917d0ef663e8e0dbe5cf27cdd9aec8253360e14bc6dca79745f286ae",
    ),
    (
        "GPL-3.0-only",
        "3af1e9266d40f2653f4ff3308992a02e463a7da2808b97c1c99a8808bc0afd8f",
    ),
    (
        "LGPL-2.0-only",
        "0d72e37461a793ea4a923ea57e4447b852aa3604d3c3ea98046dd295271ad316",
    ),
    (
        "LGPL-2.0-only",
        "d036619d6e49eee5ce40d11f3ffc1126374cfd0a7b24b4a38e28ca10a32a71c7",
    ),
    (
        "LGPL-2.0-only",
        "fd910f7f6ed160854fac6128b22dbc9ace5298b28a8d3e422f62dc71220b82d8",
    ),
    (
        "LGPL-2.0-only",
        "0072964d23009525a9ccd8a6374820ab8fe39f0e4c9ecc7fb00f9e07700526ad",
    ),
    (
        "LGPL-2.1-only",
        "f008f73809ef053376744b7feb806168dd74996cd6ac20e9698a2498fa222145",
    ),
    (
        "LGPL-2.1-only",
        "4d5d8a10c3aaa5f43b9dd313eed3119e7cfa298b39a67c2f62a719d40a4ef33b",
    ),
    (
        "LGPL-2.1-only",
        "e6c013498c6ac5835f02980157d1c4fa45e7dd92f56a8e3fe7a686363fbe6f17",
    ),
    (
        "LGPL-2.1-only",
        "768012f534e78c2da7a535f5bf5e5dfb7785d6464260ccc952f75c61c9a82e71",
    ),
    (
        "LGPL-3.0-only",
        "1c0828b7157d1e85da0ebf0a3f7672597918ad206dd1db52f1167181545ad812",
    ),
    ("MPL-1.1", "421777bacb36dcb68fce4596d99683704824c76ff7499edbc0d9e23e046eda1f"),
    ("MPL-2.0", "2db1d1dae326ec51550b52a2835ce6d95c6c6ec11eb30fe7f66f09412fe819dc"),
)

# Licence names as they appear in titles and one-line notices.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPL 3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL 2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL 3"),
    "ISC": ("ISC License",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPL 2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL 3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
}

# Phrases that precede the licence name in a one-line notice.
_SUBJECTS = (
    "",
    "This work is",
    "This document is",
    "This file is",
    "This project is",
    "This software is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "the terms of the")

# Notices that do not follow the template above.
_NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Licence grant paragraphs from each publisher's recommended file header.
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License as published by the Free Software Foundation; either version {version} of the License, or (at your
option) any later version.
"""
_GNU_WORKS = ("program", "library", "file")
_GNU_KINDS_AND_VERSIONS = {
    "AGPL-3.0-or-later": ("Affero", "3"),
    "GPL-2.0-or-later": ("", "2"),
    "GPL-3.0-or-later": ("", "3"),
    "LGPL-2.0-or-later": ("Library", "2"),
    "LGPL-2.1-or-later": ("Lesser", "2.1"),
    "LGPL-3.0-or-later": ("Lesser", "3"),
}


def get_known_license_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for full texts with and without a title, SPDX tags, headers and notices."""
    prefixes = [f"{subject} {verb}" for subject in _SUBJECTS for verb in _VERBS]
    variants = [
        *FULL_TEXTS.items(),
        *_NOTICES.items(),
        ("Apache-2.0", _APACHE_HEADER),
        ("MPL-2.0", _MOZILLA_HEADER),
    ]
    for license_id, (kind, version) in _GNU_KINDS_AND_VERSIONS.items():
        variants += [
            (license_id, _GNU_HEADER.format(work=work, kind=kind, version=version))
            for work in _GNU_WORKS
        ]
    for license_id, names in LICENSE_NAMES.items():
        phrases = [f"{article} {name}" for article in _ARTICLES for name in names]
        # Don't prefix abbreviations with "a": "a GPL" and "AGPL" have the same canonical form.
        phrases += [f"a {name}" for name in names if name.endswith("License")]
        texts = [f"SPDX-License-Identifier: {license_id}"]
        texts += [f"{prefix} {phrase}" for prefix in prefixes for phrase in phrases]
        if license_id in FULL_TEXTS:
            texts += [
                f"{article} {name}\n{FULL_TEXTS[license_id]}"
                for article in ("", "The")
                for name in names
            ]
        variants += [(license_id, text) for text in texts]
    # The original ISC licence says "modify, and distribute" instead of "modify, and/or distribute".
    return variants + [
        (name, text.replace("and/or", "and"))
        for name, text in variants
        if name == "ISC"
    ]
