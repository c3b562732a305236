"""Known licences by SPDX identifier: short texts, digests of long texts, headers and notices."""

from itertools import product

_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_MIT_DISCLAIMER}"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
in all copies.
{_ISC_DISCLAIMER}"""

ZERO_CLAUSE_BSD = f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_2_CLAUSE = _BSD_CLAUSES + _BSD_DISCLAIMER

BSD_3_CLAUSE = f"""{_BSD_CLAUSES}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
{_BSD_DISCLAIMER}"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

UNLICENSE = f"""
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.
{_MIT_DISCLAIMER.replace(" OR COPYRIGHT HOLDERS", "")}
For more information, please refer to <https://unlicense.org>
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

# The text that follows the grant in a full GPL source file header.
GPL_HEADER_END = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
"""

LICENCE_TEXTS = {
    "0BSD": ZERO_CLAUSE_BSD,
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
    "GPL-2.0-or-later": GPL_GRANT.format(2),
    "GPL-3.0-or-later": GPL_GRANT.format(3),
    "ISC": ISC,
    "LicenseRef-all-rights-reserved": "All rights reserved.",
    "MIT": MIT,
    "MPL-2.0": MPL_HEADER,
    "Unlicense": UNLICENSE,
    "Zlib": ZLIB,
}

# Canonical size and SHA-256 of long licences, computed by ``compute_licence_digests`` from the
# published texts: with and without the closing line and appendix, wrapped and unwrapped.
LONG_LICENCE_DIGESTS = [
    (
        "Apache-2.0",
        7404,
        "39e4d839c3ba550f9343bb71799f37a4fc159bfef6a9d56e2dd33377a2652a0b",
    ),
    (
        "Apache-2.0",
        7427,
        "974e5172facb56fed0d504a5c6c0e744d2492de8d57e8a454ec2e104da719cee",
    ),
    (
        "Apache-2.0",
        8272,
        "ffbe9a0ca3c530bc9f88f084cade2a80b4de31c83e6b2560efc0bff2c0212c32",
    ),
    (
        "Artistic-1.0-Perl",
        4830,
        "7da1647ba5b11a3de5a2b841029bf70a7ba8e880d7ec6856b43933929804f7ea",
    ),
    (
        "CC0-1.0",
        5601,
        "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    ),
    (
        "GFDL-1.2",
        16250,
        "4b2b07b158b77b0f029f372745af4c52cbeafa6556516b8e979ba4a3959b2323",
    ),
    (
        "GFDL-1.3",
        18259,
        "ad4af3937863d81fe8d999d74db27abf43d6abcf36f96699070c71a8cf8554d1",
    ),
    (
        "GFDL-1.3",
        18260,
        "63ae6caab27364dd33294997f88193952fe27f0c394420a260f175f24e16a393",
    ),
    (
        "GPL-1.0",
        7734,
        "08a9ab15a8c230f99aa97eb184b408de2bd96bde33343268a46c6ae7dce884b4",
    ),
    (
        "GPL-1.0",
        7735,
        "eacd6c8f2da04e0e82c3e0d39c29f0d961ca5a2dfc3788fba1e159ec0a78bb72",
    ),
    (
        "GPL-1.0",
        7757,
        "bdc5ce873876af054ba426b334f9959a4932ca74a68d8387efebf3682c827b56",
    ),
    (
        "GPL-1.0",
        7758,
        "a4d50f4cd559aabf30d20c5aa91fdbc6d3289b69b7e8121c90409e8af606259d",
    ),
    (
        "GPL-1.0",
        9679,
        "8901c93ba6d00fd3cc8f92c68dda7b029ebf964df1c2dffc85ad77deaa4c3932",
    ),
    (
        "GPL-1.0",
        9680,
        "754f1a058c550276c7068bbaf94ef18329257effc3fd90108a442aa9fa4a84ef",
    ),
    (
        "GPL-2.0",
        11791,
        "6add796e11fa34ab9bf0543cfbf2ad48d22695bfa7a8e9ffc680edc4beeaf3e2",
    ),
    (
        "GPL-2.0",
        11814,
        "e2da933f8ca9b6137e64d8d5f8c5694ad20130bd7f35e430bfba52b27cc13f72",
    ),
    (
        "GPL-2.0",
        11934,
        "0b6f30c809750f31614732c0e2f12eaa2355dd21c899f499eb7c2d9874c49c66",
    ),
    (
        "GPL-2.0",
        11957,
        "7d980977fabc49536e9d9c43f55758a3ae3bd2dd17abfbeeee16e581dae18671",
    ),
    (
        "GPL-2.0",
        13975,
        "4e82c0d986c3a0932a09d69c8ccb8fa4bf2d5a0e0edc383705ddd94d815b5a59",
    ),
    (
        "GPL-2.0",
        14118,
        "c27aea6f141b72a7c7e5f1732a0b2c6fe3372b06fc9a7dd7166b584ca34418d4",
    ),
    (
        "GPL-3.0",
        25665,
        "d6fa2218cef80731f7a9772bfaa465ccd9696f476bf779256e1ce5349f7c2781",
    ),
    (
        "GPL-3.0",
        25666,
        "5cd9df8a694bb1975d37fbb41870c693f4e117a7b7b7142c70881a35c4df6d7a",
    ),
    (
        "GPL-3.0",
        25688,
        "7a4e34f370a8269ea5837fb86ab3e4977c01c72f00042e5f0b2c10f6288a9546",
    ),
    (
        "GPL-3.0",
        25689,
        "b86bbab9b844b52f0e99377efb629252921d9c00475f707683aa087112eeea90",
    ),
    (
        "GPL-3.0",
        27681,
        "055215f44606fa63d5db4036cf35f3af70809051be52985f925825568f023f54",
    ),
    (
        "GPL-3.0",
        27682,
        "766bf704e04166b90f89e0247ec20ddde9320c28b101811838c4a2c6fc218d59",
    ),
    (
        "LGPL-2.0",
        18362,
        "45d9ba82e91edc5e4777c4d5cb32a4c8219be87817f7555d738ba3328417355a",
    ),
    (
        "LGPL-2.0",
        18385,
        "9ffcc9696e7e25bece0d0c1afc9e802fe876b9e980d4f6f9f87a4dd0f105d1ae",
    ),
    (
        "LGPL-2.0",
        19901,
        "d7ce8e9d6507f82864bf0fd09b78dae040a7df78cae55ec74cbe91018cde4084",
    ),
    (
        "LGPL-2.1",
        19250,
        "cf69db6990f36a06b7c2eb89ee9a9e5a9d5ca13a7f34de2cb914ffeecee793a5",
    ),
    (
        "LGPL-2.1",
        19273,
        "03cc2ff5e90b31cb41b00888efe334f5f57bc70e81dcaf78280b6f691bcdc782",
    ),
    (
        "LGPL-2.1",
        20787,
        "76adf50f31a1ec68afa6d7e58a2a17652559d523c2a2660fe07b0f361c52c0de",
    ),
    (
        "LGPL-3.0",
        5865,
        "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",
    ),
    (
        "MPL-1.1",
        18641,
        "6d7dfa9ece8a3e50169b4d3dbd3643ebb335773a1ec2a48cec4bf07f6cac364a",
    ),
    (
        "MPL-1.1",
        18642,
        "d23b9c81ae0e942339b3c472489a2b8b6d4d9a11ba9bbe353e27953b5e82ad2b",
    ),
    (
        "MPL-2.0",
        11905,
        "32f3849c581358199061796ece91eacc324af79b061a53d8db5b1195184c6e87",
    ),
]

# The opening words of the long licences above.
LONG_LICENCE_PREFIXES = (
    "Apache License",
    "The Artistic License",
    "Creative Commons Legal Code",
    "GNU Free Documentation License",
    "GNU General Public License",
    "GNU Library General Public License",
    "GNU Lesser General Public License",
    "Mozilla Public License",
)

# Full licence names as used in titles and notices, keyed by SPDX identifier.
LICENCE_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "Unlicense": "Unlicense",
    "Zlib": "zlib License",
}

# A one-sentence notice is one phrase from each tuple, followed by a licence name or identifier.
NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed", "released", "distributed"),
    ("under", "under a", "under the", "under the terms of the"),
)


def build_licence_variants() -> list[tuple[str, str]]:
    """Return all ``(licence, text)`` variants: titled and untitled texts, notices and SPDX tags."""
    variants = list(LICENCE_TEXTS.items())
    variants += [
        (name, text + GPL_HEADER_END)
        for name, text in variants
        if name.startswith("GPL")
    ]
    gpl_ids = (
        name + suffix
        for name in LICENCE_NAMES
        if "GPL" in name
        for suffix in ("-only", "-or-later")
    )
    variants += [
        (name, f"SPDX-License-Identifier: {name}")
        for name in (*LICENCE_NAMES, *gpl_ids)
    ]
    for licence, name in LICENCE_NAMES.items():
        variants += [
            (licence, " ".join(parts))
            for parts in product(*NOTICE_PARTS, (name, licence))
        ]
        if licence in LICENCE_TEXTS:
            titles = (name, f"The {name}", f"The {name} ({licence})")
            variants += [
                (licence, f"{title}\n{LICENCE_TEXTS[licence]}") for title in titles
            ]
    return variants
