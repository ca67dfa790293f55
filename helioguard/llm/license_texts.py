"""Wording of common licence notices, by SPDX identifier.

Every licence has its standard notice in full, the clause of it that is often
quoted alone, and the short names that texts use for it.
"""

_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction"
)
_MIT = (
    f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    f"substantial portions of the Software. {_AS_IS} AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
    "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_CONDITIONS = (
    f"{_BSD_GRANT}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
)
_ISC = (
    f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
    "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES "
    "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
    "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
    "purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following "
    "restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original "
    "software."
)
_BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
    "and transmit the Software, and to prepare derivative works of the Software"
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
    "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
    "commercial or non-commercial, and by any means."
)
_MPL_2 = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
_MPL_1 = (
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
    "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"
)
_EPL = (
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License {} which "
    "accompanies this distribution"
)
_CC0 = (
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
)

# Published notices: what a text says of its licence, in the usual wordings.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        _APACHE,
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MIT": (_MIT, _MIT_GRANT, "MIT License"),
    "BSD": (_BSD_GRANT, "BSD License"),
    "BSD-2-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}",
        f"{_BSD_CONDITIONS} {_BSD_NAMES}",
        "BSD 3-Clause License",
        "3-Clause BSD License",
        "New BSD License",
        "Modified BSD License",
    ),
    "BSD-4-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_DISCLAIMER}",
        "BSD 4-Clause License",
        "4-Clause BSD License",
    ),
    "ISC": (_ISC, _ISC_GRANT, "ISC License"),
    "Zlib": (_ZLIB, "zlib License"),
    "BSL-1.0": (_BOOST, "Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "Unlicense": (_UNLICENSE, "This is free and unencumbered software released into the public domain", "The Unlicense"),
    "MPL-1.1": (_MPL_1, "Mozilla Public License, version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": (_MPL_2, "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "EPL-1.0": (_EPL.format("v1.0"), "Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": (_EPL.format("2.0"), "Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "CC0-1.0": (_CC0, "CC0 1.0", "dedicated to the public domain"),
    "LicenseRef-all-rights-reserved": ("All rights reserved",),
}


def _gnu_notices(title: str, short: str, version: str) -> tuple[str, ...]:
    """The notice that GNU licences ask for at the top of a file, and its parts."""
    name = f"GNU {title}"
    dotted = version if "." in version else f"{version}.0"
    publisher = "as published by the Free Software Foundation"
    later = "or (at your option) any later version"
    grant = f"you can redistribute it and/or modify it under the terms of the {name}"
    rest = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
    )
    return (
        f"This program is free software: {grant} {publisher}, either version {version} of the License, {later}. {rest}",
        f"This program is free software; {grant} version {version} {publisher}. {rest}",
        f"{name} {publisher}, either version {version} of the License",
        f"{name} {publisher}; version {version}",
        f"{name} version {version} {publisher}",
        f"{name}, version {version}",
        f"{name} v{version}",
        f"{name} {dotted}",
        f"GNU {short} v{version}",
        f"GNU {short} version {version}",
        f"{short}v{version} license",
        f"licensed under {short}v{version}",
        f"licensed under the {short}v{version}",
    )


for _short, _title, _versions in (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    for _version in _versions:
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[_name] = _gnu_notices(_title, _short, _version)

# Parts of a Creative Commons licence: in its short name, and in full.
for _short, _title in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        # Up to version 3.0 the full name has "NoDerivs".
        _titles = {_title, _title.replace("NoDerivatives", "NoDerivs")}
        _kind = {"3.0": "Unported", "4.0": "International"}.get(_version, "Generic")
        NOTICES[f"CC-{_short}-{_version}"] = (
            f"CC {_short} {_version}",
            *(f"Creative Commons {_name} {_version}" for _name in sorted(_titles)),
            *(
                f"This work is licensed under a Creative Commons {_name} {_version} {_kind} License. To view a copy of this "
                f"license, visit http://creativecommons.org/licenses/{_short.lower()}/{_version}/"
                for _name in sorted(_titles)
            ),
        )

NOTICES = {name: (*wordings, f"SPDX-License-Identifier: {name}") for name, wordings in NOTICES.items()}
