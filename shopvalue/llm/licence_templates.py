"""Notices by which texts name their licence: short sentences, file headers, the full texts of
short licences and the openings of long ones.

A name without a version stands for notices that give none.  Templates without a name hold how
such sentences begin, so that a sentence about another licence isn't taken for a known one.
"""

from __future__ import annotations

#: How a sentence names a licence.
SENTENCES = ("Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.", "Available under the {}.")
#: What licences are called in sentences.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache": ["Apache License"],
    "Apache-1.1": ["Apache License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL": ["Mozilla Public License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Artistic-2.0": ["Artistic License 2.0"],
}
#: The licences of the Free Software Foundation: name, title, version, and the date and years in the opening.
GNU = [
    ("GPL-1.0", "General", "1", "February 1989", "1989"), ("GPL-2.0", "General", "2", "June 1991", "1989, 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007", "2007"), ("LGPL-2.0", "Library General", "2", "June 1991", "1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "1991, 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007", "2007"),
]
#: The elements of Creative Commons licences.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
    "so, subject to the following conditions:")
#: Headers, full texts and openings.
PASSAGES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
                   "AND DISTRIBUTION"),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
            "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
                "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
                "is furnished to do so, all subject to the following:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                  "commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity'),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
                "except in compliance with the License."),
    ("MPL-1.1", 'MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution'),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("OFL-1.1", "SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
]


def _gnu() -> list[tuple[str, str]]:
    found = []
    for name, title, version, date, years in GNU:
        full = f"GNU {title} Public License"
        short = name.partition("-")[0]
        found += [(name, s.format(f"{full}{v}")) for s in (*SENTENCES, "This work is licensed under the {}.")
                  for v in (f", version {version}", f" v{version}", *([f" v{version}.0"] if "." not in version else []))]
        found += [(name, s.format(f"{short}{v}")) for s in ("Licensed under the {}.", "Released under the {}.")
                  for v in (f"v{version}", f" v{version}", f" version {version}", f"-{name.partition('-')[2]}")]
        found += [(short, s.format(full)) for s in (*SENTENCES, "This work is licensed under the {}.")]
        found.append((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published "
                            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."))
        found.append((name, f"GNU {title} Public License Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc."))
    return found


def _commons() -> list[tuple[str, str]]:
    found = []
    for short, title in COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"3.0": " Unported", "4.0": " International"}.get(version, "")
            name = f"CC-{short}-{version}"
            found += [(name, f"Licensed under CC {short} {version}."), (name, f"Licensed under a Creative Commons {title} {version} License."),
                      (name, f"This work is licensed under a Creative Commons {title} {version}{scope} License.")]
            if version == "4.0":
                found += [(name, f"Licensed under CC {short} 4.0 International."), (name, f"Creative Commons {title} 4.0 International Public License")]
    return found


#: Licence and text of each template.
TEMPLATES = list(dict.fromkeys([
    *(("", sentence.format("")) for sentence in SENTENCES), ("", "SPDX-License-Identifier:"),
    *((name, sentence.format(title)) for name, titles in NAMES.items() for title in titles for sentence in SENTENCES), *PASSAGES, *_gnu(), *_commons(),
    *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(n for n, _ in [*PASSAGES, *_gnu(), *_commons()]) if name not in ("BSD", "GPL", "LGPL", "AGPL"))]))
