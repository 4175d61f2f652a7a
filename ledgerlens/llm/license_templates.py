"""License wording to look for, as templates.

Only words count: case, punctuation and line breaks don't. Words in ``[...]`` may be left out, ``{a|b}``
stands for one of its words and ``{1-12}`` for any 1 to 12 words, such as the names of holders.
"""

from __future__ import annotations

#: Mentions of a license by name.
LICENSE_NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

_UNDER = "{licensed|released|distributed|available|published} under [the terms of] "

#: Notices and full texts, by the SPDX identifier of their license.
LICENSE_TEXTS = [
    ("MIT", _UNDER + "the mit license"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [(including the next paragraph)]
        shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {1-12} BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
        FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""),
    ("ISC", """Permission to use, copy, modify, [and/or] [and] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND {1-12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {1-12} BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [1.] Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. [3.] Neither the name of {1-12} nor the
        names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission"""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [1.] Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"""),
    ("Apache-2.0", _UNDER + "the apache license [,] version 2.0"),
    ("GPL-2.0", _UNDER + "the gnu general public license [as published by the free software foundation] [either] version 2"),
    ("GPL-3.0", _UNDER + "the gnu general public license [as published by the free software foundation] [either] version 3"),
    ("CC-BY-4.0", _UNDER + "[a] [the] cc by 4.0"),
    ("CC-BY-4.0", "creative commons attribution 4.0 international"),
    ("CC-BY-SA-4.0", _UNDER + "[a] [the] cc by sa 4.0"),
    ("CC-BY-SA-4.0", "creative commons attribution {sharealike|share} [alike] 4.0 international"),
    ("CC-BY-NC-4.0", _UNDER + "[a] [the] cc by nc 4.0"),
    ("CC-BY-NC-4.0", "creative commons attribution {noncommercial|non} [commercial] 4.0 international"),
]
