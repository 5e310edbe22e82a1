"""Licence notices found by conditional compression.

A passage of a text that speaks of licences is compressed alone and with each
licence's notices as raw dictionary. The more a notice shortens the passage, the
more of its wording the passage shares. The best notices are then compared with
the passage word by word: the one with the fewest differing words wins. It is
confirmed if few words differ, none of them a version or the name of another
licence, and if what they share names the licence or is a longer piece of it.

Passages are runs of sentences or lines with a licence word, and of those next to
them that are worded like a notice. Who holds the copyright is left out of the
comparison. A passage that isn't confirmed as a whole, as when it names two
licences, is judged line by line. A NULL or empty text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.license_files import full_texts
from ledgerflow.llm.texts import utf8


def _stated(*names: str) -> str:
    """The usual short statements of a licence's names, the first of which is its SPDX name."""
    return f"SPDX-License-Identifier: {names[0]}. " + " ".join(
        f"{name}. Released under the {name}. Licensed under {name}. This work is licensed under the {name}. This project is licensed under the {name} - see the LICENSE file for details." for name in names[1:]
    ) + " "


_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. "
    "You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. ",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. '
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)
_CC = "This work is licensed under a {0}. To view a copy of this license, visit https://creativecommons.org/licenses/{1}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
#: Wording of common licences' notices and file headers, by SPDX name.
NOTICES = {
    "MIT": _stated("MIT", "MIT License") + (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "Apache-2.0": _stated("Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0") + (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."
    ),
    "GPL-2.0": _stated("GPL-2.0-only", "GNU General Public License, version 2", "GPL-2.0", "GPLv2") + "SPDX-License-Identifier: GPL-2.0-or-later. " + _GNU.format("GNU General Public License", 2),
    "GPL-3.0": _stated("GPL-3.0-only", "GNU General Public License, version 3", "GPL-3.0", "GPLv3") + "SPDX-License-Identifier: GPL-3.0-or-later. " + _GNU.format("GNU General Public License", 3),
    "LGPL-3.0": _stated("LGPL-3.0-only", "GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3") + "SPDX-License-Identifier: LGPL-3.0-or-later. " + _GNU.format("GNU Lesser General Public License", 3),
    "BSD-2-Clause": _stated("BSD-2-Clause", "BSD 2-Clause License") + _BSD[0] + _BSD[2],
    "BSD-3-Clause": _stated("BSD-3-Clause", "BSD 3-Clause License") + "".join(_BSD),
    "MPL-2.0": _stated("MPL-2.0", "Mozilla Public License 2.0") + "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": _stated("CC-BY-4.0", "CC BY 4.0") + _CC.format("Creative Commons Attribution 4.0 International License", "by"),
    "CC-BY-SA-4.0": _stated("CC-BY-SA-4.0", "CC BY-SA 4.0") + _CC.format("Creative Commons Attribution-ShareAlike 4.0 International License", "by-sa"),
    "CC-BY-NC-4.0": _stated("CC-BY-NC-4.0", "CC BY-NC 4.0") + _CC.format("Creative Commons Attribution-NonCommercial 4.0 International License", "by-nc"),
    "CC0-1.0": _stated("CC0-1.0", "CC0 1.0") + "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "all-rights-reserved": "All rights reserved. No part of this work may be reproduced without written permission.",
}
#: A passage is proposed when it has one of these.
SIGNS = (b"licen", b"copyright", b"cc by", b"all rights reserved", b"permission is hereby", b"redistribut")
#: Notices compared word by word.
RANKED = 4
#: Largest share of a passage's words that may differ from the notice.
DIFFERENT = 0.25
#: Neighbouring words that show a licence without its name, and the share of known word pairs in wording like a notice's.
PIECE, ALIKE = 6, 0.6
FOUND = T.ArrayType(
    T.StructType().add("license", T.StringType()).add("from_byte", T.IntegerType()).add("to_byte", T.IntegerType())
    .add("saved", T.DoubleType()).add("differences", T.ArrayType(T.StringType()))
)
_FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("from_byte", pa.int32()), ("to_byte", pa.int32()), ("saved", pa.float64()), ("differences", pa.list_(pa.string()))]))
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_UNIT = re.compile(rb"(?![ \t\r])(?:[^.\n]|\.(?! ))+\.?")
#: Versions, and names or parts of names of licences.
_NAME = re.compile(
    r"v?\d(?:\.\d+)*|(?:[al]?gpl|apache|bsd|mit|mpl|epl|cddl|isc|cc0|cc)(?:[-v\d].*)?|\d-clause|gnu|lesser|affero|mozilla|eclipse|boost|creative|commons"
    r"|by-.+|nc|nd|sa|(?:attribution|non-?commercial|no-?deriv|share-?alike).*"
)
#: A copyright line up to the licence statement; not the words of a notice that speak of copyright.
_HOLDER = re.compile(
    r"(?:\bcopyright\b(?!\W*(?:notice|holders?|owners?|and|laws?|in)\b)|©|\(c\)(?=\s*\d{4}))"
    r".*?(?=$|\ball rights|\b(?:dual-)?licensed\b|\b(?:released|distributed|under|permission|redistribution|this|spdx)\b)",
    re.IGNORECASE | re.MULTILINE,
)
_RESERVED = re.compile(r"\ball rights reserved\b", re.IGNORECASE)


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, dict[str, tuple[zstandard.ZstdCompressor, list[str]]]]:
    def with_notice(notice: str) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    alone = zstandard.ZstdCompressor(level=9, write_content_size=False)
    return alone, {name: (with_notice(notice), words(notice)) for name, notice in NOTICES.items()}


@lru_cache(maxsize=1)
def _pairs() -> frozenset[tuple[str, str]]:
    return frozenset(pair for _, notice in _compressors()[1].values() for pair in pairwise(notice))


def _alike(unit: bytes) -> bool:
    """Whether a sentence or line is worded like a notice, or has no words."""
    own = words(unit.decode(errors="replace"))
    pairs = list(pairwise(own))
    if not pairs:
        return not own or bool(_NAME.fullmatch(own[0]))
    return sum(pair in _pairs() for pair in pairs) >= ALIKE * len(pairs)


def passages(text: bytes) -> Iterator[list[tuple[int, int]]]:
    """The sentences and lines, by first and last byte, of each passage that may be a notice."""
    low = text.lower()
    if not any(sign in low for sign in SIGNS):
        return
    units = [match.span() for match in _UNIT.finditer(low)]
    signed = [any(sign in low[start:end] for sign in SIGNS) for start, end in units]
    end = 0
    for k, sign in enumerate(signed):
        if not sign or k < end:
            continue
        start, end = k, k + 1
        while start > 0 and _alike(low[slice(*units[start - 1])]):
            start -= 1
        while end < len(units) and (signed[end] or _alike(low[slice(*units[end])])):
            end += 1
        yield [unit for unit in units[start:end] if words(low[slice(*unit)].decode(errors="replace"))]


def _statement(passage: str) -> str:
    """The passage without the copyright's holder, and without the reservation of rights if a licence follows."""
    rest = _HOLDER.sub(" ", passage)
    granted = _RESERVED.sub(" ", rest)
    return granted if words(granted) else rest


def identify(passage: str, complete: bool = False) -> tuple[str, float, list[str]] | None:
    """The confirmed licence of a passage, the share of bytes that its notices save, and the differing words.

    If it must be ``complete``, the passage has to give the licence's name, and the version if there is one.
    """
    passage = _statement(passage)
    own = words(passage)
    alone, notices = _compressors()
    if not own or (1 - DIFFERENT) * len(own) > max(len(notice) for _, notice in notices.values()):
        return None
    raw = passage.lower().encode()
    size = len(alone.compress(raw))
    ranked = sorted(((size - len(notice.compress(raw))) / size, name) for name, (notice, _) in notices.items())[::-1]
    best, tied = None, False
    for saved, name in ranked[:RANKED]:
        notice = notices[name][1]
        known = set(notice)
        named = [word for word in own if _NAME.fullmatch(word)]
        if not known.issuperset(named):
            continue
        pieces = SequenceMatcher(None, own, notice, autojunk=False).get_matching_blocks()[:-1]
        same = {k for piece in pieces for k in range(piece.a, piece.a + piece.size)}
        differences = [word for k, word in enumerate(own) if k not in same]
        by_name = any(not word[-1].isdigit() or word[0].isalpha() for word in named)
        if complete:
            shown = by_name and (not re.search(r"\d", name) or any(re.search(r"\d", word) for word in named))
        else:
            shown = by_name or "reserved" in known.intersection(own) or max((piece.size for piece in pieces), default=0) >= PIECE
        rank = (len(differences), len(pieces), -saved)
        if shown and len(differences) <= DIFFERENT * len(own):
            tied = best is not None and rank[:2] == best[0][:2] or tied and rank[:2] > best[0][:2]
            if best is None or rank < best[0]:
                best = (rank, (name, saved, differences))
    return None if tied else best and best[1]


def find(text: bytes) -> Iterator[tuple[int, int, tuple[str, float, list[str]]]]:
    """First and last byte of each full licence and of each notice outside them, and what is said of it."""
    done = 0
    for start, end, licence in [*full_texts(text), (len(text), len(text), None)]:
        for first, last, notice in _notices_in(text[done:start]):
            yield done + first, done + last, notice
        if licence:
            yield start, end, licence
        done = end


def _notices_in(text: bytes) -> Iterator[tuple[int, int, tuple[str, float, list[str]]]]:
    for units in passages(text):
        start, end = units[0][0], units[-1][1]
        whole = identify(text[start:end].decode(errors="replace"))
        if whole:
            yield start, end, whole
        elif len(units) > 1:
            for start, end in units:
                part = identify(text[start:end].decode(errors="replace"), complete=True)
                if part:
                    yield start, end, part


@F.arrow_udf(FOUND)
def _notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = []
        for text in utf8(batch):
            rows.append([{"license": f[0], "from_byte": start, "to_byte": end, "saved": f[1], "differences": f[2]} for start, end, f in find(text)])
        yield pa.array(rows, _FOUND_ARROW)


def notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each confirmed notice: its document, licence, place in the UTF-8 text, bytes saved and differing words."""
    return docs.select(F.col(f"`{doc_id}`").alias(doc_id), F.explode(_notices(F.col(f"`{text}`"))).alias("notice")).select(doc_id, "notice.*")
