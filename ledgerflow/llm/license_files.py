"""Full licence texts inside documents, such as LICENSE files and bundles of them.

The known texts lie in ``license_texts``, named by their SPDX names. Stretches of
five words that occur once in a known text show where a copy of it would begin and
end. The texts that fit a place are ranked by how much each, as raw dictionary,
helps to compress it; those that compress it best are compared with it word by
word, and the one with the fewest differing words is named if few words differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from importlib.resources import files

import zstandard

_WORD = re.compile(r"\w+(?:[.-]\w+)*")
STRETCH = 5
#: Least share of a known text's stretches that a copy holds, and largest share of words that may differ.
HELD, DIFFERENT = 0.6, 0.15
#: Texts compared word by word at one place.
RANKED = 3
#: Every known text speaks of licences at least this often, but for the one that has a title of its own.
SIGN, TIMES, TITLE = b"licen", 5, b"artistic"


@lru_cache(maxsize=1)
def _known() -> tuple[dict[str, tuple[list[str], zstandard.ZstdCompressor]], dict[tuple[str, ...], list[tuple[str, int]]], Counter]:
    """Words and compressor of each text, the places of its stretches, and their number."""
    texts, places, sizes = {}, defaultdict(list), Counter()
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if not file.name.endswith(".txt"):
            continue
        name, words = file.name.removesuffix(".txt"), _WORD.findall(file.read_text().lower())
        known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        texts[name] = words, zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
        stretches = list(zip(*(words[k:] for k in range(STRETCH))))
        often = Counter(stretches)
        for k, stretch in enumerate(stretches):
            if often[stretch] == 1:
                places[stretch].append((name, k))
                sizes[name] += 1
    return texts, dict(places), sizes


def _in_order(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most of these places that follow each other in both texts."""
    lowest, before = [], {}
    for at, k in sorted(hits):
        n = bisect_left(lowest, k, key=lambda hit: hit[1])
        before[at, k] = lowest[n - 1] if n else None
        lowest[n:n + 1] = [(at, k)]
    chain, hit = [], lowest[-1] if lowest else None
    while hit:
        chain.append(hit)
        hit = before[hit]
    return chain[::-1]


def _copies(words: list[str]) -> Iterator[tuple[int, int, str]]:
    """First and last word of each place that may hold a copy of a known text."""
    texts, places, sizes = _known()
    hits = defaultdict(lambda: defaultdict(list))
    for at, stretch in enumerate(zip(*(words[k:] for k in range(STRETCH)))):
        for name, k in places.get(stretch, ()):
            # words put in or left out move later hits a little, so neighbouring bins are joined
            hits[name][(at - k) // max(50, len(texts[name][0]) // 10)].append((at, k))
    for name, bins in hits.items():
        for b in sorted(bins, key=lambda b: -len(bins[b])):
            near = _in_order([hit for n in (b - 1, b, b + 1) for hit in bins.get(n, ())])
            if len(near) < HELD * sizes[name]:
                continue
            for n in (b - 1, b, b + 1):
                bins[n] = []
            (first, k), (last, m) = near[0], near[-1]
            yield max(0, first - k), min(len(words), last + len(texts[name][0]) - m), name


def _differences(own: list[str], known: list[str]) -> list[str]:
    """Words of the place that the known text doesn't have there, and of the known text that the place lacks."""
    changes = SequenceMatcher(None, own, known).get_opcodes()
    return [word for kind, a, b, c, d in changes if kind != "equal" for word in own[a:b] + known[c:d]]


def full_texts(text: bytes) -> list[tuple[int, int, tuple[str, float, list[str]]]]:
    """First and last byte of each full licence, its name, the share of bytes saved and the differing words."""
    low = text.lower()
    if low.count(SIGN) < TIMES and TITLE not in low:
        return []
    decoded = text.decode(errors="replace")
    spans = [match.span() for match in _WORD.finditer(decoded)]
    words = [decoded[a:b].lower() for a, b in spans]
    alone, known = zstandard.ZstdCompressor(level=9, write_content_size=False), _known()[0]
    judged = []
    for start, end, name in _copies(words):
        raw = " ".join(words[start:end]).encode()
        size = len(alone.compress(raw))
        judged.append(((size - len(known[name][1].compress(raw))) / size, start, end, name))
    found, tried = [], []
    for saved, start, end, name in sorted(judged, reverse=True):
        rivals = [t for t in tried if min(end, t[1]) - max(start, t[0]) > (end - start) // 2]
        if len(rivals) >= RANKED:
            continue
        tried.append((start, end))
        differences = _differences(words[start:end], known[name][0])
        if len(differences) <= DIFFERENT * (end - start):
            found.append((len(differences), start, end, name, saved, differences))
    chosen = []
    for _, start, end, name, saved, differences in sorted(found):
        if all(end <= a or b <= start for a, b, _ in chosen):
            chosen.append((start, end, (name, saved, differences)))
    places, read, size = [], 0, 0
    for start, end, licence in sorted(chosen, key=lambda place: place[:2]):
        first, last = spans[start][0], spans[end - 1][1]
        from_byte = size + len(decoded[read:first].encode())
        read, size = last, from_byte + len(decoded[first:last].encode())
        places.append((from_byte, size, licence))
    return places
