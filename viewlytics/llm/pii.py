"""Personal data in texts, also where it is disguised.

Plain patterns find e-mail and IP addresses, card and phone numbers.  For
disguised ones a transducer rewrites look-alike letters, spelled digits and
"at"/"dot" spellings while noting which source characters each output
character came from; what the patterns find there is mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlytics.llm.domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int>>"

EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGITS = dict(zip("zero oh one two three four five six seven eight nine".split(), "00123456789", strict=True))
#: Cyrillic and Greek letters that look like Latin ones, then the Latin ones.
ALIKE = str.maketrans("аеорсухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwABEKMHOPCTYXIJSaovpABEZHIKMNOPTYX")
ALIKE |= {0xFF01 + k: 0x21 + k for k in range(94)}  # full-width forms
ALIKE |= str.maketrans("ſıİ\u212a", "siIK")  # equal to these letters where case is ignored
#: Letters and digits of mathematical alphabets, and the decimal digits of all scripts.
ALIKE |= {k: x for k in range(0x1D400, 0x1D800) if len(x := unicodedata.normalize("NFKC", chr(k))) == 1 and x.isascii()}
ALIKE |= {k: str(unicodedata.decimal(chr(k))) for k in range(0x660, 0x1FC00) if unicodedata.decimal(chr(k), None) is not None}
HIDDEN = "\u200b-\u200d\u2060\ufeff\u00ad"
_DIGIT = rf"\b(?:{'|'.join(DIGITS)})\b"
#: White space before a bracket, tried once a run so that long runs cost no more than their length.
_GAP = r"(?:(?<!\s)\s++)?"


def any_of(words: Iterable[str]) -> str:
    """Pattern of the given words that tries a common beginning once; longer words come first."""
    rests = {}
    for word in words:
        rests.setdefault(word[:1], []).append(word[1:])
    return "(?:" + "|".join(re.escape(x) + any_of(rests[x]) if x else "" for x in sorted(rests, reverse=True)) + ")"


#: What may follow a spelled "dot" without brackets: the rest of a host name, which has 127 labels at most, or a number.
_AFTER_DOT = rf"(?=(?:[\w-]++(?:\.|\s++dot\s++)){{0,126}}?{any_of(TOP_LEVEL)}\b|{_DIGIT}|[0-9])"
#: Words after which no host name follows: "look at the dot in it" holds no address.
_NO_HOST = r"(?!(?:the|an?|this|that|these|those|each|every|my|your|his|her|its|our|their)\s)"
#: What the transducer rewrites; the name of the group says to what.
REWRITE = re.compile(
    rf"(?P<none>[{HIDDEN}])"
    rf"|(?=[\s\[({{<])(?:(?P<at>{_GAP}[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*"
    rf"|(?<=[\w%+-])\s+at\s+{_NO_HOST}(?=(?:[\w-]++\.)*+[\w-]++\s+dot\s+{_AFTER_DOT}))"
    rf"|(?P<dot>{_GAP}[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*|(?<=[\w-])\s+dot\s+{_AFTER_DOT}))"
    rf"|(?=[pzotfsen])\b(?:(?P<plus>plus\s+(?={_DIGIT}|[0-9]))"
    rf"|(?P<digit>{_DIGIT}(?:[ -](?={_DIGIT}|[0-9]\b))?))",
    re.IGNORECASE,
)
#: Every match of REWRITE, in lower case, holds one of these.
HINT = re.compile(rf"[\[({{<]\s*(?:at|@|dot|\.)|\b(?:dot|plus|{'|'.join(DIGITS)})\b|[{HIDDEN}]")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Left to right from each @: the longest run of name characters before it, then a host with a dot."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < at and (host := EMAIL_HOST.match(text, at + 1)):
            yield start, host.end()
            free = host.end()
        at = text.find("@", max(at + 1, free))


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the patterns find; candidates that fail their check are dropped."""
    found = [(a, 0, b) for a, b in find_emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(x.isdigit() for x in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """Spans in the source of what the patterns find only after rewriting."""
    plain = text if text.isascii() else text.translate(ALIKE)
    if plain == text and not HINT.search(plain.lower()):
        return []
    parts, places, sources, size, last = [], [], [], 0, 0
    for m in [*REWRITE.finditer(plain), None]:
        copied = plain[last : m.start() if m else None]
        new = "" if m is None else {"none": "", "at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup)
        if new is None:
            new = DIGITS[m[0].lower().strip(" -")]
        parts += copied, new
        places += size, size + len(copied)
        sources += (last, None), m.span() if m else (len(plain), None)
        size, last = size + len(copied) + len(new), m.end() if m else 0

    def source(place: int) -> tuple[int, int]:
        """Start and end of the source characters behind an output character."""
        k = bisect_right(places, place) - 1
        start, end = sources[k]
        return (start, end) if end is not None else (start + place - places[k], start + place - places[k] + 1)

    return [(source(a)[0], kind, source(b - 1)[1]) for a, kind, b in find_plain("".join(parts))]


def find_personal_data(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain finds, and disguised ones that no plain find covers."""
    plain = find_plain(text or "")
    starts = [a for a, _, _ in plain]
    ends = [0, *accumulate((b for _, _, b in plain), max)]  # the furthest end of the first k finds
    return plain, [(a, kind, b) for a, kind, b in find_disguised(text or "") if ends[bisect_right(starts, a)] < b]


def personal_data(text: Column) -> Column:
    """Struct of two span lists, ``plain`` and ``disguised``: kind, start and end in code points, end exclusive.

    Null and empty texts have none.  Spans are sorted by start, then by kind in the order of KINDS.
    """

    @F.pandas_udf(f"plain {SPANS}, disguised {SPANS}")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            both = [find_personal_data(x) for x in batch]
            named = [[[(KINDS[k], a, b) for a, k, b in spans] for spans in pair] for pair in both]
            yield pd.DataFrame({"plain": [x[0] for x in named], "disguised": [x[1] for x in named]})

    return find(text)


def mask_text(text: str | None) -> str | None:
    """The text with every find replaced by its kind in brackets; overlapping finds are masked as one."""
    plain, more = find_personal_data(text)
    if not plain and not more:
        return text
    out, last = [], 0
    for a, kind, b in sorted(plain + more):
        if a >= last:
            out += text[last:a], f"[{KINDS[kind].upper()}]"
        last = max(last, b)
    return "".join(out) + text[last:]


def masked(text: Column) -> Column:
    """Texts with personal data masked; a null stays null."""

    @F.pandas_udf("string")
    def mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([mask_text(x) for x in batch], dtype=object)

    return mask(text)
