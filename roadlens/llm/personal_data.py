"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also where they are disguised.

Two passes look for the same forms. The first reads the text as it is. The second reads a plain version of it: letters
and digits that only look like ASCII ones become those, spelled digits become digits, and " at " and "[dot]" become @
and a dot. The plain version remembers where each of its parts came from, so what is found there is reported at its
place in the text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The kinds of personal data, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"

# The first group of the first two is what follows a whole run of characters. So a run is read once, however long it is.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = str.maketrans(
    "авеікмнорстухѕјԁһԛԝАВЕІКМНОРСТУХЅЈαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeikmhopctyxsjdhqwABEIKMHOPCTYXSJaeiknoptuxABEZHIKMNOPTYX",
)
_DIGITS = {word: str(value) for value, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_OPEN, _CLOSE, _GAP = r"[\[({<]", r"[\])}>]", r"\s{1,3}"
#: Domain endings that make "name at host dot ending" an address; without one it is taken for prose.
_ENDINGS = "(?:com|org|net|edu|gov|info|biz|io|dev|app|ai|eu|uk|us|ca|de|fr|es|it|nl|ch|be|pl|ru|in|jp|cn|br|au)"
_DOT = rf"(?:\s{{0,3}}{_OPEN}\s?(?:dot|\.)\s?{_CLOSE}\s{{0,3}}|{_GAP}dot{_GAP})"
#: Disguises by name. A bare "at" is one only before a whole domain with disguised dots, and digits only three or more in a row.
_DISGUISES = re.compile(
    rf"(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)"
    rf"|(?P<at>\s{{0,3}}{_OPEN}\s?(?:at|@)\s?{_CLOSE}\s{{0,3}}|{_GAP}at{_GAP}(?=(?:[A-Za-z0-9-]{{1,63}}{_DOT}){{1,4}}{_ENDINGS}\b))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<digits>\b(?:plus{_GAP})?{_DIGIT}(?:[\s,-]{{1,3}}{_DIGIT}){{2,}}\b)",
    re.IGNORECASE,
)
#: One of these, or "dot", is in the lower-case text of every disguise but a lookalike. Most texts have none, and simple
#: patterns that ignore no case tell that fast.
_HINTS = (re.compile(rf"{_OPEN}\s?(?:at|[@.])\s?{_CLOSE}"), re.compile(rf"{_DIGIT}[\s,-]{{1,3}}{_DIGIT}"), re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]"))


@lru_cache(maxsize=1)
def _ascii_forms() -> dict[int, str]:
    """Characters that stand for one ASCII character: full-width and styled ones, digits of all scripts, lookalikes."""
    forms = {}
    for code in range(0x80, 0x20000):
        char = chr(code)
        plain = str(unicodedata.decimal(char, "")) or unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and plain.isascii():
            forms[code] = plain
    return forms | {code: chr(plain) for code, plain in _LOOKALIKES.items()}


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of what is written plainly, in order. Matches of one kind don't overlap.

    A match that fails its kind's test is passed over whole: an IP address has parts of at most 255, a card number 14
    to 19 digits with a right check digit, and a phone number 10 to 15 digits.
    """
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


class PlainText:
    """A text without disguises, and where its parts came from."""

    def __init__(self, text: str):
        same = text if text.isascii() else text.translate(_ascii_forms())  # one character for each
        self.changed = same != text
        self.text, self._made, self._came, self._copied = same, [0], [0], [True]
        lower = same.lower()
        if "dot" in lower or any(hint.search(lower) for hint in _HINTS):
            self._rewrite(same)

    def _rewrite(self, text: str) -> None:
        parts, size, at = [], 0, 0
        self._made, self._came, self._copied = [], [], []
        for m in _DISGUISES.finditer(text):
            for part, came, copied in ((text[at : m.start()], at, True), (self._plainly(m), m.start(), False)):
                parts.append(part)
                self._made.append(size)
                self._came.append(came)
                self._copied.append(copied)
                size += len(part)
            at = m.end()
        self.changed |= at > 0
        self._made.append(size)
        self._came.append(at)
        self._copied.append(True)
        self.text = "".join([*parts, text[at:]])

    @staticmethod
    def _plainly(m: re.Match) -> str:
        if m.lastgroup == "digits":
            words = re.findall(_DIGIT, m[0].lower())
            # So many digits read out one by one are a phone number, with or without the plus.
            plus = m[0][:4].lower() == "plus" or 10 <= len(words) <= 13
            return "+" * plus + "".join(map(_DIGITS.get, words))
        return {"hidden": "", "at": "@", "dot": "."}[m.lastgroup]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The part of the original text that became text[start:end]."""
        first, last = bisect_right(self._made, start) - 1, bisect_right(self._made, end - 1) - 1
        begin = self._came[first] + (start - self._made[first] if self._copied[first] else 0)
        stop = self._came[last] + end - self._made[last] if self._copied[last] else self._came[last + 1]
        return begin, stop


def personal_data(text: str | None) -> list[tuple[int, int, int, bool]]:
    """(start, place in KINDS, end, disguised) of all personal data in a text, in order."""
    if not text:
        return []
    found = known_forms(text)
    spans = [(*span, False) for span in found]
    plain = PlainText(text)
    if plain.changed:
        covered = bytearray(len(text))
        for start, _, end in found:
            covered[start:end] = b"\1" * (end - start)
        for start, kind, end in known_forms(plain.text):
            start, end = plain.source(start, end)
            if not any(covered[start:end]):
                spans.append((start, kind, end, True))
    return sorted(spans)


def _spans(texts: pa.Array) -> pa.Array:
    offsets, rows = [0], []
    for text in texts:
        rows += personal_data(text.as_py())
        offsets.append(len(rows))
    start, kind, end, disguised = zip(*rows) if rows else ((), (), (), ())
    values = [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(disguised, pa.bool_())]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["kind", "start", "end", "disguised"]))


def personal_spans(text: Column) -> Column:
    """The spans of personal data in a text: kind, start, end (exclusive) and disguised, by start and the order of kinds.

    Places count characters from 0. Spans of different kinds may overlap. Disguised ones are those that only the plain
    version of the text shows; of these, one that overlaps a plainly written span is left out. A null or empty text
    has none.
    """
    return F.arrow_udf(_spans, SPANS)(text)


def mask_personal_data(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one."""
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
