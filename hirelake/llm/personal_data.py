"""Personal data in whole texts, also where it is disguised.

E-mail and IP addresses, payment-card and phone numbers are found by their
patterns.  Then small transducers rewrite disguises: look-alike characters,
digits spelled as words, and "at" and "dot" written out.  The same patterns run
over the rewritten text, and what they find there is mapped back to the source,
character by character, so that every span can be cut from the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from hirelake.llm.spans import Span, span_report

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs quick.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones, and signs that look like @ and the full stop.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T",
    "Х": "X", "α": "a", "ο": "o", "ν": "v", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I",
    "ρ": "p", "ι": "i", "κ": "k", "υ": "u", "χ": "x", "γ": "y", "ϲ": "c", "ϳ": "j", "ӏ": "l", "ԁ": "d", "һ": "h",
    "ԛ": "q", "ԝ": "w", "ѵ": "v", "к": "k", "м": "m", "т": "t", "Ѕ": "S", "І": "I", "Ј": "J", "У": "Y", "Ԍ": "G",
    "Ԛ": "Q", "Ԝ": "W", "Ӏ": "I", "Ϲ": "C", "ı": "i", "ȷ": "j", "ɑ": "a", "ɡ": "g", "ɩ": "i", "օ": "o", "ո": "n",
    "ս": "u", "հ": "h", "ց": "g", "զ": "q", "Օ": "O", "Ս": "U",
    "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "﹫": "@", "。": ".", "｡": ".", "․": ".", "­": "", "​": "", "‌": "", "‍": "", "⁠": "",
}
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}



def _plain_characters() -> dict[str, str]:
    """Plain forms of look-alikes, of digits of all scripts, and of letters and signs in other styles or widths."""
    plain = dict(LOOK_ALIKES)
    for c in map(chr, range(0x80, 0x20000)):
        if c in plain:
            continue
        if c.isdecimal():
            plain[c] = str(unicodedata.digit(c))
        elif unicodedata.decomposition(c).startswith("<"):
            form = "".join(LOOK_ALIKES.get(x, x) for x in unicodedata.normalize("NFKC", c))
            letters = form.isascii() and form.isalpha() and (len(form) == 1 or c.isalpha())
            if letters or "！" <= c <= "～":
                plain[c] = form
    return plain


PLAIN = _plain_characters()
#: Those that keep a text's length, so that words can be looked for in plain characters at their places.
_SAME_LENGTH = {ord(c): form for c, form in PLAIN.items() if len(form) == 1}

_WORD = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
#: A digit word, or one or two digits that stand alone and are no part of a plain IP address.
_SPELLED = rf"(?:{_WORD}|(?<!\w)(?<![0-9]\.)[0-9]{{1,2}}(?!\w|\.[0-9]))"
_SPELLED_RUN = re.compile(rf"{_SPELLED}(?:[ -]{{1,3}}{_SPELLED})*", re.I | re.A)
_SPELLED_PART = re.compile(rf"{_WORD}|[ -]+", re.I | re.A)
_PLUS = re.compile(rf"\bplus[ -]?(?=\(?(?:{_WORD}|[0-9]))", re.I | re.A)
#: What makes a single digit word part of a longer number: a digit, sign, bracket or "dot" beside it.
_NUMBER_BEFORE = re.compile(r"(?:[0-9+().\]}>-]|\b(?:dot|plus))[ -]{0,3}$", re.I | re.A)
_NUMBER_AFTER = re.compile(r"[ -]{0,3}(?:[0-9().\[{<-]|dot\b)", re.I | re.A)
_DOT_BEFORE = re.compile(r"\bdot\s{0,2}[\])}>]?\s{0,3}$", re.I | re.A)
_DOT_AFTER = re.compile(r"\s{0,3}[\[({<]?\s{0,2}dot\b", re.I | re.A)
_BRACKETED = re.compile(r"\s{0,3}[\[({<]\s{0,2}(at|dot)\s{0,2}[\])}>]\s{0,3}", re.I | re.A)
_DOT = r"(?:\.| dot |\s{0,3}[\[({<]\s{0,2}dot\s{0,2}[\])}>]\s{0,3})"
#: Common ends of host names.  Before any other, an article and "dot" are just words, as in "at the dot matrix".
COMMON_ENDS = ["com", "org", "net", "edu", "gov", "info", "io", "co", "uk", "eu", "de", "fr", "es", "it", "nl", "kr"]
_LABEL = r"[a-z0-9-]{1,63}"
_SPOKEN_AT = re.compile(
    rf" (?<=[a-z0-9_%+-] )at (?:(?!(?:the|an?) dot )(?={_LABEL}(?:{_DOT}{_LABEL}){{0,8}}?{_DOT}(?:[a-z]{{2,63}}|xn--{_LABEL})\b)"
    rf"|(?={_LABEL}(?: dot {_LABEL}){{0,3}} dot (?:{'|'.join(COMMON_ENDS)})\b))", re.I | re.A)
_SPOKEN_DOT = re.compile(r" (?<=[a-z0-9] )dot (?=[a-z0-9])", re.I | re.A)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain.  Each @ is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Leftmost matches of each kind, apart from each other, less those that fail their kind's test."""
    found: list[Span] = [("email", a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def in_number(text: str, run: re.Match[str]) -> bool:
    """Whether digits in a row, spelled or single, can be part of an identifier that is read out."""
    start, end = run.span()
    before = text[max(0, start - 12):start]
    if run[0].replace(" ", "").replace("-", "").isdigit():  # only "dot" tells single digits from plain numbers
        return len(run[0]) > 2 and bool(_DOT_BEFORE.search(before) or _DOT_AFTER.match(text, end))
    return " " in run[0] or "-" in run[0] or bool(_NUMBER_BEFORE.search(before) or _NUMBER_AFTER.match(text, end))


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """Disguised parts of ``text`` as start, end and plain form, in order and apart."""
    found = []
    odd = set() if text.isascii() else PLAIN.keys() & set(text)
    if odd:
        found += [(m.start(), m.end(), PLAIN[m[0]]) for m in re.finditer(f"[{''.join(odd)}]", text)]
        text = text.translate(_SAME_LENGTH)
    lower = text.lower()  # finding a plain string first spares most texts the slower patterns
    if any(bracket in text for bracket in "[({<"):
        found += [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in _BRACKETED.finditer(text)]
    if " at " in lower:
        found += [(*m.span(), "@") for m in _SPOKEN_AT.finditer(text)]
    if " dot " in lower:
        found += [(*m.span(), ".") for m in _SPOKEN_DOT.finditer(text)]
    if "plus" in lower:
        found += [(*m.span(), "+") for m in _PLUS.finditer(text)]
    if "dot" in lower or any(word in lower for word in DIGIT_WORDS):
        for run in _SPELLED_RUN.finditer(text):
            if in_number(text, run):
                found += [(*m.span(), DIGIT_WORDS.get(m[0].lower(), ""))
                          for m in _SPELLED_PART.finditer(text, *run.span())]
    apart, end = [], 0
    for part in sorted(found, key=lambda part: (part[0], -part[1])):  # a word before its first character
        if part[0] >= end:
            apart.append(part)
            end = part[1]
    return apart


def disguised(text: str, base: list[Span]) -> list[Span]:
    """Identifiers that appear only once disguises are rewritten, as spans of ``text``."""
    parts = rewrites(text)
    if not parts:
        return []
    pieces, at, length = [], 0, 0
    plain_at, source_at = [], []  # starts of the rewritten parts in the plain text, and their places
    for start, end, new in parts:
        pieces += [text[at:start], new]
        length += start - at
        plain_at.append(length)
        source_at.append((start, end, len(new)))
        length += len(new)
        at = end
    plain = "".join([*pieces, text[at:]])

    def source(position: int, last: bool) -> int:
        """Where a character of the plain text begins in the source or, for the last one, ends."""
        i = bisect_right(plain_at, position) - 1
        if i < 0:
            return position + last
        start, end, size = source_at[i]
        if position < plain_at[i] + size:
            return end if last else start
        return end + position - plain_at[i] - size + last

    known, added = set(base), []
    for kind, a, b in identifiers(plain):
        i = bisect_right(plain_at, a - 1)
        if i < len(plain_at) and plain_at[i] < b:  # it holds a rewritten part
            span = (kind, source(a, False), source(b - 1, True))
            if span not in known:
                added.append(span)
    return added


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    base = identifiers(text)
    return base, disguised(text, base)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, n_added, base_sha256, spans.

    Spans are code points of the source, end exclusive.  Those found only under a
    disguise are counted in ``n_added``.  Null texts have none.
    """
    return span_report(docs, find_personal_data, KINDS, KINDS)
