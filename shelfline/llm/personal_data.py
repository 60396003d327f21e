"""Personal data in texts: e-mail and IP addresses, card and phone numbers, account names.

One Aho-Corasick pass finds the places that may belong to such data: at-signs, plus
signs, digits, schemes and words that announce an identifier. From each place
a small parser reads to both ends and checks what it has found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
KINDS = ["email", "ip", "card", "phone", "url", "account"]

_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Addresses that carry a login, such as ftp://name:secret@host/folder.
_LOGIN_URL = re.compile(r"[^\s/@:<>\"']+(:[^\s/@<>\"']*)?@[^\s<>\"']+")
_SCHEMES = ["http://", "https://", "ftp://", "sftp://", "ssh://"]
# What follows a cue: "account no. 12-345", 'token = "ab12..."'. Cues are in small letters and match in any case.
_CUES = ["account", "acct", "iban", "passport", "username", "user id", "login", "password", "token", "api_key"]
_LABEL = r"(?:\s?(?:no\b\.?|number\b|id\b))?"
_IDENTIFIER = re.compile(_LABEL + r"\s?[:=#]\s?[\"']?([A-Za-z0-9][A-Za-z0-9_.-]{4,}[A-Za-z0-9])", re.IGNORECASE)
# Numbers of accounts and passports need no mark before them and may stand in groups.
_NUMBERED = {"account", "acct", "passport"}
_NUMBER = re.compile(_LABEL + r"\s?[:=#]?\s?([A-Z]{0,3}[0-9]+(?:[\x20-][0-9]+)*)(?![A-Za-z0-9])", re.IGNORECASE)
_IBAN = re.compile(_LABEL + r"\s?[:=#]?\s?([A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]){11,30})", re.IGNORECASE)

_DIGITS = "0123456789"


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in [*_DIGITS, "@", "+"]:
        found.add_word(mark, (mark, 1))
    for scheme in _SCHEMES:
        found.add_word(scheme, ("url", len(scheme)))
    found.make_automaton()
    return found


@lru_cache(maxsize=1)
def _cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue in _CUES:
        found.add_word(cue, cue)
    found.make_automaton()
    return found


_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def iban_length(text: str) -> int:
    """How many characters at the start of ``text`` are an IBAN by its check sum; the longest one counts."""
    for end in range(len(text), 14, -1):
        if text[end - 1].isalnum() and not text[end:end + 1].isalnum():
            plain = re.sub("[ -]", "", text[:end]).upper()
            if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return end
    return 0


def _identifier(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Start and end of the identifier that follows a cue ending at ``at``."""
    if cue == "iban" and (match := _IBAN.match(text, at)) and (length := iban_length(match[1])):
        return match.start(1), match.start(1) + length
    spans = [match.span(1) for match in [_IDENTIFIER.match(text, at)] if match and any(c in _DIGITS for c in match[1])]
    if cue in _NUMBERED and (match := _NUMBER.match(text, at)) and sum(c in _DIGITS for c in match[1]) >= 5:
        spans.append(match.span(1))
    return max(spans, key=lambda s: s[1], default=None)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in order of kind, then start; positions count characters.

    Spans of one kind do not overlap: the leftmost is read as far as it goes, and the
    search resumes behind it whether or not it passes its check.
    """
    found: dict[str, list[tuple[str, int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def read(kind: str, match: re.Match | None, valid: bool = True) -> None:
        if match:
            done[kind] = match.end()
            if valid:
                found[kind].append((kind, match.start(), match.end()))

    for last, (mark, length) in _anchors().iter(text):
        at = last - length + 1
        if mark in _DIGITS:
            if at >= done["card"]:
                # The run of digits and single separators either is a card number or holds none.
                match = _CARD.match(text, at)
                done["card"] = match.end() if match else last + 1
                if match and match.end() - at >= 16:
                    digits = re.sub("[ -]", "", match[0])
                    read("card", match, 16 <= len(digits) <= 19 and passes_luhn(digits))
            if at >= done["ip"]:
                match = _IP.match(text, at)
                if match:
                    read("ip", match, all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")))
                else:  # nor does an address start at a later digit of this number
                    end = last + 1
                    while end < len(text) and text[end] in _DIGITS:
                        end += 1
                    done["ip"] = end
        elif mark == "+":
            if at >= done["phone"] and (match := _PHONE.match(text, at)):
                read("phone", match, 8 <= sum(c in _DIGITS for c in match[0]) <= 15)
        elif mark == "@":
            start = at
            while start > done["email"] and _EMAIL_NAME.match(text, start - 1, start):
                start -= 1
            if start < at and (host := _EMAIL_HOST.match(text, at)):
                done["email"] = host.end()
                found["email"].append(("email", start, host.end()))
        elif mark == "url":
            if at >= done["url"] and (match := _LOGIN_URL.match(text, last + 1)):
                done["url"] = match.end()
                found["url"].append(("url", at, match.end()))
    small = text.lower()
    if len(small) != len(text):  # some capitals become two characters, which would shift the places
        small = text.translate(_SMALL)
    for last, cue in _cues().iter(small):
        at = last - len(cue) + 1
        if at >= done["account"] and not text[max(at - 1, 0):at].isalnum() and (span := _identifier(text, cue, last + 1)):
            done["account"] = span[1]
            found["account"].append(("account", *span))
    return [span for kind in KINDS for span in found[kind]]


def personal_data_spans(text: Column) -> Column:
    """The spans of each whole text as an array of (kind, start, end); empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t)] if t else []
                             for t in texts])

    return spans(text)


def redact(text: str) -> str:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; overlapping ones by the first."""
    out, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_personal_data(text)):
        if -end > at:
            if start >= at:
                out += [text[at:start], f"<{kind.upper()}>"]
            at = -end
    return "".join([*out, text[at:]])


def redact_personal_data(text: Column) -> Column:
    """Each whole text without its personal data; null stays null."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact(t) if t else t for t in texts], dtype=object)

    return redacted(text)
