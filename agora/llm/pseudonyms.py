"""Format-preserving pseudonyms for personal data.

A value that identifies someone is replaced by another value of the same format:
a card number by a card number with a right check digit, a date by a date.  The
replacement is a keyed permutation of all values of that format (a Feistel
network, repeated until it lands inside), so different values stay different,
and the same value gets the same pseudonym in every document.  Numbers and dates
count only if they are valid: a number with a wrong check digit or a 30th of
February stays as it is.
"""

from __future__ import annotations

import os
import re
import secrets
import string
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from agora.llm.corpus import read_corpus

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_FOUND = re.compile(
    rf"""
    (?P<email>(?<![\w.+%-])[\w.+%-]{{1,64}}@[A-Za-z0-9-]{{1,63}}(?:\.[A-Za-z0-9-]{{1,63}}){{1,8}})
    |(?P<hex>(?<![0-9A-Za-z])(?:[0-9a-f]{{32,128}}|[0-9A-F]{{32,128}})(?![0-9A-Za-z]))
    |(?P<iban>(?<![0-9A-Za-z])[A-Z]{{2}}\d\d(?:[0-9A-Z]{{11,30}}|(?:[ -][0-9A-Z]{{4}}){{2,12}}(?:[ -][0-9A-Z]{{1,3}})?)(?![0-9A-Za-z]))
    |(?P<phone>(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?!\.?\d))
    |(?P<ip>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d))
    |(?P<ip6>(?<![0-9A-Za-z:.])(?=(?:[0-9A-Fa-f]*:){{3}})[0-9A-Fa-f:]{{6,39}}(?![0-9A-Za-z:]))
    |(?P<date>(?<![\d./-])(?:\d{{4}}-\d\d-\d\d|\d{{4}}/\d\d/\d\d|\d\d([./])\d\d\g<dot>\d{{4}})(?![./-]?\d))
    |(?P<ssn>(?<![\d-])\d{{3}}-\d\d-\d{{4}}(?![\d-]))
    |(?P<card>(?<![\d.])(?:
        \d{{4}}([ -])(?:\d{{4}}\g<gap>\d{{4}}\g<gap>\d{{4}}(?:\g<gap>\d{{1,3}}(?![ ./-]?\d))?|\d{{6}}\g<gap>\d{{4,5}}|\d{{5}}\g<gap>\d{{6}}|\d{{4}}\g<gap>\d{{5}})
        |\d{{6}}[ -]\d{{7,13}}|\d{{13,19}})(?!\d))
    |(?P<national>(?<![\w.+/-])(?:(?:1[ .-])?(?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|\(0\d{{1,4}}\)[ ]?\d{{3,4}}[ -]?\d{{3,4}}|0\d{{1,4}}[ /-]\d{{3,4}}[ -]?\d{{3,5}})(?![.-]?\d))
    """.replace(r"([./])", r"(?P<dot>[./])").replace(r"([ -])", r"(?P<gap>[ -])").replace(r"\g<dot>", "(?P=dot)").replace(r"\g<gap>", "(?P=gap)"),
    re.VERBOSE,
)
_HINT = re.compile(r"[0-9@]")
# Country calling codes of two digits; 1 and 7 have one, all others three.
TWO_DIGIT_COUNTRIES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
_SETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """Where the keyed permutation of ``range(size)`` for ``kind`` takes ``value``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, -(-half // 8)
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = b""
            for block in range(-(-width // 64)):
                mixed += blake2b(f"{kind} {size} {turn} {block} {right}".encode(), key=key).digest()
            left, right = right, left ^ (int.from_bytes(mixed[:width], "little") & mask)
        value = left << half | right
        if value < size:
            return value


def _characters(text: str, key: bytes, kind: str, sets: tuple[str, ...] = _SETS) -> str:
    """Permute the characters of ``sets`` in ``text``, each within its set; others stay in place."""
    own = [next((s for s in sets if c in s), None) for c in text]
    value, size = 0, 1
    for c, s in zip(text, own):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value = permuted(value, size, key, f"{kind} {''.join(str(sets.index(s)) if s else '-' for s in own)}") if size > 1 else 0
    out = list(text)
    for k in reversed(range(len(text))):
        if own[k]:
            value, place = divmod(value, len(own[k]))
            out[k] = own[k][place]
    return "".join(out)


def check_digit(digits: str) -> int:
    """The digit that makes ``digits`` followed by it a valid card number."""
    doubled = [sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def _refilled(text: str, new: str) -> str:
    """``text`` with its letters and digits replaced by those of ``new``, in order."""
    changed = iter(new)
    return re.sub(r"[0-9A-Za-z]", lambda _: next(changed), text)


def _beginnings(text: str):
    """``text``, then without its last group, and so on: another number may follow the one that is meant."""
    ends = [*(m.start() for m in re.finditer("[ -]", text)), len(text)]
    return (text[:end] for end in reversed(ends))


def _card(text: str, key: bytes) -> str:
    for own in _beginnings(text):
        digits = re.sub(r"\D", "", own)
        if 13 <= len(digits) <= 19 and check_digit(digits[:-1]) == int(digits[-1]) and len(set(digits)) > 1:
            new = _characters(digits[:-1], key, "card")
            return _refilled(own, new + str(check_digit(new))) + text[len(own) :]
    return text


def _remainder(iban: str) -> int:
    """What the account number leaves when divided by 97; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _iban(text: str, key: bytes) -> str:
    for own in _beginnings(text):
        plain = re.sub("[ -]", "", own)
        if 15 <= len(plain) <= 34 and _remainder(plain) == 1:
            new = _characters(plain[4:], key, f"iban {plain[:2]}")
            return _refilled(own, f"{plain[:2]}{98 - _remainder(plain[:2] + '00' + new):02d}{new}") + pseudonymised(text[len(own) :], key)[0]
    return text[:2] + pseudonymised(text[2:], key)[0]  # other numbers may stand in it


def _national(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    kept = 1 if digits[0] == "0" or len(digits) == 11 else 0  # the prefix for calls within the country
    return _refilled(text, digits[:kept] + _characters(digits[kept:], key, "national"))


def _date(text: str, key: bytes) -> str:
    parts = [int(x) for x in re.split(r"\D", text)]
    year_first = text[4] in "-/"
    year, month, day = parts if year_first else parts[::-1]
    swapped = month > 12 and not year_first  # month first
    try:
        place = (date(year, day, month) if swapped else date(year, month, day)) - FIRST_DAY
    except ValueError:
        return text
    if not 0 <= place.days < DAYS:
        return text
    new = FIRST_DAY + timedelta(permuted(place.days, DAYS, key, "date"))
    mark = text[2]
    return new.isoformat().replace("-", text[4]) if year_first else new.strftime(f"%m{mark}%d{mark}%Y" if swapped else f"%d{mark}%m{mark}%Y")


def _ip(text: str, key: bytes) -> str:
    value = permuted(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _ip6(text: str, key: bytes) -> str:
    try:
        return str(IPv6Address(permuted(int(IPv6Address(text)), 1 << 128, key, "ip6")))
    except ValueError:
        return text


def _phone(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return text
    kept = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_COUNTRIES else 3
    return _refilled(text, digits[:kept] + _characters(digits[kept:], key, "phone " + digits[:kept]))


def _ssn(text: str, key: bytes) -> str:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return text
    while True:  # on within the cycle until the number is a valid one again
        text = _characters(text, key, "ssn")
        if not (text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000"):
            return text


def _email(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    new = _characters(name.lower(), key, "email " + host.lower())
    return "".join(n.upper() if c.isupper() else n for n, c in zip(new, name)) + "@" + host


def _hex(text: str, key: bytes) -> str:
    digits = string.digits + ("abcdef" if text == text.lower() else "ABCDEF")
    return _characters(text, key, "hex", (digits,))


_KINDS = {"card": _card, "date": _date, "ip": _ip, "ip6": _ip6, "phone": _phone, "ssn": _ssn, "email": _email, "hex": _hex, "iban": _iban, "national": _national}


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and how many values were."""
    count = 0

    def replace(found: re.Match) -> str:
        nonlocal count
        kind = next(k for k in _KINDS if found[k] is not None)
        new = _KINDS[kind](found[0], key)
        count += new != found[0]
        return new

    return (_FOUND.sub(replace, text), count) if _HINT.search(text) else (text, 0)


def pseudonymised_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text, n_replaced)`` for each row of ``docs``; a null text stays null."""

    def replace(batches):
        for batch in batches:
            out = [(None, 0) if t is None else pseudonymised(t, key) for t in batch["text"].to_pylist()]
            columns = [pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "text", "n_replaced"])

    return docs.select("doc_id", "text").mapInArrow(replace, "doc_id long, text string, n_replaced long")


def pseudonymised_documents_job(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms.

    ``key``, or else PSEUDONYM_KEY, links values over runs; without either a new
    key is drawn, and values are linked within this run only.
    """
    secret = key or os.environ.get("PSEUDONYM_KEY")
    drawn = blake2b(secret.encode()).digest() if secret else secrets.token_bytes(32)
    return pseudonymised_texts(read_corpus(spark, root, "documents"), drawn)
