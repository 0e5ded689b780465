"""Format-preserving pseudonyms for numbers, dates and addresses that identify people.

Each value is read as a number in the range that its format allows and moved by a keyed Feistel
permutation of that range. The result has the same format, a valid check digit or calendar date,
and equal values get equal pseudonyms in every document. Whoever has the key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
KINDS = ("email", "card", "phone", "ssn", "ip", "date")
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

FOUND = re.compile(r"""
    (?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?<![\w.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)
  | (?<![\w-])(?P<date>(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4}))(?:(?![\w-])|(?=T\d\d))
  | (?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])
  | (?<![\w])(?P<phone_alone>\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])
  | (?<![\w])(?P<card>\d(?:[ -]?\d){12,18})(?![\w])
  | (?<![\w])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}
      | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4})(?![\w])
""", re.VERBOSE | re.ASCII)
#: A phone number at the start of digits that hold no card number.
PHONE = re.compile(r"\d{3}[.-]\d{3}[.-]\d{4}(?!\w)", re.ASCII)
GROUP = re.compile(r"[0-9]+")


def permute(value: int, size: int, key: bytes, undo: bool = False) -> int:
    """Move ``value`` to another place below ``size``; ``undo`` reverses it.

    The Feistel network works on an even number of bits. A result outside the range is moved
    again until it falls inside, which keeps the mapping one to one.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width, size_width = (half + 7) // 8, max(20, (size.bit_length() + 7) // 8)

    def turn(number: int, part: int) -> int:
        seed = hashlib.blake2b(bytes([number]) + size.to_bytes(size_width, "big") + part.to_bytes(width, "big"), key=key)
        return int.from_bytes(seed.digest()[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        for number in (reversed(range(ROUNDS)) if undo else range(ROUNDS)):
            left, right = (right ^ turn(number, left), left) if undo else (right, left ^ turn(number, right))
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes a number valid by the Luhn rule."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """The shape with its digits replaced in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in shape)


def _digits(text: str, move: Callable[[int, int], int], keep: int = 0) -> str:
    digits = re.sub(r"\D", "", text)
    tail = digits[keep:]
    return _refill(text, digits[:keep] + str(move(int(tail), 10**len(tail))).zfill(len(tail)))


def _card_end(text: str) -> int:
    """Where the shortest valid card number ends that starts the text and fills its groups, or 0."""
    digits = ""
    for group in GROUP.finditer(text):
        digits += group[0]
        if 13 <= len(digits) <= 19 and check_digit(digits[:-1]) == digits[-1]:
            return group.end()
    return 0


def _card(text: str, move: Callable[[int, int], int]) -> str | None:
    """The card number at the start of the text; other digits may follow it."""
    found = text[:_card_end(text)]
    if not found:
        return None
    digits = re.sub(r"\D", "", found)
    body = str(move(int(digits[:-1]), 10**(len(digits) - 1))).zfill(len(digits) - 1)
    return _refill(found, body + check_digit(body))


def _ip(text: str, move: Callable[[int, int], int]) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in move(int.from_bytes(bytes(parts), "big"), 2**32).to_bytes(4, "big"))


def _month_first(text: str) -> bool:
    """Whether a date that ends with the year can only be read as month before day."""
    return "-" not in text and int(text[3:5]) > 12


def _date(text: str, move: Callable[[int, int], int], month_first: bool = False) -> str | None:
    numbers = [int(n) for n in re.split(r"\D", text)]
    year, month, day = numbers if "-" in text else reversed(numbers)
    if month_first:
        month, day = day, month
    try:
        place = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    moved = date.fromordinal(FIRST_DAY + move(place, DAYS))
    if "-" in text:
        return moved.isoformat()
    first, second = ("%m", "%d") if month_first else ("%d", "%m")
    return moved.strftime(f"{first}{text[2]}{second}{text[5]}%Y")


def _email(text: str, move: Callable[[int, int], int]) -> str:
    """Letters and digits before the @ change within their kind; the host stays."""
    name, _, host = text.partition("@")
    ranges = [(c, base, count) for c in name for base, count in (("a", 26), ("A", 26), ("0", 10))
              if ord(base) <= ord(c) < ord(base) + count]
    value, size = 0, 1
    for c, base, count in ranges:
        value, size = value * count + ord(c) - ord(base), size * count
    value, fresh = move(value, size), []
    for _, base, count in reversed(ranges):
        value, digit = divmod(value, count)
        fresh.append(chr(ord(base) + digit))
    return "".join(fresh.pop() if c.isalnum() else c for c in name) + "@" + host


def _phone(text: str, move: Callable[[int, int], int]) -> str | None:
    """The country code stays, if it stands apart."""
    code = re.match(r"\+(\d{1,3})[ .(-]", text)
    if not 7 <= len(re.sub(r"\D", "", text)) <= 15:
        return None
    return _digits(text, move, len(code[1]) if code else 0)


def _ssn(text: str, move: Callable[[int, int], int]) -> str:
    return _digits(text, move)


MAKERS = {"email": _email, "card": _card, "phone": _phone, "ssn": _ssn, "ip": _ip, "date": _date,
          "date_month_first": partial(_date, month_first=True)}


def _replacement(kind: str, value: str, key: bytes, undo: bool = False) -> str | None:
    """The pseudonym of a value, which depends on its kind, itself and the key only."""
    own = hashlib.blake2b(kind.partition("_")[0].encode(), key=key, digest_size=32).digest()
    return MAKERS[kind](value, lambda number, size: permute(number, size, own, undo))


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with every valid value replaced, and (kind, start, end) of each pseudonym in it."""
    parts, found, done, at = [], [], 0, 0
    longer = 0  # an address of four numbers may change its length
    while match := FOUND.search(text, at):
        start, end = match.span()
        kind = match.lastgroup.partition("_")[0]
        if kind == "date" and _month_first(match[0]):
            kind = "date_month_first"
        made = _replacement(kind, match[0], key)
        if kind == "card":
            if made is None and (phone := PHONE.match(text, start)):
                kind, made = "phone", _replacement("phone", phone[0], key)
            # Digits that start no card: one may begin at a later group of them.
            end = start + len(made) if made else GROUP.match(text, start).end()
        at = end
        if made is not None:
            found.append((kind, start + longer, start + longer + len(made)))
            longer += len(made) - (end - start)
            parts += [text[done:start], made]
            done = end
    return "".join(parts) + text[done:], found


def restore(text: str, found: list[tuple[str, int, int]], key: bytes) -> str:
    """The text before ``pseudonymise``, from the places it gave."""
    parts, done = [], 0
    for kind, start, end in found:
        parts += [text[done:start], _replacement(kind, text[start:end], key, undo=True)]
        done = end
    return "".join(parts) + text[done:]


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal values in ``text``; add ``found``, counts by kind, and ``places``, where they stand.

    Null texts stay null with zero counts. Numbers that fail their format's check stay as they are.
    ``key`` holds 1 to 64 bytes and should be kept secret: with it, ``restore`` undoes the replacement.
    Columns named ``found`` and ``places`` are replaced.
    """
    digit = re.compile(r"[0-9]")

    @F.pandas_udf("text string, places array<struct<kind:string,start:int,end:int>>")
    def replaced(text: pd.Series) -> pd.DataFrame:
        rows = [pseudonymise(own, key) if isinstance(own, str) and ("@" in own or digit.search(own))
                else (own if isinstance(own, str) else None, []) for own in text]
        return pd.DataFrame({"text": [r[0] for r in rows], "places": [
            [dict(zip(("kind", "start", "end"), place, strict=True)) for place in r[1]] for r in rows]})

    def count(kind: str) -> Column:
        return F.size(F.filter(new["places"], lambda p: F.startswith(p["kind"], F.lit(kind)))).alias(kind)

    new = replaced("text")
    return docs.withColumns({"text": new["text"], "found": F.struct(*map(count, KINDS)), "places": new["places"]})
