"""Replace personal data in texts by pseudonyms of the same format.

Each kind of value (account number, phone, e-mail, address, date, key) has a
finite format: so many digits, so many letters, a day in a range.  A keyed
Feistel network permutes the values of a format among themselves, so a
pseudonym looks like what it replaces, two values never share one, and equal
values stay linked in every document without a lookup table.  Whoever has the
key can turn the permutation back."""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.llm.arrow import table
from logloom.runtime import free_name

ROUNDS = 8
#: Dates of these years are exchanged among themselves, and so are all others.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

# Every value holds a digit or an @ and, but for some card numbers, starts where no word character stands before it.
_FOUND = re.compile(
    r"""(?<!\w)(?:
    (?P<email> [A-Za-z0-9][A-Za-z0-9._%+-]* @ (?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,} )
  | (?<!\.) (?P<ip> \d{1,3}(?:\.\d{1,3}){3} ) (?!\.?\d)
  | (?<!:) (?P<ip6> (?=[0-9A-Fa-f:]*\d) (?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4} ) (?![\w:])
  | (?<!-) (?P<iso_date> \d{4}-\d\d-\d\d ) (?![\w-])
  | (?<!/) (?P<date> \d\d/\d\d/\d{4} ) (?![\w/])
  | (?<!\.) (?P<dotted_date> \d\d\.\d\d\.\d{4} ) (?!\w|\.\d)
  | (?P<iban> [A-Z]{2}\d\d (?:[A-Z0-9]{11,30} | (?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?) ) (?!\w)
  | (?P<account> \d{13,19} | \d{4}([ -])(?:\d{4}\9\d{4}\9\d{4} | \d{6}\9\d{4,5}) ) (?!\w)
  | (?P<phone> \+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}
      | (?<!\d[.-]) (?: (?:1[ .-]?)?\(\d{3}\)[ .-]? | (?:1[ .-])?\d{3}[ .-] ) \d{3}[ .-]?\d{4} (?![.-]\d)
      | (?<!\d[.-]) 1?[2-9]\d\d[2-9]\d{6} (?![.-]\d)
      | (?<!\d[ .-]) 0\d{2,4}[ -]\d{3,4}[ -]\d{3,4} (?![ .-]?\d) ) (?!\w)
  | (?<!-) (?P<ssn> \d{3}-\d\d-\d{4} ) (?![\w-])
  | (?i:ssn) \W{1,3} (?P<named_ssn> \d{3}[ ]?\d\d[ ]?\d{4} ) (?!\w)
  | (?P<secret> [0-9a-f]{32,} | [0-9A-F]{32,} ) (?!\w)
  | (?P<marked_secret> (?:AKIA|ASIA)[A-Z0-9]{16} | gh[opsu]_[A-Za-z0-9]{36} | sk-[A-Za-z0-9_-]{20,} | xox[abp]-[A-Za-z0-9-]{10,} ) (?!\w)
  | (?i:password|passwd|secret|token|api[_-]?key) ["']?[ ]?[=:][ ]?["']? (?P<named_secret> (?=[^\s"'&;,]*\d) [^\s"'&;,]{8,} )
    ) | (?<=[A-Za-z]) (?P<joined_account> \d{14,19} ) (?!\w)""",
    re.VERBOSE | re.ASCII,
)
_HINT = re.compile("[0-9@]")
# What a value is counted as, where its form has a name of its own.
_COUNTED = {
    "ip6": "ip", "dotted_date": "date", "iban": "account", "joined_account": "account", "named_ssn": "ssn",
    "marked_secret": "secret", "named_secret": "secret",
}
# The country code that a phone number's digits begin with: one digit, two or three.
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}", re.ASCII)
# Ten digits that are a phone number without anything between them.
_AREA_NUMBER = re.compile(r"[2-9]\d\d[2-9]\d{6}", re.ASCII)
# First digits of payment cards; article numbers and times in milliseconds have others.
_CARD_START = re.compile(r"[3-6]|2[2-7]", re.ASCII)


class Permutation:
    """A keyed permutation of 0 .. size-1."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, size: int, number: int, half: int) -> int:
        data = b"%d/%d/%d" % (size, number, half)
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest())

    def _step(self, value: int, size: int, a: int, b: int, back: bool) -> int:
        left, right = divmod(value, b)
        if not back:
            for r in range(0, ROUNDS, 2):
                left = (left + self._round(size, r, right)) % a
                right = (right + self._round(size, r + 1, left)) % b
        else:
            for r in range(ROUNDS - 2, -1, -2):
                right = (right - self._round(size, r + 1, left)) % b
                left = (left - self._round(size, r, right)) % a
        return left * b + right

    def __call__(self, value: int, size: int, back: bool = False) -> int:
        """The value that takes this one's place, or with back the value whose
        place this one took."""
        a = max(1, int(size**0.5)) if size < 1 << 50 else 1 << (size.bit_length() // 2)
        b = -(-size // a)
        value = self._step(value, size, a, b, back)
        while value >= size:  # outside the format: walk on until inside
            value = self._step(value, size, a, b, back)
        return value


def _check_digit(digits: str) -> str:
    """The digit that makes digits a valid card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(digits: str) -> bool:
    return _CARD_START.match(digits) is not None and _check_digit(digits[:-1]) == digits[-1]


def _card(value: str, move: Callable[[int, int], int]) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not _is_card(digits):
        return None
    while True:  # a card number takes the place of a card number
        body = _permute_chars(digits[:-1], move)
        digits = body + _check_digit(body)
        if _is_card(digits):
            left = iter(digits)
            return re.sub(r"\d", lambda _: next(left), value)


def _iban_check(country: str, account: str) -> str:
    """The two digits that make an IBAN valid: letters count from 10 on, and the rest by 97 is 1."""
    number = int("".join(str(int(c, 36)) for c in account + country + "00"))
    return f"{98 - number % 97:02}"


def _iban(value: str, move: Callable[[int, int], int]) -> str | None:
    plain = value.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if _iban_check(country, account) != plain[2:4]:
        return None
    account = _permute_chars(account, move, hexadecimal=False)
    left = iter(country + _iban_check(country, account) + account)
    return re.sub(r"\S", lambda _: next(left), value)


def _permute_chars(value: str, move: Callable[[int, int], int], keep: int = 0, hexadecimal: bool = True) -> str:
    """Exchanges the digits and letters after the first keep of them, each
    position within its own kind; everything else stays in place."""
    hexadecimal = hexadecimal and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None and re.search("[a-fA-F]", value)
    kinds = ["0123456789abcdef", "0123456789ABCDEF"] if hexadecimal else ["0123456789"]
    kinds += ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    if hexadecimal:
        kinds = [kinds[value != value.lower()]]
    places = [(i, next(k for k in kinds if c in k)) for i, c in enumerate(value) if any(c in k for k in kinds)][keep:]
    number, size = 0, 1
    for i, kind in places:
        number, size = number * len(kind) + kind.index(value[i]), size * len(kind)
    number, out = move(number, size), list(value)
    for i, kind in reversed(places):
        number, k = divmod(number, len(kind))
        out[i] = kind[k]
    return "".join(out)


def _day(value: str, form: str) -> int | None:
    """The number of the day that value names, or None."""
    try:
        return dt.datetime.strptime(value, form).toordinal()
    except ValueError:
        return None


def _date(value: str, form: str, move: Callable[[int, int], int]) -> str | None:
    day = _day(value, form)
    if day is None:
        return None
    span = LAST_DAY - FIRST_DAY + 1
    if FIRST_DAY <= day <= LAST_DAY:
        day = FIRST_DAY + move(day - FIRST_DAY, span)
    else:
        other = move(day - 1 if day < FIRST_DAY else day - 1 - span, dt.date.max.toordinal() - span) + 1
        day = other if other < FIRST_DAY else other + span
    new = dt.date.fromordinal(day)
    return new.strftime(form.replace("%Y", f"{new.year:04}"))


def pseudonym(kind: str, value: str, move: Callable[[int, int], int]) -> str | None:
    """What takes the place of value, or None if it isn't valid for its kind."""
    if kind == "email":
        name, _, domain = value.partition("@")
        return _permute_chars(name, move) + "@" + domain
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, move(int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4)))
    if kind == "ip6":
        try:
            return str(ipaddress.IPv6Address(move(int(ipaddress.IPv6Address(value)), 1 << 128)))
        except ValueError:
            return None
    if kind == "dotted_date":
        return _date(value, "%d.%m.%Y", move)
    if kind == "iso_date":
        return _date(value, "%Y-%m-%d", move)
    if kind == "date":
        new = _date(value, "%d/%m/%Y", move)
        if new is None:  # month first: exchanged only with dates that can't be read day first
            new = _date(value, "%m/%d/%Y", move)
            while new and _day(new, "%d/%m/%Y") is not None:
                new = _date(new, "%m/%d/%Y", move)
        return new
    if kind == "phone":
        digits = re.sub(r"\D", "", value)
        country = _COUNTRY.match(digits).end() if value[0] == "+" or len(digits) == 11 else 0
        if digits[0] == "0" and value[0] != "+":
            country = 1
        plain, new = _AREA_NUMBER.fullmatch(digits[country:]) is not None, value
        while True:  # every form of a number gets the same digits, so all must be found without separators or none
            new = _permute_chars(new, move, keep=country)
            if (_AREA_NUMBER.fullmatch(re.sub(r"\D", "", new)[country:]) is not None) == plain:
                return new
    if kind in ("account", "joined_account"):
        return _card(value, move)
    if kind == "iban":
        return _iban(value, move)
    # Keys of known services keep the mark that they begin with.
    mark = re.match("AKIA|ASIA|gh._|sk-|xox.-", value)
    start = mark.end() if mark and "secret" in kind else 0
    return value[:start] + _permute_chars(value[start:], move)


def pseudonymise_text(text: str, permutation: Permutation, back: bool = False) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many values of each kind it had."""
    counts: Counter = Counter()

    def exchange(line: str, at: int, end: int) -> str:
        parts = []
        while found := _FOUND.search(line, at, end):
            kind = found.lastgroup
            start, stop = found.span(kind)
            new = pseudonym(kind, line[start:stop], lambda value, size: permutation(value, size, back))
            if new is not None:
                counts[_COUNTED.get(kind, kind)] += 1
            elif kind in ("account", "iban"):  # a card may begin at the next group
                stop = re.compile(r"\w+").match(line, start).end()
            parts += [line[at:start], line[start:stop] if new is None else new]
            at = stop
        return "".join([*parts, line[at:end]])

    # No value crosses a line break, so lines without a digit or @ need no closer look.
    lines = [exchange(line, 0, len(line)) if _HINT.search(line) else line for line in text.split("\n")]
    return "\n".join(lines), counts


def pseudonymise(docs: DataFrame, key: str, counts: str | None = None) -> DataFrame:
    """docs with pseudonyms in text; all other columns and all rows stay.

    key: the secret; the same key gives the same pseudonyms in every run.
    counts: name of an added column, a map from the kind of value to how many
    were replaced.  A null text stays null.

    These are replaced: e-mail names, IP addresses, dates, social security
    numbers, phone numbers with a country or area code (with spaces, dashes,
    dots, brackets or nothing between the parts), card numbers and IBANs, and
    keys: hexadecimal ones of 32 or more characters, those that begin with the
    mark of a known service, and what follows a name like password= .

    Only valid values count.  Impossible dates and addresses stay, and so do
    numbers that fail the check of a card or IBAN, such as article and order
    numbers; a valid one gives a valid one.  IPv6 addresses come out in their
    short form."""
    column = counts or free_name(docs, "found")
    shown = docs.withColumn(column, F.lit(None).cast(T.MapType(T.StringType(), T.LongType())))

    def exchange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(hashlib.blake2b(key.encode(), digest_size=32).digest())
        for batch in batches:
            texts, found = [], []
            for text in batch.column("text"):
                new, own = pseudonymise_text(text.as_py() or "", permutation)
                texts.append(new if text.is_valid else None)
                found.append(list(own.items()))
            for name, values in (("text", texts), (column, found)):
                place = batch.schema.get_field_index(name)
                field = batch.schema.field(place)
                batch = batch.set_column(place, field, pa.array(values, type=field.type))
            yield batch

    done = shown.mapInArrow(exchange, shown.schema)
    return done if counts else done.drop(column)


def private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms, and what was replaced in it.

    Without a key a new one is drawn, and nobody can turn the pseudonyms back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = pseudonymise(docs, key=key or secrets.token_hex(32), counts="found")
    total = F.aggregate(F.map_values("found"), F.lit(0).cast("long"), lambda a, n: a + n)
    return found.select("doc_id", "text", total.alias("n_replaced"), "found")
