"""Private data replaced by pseudonyms of the same format.

Card and account numbers, phone numbers, addresses, dates and secrets are checked, then permuted within
their format by a keyed Feistel network: a card number becomes another valid card number, a date another
date. Equal values get equal pseudonyms in every document, so links between documents stay; no value maps
to itself, and whoever has the key can reverse the permutation.
"""

from __future__ import annotations

import datetime
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, shake_256
from ipaddress import AddressValueError, IPv6Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

from .bpe import chunks

ROUNDS = 8


class Permutation:
    """A keyed permutation of the numbers below ``size`` that moves every number; ``size`` is 2 at least."""

    def __init__(self, key: bytes, name: str, size: int):
        self.size, self.left = size, isqrt(size - 1) + 1
        self.right = -(-size // self.left)
        self.key = blake2b(key, digest_size=32, person=name.encode()[:16]).digest()
        self.length = self.left.bit_length() // 8 + 16  # of a round's output: it must reach every digit of a half

    def _mix(self, turn: int, half: int) -> int:
        number = bytes([turn]) + half.to_bytes(half.bit_length() // 8 + 1, "big")
        if self.length <= 64:
            return int.from_bytes(blake2b(number, key=self.key, digest_size=self.length).digest(), "big")
        return int.from_bytes(shake_256(self.key + number).digest(self.length), "big")

    def _feistel(self, value: int, turns: Iterable[int], sign: int) -> int:
        while True:  # numbers outside the domain are permuted again until one falls inside
            a, b = divmod(value, self.right)
            for turn in turns:
                if turn % 2:
                    a = (a + sign * self._mix(turn, b)) % self.left
                else:
                    b = (b + sign * self._mix(turn, a)) % self.right
            value = a * self.right + b
            if value < self.size:
                return value

    def forward(self, value: int) -> int:
        """One step along the permuted order: a single cycle through all numbers."""
        place = self._feistel(value, range(ROUNDS), 1)
        return self._feistel((place + 1) % self.size, range(ROUNDS - 1, -1, -1), -1)

    def backward(self, value: int) -> int:
        place = self._feistel(value, range(ROUNDS), 1)
        return self._feistel((place - 1) % self.size, range(ROUNDS - 1, -1, -1), -1)


_ALPHABETS = {c: some for some in (string.digits, string.ascii_lowercase, string.ascii_uppercase) for c in some}
_HEXADECIMAL = dict.fromkeys("0123456789abcdef", "0123456789abcdef")


def luhn_digit(payload: str) -> str:
    """The check digit that makes a number of these digits valid."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(payload))]
    return str(-sum(x - 9 * (x > 9) for x in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    digits = "".join(str(int(c, 36)) for c in (account + country).upper())
    return f"{98 - int(digits + '00') % 97:02d}"


class Pseudonymiser:
    """Finds private values in texts and replaces them."""

    def __init__(self, key: bytes, backward: bool = False):
        self.key, self.backward = key, backward
        self.value = lru_cache(100_000)(self._value)

    def _permute(self, name: str, size: int, value: int) -> int:
        if size < 2:
            return value
        permutation = Permutation(self.key, name, size)
        return (permutation.backward if self.backward else permutation.forward)(value)

    def characters(self, name: str, text: str, alphabets: dict[str, str] = _ALPHABETS) -> str:
        """Permute the characters that have an alphabet, each within its own; the others stay."""
        spots = [(i, alphabets[c]) for i, c in enumerate(text) if c in alphabets]
        size, number = 1, 0
        for i, alphabet in spots:
            number, size = number * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
        number = self._permute(f"{name}{len(spots)}", size, number)
        out = list(text)
        for i, alphabet in reversed(spots):
            number, place = divmod(number, len(alphabet))
            out[i] = alphabet[place]
        return "".join(out)

    def _digits(self, name: str, text: str, fixed: int = 0, check: Callable[[str], str] | None = None) -> str:
        """Permute the digits after the first ``fixed``; separators stay where they are."""
        digits = [c for c in text if c.isdigit()]
        body = "".join(digits[fixed : len(digits) - bool(check)])
        body = "".join(digits[:fixed]) + self.characters(name, body)
        new = iter(body + (check(body) if check else ""))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def _value(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value, or None if the text only looks like one."""
        digits = "".join(filter(str.isdigit, text))
        if kind == "email":
            name, _, host = text.partition("@")
            return f"{self.characters('email', name)}@{host}" if any(c in _ALPHABETS for c in name) else None
        if kind == "secret":
            name, secret, end = SECRET_PARTS.fullmatch(text).groups()
            lower = secret == secret.lower()
            if re.fullmatch("[0-9a-fA-F]+", secret) and (lower or secret == secret.upper()):
                new = self.characters("secret", secret.lower(), _HEXADECIMAL)
                return name + (new if lower else new.upper()) + end
            return name + self.characters("secret", secret) + end
        if kind == "address6":
            try:
                number = int(IPv6Address(text))
            except AddressValueError:
                return None
            return str(IPv6Address(self._permute("address6", 1 << 128, number))) if number > 1 else None
        if kind == "card":
            return self._digits("card", text, check=luhn_digit) if luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1 else None
        if kind == "iban":
            plain = text.replace(" ", "")
            if iban_check(plain[:2], plain[4:]) != plain[2:4]:
                return None
            account = self.characters("iban", plain[4:])
            new = iter(plain[:2] + iban_check(plain[:2], account) + account)
            return "".join(c if c == " " else next(new) for c in text)
        if kind == "address":
            parts = [int(x) for x in text.split(".")]
            if max(parts) > 255:
                return None
            number = self._permute("address", 1 << 32, int.from_bytes(bytes(parts), "big"))
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "date":
            return self._date(text)
        if kind == "phone":
            country = re.match(r"\+(\d{1,3})[ .(-]", text)
            return self._digits("phone", text, fixed=len(country[1]) if country else 0) if 7 <= len(digits) <= 15 else None
        return self._digits(kind, text)

    def _date(self, text: str) -> str | None:
        """A date becomes another one between 1900 and 2099, written alike."""
        mark = next(c for c in text if not c.isdigit())
        form = f"%Y{mark}%m{mark}%d" if text.index(mark) == 4 else f"%d{mark}%m{mark}%Y"
        try:
            day = datetime.datetime.strptime(text, form).date()
        except ValueError:
            return None
        first = datetime.date(1900, 1, 1)
        days = (datetime.date(2100, 1, 1) - first).days
        if not 0 <= (day - first).days < days:
            return None
        return (first + datetime.timedelta(self._permute("date", days, (day - first).days))).strftime(form)

    def replace(self, text: str) -> tuple[str, Counter]:
        """The text with pseudonyms, and how many values of each kind it had."""
        found: Counter = Counter()

        def swap(match: re.Match) -> str:
            kind, value = next(k for k, v in match.groupdict().items() if v is not None), match[0]
            new = self.value(kind, value)
            if new is None:
                return value
            found[kind] += 1
            return new

        if "@" in text:
            text = EMAIL.sub(swap, text)
        if "::" in text or text.count(":") > 6:
            text = ADDRESS6.sub(swap, text)
        small = text.lower()
        if any(name in small for name in ("token", "secret", "password", "key")):
            text = SECRET.sub(swap, text)
        out, done, start, tried, follows = [], 0, 0, 0, False
        while True:
            if not follows:
                match = NUMBERS.search(text, start)
                if not match:
                    return "".join(out) + text[done:], found
                start = match.start()
            reading = self._read(text, start, start >= tried)
            if reading:
                kind, end, new = reading
                found[kind] += 1
                out += [text[done:start], new]
                done = start = end
            elif loose := READINGS[-1][1].match(text, start):
                tried = max(tried, loose.end())
            # A number that follows a value after a hyphen is read as well.
            follows = reading is not None and text[start : start + 1] == "-"
            start += 1

    def _read(self, text: str, start: int, loose: bool) -> tuple[str, int, str] | None:
        """The first valid reading of what starts here: its kind, end and pseudonym. Only ``loose`` ones have digits in unusual groups."""
        for kind, pattern in READINGS if loose else READINGS[:-1]:
            match = pattern.match(text, start)
            while match:
                new = self.value(kind, match[0])
                if new is not None:
                    return kind, match.end(), new
                # An account number may have taken in the words after it.
                match = pattern.match(text, start, start + match[0].rindex(" ")) if kind == "iban" and " " in match[0] else None
        return None


EMAIL = re.compile(r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
#: Sixteen characters or more that are given to a name for keys: hexadecimal digits, or others with a digit among them.
SECRET = re.compile(
    r"""(?P<secret>\b(?:token|secret|password|api[_-]?key|key)\b\s*[=:]\s*(?P<mark>["']?)"""
    r"""(?:[0-9a-f]{16,}|(?=[^\s"']*\d)[a-z0-9+/_.~-]{16,}={0,2})(?(mark)(?P=mark)|)(?![\w"']))""", re.IGNORECASE,
)
SECRET_PARTS = re.compile(r"""([^=:]*[=:]\s*["']?)(.*?)(["']?)""", re.DOTALL)
#: Groups of an address of the longer form; the check comes with its pseudonym.
ADDRESS6 = re.compile(r"(?P<address6>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.\d))")
#: What may not follow a value. After a hyphen, only another number may.
_END = r"(?!\w|\.\d|-(?!\d+(?!\w)))"
#: Kinds of numbers in the order in which they are tried: strict forms first, then cards in their usual groups, the
#: longest first, and last any digits that a card could have.
_FORMS = [
    ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
    ("address", r"\d{1,3}(?:\.\d{1,3}){3}"),
    ("date", r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})"),
    ("national", r"\d{3}-\d\d-\d{4}"),
    ("phone", r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})"),
    ("card", r"\d{13,19}"),
    ("card", r"\d{4}(?:(?: \d{4}){3} \d{1,3}|(?:-\d{4}){3}-\d{1,3})"),
    ("card", r"\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3})"),
    ("card", r"\d{4}(?: \d{6} \d{4,5}|-\d{6}-\d{4,5})"),
    ("card", r"\d(?:[ -]?\d){12,18}"),
]
#: A date may also be followed by a time of day.
_FORMS = [(kind, form + (rf"(?:(?=T\d\d:\d\d)|{_END})" if kind == "date" else _END)) for kind, form in _FORMS]
READINGS = [(kind, re.compile(form)) for kind, form in _FORMS]
#: Where a number of any kind may start.
NUMBERS = re.compile(rf"(?=[\d+(A-Z])(?<![\w.+-])(?:{'|'.join(form for _, form in _FORMS)})")


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``, and a last column private_values that counts them by kind.

    All columns and rows stay, in their order of columns; a column that is already called private_values is
    replaced. A null text stays null. Keep ``key`` secret and the same for all corpora that should stay linked.
    """
    names = [c for c in docs.columns if c != "private_values"]
    at = names.index(text_col)

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonymiser(key)
        for rows, texts in chunks(batches, at):
            done = [own.replace(t) for t in texts]
            present = rows.column(at).is_valid().to_pylist()
            columns = list(rows.columns)
            columns[at] = pa.array([t if p else None for (t, _), p in zip(done, present, strict=True)], pa.string())
            counts = pa.array([list(c.items()) for _, c in done], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, counts], [*names, "private_values"])

    kept = docs.select(*names)
    schema = StructType([*kept.schema.fields, StructField("private_values", MapType(StringType(), IntegerType()))])
    return kept.mapInArrow(replace, schema)
