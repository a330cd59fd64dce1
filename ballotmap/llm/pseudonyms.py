"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A keyed Feistel network permutes the values of each format among themselves. So a card number turns
into another valid card number and a date into another date, and equal values get equal pseudonyms in
every document, while without the key nothing leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, DAYS = datetime.date(1900, 1, 1), 73_049  # to 2099-12-31
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Characters of an IBAN by country, without blanks.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

# A phone or card number ends before a blank where another value begins; +1 numbers have ten more digits.
FORMATS = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}(?![\w-]))
    |(?P<secret>(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z]))
    |(?P<iban>(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?(?![0-9A-Za-z]))
    |(?P<date>(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9/-]|\.[0-9]))
    |(?P<ip>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9]))
    |(?P<phone>(?<![0-9A-Za-z])\+(?:1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])
        |[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:(?![ ](?:
            [0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?![ -][0-9]{4}\b)
        )(?![0-9]))[ .-]?[0-9]{2,4}){1,4}(?![0-9A-Za-z])))
    |(?P<national>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
    |(?P<card>(?<![0-9A-Za-z-])(?:[0-9]{13,19}|[0-9](?:(?![ ][0-9]{1,3}\.[0-9]|[ ][0-9]{1,2}/[0-9])[ -]?[0-9]){12,18})(?![0-9A-Za-z]|-[0-9]))""",
    re.VERBOSE | re.ASCII,
)


class Pseudonymiser:
    """Keyed permutations of the values of each format."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, value: int, size: int, format_name: str) -> int:
        """A permutation of 0 to ``size`` - 1: a Feistel network over two halves, repeated until it lands inside."""
        half = max(2, int(size - 1).bit_length() + 1) // 2
        mask, length = (1 << half) - 1, (half + 7) // 8
        while True:
            left, right = value >> half, value & mask
            for step in range(ROUNDS):
                left, right = right, left ^ (self._mask(right, size, length, f"{format_name[:8]}/{step}") & mask)
            value = (left << half) | right
            if value < size:
                return value

    def _mask(self, half: int, size: int, length: int, use: str) -> int:
        """``length`` bytes that depend on the key and one half of the value; long ones come from several digests."""
        data, out = half.to_bytes(length, "big"), b""
        while len(out) < length:
            digest = hashlib.blake2b(
                data, key=self.key, person=use.encode(), salt=str(size % 10**16).encode(), digest_size=min(64, length - len(out)), node_offset=len(out) // 64
            )
            out += digest.digest()
        return int.from_bytes(out, "big")

    def text(self, value: str, alphabet: str, format_name: str) -> str:
        """Permute the strings of this length over ``alphabet``."""
        base, number = len(alphabet), 0
        for c in value:
            number = number * base + alphabet.index(c)
        number = self.permute(number, base ** len(value), format_name)
        out = []
        for _ in value:
            number, k = divmod(number, base)
            out.append(alphabet[k])
        return "".join(reversed(out))

    def digits(self, value: str, format_name: str) -> str:
        return self.text(value, "0123456789", format_name)

    def email(self, value: str) -> str:
        """Permutes the letters and digits before the @; case, other characters and the domain stay."""
        name, _, domain = value.partition("@")
        own = [k for k, c in enumerate(name) if c.isascii() and c.isalnum()]
        if not own:
            return value
        new = self.text("".join(name[k] for k in own).lower(), LETTERS + "0123456789", "email")
        out = list(name)
        for k, c in zip(own, new, strict=True):
            out[k] = c.upper() if name[k].isupper() else c
        return "".join(out) + "@" + domain

    def secret(self, value: str) -> str:
        new = self.text(value.lower(), "0123456789abcdef", "secret")
        return new.upper() if value.upper() == value and value.lower() != value else new

    def iban(self, value: str) -> str | None:
        """Permutes the digits after the check digits, which are computed anew; letters stay."""
        plain = value.replace(" ", "")
        number = lambda account, check: int("".join(str(int(c, 36)) for c in account + plain[:2] + check))
        if not 15 <= len(plain) <= 34 or number(plain[4:], plain[2:4]) % 97 != 1:
            return None
        new = _filled(plain[4:], self.digits("".join(filter(str.isdigit, plain[4:])), "iban"))
        return _laid_out(value, plain[:2] + f"{98 - number(new, '00') % 97:02}" + new)

    def date(self, value: str) -> str | None:
        """Permutes calendar dates from 1900 to 2099; others are no dates."""
        pattern = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
        try:
            day = (datetime.datetime.strptime(value, pattern).date() - FIRST_DAY).days
        except ValueError:
            return None
        return (FIRST_DAY + datetime.timedelta(self.permute(day, DAYS, "date"))).strftime(pattern) if 0 <= day < DAYS else None

    def ip(self, value: str) -> str | None:
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))

    def phone(self, value: str) -> str:
        """Permutes all digits but the country code's first."""
        digits = "".join(filter(str.isdigit, value))
        return _filled(value, digits[0] + self.digits(digits[1:], "phone"))

    def national(self, value: str) -> str | None:
        """Numbers like 123-45-6789; those with a part of zeros only, or from 900 on, are never issued."""
        if value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000":
            return None
        digits = value.replace("-", "")
        while True:
            digits = self.digits(digits, "national")
            new = _filled(value, digits)
            if not (new[:3] in ("000", "666") or new[0] == "9" or new[4:6] == "00" or new[7:] == "0000"):
                return new

    def card(self, value: str) -> str | None:
        """Permutes all digits but the last, which keeps the checksum as valid or invalid as it was.

        Numbers of 16 digits are taken for card numbers as they are. Others need a valid checksum,
        since time stamps and serial numbers look alike.
        """
        digits = "".join(filter(str.isdigit, value))
        if len(digits) != 16 and (int(digits[-1]) + _luhn(digits[:-1])) % 10:
            return None
        new = self.digits(digits[:-1], "card")
        return _filled(value, new + str((int(digits[-1]) + _luhn(digits[:-1]) - _luhn(new)) % 10))

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with all values replaced, and their number."""
        if text is None:
            return None, 0
        out, count, at = [], 0, 0
        while found := FORMATS.search(text, at):
            value = _one_iban(found[0]) if found.lastgroup == "iban" else found[0]
            new = getattr(self, found.lastgroup)(value)
            count += new is not None
            out += text[at : found.start()], value if new is None else new
            at = found.start() + len(value)
        return "".join([*out, text[at:]]), count


def _one_iban(value: str) -> str:
    """``value`` without the words and numbers that follow after the length of its country's IBANs."""
    own = re.match(rf"(?:[ ]?[0-9A-Z]){{{IBAN_LENGTHS.get(value[:2], 99)}}}(?![0-9A-Z])", value)
    return own[0] if own else value


def _luhn(digits: str) -> int:
    """Sum of the digits before a check digit, every second one from the right doubled."""
    return sum(sum(divmod(2 * int(c), 10)) if k % 2 == 0 else int(c) for k, c in enumerate(reversed(digits)))


def _filled(value: str, digits: str) -> str:
    """``value`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in value)


def _laid_out(value: str, characters: str) -> str:
    """``characters`` with blanks where ``value`` has them."""
    new = iter(characters)
    return "".join(" " if c == " " else next(new) for c in value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` and add ``n_replaced``; other columns stay as they are.

    Replaced are e-mail addresses, long hexadecimal secrets, IBANs with valid check digits, calendar
    dates, IPv4 addresses, international phone numbers, national numbers like 123-45-6789 and card or
    account numbers of 16 digits, or of 13 to 19 with a valid checksum. All other text stays. A null text stays null with count 0. A
    column named n_replaced is replaced.
    """
    kept = [c for c in docs.columns if c != "n_replaced"]
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("text string, n int")
    def replace(texts):
        import pandas as pd

        worker = Pseudonymiser(secret)
        return pd.DataFrame([worker.replace(t) for t in texts], columns=["text", "n"])

    replaced = docs.select(F.struct(*kept).alias("row"), replace("text").alias("new"))
    return replaced.select(*(F.col("new.text") if c == "text" else F.col(f"row.{c}") for c in kept), F.col("new.n").alias("n_replaced"))
