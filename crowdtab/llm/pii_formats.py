"""PII formats: how each type is detected, validated, encoded as symbols and formatted back into text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind
from crowdtab.llm.feistel import make_symbol


@dataclass(frozen=True)
class PiiFormat:
    """A PII type. ``write(value, numbers)`` renders the permuted ``symbols(value)`` in the format of ``value``."""

    pattern: str
    symbols: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


@dataclass(frozen=True)
class _CharacterCodec:
    """Codec for the characters between a preserved prefix and suffix. Each is permuted within its ``alphabet`` range."""

    head: str = ""
    tail: str = ""
    alphabet: tuple[str, ...] = ("0-9",)

    def symbols(self, value: Column) -> Column:
        def to_symbol(code: Column) -> Column:
            ranges = [
                (ord(char_range[0]), ord(char_range[-1]))
                for char_range in self.alphabet
            ]
            return F.coalesce(
                *(
                    F.when(code.between(lo, hi), make_symbol(code, lo, hi - lo + 1))
                    for lo, hi in ranges
                )
            )

        return F.transform(
            _extract_all(self._part(value, 2), self._movable),
            lambda char: to_symbol(F.ascii(char)),
        )

    def write(self, value: Column, numbers: Column) -> Column:
        body = interleave(
            F.split(self._part(value, 2), self._movable),
            F.transform(numbers, lambda code: F.char(code)),
        )
        return F.concat(self._part(value, 1), body, self._part(value, 3))

    @property
    def _movable(self) -> str:
        return f"[{''.join(self.alphabet)}]"

    def _part(self, value: Column, group: int) -> Column:
        return F.regexp_extract(value, f"^({self.head})(.*?)({self.tail})$", group)


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate ``segments``, inserting one of ``replacements`` between each adjacent pair."""
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda segment, repl: F.concat_ws("", segment, repl)
        ),
        "",
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d+") -> Column:
    return _extract_all(text, pattern).cast("array<int>")


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it does not match inside a longer word or decimal number."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)"


# Payment cards. The first two digits identify the network and are preserved; the check digit is recomputed.
_CARD = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_MAJOR_CARD_NETWORKS = r"^(?:(?:4\d|5[1-5]|6[05])\d{14}|3[47]\d{13})$"
_CARD_DIGITS = _CharacterCodec(head=r"\d\d", tail=r"\d")


def _luhn_remainder(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_extract_numbers(value, r"\d")),
        lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _is_card(value: Column) -> Column:
    """Accept a valid Luhn checksum or a major network's exact prefix and length, as a mistyped card is still PII."""
    return (_luhn_remainder(value) == 0) | F.regexp_replace(value, r"\D", "").rlike(
        _MAJOR_CARD_NETWORKS
    )


def _format_card(value: Column, numbers: Column) -> Column:
    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            _luhn_remainder(value) - _luhn_remainder(F.concat(payload, F.lit("0"))),
            F.lit(10),
        )
        return F.concat(payload, check_digit.cast("string"))

    return bind(
        F.regexp_replace(_CARD_DIGITS.write(value, numbers), r"\d$", ""),
        append_check_digit,
    )


# International bank account numbers (ISO 13616).
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
_IBAN_DIGITS = _CharacterCodec(head=r"[A-Z]{2}\d\d")


def _iban_remainder(value: Column) -> Column:
    rotated = _extract_all(
        F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4)), r"\w"
    )
    numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _format_iban(value: Column, numbers: Column) -> Column:
    without_checksum = F.overlay(_IBAN_DIGITS.write(value, numbers), F.lit("00"), 3)
    return bind(
        without_checksum,
        lambda iban: F.overlay(
            iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )


# US Social Security numbers: area numbers 001 to 899 except 666, and no all-zero field.
_SSN = r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"


def _ssn_symbols(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    return F.array(
        make_symbol(area - (area > 666).cast("int"), 1, 898),
        make_symbol(group, 1, 99),
        make_symbol(serial, 1, 9999),
    )


def _format_ssn(_: Column, numbers: Column) -> Column:
    return F.format_string(
        "%03d-%02d-%04d",
        numbers[0] + (numbers[0] >= 666).cast("int"),
        numbers[1],
        numbers[2],
    )


# IPv4 addresses. Each octet keeps its number of digits.
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _ipv4_symbols(value: Column) -> Column:
    return F.transform(
        _extract_numbers(value),
        lambda n: F.when(n < 10, make_symbol(n, 0, 10))
        .when(n < 100, make_symbol(n, 10, 90))
        .otherwise(make_symbol(n, 100, 156)),
    )


def _format_ipv4(_: Column, numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ".")


# Dates from 1900 through 2099, a range of 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTHS = "January February March April May June July August September October November December".split()
_YEAR = r"(?:19|20)\d\d"
_MONTH_NAME = f"(?:{'|'.join(_MONTHS)})"
# Each entry holds a regex, its field order, and a printf template taking (year, month, day, month name).
_DATE_FORMATS = [
    (rf"{_YEAR}-\d\d-\d\d", "ymd", "%1$d-%2$02d-%3$02d"),
    (rf"{_YEAR}/\d\d/\d\d", "ymd", "%1$d/%2$02d/%3$02d"),
    (rf"\d\d?\.\d\d?\.{_YEAR}", "dmy", "%3$02d.%2$02d.%1$d"),
    (rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}", "mdy", "%2$02d/%3$02d/%1$d"),
    (rf"\d\d/\d\d?/{_YEAR}", "dmy", "%3$02d/%2$02d/%1$d"),
    (rf"{_MONTH_NAME} \d\d?, {_YEAR}", "mdy", "%4$s %3$d, %1$d"),
    (rf"\d\d? {_MONTH_NAME} {_YEAR}", "dmy", "%3$d %4$s %1$d"),
]
_DATE = "|".join(pattern for pattern, _, _ in _DATE_FORMATS)


def _detect_date_format(value: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                value.rlike(f"^{pattern}$"),
                F.struct(F.lit(order).alias("order"), F.lit(layout).alias("layout")),
            )
            for pattern, order, layout in _DATE_FORMATS
        )
    )


def _day_number(value: Column) -> Column:
    """Return the number of days since ``_FIRST_DAY``, or null for an invalid date."""

    def parse_field(field: Column) -> Column:
        return F.coalesce(
            field.try_cast("bigint"), F.array_position(F.lit(_MONTHS), field)
        )

    def to_ymd(order: Column) -> Column:
        fields = F.transform(_extract_all(value, r"\w+"), parse_field)
        return F.transform(
            F.lit(list("ymd")),
            lambda name: fields[F.position(name, order) - 1].cast("string"),
        )

    parsed_date = F.array_join(
        bind(_detect_date_format(value)["order"], to_ymd), "-"
    ).try_cast("date")
    return F.datediff(parsed_date, F.lit(_FIRST_DAY))


def _date_symbols(value: Column) -> Column:
    high, low = _DAY_RADICES
    return bind(
        _day_number(value),
        lambda n: F.array(
            make_symbol(F.floor(n / low), 0, high), make_symbol(n % low, 0, low)
        ),
    )


def _format_date(value: Column, numbers: Column) -> Column:
    day = F.date_add(
        F.lit(_FIRST_DAY), (numbers[0] * _DAY_RADICES[1] + numbers[1]).cast("int")
    )
    return F.printf(
        _detect_date_format(value)["layout"],
        F.year(day),
        F.month(day),
        F.day(day),
        F.lit(_MONTHS)[F.month(day) - 1],
    )


# Phone numbers: North American numbers with separators, or any number with a country code, which is preserved.
_PHONE = r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}|\+[2-9](?:[ ()-]{0,2}\d){7,14}"
_PHONE_DIGITS = _CharacterCodec(head=r"\+[17]|1[.-]|\+\d{2,3}(?=\D)|\+\d\d|")

# Email addresses. The top-level domain is preserved.
_EMAIL = r"(?<![\p{L}\w%+-])[\p{L}\w%+-][\p{L}\w.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_EMAIL_CHARACTERS = _CharacterCodec(tail=r"\.[A-Za-z]+", alphabet=("0-9", "A-Z", "a-z"))

# Cloud access key IDs and labelled secrets containing a digit. The label is preserved, and hex values remain hex.
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_CREDENTIAL = (
    rf"\bAKIA[A-Z\d]{{16}}\b|{_SECRET_LABEL}(?=[\w+/-]{{0,255}}\d)[\w+/-]{{8,}}"
)
_CREDENTIAL_CHARACTERS = _CharacterCodec(
    head=f"AKIA|{_SECRET_LABEL}", alphabet=("0-9", "A-F", "G-Z", "a-f", "g-z")
)

# If two formats match at the same position, the earlier entry takes precedence.
FORMATS = {
    "email": PiiFormat(_EMAIL, _EMAIL_CHARACTERS.symbols, _EMAIL_CHARACTERS.write),
    "credential": PiiFormat(
        _CREDENTIAL, _CREDENTIAL_CHARACTERS.symbols, _CREDENTIAL_CHARACTERS.write
    ),
    "iban": PiiFormat(
        _with_boundaries(_IBAN),
        _IBAN_DIGITS.symbols,
        _format_iban,
        lambda value: _iban_remainder(value) == 1,
    ),
    "card": PiiFormat(
        _with_boundaries(_CARD), _CARD_DIGITS.symbols, _format_card, _is_card
    ),
    "ssn": PiiFormat(_with_boundaries(_SSN), _ssn_symbols, _format_ssn),
    "ipv4": PiiFormat(_with_boundaries(_IPV4), _ipv4_symbols, _format_ipv4),
    "date": PiiFormat(
        _with_boundaries(_DATE),
        _date_symbols,
        _format_date,
        lambda value: _day_number(value).isNotNull(),
    ),
    "phone": PiiFormat(
        _with_boundaries(_PHONE), _PHONE_DIGITS.symbols, _PHONE_DIGITS.write
    ),
}
