"""Replace PII with format-preserving pseudonyms, entirely in the JVM and without a shuffle.

Each candidate is first validated with check digits, range checks or date parsing. Valid values are
mapped through a keyed permutation of all valid values in that format. Equal values therefore get
the same pseudonym across documents and runs, distinct values never collide, and no lookup table is
stored.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.expressions import (
    split_at_matches,
    bind_once,
    match_end_offsets,
    integer_divide,
    unpack_row,
)
from tillworks.llm.feistel import FeistelCipher
from tillworks.llm.rows import text_or_empty
from tillworks.operators.frames import make_struct

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"

# Dates are permuted within the years 1900 to 2099, which have 17 x 4,297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Country calling codes: match the known one- and two-digit codes, then fall back to three digits.
_CALLING_CODE = r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Countries whose IBANs end in a full group of four, keyed by the number of groups after the check
# digits. Only the length distinguishes the last group from a following word such as "BIC".
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_GROUP = "(?: [A-Z0-9]{4})"
_IBAN_ACCOUNTS = (
    "[A-Z0-9]{11,30}",
    *(
        rf"(?<=(?:{codes})\d\d){_IBAN_GROUP}{{{n}}}"
        for n, codes in _FULL_IBAN_GROUPS.items()
    ),
    _IBAN_GROUP + "{2,7}(?: [A-Z0-9]{1,3})?",
)

# Avoid matching a preceding number, such as a year, as the first group of a hyphenated card number.
_GROUPED_CARD = r"\d{4}(?! \d{4}(?:-\d{4}){3})(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"

# Minimum value and number of values for IPv4 octets with one, two and three digits.
_OCTET_FIRST = [0, 10, 100]
_OCTET_COUNT = [10, 90, 156]


def _pseudonymize_card(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, keeping the first (network) digit and updating the Luhn digit."""

    def replace_digits(digits: Column) -> Column:
        body = F.left(digits, F.length(digits) - 1)
        new_body = F.concat(
            F.left(body, F.lit(1)), cipher.numeral("card", F.substr(body, F.lit(2)))
        )
        return F.when(
            _append_luhn_digit(body) == digits,
            _fill_template(match, bind_once(new_body, _append_luhn_digit)),
        )

    return bind_once(_extract_digits(match), replace_digits)


def _append_luhn_digit(body: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(F.split(F.reverse(body), ""), weight_digit)
    return F.concat(
        body,
        F.pmod(
            -F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x), F.lit(10)
        ),
    )


def _pseudonymize_iban(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, keeping the country code and letters and updating the check digits."""
    country = F.left(match, F.lit(2))
    account = F.substr(match, F.lit(5))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder, F.conv(char, 36, 10)).cast("int") % 97

    def build_iban(bban: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        check_digits = 98 - F.aggregate(chars, F.lit(0), update_mod97)
        return F.format_string("%s%02d%s", country, check_digits, bban)

    new_account = _fill_template(
        account, cipher.numeral("iban", _extract_digits(account))
    )
    return F.when(build_iban(account) == match, bind_once(new_account, build_iban))


def _pseudonymize_ssn(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid SSN: area 001 to 899 except 666, with a nonzero group and serial."""
    area, group, serial = (F.split(match, "-")[i].cast("int") for i in range(3))
    halves = (area - 1 - (area > 666).cast("int")) * 99 + group - 1, serial - 1

    def format_ssn(pair: Column) -> Column:
        rank = integer_divide(pair["left"], 99) + 1
        parts = (
            rank + (rank >= 666).cast("int"),
            pair["left"] % 99 + 1,
            pair["right"] + 1,
        )
        return F.format_string("%03d-%02d-%04d", *parts)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, bind_once(cipher.pair("ssn", halves, (898 * 99, 9999)), format_ssn)
    )


def _pseudonymize_phone(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an international-length phone number (8-15 digits), keeping its calling code."""
    calling_code = F.regexp_extract(
        F.regexp_replace(match, r"[^\d+]", ""), _CALLING_CODE, 1
    )
    national_number = F.substr(_extract_digits(match), F.length(calling_code) + 1)
    new_digits = F.concat(calling_code, cipher.numeral("phone", national_number))
    return F.when(
        F.length(_extract_digits(match)).between(8, 15),
        _fill_template(match, new_digits),
    )


def _pseudonymize_ipv4(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, keeping the number of digits in each octet.

    Valid octets are at most 255 and have no leading zeros.
    """

    def parse_octet(octet: Column) -> Column:
        first, count = (
            F.lit(table)[F.length(octet) - 1] for table in (_OCTET_FIRST, _OCTET_COUNT)
        )
        return make_struct(first=first, count=count, rank=octet.cast("int") - first)

    def replace_octets(octets: Column) -> Column:
        octet_pairs = {"left": (octets[0], octets[1]), "right": (octets[2], octets[3])}
        halves = [
            high["rank"] * low["count"] + low["rank"]
            for high, low in octet_pairs.values()
        ]
        radices = [high["count"] * low["count"] for high, low in octet_pairs.values()]

        def format_address(pair: Column) -> Column:
            new_octets = []
            for side, (high, low) in octet_pairs.items():
                new_octets.append(
                    high["first"] + integer_divide(pair[side], low["count"])
                )
                new_octets.append(low["first"] + pair[side] % low["count"])
            return F.concat_ws(".", *new_octets)

        is_valid = F.forall(
            octets, lambda octet: octet["rank"].between(0, octet["count"] - 1)
        )
        return F.when(
            is_valid, bind_once(cipher.pair("ipv4", halves, radices), format_address)
        )

    return bind_once(F.transform(F.split(match, r"\."), parse_octet), replace_octets)


def _pseudonymize_date(
    match: Column, cipher: FeistelCipher, layouts: tuple[str, ...]
) -> Column:
    """Pseudonymize a date using the first layout under which it is valid.

    A given date maps to the same replacement date in every layout.
    """
    first_day = F.lit(_FIRST_DAY).cast("date")
    parts = F.regexp_extract_all(match, F.lit(r"\w+"), 0)

    def parse_date(layout: str) -> Column:
        year, month, day = (
            parts[sorted("yMd", key=layout.index).index(unit)] for unit in "yMd"
        )
        month = F.coalesce(
            month.try_cast("long"), F.array_position(F.lit(_MONTHS), month)
        )
        rank = F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), first_day
        )
        return F.when(
            rank.between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1),
            make_struct(layout=layout, rank=rank),
        )

    def replace_date(parsed: Column) -> Column:
        def format_date(pair: Column) -> Column:
            day = F.date_add(
                first_day, (pair["left"] * _DAY_RADICES[1] + pair["right"]).cast("int")
            )
            formatted = (
                F.when(parsed["layout"] == x, F.date_format(day, x)) for x in layouts
            )
            return F.coalesce(*formatted)

        halves = (
            integer_divide(parsed["rank"], _DAY_RADICES[1]),
            parsed["rank"] % _DAY_RADICES[1],
        )
        return F.when(
            parsed.isNotNull(),
            bind_once(cipher.pair("date", halves, _DAY_RADICES), format_date),
        )

    return bind_once(F.coalesce(*map(parse_date, layouts)), replace_date)


def _pseudonymize_email(match: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize the local part's alphanumerics as lowercase base 36, keeping the domain."""
    chars = F.regexp_replace(F.substring_index(match, "@", 1), "[^A-Za-z0-9]", "")
    blocks = F.regexp_extract_all(chars, F.lit(".{1,18}"), 0)
    new_chars = F.array_join(
        F.transform(blocks, lambda block: cipher.numeral("email", block, 36)), ""
    )
    local_part = _fill_template(
        F.substring_index(match, "@", 1), new_chars, "[A-Za-z0-9]"
    )
    return F.when(
        chars != "", F.concat_ws("@", local_part, F.substring_index(match, "@", -1))
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _fill_template(template: Column, chars: Column, pattern: str = r"\d") -> Column:
    """Replace ``pattern`` matches in ``template`` with successive ``chars``, keeping separators."""
    return _interleave(F.split(template, pattern), F.split(chars, ""))


def _interleave(gaps: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` returns the pseudonym for a ``pattern`` match, or null if invalid."""

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def _make_date_format(pattern: str, *layouts: str) -> PiiFormat:
    return PiiFormat("date", pattern, partial(_pseudonymize_date, layouts=layouts))


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban", rf"[A-Z]{{2}}\d\d(?:{'|'.join(_IBAN_ACCOUNTS)})", _pseudonymize_iban
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat("phone", r"\+[1-9](?:[ -]?\(?\d\)?){7,14}", _pseudonymize_phone),
    PiiFormat("card", r"\d{15,16}|[2-6]\d{12,18}|" + _GROUPED_CARD, _pseudonymize_card),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    _make_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _make_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _make_date_format(r"\d\d?/\d\d?/\d{4}", "MM/dd/yyyy", "dd/MM/yyyy"),
    _make_date_format(rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    _make_date_format(rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
)

# A candidate must not be part of a longer word or dotted number, though a time may follow a date.
_BOUNDARY_TEMPLATE = r"(?<!\w)(?<!\d\.)(?:{})(?:(?=T\d\d:)|(?!\w|\.\d))"


def pseudonymize(
    docs: DataFrame,
    key: str | Column,
    formats: tuple[PiiFormat, ...] = PII_FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``: each span's ``kind``, ``start`` and ``end``.

    Offsets are in code points of the rewritten text. Invalid candidates and all other text are
    unchanged; null text stays null and has no pseudonyms. Rows are processed independently,
    regardless of id. An existing ``pseudonyms`` column is overwritten; other columns are preserved.

    ``restore`` applies the inverse permutations. It cannot recover the case of an email's local
    part, the zero padding of a day, or whether a slash-separated date was day-first.

    Anyone with the key can restore the original values. A string key appears in query plans and
    event logs; to avoid that, pass a scalar subquery on a protected table.
    """
    cipher = FeistelCipher(F.col("key"), inverse=restore)
    pattern = _BOUNDARY_TEMPLATE.format(
        "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    )

    def pseudonymize_match(match: Column) -> Column:
        def add_case(cases: Column, fmt: PiiFormat) -> Column:
            replacement = make_struct(kind=fmt.kind, new=fmt.replace(match, cipher))
            return cases.when(match.rlike(f"^(?:{fmt.pattern})$"), replacement)

        return reduce(add_case, formats, F.when(F.lit(False), None))

    def build_span(replacement: Column, end: Column) -> Column:
        return make_struct(
            kind=replacement["kind"], start=end - F.length(replacement["new"]), end=end
        )

    key = F.coalesce(
        F.nullif(F.lit(key), F.lit("")), F.raise_error("The key is missing.")
    )
    rewritten = (
        docs.select(F.struct("*"), key, split_at_matches(text_or_empty(), pattern))
        .toDF("row", "key", "cut")
        .withColumn("outcomes", F.transform("cut.matches", pseudonymize_match))
        .withColumn(
            "new",
            F.zip_with("outcomes.new", "cut.matches", lambda a, b: F.coalesce(a, b)),
        )
    )
    spans = F.zip_with(
        "outcomes", match_end_offsets(F.col("cut.gaps"), F.col("new")), build_span
    )
    return unpack_row(
        rewritten,
        text=F.when(
            F.isnotnull("row.text"), _interleave(F.col("cut.gaps"), F.col("new"))
        ),
        pseudonyms=F.filter(spans, lambda span: span["start"].isNotNull()),
    )
