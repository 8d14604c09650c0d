"""Format-preserving pseudonymization of PII, using only DataFrame functions.

Email addresses, bank accounts, card numbers, phone numbers, IPv4 addresses, social security
numbers and dates are matched by regex, validated, and encrypted with a keyed Feistel permutation
over all valid values of that format. A value therefore maps to the same pseudonym in every
document, regardless of punctuation, with no lookup table or shuffle. Pseudonyms are themselves
valid: check digits are correct and dates exist.

The query plan contains a digest of the key, so treat plans and event logs as secrets too.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    month,
    pmod,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from riskgrove.functions.arrays import array_sum, let
from riskgrove.llm.feistel import FeistelCipher

# A standard-length number is treated as a card even if it fails the Luhn check, because one
# mistyped digit does not make the other fifteen safe to publish.
_STANDARD_CARD_DIGITS = 16
# There are 17 x 4297 days from 1900 through 2099, so a date is encoded as two mixed-radix symbols.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"
# The dd/MM dates of a non-leap year whose day cannot be mistaken for a month.
_UNAMBIGUOUS_DAY_FIRST_DATES = [
    f"{day:%d/%m}" for n in range(365) if (day := _FIRST_DAY + timedelta(n)).day > 12
]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add or overwrite ``n_replaced``.

    Null text and text without valid PII are returned unchanged with a count of 0. Each row is
    processed in full and independently, and other columns pass through.
    """
    return _replace_pii(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key."""
    return _replace_pii(docs, FeistelCipher(key, undo=True))


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    text = col("text").cast("string")
    # Every format contains a digit or "@", so prefilter on those before the much slower full regex.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(_PII_PATTERN), 0))

    def to_pseudonym(value: Column) -> Column:
        by_format = (
            when(value.rlike(f"^{pattern}$"), handler(value, cipher))
            for pattern, handler in _PII_FORMATS
        )
        return coalesce(*by_format)

    def build_result(values: Column, pseudonyms: Column) -> Column:
        n_replaced = size(array_compact(pseudonyms))
        replacements = zip_with(pseudonyms, values, lambda new, old: coalesce(new, old))
        rewritten = when(
            n_replaced > 0, _fill_template(text, _PII_PATTERN, replacements)
        ).otherwise(text)
        return struct(rewritten.alias("text"), n_replaced.alias("n_replaced"))

    results = transform(
        array(coalesce(matches, array())),
        lambda values: let(
            transform(values, to_pseudonym),
            lambda pseudonyms: build_result(values, pseudonyms),
        ),
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_replaced", col("n_replaced"))
    )
    with_results = docs.select(struct("*").alias("row"), inline(results))
    return with_results.select(row.alias("row")).select("row.*")


def _fill_template(template: Column, pattern: str, values: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``template`` with the elements of ``values``."""
    parts = zip_with(
        split(template, pattern),
        values,
        lambda prefix, value: concat_ws("", prefix, value),
    )
    return array_join(parts, "")


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _pseudonymize_email(address: Column, cipher: FeistelCipher) -> Column:
    """Encrypt the ASCII letters and digits of the local part, preserving case and the domain."""
    local_part = substring_index(address, "@", 1)
    domain = substring_index(address, "@", -1)
    chars = regexp_extract_all(local_part, lit("[A-Za-z0-9]"), 0)
    alphabets = string.ascii_lowercase, string.digits
    encrypted = cipher.characters(
        lower(array_join(chars, "")), alphabets, lower(domain)
    )
    case_restored = zip_with(
        chars,
        split(encrypted, ""),
        lambda old, new: when(old.between("A", "Z"), upper(new)).otherwise(new),
    )
    return concat_ws(
        "@", _fill_template(local_part, "[A-Za-z0-9]", case_restored), domain
    )


def _modulo_97(characters: Column) -> Column:
    """Compute an alphanumeric string modulo 97, expanding the letters A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10)
        return concat(remainder.cast("string"), value).cast("int") % 97

    return aggregate(split(characters, ""), lit(0), update_remainder)


def _pseudonymize_iban(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an IBAN, preserving the country code and recomputing the check digits."""
    iban = replace(written, lit(" "))
    country = iban.substr(1, 2)
    check_digits = iban.substr(3, 2)
    account = iban.substr(5, 40)

    def compute_check_digits(bban: Column) -> Column:
        return format_string("%02d", 98 - _modulo_97(concat(bban, country, lit("00"))))

    encrypted = cipher.characters(
        account, (string.ascii_uppercase, string.digits), country
    )
    new_iban = let(
        encrypted, lambda bban: concat(country, compute_check_digits(bban), bban)
    )
    return when(
        check_digits == compute_check_digits(account),
        _fill_template(written, r"\w", split(new_iban, "")),
    )


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    return array_sum(transform(reverse(digits), apply_weight)) % 10


def _pseudonymize_card(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a card number, preserving its first two digits and its Luhn remainder."""

    def encrypt(digits: Column) -> Column:
        issuer = F.slice(digits, 1, 2)
        body = F.slice(digits, 3, size(digits) - 3)
        remainder = _luhn_remainder(digits)
        tweak = concat_ws(":", lit("card"), issuer.cast("string"), remainder)
        encrypted = let(
            concat(
                issuer, cipher.symbols(body, array_repeat(lit(10), size(body)), tweak)
            ),
            lambda payload: array_append(
                payload, pmod(remainder - _luhn_remainder(array_append(payload, 0)), 10)
            ),
        )
        is_card = ((remainder == 0) & (digits[0] >= 2)) | (
            size(digits) == _STANDARD_CARD_DIGITS
        )
        return when(is_card, _fill_template(written, r"\d", encrypted))

    return let(_extract_digits(written), encrypt)


def _permute_within_ranges(
    numbers: Column,
    lower_bounds: Column,
    upper_bounds: Column,
    cipher: FeistelCipher,
    tweak: Column,
) -> Column:
    """Encrypt numbers within their inclusive bounds; return null if any is out of range."""

    def encrypt(bounds: Column) -> Column:
        offsets = zip_with(numbers, bounds["low"], lambda number, low: number - low)
        radices = zip_with(
            bounds["high"], bounds["low"], lambda high, low: high - low + 1
        )
        in_range = zip_with(
            offsets, radices, lambda offset, radix: offset.between(0, radix - 1)
        )
        encrypted = cipher.symbols(offsets, radices, tweak)
        return when(
            array_min(in_range),
            zip_with(encrypted, bounds["low"], lambda offset, low: offset + low),
        )

    return let(struct(lower_bounds.alias("low"), upper_bounds.alias("high")), encrypt)


def _pseudonymize_phone(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a phone number, preserving the country code.

    North American area codes and exchanges that start with 2-9 still do so after encryption.
    """

    def encrypt(digits: Column) -> Column:
        n_digits = size(digits)
        is_nanp = ~written.startswith("+") | (digits[0] == 1)

        def get_bounds(default: int, leading: int) -> Column:
            def get_digit_bound(digit: Column, index: Column) -> Column:
                is_country_code = index < when(
                    is_nanp, greatest(n_digits - 10, lit(0))
                ).otherwise(2)
                is_group_start = is_nanp & (n_digits - index).isin(7, 10)
                is_fixed = is_country_code | (is_group_start & (digit < 2))
                return (
                    when(is_fixed, digit)
                    .when(is_group_start, leading)
                    .otherwise(default)
                )

            return transform(digits, get_digit_bound)

        # Skip the leading 1 so a number gets the same pseudonym with or without its country code.
        prefix_len = when(is_nanp, n_digits - 10).otherwise(0)
        parts = (
            F.slice(part, prefix_len + 1, n_digits)
            for part in (digits, get_bounds(0, 2), get_bounds(9, 9))
        )
        encrypted = _permute_within_ranges(*parts, cipher, lit("phone"))
        is_phone = when(
            is_nanp, n_digits == 10 + written.rlike(r"^(\+|1\D)").cast("int")
        )
        formatted = let(
            concat(F.slice(digits, 1, prefix_len), encrypted),
            lambda values: _fill_template(written, r"\d", values),
        )
        return when(is_phone.otherwise(n_digits.between(8, 15)), formatted)

    return let(_extract_digits(written), encrypt)


def _pseudonymize_ip_address(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""
    octets = split(written, r"\.")
    lower_bounds = transform(
        octets, lambda octet: element_at(lit([0, 10, 100]), length(octet))
    )
    upper_bounds = transform(
        octets, lambda octet: element_at(lit([9, 99, 255]), length(octet))
    )
    encrypted = _permute_within_ranges(
        octets.cast("array<int>"), lower_bounds, upper_bounds, cipher, lit("ip")
    )
    return array_join(encrypted.cast("array<string>"), ".")


def _pseudonymize_ssn(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an SSN so that no part is zero and the area number is never 666 or 900 and above."""
    area, group, serial = (split(written, "-")[index].cast("int") for index in range(3))
    area_index = when(area == 666, 0).otherwise(area - (area > 666).cast("int"))
    numbers = array(area_index, group, serial)
    encrypted = _permute_within_ranges(
        numbers, lit([1, 1, 1]), lit([898, 99, 9999]), cipher, lit("ssn")
    )

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + (parts[0] >= 666).cast("int")
        return when(
            parts.isNotNull(), format_string("%03d-%02d-%04d", area, parts[1], parts[2])
        )

    return let(encrypted, format_ssn)


def _pseudonymize_date(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a date within 1900-2099. Slash-separated dates are parsed as month before day."""
    fields = regexp_extract_all(written, lit(r"\w+"), 0)
    field_formats = (
        when(written.rlike(r"^\d{4}"), lit(["yyyy", "MM", "dd"]))
        .when(written.rlike(r"^\d\d/"), lit(["MM", "dd", "yyyy"]))
        .when(written.rlike(r"^\d\d[.-]"), lit(["dd", "MM", "yyyy"]))
        .when(written.rlike(r"^\d"), lit(["d", "MMMM", "yyyy"]))
        .otherwise(lit(["MMMM", "d", "yyyy"]))
    )

    def parse_day_offset(field_map: Column) -> Column:
        month_number = array_position(lit(_MONTHS), field_map["MMMM"]).cast("string")
        parts = (
            field_map["yyyy"],
            field_map["MM"],
            month_number,
            field_map["dd"],
            field_map["d"],
        )
        return datediff(concat_ws("-", *parts).try_cast("date"), lit(_FIRST_DAY))

    def encrypt(day_offset: Column) -> Column:
        high_radix, low_radix = _DAY_RADICES
        symbols = array((day_offset / low_radix).cast("int"), day_offset % low_radix)
        encrypted = cipher.symbols(symbols, lit([high_radix, low_radix]), lit("date"))
        formatted = let(
            let(
                encrypted,
                lambda parts: date_add(
                    lit(_FIRST_DAY), parts[0] * low_radix + parts[1]
                ),
            ),
            lambda new_date: transform(
                field_formats, lambda fmt: _format_date_field(new_date, fmt)
            ),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            _fill_template(written, r"\w+", formatted),
        )

    return let(let(map_from_arrays(field_formats, fields), parse_day_offset), encrypt)


def _pseudonymize_day_first_date(written: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a date like 31/12/1999, keeping the day above 12 so it still parses as day-first.

    The pseudonym is consistent within this format, but not with other formats of the same date.
    Leap days map to leap days.
    """
    day_month = written.substr(1, 5)
    year = written.substr(7, 4).cast("int")
    valid_days = split(lit(" ".join(_UNAMBIGUOUS_DAY_FIRST_DATES)), " ")
    tweak = lit("day first")
    is_leap_day = (day_month == "29/02") & (year % 4 == 0)
    # There are 7 x 7 leap years from 1904 through 2096.
    leap_index = ((year - 1904) / 4).cast("int")
    numbers = when(
        is_leap_day, array((leap_index / 7).cast("int"), leap_index % 7)
    ).otherwise(
        array(array_position(valid_days, day_month).cast("int") - 1, year - 1900)
    )
    upper_bounds = when(is_leap_day, lit([6, 6])).otherwise(
        lit([len(_UNAMBIGUOUS_DAY_FIRST_DATES) - 1, 199])
    )

    def format_date(parts: Column) -> Column:
        new_day_month = when(is_leap_day, day_month).otherwise(
            get(valid_days, parts[0])
        )
        new_year = when(is_leap_day, 1904 + 4 * (7 * parts[0] + parts[1])).otherwise(
            1900 + parts[1]
        )
        return concat(new_day_month, lit("/"), new_year.cast("string"))

    return let(
        _permute_within_ranges(numbers, lit([0, 0]), upper_bounds, cipher, tweak),
        format_date,
    )


def _format_date_field(date_col: Column, fmt: Column) -> Column:
    """Format one date field, avoiding ``date_format``, whose time zone conversion breaks some dates."""
    number = when(fmt == "yyyy", F.year(date_col)).when(fmt == "MM", month(date_col))
    digits = number.otherwise(dayofmonth(date_col)).cast("string")
    padded = lpad(digits, greatest(length(fmt), length(digits)), "0")
    return when(fmt == "MMMM", element_at(lit(_MONTHS), month(date_col))).otherwise(
        padded
    )


# (pattern, handler) pairs. Each handler returns the pseudonym, or null if the value is invalid.
_PII_FORMATS: Sequence[tuple[str, Callable[[Column, FeistelCipher], Column]]] = (
    (
        r"\w[\p{L}\w.%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
        _pseudonymize_email,
    ),
    (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    (
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    (
        r"(?:(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
        r"|\+[2-9](?:[ .()-]{0,2}\d){7,14})",
        _pseudonymize_phone,
    ),
    (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address),
    (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    (
        r"(?:\d{4}[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-]\d{4}"
        rf"|[1-9]\d? {_MONTH} \d{{4}}|{_MONTH} [1-9]\d?, \d{{4}})",
        _pseudonymize_date,
    ),
    (r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", _pseudonymize_day_first_date),
)
_PII_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(pattern for pattern, _ in _PII_FORMATS)})(?![A-Za-z0-9])"
