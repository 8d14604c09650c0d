"""All names, addresses and numbers in this file are synthetic test data."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

from pyspark.sql.functions import array, col, lit

from riskgrove.llm.feistel import FeistelCipher
from riskgrove.llm.pseudonyms import pseudonymize, depseudonymize
from tests.comparison import to_tuples
from tests.llm import made_up_texts as made_up

SECRET_KEY = "a key made up for the test"


def luhn_remainder(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(sum(divmod(digit << index % 2, 10)) for index, digit in enumerate(digits))
        % 10
    )


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def make_date_validator(date_format):
    return lambda value: 1900 <= datetime.strptime(value, date_format).year < 2100


def make_regex_validator(pattern):
    return re.compile(pattern).fullmatch


# Maps each PII value to a validator that its pseudonym must pass.
PII_VALIDATORS = {
    "Jo.Doe42@mail.example.com": make_regex_validator(
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d\d@mail\.example\.com"
    ),
    "josé.garcía@example.org": make_regex_validator(r"\w{4}\.\w{6}@example\.org"),
    "4111111111111111": lambda card: card[:2] == "41"
    and len(card) == 16
    and not luhn_remainder(card),
    "3782 822463 10005": lambda card: re.match(r"37\d\d \d{6} ", card)
    and not luhn_remainder(card),
    "4111-1111-1111-1114": lambda card: len(card) == 19 and luhn_remainder(card) == 3,
    "9999999999999999": lambda card: card[:2] == "99" and luhn_remainder(card) == 4,
    "DE89 3704 0044 0532 0130 00": lambda iban: is_iban(iban) and len(iban) == 27,
    "GB82WEST12345698765432": lambda iban: is_iban(iban) and iban[4:8].isalpha(),
    "+1 (212) 555-0142": make_regex_validator(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
    "1-800-555-0142": make_regex_validator(r"1-[2-9]\d\d-[2-9]\d\d-\d{4}"),
    "123.555.0142": make_regex_validator(r"1\d\d\.[2-9]\d\d\.\d{4}"),
    "+44 20 7946 0958": make_regex_validator(r"\+44 \d\d \d{4} \d{4}"),
    "192.0.2.55": lambda ip: IPv4Address(ip)
    and re.fullmatch(r"\d{3}\.\d\.\d\.\d\d", ip),
    "778-05-1120": make_regex_validator(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "2024-02-29": make_date_validator("%Y-%m-%d"),
    "12/31/1999": make_date_validator("%m/%d/%Y"),
    "31/12/1999": make_date_validator("%d/%m/%Y"),
    "13/01/1900": make_date_validator("%d/%m/%Y"),
    "29/02/2096": make_date_validator("%d/%m/%Y"),
    "31.12.2099": make_date_validator("%d.%m.%Y"),
    "1 January 1900": make_date_validator("%d %B %Y"),
    "March 14, 1988": make_date_validator("%B %d, %Y"),
}
NON_PII_TEXTS = [
    "version 2.0.1, 1.2.3.4.5, 300.1.1.1 and 010.1.1.1",
    "2023-02-29, 13/13/2020, 1850-01-01 and 31 April 2001",
    "31/04/2001, 29/02/1900, 29/02/2023, 29/02/2100 and 25/12/1850",
    "666-12-3456, 900-12-3456 and 123-00-4567",
    "order 999999999999999 at 1700000000000, or DE00370400440532013000",
    "a4111111111111111 and @handle, 50% of 1,000",
]


def pseudonymize_texts(spark, texts, key=SECRET_KEY):
    return [
        row.text
        for row in pseudonymize(
            made_up.make_numbered_documents(spark, texts), key
        ).collect()
    ]


def test_feistel_cipher_is_invertible_permutation(spark):
    radices, tweak = lit([7, 10, 3]), lit("tweak")
    values = array(col("id") % 7, col("id") % 10, col("id") % 3).cast("array<int>")
    encrypted = FeistelCipher(SECRET_KEY).symbols(values, radices, tweak)
    decrypted = FeistelCipher(SECRET_KEY, undo=True).symbols(encrypted, radices, tweak)
    plaintexts, ciphertexts, restored = zip(
        *to_tuples(spark.range(210).select(values, encrypted, decrypted))
    )
    assert sorted(ciphertexts) == sorted(plaintexts) and restored == plaintexts
    assert sum(old == new for old, new in zip(plaintexts, ciphertexts)) < 6


def test_pseudonyms_preserve_format_and_are_reversible(spark):
    texts = [f"é🙂 see {value}, then ({value})." for value in PII_VALIDATORS]
    pseudonymized_df = pseudonymize(
        made_up.make_numbered_documents(spark, texts), SECRET_KEY
    )
    for (value, is_valid), row in zip(
        PII_VALIDATORS.items(), pseudonymized_df.collect()
    ):
        first, second = re.fullmatch(
            r"é🙂 see (.*), then \((.*)\)\.", row.text
        ).groups()
        assert first == second != value and is_valid(first) and row.n_replaced == 2, row
    assert [
        row.text for row in depseudonymize(pseudonymized_df, SECRET_KEY).collect()
    ] == texts


def test_pseudonyms_are_consistent_across_formats(spark):
    format_variants = [
        ("4111111111111111", "4111 1111 1111 1111"),
        ("+1 (212) 555-0142", "212-555-0142"),
        ("Jo.Doe@Example.com", "jo.doe@example.com"),
        ("1988-03-14", "March 14, 1988"),
    ]
    texts = pseudonymize_texts(spark, map(" | ".join, format_variants))
    cards, phones, emails, dates = (text.split(" | ") for text in texts)
    assert cards[0] == cards[1].replace(" ", "")
    assert re.sub(r"\D", "", phones[0]) == "1" + re.sub(r"\D", "", phones[1])
    assert emails[0].lower() == emails[1]
    assert datetime.fromisoformat(dates[0]) == datetime.strptime(dates[1], "%B %d, %Y")


def test_date_pseudonyms_are_unique_and_key_dependent(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73049, 97)
    ]
    pseudonyms = pseudonymize_texts(spark, dates)
    other_key_pseudonyms = pseudonymize_texts(spark, dates, "another key")
    assert len(set(map(date.fromisoformat, pseudonyms))) == len(dates)
    assert sum(a == b for a, b in zip(pseudonyms, other_key_pseudonyms)) <= 1


def test_day_first_dates_stay_valid_distinct_and_unambiguous(spark):
    dates = (date(1900, 1, 1) + timedelta(offset) for offset in range(73049))
    dates = [
        day
        for day in dates
        if day.toordinal() % 97 == 0 or (day.day, day.month) == (29, 2)
    ]
    date_strings = [f"{day:%d/%m/%Y}" for day in dates if day.day > 12]
    pseudonyms = {
        datetime.strptime(text, "%d/%m/%Y")
        for text in pseudonymize_texts(spark, date_strings)
    }
    assert (
        len(pseudonyms) == len(date_strings)
        and min(day.day for day in pseudonyms) == 13
    )


def test_values_that_fail_validation_are_unchanged(spark):
    assert pseudonymize_texts(spark, NON_PII_TEXTS) == NON_PII_TEXTS


def test_replaces_all_matches_in_long_text(spark):
    (text,) = pseudonymize_texts(spark, [made_up.prose(100_000) + " 192.0.2.55" * 2000])
    assert len(set(text.split()[-2000:]) - {"192.0.2.55"}) == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = made_up.make_edge_case_documents(spark)
    result_df = pseudonymize(edge_case_df, SECRET_KEY)
    assert not made_up.uses_python_workers(
        result_df
    ) and "Exchange" not in made_up.physical_plan(result_df)
    assert result_df.columns == edge_case_df.columns
    assert (
        result_df.collect() == edge_case_df.withColumn("n_replaced", lit(0)).collect()
    )
    assert pseudonymize_texts(spark, []) == []
