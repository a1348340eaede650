"""Tests for PII pseudonymisation. All addresses, numbers and dates are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starhouse.llm.jobs import PSEUDONYM_KEY_CONF, pseudonymised_documents
from starhouse.llm.pseudonyms import FeistelCipher, pseudonymise, depseudonymise
from tests.llm.corpus import collect_by_id, documents

SECRET_KEY = "a key for the tests"

PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+12025550143",
        "(202) 555 0143",
        "+44 20 7946 0958",
    ],
    "date": [
        "1984-02-29",
        "1984/02/29",
        "29.02.1984",
        "02/29/1984",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": [
        "jo.doe42@mail.example.com",
        "Jo.Doe42@mail.example.com",
        "renée+news@example.org",
        "Иван@example.org",
    ],
    "ip": ["192.0.2.17", "203.0.113.255"],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
}
NON_PII_VALUES = """
4111111111111112 256.1.1.1 1.2.3.4.5 2023-02-29 1899-12-31 13/13/2020 666-45-6789 123-00-6789 GB83WEST12345698765432
3.4111111111111111 ab4111111111111111 4.0. +12-34 a@b 12345
""".split()


def digits_of(value):
    return re.sub(r"\D", "", value)


def shape(text):
    for char_range in ("0-9", "A-Z", "a-z", "à-ö", "А-Я", "а-я"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def passes_luhn(value):
    digits = map(int, reversed(digits_of(value)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Return the pseudonym of each entry in PII_VALUES, grouped by PII kind."""
    kinds, values = zip(
        *[(kind, value) for kind, samples in PII_VALUES.items() for value in samples]
    )
    rows = sorted(
        pseudonymise(
            documents(spark, [f"😀 ({value})." for value in values]), SECRET_KEY
        ).collect()
    )
    pseudonyms_by_kind = {kind: [] for kind in PII_VALUES}
    for kind, value, row in zip(kinds, values, rows):
        assert row.pseudonyms == [(kind, 3, 3 + len(value), row.text[3:-2])]
        pseudonyms_by_kind[kind].append(row.text[3:-2])
    return pseudonyms_by_kind


def test_feistel_cipher_is_keyed_permutation(spark):
    df = spark.range(3 * 7 * 10).selectExpr(
        "array(id % 3, id div 3 % 7, id div 21) AS plain"
    )
    plaintext, radices = F.col("plain"), F.lit([3, 7, 10])
    ciphertext = FeistelCipher(SECRET_KEY).numbers(plaintext, radices, "test")
    decrypted_col = FeistelCipher(SECRET_KEY, inverse=True).numbers(
        ciphertext, radices, "test"
    )
    extra_cols = [
        decrypted_col,
        FeistelCipher("another key").numbers(plaintext, radices, "test"),
    ]
    plaintext, ciphertext, decrypted, other_ciphertext = zip(
        *df.select(plaintext, ciphertext, *extra_cols).collect()
    )
    assert sorted(ciphertext) == sorted(plaintext) and decrypted == plaintext
    assert (
        sum(
            left == right
            for other in (plaintext, other_ciphertext)
            for left, right in zip(ciphertext, other)
        )
        < 10
    )


def test_changes_every_value_and_preserves_format(pseudonyms):
    for kind, values in PII_VALUES.items():
        assert all(
            old != new and shape(old) == shape(new)
            for old, new in zip(values, pseudonyms[kind])
        )


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"])) and all(
        map(ipaddress.ip_address, pseudonyms["ip"])
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", value)
        for value in pseudonyms["ssn"]
    )
    assert all(
        1900 <= date.fromisoformat(value).year < 2100
        for value in pseudonyms["date"][4:]
    )
    for value in pseudonyms["iban"]:
        assert (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (value[4:] + value[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms):
    assert (
        len(set(map(digits_of, pseudonyms["card"][:3])))
        == len(set(map(digits_of, pseudonyms["iban"][:2])))
        == 1
    )
    assert len({digits_of(value)[-10:] for value in pseudonyms["phone"][:4]}) == 1
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    pseudonyms["date"],
                    ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y"],
                )
            )
        )
        == 1
    )
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower()


def test_invalid_values_and_non_pii_text_are_unchanged(spark):
    texts = [None, "", "No digits.", *NON_PII_VALUES]
    assert [
        row[1:]
        for row in sorted(pseudonymise(documents(spark, texts), SECRET_KEY).collect())
    ] == [(t, []) for t in texts]


def test_adjacent_values_round_trip(spark):
    values = [value for samples in PII_VALUES.values() for value in samples]
    texts = [
        ", ".join(values + NON_PII_VALUES) * 20,
        "+1 (202) 555-0143 4111111111111111 2020-01-02T10:00",
        None,
    ]
    rows = sorted(pseudonymise(documents(spark, texts), SECRET_KEY).collect())
    assert [span.kind for span in rows[1].pseudonyms] == ["phone", "card", "date"]
    assert (
        collect_by_id(
            depseudonymise(documents(spark, [row.text for row in rows]), SECRET_KEY),
            "text",
        )
        == texts
    )


def test_match_does_not_extend_into_next_value(spark):
    pairs = [
        ("+44 20 7946 0958", "2020-01-02"),
        ("+44 20 7946 0958", "192.0.2.17"),
        ("+44 20 7946 0958", "123-45-6789"),
        ("+44 20 7946 0958", "202-555-0143"),
        ("+44 20 7946 0958", "4111 1111 1111 1111"),
        ("ES91 2100 0418 4502 0005 1332", "100 EUR"),
        ("BE68 5390 0754 7034", "2020-01-02"),
    ]
    texts = [separator.join(pair) for separator in (" ", "\n") for pair in pairs]
    pseudonymised = collect_by_id(
        pseudonymise(documents(spark, texts), SECRET_KEY), "text"
    )
    assert pseudonymised[: len(pairs)] == [
        text.replace("\n", " ") for text in pseudonymised[len(pairs) :]
    ]
    assert not any(
        text.startswith(first) for text, (first, _) in zip(pseudonymised, pairs)
    )
    assert (
        collect_by_id(
            depseudonymise(documents(spark, pseudonymised), SECRET_KEY), "text"
        )
        == texts
    )


def pseudonymize_and_check_round_trip(spark, texts):
    pseudonymised = collect_by_id(
        pseudonymise(documents(spark, texts), SECRET_KEY), "text"
    )
    assert (
        collect_by_id(
            depseudonymise(documents(spark, pseudonymised), SECRET_KEY), "text"
        )
        == texts
    )
    return pseudonymised


def test_detects_card_among_other_four_digit_groups(spark, pseudonyms):
    card = PII_VALUES["card"][1]
    card_pseudonym = pseudonyms["card"][1]
    prefixes = [f"{year} " * count for year in range(1990, 2030) for count in (1, 2, 3)]
    texts = [
        f"{card} {card}",
        f"{card} 2024 0131",
        f"{card} 1984-02-29",
        *[prefix + card for prefix in prefixes],
    ]
    repeated, with_digits, with_date, *prefixed = pseudonymize_and_check_round_trip(
        spark, texts
    )
    assert [repeated, with_digits, with_date] == [
        f"{card_pseudonym} {suffix}"
        for suffix in (card_pseudonym, "2024 0131", pseudonyms["date"][0])
    ]
    assert not any(card in text for text in prefixed)
    assert (
        sum(text == prefix + card_pseudonym for text, prefix in zip(prefixed, prefixes))
        > len(prefixes) / 2
    )


def test_unambiguous_day_first_dates_stay_unambiguous(spark):
    days = [
        day
        for week in range(200)
        if (day := date(1984, 1, 13) + timedelta(7 * week)).day > 12
    ]
    pseudonymised = pseudonymize_and_check_round_trip(
        spark, [f"{day:%d/%m/%Y} {day}" for day in days]
    )
    for original, (day_first_text, iso_text) in zip(
        days, map(str.split, pseudonymised)
    ):
        day_first = datetime.strptime(day_first_text, "%d/%m/%Y").date()
        iso = date.fromisoformat(iso_text)
        assert (
            day_first != original
            and day_first.day > 12
            and (day_first == iso) == (iso.day > 12)
        )


def test_detects_email_after_long_word_and_in_unspaced_text(spark):
    prefixes = ["é" * 300_000 + " ", "请联系"]
    pseudonymised = collect_by_id(
        pseudonymise(
            documents(spark, [f"{prefix}jo.doe42@example.org" for prefix in prefixes]),
            SECRET_KEY,
        ),
        "text",
    )
    assert all(
        text.startswith(prefix) and "jo.doe42" not in text
        for prefix, text in zip(prefixes, pseudonymised)
    )


def test_pseudonymises_only_selected_kinds(spark):
    docs = documents(spark, ["2020-01-02 192.0.2.17"])
    (text,) = collect_by_id(pseudonymise(docs, SECRET_KEY, ["ip"]), "text")
    assert text.startswith("2020-01-02 ") and "192.0.2.17" not in text
    for key, kinds in (("", ["ip"]), (SECRET_KEY, ["name"])):
        with pytest.raises(ValueError):
            pseudonymise(docs, key, kinds)


def test_job_uses_key_from_session_config_and_replaces_all_pii(spark, corpus_dir):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    spark.conf.set(PSEUDONYM_KEY_CONF, SECRET_KEY)
    try:
        pseudonymised = collect_by_id(
            pseudonymised_documents(spark, corpus_dir), "text"
        )
    finally:
        spark.conf.unset(PSEUDONYM_KEY_CONF)
    for old, new in zip(texts, pseudonymised, strict=True):
        cards = filter(passes_luhn, re.findall(r"\b\d{16}\b", old))
        other_pii = re.findall(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", old)
        values = [*cards, *other_pii]
        assert not any(value in new for value in values) and (old != new) == bool(
            values
        )
    assert (
        collect_by_id(
            depseudonymise(documents(spark, pseudonymised), SECRET_KEY), "text"
        )
        == texts
    )
