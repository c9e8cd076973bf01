"""Tests for PII pseudonymization. All numbers, addresses, credentials and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from rosterdock.llm.feistel import FeistelPermutation
from rosterdock.llm.pseudonyms import pseudonymize
from rosterdock.llm.queries import SECRET_CONF, pseudonymized_texts
from tests.helpers import to_multiset, records
from tests.llm.corpora import documents, generate_prose

SECRET = b"made up for the test"
PII_VALUES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "5500000000000004"),
    ("card", "3400-000000-00009"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "123-45-6789"),
    ("cnic", "35202-1234567-1"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.44"),
    ("date", "1987-06-05"),
    ("date", "25/12/2001"),
    ("date", "04-May-1999"),
    ("email", "Ada.L42@mail.example.org"),
    ("credential", "password=hunter2hunter2"),
]


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    return (
        pseudonymize(documents(spark, enumerate(texts)), secret, **options)
        .orderBy("doc_id")
        .collect()
    )


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(card_number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card_number[::-1])
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [
        FeistelPermutation(SECRET).number("test", size, value) for value in range(size)
    ]
    assert sorted(permuted) == list(range(size)) and all(
        new != old for old, new in enumerate(permuted)
    )
    assert [
        FeistelPermutation(SECRET, -1).number("test", size, value) for value in permuted
    ] == list(range(size))


def test_every_pii_type_preserves_format_and_round_trips(spark):
    texts = [f"Ünï 😀\nsee ({value}), thanks" for _, value in PII_VALUES]
    rows = pseudonymize_texts(spark, texts)
    for row, (kind, value), text in zip(rows, PII_VALUES, texts):
        [span] = row.pii_spans
        pseudonym = row.text[span.start : span.end]
        assert (span.kind, shape(pseudonym)) == (kind, shape(value))
        assert pseudonym != value and row.text.replace(pseudonym, value) == text
    assert [
        row.text
        for row in pseudonymize_texts(spark, [row.text for row in rows], undo=True)
    ] == texts
    assert all(
        a.text != b.text
        for a, b in zip(rows, pseudonymize_texts(spark, texts, b"another"))
    )


def test_pseudonyms_are_valid(spark):
    values = [
        "4111111111111111",
        "DE89370400440532013000",
        "10.200.3.255",
        "2024-02-29",
    ]
    card_number, iban, ip_address, iso_date = (
        row.text for row in pseudonymize_texts(spark, values)
    )
    assert passes_luhn(card_number)
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(ip_address) and date.fromisoformat(iso_date)


def test_pseudonyms_are_consistent_across_formats(spark):
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%Y-%m-%dT10:30",
    ]
    date_rows = pseudonymize_texts(
        spark, [date(1990, 3, 4).strftime(date_format) for date_format in date_formats]
    )
    assert (
        len(
            {
                datetime.strptime(row.text, date_format)
                for row, date_format in zip(date_rows, date_formats)
            }
        )
        == 1
    )
    pairs = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (202) 555-0143",
        "202-555-0143",
        "a@bc.org",
        "A@BC.org",
    ]
    actual = [row.text for row in pseudonymize_texts(spark, pairs)]
    assert (
        actual[0] == extract_digits(actual[1])
        and extract_digits(actual[2])[1:] == extract_digits(actual[3])
        and actual[4] == actual[5].lower()
    )


def test_distinct_values_do_not_collide(spark):
    values = [f"10.0.{i // 250}.{i % 250}" for i in range(1500)]
    values += [
        f"{day:02}/{month:02}/2000" for day in range(1, 29) for month in range(1, 13)
    ]
    assert len({row.text for row in pseudonymize_texts(spark, values)}) == len(values)


def test_invalid_and_non_pii_values_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "DE00370400440532013000",
        "000-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-30",
    ]
    texts += [
        "version 4.0 of 2019 costs 1,234.56",
        "ISBN 9780306406157",
        "a token: something",
        "me @ home",
    ]
    assert [(row.text, row.n_pii) for row in pseudonymize_texts(spark, texts)] == [
        (text, 0) for text in texts
    ]


def test_detects_adjacent_pii_values(spark):
    [row] = pseudonymize_texts(
        spark, ["+1 (202) 555-0143 4111111111111111 192.0.2.44 a.1@b2.example.com"]
    )
    assert [span.kind for span in row.pii_spans] == ["phone", "card", "ipv4", "email"]


def test_pseudonymized_texts_query_replaces_only_pii(spark, data_dir):
    spark.conf.set(SECRET_CONF, SECRET.decode())
    pseudonymized_df = pseudonymized_texts(spark, data_dir)
    spark.conf.unset(SECRET_CONF)
    texts = {row["doc_id"]: row["text"] for row in records(data_dir, "documents")}
    pii_pattern = r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    matches = [
        (value, row.text)
        for row in pseudonymized_df.collect()
        for value in re.findall(pii_pattern, texts[row.doc_id])
    ]
    assert matches and all(
        (value in text) == (value.isdigit() and not passes_luhn(value))
        for value, text in matches
    )
    assert (
        dict(
            pseudonymize(pseudonymized_df, SECRET, undo=True)
            .select("doc_id", "text")
            .collect()
        )
        == texts
    )


def test_edge_case_rows(spark, odd_documents):
    assert to_multiset(
        pseudonymize(odd_documents, SECRET).drop("pii_spans", "n_pii")
    ) == to_multiset(odd_documents.drop("pii_spans"))
    long_texts = [
        f"{generate_prose(1, 200_000)} 192.0.2.44",
        "1" * 200_000,
        "a.1-" * 50_000 + "@",
        None,
    ]
    assert [row.n_pii for row in pseudonymize_texts(spark, long_texts)] == [1, 0, 0, 0]


def test_empty_input_and_missing_secret(no_documents):
    assert pseudonymize(no_documents, SECRET).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(no_documents, b"")
