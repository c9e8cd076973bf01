"""Replace PII in text with format-preserving pseudonyms.

Each value is detected by regex, validated, and mapped to a valid value of the same format by a keyed permutation.
Separators are preserved and check digits are recomputed. Equal values get the same pseudonym in every document,
regardless of punctuation, and distinct values never collide, so no lookup table or shuffle is needed.
Anyone with the secret can reverse the mapping. Names and street addresses have no fixed format and are not detected.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.arrays import to_struct_array
from rosterdock.llm.feistel import FeistelPermutation
from rosterdock.llm.frames import make_chunked_udf, literal_name_col, temp_column_name

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(_MONTHS, 1)
    for spelling in (name, name[:3])
}
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def _extract_alphanumerics(value: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", value)


def _replace_alphanumerics(value: str, characters: Iterable[str]) -> str:
    replacements = iter(characters)
    return re.sub("[0-9A-Za-z]", lambda _: next(replacements), value)


def _permute_preserving_format(
    key: FeistelPermutation, domain: str, characters: str, pattern: str = ".*"
) -> str:
    """Map ``characters`` to a string matching ``pattern``, preserving each position's class (digit, lower, upper)."""
    alphabets = [
        next(alphabet for alphabet in _ALPHABETS if character in alphabet)
        for character in characters
    ]
    return "".join(
        key.choices(
            domain,
            alphabets,
            characters,
            lambda candidate: bool(re.fullmatch(pattern, "".join(candidate))),
        )
    )


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _pseudonymize_card(key: FeistelPermutation, value: str) -> str | None:
    digits = _extract_alphanumerics(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_preserving_format(
        key, f"card {digits[0]}", digits[1:-1]
    )
    return _replace_alphanumerics(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country)) * 100 % 97:02}"


def _pseudonymize_iban(key: FeistelPermutation, value: str) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _extract_alphanumerics(value[4:])
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_preserving_format(key, f"iban {country}", account)
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(key: FeistelPermutation, value: str) -> str | None:
    valid_pattern = r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}"
    return (
        _replace_alphanumerics(
            value,
            _permute_preserving_format(
                key, "ssn", _extract_alphanumerics(value), valid_pattern
            ),
        )
        if re.fullmatch(valid_pattern, _extract_alphanumerics(value))
        else None
    )


def _pseudonymize_cnic(key: FeistelPermutation, value: str) -> str:
    return _replace_alphanumerics(
        value,
        _permute_preserving_format(
            key, "cnic", _extract_alphanumerics(value), "[1-8].*"
        ),
    )


def _pseudonymize_phone(key: FeistelPermutation, value: str) -> str | None:
    digits = _extract_alphanumerics(value)
    if not 8 <= len(digits) <= 15:
        return None
    if re.fullmatch(r"1\d{10}" if value[0] == "+" else r"1?\d{10}", digits):
        nanp_pattern = r"[2-9]\d\d[2-9]\d{6}"
        output_pattern = (
            nanp_pattern
            if re.fullmatch(nanp_pattern, digits[-10:])
            else f"(?!{nanp_pattern}).*"
        )
        return _replace_alphanumerics(
            value,
            digits[:-10]
            + _permute_preserving_format(key, "phone 1", digits[-10:], output_pattern),
        )
    # Preserve the country code, which has at most three digits.
    return _replace_alphanumerics(
        value,
        digits[:3] + _permute_preserving_format(key, f"phone {digits[:3]}", digits[3:]),
    )


def _pseudonymize_ipv4(key: FeistelPermutation, value: str) -> str | None:
    parts = value.split(".")
    octets = list(map(int, parts))
    octet_ranges = [_OCTETS_BY_DIGITS[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, key.choices("ipv4", octet_ranges, octets)))


def _pseudonymize_email(key: FeistelPermutation, value: str) -> str:
    address, _, tld = value.rpartition(".")
    characters = _extract_alphanumerics(address)
    permuted = _permute_preserving_format(key, "email", characters.lower())
    case_restored = (
        new.upper() if old.isupper() else new for old, new in zip(characters, permuted)
    )
    return f"{_replace_alphanumerics(address, case_restored)}.{tld}"


def _pseudonymize_credential(key: FeistelPermutation, value: str) -> str | None:
    prefix, secret = re.fullmatch(r"(AKIA|\w+ ?[=:] ?)(.*)", value).groups()
    if prefix != "AKIA" and not re.search(r"\d", secret):
        return None
    return prefix + _replace_alphanumerics(
        secret,
        _permute_preserving_format(key, "credential", _extract_alphanumerics(secret)),
    )


def _parse_date_candidates(value: str) -> Iterator[tuple[date, str]]:
    """Yield each valid parse of ``value`` with its field order. Month-first is preferred, except in dotted dates."""
    fields = re.findall(r"\w+", value)
    for order in ("ymd", "dmy", "mdy") if "." in value else ("ymd", "mdy", "dmy"):
        year, month, day = (fields[order.index(field)] for field in "ymd")
        try:
            parsed = date(int(year), _MONTH_NUMBERS.get(month) or int(month), int(day))
        except ValueError:
            continue
        if FIRST_DATE <= parsed <= LAST_DATE:
            yield parsed, order


def _format_date_like(value: str, order: str, new_date: date) -> str:
    numbers = iter(
        {"y": new_date.year, "m": new_date.month, "d": new_date.day}[field]
        for field in order
    )
    width = (
        1
        if re.search(r"\b\d\b", value)
        or (" " in value and not re.search(r"\b0", value))
        else 2
    )

    def format_field(match: re.Match) -> str:
        number = next(numbers)
        if match[0].isdigit():
            return f"{number:0{width}}"
        return (
            _MONTHS[number - 1]
            if match[0] in _MONTHS and " " in value
            else _MONTHS[number - 1][:3]
        )

    return re.sub(r"\w+", format_field, value)


def _pseudonymize_date(key: FeistelPermutation, value: str) -> str | None:
    candidate, order = next(_parse_date_candidates(value), (None, ""))
    if candidate is None:
        return None
    # Cycle-walk so that ambiguous days (<= 12) map only to each other and the pseudonym parses in the same field order.
    day_offset = (candidate - FIRST_DATE).days
    is_ambiguous = candidate.day <= 12
    while True:
        day_offset = key.number("date", (LAST_DATE - FIRST_DATE).days + 1, day_offset)
        candidate = FIRST_DATE + timedelta(day_offset)
        if (candidate.day <= 12) == is_ambiguous:
            return _format_date_like(value, order, candidate)


_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NUMBERS)})"

# Maps each PII type to its regex and pseudonymizer (which returns None for invalid values). Types are tried in order.
PII_TYPES: dict[str, tuple[str, Callable[[FeistelPermutation, str], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "credential": (
        r"AKIA[0-9A-Z]{16}|(?i:password|secret|token|api_key) ?[=:] ?[\"']?[\w+/-]{8,512}",
        _pseudonymize_credential,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "cnic": (r"[1-8]\d{4}-\d{7}-\d", _pseudonymize_cnic),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "date": (
        rf"\d{{4}}[-/]\d\d?[-/]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{{4}}|\d\d?[ -]{_MONTH_PATTERN}[ -]\d{{4}}|{_MONTH_PATTERN} \d\d?,? \d{{4}}",
        _pseudonymize_date,
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
}
_PII_PATTERN = r"(?a)(?<!\w)(?:{})(?:(?!\w)|(?=T\d\d:))".format(
    "|".join(
        f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in PII_TYPES.items()
    )
)
# Every PII value contains a match for this pattern, and no value spans multiple lines.
_PII_PREFILTER_PATTERN = "[0-9@]|AKIA"


def _pseudonymize_text(
    key: FeistelPermutation, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    search_prefilter = re.compile(_PII_PREFILTER_PATTERN).search
    search_pii = re.compile(_PII_PATTERN).search
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    line_end = 0
    while prefilter_match := search_prefilter(text, line_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        while match := search_pii(text, pos, line_end):
            pseudonym = PII_TYPES[match.lastgroup][1](key, match[0])
            pos = match.start() + 1
            if pseudonym is not None:
                parts += [text[last_end : match.start()], pseudonym]
                spans.append(
                    (
                        match.lastgroup,
                        match.start() + length_delta,
                        match.start() + length_delta + len(pseudonym),
                    )
                )
                length_delta += len(pseudonym) - len(match[0])
                pos = last_end = match.end()
    return "".join([*parts, text[last_end:]]), spans


def _pseudonymize_batch(key: FeistelPermutation, texts: pa.Array) -> pa.StructArray:
    may_contain_pii = pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).fill_null(
        False
    )
    results = [
        _pseudonymize_text(key, text)
        for text in texts.filter(may_contain_pii).to_pylist()
    ]
    spans = pa.array(
        [[], *(text_spans for _, text_spans in results)], pa.list_(_SPAN_TYPE)
    )
    candidate_mask = may_contain_pii.to_numpy(zero_copy_only=False)
    return to_struct_array(
        text=pc.replace_with_mask(
            texts, may_contain_pii, pa.array([text for text, _ in results], texts.type)
        ),
        spans=spans.take(np.cumsum(candidate_mask) * candidate_mask),
    )


def pseudonymize(
    documents: DataFrame,
    secret: bytes,
    *,
    text_column: str = "text",
    undo: bool = False,
) -> DataFrame:
    """Pseudonymize valid values of all ``PII_TYPES`` in each text, or restore the originals if ``undo`` is set.

    Adds ``pii_spans`` (the ``kind`` and the ``start`` and exclusive ``end`` code point offsets of each replacement
    in the output text) and ``n_pii`` (the number of replacements), overwriting any existing columns with those
    names. Neither contains original values. A pseudonym has the same length as its value, except for dates with a
    month name or without leading zeros, which may also be formatted slightly differently after a round trip. When
    values overlap, the leftmost valid one is replaced.

    Null and empty texts are returned unchanged with no spans, and invalid UTF-8 bytes become U+FFFD. Long texts are
    scanned in full. Rows are processed independently, including duplicates, and empty input gives an empty result.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    pseudonymize_udf = make_chunked_udf(
        partial(_pseudonymize_batch, FeistelPermutation(secret, -1 if undo else 1)),
        "text string, spans array<struct<kind string, start int, end int>>",
    )
    result_column = temp_column_name()
    result = F.col(result_column)
    return (
        documents.withColumn(
            result_column,
            pseudonymize_udf(
                F.make_valid_utf8(literal_name_col(text_column).cast("string"))
            ),
        )
        .withColumns(
            {
                text_column: result["text"],
                "pii_spans": result["spans"],
                "n_pii": F.size(result["spans"]),
            }
        )
        .drop(result_column)
    )
