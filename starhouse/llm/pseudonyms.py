"""Format-preserving pseudonymisation of PII, evaluated entirely in the JVM.

Each value that passes validation for its PII kind is encoded as a mixed-radix integer array. A keyed Feistel
network permutes the array, and the result is decoded into the original format. A card number therefore maps to
another valid card number and a date to another valid date. Equal values get the same pseudonym across
documents, distinct values never collide, and the mapping is reversible with the key.

A value may map to itself, with probability 1/N, where N is the number of possible values in its format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.expressions import (
    extract_matches,
    let,
    extract_match_spans,
    replace_matches,
    sanitize_text,
    with_struct_fields,
)

FEISTEL_ROUNDS = 10
MAX_CYCLE_WALK_STEPS = 64  # each step terminates the walk with probability above 1/2

DIGIT, ALPHANUMERIC = "[0-9]", "[A-Za-z0-9]"
LONGEST_CARD, GROUPED_CARD, CARD_GROUP = 19, 16, 4  # in digits
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)  # their product is the number of days from 1900 to 2099

# Character ranges for substitution in email addresses, in code point order: digits, Latin, Greek, Cyrillic, Hebrew and
# Arabic. Scripts written without spaces are excluded, since the sentence preceding an address would be rewritten too.
ALPHABETS = "0-9 A-Z a-z À-Ö Ø-Þ à-ö ø-þ Ā-ſ Α-Ρ Σ-Ω α-ρ σ-ω А-Я а-я \u05d0-\u05ea \u0621-\u063a \u0641-\u064a".split()

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the check digits.
IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT BA EE KZ LT LU XK",
    5: "AD CZ ES MD PK RO SA SE SK TN VG",
    6: "AL AZ BY CY DO GT HU LB PL SV",
    7: "LC",
}


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of integer arrays. Set ``inverse`` to decrypt."""

    key: str
    inverse: bool = False

    def numbers(self, values: Column, radices: Column, tweak: str) -> Column:
        """Permute a mixed-radix integer array. Each ``tweak`` selects a different permutation.

        The Feistel halves are the even and odd indices. Each round shifts one half by offsets derived from the
        SHA-256 of the key and the other half.
        """
        rounds = list(range(FEISTEL_ROUNDS))

        def apply_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def shift_element(digest: Column, value: Column, idx: Column) -> Column:
                    offset = F.pmod(F.xxhash64(digest, idx), moduli[idx])
                    shifted = F.pmod(
                        value - offset if self.inverse else value + offset, moduli[idx]
                    )
                    return F.when((idx + round_idx) % 2 == 0, shifted).otherwise(value)

                fixed_half = F.filter(state, lambda _, idx: (idx + round_idx) % 2 == 1)
                hash_inputs = [
                    round_idx.cast("string"),
                    moduli.cast("string"),
                    fixed_half.cast("string"),
                ]
                digest = F.sha2(
                    F.concat_ws(":", F.lit(self.key), F.lit(tweak), *hash_inputs), 256
                )
                return let(
                    digest,
                    lambda round_hash: F.transform(
                        state, lambda value, i: shift_element(round_hash, value, i)
                    ),
                )

            return F.aggregate(
                F.lit(rounds[::-1] if self.inverse else rounds),
                values.cast("array<long>"),
                apply_round,
            )

        return let(radices, apply_rounds)

    def digits(self, digits: Column, tweak: str) -> Column:
        return self.numbers(digits, F.array_repeat(F.lit(10), F.size(digits)), tweak)


def _cycle_walk(
    start: Column,
    permute: Callable[[Column], Column],
    is_ambiguous: Callable[[Column], Column],
) -> Column:
    """Apply ``permute``, repeating while ``is_ambiguous`` holds. This yields a permutation of the unambiguous values."""

    def walk_step(current: Column, step: Column) -> Column:
        return F.when((step == 1) | is_ambiguous(current), permute(current)).otherwise(
            current
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_CYCLE_WALK_STEPS)), start, walk_step
    )


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, DIGIT).cast("array<long>")


def _replace_digits(template: Column, digits: Column) -> Column:
    return replace_matches(template, DIGIT, digits.cast("array<string>"))


def _luhn_check_digit(payload: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(payload),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.pmod(
        -F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term),
        F.lit(10),
    )


def _card_length(digits: Column) -> Column:
    return F.when(F.size(digits) > LONGEST_CARD, GROUPED_CARD).otherwise(F.size(digits))


def _find_card_offset(digits: Column) -> Column:
    """Return the group-aligned digit offset of the first Luhn-valid card number, or null if there is none."""
    length = _card_length(digits)

    def is_luhn_valid(offset: Column) -> Column:
        return (
            _luhn_check_digit(F.slice(digits, offset + 1, length - 1))
            == digits[offset + length - 1]
        )

    return F.array_min(
        F.filter(
            F.sequence(F.lit(0), F.size(digits) - length, F.lit(CARD_GROUP)),
            is_luhn_valid,
        )
    )


def _rewrite_card(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite a Luhn-valid card number, preserving the first (network) digit and recomputing the check digit.

    Given five to seven four-digit groups, the card is the first Luhn-valid window of four groups. It gets the same
    pseudonym as it would on its own, unless that would make an earlier window valid.
    """

    def rewrite(digits: Column, offset: Column) -> Column:
        length = _card_length(digits)

        def permute(current: Column) -> Column:
            account = cipher.digits(F.slice(current, offset + 2, length - 2), "card")
            payload = F.concat(F.slice(current, offset + 1, 1), account)
            card = let(
                payload, lambda body: F.array_append(body, _luhn_check_digit(body))
            )
            return F.concat(
                F.slice(current, 1, offset),
                card,
                F.slice(current, offset + length + 1, F.size(current)),
            )

        permuted = _cycle_walk(
            digits,
            permute,
            lambda candidate: (offset > 0) & (_find_card_offset(candidate) < offset),
        )
        return F.when(offset.isNotNull(), _replace_digits(value, permuted))

    return let(
        _extract_digits(value),
        lambda digits: let(_find_card_offset(digits), partial(rewrite, digits)),
    )


def _rewrite_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite the last ten digits of an 8-15 digit number, so it maps consistently with or without a country code."""

    def rewrite(digits: Column) -> Column:
        prefix_len = F.greatest(F.size(digits) - 10, value.startswith("+").cast("int"))
        permuted = cipher.digits(F.slice(digits, prefix_len + 1, 10), "phone")
        return F.when(
            F.size(digits).between(8, 15),
            _replace_digits(value, F.concat(F.slice(digits, 1, prefix_len), permuted)),
        )

    return let(_extract_digits(value), rewrite)


def _rewrite_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite a valid IPv4 address (octets up to 255, no leading zeros), preserving each octet's digit count."""

    def rewrite(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
        )
        radices = F.transform(
            octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
        )
        offsets = F.zip_with(
            octets, lower_bounds, lambda octet, low: octet.cast("long") - low
        )
        is_valid = F.array_min(
            F.zip_with(
                offsets, radices, lambda offset, radix: offset.between(0, radix - 1)
            )
        )
        permuted = F.zip_with(
            cipher.numbers(offsets, radices, "ip"),
            lower_bounds,
            lambda offset, low: offset + low,
        )
        return F.when(is_valid, F.array_join(permuted.cast("array<string>"), "."))

    return let(F.split(value, r"\."), rewrite)


def _rewrite_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite a valid SSN: area from 1 to 899 excluding 666, with non-zero group and serial numbers."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    offsets = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("long"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return F.when(
        is_valid,
        let(cipher.numbers(offsets, F.lit([898, 99, 9999]), "ssn"), format_ssn),
    )


def _iban_check_digits(value: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 2), F.lit("00"))
    return F.format_string(
        "%02d",
        98 - F.aggregate(extract_matches(rotated, ALPHANUMERIC), F.lit(0), mod97_step),
    )


def _rewrite_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite an IBAN with valid check digits and recompute them. The country code and other letters are preserved."""
    account = F.substr(value, F.lit(5))
    permuted = F.concat(
        F.substring(value, 1, 4),
        _replace_digits(account, cipher.digits(_extract_digits(account), "iban")),
    )
    with_check_digits = let(
        permuted, lambda iban: F.overlay(iban, _iban_check_digits(iban), 3)
    )
    return F.when(
        _iban_check_digits(value) == F.substring(value, 3, 2), with_check_digits
    )


def _rewrite_date(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite a valid date from 1900 to 2099. A date gets the same pseudonym in every format except DD/MM/YYYY.

    Slash-separated dates are parsed month-first unless the first number exceeds 12. In that case the pseudonym's day
    must also exceed 12 so that it parses the same way; it matches the other formats' pseudonym about 60% of the time.
    """
    high_radix, low_radix = DAY_RADICES
    day_first_pattern = r"^(?:1[3-9]|[23]\d)/"
    # Map each format's prefix pattern to two regex replacements: one to year-month-day order, and one back.
    formats = {
        r"^\d{4}-": ("$1-$2-$3", "$1-$2-$3"),
        r"^\d{4}/": ("$1-$2-$3", "$1/$2/$3"),
        r"^\d{2}\.": ("$3-$2-$1", "$3.$2.$1"),
        day_first_pattern: ("$3-$2-$1", "$3/$2/$1"),
        r"^\d{2}/": ("$3-$1-$2", "$2/$3/$1"),
    }
    replacements = F.coalesce(
        *[
            F.when(value.rlike(prefix), F.lit(list(pair)))
            for prefix, pair in formats.items()
        ]
    )
    parts_pattern = F.lit(r"(\d+)\D(\d+)\D(\d+)")
    min_date = F.lit(MIN_DATE)

    def permute(days: Column) -> Column:
        permuted = cipher.numbers(
            F.array(F.floor(days / low_radix), days % low_radix),
            F.lit([high_radix, low_radix]),
            "date",
        )
        return let(
            permuted, lambda parts: (parts[0] * low_radix + parts[1]).cast("int")
        )

    def is_ambiguous(days: Column) -> Column:
        return (F.dayofmonth(F.date_add(min_date, days)) <= 12) & value.rlike(
            day_first_pattern
        )

    def rewrite(days: Column) -> Column:
        new_date = F.date_add(min_date, _cycle_walk(days, permute, is_ambiguous))
        return F.when(
            days.between(0, high_radix * low_radix - 1),
            F.regexp_replace(new_date.cast("string"), parts_pattern, replacements[1]),
        )

    return let(
        F.datediff(
            F.regexp_replace(value, parts_pattern, replacements[0]).try_cast("date"),
            min_date,
        ),
        rewrite,
    )


def _rewrite_email(value: Column, cipher: FeistelCipher) -> Column:
    """Rewrite the local part, substituting each character within its ``ALPHABETS`` range. The domain is preserved."""
    local_part = F.substring_index(value, "@", 1)
    char_class = f"[{''.join(ALPHABETS)}]"
    range_starts, range_ends = (
        F.lit([ord(char_range[i]) for char_range in ALPHABETS]) for i in (0, -1)
    )

    def get_range_start(code_point: Column) -> Column:
        return F.array_max(F.filter(range_starts, lambda first: first <= code_point))

    def get_range_size(code_point: Column) -> Column:
        return (
            F.array_min(F.filter(range_ends, lambda last: last >= code_point))
            - get_range_start(code_point)
            + 1
        )

    def decode_char(code_point: Column, offset: Column) -> Column:
        return F.decode(
            F.unhex(F.format_string("%04x", get_range_start(code_point) + offset)),
            "UTF-16BE",
        )

    def rewrite(code_points: Column) -> Column:
        offsets = F.transform(
            code_points, lambda code_point: code_point - get_range_start(code_point)
        )
        permuted = cipher.numbers(
            offsets, F.transform(code_points, get_range_size), "email"
        )
        return F.overlay(
            value,
            replace_matches(
                local_part, char_class, F.zip_with(code_points, permuted, decode_char)
            ),
            1,
        )

    return let(
        F.transform(
            extract_matches(local_part, char_class), lambda char: F.ascii(char)
        ),
        rewrite,
    )


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it does not match within a longer word or decimal number. An ISO time suffix may follow."""
    return rf"(?=[\d+(])(?<!\d\.)(?:{pattern})(?!\d|\.\d|(?!T\d\d:)[A-Za-z])"


def _email_pattern() -> str:
    """Build the email regex. A local part starting mid-word is capped at the RFC's 64 characters to keep matching linear."""
    local_char = r"[\p{L}\d._%+-]"
    local_part = rf"(?<![\p{{L}}._%+-]){local_char}++|(?<=\p{{L}}){local_char}{{1,64}}+"
    return f"(?:{local_part})" + r"@(?:[\p{L}\d-]++\.){1,16}\p{L}{2,}+"


def _iban_pattern() -> str:
    """Build the IBAN regex. After a full last group, only the country code tells a trailing amount or word from a group."""
    group = r"(?: [A-Z\d]{4})"
    country_patterns = [
        rf"(?<=(?:{'|'.join(countries.split())})\d\d){group}{{{count}}}"
        for count, countries in IBAN_COUNTRIES_BY_GROUP_COUNT.items()
    ]
    account_patterns = [
        r"[A-Z\d]{11,30}",
        *country_patterns,
        group + r"{2,7}(?: \d{1,3})?",
    ]
    return rf"[A-Z]{{2}}\d\d(?:{'|'.join(account_patterns)})(?![A-Za-z\d])"


def _card_pattern() -> str:
    """Build the card number regex.

    Space-separated matches include up to three extra groups that end the sequence, since a year or code may precede
    the card number.
    """
    extra_groups = r"(?: \d{4}(?![-/]?\d|@)){1,3}(?! \d{4})"
    space_separated = rf"\d{{4}}(?: \d{{4}}){{3}}(?:{extra_groups})?"
    return "|".join(
        [
            r"\d{13,19}",
            space_separated,
            r"\d{4}(?:-\d{4}){3}",
            r"\d{4}[ -]\d{6}[ -]\d{5}",
        ]
    )


IP_ADDRESS_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}"
SSN_PATTERN = r"\d{3}-\d{2}-\d{4}"
DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"


def _phone_pattern() -> str:
    """Build the phone number regex.

    An international number ends before the group containing a 16th digit or, once it has eight digits, before
    another PII value.
    """

    def digits_pattern(count: int) -> str:
        return "[ .()-]{0,2}".join([r"\d"] * count)

    north_american = r"(?:\+\d[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    adjacent_pii = f"(?<={digits_pattern(8)}) (?:{DATE_PATTERN}|{IP_ADDRESS_PATTERN}|{SSN_PATTERN}|{north_american})"
    groups = rf"(?:(?!{adjacent_pii})[ .-]\d{{1,8}}){{1,5}}(?<!{digits_pattern(16)})"
    return north_american + r"|\+\d{8,15}|\+\d{1,3}(?: ?\(\d{1,4}\))?" + groups


class PiiKind(NamedTuple):
    """A detection ``pattern`` and a ``rewrite`` function that returns a match's pseudonym, or null if it is invalid.

    Patterns must depend only on properties that rewriting preserves, so a pseudonym matches at the same span as
    the original value.
    """

    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


PII_KINDS = {
    "email": PiiKind(_email_pattern(), _rewrite_email),
    "iban": PiiKind(_iban_pattern(), _rewrite_iban),
    "card": PiiKind(_with_number_boundaries(_card_pattern()), _rewrite_card),
    "ip": PiiKind(_with_number_boundaries(IP_ADDRESS_PATTERN), _rewrite_ip_address),
    "ssn": PiiKind(_with_number_boundaries(SSN_PATTERN), _rewrite_ssn),
    "date": PiiKind(_with_number_boundaries(DATE_PATTERN), _rewrite_date),
    "phone": PiiKind(_with_number_boundaries(_phone_pattern()), _rewrite_phone),
}


def _rewrite_pii(cipher: FeistelCipher, kinds: Sequence[str]) -> Column:
    """Return a struct column with the rewritten ``text`` and its ``pseudonyms``."""
    if not cipher.key:
        raise ValueError("The key must not be empty.")
    if not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}.")
    selected_kinds = {name: kind for name, kind in PII_KINDS.items() if name in kinds}
    combined_pattern = f"(?<!{ALPHANUMERIC})(?:{'|'.join(kind.pattern for kind in selected_kinds.values())})"

    def rewrite_match(match: Column) -> Column:
        def try_kind(name: str, kind: PiiKind) -> Column:
            span_fields = [
                F.lit(name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ]
            detection = F.struct(
                *span_fields, kind.rewrite(match["value"], cipher).alias("pseudonym")
            )
            return F.when(match["value"].rlike(f"^(?:{kind.pattern})$"), detection)

        detection = F.coalesce(
            *[try_kind(name, kind) for name, kind in selected_kinds.items()]
        )
        return F.struct(match["value"].alias("value"), detection.alias("found"))

    def build_result(matches: Column) -> Column:
        replacements = F.transform(
            matches,
            lambda match: F.coalesce(match["found"]["pseudonym"], match["value"]),
        )
        text = F.when(
            F.size(matches) > 0,
            replace_matches(sanitize_text(), combined_pattern, replacements),
        ).otherwise(F.col("text"))
        valid_detections = F.filter(
            matches["found"], lambda detection: detection["pseudonym"].isNotNull()
        )
        return F.struct(text.alias("text"), valid_detections.alias("pseudonyms"))

    search_text = F.when(F.col("text").rlike("[0-9@]"), sanitize_text()).otherwise(
        ""
    )  # every PII kind has a digit or @
    return let(
        F.transform(extract_match_spans(search_text, combined_pattern), rewrite_match),
        build_result,
    )


def pseudonymise(
    docs: DataFrame,
    key: str,
    kinds: Sequence[str] = tuple(PII_KINDS),
    *,
    listed: bool = True,
) -> DataFrame:
    """Pseudonymise valid PII of the given ``kinds`` in ``text``, preserving its length and all other characters.

    If ``listed`` is true, add ``pseudonyms``: an array of structs with ``kind``, ``start``, exclusive ``end`` and
    ``pseudonym``. Overlapping matches resolve to the leftmost, then by ``PII_KINDS`` order. Null or empty text is
    unchanged. Rows are processed independently, so duplicates are kept; other columns pass through unless overwritten.

    The key is embedded in the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    rewritten = _rewrite_pii(FeistelCipher(key), kinds)
    return (
        with_struct_fields(docs, rewritten)
        if listed
        else docs.withColumn("text", rewritten["text"])
    )


def depseudonymise(
    docs: DataFrame, key: str, kinds: Sequence[str] = tuple(PII_KINDS)
) -> DataFrame:
    """Reverse :func:`pseudonymise`, given the same key and kinds."""
    return docs.withColumn(
        "text", _rewrite_pii(FeistelCipher(key, inverse=True), kinds)["text"]
    )
