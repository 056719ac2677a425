"""PII type definitions, candidate patterns, and the labeling functions that vote on candidates.

A labeling function votes 1 (PII), -1 (not PII) or 0 (abstain). Patterns use possessive quantifiers
and anchored starts so that they run in linear time without stack growth on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

Test = Callable[[Column], Column]

# Gazetteers.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles
    Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco François
    George Hannah Hans Isabel Ivan Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Lukas Manuel Maria Marie María Mark
    Mary Matthew Michael Michel Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Peter Philippe
    Pierre Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula William
    Wolfgang""".split()
INSTITUTION_WORDS = """
    Airport Avenue Bank Church City College Company Corporation County Foundation Hospital Hotel Inc
    Institute Island License Ltd Museum Park Prize Road School Square Street University""".split()
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way".split()
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo yandex".split()
)
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support".split()
)
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- sk_live_ sk- xoxb- xoxp-".split()
# Context keywords that precede non-personal identifiers.
NON_PII_CUES = """
    article build chapter checksum commit hash invoice isbn item model order page part patent ref
    release section serial sha1 sha256 sku ticket tracking version""".split()

# Number of characters before a candidate that the context labeling function inspects.
CONTEXT_CHARACTERS = 40


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return _has_digit_count(14, 19)(value) & (checksum % 10 == 0)


def _is_valid_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder
    must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    chars = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    return aggregate(chars, lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of `pattern` that pass `plausible`; texts
    that do not match `trigger` are skipped. If `is_base` is set, a candidate that passes `valid`
    is treated as PII regardless of the votes. The other fields configure the labeling functions.
    """

    name: str
    pattern: str
    trigger: str | None = "[0-9]"
    is_base: bool = False
    plausible: Test | None = None
    valid: Test | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str = ""


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_PHONE_CUES = "call cell contact fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
_EMAIL_CUES = "contact correo courriel e-mail email mail reach write"
_IP_CUES = "address client host ip ipv6 login server"
_NAME_CUES = (
    "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed"
)

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        is_base=True,
        valid=lambda value: lit(True),
        listed=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\d*\.",
        excluded=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_base=True,
        valid=_is_valid_ip,
        excluded=r"^(?:0|10|127|192\.168|255)\.",
        cues=_IP_CUES,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_base=True,
        plausible=_has_digit_count(13, 19),
        valid=_is_valid_card_number,
        listed="^(?:3[47]|4|5[1-5]|6011|65)",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_base=True,
        plausible=_has_digit_count(7, 15),
        valid=_has_digit_count(10, 15),
        listed=r"^\+(?:1|3[349]|4[149]|5[25]|61|8[16]|91)",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "local_phone",
        r"(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}+(?![\w-]|\.\d)",
        plausible=_has_digit_count(7, 12),
        listed=r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[ .-]\d{4}$",
        excluded=r"^(?:(?:19|20)\d\d(?:[./-]\d\d){2}|(?:\d\d[./-]){2}(?:19|20)\d\d|\d{4}-\d{4})$",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "national_id",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        valid=_matches(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        cues="security social ssn taxpayer",
    ),
    PiiType(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        valid=_is_valid_iban,
        listed=f"^{_regex_alternation(IBAN_COUNTRIES)}",
        cues="account bank compte cuenta iban konto",
    ),
    PiiType(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        trigger=":",
        valid=_matches(r"^\p{XDigit}{4}(?=:)(?:(?::\w+){7}$|.*::.*\d)"),
        listed="^2[0-9a-c]0",
        cues=_IP_CUES,
    ),
    PiiType(
        "spelled_email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++ ?[(\[]at[)\]] ?[\w-]++"
        r"(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        trigger=r"[(\[]",
        valid=_matches("[A-Za-z]{2}$"),
        excluded=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}\b",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "secret",
        rf"(?<![\w-])(?=[A-Za-z_-]*+\d|{_regex_alternation(KEY_PREFIXES)})[\w-]{{8,}}+",
        trigger="[0-9_-]|A[IKS]",
        listed=rf"^{_regex_alternation(KEY_PREFIXES)}[\w-]{{16}}",
        cues="api_key apikey bearer contraseña key passwd password passwort pwd secret token",
    ),
    PiiType(
        "birth_date",
        r"(?<![\w.])(?:\d\d?[./]\d\d?[./](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\w)",
        cues="birth birthday born dob geboren nacida nacido naissance né née",
    ),
    PiiType(
        "address",
        r"\d(?<![\w.]\d)\d{0,4}+(?: \p{Lu}\p{Ll}++){2,3}+",
        listed=rf"\p{{L}} {_regex_alternation(STREET_WORDS)}\b",
        cues="address adresse dirección lives resides wohnt",
    ),
    PiiType(
        "name",
        # Two capitalised words, unless the first is a title or merely precedes a full name.
        r"(?=\p{Lu}\p{Ll}++ \p{Lu})(?<!\p{L})"
        rf"(?!(?iu:{_regex_alternation(_NAME_CUES.split())}) |\p{{L}}++ {_regex_alternation(GIVEN_NAMES)} \p{{Lu}})"
        r"\p{L}++ \p{Lu}\p{Ll}++",
        trigger=None,
        listed=f"^{_regex_alternation(GIVEN_NAMES)} ",
        excluded=f" {_regex_alternation(INSTITUTION_WORDS)}$",
        cues=_NAME_CUES,
    ),
)


def _make_vote(is_positive: Column | None, is_negative: Column | None) -> Column:
    rules = ((is_negative, -1), (is_positive, 1))
    return coalesce(
        *(when(condition, vote) for condition, vote in rules if condition is not None),
        lit(0),
    )


def _format_vote(kind: PiiType, value: Column, before: Column) -> Column:
    """Vote on whether the value passes the type's strict format, range or checksum validation."""
    return when(kind.valid(value), 1).otherwise(-1) if kind.valid else lit(0)


def _placeholder_vote(kind: PiiType, value: Column, before: Column) -> Column:
    """Vote against placeholders: a single repeated digit, sequential digits or a masked value."""
    return _make_vote(
        None,
        _extract_digits(value).rlike(r"^(?:(\d)\1{6,}+$|0?1234567)")
        | value.rlike("(?i)x{5}"),
    )


def _gazetteer_vote(kind: PiiType, value: Column, before: Column) -> Column:
    """Vote on whether the value matches the type's `listed` or `excluded` pattern."""
    return _make_vote(
        *(
            value.rlike(pattern) if pattern else None
            for pattern in (kind.listed, kind.excluded)
        )
    )


def _context_vote(kind: PiiType, value: Column, before: Column) -> Column:
    """Vote on whether the preceding words indicate this PII type or a non-personal identifier."""

    def ends_with_cue(cues: list[str]) -> Column:
        filler = r"(?:[^\p{L}\n]++(?:am|at|el|is|le|me|no|number|on|us|was)){0,2}"
        return before.rlike(
            rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}{filler}[^\p{{L}}\n]*+\z"
        )

    return _make_vote(ends_with_cue(kind.cues.split()), ends_with_cue(NON_PII_CUES))


@dataclass(frozen=True)
class LabelingFunction:
    """A weak supervision labeling function and its prior accuracy."""

    name: str
    vote: Callable[[PiiType, Column, Column], Column]
    expected_accuracy: float


LABELING_FUNCTIONS = (
    LabelingFunction("format", _format_vote, 0.95),
    LabelingFunction("placeholder", _placeholder_vote, 0.9),
    LabelingFunction("gazetteer", _gazetteer_vote, 0.8),
    LabelingFunction("context", _context_vote, 0.85),
)
