"""Personal data (PII) detection in pure Spark SQL: regex matching, checksum validation and context scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.llm.corpus import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words that suggest that a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    `hint` is a cheap prefilter regex; texts that don't match it are skipped. Matches of `pattern` that
    pass the `confirm` validator get the base `score`, which is boosted if a `context` word is nearby.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`; Spark would otherwise re-evaluate it inside array functions."""
    return F.transform(F.array(value), body)[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_values(text: Column) -> Column:
    """Convert each character to its base-36 value, so letters start at 10."""
    return F.transform(F.split(text, ""), lambda char: F.conv(char, 36, 10).cast("int"))


def passes_luhn(match: Column, min_digits: int, max_digits: int) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(_digit_values(F.reverse(_extract_digits(match))), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(match)).between(min_digits, max_digits) & (
        total % 10 == 0
    )


def passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(_digit_values(rotated), F.lit(0), update_remainder) == 1


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs
# of letters or digits. They don't change which leftmost, non-overlapping matches are found.
EMAIL = Recognizer(
    "email",
    "@",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.8,
    ("contact", "correo", "courriel", "email", "mail", "mailto"),
)
IP_ADDRESS = Recognizer(
    "ip",
    r"\.[0-9]",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    0.7,
    ("address", "client", "host", "ip", "login", "server"),
    _has_valid_octets,
)
CARD = Recognizer(
    "card",
    "[0-9]",
    r"[0-9](?:[ -]?[0-9])++",
    0.7,
    (
        "amex",
        "card",
        "carte",
        "credit",
        "debit",
        "kreditkarte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    lambda match: passes_luhn(match, 14, 19),
)
PHONE = Recognizer(
    "phone",
    r"\+",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.7,
    _PHONE_CONTEXT_WORDS,
    lambda match: F.length(_extract_digits(match)).between(10, 15),
)
IBAN = Recognizer(
    "iban",
    "[0-9]",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    0.7,
    ("account", "bank", "compte", "cuenta", "iban", "konto"),
    passes_mod_97,
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    "-[0-9]",
    r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.3,
    ("social security", "ssn", "taxpayer"),
    lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
)
SOCIAL_INSURANCE_NUMBER = Recognizer(
    "sin",
    "[0-9]",
    r"(?<![\w-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![\w-])",
    0.3,
    ("assurance sociale", "social insurance"),
    lambda match: passes_luhn(match, 9, 9),
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    "[0-9]",
    r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    0.3,
    _PHONE_CONTEXT_WORDS,
)

CONTEXT_FREE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (
    *CONTEXT_FREE_RECOGNIZERS,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    SOCIAL_INSURANCE_NUMBER,
    LOCAL_PHONE,
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array of (kind, start, end, score) sorted by start, then recognizer.

    Reads `doc_id` and `text`. Offsets are zero-based, in code points, with an exclusive end. A match
    that fails validation is dropped, and its substrings are not retried. Spans of different kinds may
    overlap. The context window is 40 characters on either side, truncated at adjacent matches of the same
    kind. At the default `min_score`, context affects only the score of emails, IP addresses, cards,
    international phone numbers and IBANs; the other kinds are reported only near one of their context words.

    Runs as a single scan without a shuffle, and each row is processed independently, regardless of its id.
    Null and empty texts have no spans, and empty input produces an empty result.
    """
    candidates = F.concat(
        *(
            _find_spans(F.col("text"), recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    spans = F.transform(
        accepted,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )
    return docs.select("doc_id", text_or_empty()).select("doc_id", spans.alias("spans"))


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for every match of one recognizer; matches that fail validation have a null score.

    Spark SQL returns the matches and the gaps between them but no offsets, so these are summed from the lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_sums(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(
                    recognizer.confirm(matches[i]),
                    _score_match(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = _let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _let(
        F.when(
            text.rlike(recognizer.hint),
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        ),
        locate_matches,
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan: O(n log n), whereas appending to an array would be O(n²)."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        )

    return _let(numbers, scan)


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(text_before, window_size), F.left(text_after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BONUS * contains_any(recognizer.context)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)
