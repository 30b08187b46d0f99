"""Tests for PII detection. All addresses and numbers are synthetic or published examples."""

import random
import re

from stayhouse.llm.personal_data import CONTEXT_FREE_RECOGNIZERS, find_personal_data
from tests.llm.support import collect_by_id, documents


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn_check(match):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans_with_spark(spark, texts, *recognizers):
    results = collect_by_id(
        find_personal_data(documents(spark, enumerate(texts)), *recognizers)
    )
    return [results[doc_id].spans for doc_id in range(len(texts))]


def test_spans_match_reference_backtracking_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "4111 1111-1111 1111",
        "10.0.0.1",
        "+1 (555) 010-9999",
        "255",
        "256",
        "007",
        *"@.+-_ \n😀é1x(",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    expected = [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert [
        [span[:3] for span in spans]
        for spans in find_spans_with_spark(spark, texts, CONTEXT_FREE_RECOGNIZERS)
    ] == expected


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "4111111111111111": [("card", 0.7)],
        "Visa: 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.5)],
        "card 4111111111111112": [],
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.7)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "078-05-1120": [],
        "my SSN is 078-05-1120": [("ssn", 0.6)],
        f"SSN {'x' * 50} 078-05-1120": [],
        "SSN 000-05-1120": [],
        "social insurance 046 454 286": [("sin", 0.6)],
        "social insurance 046 454 287": [],
        "Téléphone (555) 010-9999": [("local_phone", 0.6)],
        "call about invoice 555-010-9999": [],
        "call +1 (555) 010-9999": [("phone", 1.0)],
    }
    spans_per_text = find_spans_with_spark(spark, list(cases))
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, spans in zip(cases, spans_per_text)
    } == cases


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "7" * 500_000,
        "a" * 500_000 + " @",
        "1-" * 250_000,
        "+1" + " " * 500_000,
    ]
    *long_run_spans, repeated_email_spans, long_domain_spans = find_spans_with_spark(
        spark, [*long_runs, "é a@b.co" * 20_000, "a@b" + ".c" * 100_000]
    )
    assert long_run_spans == [[]] * len(long_runs)
    assert [(span.start, span.end) for span in repeated_email_spans] == [
        (8 * i + 2, 8 * i + 8) for i in range(20_000)
    ]
    assert [span[:3] for span in long_domain_spans] == [("email", 0, 200_003)]


def test_edge_case_rows_each_get_a_result_without_python_udf_or_shuffle(spark, capsys):
    result_df = find_personal_data(
        documents(spark, [(None, "a@b.co"), (1, None), (1, None), (2, "")])
    )
    assert [(row.doc_id, len(row.spans)) for row in result_df.collect()] == [
        (None, 1),
        (1, 0),
        (1, 0),
        (2, 0),
    ]
    assert find_personal_data(documents(spark, [])).collect() == []
    find_personal_data(
        spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
