"""Tests for PII detection against reference regexes, and for bootstrapping on injected identifiers.

All addresses, numbers and codes in this file are synthetic.
"""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtform.llm.identifiers import (
    KINDS,
    find_base_spans,
    find_candidate_spans,
    extract_contexts,
)
from courtform.llm.joins import BROADCAST_SETTING
from courtform.llm.pii import Bootstrapper
from courtform.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    prose,
    write_tables,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(digits: list[int]) -> bool:
    values = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    checksum = sum(value - 9 if value > 9 else value for value in values)
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: is_valid_card_number(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a@.-+ (é0",
    "b.c",
    "x@y.z",
    "25",
    "256",
    "1.2.",
    "4111 1111",
    "000000",
    "+1 555",
]


@settings(deadline=None, max_examples=1_000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        (KINDS[kind], start, end) for start, kind, end in find_base_spans(text)
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "a@", "@a.b", "+1 ", "a-"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    text = unit * 200_000 + " 1@"
    start_time = time.process_time()
    seeds = find_base_spans(text)
    list(extract_contexts(text, [*seeds, *find_candidate_spans(text, seeds)]))
    assert time.process_time() - start_time < 3


def test_query_reports_base_spans_as_code_point_offsets(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "🎉 a.b@mail.example.org, 10.0.0.255 but not 10.0.0.256; 4111-1111-1111-1111.",
        "+1 (555) 010-0199 and 4111 1111 1111 1112, 1.2.3.4@5.6.7.8 +000 000 000 000",
        prose(1, 40_000) + " last@example.com",
    ]
    rows = collect_sorted_by_id(
        personal_data_spans(spark, write_tables(tmp_path, documents=documents(texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["spans"] == serialized_spans
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in PII_PATTERNS
        )


MEMBER_IDS = [f"MB-{4100 + n}-X" for n in range(6)]
PII_TEXTS = [
    *(f"{prose(n, 20)} Reach me at user{n}@example.com w{n}" for n in range(8)),
    *(f"reach me at: {member_id} v{n}" for n, member_id in enumerate(MEMBER_IDS)),
    *(f"u{n} badge number {member_id}" for n, member_id in enumerate(MEMBER_IDS)),
    "her badge number Q77123 was lost",
    f"a note that names {MEMBER_IDS[0]} out of any context",
]
CLEAN_TEXTS = [
    *(f"one of the {prose(n, 30)}" for n in range(40)),
    "the end of the 1234567 steps, version 10.2024.1",
]
# "of the" precedes seeds in these heavily duplicated texts, but precedes far more ordinary words.
PROSE_WITH_EMAILS = [f"half of the host{n % 4}@example.org" for n in range(200)]


def collect_detected_identifiers(findings, texts) -> list[list[str]]:
    return [
        [
            text[span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "identifier"
        ]
        for row, text in zip(collect_sorted_by_id(findings.spans()), texts, strict=True)
    ]


@pytest.mark.parametrize("changes", [{}, {BROADCAST_SETTING: 0}])
def test_patterns_learned_from_seeds_detect_unseen_identifiers(
    spark, configured, changes
):
    texts = [*PII_TEXTS, *CLEAN_TEXTS, *PROSE_WITH_EMAILS]
    with configured(changes):
        findings = Bootstrapper().learn(make_docs_df(spark, texts))
    expected = [[]] * 8 + [
        [identifier]
        for identifier in [*MEMBER_IDS, *MEMBER_IDS, "Q77123", MEMBER_IDS[0]]
    ]
    assert collect_detected_identifiers(findings, texts) == expected + [[]] * (
        len(CLEAN_TEXTS) + len(PROSE_WITH_EMAILS)
    )
    trusted_phrases = {row.phrase for row in findings.patterns.collect()}
    assert {"me at", "badge number"} <= trusted_phrases and not {
        "the",
        "of the",
    } & trusted_phrases


def test_single_iteration_expands_one_hop_and_uses_supplied_seeds(spark):
    docs_df = make_docs_df(spark, PII_TEXTS)
    bootstrapper = Bootstrapper(iterations=1)
    assert ["Q77123"] not in collect_detected_identifiers(
        bootstrapper.learn(docs_df), PII_TEXTS
    )
    seeds_df = spark.createDataFrame(
        [(member_id,) for member_id in MEMBER_IDS], "value string"
    )
    assert ["Q77123"] in collect_detected_identifiers(
        bootstrapper.learn(docs_df, seeds_df), PII_TEXTS
    )


def test_keyword_yields_seeds_only_with_corpus_support(spark):
    secrets = ["f00d4111111111111111beef", "0a1b2c3d4e", "99ab77cd55"]
    texts = [f'u{n} token = "{secret}" v{n}' for n, secret in enumerate(secrets)]
    texts += [
        f"key {year}-01 events, the key to a key issue" for year in range(2020, 2024)
    ]
    findings = Bootstrapper().learn(make_docs_df(spark, texts))
    assert (
        collect_detected_identifiers(findings, texts)
        == [[secret] for secret in secrets] + [[]] * 4
    )


SECRET_TOKENS = [f"ab{7100 + n}cd" for n in range(20)]
TOKEN_ASSIGNMENT_TEXTS = [
    f'u{n} token = "{secret}" v{n}' for n, secret in enumerate(SECRET_TOKENS)
]


def test_duplicate_texts_count_once_as_negative_evidence(spark):
    texts = [
        *TOKEN_ASSIGNMENT_TEXTS[:5],
        *["a token of thanks, of love and of peace"] * 110,
    ]
    findings = Bootstrapper().learn(make_docs_df(spark, texts))
    assert (
        collect_detected_identifiers(findings, texts)
        == [[secret] for secret in SECRET_TOKENS[:5]] + [[]] * 110
    )


@pytest.mark.parametrize("changes", [{}, {BROADCAST_SETTING: 0}])
def test_trusted_pattern_matches_tokens_of_any_format(spark, configured, changes):
    # These secrets are fake test values.
    secrets = ["hunter2", "correcthorse", "x9", "pä$$wort", "dragon"]
    texts = [*TOKEN_ASSIGNMENT_TEXTS, *(f'🎉 token = "{secret}"' for secret in secrets)]
    texts += [
        "use the token zqxjkvb.",
        "hunter2 again",
        "a dragon, a red dragon, an old dragon",
    ]
    docs_df = make_docs_df(spark, texts)
    expected = [*SECRET_TOKENS, *secrets, "zqxjkvb", "hunter2"]
    with configured(changes):
        findings = Bootstrapper().learn(docs_df)
    assert collect_detected_identifiers(findings, texts) == [
        [token] for token in expected
    ] + [[]]
    redacted_texts = [
        text.replace(token, "[IDENTIFIER]") for text, token in zip(texts, expected)
    ]
    assert [row["text"] for row in collect_sorted_by_id(findings.redact(docs_df))] == [
        *redacted_texts,
        texts[-1],
    ]


def test_redaction_changes_only_pii_spans_and_length_column(spark):
    texts = [*PII_TEXTS, *CLEAN_TEXTS, None, "", "from 10.1.2.3."]
    docs_df = make_docs_df(spark, texts)
    redacted_df = Bootstrapper().learn(docs_df).redact(docs_df, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes

    def redact_with_regex(text: str | None) -> str | None:
        text = text and re.sub(
            r"MB-\d+-X|Q77123", "[IDENTIFIER]", text.replace("10.1.2.3", "[IP]")
        )
        return text and re.sub(r"\S+@\S+", "[EMAIL]", text)

    assert (
        collect_sorted_by_id(redacted_df)
        == documents(map(redact_with_regex, texts)).to_pylist()
    )


def test_native_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "see 1.2.3.4@host.example now",
        "\ufeff🎉 1.1.1.1\ufeff é\x00",
        "a@b.c " * 20_000,
    ]
    docs_df = make_docs_df(spark, texts)
    redacted_df = Bootstrapper().learn(docs_df).redact(docs_df)
    expected = ["see [EMAIL] now", "\ufeff🎉 [IP]\ufeff é\x00", "[EMAIL] " * 20_000]
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == expected
    assert not re.search("Python|Arrow", get_executed_plan(redacted_df))


def test_learning_runs_to_convergence_without_truncating_context_words(spark):
    tokens = [[f"user{n}@example.com" for n in range(8)]]
    tokens += [[f"K{step}-{7000 + n}" for n in range(8)] for step in range(5)]
    keywords = [f"{'long' * 30}{letter}" for letter in "abcde"]
    texts = [
        f"{keyword} {token}"
        for i, keyword in enumerate(keywords)
        for token in sum(tokens[i:][:2], [])
    ]
    findings = Bootstrapper().learn(make_docs_df(spark, texts))
    assert collect_detected_identifiers(findings, texts)[-8:] == [
        [token] for token in tokens[5]
    ]
