"""Tests for regex-based and context-based PII detection. All addresses, numbers and passwords are synthetic."""

import random
from collections import Counter

import pytest

from nightyield.llm.pii import BootstrapConfig, find_pii, learn_patterns, redact_pii
from tests.building import make_df, values
from tests.llm.brute_force import personal_data
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    preserves_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

SNIPPETS = [*"  ..--@+()é😀\na", "4111 1111 1111 1111", "4111111111111112"]
SNIPPETS += ["10.0.0.1", "256", "007", "x@y.example", "+1 555 0100"]
RANDOM_ROWS = [
    (i, "".join(random.Random(i).choices(SNIPPETS, k=25))) for i in range(300)
]
LONG_ROWS = [
    (300, "7" * 100_000),
    (301, "a" * 100_000 + " 1"),
    (302, "a@b.example " * 3_000),
    (303, "x@" + "a." * 30_000),
]

PHONES = [f"+1 202 555 01{i:02}" for i in range(40)]
CONTEXT_ROWS = [
    *((400 + i, f"Please ring: {phone} today") for i, phone in enumerate(PHONES)),
    *((500 + i, f"Please ring: 555-01{i:02} or text: 555-01{i:02}.") for i in range(8)),
    *((520 + i, f"Or text: {phone}.") for i, phone in enumerate(PHONES[:4])),
    *((540 + i, f"Patient no. PX{i:05} was seen") for i in range(8)),
    *((560 + i, "Built on 10.0.0.1") for i in range(20)),
    (600, "Or text: 555-0199."),
    (601, "Built on 2020-01-01 as v1.2.345"),
    (602, 'Then token = "made-up-123" and password=madeup99'),
]
ROWS = [*RANDOM_ROWS, *LONG_ROWS, *CONTEXT_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def found(spark) -> list:
    seeds_df = make_df(
        "value string, kind string",
        [*((f"PX{i:05}", "patient") for i in range(7)), (None, None)],
    )
    return find_pii(make_documents(ROWS), seeds_df).collect()


def get_learned_matches(pii_rows: list, doc_id: int) -> list[tuple]:
    (spans,) = (row.learned_spans for row in pii_rows if row.doc_id == doc_id)
    return [(dict(ROWS)[doc_id][start:end], kind) for start, end, kind in spans]


def test_base_spans_match_reference_regexes(found):
    expected = [
        (doc_id, personal_data(text))
        for doc_id, text in [*RANDOM_ROWS, LONG_ROWS[2], *CONTEXT_ROWS, *EDGE_CASE_ROWS]
    ]
    expected += [(300, []), (301, []), (303, [(0, 60_001, "email")])]
    assert {kind for _, spans in expected[:300] for *_, kind in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert sort_rows(row[:2] for row in found) == sort_rows(expected)


def test_bootstrap_learns_new_identifiers_and_patterns_from_seeds(found):
    assert get_learned_matches(found, 500) == [("555-0100", "phone")] * 2
    assert get_learned_matches(found, 600) == [("555-0199", "phone")]
    assert get_learned_matches(found, 547) == [("PX00007", "patient")]
    assert get_learned_matches(found, 602) == [
        ("made-up-123", "secret"),
        ("madeup99", "secret"),
    ]


def test_single_repeated_identifier_yields_no_pattern_and_learned_spans_do_not_overlap_base_spans(
    found,
):
    assert get_learned_matches(found, 601) == []
    for row in found:
        for learned in row.learned_spans:
            assert all(
                learned.end <= base.start or base.end <= learned.start
                for base in row.base_spans
            )


def test_redaction_merges_overlapping_matches_and_preserves_other_rows():
    pii_row = (1, "😀 a@10.0.0.1, +1 202 555 0100; password=madeup99")
    redacted_df = redact_pii(make_documents([pii_row, pii_row, *EDGE_CASE_ROWS]))
    expected = [(1, "😀 [EMAIL], [PHONE]; password=[SECRET]")] * 2
    assert preserves_colliding_columns(redacted_df) and values(
        redacted_df, "doc_id", "text"
    ) == sort_rows(expected + EDGE_CASE_ROWS)


def test_secrets_are_fully_redacted_regardless_of_format():
    cases = {
        "password=S3cr3t!Pass#99 then": "password=[SECRET] then",
        "password=ab12": "password=[SECRET]",
        "My Password: correcthorse\nnext": "My Password: [SECRET]\nnext",
        '{"api_token": "two \\"made up\\" words", "x": 1}': '{"api_token": "[SECRET]", "x": 1}',
        "secret = 'é😀 b' and passwd=\"unclosed rest": "secret = '[SECRET]' and passwd=[SECRET] rest",
        "token=!made.up@mail.example#tail": "token=[SECRET]",
    }
    cases |= {
        text: text
        for text in (
            'password=""',
            "password:\nnext line",
            "the subtoken: kept",
            "a secret plan",
        )
    }
    redacted_df = redact_pii(make_documents(enumerate(cases)))
    assert values(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))


def reference_bootstrap(
    mentions: list[tuple], config: BootstrapConfig
) -> dict[str, tuple[float, str]]:
    """Return the confidence and kind of each accepted pattern, given (value, kind, patterns) mentions."""

    def select_most_confident(candidates: list[tuple]) -> dict:
        return {
            key: (score, kind)
            for key, score, kind in sorted(candidates)
            if score >= config.min_confidence
        }

    edges = {
        (value, pattern) for value, _, patterns in mentions for pattern in patterns
    }
    distinct_value_counts = Counter(pattern for _, pattern in edges)
    seeds = [(value, 1.0, kind) for value, kind, _ in mentions if kind]
    previous_count = 0
    identifiers = select_most_confident(seeds)
    while previous_count != len(identifiers):
        scores = Counter()
        for value, pattern in edges:
            confidence, kind = identifiers.get(value, (0, ""))
            scores[pattern, kind] += confidence / (
                distinct_value_counts[pattern] + config.doubt
            )
        patterns = select_most_confident(
            [(pattern, score, kind) for (pattern, kind), score in scores.items()]
        )
        inferred = [
            (value, *patterns[pattern])
            for value, pattern in edges
            if pattern in patterns
        ]
        previous_count = len(identifiers)
        identifiers = select_most_confident(seeds + inferred)
    return patterns


def test_pattern_scores_match_reference_bootstrap():
    # Each context has ten numbers, most of them shared with the previous context. The last shares only one.
    contexts = {
        "ring *": range(10),
        "call *": range(2, 12),
        "dial *": range(3, 13),
        "order *": range(12, 22),
    }
    mentions = [
        (f"n{i}", "phone" if i < 8 else None, [pattern])
        for pattern, numbers in contexts.items()
        for i in numbers
    ]
    config = BootstrapConfig(min_confidence=0.6)
    patterns_df, _ = learn_patterns(
        make_df("value string, kind string, patterns array<string>", mentions),
        None,
        config,
    )
    expected = sorted(reference_bootstrap(mentions, config).items())
    assert [pattern for pattern, _ in expected] == ["call *", "dial *", "ring *"]
    assert values(patterns_df) == [
        (pattern, pytest.approx(score), kind) for pattern, (score, kind) in expected
    ]


def test_logs_when_bootstrap_does_not_converge(caplog):
    find_pii(make_documents(CONTEXT_ROWS), bootstrap=BootstrapConfig(iterations=1))
    assert "had not settled after 1 iterations" in caplog.text


def test_redaction_handles_empty_input():
    assert redact_pii(make_documents([])).isEmpty()
