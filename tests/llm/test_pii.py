"""All addresses, numbers and tokens in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tidebook.llm import queries
from tidebook.llm.pii import fit_detector, redact_personal_data
from tidebook.llm.pii_examples import generate_synthetic_examples
from tidebook.llm.pii_spans import find_certain_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 16 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 8 <= len(digits) <= 15)
            ):
                yield pii_type, *match.span()


@pytest.fixture(scope="module")
def corpus(spark):
    return create_docs_from_texts(
        spark, [generate_text(12, seed) for seed in range(50)]
    )


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_detector(generate_synthetic_examples(corpus))


def collect_redactions(spark, detector, texts):
    rows = redact_personal_data(
        create_docs_from_texts(spark, texts), detector
    ).collect()
    return {row.text: row.redacted for row in rows}


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (\né٣",
                "0",
                "1.",
                "25.",
                "256",
                "b@c.d",
                "4111 1111 ",
                "11111111",
                "+1 2",
            ]
        ),
        max_size=25,
    )
)
def test_certain_spans_match_reference_patterns(parts):
    assert sorted(find_certain_spans("".join(parts))) == sorted(
        reference_spans("".join(parts))
    )


def test_query_includes_certain_spans_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    texts = load_sample_texts(sample_dir)
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(
            r"[@+]|\d\.\d+\.\d|\b\d{16}\b", texts[row.doc_id]
        )


def test_model_detects_additional_spans_by_format_and_context(spark, detector):
    expected = {
        "😀 kim@example.org, 10.0.0.1 or +44 20 7946 0958.": "😀 [EMAIL], [IP] or [PHONE].",
        "Write to kim [at] example [dot] org today": "Write to [EMAIL] today",
        "Ask andré@example.org about it": "Ask [EMAIL] about it",
        "We are at (415) 555-0132 all day": "We are at [PHONE] all day",
        "Phone: 4155550132": "Phone: [PHONE]",
        "Paid with 3782 822463 10005 online": "Paid with [CARD] online",
        "Seen from 2001:db8::8a2e:7 twice": "Seen from [IP] twice",
        "My SSN is 987-65-4320.": "My SSN is [SSN].",
    }
    non_pii_texts = [
        "Order 4155550132 shipped on 2024-03-15 at 12:30:45",
        "Install tool@latest under licence 2.0",
        "Checksum 04dbebab91ab85687331eeaaf9ac699e1188f962 matches",
        "Neither 999.1.1.1 nor 4111 1111 1111 1112 is valid",
    ]
    expected |= {text: text for text in non_pii_texts}
    assert collect_redactions(spark, detector, list(expected)) == expected


def test_precision_and_recall_on_held_out_examples(corpus, detector):
    held_out_df = generate_synthetic_examples(corpus, 10_000).join(
        generate_synthetic_examples(corpus), "text", "left_anti"
    )
    rows = redact_personal_data(held_out_df, detector).collect()
    true_spans = {(row.text, *span) for row in rows for span in row.spans}
    detected_spans = {
        (row.text, *span[:3]): span.is_certain for row in rows for span in row.pii_spans
    }
    model_spans = {
        span for span, is_certain in detected_spans.items() if not is_certain
    }
    assert len(true_spans & detected_spans.keys()) >= 0.95 * len(true_spans) > 0
    assert len(true_spans & model_spans) >= 0.97 * len(model_spans) > 0


def test_handles_edge_case_rows_and_long_character_runs(spark, detector):
    long_texts = ["a" * 200_000 + " @", "7" * 200_000 + ".1.1.1", "+1" + " " * 200_000]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (None, "one"), (3, "one")]
    actual = redact_personal_data(
        with_conflicting_columns(create_docs_df(spark, rows)), detector
    ).collect()
    assert [(row.redacted, row.pii_spans) for row in actual] == [
        (text or "", []) for _, text in rows
    ]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_detector = fit_detector(
        generate_synthetic_examples(create_docs_from_texts(spark, []), n_examples=0)
    )
    texts = ["kim@example.org (415) 555-0132"]
    assert list(collect_redactions(spark, untrained_detector, texts).values()) == [
        "[EMAIL] (415) 555-0132"
    ]
    assert collect_redactions(spark, untrained_detector, []) == {}
