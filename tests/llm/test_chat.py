"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tidebook.errors import ConfigurationError
from tidebook.llm.chat import (
    PARTS_TYPE,
    ChatTemplate,
    format_conversations,
    masked_text,
    parse_turns,
    text_parts,
)


def create_text_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumn("parts", text_parts(col("text")))


def format_and_parse(turns, **options):
    formatted_col = col("formatted")
    return (
        format_conversations(turns, **options)
        .withColumn("turns", parse_turns(formatted_col))
        .withColumn("loss", masked_text(formatted_col, col("loss_spans")))
        .orderBy("conv_id", "segment")
        .collect()
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 56},
        {"type": "text", "text": "😀 <|image|>?"},
        {"type": "document", "uri": "notes.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "A cat."},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "image"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
    )
    result = format_conversations(turns)
    (row,) = result.collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><|image|>\n😀 <\\|image|>?\n<|document|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>A cat.\n<|audio|>\n<|image|><|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "cat.png", 6),
        ("document", "notes.pdf", 512),
        ("audio", "purr.wav", 38),
        ("image", None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert (row.n_turns, row.attachment_tokens) == (3, 557)
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "A cat."
    ]
    assert (
        "Python" not in get_physical_plan(result)
        and get_physical_plan(result).count("Exchange") == 1
    )


def test_escaping_round_trips_and_loss_mask_covers_only_assistant_turns(spark):
    rng = random.Random(0)
    fragments = [
        *"<[\\\\\n$",
        "s>",
        "/s>",
        "INST]",
        "|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(600)),
    ]
    roles = ["user", "assistant", "<|im_sep|>assistant", None]
    rows = [(1, turn, roles[turn % 4], text) for turn, text in enumerate(texts)]
    segments = format_and_parse(
        with_conflicting_columns(create_text_turns_df(spark, rows)), segment_turns=100
    )
    assert [row.n_turns for row in segments] == [100] * 6 + [len(texts) - 600]
    assert [tuple(turn) for row in segments for turn in row.turns] == [
        (role or "", text or "") for _, _, role, text in rows
    ]
    assert "".join(row.loss for row in segments) == "".join(texts[1::4])
    assert not any(
        token in row.formatted for row in segments for token in ChatTemplate().reserved
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, "system", "first"),
        (None, 0, "user", "stray"),
    ]
    segments = format_and_parse(create_text_turns_df(spark, rows))
    assert [(row.conv_id, [turn.text for turn in row.turns]) for row in segments] == [
        (None, ["stray"]),
        (1, ["first", "a", "a", "b", "last"]),
    ]


def test_splits_skewed_conversation_with_tied_turn_numbers(spark, tiny_slices):
    rows = [(1, index % 2, "assistant", f"{index:03}") for index in range(400)]
    turns = create_text_turns_df(spark, [*rows, (2, 0, "assistant", "other")])
    segments = format_and_parse(turns, segment_turns=5)
    assert max(row.n_turns for row in segments) <= 5
    assert "".join(row.loss for row in segments[:-1]) == "".join(
        row[3] for row in sorted(rows)
    )
    assert format_conversations(turns).count() > 8


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert format_and_parse(create_text_turns_df(spark, [])) == []
    with pytest.raises(ConfigurationError):
        ChatTemplate(turn_end="<<end>>")
