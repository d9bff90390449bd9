"""Queries that run the corpus operators on a dataset directory with production parameters.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``conversations``. The ``TOKENIZER_DIR`` environment variable points to the tokenizer files.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tidebook.errors import ConfigurationError
from tidebook.llm import chat
from tidebook.llm.decontamination import MATCHES, SHORT_MATCHES, match_benchmark
from tidebook.llm.documents import DOC_ID, TEXT, words
from tidebook.llm.lines import drop_shared_lines
from tidebook.llm.pieces import encode_pieces
from tidebook.llm.pii import PII_SPANS, REDACTED, fit_detector, redact_personal_data
from tidebook.llm.pii_examples import generate_synthetic_examples
from tidebook.llm.pivots import FINGERPRINT
from tidebook.llm.quality import (
    LABEL,
    MIN_SCORE,
    SCORE,
    fit_quality_model,
    score_quality,
)
from tidebook.llm.rule_ensemble import RuleEnsemble
from tidebook.llm.simhash import near_duplicate_groups
from tidebook.llm.substrings import drop_repeated_passages
from tidebook.llm.token_store import TOKEN_IDS, ids_crc32, read_tokens, write_tokens
from tidebook.queries.dataset import table
from tidebook.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged as certain."""
    docs = table(spark, data_dir, "documents")
    redacted = redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    )
    certain_spans = F.filter(PII_SPANS, lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return redacted.select(
        DOC_ID,
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col(PII_SPANS)).alias("spans"),
        sha2(REDACTED, 256).alias("redacted_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(FINGERPRINT, lower(lpad(F.hex(FINGERPRINT), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return per-document word counts and a digest of the remaining words."""
    deduplicated = drop_repeated_passages(table(spark, data_dir, "documents"))
    digest = sha2(array_join(words(col(TEXT)), " "), 256).alias("kept_sha256")
    return deduplicated.select(DOC_ID, "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and list the matched items with edit distances.

    Items short enough to match by chance are listed separately and do not count as contamination.
    """
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contaminated = (size(MATCHES) > 0).alias("contaminated")
    return match_benchmark(docs, benchmark).select(
        DOC_ID, contaminated, MATCHES, SHORT_MATCHES
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the remaining text."""
    deduplicated = drop_shared_lines(table(spark, data_dir, "documents"))
    return deduplicated.select(
        DOC_ID, "n_lines", "n_dropped", sha2(TEXT, 256).alias("kept_sha256")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids; read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_tokens(docs, path, tokenizer_file(WORD_TOKENIZER), END_ID, by_word=True)
    checksum = ids_crc32(col(TOKEN_IDS)).alias("ids_crc32")
    return read_tokens(spark, path).select(DOC_ID, "start", "n_tokens", checksum)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and their decoded text."""
    docs = table(spark, data_dir, "documents").select(DOC_ID, TEXT)
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL)).drop(TEXT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col(SCORE) >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select(DOC_ID, _is_held_out().alias("held_out"), SCORE, predicted)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse the output, and hash its turns and loss text.

    A digest needs its entire input in one row, so the segments are regrouped by conversation.
    """
    segments = chat.format_conversations(
        conversations.withColumn("parts", chat.text_parts(col(TEXT)))
    )
    formatted = col(chat.FORMATTED)
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_segment = struct(
        chat.SEGMENT,
        array_join(turn_texts, "").alias("turns"),
        chat.masked_text(formatted, col(chat.LOSS_SPANS)).alias("loss"),
    )
    per_conversation = (
        segments.withColumn("turns", chat.parse_turns(formatted))
        .groupBy(chat.CONV_ID)
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(parsed_segment)).alias("segments"),
            F.sum(length(formatted)).alias("formatted_chars"),
        )
    )
    turns, loss = (array_join(col("segments")[name], "") for name in ("turns", "loss"))
    return per_conversation.select(
        chat.CONV_ID,
        "n_turns",
        sha2(turns, 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the dataset's quality labels, holding out a quarter of them."""
    labels = table(spark, data_dir, "labels").where(~_is_held_out())
    docs = table(spark, data_dir, "documents")
    return fit_quality_model(docs, labels.select(DOC_ID, col("quality").alias(LABEL)))


def tokenizer_file(name: str) -> Path:
    """Return the path of a file in ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def _is_held_out() -> Column:
    return (crc32(col(DOC_ID).cast("string")) % 4).eqNullSafe(2)
