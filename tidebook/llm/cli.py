"""CLI for the corpus operators. Each command reads Parquet and writes its full output."""

import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.errors import MissingStoreError, ConfigurationError, TidebookError
from tidebook.llm.chat import format_conversations, text_parts
from tidebook.llm.decontamination import MatchConfig, drop_contaminated
from tidebook.llm.documents import DOC_ID, TEXT
from tidebook.llm.lines import drop_shared_lines
from tidebook.llm.minhash import MinHash, with_fingerprint
from tidebook.llm.pieces import DECODED, encode_pieces
from tidebook.llm.pii import REDACTED, fit_detector, redact_personal_data
from tidebook.llm.pii_examples import generate_synthetic_examples
from tidebook.llm.quality import (
    LABEL,
    MIN_SCORE,
    drop_poor_documents,
    fit_quality_model,
)
from tidebook.llm.rule_ensemble import RuleEnsemble
from tidebook.llm.simhash import drop_near_duplicates
from tidebook.llm.substrings import drop_repeated_passages
from tidebook.llm.token_store import write_tokens
from tidebook.session import session_builder
from tidebook.sources.folders import Folder
from tidebook.sources.table import Table

# A job returns a DataFrame to write as Parquet, or None if it writes its own output format.
Job = Callable[[DataFrame, Namespace], DataFrame | None]

_RULES_FILE = "rules.json"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator. On an expected error, print the message and return exit status 1."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession() or session_builder("tidebook-llm").getOrCreate()
    )
    try:
        if (result := args.job(spark.read.parquet(args.input), args)) is not None:
            Table(spark, args.output).replace(result)
    except (TidebookError, AnalysisException, FileNotFoundError) as error:
        print(f"tidebook.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidebook.llm", description="Jobs that prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> Callable[..., object]:
        kwargs = {"help": job.__doc__, "description": job.__doc__}
        cmd = subparsers.add_parser(
            name, formatter_class=ArgumentDefaultsHelpFormatter, **kwargs
        )
        cmd.set_defaults(job=job)
        cmd.add_argument("input", help="Parquet file or folder to read")
        cmd.add_argument("output", help="folder to write")
        return cmd.add_argument

    add_arg = add_command("learn-quality", _learn_quality)
    add_arg("--labels", required=True, help="Parquet table of doc_id and a label")
    add_arg(
        "--label-column",
        default="quality",
        help="its column that is 1 for good, 0 for poor",
    )

    add_arg = add_command("quality", _quality)
    add_arg("--rules", required=True, help="folder that learn-quality wrote")
    add_arg(
        "--min-score", type=float, default=MIN_SCORE, help="least score that is kept"
    )

    add_arg = add_command("lines", _dedup_lines)
    add_arg(
        "--min-documents", type=int, default=2, help="documents that make a line shared"
    )
    add_arg("--min-chars", type=int, default=10, help="shorter lines always stay")

    add_arg = add_command("near-duplicates", _dedup_documents)
    add_arg("--shingle-words", type=int, default=3, help="words per shingle")
    add_arg(
        "--max-distance",
        type=int,
        default=3,
        help="bits in which near duplicates may differ",
    )

    add_arg = add_command("passages", _dedup_passages)
    add_arg("--window-words", type=int, default=20, help="words that make a repeat")

    add_arg = add_command("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="Parquet table of item_id and text")
    add_arg(
        "--error-rate",
        type=float,
        default=MatchConfig.error_rate,
        help="edits per character",
    )

    add_arg = add_command("redact", _redact)
    add_arg(
        "--examples",
        help="Parquet table of annotated text and spans; else some are made up",
    )
    add_arg(
        "--min-probability",
        type=float,
        default=0.6,
        help="from which a candidate is redacted",
    )

    add_arg = add_command("fingerprint", _fingerprint)
    add_arg("--bins", type=int, default=MinHash.n_bins, help="values per fingerprint")
    add_arg("--bits", type=int, default=MinHash.bits, help="bits per value")

    add_arg = add_command("chat", _format_chat)
    add_arg(
        "--loss-roles",
        nargs="+",
        default=["assistant"],
        help="roles whose text is learned",
    )

    add_arg = add_command("pieces", _pieces)
    add_arg("--model", required=True, help="SentencePiece model file")

    add_arg = add_command("tokens", _tokenize)
    add_arg("--tokenizer", required=True, help="JSON file of the tokenizers library")
    add_arg("--end-id", type=int, required=True, help="id that ends each document")
    return parser


def _learn_quality(docs: DataFrame, args: Namespace) -> None:
    """Learn quality rules from labelled documents, print them and save them in a new folder."""
    folder = Folder(docs.sparkSession, args.output)
    if folder.exists(_RULES_FILE):
        raise ConfigurationError(
            f"{args.output} holds rules already; name a new folder"
        )
    labels = docs.sparkSession.read.parquet(args.labels)
    model = fit_quality_model(
        docs, labels.select(DOC_ID, col(args.label_column).alias(LABEL))
    )
    folder.write_text(_RULES_FILE, model.to_json())
    print(model)


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep documents that meet the minimum score under the saved quality rules."""
    folder = Folder(docs.sparkSession, args.rules)
    if not folder.exists(_RULES_FILE):
        raise MissingStoreError(f"{args.rules} holds no rules; run learn-quality first")
    model = RuleEnsemble.from_json(folder.read_text(_RULES_FILE))
    return drop_poor_documents(docs, model, args.min_score)


def _dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop lines that also appear in an earlier document."""
    return drop_shared_lines(docs, args.min_documents, args.min_chars)


def _dedup_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _dedup_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that duplicate earlier text."""
    return drop_repeated_passages(docs, args.window_words)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return drop_contaminated(docs, benchmark, MatchConfig(args.error_rate))


def _redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. The original text is not written."""
    reader = docs.sparkSession.read
    examples = (
        reader.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(docs)
    )
    redacted = redact_personal_data(docs, fit_detector(examples), args.min_probability)
    return redacted.withColumn(TEXT, col(REDACTED)).drop(REDACTED)


def _fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write each document's MinHash fingerprint in place of its text."""
    return with_fingerprint(docs, MinHash(n_bins=args.bins, bits=args.bits)).drop(TEXT)


def _format_chat(turns: DataFrame, args: Namespace) -> DataFrame:
    """Format conversations from rows of conv_id, turn, role, and either typed parts or text."""
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_parts(col(TEXT)))
    return format_conversations(turns, loss_roles=args.loss_roles)


def _pieces(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's SentencePiece ids and a flag for whether they round-trip to its text."""
    return encode_pieces(docs, args.model).drop(DECODED)


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the corpus and write the token ids as ORC files in a new folder."""
    write_tokens(docs, args.output, args.tokenizer, args.end_id)
