"""From raw documents to SentencePiece ids: filter, deduplicate, decontaminate and encode.

Each stage reads the full output of the previous one, and all but the last preserve their input
columns. Null texts are treated as empty, and extra columns pass through regardless of name; see
:mod:`tidebook.llm.documents` for null ids, duplicate rows and empty tables.

Usage: ``python corpus_pipeline.py DATASET OUTPUT``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidebook.llm.decontamination import drop_contaminated, with_item_fragments
from tidebook.llm.documents import TEXT
from tidebook.llm.lines import drop_shared_lines
from tidebook.llm.pieces import DECODED, encode_pieces
from tidebook.llm.quality import drop_poor_documents
from tidebook.llm.queries import PIECE_MODEL, quality_model, tokenizer_file
from tidebook.llm.simhash import drop_near_duplicates
from tidebook.queries.dataset import table
from tidebook.session import new_scratch_path, session_builder
from tidebook.sources.table import Table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.7 under the quality model trained on the dataset's labels."""
    return drop_poor_documents(docs, quality_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and recompute ``n_chars``. No rows are dropped."""
    deduped_df = drop_shared_lines(docs, with_counts=False)
    has_length = "n_chars" in docs.columns
    return (
        deduped_df.withColumn("n_chars", length(TEXT).cast("long"))
        if has_length
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, or an item fragment left by line dedup."""
    return drop_contaminated(
        docs, with_item_fragments(table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, token count, and whether the ids decode back to its text."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL)).drop(DECODED)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to shared scratch storage."""
    return run_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Write each stage as Parquet to a subfolder named after it, and return the final output.

    A subfolder appears only once its stage is complete, and completed stages are skipped. An
    interrupted run therefore resumes where it stopped, and a changed dataset needs a new folder.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{folder}/{name}")
        if not stage_table.is_own():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = spark.read.parquet(stage_table.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or continue the pipeline, and print how many documents each stage kept."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder that gets a subfolder per stage")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus-pipeline").getOrCreate()
    )
    run_pipeline(spark, args.dataset, args.output)
    input_count = table(spark, args.dataset, "documents").count()
    for name, _ in STAGES:
        output_count = spark.read.parquet(f"{args.output}/{name}").count()
        print(f"{name}: kept {output_count:,} of {input_count:,} documents")
        input_count = output_count


if __name__ == "__main__":
    main()
