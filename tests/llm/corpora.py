"""Small corpora for the tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words ",
    "İstanbul STRASSE straße ΣΟΦΟΣ é     \x1c \x85 日本語 😀😀",
    "nul \x00 inside\r\nand a second line\n",
    "word " * 3000,
    "x" * 20_000,
)

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "rank",
        "VARIANT",
        "value",
        "_value",
        "found",
        "dropped",
        "keeper",
        "position",
        "start",
    ),
    *("source", "spans", "shard", "label", "further", "a.b"),
)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def create_docs_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS``, using the column name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(n_words: int, seed: int) -> str:
    """Generate random pseudo-words, with word trigrams unlikely to repeat."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the sample dataset's texts, keyed by document id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
