import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_docs_from_texts, generate_text
from tidebook.llm import queries
from tidebook.llm.cli import main
from tidebook.llm.token_store import read_tokens


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on texts and reads the output by id with PyArrow."""

    def run_command(command, texts, *options):
        create_docs_from_texts(spark, texts).write.parquet(f"{tmp_path}/docs")
        assert (
            main([command, f"{tmp_path}/docs", f"{tmp_path}/out", *map(str, options)])
            == 0
        )
        return {
            row["doc_id"]: row for row in pq.read_table(tmp_path / "out").to_pylist()
        }

    return run_command


def test_quality_rules_trained_on_one_corpus_filter_another(
    spark, tmp_path, run, capsys
):
    good_texts = [generate_text(20 + n**2, n) for n in range(30)]
    create_docs_from_texts(
        spark, [*good_texts, *map(str.upper, good_texts)]
    ).write.parquet(f"{tmp_path}/labelled")
    labels = spark.range(60).selectExpr("id AS doc_id", "int(id < 30) AS quality")
    labels.write.parquet(f"{tmp_path}/labels")
    rules_path = f"{tmp_path}/rules"
    train_args = [
        "learn-quality",
        f"{tmp_path}/labelled",
        rules_path,
        "--labels",
        f"{tmp_path}/labels",
    ]
    assert main(train_args) == 0
    assert "capital_share" in capsys.readouterr().out
    assert main(train_args) == 1
    assert list(
        run(
            "quality",
            [generate_text(80, 1).upper(), generate_text(80, 2)],
            "--rules",
            rules_path,
        )
    ) == [1]


def test_lines(run):
    rows = run("lines", ["menu\nfirst", "second\nMENU"], "--min-chars", 4)
    assert [rows[0]["text"], rows[1]["text"]] == ["menu\nfirst", "second"]


def test_near_duplicates(run):
    texts = [generate_text(40, 1), generate_text(40, 2), generate_text(40, 1).upper()]
    assert run("near-duplicates", texts, "--max-distance", 0).keys() == {0, 1}


def test_passages(run):
    rows = run("passages", ["a b c d", "x a b c y"], "--window-words", 3)
    assert [rows[0]["text"], rows[1]["text"]] == ["a b c d", "x y"]


def test_decontaminate(spark, tmp_path, run):
    item = generate_text(20, 1)
    create_docs_from_texts(spark, [item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark"
    )
    texts = [f"before {item} after", generate_text(20, 2)]
    assert list(run("decontaminate", texts, "--benchmark", tmp_path / "benchmark")) == [
        1
    ]


def test_redacted_output_excludes_original_pii(spark, tmp_path, run):
    schema = "text string, spans array<struct<kind:string,start:long,end:long>>"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/examples")
    # The email address is synthetic.
    rows = run(
        "redact", ["write to kim@mail.example now"], "--examples", tmp_path / "examples"
    )
    assert rows[0]["text"] == "write to [EMAIL] now"
    assert "kim" not in str(rows)


def test_fingerprint(run):
    rows = run("fingerprint", ["same", "same", "other"], "--bins", 64, "--bits", 2)
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]
    assert len(rows[0]["fingerprint"]) == 2


def test_pieces(run):
    rows = run(
        "pieces",
        ["Hello world"],
        "--model",
        queries.tokenizer_file(queries.PIECE_MODEL),
    )
    assert rows[0]["round_trips"] and rows[0]["n_pieces"] == 2


def test_chat(spark, tmp_path):
    # The conversation is synthetic.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello")])
    turns.toDF("conv_id", "turn", "role", "text").write.parquet(f"{tmp_path}/in")
    assert (
        main(["chat", f"{tmp_path}/in", f"{tmp_path}/out", "--loss-roles", "user"]) == 0
    )
    [row] = pq.read_table(tmp_path / "out").to_pylist()
    [span] = row["loss_spans"]
    assert row["formatted"][span["start"] :][: span["length"]] == "hi"


def test_tokens(spark, tmp_path):
    create_docs_from_texts(spark, ["one two", None]).write.parquet(f"{tmp_path}/docs")
    options = [
        "--tokenizer",
        str(queries.tokenizer_file(queries.WORD_TOKENIZER)),
        "--end-id",
        "7",
    ]
    assert main(["tokens", f"{tmp_path}/docs", f"{tmp_path}/out", *options]) == 0
    rows = read_tokens(spark, f"{tmp_path}/out").orderBy("doc_id").collect()
    assert [(row.start, row.token_ids[-1]) for row in rows] == [(0, 7), (3, 7)]


def test_missing_input_exits_with_error(spark, tmp_path, capsys):
    assert main(["lines", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert "absent" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
