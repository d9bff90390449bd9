import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

FOOTER = generate_text(6, seed=1000)
BENCHMARK_ITEM = "\n".join(generate_text(20, seed) for seed in (2001, 2002, 2003))
LONG_TEXT = generate_text(4000, seed=1002)


@pytest.fixture(scope="module")
def dataset_dir(spark, tmp_path_factory):
    """Write 60 labeled documents (30 high-quality, 30 uppercase) and a case for each later stage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    high_quality_rows = [(n, generate_text(20 + n**2, n)) for n in range(30)]
    uppercase_rows = [(n + 30, text.upper()) for n, text in high_quality_rows]
    stage_cases = [
        (100, f"{generate_text(60, 100)}\n{FOOTER}"),
        (101, f"{generate_text(60, 101)}\n{FOOTER}"),
        (102, LONG_TEXT),
        (103, f"{LONG_TEXT} end"),
        (104, f"{generate_text(60, 104)} {BENCHMARK_ITEM}"),
        (105, f"{generate_text(60, 105)} {BENCHMARK_ITEM}"),
    ]
    docs = create_docs_df(
        spark, high_quality_rows + uppercase_rows + stage_cases
    ).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id < 30) AS quality")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, dataset_dir):
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, dataset_dir).collect()
    }
    assert sorted(rows_by_id) == [*range(30), 100, 101, 102]
    assert rows_by_id[100].text.endswith(FOOTER) and rows_by_id[
        101
    ].text == generate_text(60, 101)
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert all(
        row.round_trips and row.n_pieces == len(row.piece_ids)
        for row in rows_by_id.values()
    )


def test_drops_all_copies_of_benchmark_item_with_short_first_and_last_lines(
    spark, dataset_dir, tmp_path
):
    item = "\n".join(
        f"{generate_text(60, 3000 + length)[: length - 1]}." for length in (33, 165, 59)
    )
    contaminated_df = create_docs_df(
        spark,
        [
            (n, f"{generate_text(60, n)} {item} {generate_text(60, 2 * n)}")
            for n in (200, 201)
        ],
    )
    docs = (
        spark.read.parquet(f"{dataset_dir}/documents.parquet")
        .drop("n_chars")
        .union(contaminated_df)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{dataset_dir}/labels.parquet").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/stages"
    )
    deduplicated_df = spark.read.parquet(f"{tmp_path}/stages/simhash_near_dedup")
    assert deduplicated_df.where("doc_id >= 200").count() == 2
    assert sorted(row.doc_id for row in encoded_df.collect()) == [
        *range(30),
        100,
        101,
        102,
    ]


@pytest.mark.parametrize(
    ("lengths", "edited", "left"),
    [
        ((33, 165, 59), None, (0, 2)),
        ((20, 165, 5), None, (0, 2)),
        ((12, 165, 15), None, (0, 2)),
        ((8, 165, 9, 10, 8), None, (0, 2, 4)),
        ((4, 165, 15, 70, 4), 2, (0, 2, 4)),
    ],
)
def test_drops_contaminated_documents_after_line_deduplication(
    spark, tmp_path, lengths, edited, left
):
    # The benchmark item and its misspelled copy are synthetic.
    lines = [
        f"{generate_text(60, seed)[: length - 1]}."
        for seed, length in enumerate(lengths)
    ]
    item = "\n".join(lines)
    first_copy = "\n".join(
        f"#{line}" if i == edited else line for i, line in enumerate(lines)
    )
    passages = [first_copy, item, lines[0][:12]]
    texts = [
        f"{generate_text(60, 10 + n)} {passage} {generate_text(60, 20 + n)}"
        for n, passage in enumerate(passages)
    ]
    benchmark_df = create_docs_df(spark, enumerate([item, None, "\n"])).toDF(
        "item_id", "text"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    deduplicated_df = corpus_pipeline.remove_shared_lines(
        spark, create_docs_df(spark, enumerate(texts)), str(tmp_path)
    )
    rows = sorted(deduplicated_df.collect())
    assert rows[1].text == texts[1].replace(item, "\n".join(lines[i] for i in left))
    decontaminated_df = corpus_pipeline.remove_contaminated_documents(
        spark, create_docs_df(spark, rows), str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [2]


def test_failed_run_resumes_after_last_completed_stage(
    spark, dataset_dir, tmp_path, monkeypatch, capsys
):
    def keep_even_ids(spark, docs, sf_dir):
        return docs.where("doc_id % 2 = 0")

    def keep_labeled_docs(spark, docs, sf_dir):
        return docs.where("doc_id < 60")

    def fail_during_write(spark, docs, sf_dir):
        return docs.where("if(doc_id = 100, raise_error('stopped'), true)")

    argv = [dataset_dir, str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", keep_even_ids), ("b", fail_during_write)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "b").exists()

    corpus_pipeline.STAGES[:] = [("a", fail_during_write), ("b", keep_labeled_docs)]
    corpus_pipeline.main(argv)
    assert (
        capsys.readouterr().out
        == "a: kept 33 of 66 documents\nb: kept 30 of 33 documents\n"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, dataset_dir, name, stage
):
    regular_text_rows = [
        (None, generate_text(50, 1)),
        (20, generate_text(50, 2)),
        (20, generate_text(50, 2)),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), *regular_text_rows])
    )
    result_df = stage(spark, docs, dataset_dir)
    assert_conflicting_columns_preserved(result_df.collect())
    assert (result_df.columns == docs.columns) == (name != "sentencepiece")
    assert stage(spark, docs.limit(0), dataset_dir).collect() == []
