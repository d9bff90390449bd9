import random
import struct
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tidebook.errors import MissingStoreError
from tidebook.llm import queries
from tidebook.llm.token_encoder import TokenEncoder
from tidebook.llm.token_store import OrcLayout, read_tokens, write_tokens


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def write_tokens_by_word(docs, path, **options):
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    write_tokens(docs, str(path), tokenizer_path, end_id=1, by_word=True, **options)


def test_query_matches_reference_tokenizer(spark, sample_dir):
    texts = dict(sorted(load_sample_texts(sample_dir).items()))
    expected_ids = reference_token_ids(queries.WORD_TOKENIZER, texts.values())
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert sorted(map(tuple, queries.token_files(spark, sample_dir).collect())) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, start, token_ids in zip(texts, offsets, expected_ids)
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoding_matches_reference_tokenizer_on_edge_case_rows(
    spark, tmp_path, name, by_word
):
    texts = [*EDGE_CASE_TEXTS, "it's a<|endoftext|>b <|ENDOFTEXT|> 's ́e 12.5% ΑΣ Σ"]
    rows = [*enumerate(texts, start=-2), (50, "twice"), (50, "twice"), (None, "no id")]
    path = str(tmp_path / "tokens")
    docs = with_conflicting_columns(create_docs_df(spark, reversed(rows)))
    write_tokens(docs, path, queries.tokenizer_file(name), 1, by_word)
    stored_rows = read_tokens(spark, path).orderBy("start").collect()
    expected = reference_token_ids(name, [text for _, text in rows])
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.token_ids for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )


def test_encoding_by_word_matches_reference_tokenizer_on_random_texts():
    rng = random.Random(0)
    rare_symbols = [
        *map(chr, range(0x180)),
        *"\u0301\u030c\u0338\u2028Σ語😀",
        "<|endoftext|>",
    ]
    common_symbols = [*"aeJsÉßÿ.,'<= 1", "'re", "the", "\u0301"] * 25
    texts = [
        "".join(rng.choices(rare_symbols + common_symbols, k=n % 14))
        for n in range(30_000)
    ]
    encoder = TokenEncoder(
        queries.tokenizer_file(queries.WORD_TOKENIZER).read_text(), by_word=True
    )
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [[*ids[start:stop].tolist(), 1] for start, stop in pairwise(offsets)]
    assert actual == reference_token_ids(queries.WORD_TOKENIZER, texts)


def test_orc_stripes_support_data_skipping_with_indexes_and_bloom_filters(
    spark, tmp_path
):
    docs = create_docs_df(
        spark, ((2 * index, generate_text(40, index)) for index in range(5000))
    )
    write_tokens_by_word(
        docs, tmp_path / "tokens", layout=OrcLayout(n_shards=1, stripe_bytes=2**16)
    )
    (orc_path,) = (tmp_path / "tokens").glob("*.orc")
    orc_file = orc.ORCFile(orc_path)
    assert orc_file.nstripes > 2 and orc_file.file_version == "0.12"
    assert orc_file.read(["doc_id"])[0].to_pylist() == list(range(0, 10_000, 2))

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(orc_path)).where(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4400) <= 1000
    assert count_scanned_rows(4401) == 0
    lookup_df = read_tokens(spark, str(tmp_path / "tokens")).where("doc_id = 4400")
    assert "EqualTo(doc_id,4400)" in get_physical_plan(lookup_df)


def test_reads_empty_store_and_rejects_incomplete_store(spark, tmp_path):
    write_tokens_by_word(create_docs_from_texts(spark, []), tmp_path / "tokens")
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(MissingStoreError):
        read_tokens(spark, str(tmp_path))


def test_point_lookup_avoids_aggregate_and_window(spark, tmp_path):
    path = f"{tmp_path}/tokens"
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    docs = spark.range(100).selectExpr("id AS doc_id", "'one two' AS text")
    write_tokens(docs, path, tokenizer_path, end_id=1, layout=OrcLayout(n_shards=4))
    lookup_df = read_tokens(spark, path).where("doc_id = 90")
    plan = get_physical_plan(lookup_df)
    assert "Aggregate" not in plan and "Window" not in plan
    assert [(row.start, row.n_tokens) for row in lookup_df.collect()] == [(270, 3)]
