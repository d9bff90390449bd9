import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_from_texts,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tidebook.errors import ConfigurationError
from tidebook.llm import queries
from tidebook.llm.character_map import CharacterMap
from tidebook.llm.piece_transducer import load_piece_model
from tidebook.llm.pieces import decode_pieces, encode_pieces
from tidebook.llm.word_cache import ID_LIST_TYPE, WordCache


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_query_matches_sentencepiece_and_round_trips(spark, sample_dir, library):
    texts = load_sample_texts(sample_dir)
    rows = queries.sentence_pieces(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["decoded"] for row in rows} == texts
    assert all(row["piece_ids"] == library.encode(texts[row["doc_id"]]) for row in rows)


def test_encoding_matches_sentencepiece_on_edge_case_and_random_texts(
    spark, model_file, library
):
    rng = random.Random(0)
    symbols = [*"   aaeet^▁\n.=-1éāΣ語😀𝔘\x00", "<s>", "<0x41>", " " * 15, "ing"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(symbols, k=n % 40)) for n in range(1500)),
    ]
    docs = with_conflicting_columns(create_docs_from_texts(spark, texts))
    rows = encode_pieces(docs, model_file).orderBy("doc_id").collect()
    assert [row.piece_ids for row in rows] == library.encode(
        [text or "" for text in texts]
    )
    assert [row.decoded for row in rows] == [
        library.decode(row.piece_ids) for row in rows
    ]
    assert [row.round_trips for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]
    assert_conflicting_columns_preserved(rows)


def test_unigram_model_with_whitespace_collapsing_matches_sentencepiece(
    spark, model_file, tmp_path
):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    rng = random.Random(0)
    for piece in proto.pieces:
        piece.score = -rng.uniform(3, 12)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [
        "",
        "   ",
        "  lead  and   trail ",
        "𝔘 fallback",
        *(generate_text(9, n) for n in range(20)),
    ]
    encoded_df = encode_pieces(
        create_docs_from_texts(spark, texts), tmp_path / "unigram.model"
    ).orderBy("doc_id")
    expected = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(
        texts
    )
    assert [row.piece_ids for row in encoded_df.collect()] == expected


def compile_charsmap(rule_name):
    proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    )
    return proto.normalizer_spec.precompiled_charsmap


def generate_normalization_inputs():
    rng = random.Random(0)
    combining_chars = "\u0301\u0308\u0323\u3099\uff9e\u1100\u1161\u11a8"
    symbols = f"   aeoAE^▁\n\t\x00\x01\xa0\u200b\u3000¨ﬁ①ｶかΣ語😀𝔘{combining_chars}"
    return ["".join(rng.choices(symbols, k=n % 30)) for n in range(1500)]


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_character_map_matches_sentencepiece_normalization(model_file, rules):
    proto = ModelProto.FromString(model_file.read_bytes())
    spec = proto.normalizer_spec
    spec.precompiled_charsmap = compile_charsmap(rules)
    spec.add_dummy_prefix = spec.escape_whitespaces = spec.remove_extra_whitespaces = (
        False
    )
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    normalize = CharacterMap(spec.precompiled_charsmap).rewrite
    unicode_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    for text in [unicode_chars, *generate_normalization_inputs()]:
        assert normalize(text) == processor.normalize(text)


@pytest.mark.parametrize("has_bytes", [True, False])
def test_model_with_character_map_matches_sentencepiece(
    spark, model_file, tmp_path, has_bytes
):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.precompiled_charsmap = compile_charsmap("nmt_nfkc")
    proto.normalizer_spec.remove_extra_whitespaces = True
    if not has_bytes:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    (tmp_path / "mapped.model").write_bytes(proto.SerializeToString())
    texts = [*filter(None, EDGE_CASE_TEXTS), *generate_normalization_inputs()]
    encoded_df = encode_pieces(
        create_docs_from_texts(spark, texts), tmp_path / "mapped.model"
    )
    rows = sorted(encoded_df.collect())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    assert [row.piece_ids for row in rows] == processor.encode(texts)
    assert [row.decoded for row in rows] == [
        processor.decode(row.piece_ids) for row in rows
    ]
    assert any(processor.unk_id() in row.piece_ids for row in rows) != has_bytes


def test_decode_handles_null_special_and_invalid_ids(spark, model_file, library):
    hello_ids = library.encode("Hello world")
    truncated_utf8_ids = [library.piece_to_id("<0xE2>"), library.piece_to_id("<0x82>")]
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -5, *hello_ids, 10**6],
        [*hello_ids, *truncated_utf8_ids],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "place int, piece_ids array<int>"
    )
    texts = [
        row.text
        for row in decode_pieces(encoded_df, model_file).orderBy("place").collect()
    ]
    assert texts == ["", "", "Hello world", "Hello world", library.decode(id_lists[-1])]


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(
    spark, model_file, library
):
    docs = spark.createDataFrame([(None, "again")] * 2, "doc_id long, text string")
    rows = encode_pieces(docs, model_file).collect()
    assert [row.piece_ids for row in rows] == [library.encode("again")] * 2
    assert encode_pieces(docs.limit(0), model_file).collect() == []


def test_rejects_unsupported_model_type(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.WORD
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ConfigurationError, match="a type besides BPE and unigram"):
        load_piece_model(tmp_path / "other.model")


def test_cache_eviction_does_not_change_results():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words], ID_LIST_TYPE)

    cache = WordCache(encode_as_bytes, max_bytes=1000)
    for seed in range(5):
        words = generate_text(50, seed).split()
        ids, offsets = cache.encode(pa.array(words), np.array([0, 50]))
        assert ids.tolist() == list("".join(words).encode())
        assert offsets.tolist() == [0, len(ids)]
