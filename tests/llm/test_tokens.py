"""Tests for token counts and BPE encoding/decoding against reference tokenizers on unsplit text."""

import hashlib
import json
from array import array

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries, segments
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyhouse.llm.segments import TokenizerFile, has_safe_boundaries, library_encoder
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    get_reference_token_ids,
    library_tokenizer,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import get_dataset_folder, get_executed_plan, make_df

TEXT_FRAGMENTS = [*"aS1'.,é \n\t  ́", "  ", "\n\n", "'s", "<|endoftext|>", "語"]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_counts_match_reference_on_edge_cases(spark, name):
    docs = make_edge_case_documents()
    counts_df = count_tokens(
        documents(spark, docs), TokenizerFile.read(name), batch_bytes=500
    )
    expected = [
        (doc_id, len(get_reference_token_ids(name, text)), "theirs")
        for doc_id, text in docs
    ]
    assert to_sorted_tuples(counts_df, "doc_id", "n_tokens", "row") == to_sorted_tuples(
        expected
    )


def test_counts_tokens_with_sentencepiece_model(spark):
    tokenizer_file = TokenizerFile.read("piece_bpe_32k.model")
    docs = make_edge_case_documents()
    model = SentencePieceProcessor(model_proto=tokenizer_file.content)
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in docs]
    assert to_sorted_tuples(
        count_tokens(documents(spark, docs), tokenizer_file), "doc_id", "n_tokens"
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
def test_no_token_spans_a_safe_boundary(name, texts):
    ids, offsets = library_encoder(TokenizerFile.read(name)).ids(
        pa.array(texts, pa.string())
    )
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]
    assert actual == [get_reference_token_ids(name, text) for text in texts]


def test_texts_are_not_split_when_tokenizer_has_no_safe_boundaries():
    tokenizer_config = json.loads(TokenizerFile.read(BYTE_TOKENIZER).content)
    assert has_safe_boundaries(tokenizer_config)
    assert has_safe_boundaries(json.loads(TokenizerFile.read(WORD_TOKENIZER).content))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert not has_safe_boundaries(tokenizer_config)

    content = json.dumps(tokenizer_config).encode()
    text = "one\ntwo\nthree"
    lengths = library_encoder(TokenizerFile(content, ".json")).lengths(pa.array([text]))
    assert lengths.tolist() == [len(Tokenizer.from_buffer(content).encode(text))]


def test_encoder_limits_batch_bytes_and_cache_size(monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 1000)
    batch_sizes = []

    def fake_encode(texts):
        batch_sizes.append(len("".join(texts).encode()))
        return pa.array([packed([7])] * len(texts), pa.large_binary())

    encoder = segments.SegmentEncoder(fake_encode, True, batch_bytes=2000)
    long_text = pa.array([" ".join(f"w{i}" for i in range(5000))])
    assert encoder.lengths(long_text).tolist() == [5000]
    assert len(batch_sizes) > 5 and max(batch_sizes) < 2020 and min(batch_sizes) > 1500
    first_pass_batches = len(batch_sizes)
    assert encoder.lengths(long_text).tolist() == [5000]
    assert len(batch_sizes) == 2 * first_pass_batches


def test_token_counts_query_counts_full_texts_without_shuffle(spark):
    counts_df = queries.token_counts(spark, get_dataset_folder("sf0.001"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            (n := len(get_reference_token_ids(BYTE_TOKENIZER, text))),
            n > 512,
        )
        for doc_id, text in load_sample_documents()
    ]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_merges_are_applied_by_rank_then_left_to_right():
    symbols = array("i", [-1, 0, 0, 0, -1, 0, 0, 1, -1, 0, 0, 0, 0, -1])
    bpe.MergeTable([(0, 1, 2), (0, 0, 3), (3, 3, 4)]).apply(symbols)
    assert [symbol for symbol in symbols if symbol >= 0] == [3, 0, 0, 2, 4]


def test_encoding_matches_reference_and_round_trips_edge_cases(spark):
    tokenizer_file = TokenizerFile.read(BYTE_TOKENIZER)
    docs = make_edge_case_documents()
    result_df = bpe.decode_ids(
        bpe.encode_texts(documents(spark, docs), tokenizer_file), tokenizer_file
    )
    expected = [
        (i, packed(get_reference_token_ids(BYTE_TOKENIZER, text)), text or "")
        for i, text in docs
    ]
    assert to_sorted_tuples(result_df, "doc_id", "ids", "decoded") == to_sorted_tuples(
        expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = np.random.default_rng(0)
    id_lists = [*rng.integers(0, 300, (200, 6)).tolist(), [50256, 70000, 15496], []]
    ids_df = make_df(
        spark, "n int, ids binary", [(-1, None), *enumerate(map(packed, id_lists))]
    )
    expected_texts = library_tokenizer(BYTE_TOKENIZER).decode_batch(
        id_lists, skip_special_tokens=False
    )
    result_df = bpe.decode_ids(ids_df, TokenizerFile.read(BYTE_TOKENIZER))
    assert to_sorted_tuples(result_df, "n", "decoded") == to_sorted_tuples(
        [(-1, ""), *enumerate(expected_texts)]
    )


def test_invalid_utf8_is_counted_as_replacement_character(spark):
    # Synthetic text that deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(docs_df, TokenizerFile.read(BYTE_TOKENIZER))
    assert to_sorted_tuples(counts_df, "n_tokens") == [
        (len(get_reference_token_ids(BYTE_TOKENIZER, "a�b")),)
    ]


def test_round_trip_query_encodes_once(spark):
    result_df = queries.bpe_round_trip(spark, get_dataset_folder("sf0.001"))
    expected = []
    for doc_id, text in load_sample_documents():
        ids = get_reference_token_ids(BYTE_TOKENIZER, text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert get_executed_plan(result_df).count("bpe_encode") == 1


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(documents(spark, []), TokenizerFile.read(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("byte_bpe_50k.tiktoken")
