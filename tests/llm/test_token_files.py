"""Tests for Huffman code optimality and lossless token file round trips."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from applytics.llm import text_encoder, token_files
from applytics.llm.huffman import CanonicalCode, compute_code_lengths
from applytics.llm.text_encoder import TextEncoder
from applytics.llm.token_files import read_token_range, read_tokens, write_tokens
from tests.llm.corpora import (
    make_corpus_df,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
)
from tests.support import collect_sorted_tuples


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(1, 40).map(lambda n: n**3), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    valid_codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert lengths @ counts == min(np.dot(code, counts) for code in valid_codes)


def test_codewords_are_ordered_by_length_then_id():
    bits, checkpoints = CanonicalCode(np.array([3, 0, 1, 3, 2])).encode(
        np.array([2, 4, 0, 3]), block_tokens=2
    )
    assert (bits, list(checkpoints)) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


@pytest.mark.parametrize("max_bits", [6, 24])
def test_blocks_decode_independently(max_bits):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids = np.random.default_rng(0).integers(0, 40, 1000)
    bits, checkpoints = code.encode(ids, 64)
    assert list(code.decode(bits, checkpoints, 64, 1000)) == list(ids)
    assert list(code.decode(bits, checkpoints[7:8], 64, 64)) == list(ids[448:512])


def test_per_word_encoding_matches_tokenizer():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    rng = random.Random(7)
    fragments = [
        *"aJIsÉΣ雾1'.,!^   \n\t\xa0\N{COMBINING CARON}",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    ids, n_ids = TextEncoder(tokenizer.to_str(), np.dtype("u2")).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        list(text_ids) for text_ids in np.split(ids, np.cumsum(n_ids)[:-1])
    ] == expected


def test_shared_encoder_reuses_word_cache_across_tasks(monkeypatch):
    encoder_args = Tokenizer.from_file(
        get_vocabulary_path("word_bpe_49k.json")
    ).to_str(), np.dtype("u2")
    texts = pa.array([generate_text(300, 300)])
    ids, _ = text_encoder.shared_encoder(*encoder_args).encode(texts)
    monkeypatch.setattr(
        TextEncoder,
        "_encode_text",
        lambda *_: pytest.fail("the tokenizer was asked again"),
    )
    assert (
        list(text_encoder.shared_encoder(*encoder_args).encode(texts)[0])
        == list(ids)
        != []
    )


@pytest.mark.parametrize("n_hashes", [3, 2**63])
def test_encoding_matches_tokenizer_with_full_cache_and_hash_collisions(
    monkeypatch, n_hashes
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    original_hash_fn = text_encoder._hashes
    monkeypatch.setattr(text_encoder, "CACHE_BYTES", 1000)
    monkeypatch.setattr(
        text_encoder,
        "_hashes",
        lambda words: original_hash_fn(words) % np.uint64(n_hashes),
    )
    encoder = TextEncoder(tokenizer.to_str(), np.dtype("u2"))
    for text in [
        "",
        *(f"The the {generate_text(n, n)} " for n in range(100, 120)),
        " ",
    ]:
        assert (
            list(encoder.encode(pa.array([text]))[0])
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order_and_match_tokenizer(
    spark, tmp_path, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(token_files, "FRAME_TEXT_BYTES", 3000)
    monkeypatch.setattr(text_encoder, "CACHE_BYTES", 20_000)
    edge_case_text = (
        "It's  e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ 1,5\x1c<|endoftext|>x ^ 2^ a\xa0b\x85c"
    )
    rows = [
        *make_edge_case_rows(edge_case_text),
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(160, 10, -1)),
    ]
    write_tokens(
        make_corpus_df(spark, rows),
        str(tmp_path),
        get_vocabulary_path(name),
        end_id=2,
        max_bits=14,
        block_tokens=16,
    )

    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    token_stream = []
    stored_rows = collect_sorted_tuples(
        read_tokens(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    expected = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    assert sort_tuples(
        (doc_id, ids) for _, doc_id, _, ids in stored_rows
    ) == sort_tuples(expected)
    assert [row[1] for row in stored_rows] == [
        doc_id for doc_id, _ in sort_tuples(rows)
    ]
    for start, _, n_tokens, ids in stored_rows:
        assert (start, n_tokens) == (len(token_stream), len(ids))
        token_stream += ids
    for start, stop in (
        (5, 6),
        (len(token_stream) - 9000, len(token_stream) + 9),
        (7, 7),
    ):
        chunks = collect_sorted_tuples(
            read_token_range(spark, str(tmp_path), start, stop)
        )
        assert [token for _, ids in chunks for token in ids] == token_stream[start:stop]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_minimal_input_writes_valid_files_and_overwrite_is_rejected(
    spark, tmp_path, rows
):
    write_args = (
        make_corpus_df(spark, rows),
        str(tmp_path),
        get_vocabulary_path("word_bpe_49k.json"),
        70_000,
    )
    write_tokens(*write_args)
    assert collect_sorted_tuples(read_tokens(spark, str(tmp_path))) == [
        (1, 0, 1, [70_000])
    ] * len(rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(*write_args)
