import hashlib
import os
import random
import struct
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfield.llm.bpe import (
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_tokenizer,
    build_stream_decoder,
)
from tallyfield.llm.transducers import StreamEncoder, compute_required_lookahead
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

WORD_ENDS, BYTE_LEVEL = FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Fragments that exercise every rule: contractions, special tokens, combining marks, jamo and Unicode 16 letters.
FRAGMENTS = [
    *"ab'sS !.1\n\t\xa0\x1cé😀Σİ한\u0301\u0323\u1100\u1161\u11a8\ua7cb\U00010d50\U000323b0\u2028",
    *(
        "th",
        "ing",
        "re",
        "ll",
        "J̌",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "\r\n",
    ),
]


@cache
def both(file: str) -> tuple[dict, Tokenizer]:
    return load_tokenizer(file), Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file)
    )


def assert_streaming_matches_reference(file: str, text: str, chunk_size: int) -> None:
    tokenizer, reference = both(file)
    encoder = StreamEncoder(tokenizer)
    packed_ids = (
        b"".join(
            encoder.feed(text[i : i + chunk_size])
            for i in range(0, len(text), chunk_size)
        )
        + encoder.finish()
    )
    assert (
        np.frombuffer(packed_ids, "<u4").tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("file", FILES)
def test_edge_case_encoding_matches_reference_across_chunk_sizes(file):
    rng = random.Random(1)
    for _ in range(400):
        text = "".join(
            rng.choices(
                rng.sample(FRAGMENTS, rng.randint(1, 7)), k=rng.choice([4, 300, 1200])
            )
        )
        assert_streaming_matches_reference(file, text, rng.choice([1, 7, 300, 5000]))


@settings(max_examples=200, deadline=None, database=None)
@given(st.sampled_from(FILES), st.text(), st.integers(1, 9))
def test_arbitrary_text_encoding_matches_reference(file, text, chunk_size):
    assert_streaming_matches_reference(file, text, chunk_size)


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("run", ["internationalisation", "a", "!?", " ", "7", "한"])
def test_encoder_buffer_stays_bounded_for_long_words(file, run):
    encoder = StreamEncoder(both(file)[0])
    for _ in range(200):
        encoder.feed(run * 50)
        assert encoder.held() < 1000


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert compute_required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    assert compute_required_lookahead([]) == 0
    with pytest.raises(ValueError, match="comes after"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


def test_decoder_buffers_incomplete_utf8_sequences():
    tokenizer, reference = both(BYTE_LEVEL)
    decoder, ids = build_stream_decoder(tokenizer), reference.encode("😀").ids
    assert [decoder.feed(np.array([token_id])) for token_id in ids] == [""] * (
        len(ids) - 1
    ) + ["😀"]
    rng = random.Random(2)
    for _ in range(200):
        ids = rng.choices(range(300), k=12)
        assert "".join(
            decoder.feed(np.array([token_id])) for token_id in ids
        ) + decoder.finish() == reference.decode(ids, False)


@pytest.mark.parametrize("file", FILES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, file):
    tokenizer, reference = both(file)
    encoded = [
        (row[0], reference.encode(row[1] or "", add_special_tokens=False).ids)
        for row in make_edge_case_documents()
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    two_step_df = decode_tokens(encode_texts(documents, tokenizer), tokenizer)
    single_step_df = encode_and_decode(documents, tokenizer)
    for result in (two_step_df, single_step_df):
        assert_same_rows(result.select("doc_id", "token_ids", "decoded"), expected)
    checksums = [
        (hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),)
        for _, ids in encoded
    ]
    assert_same_rows(single_step_df.select("ids_sha256"), checksums)
    assert_extra_columns_preserved(single_step_df, {"token_ids"})


def test_duplicate_texts_within_a_partition_get_correct_tokens(spark):
    tokenizer, reference = both(WORD_ENDS)
    texts = [
        "one text",
        "one text",
        "another",
        "one text",
        None,
        "",
        "another",
        "another",
    ]
    documents = make_documents_df(
        spark, [document(n, text) for n, text in enumerate(texts)]
    ).coalesce(1)
    expected = [
        (n, reference.encode(text or "", add_special_tokens=False).ids)
        for n, text in enumerate(texts)
    ]
    for encode in (encode_texts, encode_and_decode):
        assert_same_rows(
            encode(documents, tokenizer).select("doc_id", "token_ids"), expected
        )


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    tokenizer, reference = both(WORD_ENDS)
    rows = [([None, -1, *reference.encode("Café au lait").ids, 10**6],), (None,), ([],)]
    decoded = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer, readable=True
    )
    assert_same_rows(decoded.select("decoded"), [("café au lait ",), ("",), ("",)])
