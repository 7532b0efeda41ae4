"""BPE encoding and decoding for DataFrames, matching the output of the tokenizers library.

The vocabulary is loaded once and broadcast; its size is determined by the tokenizer file. Each task streams its rows
through the transducers, so there is no shuffle. Rows are independent: duplicates produce the same output, regardless
of ids or other columns. Source mixing emits copies of a document consecutively, so the last encoding is cached.
"""

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tallyfield.functions.names import quoted
from tallyfield.llm.columns import apply_in_chunks, text_or_empty, flatten_struct
from tallyfield.llm.text_rules import TextRules
from tallyfield.llm.transducers import (
    StreamDecoder,
    StreamEncoder,
    compute_required_lookahead,
)
from tallyfield.operators.lookups import unique_column_name

# Number of text bytes or token ids fed to a transducer per call.
_CHUNK_SIZE = 1 << 15
# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> dict[str, int]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _check_supported(config: Mapping) -> None:
    if (
        config["model"]["type"] != "BPE"
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
    ):
        raise ValueError("Only byte-level BPE is supported.")
    if any(len(token["content"].split()) != 1 for token in config["added_tokens"]):
        raise ValueError("Added tokens must not hold white space.")
    TextRules(config)
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for token in config["added_tokens"]
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if token[option]
    ]
    if unsupported:
        raise ValueError(
            f"These tokenizer options are not supported: {', '.join(sorted(set(unsupported)))}."
        )


def load_tokenizer(path: str, base_dir: str | None = None) -> dict:
    """Load a byte-level BPE file in the tokenizers library format into a plain dict that executors can use.

    A relative ``path`` is resolved against ``base_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    config = json.loads(
        Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
    )
    _check_supported(config)
    vocab = config["model"]["vocab"]
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in config["model"]["merges"]
    ]
    return {
        "text_rules": {key: config[key] for key in ("normalizer", "pre_tokenizer")},
        "ids": vocab,
        "special_ids": {
            token["content"]: token["id"] for token in config["added_tokens"]
        },
        "inner_ids": {byte: vocab[symbol] for symbol, byte in _byte_alphabet().items()},
        "final_ids": {
            byte: vocab[symbol + word_suffix]
            for symbol, byte in _byte_alphabet().items()
        },
        "lengths": {token_id: len(token) for token, token_id in vocab.items()},
        "ranks": {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        "merged_ids": [vocab[left + right] for left, right in merges],
        "lookahead": compute_required_lookahead(merges),
        "word_end": word_suffix,
        "has_decoder": config["decoder"] is not None,
    }


def build_stream_decoder(tokenizer: Mapping, readable: bool = False) -> StreamDecoder:
    """Build a streaming decoder for the tokenizer.

    If the tokenizer defines a decoder or ``readable`` is set, it restores the text, replacing end-of-word suffixes
    with spaces. Otherwise it joins the raw vocabulary tokens with spaces, as the tokenizers library does.
    """
    restores_text = readable or tokenizer["has_decoder"]
    alphabet = _byte_alphabet()
    word_suffix = tokenizer["word_end"]

    def token_to_bytes(token: str) -> bytes:
        stem = token.removesuffix(word_suffix)
        return bytes(map(alphabet.__getitem__, stem)) + b" " * (stem != token)

    bytes_by_id = {
        token_id: token_to_bytes(token) if restores_text else token.encode()
        for token, token_id in tokenizer["ids"].items()
    }
    bytes_by_id |= {
        token_id: token.encode() for token, token_id in tokenizer["special_ids"].items()
    }
    return StreamDecoder(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        b"" if restores_text else b" ",
    )


def _encode(encoder: StreamEncoder, text: bytes) -> np.ndarray:
    chunks = (
        text[start : start + _CHUNK_SIZE] for start in range(0, len(text), _CHUNK_SIZE)
    )
    packed_ids = b"".join(
        map(encoder.feed, codecs.iterdecode(chunks, "utf-8", "replace"))
    )
    return np.frombuffer(packed_ids + encoder.finish(), "<i4")


def _decode(decoder: StreamDecoder, ids: np.ndarray) -> str:
    return (
        "".join(
            decoder.feed(ids[start : start + _CHUNK_SIZE])
            for start in range(0, len(ids), _CHUNK_SIZE)
        )
        + decoder.finish()
    )


def encode_texts(
    documents: DataFrame, tokenizer: Mapping, text: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column. Null or empty text yields an empty array.

    No special tokens are added, but any that appear in the text are encoded. There is no truncation or padding. Other
    columns pass through, an existing ``token_ids`` column is overwritten, and empty input produces empty output.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        encode = lru_cache(maxsize=1)(
            partial(_encode, StreamEncoder(broadcast_tokenizer.value))
        )
        for chunk in chunks:
            yield pa.array(
                [encode(text_bytes) for text_bytes in chunk.to_pylist()],
                pa.list_(pa.int32()),
            )

    return documents.withColumn(
        "token_ids",
        apply_in_chunks(
            encode_chunks, text_or_empty(text).cast("binary"), "array<int>"
        ),
    )


def decode_tokens(
    encoded_df: DataFrame,
    tokenizer: Mapping,
    token_ids_col: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add a ``decoded`` column using ``build_stream_decoder``. A null or empty id array yields an empty string."""
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        decoder = build_stream_decoder(broadcast_tokenizer.value, readable)
        for chunk in chunks:
            yield pa.array(
                [_decode(decoder, ids.values.drop_null().to_numpy()) for ids in chunk],
                pa.string(),
            )

    token_ids = coalesce(quoted(token_ids_col), array())
    return encoded_df.withColumn(
        "decoded", apply_in_chunks(decode_chunks, token_ids, "string")
    )


def encode_and_decode(
    documents: DataFrame, tokenizer: Mapping, text: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one pass, adding ``ids_sha256``, the packed ids' checksum."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    result_type = pa.struct(
        {
            "token_ids": pa.list_(pa.int32()),
            "ids_sha256": pa.string(),
            "decoded": pa.string(),
        }
    )

    def round_trip_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(broadcast_tokenizer.value)
        decoder = build_stream_decoder(broadcast_tokenizer.value)

        @lru_cache(maxsize=1)
        def round_trip(text_bytes: bytes) -> tuple[np.ndarray, str, str]:
            ids = _encode(encoder, text_bytes)
            return ids, hashlib.sha256(ids).hexdigest(), _decode(decoder, ids)

        for chunk in chunks:
            yield pa.array(
                [round_trip(text_bytes) for text_bytes in chunk.to_pylist()],
                result_type,
            )

    result_col = unique_column_name("round_trip", documents)
    result_struct = apply_in_chunks(
        round_trip_chunks,
        text_or_empty(text).cast("binary"),
        "token_ids array<int>, ids_sha256 string, decoded string",
    )
    return flatten_struct(documents.withColumn(result_col, result_struct), result_col)
