"""Streaming BPE encoder and decoder that process chunks of any size in constant memory.

Token ids are serialised as little-endian unsigned 32-bit integers.
"""

import codecs
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

from tallyfield.llm.text_rules import SPLIT_LOOKAHEAD, TextRules

# Characters with the Unicode White_Space property. A transition from non-whitespace to whitespace always ends a word.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UP_TO_LAST_WORD_END = re.compile(
    f"(?:.*[^{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}]))?", re.DOTALL
)
# Hangul vowels and final consonants, which compose with the preceding character despite not being combining marks.
_JOINING_JAMO = range(0x1160, 0x1200)
_MAX_BUFFER_LENGTH = 256
_MAX_CACHE_KEY_LENGTH = 48
_MAX_CACHE_ENTRIES = 340_000


def compute_required_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return how many bytes of a word must follow a token before further input can no longer change it.

    The effect of unseen bytes propagates left one token at a time, and only through merges of increasing rank (Berglund
    and van der Merwe, 2023). ``lookahead`` records how far before the unseen bytes each token can start while being the
    first unstable token. The bound requires every merge to follow the merges that produce its inputs; any other order
    raises ValueError.
    """
    lookahead: dict[str, int] = {}
    merge_inputs: set[str] = set()
    for left, right in merges:
        merge_inputs.update((left, right))
        if left + right in merge_inputs:
            raise ValueError(
                f"The merge that makes {left + right!r} comes after one that uses it."
            )
        lookahead[left] = max(
            lookahead.get(left, 0), lookahead.get(right, 0) + len(left)
        )
        lookahead[left + right] = max(lookahead.get(left + right, 0), lookahead[left])
    return max(lookahead.values(), default=0)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _BoundedCache(dict):
    """Size-limited cache that memoises a function for short strings."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute

    def __missing__(self, text: str) -> bytes:
        result = self._compute(text)
        if len(text) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                # Frequent words tend to be cached early, so evict the newer half.
                for _ in range(_MAX_CACHE_ENTRIES // 2):
                    self.popitem()
            self[text] = result
        return result


class WordMerger:
    """Applies BPE merges one word at a time, buffering at most twice the lookahead plus the longest token."""

    def __init__(self, model: Mapping):
        self._ranks = model["ranks"]
        self._merged_ids = model["merged_ids"]
        self._lengths = model["lengths"]
        self._inner_ids = model["inner_ids"]
        self._final_ids = model["final_ids"]
        self._lookahead = model["lookahead"]
        self._window = 2 * self._lookahead + max(self._lengths.values())
        self.held = b""

    def _merge(self, symbols: bytes, ends_word: bool) -> list[int]:
        """Tokenise at most one window of bytes, applying merges in rank order and left to right within a rank."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged_ids)
        tokens = [*map(self._inner_ids.__getitem__, symbols), None]
        if ends_word:
            tokens[-2] = self._final_ids[symbols[-1]]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while (rank := min(ranks)) < no_merge_rank:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            merged = tokens[index] = self._merged_ids[rank]
            ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
        return tokens[:-1]

    def feed(self, symbols: bytes) -> bytes:
        """Consume more bytes of the current word and return the tokens that have become stable."""
        symbols = self.held + symbols
        start = 0
        stable = []
        while len(symbols) - start > self._window:
            stable_end = start + self._window - self._lookahead
            for token in self._merge(symbols[start : start + self._window], False):
                if start + self._lengths[token] > stable_end:
                    break
                stable.append(token)
                start += self._lengths[token]
        self.held = symbols[start:]
        return _pack_ids(stable) if stable else b""

    def finish(self, symbols: bytes) -> bytes:
        """Consume the final bytes of the current word and return all of its remaining tokens."""
        stable, remaining, self.held = self.feed(symbols), self.held, b""
        return stable + _pack_ids(self._merge(remaining, True))


class StreamEncoder:
    """Incrementally encodes one text at a time. Chunk boundaries do not affect the tokens.

    Buffering is bounded, except for a run of combining marks, which Unicode normalisation must process as a whole.
    """

    def __init__(self, model: Mapping):
        self._rules = TextRules(model["text_rules"])
        self._special_ids = model["special_ids"]
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._longest_special = max(map(len, longest_first), default=1)
        self._merger = WordMerger(model)
        self._whole_words = _BoundedCache(
            lambda word: self._merger.finish(word.encode())
        )
        self._raw = self._normal = ""

    def held(self) -> int:
        """Return the number of buffered characters and bytes."""
        return len(self._raw) + len(self._normal) + len(self._merger.held)

    def feed(self, text: str) -> bytes:
        """Consume the next chunk of the current text and return the tokens that have become stable."""
        raw = self._raw + text
        word_end = _UP_TO_LAST_WORD_END.match(raw).end()
        tokens = self._advance(raw[:word_end], True) if word_end else b""
        raw = raw[word_end:]
        if len(raw) > _MAX_BUFFER_LENGTH:
            split_pos = self._safe_cut(raw)
            tokens = tokens + self._advance(raw[:split_pos], False)
            raw = raw[split_pos:]
        self._raw = raw
        return tokens

    def finish(self) -> bytes:
        """End the current text and return its remaining tokens."""
        remaining, self._raw = self._raw, ""
        return self._advance(remaining, True)

    def _safe_cut(self, raw: str) -> int:
        """Return the last split position outside any full or partial special token or composable character sequence."""
        pos = max(len(raw) - self._longest_special, 0)
        while pos and (
            unicodedata.category(raw[pos])[0] == "M" or ord(raw[pos]) in _JOINING_JAMO
        ):
            pos -= 1
        return next(
            (
                match.start()
                for match in self._specials.finditer(raw)
                if match.start() < pos < match.end()
            ),
            pos,
        )

    def _advance(self, raw: str, ends_word: bool) -> bytes:
        *segments, tail = self._specials.split(raw)
        tokens = [
            self._plain(plain, True) + _pack_ids([self._special_ids[special]])
            for plain, special in zip(segments[::2], segments[1::2])
        ]
        return b"".join([*tokens, self._plain(tail, ends_word)])

    def _plain(self, text: str, ends_word: bool) -> bytes:
        words = self._rules.words(self._normal + self._rules.normalise(text))
        pending = ""
        while words and not ends_word and len(pending) < SPLIT_LOOKAHEAD:
            pending = words.pop() + pending
        tokens = (
            [self._merger.finish(words.pop(0).encode())]
            if words and self._merger.held
            else []
        )
        tokens += map(self._whole_words.__getitem__, words)
        # Feed the prefix of a long, possibly incomplete word to the merger. Its tail is re-split with the next chunk.
        prefix_length = max(len(pending) - 2 * SPLIT_LOOKAHEAD, 0)
        self._normal = pending[prefix_length:]
        return b"".join(tokens) + self._merger.feed(pending[:prefix_length].encode())


class StreamDecoder:
    """Incrementally decodes token id sequences, tracking only an incomplete character and whether output has started.

    ``vocab`` holds the bytes of each token id. Null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD.
    """

    def __init__(self, vocab: list[bytes], separator: bytes = b""):
        self._spellings = pa.array(
            [token and separator + token for token in vocab], pa.binary()
        )
        self._separator = self._unwanted = separator
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the fully decoded characters."""
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        if not token_bytes.total_values_length:
            return ""
        data = token_bytes.buffers()[2][
            len(self._unwanted) : token_bytes.total_values_length
        ]
        self._unwanted = b""
        return self._characters.decode(data.to_pybytes())

    def finish(self) -> str:
        """End the current text, replacing an incomplete trailing character with U+FFFD."""
        self._unwanted = self._separator
        return self._characters.decode(b"", final=True)
