"""Text normalisation and BPE pre-tokenization rules, as defined by a tokenizer file."""

import json
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial

import regex
from tokenizers import Tokenizer

# Default word pattern for byte-level tokenizers that do not define their own.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Word pattern for tokenizers that use an end-of-word marker and drop whitespace.
SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# With either pattern, a match is final once this many characters follow it.
SPLIT_LOOKAHEAD = 3


def _get_steps(component: Mapping | None, sequence_key: str) -> list[Mapping]:
    return component.get(sequence_key, [component]) if component else []


def _word_pattern(pre_tokenizer: Mapping | None) -> str:
    match _get_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == SPACELESS_WORD_PATTERN
        ):
            return SPACELESS_WORD_PATTERN
    raise ValueError(
        f"The lookahead of this pre-tokenizer is not known: {pre_tokenizer}"
    )


def _build_normaliser_step(
    index: int, step: Mapping, pattern: str
) -> Callable[[str], str]:
    """Build a normaliser step for text already in NFC. Whitespace that ``pattern`` drops is left unchanged."""
    match step:
        case {"type": "NFC"} if index == 0:
            return str
        case {"type": "Lowercase"}:
            # Tokenizers lower-case each character independently, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return (
                str
                if pattern == SPACELESS_WORD_PATTERN
                else partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
            )
    raise ValueError(f"This normaliser is not supported: {step}")


def _has_only_known_characters(text: str) -> bool:
    return text.isascii() or " ".join(text.splitlines()).isprintable()


class TextRules:
    """The normaliser and pre-tokenizer pattern of a tokenizer file.

    Unicode versions differ on whether a new character is a letter and on its lower-case mapping. Text that may contain
    such a character, or that needs NFC normalisation, therefore falls back to the slower tokenizers library.
    """

    def __init__(self, config: Mapping):
        pattern = _word_pattern(config["pre_tokenizer"])
        self._rewrites = [
            _build_normaliser_step(*step, pattern)
            for step in enumerate(_get_steps(config["normalizer"], "normalizers"))
        ]
        self._pattern = regex.compile(pattern)
        self._library = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )

    def normalise(self, text: str) -> str:
        """Apply the tokenizer's normalisation steps to ``text``."""
        if self._rewrites and not (
            _has_only_known_characters(text) and unicodedata.is_normalized("NFC", text)
        ):
            return self._library.normalizer.normalize_str(text)
        for rewrite in self._rewrites:
            text = rewrite(text)
        return text

    def words(self, normalised: str) -> list[str]:
        """Split normalised text into words."""
        if _has_only_known_characters(normalised):
            return self._pattern.findall(normalised, concurrent=False)
        return [
            normalised[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]
