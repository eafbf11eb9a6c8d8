"""Pre-tokenization for byte-level BPE: special token matching, normalisation and word splitting."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from nextclose.llm import batches
from nextclose.llm.chunks import Encoder

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100, U+0101, ...
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)
_SYMBOLS = pa.array(list(BYTE_SYMBOLS))
_SYMBOL_BYTES = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# A "plain" word is Latin-1 with at most one leading space or newline. It is already in NFC form,
# and its letter and digit classes and lowercase mappings are the same in every Unicode version.
_PLAIN_WORD_PATTERN = r"\A[ \n]?[!-~\xa1-\xff]+\z"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def symbol_bytes(token: str) -> bytes:
    """Decode a byte-level token to bytes, falling back to UTF-8 if any character is unmapped."""
    try:
        return bytes(map(_SYMBOL_BYTES.__getitem__, token))
    except KeyError:
        return token.encode()


def to_byte_symbols(words: pa.Array) -> pa.Array:
    """Convert each word to its byte-level vocabulary form, with one symbol per UTF-8 byte."""
    symbols = _SYMBOLS.take(batches.get_utf8_bytes(words))
    return pc.binary_join(
        batches.to_list_array(batches.get_offsets(words), symbols), ""
    )


def _steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers") or stage.get("pretokenizers") or [stage]
        if stage
        else []
    )


class WordSplitter:
    """Splits texts into words (pre-tokens), within which BPE merges are applied.

    Delegates to the ``tokenizers`` normaliser and pre-tokenizer, whose Unicode tables differ from
    Python's. If they only lowercase and apply a regex, plain words bypass them via a fast path.
    """

    def __init__(self, spec: dict, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._plain_pattern = None
        match _steps(spec["pre_tokenizer"]):
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"add_prefix_space": False, "use_regex": False},
            ] if _steps(
                spec["normalizer"]
            ) == _LOWERCASE_NORMALIZERS and not regex.match(
                pattern, " "
            ):
                self._plain_pattern = regex.compile(f"(?:{pattern})| ")

    @staticmethod
    def supports(spec: dict) -> bool:
        """Return whether the tokenizer is byte-level BPE and matches special tokens verbatim."""
        model = spec["model"]
        steps = _steps(spec["pre_tokenizer"])
        options = [
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(spec["normalizer"]),
        ]
        return (
            model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and [step["type"] for step in steps[-1:]] == ["ByteLevel"]
            and not any(
                token[option] for token in spec["added_tokens"] for option in options
            )
        )

    def encoder(self, encode_words: Encoder) -> Encoder:
        """Build a text encoder from a word-level encoder."""

        def encode(texts: pa.Array) -> pa.ListArray:
            is_plain = self._are_plain(texts)
            plain_ids = (
                self._encode_plain(texts.filter(is_plain), encode_words)
                if is_plain.any()
                else None
            )
            if plain_ids is None:
                return self._encode_any(texts, encode_words)
            ids = pa.concat_arrays(
                [self._encode_any(texts.filter(~is_plain), encode_words), plain_ids]
            )
            return ids.take(np.argsort(np.argsort(is_plain, stable=True), stable=True))

        return encode

    def _are_plain(self, texts: pa.Array) -> np.ndarray:
        if self._plain_pattern is None:
            return np.zeros(len(texts), bool)
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN)
        for special_token in self._special_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(texts, special_token))
        return np.asarray(is_plain)

    def _encode_plain(
        self, texts: pa.Array, encode_words: Encoder
    ) -> pa.ListArray | None:
        """Encode plain words by joining them with spaces and splitting in a single regex pass.

        Returns None if the tokenizer's pattern matches any delimiting space as part of a word.
        """
        joined = " ".join(
            ["", *batches.python_strings(pc.ascii_ltrim_whitespace(texts)), ""]
        )
        matches = pa.array(self._plain_pattern.findall(joined.lower()), pa.string())
        is_delimiter = np.asarray(pc.equal(matches, " "))
        if is_delimiter.sum() <= len(texts):
            return None
        words = matches.filter(~is_delimiter).dictionary_encode()
        offsets = np.flatnonzero(is_delimiter) - np.arange(len(texts) + 1)
        return batches.concatenate_segments(
            offsets, encode_words(words.dictionary).take(words.indices)
        )

    def _encode_any(self, texts: pa.Array, encode_words: Encoder) -> pa.ListArray:
        """Split each text individually, then encode each distinct word once."""
        split_texts = list(map(self._split, batches.python_strings(texts)))
        word_index = {
            token_id: i for i, token_id in enumerate(self._special_ids.values())
        }
        special_ids = pa.array(
            [[token_id] for token_id in word_index], pa.list_(pa.int32())
        )
        codes = [
            word_index.setdefault(word, len(word_index))
            for word in chain.from_iterable(split_texts)
        ]
        words = pa.array(list(word_index)[len(special_ids) :], pa.string())
        ids = pa.concat_arrays([special_ids, encode_words(words)]).take(
            np.array(codes, np.int64)
        )
        return batches.concatenate_segments(
            batches.lengths_to_offsets(list(map(len, split_texts))), ids
        )

    def _split(self, text: str) -> list[str | int]:
        """Split a text into an ordered list of words, replacing special tokens with their ids."""
        words: list[str | int] = []
        for part in filter(None, self._special.split(text)):
            if part in self._special_ids:
                words.append(self._special_ids[part])
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
            words += (symbol_bytes(word).decode() for word, _ in pre_tokens if word)
        return words
