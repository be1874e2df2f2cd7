"""Load a ``tokenizers`` file and expose pre-tokenization and subword encoding as separate steps."""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from loanlab.llm.terms import EncodedTerms

CACHED_PRE_TOKENS = 2**18

# Config of a word-level vocabulary, which lowercases text and drops whitespace. With this config no pre-token spans
# two words, and a plain word splits into its lowercased letters and its trailing punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# All ASCII punctuation except "<", which starts an added token.
_PUNCTUATION = r"!-/:;=-@\[-`{-~"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"

# A byte-level model maps each visible Latin-1 byte to itself, and the other bytes to code points starting at 256.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = "".join(
    chr(256 + _INVISIBLE_BYTES.index(b) if b in _INVISIBLE_BYTES else b)
    for b in range(256)
)

# Prefix that keeps added tokens from colliding with regular pre-tokens.
_ADDED_TOKEN_MARKER = " \t"


class PieceTokenizer:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The file is read at construction and its contents are pickled with the object, so executors do not need a copy.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ) or (
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        ):
            raise ValueError(
                f"{path}: only added tokens that match literally are supported"
            )
        self._added_ids = {
            _ADDED_TOKEN_MARKER + token["content"]: token["id"]
            for token in added_tokens
        }
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_level = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+>", content) for content in longest_first)
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(PieceTokenizer, name)
        }

    def pre_tokens(self, texts: pa.Array) -> EncodedTerms:
        """Pre-tokenize each text. With a word-level vocabulary, each distinct word is split only once."""
        if not self._word_level:
            return EncodedTerms.of(self._split_each(texts))
        words = EncodedTerms.of(pc.ascii_split_whitespace(texts.cast(pa.string())))
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        splits = [
            _split_plain(words.distinct.filter(is_plain)),
            self._split_each(words.distinct.filter(~is_plain)),
        ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        word_terms = EncodedTerms.of(pa.concat_arrays(splits).take(indices))
        return EncodedTerms(
            word_terms.distinct, *words.substitute(word_terms.offsets, word_terms.codes)
        )

    def pieces(self, pre_token: str) -> list[int]:
        """Return the token IDs for a single pre-token."""
        if pre_token in self._added_ids:
            return [self._added_ids[pre_token]]
        if self._word_level:
            pre_token, _ = codecs.charmap_decode(
                pre_token.encode(), "strict", _BYTE_LETTERS
            )
        return [token.id for token in self._model.tokenize(pre_token)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        terms = self.pre_tokens(texts)
        packed = list(map(self._packed_pieces, terms.distinct.to_pylist()))
        return terms.substitute(
            np.cumsum([0, *map(len, packed)]) // 4,
            np.frombuffer(b"".join(packed), np.uint32),
        )

    def _split_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._split, texts.to_pylist()), pa.list_(pa.string()))

    def _split(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        splitter = self._splitter
        pre_tokens = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            if index % 2:
                pre_tokens.append(_ADDED_TOKEN_MARKER + segment)
            elif segment:
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                pre_tokens += (
                    [term for term, _ in splitter.pre_tokenize_str(normalized)]
                    if splitter
                    else [normalized]
                )
        return pre_tokens

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)

    @cached_property
    def _splitter(self) -> tokenizers.pre_tokenizers.PreTokenizer | None:
        return (
            self._library.pre_tokenizer[0]
            if self._word_level
            else self._library.pre_tokenizer
        )

    @cached_property
    def _model(self) -> tokenizers.models.Model:
        return self._library.model

    @cached_property
    def _packed_pieces(self) -> Callable[[str], bytes]:
        return lru_cache(CACHED_PRE_TOKENS)(
            lambda pre_token: array("I", self.pieces(pre_token)).tobytes()
        )


def _split_plain(words: pa.Array) -> pa.ListArray:
    """Lowercase each word and split off any trailing punctuation."""
    return pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(words), f"[{_PUNCTUATION}]+$", r" \0"),
        " ",
    )
