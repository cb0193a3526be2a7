"""Token ids of whole texts from a public tokenizer file, with a memo of words.

For tokenizers that drop white space and split letters from punctuation, a text's
ids are the ids of its words in a row, so each distinct word is tokenized once
per worker. Whether a tokenizer is of that kind is tried out when it is loaded;
others encode whole texts.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np

DEFAULT_FILE = "word_bpe_49k.json"
#: Words remembered by a worker before it starts afresh.
MEMO_WORDS = 200_000
_TRAILING = ".,!*#$%&?;:"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Encoder(dict):
    """Maps words to their ids as little-endian bytes, filled as words turn up."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.cores: dict[str, bytes] = {}
        probe = "Some WORDS, été\nnaïve!! it's 12 of..."
        self.by_word = "</w>" in definition and self._whole(probe) == b"".join(
            self._word(w) for w in probe.replace("\n", " ").split(" "))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _core(self, word: str) -> bytes:
        """Ids of a word of letters only, which the splitting pattern leaves in one piece."""
        found = self.cores.get(word)
        if found is None:
            symbols = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
            found = np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], dtype="<u4").tobytes()
            if len(self.cores) >= MEMO_WORDS:
                self.cores.clear()
            self.cores[word] = found
        return found

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        core = word.rstrip(_TRAILING)
        tail = word[len(core):]
        # Capital sigma is left to the tokenizer: its lower case depends on context in Python only.
        if core.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core):
            lower = core.lower()
            if lower.isalpha() and unicodedata.is_normalized("NFC", lower):
                return self._core(lower) + (self[tail] if tail else b"")
        return self._whole(word)

    def __missing__(self, word: str) -> bytes:
        found = self._word(word)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return np.zeros(0, dtype="<u4")
        if not self.by_word:
            return np.frombuffer(self._whole(text), dtype="<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), dtype="<u4")


_LOADED: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, made once per process."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Encoder(definition)
    return _LOADED[key]


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's JSON text, which tasks receive with their code."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return json.dumps(json.load(f), ensure_ascii=False)
