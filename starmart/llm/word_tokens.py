"""Fast encoding with tokenizers that drop white space and never join words."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np

WORD_BPE = "word_bpe_49k.json"
HELD_WORDS = 900_000

_LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = re.compile(f"([{re.escape(_MARKS)}]*)([{_LATIN}]*)([{re.escape(_MARKS)}]*)")
# A comma or full stop after a letter and before a space is a token of its own.
_WORD_END = re.compile(f"([,.])(?=[ \n])(?<=[{_LATIN}][,.])")


def tokenizer_file(folder: str | None = None, name: str = WORD_BPE) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Remembered(dict):
    """A dictionary that works out missing values, and starts anew when it holds too many."""

    def __init__(self, work_out, most: int):
        super().__init__()
        self.work_out, self.most = work_out, most

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


class WordTokenizer:
    """Token ids of whole texts, equal to those of the tokenizers library on the same file.

    The ids of a text are those of its words in a row, so each distinct word is
    encoded once and remembered. Plain Latin words skip the library's general
    normalisation; its model then encodes their letters and marks. Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.shown = str.maketrans({c: shown(c)[0][0] for c in _LATIN + _MARKS})
        self.model = self.tokenizer.model
        self.words = _Remembered(self._word, HELD_WORDS)

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            return array("I", [t.id for p in plain.groups() if p for t in self.model.tokenize(p.translate(self.shown))]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        if _is_latin(text):
            text = _WORD_END.sub(r" \1", text.lower())
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))), np.uint32)


def _is_latin(text: str) -> bool:
    """Whether all characters are below 256, where lower case never depends on a letter's neighbours."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and worker process, so that tasks share what it remembers."""
    return WordTokenizer(path)
