"""Token ids word by word, equal to what the ``tokenizers`` library gives for the whole text.

The vocabulary's normalizer, split pattern and merges never reach across white
space, so a text's ids are the ids of its words in turn.  Words repeat: each
Python worker keeps the ids of the words it has met, and only new words go
through normalization, the split pattern and the merges.
"""

from __future__ import annotations

import json
import os

import regex
from tokenizers import Tokenizer

#: Entries that one cache holds before it starts anew; bounds a worker's memory.
CACHE_WORDS = 500_000

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Cache(dict):
    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[key] = value
        return value


class WordIds:
    """Encodes texts to token ids, each id four little-endian bytes.

    For vocabularies whose pre-tokenizer keeps the matches of one pattern and
    writes them in byte letters.  Texts that spell out a special token are
    left to the library as a whole, as it takes those out first.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        self._tokenizer = Tokenizer.from_file(path)
        self._specials = [t["content"].encode() for t in settings["added_tokens"]]
        self._pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = _byte_letters()
        self._packed_id = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._parts = _Cache(self._part_ids)
        self._words = _Cache(self._word_ids)

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join(map(self._packed_id.__getitem__, ids))

    def _part_ids(self, part: str) -> bytes:
        written = part.encode().decode("latin-1").translate(self._letters)
        return self._packed([t.id for t in self._tokenizer.model.tokenize(written)])

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        plain = text.lower() if text.isascii() else self._tokenizer.normalizer.normalize_str(text)
        return b"".join(map(self._parts.__getitem__, self._pattern.findall(plain)))

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, without special tokens around it."""
        if any(s in text for s in self._specials):
            return self._packed(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        return b"".join(map(self._words.__getitem__, text.split()))


_encoders: dict[str, WordIds] = {}


def word_encoder(path: str) -> WordIds:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]
