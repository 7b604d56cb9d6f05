"""SentencePiece encoding and decoding for models of merge type, by backtracking.

Merging picks, over and over, the best-ranked pair of neighbours.  Its result
is the one sequence of pieces in which every two neighbours stay apart when
they alone are merged anew.  So the encoder looks for that sequence directly:
an Aho-Corasick automaton gives the longest pieces that match at each position,
the encoder takes the longest one that is compatible with the piece before it,
and steps back where none is, marking the position in a bitfield so that it is
never tried again.

Texts are cut into words, and these where no piece of the vocabulary spans two
characters; each Python worker remembers the words and parts it has encoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kibble.llm.word_ids import vocabulary_path
from kibble.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

#: Entries that one cache holds before it starts anew; bounds a worker's memory.
CACHE_PARTS = 400_000

#: Characters of the longest part that a cache holds; longer ones are encoded each time.
CACHED_LENGTH = 200


#: A word after its space, with further spaces before it.
_SPACED = re.compile(" ( *[^ ]+| *)")
_LETTER = regex.compile(r"[\p{L}\p{M}]")
_WORDS = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LETTERS = regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^{SPACE}\p{{L}}\p{{M}}]+|{SPACE}+")


class _Parts(dict):
    """Ids by part of a text."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self._encode(part)
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHE_PARTS:
                self.clear()
            self[part] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes as the model's own library does, for models that leave texts as they are.

    The model must be of merge type with byte fallback and a space put before
    the text, and must not normalize.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self._texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self._ids = {self._texts[i]: i for i in plain}
        self._packed = {piece: i.to_bytes(4, "little") for piece, i in self._ids.items()}
        self._scores = {self._texts[i]: model.get_score(i) for i in plain}
        self._bytes = {model.piece_to_id(f"<0x{b:02X}>"): b for b in range(256)}
        self._byte_ids = {b: i for i, b in self._bytes.items()}
        self._parts_of_characters = {i for i, b in self._bytes.items() if b > 127}
        #: What each id shows by itself; the parts of characters only do so together.
        self._shown = ["" if model.is_control(i) else chr(self._bytes.get(i, 0)) if i in self._bytes else self._texts[i] for i in range(size)]
        self.end_id = model.eos_id()
        self._backwards = ahocorasick.Automaton()
        for piece in self._ids:
            self._backwards.add_word(piece[::-1], len(piece))
        self._backwards.make_automaton()
        pairs = {piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        # Usual parts are words and what lies between them; other vocabularies are cut before spaces alone.
        spans = any(SPACE not in p and bool(_LETTER.match(p[0])) != bool(_LETTER.match(p[1])) for p in pairs)
        self._cut = (_WORDS if spans else _LETTERS).findall
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._parts = _Parts(self._encode_part)
        self._words = _Parts(self._encode_word)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merge into this one last; None where its characters merge otherwise.

        Merges the best pair of neighbours each time, the leftmost among equals.
        """
        pieces = list(piece)
        while True:
            ranked = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)) if a + b in self._ids]
            if not ranked:
                return None
            at = min(ranked)[1]
            if len(pieces) == 2:
                return pieces[0], pieces[1]
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]

    def _merges_whole(self, piece: str) -> bool:
        """Whether merging the piece's own characters ends in the piece."""
        if piece not in self._halves:
            self._halves[piece] = self._last_merge(piece)
        return self._halves[piece] is not None

    def _formed(self, piece: str) -> float:
        """The score at which a piece was merged; characters are there from the start."""
        return self._scores[piece] if len(piece) > 1 else math.inf

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when their text is merged anew.

        Goes through the merges of both from the last to the first and looks at
        the pieces that met at the border before each: a pair of them with a
        better score than that merge would have joined first.
        """
        if left + right in self._ids:
            return False
        while len(left) > 1 or len(right) > 1:
            before, after = self._formed(left), self._formed(right)
            if before < after:
                if not self._merges_whole(left):
                    return False
                left = self._halves[left][1]
                if self._scores.get(left + right, -math.inf) > before:
                    return False
            else:
                if not self._merges_whole(right):
                    return False
                right = self._halves[right][0]
                if self._scores.get(left + right, -math.inf) >= after:
                    return False
        return True

    def _compatible(self, left: str, right: str) -> bool:
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= CACHE_PARTS:
                self._apart.clear()
            known = self._apart[left, right] = self._stay_apart(left, right)
        return known

    def _backtrack(self, text: str) -> list[str]:
        size = len(text)
        # The longest match by its place from the end; matches at one place come longest first.
        longest = dict(reversed(list(self._backwards.iter(text[::-1]))))
        last = size - 1
        failed, at, pieces, length = 0, 0, [], longest.get(last, 1)  # an unknown character stands for itself
        while at < size:
            while length:
                piece = text[at : at + length]
                if (
                    not failed >> at + length & 1 and (length == 1 or piece in self._ids and self._merges_whole(piece))
                    and (not pieces or self._compatible(pieces[-1], piece))
                ):
                    break
                length -= 1
            if length:
                pieces.append(piece)
                at += length
                length = longest.get(last - at, 1)
            else:
                failed |= 1 << at
                length = len(pieces.pop())
                at -= length
                length -= 1
        return pieces

    def _encode_part(self, text: str) -> bytes:
        return b"".join([self._packed.get(piece) or self._packed_bytes(piece) for piece in self._backtrack(text)])

    def _packed_bytes(self, unknown: str) -> bytes:
        return b"".join(self._byte_ids[b].to_bytes(4, "little") for b in unknown.encode())

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, self._cut(SPACE + word.replace(" ", SPACE))))

    def encode_packed(self, text: str) -> bytes:
        """Ids of the whole text, without the end id, as little-endian 32-bit numbers."""
        if not text:
            return b""
        text = " " + text.replace(SPACE, " ")
        plain = "  " not in text and text[-1] != " "
        return b"".join(map(self._words.__getitem__, text[1:].split(" ") if plain else _SPACED.findall(text)))

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, without the end id."""
        return np.frombuffer(self.encode_packed(text), "<i4").tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; byte pieces that form no character become replacement characters."""
        if self._parts_of_characters.isdisjoint(ids):
            text = "".join(map(self._shown.__getitem__, ids))
        else:
            text = b"".join(
                bytes([self._bytes[i]]) if i in self._bytes else self._shown[i].encode() for i in ids
            ).decode(errors="replace")
        return text.removeprefix(SPACE).replace(SPACE, " ")


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(model: str | None) -> PieceEncoder:
    """The worker's encoder for a model file, loaded once."""
    path = model or vocabulary_path(None, PIECE_MODEL)
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids`` for every row: the whole text's ids and the end id.

    Reads ``doc_id`` and ``text``; a NULL text counts as empty and gives the
    end id alone; an empty table gives no rows.  ``model`` is a file that the executors can open, by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = encoder.end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode_packed(text.as_py() or "") + end for text in part["text"]]
                edges = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(edges.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch([part["doc_id"], lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: the text that each row's ids stand for; NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [decoder.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part["ids"]]
                yield pa.record_batch([part["doc_id"], part["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of all ``documents`` and of what they decode to."""
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
