"""Token ids of whole texts, with one byte-pair merge per distinct piece of text.

The vocabularies split a text before merging, and no merge crosses a split.
A single space between two other characters always starts a new split piece,
so a text can be cut there and each distinct piece be encoded once; a task
then only looks pieces up. The merging itself is done by the ``tokenizers``
library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import chain, filterfalse, islice

import numpy as np
import regex
from pyspark.sql import DataFrame

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Most pieces that one Python worker remembers, and the longest of them.
MAX_PIECES, MAX_PIECE_CHARS = 700_000, 48

# New pieces that go to the library in one call, and texts whose new pieces are gathered.
PIECES_PER_CALL, TEXTS_PER_GROUP = 4000, 250

# Pieces made only of characters below this one are split here; the library
# splits the others, where Unicode versions and combining marks matter.
_PLAIN_BELOW = "ɐ"

_OTHER_SPACES = "\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(
    map(chr, range(0x2000, 0x200b)))
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceEncoder(dict):
    """Maps a piece of text to its token ids as little-endian bytes.

    A missing piece is encoded and remembered; the memory is bounded by
    ``MAX_PIECES`` and starts anew when full.
    """

    def __init__(self, library, spec: dict, prefix: str):
        super().__init__()
        self.library, self.model, self.prefix = library, library.model, prefix
        self.dtype = id_type(spec)
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.split = regex.compile(split_pattern(spec)).findall
        self.table = byte_characters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        # The ids of marks that end words, but for those that a special string holds.
        self.marks = {m: np.array(library.encode(m, add_special_tokens=False).ids, self.dtype).tobytes()
                      for m in ",." if not any(m in s for s in self.special)}
        # For each id: whether its token begins with a space.
        self.after_space = np.zeros(1 + highest_id(spec), bool)
        self.after_space[[i for t, i in spec["model"]["vocab"].items() if t.startswith(self.table[0x20])]] = True

    def ids(self, piece: str) -> list[int]:
        text = self.prefix + piece
        if text and (max(text) >= _PLAIN_BELOW or any(s in text for s in self.special)):
            return self.library.encode(text, add_special_tokens=False).ids
        tokenize, table = self.model.tokenize, self.table
        return [t.id for part in self.split(text.lower() if self.lower else text)
                for t in tokenize(part.encode().decode("latin-1").translate(table))]

    def __missing__(self, piece: str) -> bytes:
        found = np.array(self.ids(piece), dtype=self.dtype).tobytes()
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = found
        return found

    def learn(self, pieces: Iterable[str]) -> None:
        """Remember new pieces that follow a space, many per call of the library.

        Joined by spaces they are split as they are alone. The tokens that begin
        with a space then tell where each piece starts. Pieces with spaces of
        their own are left out; they are encoded when they are looked up.
        A word and the comma or full stop after it are always merged apart, so
        such a word is merged once for all its endings.
        """
        if len(self) >= MAX_PIECES:
            self.clear()
        new = [p for p in pieces if p and len(p) <= MAX_PIECE_CHARS and " " not in p and p.strip() == p]
        ended = {p: p[:-1] for p in new if p[-1] in self.marks and p[:-1].isalpha() and max(p) < _PLAIN_BELOW}
        new = [*dict.fromkeys(chain(filterfalse(ended.__contains__, new), filterfalse(self.__contains__, ended.values())))]
        for low in range(0, len(new), PIECES_PER_CALL):
            part = new[low:low + PIECES_PER_CALL]
            text = " " + " ".join(part)
            if any(s in text for s in self.special):
                continue
            ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            starts = np.flatnonzero(self.after_space[ids]) * ids.itemsize
            if len(starts) == len(part):
                cuts, raw = [*starts.tolist(), ids.nbytes], ids.tobytes()
                self.update(zip(part, map(raw.__getitem__, map(slice, cuts, cuts[1:]))))
        self.update([(piece, self[word] + self.marks[piece[-1]]) for piece, word in ended.items()])


def highest_id(spec: dict) -> int:
    return max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])


def id_type(spec: dict) -> str:
    """The narrowest unsigned type that holds every id of the vocabulary."""
    return "<u2" if highest_id(spec) < 1 << 16 else "<u4"


def split_pattern(spec: dict) -> str:
    """The pattern whose matches are merged on their own, as the file states it."""
    parts = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    for part in parts:
        if part["type"] == "Split":
            return part["pattern"]["Regex"]
    # The pattern that byte-level vocabularies use when the file names none.
    return r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TextEncoder:
    """Token ids of whole texts for one vocabulary file of the ``tokenizers`` library.

    The result equals ``encode(text, add_special_tokens=False)``; special
    strings inside a text are treated as the library does by default.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec, library = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype(id_type(spec))
        self.keeps_spaces = "Split" not in json.dumps(spec["pre_tokenizer"])
        self.first = PieceEncoder(library, spec, "")
        self.later = PieceEncoder(library, spec, " ") if self.keeps_spaces else self.first

    def pieces(self, text: str) -> list[str]:
        """Cut at single spaces; a longer run of white space stays inside its piece."""
        if self.keeps_spaces and ("  " in text or any(
                f" {c}" in text or f"{c} " in text for c in _OTHER_SPACES if c in text)):
            return _SAFE_SPACE.split(text)
        return text.split(" ")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian integers of ``dtype``."""
        pieces = self.pieces(text)
        return self.first[pieces[0]] + b"".join(map(self.later.__getitem__, islice(pieces, 1, None)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as :meth:`encode` gives them, with the new pieces of many texts learnt together."""
        if not self.keeps_spaces:
            return [*map(self.encode, texts)]
        found = []
        for low in range(0, len(texts), TEXTS_PER_GROUP):
            group, new = [], {}
            for pieces in map(self.pieces, texts[low:low + TEXTS_PER_GROUP]):
                ids = [self.first[pieces[0]], *map(self.later.get, islice(pieces, 1, None))]
                gaps = [(k, pieces[k]) for k, known in enumerate(ids) if known is None]
                new.update((piece, None) for _, piece in gaps)
                group.append((ids, gaps))
            self.later.learn(new)
            for ids, gaps in group:
                for k, piece in gaps:
                    ids[k] = self.later[piece]
                found.append(b"".join(ids))
        return found


_encoders: dict[int, TextEncoder] = {}


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file (1 to 2 MB); tasks receive it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


ENCODED = "doc_id long, part int, part_start long, n_tokens long, ids binary"


def encoded(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Token ids of every document, ending with ``end_id``.

    ``docs`` has the columns ``doc_id`` and ``text``. ``part`` is the task that
    encoded a row and ``part_start`` the number of ids before the row in it,
    so that global offsets need only one total per part.
    """
    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part, start = text_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for low in range(0, len(keys), 1000):
                ids = [x + end for x in encoder.encode_all(texts[low:low + 1000].to_pylist())]
                sizes = np.array([len(x) for x in ids], dtype="i8") // encoder.dtype.itemsize
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [keys[low:low + 1000], pa.array(np.full(len(ids), part, "i4")), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def id_dtype(tokenizer_json: str) -> str:
    return id_type(json.loads(tokenizer_json))


def default_vocabulary(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))

