"""Exact token counts of every prefix of a text, by dynamic programming.

In byte-pair encoding the last token of an encoded prefix is fixed by the
prefix alone: it is the one vocabulary entry that ends there and merges with
nothing of the token before it. A word's encoding therefore extends the
encodings of its own prefixes, one character at a time, and a text's count at
any character is the count of the words before plus that of the cut word.
With the counts stored, questions about truncation and token budgets need no
encoding.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import accumulate, pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame

from blotter.llm.bpe import MAX_PIECE_CHARS, MAX_PIECES, byte_characters, split_pattern
from blotter.llm.staging import id_and_text


class ChangingWord:
    """Token count of a long word that changes in one place at a time.

    Keeps, for every prefix, its last token and its number of tokens inside a
    longer word. After a change they are found anew from there on, until they
    agree with the old ones for as long as a token can be.
    """

    def __init__(self, table: PrefixCounts):
        self.table, self.raw, self.symbols = table, b"", ""
        self.lasts, self.inner, self.count = [""], np.zeros(1, "i8"), 0

    def token_before(self, end: int, ending: str = "") -> tuple[int, str]:
        """Start and text of the last token of ``symbols[:end]``."""
        vocab, apart = self.table.vocab, self.table.stays_apart
        for start in range(end - 1, max(-1, end - self.table.longest - 1), -1):
            token = self.symbols[start:end] + ending
            if token in vocab and apart(self.lasts[start], token):
                return start, token
        raise ValueError("a symbol is missing in the vocabulary")

    def become(self, raw: bytes) -> None:
        """Take new UTF-8 text."""
        old, new = np.frombuffer(self.raw, "u1"), np.frombuffer(raw, "u1")
        size = same = min(len(old), len(new))
        if not raw.startswith(self.raw):
            differs = np.flatnonzero(old[:size] != new[:size])
            same = int(differs[0]) if len(differs) else size
        differs = np.flatnonzero(old[len(old) - size + same:][::-1] != new[len(new) - size + same:][::-1])
        alike = int(differs[0]) if len(differs) else size - same
        middle = raw[same:len(new) - alike].decode("latin-1").translate(self.table.table)
        self.symbols = self.symbols[:same] + middle + self.symbols[len(old) - alike:]
        self.raw, moved = raw, len(new) - len(old)

        inner, found, agreeing, gap, rest = self.inner, [], 0, None, len(new) + 1
        lasts = self.lasts[same + 1:]
        del self.lasts[same + 1:]
        for end in range(same + 1, len(new) + 1):
            start, token = self.token_before(end)
            found.append((int(inner[start]) if start <= same else found[start - same - 1]) + 1)
            self.lasts.append(token)
            if end > len(new) - alike:
                before = end - moved
                apart = found[-1] - int(inner[before])
                agreeing = (agreeing if apart == gap else 0) + 1 if lasts[before - same - 1] == token else 0
                gap = apart
                if agreeing > self.table.longest:
                    rest = end + 1
                    break
        self.lasts += lasts[rest - moved - same - 1:]
        self.inner = np.concatenate([inner[:same + 1], np.array(found, "i8"), inner[rest - moved:] + (gap or 0)])
        self.count = int(self.inner[self.token_before(len(new), self.table.suffix)[0]]) + 1


class PrefixCounts(dict):
    """Maps a piece of text to the change of the token count at each character.

    For vocabularies that drop white space and mark word ends. Changes are
    signed bytes. The sum over a whole piece is its token count.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        spec = json.loads(tokenizer_json)
        self.library, self.suffix = Tokenizer.from_str(tokenizer_json), spec["model"]["end_of_word_suffix"]
        self.ending = self.library.model
        spec["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(spec)).model
        self.vocab = frozenset(spec["model"]["vocab"])
        self.longest = max(map(len, self.vocab))
        self.split = regex.compile(split_pattern(spec)).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.table = byte_characters()
        self.joined: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, str, int]] = {}

    def stays_apart(self, left: str, right: str) -> bool:
        """Do two neighbouring tokens stay as they are when encoded together?"""
        key = left, right
        if key not in self.joined:
            if right.endswith(self.suffix):
                made = self.ending.tokenize(left + right[:-len(self.suffix)])
            else:
                made = self.inner.tokenize(left + right)
            self.joined[key] = [t.value for t in made] == ([left, right] if left else [right])
        return self.joined[key]

    def extended(self, symbols: str, end: int, states: list[tuple]) -> tuple[int, str, int]:
        """State of the prefix ``symbols[:end]`` from those of all shorter ones.

        A state holds the tokens of the prefix inside a longer word, the last
        of them, and the number of tokens if the word ends here.
        """
        vocab, apart, last, inner, ended = self.vocab, self.stays_apart, "", 0, 0
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            token, (before, left, _) = symbols[start:end], states[start]
            if not inner and token in vocab and apart(left, token):
                last, inner = token, before + 1
            token += self.suffix
            if not ended and token in vocab and apart(left, token):
                ended = before + 1
            if inner and ended:
                break
        return inner, last, ended

    def word_counts(self, symbols: str) -> list[int]:
        """Tokens of the word that ends after each symbol."""
        states, known = [(0, "", 0)], self.known
        for end in range(1, len(symbols) + 1):
            prefix = symbols[:end] if end <= MAX_PIECE_CHARS else ""
            state = known.get(prefix) or self.extended(symbols, end, states)
            if prefix and prefix not in known:
                known[prefix] = state
            states.append(state)
        if len(known) > MAX_PIECES:
            known.clear()
        return [state[2] for state in states]

    def changes(self, piece: str) -> bytes:
        lower = piece.replace("Σ", "σ").lower()  # the library knows no form for word ends
        if not piece.isascii() and (len(lower) != len(piece) or not unicodedata.is_normalized("NFC", piece)
                                    or any(map(unicodedata.combining, piece))):
            return self.library_changes(piece)
        # An apostrophe matters only before a letter, where both may be a contraction.
        if "'" in piece and regex.search(r"'\p{L}", piece) or any(s in piece for s in self.special):
            return self.library_changes(piece)
        out, at = bytearray(len(piece)), 0
        for word in self.split(lower):
            at = lower.index(word, at)
            counts = self.word_counts(word.encode().decode("latin-1").translate(self.table))
            if len(counts) > len(word) + 1:  # characters of several bytes
                counts = [0, *(counts[end] for end in accumulate(len(c.encode()) for c in word))]
            for before, after in pairwise(counts):
                out[at] = after - before & 0xff
                at += 1
        return bytes(out)

    def parts(self, piece: str) -> list[str]:
        """Cut a piece where the library begins a word, so that every prefix of a part has the same tokens as in the piece."""
        found = self.library.encode(piece, add_special_tokens=False)
        cuts, done, word = [0], 0, None
        for (start, end), word_id in zip(found.offsets, found.word_ids):
            if word_id != word and start >= done and start > cuts[-1]:
                before, first = piece[cuts[-1]:start], piece[start]
                composes = unicodedata.combining(first) or unicodedata.normalize("NFC", before + first) != (
                    unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", first))
                # The beginning of a special string may continue a run of punctuation.
                special = not before[-1].lower()[-1].isalnum() and any(piece.startswith(s, start) for s in self.special)
                # A letter after an apostrophe is a contraction until a combining mark follows it.
                if not composes and not special and before[-1] != "'":
                    cuts.append(start)
            done, word = max(done, end), word_id
        return [piece[a:b] for a, b in pairwise([*cuts, len(piece)])]

    def growing_counts(self, piece: str) -> list[int] | None:
        """Token count of every prefix of a piece in which marks still move and letters still compose.

        None if the library counts otherwise, as it may for characters newer than its tables.
        """
        text, words, counts = "", [], [0]
        for char in piece:
            mark = unicodedata.combining(char)
            if words and mark and mark == unicodedata.combining(text[-1]) and words[-1].raw.endswith(text[-1].encode()):
                # Behind a mark of its own class a mark neither moves nor composes.
                text += char
                words[-1].become(words[-1].raw + char.encode())
            else:
                text = unicodedata.normalize("NFC", text + char.lower())
                split = self.split(text)
                words = words[:len(split)] + [ChangingWord(self) for _ in split[len(words):]]
                for word, now in zip(words, split):
                    if word.raw != (now := now.encode()):
                        word.become(now)
            counts.append(sum(word.count for word in words))
        return counts if counts[-1] == len(self.library.encode(piece, add_special_tokens=False).ids) else None

    def library_changes(self, piece: str) -> bytes:
        """For contractions, combining marks and special strings, whose splits depend on what follows.

        Every prefix is encoded; long pieces are cut into :meth:`parts` first,
        and :meth:`growing_counts` takes parts that stay long.
        """
        counts = None
        if len(piece) > MAX_PIECE_CHARS:
            if len(parts := self.parts(piece)) > 1:
                return b"".join(self[part][1:] for part in parts)
            if not any(s in piece.lower() for s in self.special):
                counts = self.growing_counts(piece)
        if counts is None:
            counts = [0, *(len(self.library.encode(piece[:k], add_special_tokens=False).ids)
                           for k in range(1, len(piece) + 1))]
        return np.clip(np.diff(counts), -127, 127).astype("i1").tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = b"\0" + self.changes(piece)
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = found
        return found

    def of_text(self, text: str) -> bytes:
        """One signed byte per character of ``text``."""
        return b"".join(map(self.__getitem__, text.split(" ")))[1:]


def counts_at(changes: bytes) -> np.ndarray:
    """Token count of every prefix, from the empty one to the whole text."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(changes, "i1"), dtype="i8")])


_tables: dict[int, PrefixCounts] = {}


def _table(tokenizer_json: str) -> PrefixCounts:
    key = hash(tokenizer_json)
    if key not in _tables:
        _tables.clear()
        _tables[key] = PrefixCounts(tokenizer_json)
    return _tables[key]


def prefix_token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of whole texts and of all their prefixes.

    Returns per document ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``,
    ``fitting_chars`` (length of the longest prefix with at most ``limit``
    tokens) and ``changes``, from which :func:`counts_at` gives the count at
    every character. NULL or empty text has 0 tokens. Rows with equal or NULL
    ids each give a row; an empty table gives none; other columns are ignored.
    """
    def count(batches):
        import pyarrow as pa

        table = _table(tokenizer_json)
        for batch in batches:
            for low in range(0, len(batch), 500):
                texts = batch.column(1)[low:low + 500].to_pylist()
                changes = [table.of_text(t) for t in texts]
                totals, fitting = [], []
                for text, change in zip(texts, changes):
                    total = int(np.frombuffer(change, "i1").sum(dtype="i8"))
                    totals.append(total)
                    # A text of so few characters can't be over the limit anywhere.
                    fitting.append(len(text) if 4 * len(text) <= limit else int(
                        np.flatnonzero(counts_at(change) <= limit)[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:low + 500], pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(totals, pa.int64()), pa.array([n > limit for n in totals], pa.bool_()),
                     pa.array(fitting, pa.int64()), pa.array(changes, pa.binary())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "changes"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long, changes binary")
