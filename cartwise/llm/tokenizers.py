"""Encoding with public tokenizer files inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwise.llm.words import SPACED, range_hashes, text_bytes

#: Words remembered between batches; when there are more, only those met since the last time stay.
MEMO_WORDS = 1_500_000
#: Slots of the table of words: 2 ** SLOT_BITS, more than twice the words it can hold.
SLOT_BITS = 22
#: Bytes up to which a word is remembered.
SHORT = 64
#: Words that may be encoded as one text: letters only.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: White space beyond ASCII. Where it meets other white space, the words of a text may depend on each other.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: ASCII letters, and signs that no pattern joins to a letter before them.
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
SIGN = np.array([chr(b) in ".,;:!?*$%&#" for b in range(256)])
_loaded: dict = {}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start : start + length] of each range, in a row."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Tokens:
    """Ids of a tokenizer file: ``.json`` by the tokenizers library, ``.model`` by sentencepiece.

    No begin, end or other special tokens are added; special strings inside a
    text are handled as the library does by default. If the tokenizer splits its
    input into words before it merges, the library encodes each word once:
    words are found and hashed in whole batches, and a bounded table holds their
    ids. Else the library gets whole texts. Two different words of one 64-bit
    hash would get the same ids; among a million words remembered, a new
    one has a chance of about 5e-14 to meet such a twin.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._library = lambda texts: model.encode(texts, num_threads=1)
            self._by_word = self._drops_space = False
        else:
            from tokenizers import Tokenizer

            with open(path, encoding="utf-8") as file:
                self._by_word = "ByteLevel" in json.dumps(json.load(file)["pre_tokenizer"])
            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._library = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self._drops_space = self._by_word and self._library(["\n a  b\t"]) == self._library(["a b"])
            # Tokens that end a word or, where white space counts, that begin with a space.
            self._edge = np.zeros(model.get_vocab_size(), bool)
            self._edge[[i for t, i in model.get_vocab().items() if (t.endswith("</w>") if self._drops_space else t.startswith("Ġ"))]] = True
        self._plain = re.compile(f"[{_LETTERS}]+" if self._drops_space else f" [{_LETTERS}]+")
        self._slots = np.full(1 << SLOT_BITS if self._by_word else 0, -1, np.int32)  # rows of the table by hash
        self._hashes = np.zeros(1, np.uint64)  # row 0 is no word
        self._starts = self._lengths = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)
        self._short = self._met = np.ones(1, bool)

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        """Encode single words as one text, which saves the library's work for every call, and cut the ids between them."""
        if not words:
            return []
        ids = self._library([(" " if self._drops_space else "").join(words)])[0]
        edge = np.flatnonzero(self._edge[ids])
        cuts = [0, *(edge + 1).tolist()] if self._drops_space else [*edge.tolist(), len(ids)]
        if len(cuts) != len(words) + 1:
            return self._library(words)
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        plain = [bool(self._plain.fullmatch(w)) for w in words]
        joint = iter(self._encode_plain([w for w, p in zip(words, plain, strict=True) if p]))
        single = iter(self._library([w for w, p in zip(words, plain, strict=True) if not p]))
        return [next(joint if p else single) for p in plain]

    def _pieces(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of bytes that the tokenizer encodes independently, in order.

        They end where a word ends and where letters meet a sign. White space
        goes where the tokenizers' patterns put it: the last blank before a word
        belongs to the word, a single other character is alone.
        """
        inside, cut = SPACED[data], np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[1:-1] |= inside[:-1] & (~inside[1:] | SIGN[data[1:]] & self._after_letter(data)[:-1])
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if self._drops_space:
            cut[begins] = True
        else:
            blank = data[begins - 1] == 32
            cut[begins[~blank & cut[begins - 1]]] = True
            cut[begins[blank] - 1] = True
            for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _WIDE_SPACE), False).to_numpy(zero_copy_only=False)):
                cut[offsets[i] + 1 : offsets[i + 1]] = False
        places = np.flatnonzero(cut)
        starts, ends = places[:-1], places[1:]
        return (starts[inside[starts]], ends[inside[starts]]) if self._drops_space else (starts, ends)

    @staticmethod
    def _after_letter(data: np.ndarray) -> np.ndarray:
        """Whether each byte ends a letter of ASCII or Latin-1."""
        letter = LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        return letter

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in the table, or -1."""
        places = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        rows = self._slots[places]
        open_ = np.flatnonzero((rows >= 0) & (self._hashes[rows] != hashes))
        while len(open_):
            places[open_] = (places[open_] + 1) % len(self._slots)
            rows[open_] = self._slots[places[open_]]
            open_ = open_[(rows[open_] >= 0) & (self._hashes[rows[open_]] != hashes[open_])]
        return rows

    def _enter(self, first: int) -> None:
        """Make the rows from ``first`` on known: each takes the first free slot from its hash on."""
        rows = np.arange(first, len(self._hashes), dtype=np.int32)
        places = (self._hashes[first:] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(rows):
            free = self._slots[places] < 0
            self._slots[places[free]] = rows[free]
            late = self._slots[places] != rows
            rows, places = rows[late], (places[late] + 1) % len(self._slots)

    def _find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Row of each piece in the table, which takes in the new ones."""
        if len(self._hashes) > MEMO_WORDS:
            self._forget()
        hashes = range_hashes(data, starts, ends) ^ (ends - starts).astype(np.uint64)
        rows = self._rows(hashes)
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            first, raw, old = unknown[first], data.tobytes(), len(self._hashes)
            ids = self._encode_words([raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
            self._lengths = np.append(self._lengths, lengths)
            self._short = np.append(self._short, (ends - starts)[first] <= SHORT)
            self._met = np.append(self._met, np.ones(len(new), bool))
            self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum()))
            self._hashes = np.append(self._hashes, new)
            self._enter(old)
            rows[unknown] = self._rows(hashes[unknown])
        self._met[rows] = True
        return rows

    def _forget(self) -> None:
        """Keep only short words met since the last time."""
        self._met[0] = True
        kept = self._met & self._short
        self._ids = gather(self._ids, self._starts[kept], self._lengths[kept])
        self._hashes, self._lengths, self._short = self._hashes[kept], self._lengths[kept], self._short[kept]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._met = np.zeros(len(self._hashes), bool)
        self._slots[:] = -1
        self._enter(1)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; null counts as empty."""
        return np.diff(self._encode(texts, False)[1])

    def ids(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """32-bit ids of all texts in a row, each followed by ``end`` if given, and the offset of each text."""
        ids, offsets = self._encode(texts, True)
        if end is not None:
            ids, offsets = np.insert(ids, offsets[1:], np.int32(end)), offsets + np.arange(len(offsets))
        return ids, offsets

    def _encode(self, texts: pa.Array, wanted: bool) -> tuple[np.ndarray | None, np.ndarray]:
        if not self._by_word:
            found = self._library([t or "" for t in texts.to_pylist()])
            offsets = np.append(0, np.cumsum([len(x) for x in found], dtype=np.int64))
            return np.fromiter(chain.from_iterable(found), np.int32, offsets[-1]), offsets
        data, offsets = text_bytes(texts)
        starts, ends = self._pieces(texts, data, offsets)
        rows = self._find(data, starts, ends)
        lengths = self._lengths[rows]
        before = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)]
        return gather(self._ids, self._starts[rows], lengths) if wanted else None, before


def tokens_of(path: str) -> Tokens:
    """The worker process's tokenizer."""
    if path not in _loaded:
        _loaded[path] = Tokens(path)
    return _loaded[path]
