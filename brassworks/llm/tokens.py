"""Token ids of whole text columns, with words that return encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from brassworks.llm import words as w

#: Places for remembered words, as a power of two, and tokens after which all are forgotten.
SLOT_BITS = 20
MOST_TOKENS = 4_000_000

#: Bytes encoded at once: new words are lists of numbers for a while, which take many times their bytes.
ENCODED_BYTES = w.BLOCK_BYTES // 4

#: Signs that end many words and form a part of their own there.
MARKS = ".,;:!?*#$%&|"

#: Byte-level vocabularies write a byte as a character: printable Latin-1 ones as themselves,
#: the others, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file, by default ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Letters A to Z are lowered first, so the tokenizer must ignore case as well.
    """

    def __init__(self, json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(json)
        self._model = self._tokenizer.model
        self._forget()

    @classmethod
    def shared(cls, json: str) -> "WordEncoder":
        """The encoder of this process for a tokenizer."""
        if json not in _ENCODERS:
            _ENCODERS[json] = cls(json)
        return _ENCODERS[json]

    def _forget(self) -> None:
        self._hash = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self._at = np.zeros(1 << SLOT_BITS, dtype=np.int32)  # where the word's tokens start
        self._count = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self._tokens = np.empty(MOST_TOKENS + ENCODED_BYTES, dtype=np.uint32)  # takes memory only as it fills
        self._held = 0
        self._endings: dict[str, list[int]] = {"": []}

    def _ids(self, word: str) -> list[int]:
        """Tokens of one word; letters with marks behind them go to the model directly."""
        head = word.rstrip(MARKS)
        if not head.isascii():
            head = normalize("NFC", head)
            if "\u03a3" not in head:  # its lower case depends on its place, for str.lower only
                head = head.lower()
        if not head.isalpha() or "\u03a3" in head:
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        tail = word[len(word.rstrip(MARKS)) :]
        if tail not in self._endings:
            self._endings[tail] = self._tokenizer.encode(tail, add_special_tokens=False).ids
        if not head.isascii():
            head = head.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self._model.tokenize(head)] + self._endings[tail]

    def _remember(self, more: np.ndarray) -> None:
        """Put tokens behind the others, in place unless a very long text brings more than there is room for."""
        until = self._held + len(more)
        if until > len(self._tokens):
            self._tokens = np.concatenate([self._tokens[: self._held], more])
        else:
            self._tokens[self._held : until] = more
        self._held = until

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Token ids of the texts, for runs of rows: first row, last, ids, and the rows' offsets in them."""
        data, offsets = w.text_buffer(column)
        for low, high in w.row_blocks(offsets, ENCODED_BYTES):
            part = w.LOWER[data[offsets[low] : offsets[high]]]
            starts, ends, rows = w.word_spans(part, offsets[low : high + 1] - offsets[low])
            hashes = w.word_hashes(part, starts, ends)
            if self._held > MOST_TOKENS:
                self._forget()
            slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            at, count = self._at[slot], self._count[slot]
            missed = np.flatnonzero(self._hash[slot] != hashes)
            if len(missed):
                distinct, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
                first = missed[first]
                raw = part.tobytes()
                lists = [self._ids(raw[a:b].decode("utf-8", "replace")) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                new = np.fromiter(map(len, lists), dtype=np.int32, count=len(lists))
                place = (self._held + np.cumsum(new) - new).astype(np.int32)
                more = np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=int(new.sum()))
                self._remember(more)
                at[missed], count[missed] = place[which], new[which]
                self._hash[slot[first]], self._at[slot[first]], self._count[slot[first]] = distinct, place, new
            until = np.concatenate([[0], np.cumsum(count)])
            source = np.repeat(at - until[:-1], count) + np.arange(until[-1])
            yield low, high, self._tokens[source], until[rows]
