"""Token ids of texts, encoding each word only once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadlens.llm.hashing import row_blocks, utf8_parts

#: A space with white space before it, and white space or the end behind it.
_INNER_SPACE = re.compile(r"\s\x20(?!\S)")


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer file, as little-endian 32-bit ids.

    Such a tokenizer splits a text into pieces before it merges bytes, and a space before a word always
    begins a piece. So a text's ids are those of its words, each with the space before it, one after
    another. The words of a block of texts are numbered by their distinct values; words met before are
    looked up, and all new ones are encoded in a few calls and told apart by their leading spaces. The
    table of known words is emptied when it holds `most_words`. A text with a run of white space that a
    split at spaces would break is encoded as it is.

    With `special_tokens`, strings such as `<|endoftext|>` in a text become those tokens, as they do in a plain call of
    the tokenizer. Without it they read as ordinary text, so that no text can end a document.
    """

    def __init__(self, tokenizer_file: str, special_tokens: bool = False, most_words: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        added = self._tokenizer.get_added_tokens_decoder().values() if special_tokens else ()
        self._special = re.compile("|".join(re.escape(token.content) for token in added) or r"(?!)")
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._spaced = np.zeros(self.vocabulary, dtype=bool)
        self._spaced[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._known: dict[str, bytes] = {}
        self._most = most_words

    def _whole(self, text: str) -> bytes:
        """The ids of a text encoded in one call, where special tokens count if they were asked for."""
        self._tokenizer.encode_special_tokens = not self._special.search(text)
        [ids] = self._plain([text])
        self._tokenizer.encode_special_tokens = True
        return ids

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add words to the known ones, each encoded with a space before it."""
        odd = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        self._known.update(zip(odd, self._plain([" " + w for w in odd]), strict=True))
        words = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            payload = self._plain([" " + " ".join(part)])[0]
            edges = [*(4 * np.flatnonzero(self._spaced[np.frombuffer(payload, "<u4")])).tolist(), len(payload)]
            self._known.update(zip(part, map(payload.__getitem__, map(slice, edges[:-1], edges[1:])), strict=True))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string column; null reads as empty."""
        offsets, _ = utf8_parts(texts)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        for first, last in row_blocks(offsets, 4 << 20):
            yield from self._block(texts.slice(first, last - first))

    def _block(self, texts: pa.Array) -> Iterator[bytes]:
        whole = {r: self._whole(text) for r, text in enumerate(texts.to_pylist()) if _INNER_SPACE.search(text) or self._special.search(text)}
        lists = pc.split_pattern(texts, " ")
        rows = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        numbered = lists.flatten().dictionary_encode()
        words, number = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        if len(self._known) + len(words) > self._most:
            self._known.clear()
        self._learn([w for w in words if w not in self._known])
        ids = [self._known[w] for w in words]
        sizes = np.array([len(x) for x in ids], dtype=np.int64) // 4
        flat, begin = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes

        heads = self._plain(["" if r in whole else words[number[at]] for r, at in enumerate(rows[:-1])])
        for r, head in enumerate(heads):
            own = number[rows[r] + 1 : rows[r + 1]]  # a text's first word has no space before it
            if r in whole or not len(own):
                yield whole.get(r, head)
                continue
            ends = np.cumsum(sizes[own])
            shift = np.repeat(begin[own] - ends + sizes[own], sizes[own])
            yield head + flat[shift + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, special_tokens: bool = False) -> Encoder:
    """The encoder of this process, kept from task to task."""
    return Encoder(tokenizer_file, special_tokens)
