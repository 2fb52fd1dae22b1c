"""Token ids of texts, with a cache of words for tokenizers that split at white space."""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Characters that normalisation changes at most in case, and whose class is known: ASCII but for rare controls,
# Latin-1 letters and typographic punctuation. The special tokens begin with "<|".
_LETTERS = "a-zß-öø-ÿ"
_OTHER = re.compile(r"[^\x00-\x1b\x20-~À-ÖØ-öø-ÿ‘’“”–—…]|<\|")
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")

# Controls that count as white space in Python, but not to the tokenizer, stay inside a word.
_WORDS = re.compile(r"[^\s]+(?:[\x1c-\x1f]+[^\s]*)*|[\x1c-\x1f]+[^\s]*(?:[\x1c-\x1f]+[^\s]*)*")

WORD_END = b"\xff"  # stands for the end of a word; no UTF-8 text holds this byte


def _printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pair_merger(tokenizer: Tokenizer, suffix: str = "</w>") -> tiktoken.Encoding:
    """The tokenizer's merges as a byte-pair encoding of single words that end in ``WORD_END``.

    Ids of such a vocabulary follow the order of its merges, with the single
    bytes and the bytes that end a word first, so they serve as merge ranks.
    """
    byte, ranks = _printable_bytes(), {}
    for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
        body = token.removesuffix(suffix)
        ranks[bytes(byte[c] for c in body) + WORD_END * (body != token)] = rank
    ranks[WORD_END] = len(ranks) + len(ranks)  # never left over
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})


class WordEncoder(dict):
    """Maps a part of a word (letters, a digit or punctuation) to its ids as little-endian unsigned integers.

    Only for tokenizers whose pre-tokenizer drops white space and cuts words as
    ``_PARTS`` does, so that a text's ids are those of its parts in turn. Parts
    are merged on first use; the cache is emptied when it holds ``limit`` parts,
    so its memory is bounded. Words with unusual characters go through the
    tokenizer itself.
    """

    def __init__(self, path: str, limit: int = 500_000):
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.limit = limit
        self.merge = pair_merger(self.tokenizer)._core_bpe.encode_single_piece

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = self[part] = array(self.code, self.merge(part.encode() + WORD_END)).tobytes()
        return found

    def _unusual(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not _OTHER.search(text):
            return b"".join(map(self.__getitem__, _PARTS.findall(text.lower())))
        return b"".join(self._unusual(word) if _OTHER.search(word) else self.encode(word) for word in _WORDS.findall(text))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python process; ``$NAMES`` in the path are expanded there."""
    return WordEncoder(path)
