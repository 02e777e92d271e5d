"""Token ids of texts with a ready-made byte-level vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

BYTE_BPE = "byte_bpe_50k.tiktoken"
# How texts are split before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_KNOWN_WORDS = 500_000


def tokenizer_file(name: str = BYTE_BPE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Encodes texts, remembering the ids of words it has met after a space.

    The split never joins a space followed by other text to what stands
    before it, so such texts are encoded word by word from a bounded memory.
    Texts with a space before other white space are encoded whole.  The string
    that marks the end of a text is one token, whose id follows those of the
    vocabulary.
    """

    _unsafe = re.compile(r" (?:\s|\Z)")

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
        self._end = np.array(len(ranks), "<u4").tobytes()
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; null is empty."""
        if not text:
            return b""
        if END_OF_TEXT in text:
            return self._end.join(self.encode(part) for part in text.split(END_OF_TEXT))
        if self._unsafe.search(text):
            return self._ids(text)
        if len(self) > _KNOWN_WORDS:  # short words are the ones that come back
            for word in [w for w in self if len(w) > 8]:
                del self[word]
            if len(self) > _KNOWN_WORDS // 2:
                self.clear()
        head, *words = text.split(" ")
        return self._ids(head) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this process, which its later tasks go on using."""
    return Encoder(path)
