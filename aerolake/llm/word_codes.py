"""Token ids of whole texts, put together from the ids of their words.

The tokenizers used here never form a token across the start of a space that
follows another character.  A text is therefore exactly the sequence of its
words, each with the space before it, and a word that was seen before costs
one dictionary look-up instead of a run of the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np

# White space before a space: runs that a tokenizer may treat as a whole.  The
# lower block (U+2581) is how SentencePiece writes a space.
GAP = re.compile("[\\s\u2581] ")
WORD_START = re.compile("(?<=[^\\s\u2581])(?= )")
# Longer words are rarely met again, and a text without spaces is one word.
LONGEST_KEPT = 64


class WordCodes:
    """Encodes texts through a bounded cache of word ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], dtype: type, max_words: int = 400_000):
        self.encode, self.dtype, self.max_words = encode, dtype, max_words
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        if not text:
            return np.zeros(0, self.dtype)
        if GAP.search(text):
            words = WORD_START.split(text)
        else:
            # Quicker than looking for word starts: a mark before each space, then a plain split.
            words = text.replace(" ", "\n\n ").split("\n\n") if "\n\n" not in text else WORD_START.split(text)
            if not words[0]:
                del words[0]
        known = self.known
        new = [w for w in set(words) if w not in known]
        if len(known) + len(new) > self.max_words:
            # Start over rather than grow; frequent words are back after a few texts.
            known.clear()
            new = list(set(words))
        if new:
            code = np.dtype(self.dtype).char
            known.update((w, array(code, ids).tobytes()) for w, ids in zip(new, self.encode(new), strict=True))
        ids = np.frombuffer(b"".join([known[w] for w in words]), self.dtype)
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]
        return ids


def byte_pair_codes(path: str, dtype: type = np.uint32) -> WordCodes:
    """Word codes of a byte-level tokenizer file of the ``tokenizers`` library.

    Names of special tokens inside a text are ordinary text.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordCodes(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], dtype)


def piece_codes(path: str, dtype: type = np.int32) -> WordCodes:
    """Word codes of a SentencePiece model that puts a space before each text.

    Every word handed over starts with a space, which stands for the one that
    the library adds.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    space = [pieces.piece_to_id("\u2581")]

    def encode(words: list[str]) -> list[list[int]]:
        return [ids or space for ids in pieces.encode([w[1:] for w in words], num_threads=1)]

    return WordCodes(encode, dtype)
