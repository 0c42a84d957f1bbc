"""Token ids of whole texts, with the ids of words seen before kept at hand.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its white-space separated words.  Most words of a
corpus repeat; only new ones reach the tokenizer.
"""

from __future__ import annotations

import functools
import json

import numpy as np
from tokenizers import Tokenizer

_MOST_WORDS = 2_000_000
_STOPS = b".,;:!?"


class WordTokens(dict):
    """Ids of single words as little-endian 32-bit bytes, by the word's UTF-8 bytes.

    ``definition`` is the tokenizer's JSON text.  At most ``most`` words are
    kept; then the table starts anew.
    """

    def __init__(self, definition: str, most: int = _MOST_WORDS):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends_word[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self._most = most

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in _STOPS and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word[:1].isupper() and b"<" not in word:
            ids = self[word.lower()]
        else:
            ids = self._encode(word.decode()).tobytes()
        self[word] = ids
        return ids

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words of letters only in one call; each ends in a word-final token."""
        if len(self) > self._most:
            self.clear()
        bases = {w.rstrip(_STOPS).lower() for w in words if b"<" not in w}.difference(self)
        plain = [t for w in bases if (t := w.decode()).isalpha()]
        if plain:
            ids = self._encode(" ".join(plain))
            ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
            if len(ends) == len(plain):
                packed, bounds = ids.tobytes(), [0, *ends.tolist()]
                self.update((word.encode(), packed[a:b]) for word, a, b in zip(plain, bounds[:-1], bounds[1:], strict=True))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit values; NULL counts as empty."""
        split = [(t if b"<" in t else t.lower()).split() for t in (t or b"" for t in texts)]
        known = [list(map(self.get, words)) for words in split]
        self._learn({w for words, ids in zip(split, known, strict=True) if None in ids for w, i in zip(words, ids, strict=True) if i is None})
        return [
            b"".join([self[w] if i is None else i for w, i in zip(words, ids, strict=True)] if None in ids else ids)
            for words, ids in zip(split, known, strict=True)
        ]


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The words that this process has seen under a tokenizer, kept from one task to the next."""
    return WordTokens(definition)
