"""Token ids of a text's words, each encoded once and remembered in bounded memory."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from itertools import islice

import numpy as np

class WordIds:
    """Token ids of words, for tokenizers whose tokens never reach across words.

    ``encode`` turns a list of words into the bytes of their 32-bit ids.  Frequent
    words survive when the memory is full; words over ``longest`` are not kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = 200_000, longest: int = 40):
        self.encode, self.size, self.longest = encode, size, longest
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        if None in found:
            gaps = [at for at, ids in enumerate(found) if ids is None]
            new = {word: self.older.get(word) for word in {words[at] for at in gaps}}
            missing = [word for word, ids in new.items() if ids is None]
            new.update(zip(missing, self.encode(missing) if missing else []))
            for at in gaps:
                found[at] = new[words[at]]
            if len(self.known) > self.size:
                self.known, self.older = {}, self.known
            self.known.update(new if max(map(len, new)) <= self.longest else
                              {word: ids for word, ids in new.items() if len(word) <= self.longest})
        return found


class LowerCaseWords:
    """Ids of stretches of text for a lower-casing word BPE whose words end in a marked token.

    The words of a stretch are its runs of letters, single digits, runs of other
    characters, and English endings like ``'s``.
    """

    WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")

    def __init__(self, tokenizer, word_end: str = "</w>"):
        self.encode_whole = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(word_end)]] = True
        # Names of special tokens, and separators that Python takes for white space but the tokenizer does not.
        self.marks = [*"\x1c\x1d\x1e\x1f", *(t.content for t in tokenizer.get_added_tokens_decoder().values())]
        self.words = WordIds(self.encode_words)

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.encode_whole([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_words(self, words: list[str]) -> list[bytes]:
        # Python counts characters such as a half or a superscript two as letters of a word.
        mixed = [word for word in words if word[0].isalnum() and not word.isalpha() and not word.isdecimal()]
        apart = {word: self.encode_text(word).tobytes() for word in mixed}
        ids = self.encode_text(" ".join(word for word in words if word not in apart))
        data, cuts = ids.tobytes(), [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        pieces = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        return [apart[word] if word in apart else next(pieces) for word in words]

    def __call__(self, stretches: list[str]) -> list[bytes]:
        joined = "".join(stretches)
        odd = {}
        if any(mark in joined for mark in self.marks):
            odd = {s: self.encode_text(s).tobytes() for s in stretches if any(mark in s for mark in self.marks)}
        split = [() if s in odd else self.WORD.findall(self.plain(s)) for s in stretches]
        ids = iter(self.words([word for words in split for word in words]))
        return [odd[s] if s in odd else b"".join(islice(ids, len(words))) for s, words in zip(stretches, split)]

    @staticmethod
    def plain(stretch: str) -> str:
        if stretch.isascii():
            return stretch.lower()
        return unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
