"""Token ids of texts as little-endian 32-bit bytes, with repeated words encoded once."""

from __future__ import annotations

import os
import re

import numpy as np

WORDS_KEPT = 600_000
WORDS_AT_ONCE = 256
BARE = "\0"
MARKS = ".,!?;:*#$%&|"


class WordEncoder:
    """The ids of ``Tokenizer.encode`` for a byte-level BPE, word by word.

    Such a tokenizer always starts a new word at a space between two characters
    that aren't white space, and a line break there is a part of its own. Texts
    are cut at both, and each distinct word is encoded once, as long as it is
    among the words kept. Marks that end a word are a part of their own after a
    letter, so they are encoded apart.
    """

    lone_space = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Ids by word with the space before it; BARE in front marks a line's first word, which has none.
        self.line_break = {"\n": self._encode(["\n"])[0].tobytes()}
        self.known: dict[str, bytes] = dict(self.line_break)
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.has_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space; many go in one text, and ids with a space start the next word."""
        lots = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        found = []
        for lot, ids in zip(lots, self._encode([" " + " ".join(lot) for lot in lots])):
            ends = [*(4 * np.flatnonzero(self.has_space[ids])).tolist(), 4 * len(ids)]
            ids = ids.tobytes()
            found += [ids[a:b] for a, b in zip(ends, ends[1:])]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes per id."""
        if len(self.known) > WORDS_KEPT:
            self.known = dict(self.line_break)
        cut = [(BARE + text.replace("\n", f" \n {BARE}")).split(" ") for text in texts]
        new = set().union(*cut).difference(self.known)
        # Other white space next to a space or line break leaves a word empty or with white space at an end.
        wide = {w for w in new if (core := w[w[:1] == BARE:]).strip() != core or not core}
        marked = [(word, core, BARE + word[len(core):]) for word in new - wide
                  if (core := word.rstrip(MARKS)) != word and core[-1:].isalpha()]
        parts = (new - wide - {word for word, _, _ in marked}).union(*(m[1:] for m in marked)).difference(self.known)
        bare = [part for part in parts if part[0] == BARE]
        spaced = list(parts.difference(bare))
        self.known.update(zip(bare, (ids.tobytes() for ids in self._encode([part[1:] for part in bare]))))
        self.known.update(zip(spaced, self._encode_words(spaced)))
        self.known.update({word: self.known[core] + self.known[marks] for word, core, marks in marked})
        return [self._encode_wide(text) if BARE in text or wide and wide.intersection(words) else
                b"".join(map(self.known.__getitem__, words)) for text, words in zip(texts, cut)]

    def _encode_wide(self, text: str) -> bytes:
        first, *later = self.lone_space.split(text)
        return b"".join(ids.tobytes() for ids in self._encode([first, *(" " + word for word in later)]))
