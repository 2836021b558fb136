"""Text to token ids with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array

from storelens.llm.common import WordCache, kept

# Byte-level tokenizers write bytes that don't print as characters from 256 on.
_PRINTED = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
_BYTES = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_WRITTEN = [_BYTES.get(b, chr(b)) for b in range(256)]


def _byte_text(letters: str) -> str:
    """Letters as byte-level tokenizers write them; those of ASCII stay."""
    return letters if letters.isascii() else "".join([_WRITTEN[b] for b in letters.encode()])


# Where white space runs together, a tokenizer may join it into one token.
_RUN = re.compile(r"\s\s(?:\s|\Z)")
# A text with such a run has one of these, which are quicker to look for.
_SIGNS = ["  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Byte-pair tokenizers split a text at white space before they merge, so
    the ids of a text are those of its words in a row. Each distinct word,
    with the space or line break before it, is encoded once and remembered.
    Texts with longer runs of white space are encoded as a whole. The names of
    special tokens are ordinary text. ``words`` limits how many are remembered: fewer
    take less memory and more time.
    """

    def __init__(self, path: str, words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.normal = self.tokenizer.model, self.tokenizer.normalizer is not None
        self.first = WordCache(self.whole, words // 10)
        self.later = WordCache(self.word, words)
        # What stands before a word after a space; None if the tokenizer isn't byte-level.
        (sample, _), *_ = self.pieces(" aé") or [("", None)]
        self.lead = sample[:-3] if sample.endswith(_byte_text("aé")) else None
        self.lower = self.pieces("A")[:1] == self.pieces("a")[:1]

    def pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return split.pre_tokenize_str(normal.normalize_str(text) if normal else text) if split else []

    def word(self, word: str) -> bytes:
        """Ids of a word after a space or line break.

        Letters alone are one piece and need only the tokenizer's model; a comma or full
        stop after them is another piece.
        """
        if self.lead is not None:
            if word.isalpha():
                if word.isascii() or not self.normal:
                    piece = self.lead + _byte_text(word.lower() if self.lower else word)
                    return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
            elif word[-1:] in (",", ".") and word[:-1].isalpha():
                return self.later[word[:-1]] + self.first[word[-1]]
        return self.whole(word if word[:1] == "\n" else f" {word}")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(sign in text for sign in _SIGNS) and _RUN.search(text):
            return self.whole(text)
        first, *later = text.replace("\n", " \n").split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


def encoder(path: str, words: int = 1_000_000) -> Encoder:
    """The process's encoder of a tokenizer file, loaded once."""
    return kept(Encoder, path, words)
