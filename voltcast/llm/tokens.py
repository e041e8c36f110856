"""Token ids of whole texts, with the pieces already seen kept in memory.

The tokenizers library spends microseconds per word. Text is mostly known words, and a tokenizer
that drops white space gives a word the same ids wherever it stands. So words are cut into the pieces
that the tokenizer itself would make, words and marks, and ids are looked up per piece.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

#: Appended to every document.
END_ID = 1
#: Pieces kept per process, some 250 bytes each; when full the table starts anew.
PIECES_KEPT = 600_000
VOCABULARY = "word_bpe_49k.json"

#: Latin-1 letters, digits and blanks, and the pieces into which the vocabulary's tokenizer cuts lower-case text of them.
LETTERS, DIGITS, BLANKS = r"a-zA-Z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\xFF", r"0-9\xB2\xB3\xB9\xBC-\xBE", r"\x09-\x0D\x20\x85\xA0"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{LETTERS}{DIGITS}{BLANKS}]+")

#: Other scripts, and names of special tokens: the tokenizer takes words that hold them whole.
UNUSUAL = re.compile(r"[^\x00-\xFF]|<\|")

_encoders: dict[int, "WordEncoder"] = {}


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer's definition, read once where the job is planned and sent along with the code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> "WordEncoder":
    """The encoder of this process for a tokenizer."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


class WordEncoder(dict):
    """Lower-case pieces of text to their ids as little-endian unsigned 32-bit integers, worked out when first asked for.

    For tokenizers that split at white space and drop it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = array("I", [END_ID]).tobytes()
        # Byte-level models spell bytes as printable characters.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(256)}
        probes = ("The", "été", "Übergrößen", "ñandú,", "Wort.", "a", "ÀÞÿ", "internationalisation", "it's", "x²:12%")
        self.direct = all(self._pieces(w) == self._whole(w) for w in probes)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECES.findall(text.lower())))

    def __missing__(self, piece: str) -> bytes:
        if len(self) > PIECES_KEPT:
            self.clear()
        # Pieces go straight to the model, which takes a fifth of the time.
        self[piece] = ids = array("I", [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.spelling))]).tobytes()
        return ids

    def word(self, word: str) -> bytes:
        return self._pieces(word) if self.direct and not UNUSUAL.search(word) else self._whole(word)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, END_ID last; null counts as empty."""
        text = text or ""
        if self.direct and not UNUSUAL.search(text):
            return self._pieces(text) + self.end
        return b"".join(map(self.word, text.replace("\n", " ").split(" "))) + self.end
