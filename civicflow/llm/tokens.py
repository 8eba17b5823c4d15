"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

The tokenizers used here never join characters across white space, so a text's ids are those of its
white-space separated pieces, one after the other.  Pieces repeat, so each worker keeps the ids of
those it has met; the result is the same as encoding the whole text at once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack
from unicodedata import normalize

#: Pieces that a worker has met lately, and as many before, are remembered; bounds its memory to about 150 MB.
REMEMBERED_PIECES = 400_000
#: ASCII marks that the tokenizer splits off words; one run of them ends a word on its own.
_MARKS = b".,;:!?#$%&*|()-"


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class PieceIds(dict):
    """Little-endian unsigned 32-bit ids of each white-space separated piece, found on first use."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.earlier: dict[bytes, bytes] = {}
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer = Tokenizer.from_file(path)
        #: With lower-casing and punctuation of its own, "Word," has the ids of "word" and ",".
        self.splits_marks = self._encode(b"Ab,") == self._encode(b"ab") + self._encode(b",")
        #: Where a plain word is one unit of the model, the model alone finds its ids, much faster.
        self.plain_words = self.splits_marks and all(
            self._model_ids(word) == self._encode(word.encode()) for word in ("a", "words", "qzxv", "\u00c9t\u00e9"))

    def _encode(self, piece: bytes) -> bytes:
        ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _model_ids(self, word: str) -> bytes:
        """Ids of a word of letters; the model alone is much faster than all steps of the tokenizer."""
        mapped = word.lower() if word.isascii() else self.letters.pre_tokenize_str(normalize("NFC", word).lower())[0][0]
        ids = [token.id for token in self.tokenizer.model.tokenize(mapped)]
        return pack(f"<{len(ids)}I", *ids)

    def start_anew(self) -> None:
        """Keep what was met lately as the earlier pieces, and forget those before."""
        self.earlier = dict(self)
        self.clear()

    def __missing__(self, piece: bytes) -> bytes:
        if (found := self.earlier.get(piece)) is not None:
            self[piece] = found
            return found
        if self.plain_words and piece.isalpha():  # ASCII letters only, the most frequent case
            found = self[piece] = self._model_ids(piece.decode())
            return found
        word = piece.lower() if self.splits_marks and b"<|" not in piece else piece
        if word != piece:
            found = self[word]
        else:
            stem = piece.rstrip(_MARKS) if self.splits_marks and b"<|" not in piece else piece
            text = stem.decode()
            if stem and stem != piece and text[-1].lower().isalnum():
                found = self[stem] + self[piece[len(stem):]]
            elif self.plain_words and stem == piece and text.isalpha() and text.lower().isalpha() and "\u03a3" not in text:
                found = self._model_ids(text)
            else:
                found = self._encode(piece)
        self[piece] = found
        return found


@lru_cache(maxsize=2)
def _pieces(path: str) -> PieceIds:
    return PieceIds(path)


def forget_pieces() -> None:
    _pieces.cache_clear()


def encode(text: str | None, path: str) -> bytes:
    """Ids of a whole text (null: none) as little-endian unsigned 32-bit integers."""
    pieces = _pieces(path)
    if len(pieces) > REMEMBERED_PIECES:
        pieces.start_anew()
    return b"".join(map(pieces.__getitem__, (text or "").encode("utf-8", "replace").split()))
