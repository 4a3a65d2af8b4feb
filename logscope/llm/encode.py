"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

Most words of a corpus repeat, so ids are kept per lower-cased word, without the
signs that close it. That gives the tokenizer's own ids when it lower-cases, drops
white space and ends each piece with a word-end token.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: Words that one Python worker keeps at most, and texts that it splits at a time.
KEPT_WORDS, TEXTS = 500_000, 500
#: Unicode's White_Space characters, which separate pieces.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A sign between a letter or number and a space, which is a piece of its own.
CLOSING = re.compile(r"[.,;:!?] (?<=[^\W_]..)")


@lru_cache(1)
def _piece_pattern() -> re.Pattern:
    """Contractions, letter runs, single numbers, and runs of anything else but white space."""
    kinds = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in kinds:
            runs = kinds[kind]
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in kinds[k]) for k in "LN")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{SPACE}{letters}{numbers}]+")


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.bare = Tokenizer(self.full.model)
        self.bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.size = self.full.get_vocab_size()
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for word, i in self.full.get_vocab().items() if word.endswith("</w>")]] = True
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible and b != 32]
        # The byte alphabet: visible Latin-1 characters stand for themselves, the others for 256 and up.
        self.alphabet = np.arange(256, dtype="<u4")
        self.alphabet[hidden] = [256 + (b > 32) + at for at, b in enumerate(hidden)]
        #: Ids of words and of the pieces in them.
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; NULL counts as empty."""
        return [ids for at in range(0, len(texts), TEXTS) for ids in self._encode(texts[at : at + TEXTS])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self._words((text or "").replace("\n", " ")) for text in texts]
        known = self.known
        self._learn(list(set(chain.from_iterable(split)).difference(known)))
        ids = [b"".join([known[word] for word in words]) for words in split]
        # The words met first are mostly the frequent ones.
        if len(known) > KEPT_WORDS:
            self.known = dict(islice(known.items(), KEPT_WORDS // 2))
        return ids

    def _words(self, text: str) -> list[str]:
        """The lower-cased words of ``text``; those with special tokens stay as they are, after a line end."""
        if any(token in text for token in self.special):
            words = text.split(" ")
            return ["\n" + w if any(token in w for token in self.special) else self._lower(w) for w in words]
        return CLOSING.sub(r" \g<0>", self._lower(text)).split(" ")

    def _lower(self, text: str) -> str:
        # Lower-casing goes letter by letter, so a final sigma keeps its usual form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _learn(self, words: list[str]) -> None:
        # A word of letters is one piece, so only the others need the pattern.
        pieces = set(filter(str.isalpha, words))
        mixed = [word for word in words if word not in pieces]
        for word in [w for w in mixed if w.startswith("\n")]:
            self.known[word] = np.array(self.full.encode(word[1:], add_special_tokens=False).ids, "<u4").tobytes()
        mixed = [word for word in mixed if not word.startswith("\n")]
        found = [_piece_pattern().findall(word) for word in mixed]
        self._learn_pieces(pieces.union(*found).difference(self.known))
        self.known.update(zip(mixed, [b"".join([self.known[piece] for piece in own]) for own in found]))

    def _learn_pieces(self, pieces: set[str]) -> None:
        if not pieces:
            return
        new = list(pieces)
        letters = np.frombuffer(" ".join(new).encode(), "u1")
        spelled = self.alphabet[letters].tobytes().decode("utf-32-le")
        ids = np.array(self.bare.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        data = ids.tobytes()
        self.known.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``TEXTS`` at a time, so that few texts and their ids are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def id_type(count: int) -> np.dtype:
    """The smallest little-endian unsigned integers that tell ``count`` values apart."""
    return np.min_scalar_type(count - 1).newbyteorder("<")


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(path)
