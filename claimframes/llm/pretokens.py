"""Splitting batches of texts into the words that a byte-level BPE vocabulary merges within.

Words are found for a whole batch at once by comparing character classes, so the cost per
character is a few array operations. Equal words of a batch are listed once; encoders keep
the tokens of words they have met in a bounded memo.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import repeat

import numpy as np

OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
BATCH_CHARS = 1 << 18
# Between two ASCII letters a space always opens a new word, whatever surrounds them.
SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
WHITE_SPACE = "\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def kinds_of(signs: np.ndarray) -> np.ndarray:
    """The class of each code point of an array."""
    return _classes()[signs]


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(1 << 20)


def stretch_keys(signs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each stretch of the signs; equal stretches have equal keys anywhere."""
    up, down = _kept_powers() if len(signs) < 1 << 20 else _new_powers(len(signs) + 1)
    sums = np.zeros(len(signs) + 1, np.uint64)
    np.cumsum((signs + np.uint64(1)) * up[:len(signs)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def cut(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """A long text in pieces of about `size` characters that split into the same words as the whole."""
    at = 0
    while len(text) - at > size and (found := SAFE_CUT.search(text, at + size)):
        yield text[at:found.start()]
        at = found.start()
    yield text[at:] if at else text


def batches(texts: list[str], size: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in groups of about `size` characters, with the index of each; long texts come in pieces."""
    where, held, total = [], [], 0
    for i, text in enumerate(texts):
        for piece in cut(text, size):
            where.append(i)
            held.append(piece)
            total += len(piece)
            if total >= size:
                yield where, held
                where, held, total = [], [], 0
    if held:
        yield where, held


def split_words(texts: list[str], specials: tuple[str, ...] = ()) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct words, index of each word of the texts in that list, words per text).

    A word is a run of letters, of digits or of other signs with at most one space before it,
    an English contraction such as 's, or white space that no word takes. A special token's
    string is a word of its own and breaks those beside it.
    """
    joined = "\0".join(texts) + "\0"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind = kinds_of(chars)
    kind[ends] = BREAK
    opens = np.ones(len(chars) + 1, bool)
    opens[1:-1] = kind[1:] != kind[:-1]
    last = (kind[:-1] == SPACE) & (kind[1:] < SPACE)
    for special in specials:
        for found in re.finditer(re.escape(special), joined) if special in joined else ():
            a, b = found.span()
            kind[a:b] = BREAK
            last[max(a - 1, 0):b] = False
            opens[a:b + 1] = [True, *repeat(False, b - a - 1), True]
    opens[ends] = True
    opens[:-2] |= last
    opens[1:-1] &= ~(last & (chars[:-1] == 32))
    quotes = np.flatnonzero(chars[:-1] == 39)
    for i in quotes[opens[quotes] & (kind[quotes + 1] == LETTER)].tolist():
        n = 2 if joined[i + 1] in "stmd" else 3 if joined[i + 1:i + 3] in ("re", "ve", "ll") else 0
        if n:
            opens[i + 1:i + n] = False
            opens[i + n] = True
    starts = np.flatnonzero(opens)
    lengths = np.diff(starts)
    starts = starts[:-1]
    real = np.ones(len(starts), bool)
    real[np.searchsorted(starts, ends)] = False
    starts, lengths = starts[real], lengths[real]
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return [], starts, counts

    keys = stretch_keys(chars, starts, starts + lengths)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    if not _same_words(chars, starts, lengths, first[which]):
        return _split_by_text(joined, starts, lengths, counts)
    words = [joined[a:b] for a, b in zip(starts[first].tolist(), (starts + lengths)[first].tolist())]
    return words, which, counts


def _same_words(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: np.ndarray) -> bool:
    """Whether every word has the characters of the word that stands for its key."""
    if (lengths != lengths[model]).any():
        return False
    moved = np.repeat(starts[model] - starts, lengths)
    own = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(moved))
    return bool((chars[own] == chars[own + moved]).all())


def _split_by_text(joined: str, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray):
    """The same result for a batch where two different words share a key."""
    index: dict[str, int] = {}
    which = np.array([index.setdefault(joined[a:a + n], len(index)) for a, n in zip(starts.tolist(), lengths.tolist())])
    return list(index), which, counts


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of consecutive stretches, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


class WordEncoder:
    """Token ids of texts, word by word.

    It remembers the words it met: when `most` are new since the last turn, those not met
    again since then are forgotten, so frequent words stay and memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], specials: tuple[str, ...] = (), most: int = 100_000):
        self.encode, self.specials, self.most = encode, specials, most
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def known(self, words: list[str]) -> list[bytes]:
        """The ids of each word as packed 32-bit integers."""
        recent, older, new = self.recent, self.older, []
        for word in words:
            if word not in recent:
                if found := older.get(word):
                    recent[word] = found
                else:
                    new.append(word)
        for word, ids in zip(new, self.encode(new)) if new else ():
            recent[word] = array("I", ids).tobytes()
        packed = list(map(recent.__getitem__, words))
        if len(recent) > self.most:
            self.recent, self.older = {}, recent
        return packed

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text)."""
        parts, totals = [np.empty(0, np.uint32)], np.zeros(len(texts), np.int64)
        for where, pieces in batches(texts):
            words, which, counts = split_words(pieces, self.specials)
            packed = self.known(words)
            sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            flat, each = np.frombuffer(b"".join(packed), np.uint32), sizes[which]
            parts.append(flat[ragged((np.cumsum(sizes) - sizes)[which], each)])
            ends = np.concatenate([[0], np.cumsum(each)])[np.cumsum(counts)]
            np.add.at(totals, where, np.diff(ends, prepend=0))
        return np.concatenate(parts), totals
