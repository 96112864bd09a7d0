"""Splitting many texts at once into the pieces that tokenizers work on.

The texts of a block are joined and cut with array operations on their code
points, and every piece gets a 64-bit key, so that work on a piece can be done
once for all its occurrences.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

OTHER, LETTER, NUMBER, SPACE = range(4)
CODE_POINTS = 0x110000
#: No letter, number or white space lies beyond.
ASSIGNED = 0x34000
APOSTROPHE = 39

#: Endings that are cut off as pieces of their own.
SHORT_ENDINGS = ("'s", "'t", "'m", "'d")
LONG_ENDINGS = ("'re", "'ve", "'ll")


@cache
def kinds() -> np.ndarray:
    """The kind of every code point, as the tokenizers library's pattern engine sees it."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    table = np.zeros(CODE_POINTS, np.uint8)
    plain = [*range(0xD800), *range(0xE000, ASSIGNED)]
    places, text = np.array(plain), "".join(map(chr, plain))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (begin, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            table[places[begin:end]] = kind
    return table


@cache
def _code_keys() -> np.ndarray:
    """A well-mixed 64-bit number for each code point."""
    x = np.arange(1, CODE_POINTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


STEP = 0xD1342543DE82EF95
STEP_BACK = pow(STEP, -1, 1 << 64)


@cache
def _powers(base: int, log_size: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for i in range(log_size):
        out = np.concatenate((out, out * np.uint64(pow(base, 1 << i, 1 << 64))))
    return out


class Pieces:
    """The pieces of some texts, in order.

    ``text`` is the texts joined; ``starts`` and ``ends`` delimit the pieces there;
    ``bounds[i]:bounds[i + 1]`` are the pieces of text i.
    """

    def __init__(self, texts: list[str], spaced: bool):
        """spaced: a space joins the piece after it and white space is kept; otherwise white space
        is left out and each digit is a piece."""
        self.text = "".join(texts)
        code = self.code = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = self.offsets = np.cumsum([0, *map(len, texts)])
        n = len(code)
        first = np.zeros(n + 1, bool)
        first[offsets] = True
        kind = self.kind = kinds()[code]
        white = kind == SPACE
        change = first[:n].copy()
        change[1:] |= kind[1:] != kind[:-1]
        after_blank = np.zeros(n, bool)
        if spaced:
            after_blank[1:] = (code[:-1] == 32) & ~first[1:n]
            start = change & ~(after_blank & ~white)
            start[:-1] |= white[:-1] & ~white[1:] & ~first[1:n]
        else:
            start = change | (kind == NUMBER)
        marks = np.flatnonzero((code == APOSTROPHE) & change & ~after_blank)
        for i in marks.tolist():
            size = 2 if self.text[i:i + 2] in SHORT_ENDINGS else 3 if self.text[i:i + 3] in LONG_ENDINGS else 0
            if size and not first[i + 1:i + size].any():
                start[i + 1:i + size] = False
                if i + size < n:
                    start[i + size] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], n) if len(starts) else starts
        if not spaced:
            kept = ~white[starts]
            starts, ends = starts[kept], ends[kept]
        self.starts, self.ends, self.bounds = starts, ends, np.searchsorted(starts, offsets)

    def keys(self) -> np.ndarray:
        """A 64-bit key of each piece's characters."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        log_size = len(self.code).bit_length()
        sums = np.zeros(len(self.code) + 1, np.uint64)
        np.cumsum(_code_keys()[self.code] * _powers(STEP, log_size)[:len(self.code)], out=sums[1:])
        return (sums[self.ends] - sums[self.starts]) * _powers(STEP_BACK, log_size)[self.starts]


class PieceCache:
    """Values of pieces, each computed once while it is remembered.

    When the newer half is full it becomes the older half, so pieces that keep coming stay known.
    """

    def __init__(self, compute, limit: int = 150_000):
        """compute: takes a list of different pieces and returns a value for each."""
        self.compute, self.limit, self.newer, self.older = compute, limit, {}, {}

    def of(self, pieces: Pieces) -> tuple[list, np.ndarray]:
        """The values of the different pieces, and for each piece the index of its value."""
        index, keys = pd.factorize(pieces.keys())
        at = np.zeros(len(keys), np.int64)
        at[index[::-1]] = np.arange(len(index))[::-1]  # of equal pieces, the first is written last
        if len(self.newer) > self.limit:
            self.newer, self.older = {}, self.newer
        keys, newer, older = keys.tolist(), self.newer, self.older
        values = [newer.get(k) for k in keys]
        missing = []
        for i in [i for i, v in enumerate(values) if v is None]:
            found = older.get(keys[i])
            if found is None:
                missing.append(i)
            else:
                values[i] = newer[keys[i]] = found
        if missing:
            begin, end = pieces.starts[at[missing]].tolist(), pieces.ends[at[missing]].tolist()
            for i, value in zip(missing, self.compute([pieces.text[i:j] for i, j in zip(begin, end)]), strict=True):
                values[i] = newer[keys[i]] = value
        return values, index


def ragged(values: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given sizes, joined in the order of ``index``."""
    begins, taken = np.cumsum(sizes) - sizes, sizes[index]
    return values[np.repeat(begins[index] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]
