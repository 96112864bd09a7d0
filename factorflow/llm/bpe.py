"""Byte-pair encoding and decoding with a vocabulary file of the tokenizers library.

A segment tree over the ranks of adjacent pairs finds each merge: its root is
the leftmost pair of lowest rank, and a merge changes three leaves, each with
one update per level. The trees of many words are kept in one array and
advance together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from factorflow.llm.pieces import PieceCache, Pieces
from factorflow.llm.tables import read_documents, text_blocks
from factorflow.session import ship_package

NO_PAIR = np.iinfo(np.int64).max
#: Tree leaves that are worked on at once.
MAX_LEAVES = 1 << 17


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes lower-case words whose last symbol carries the end-of-word mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        vocab, self.mark = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = np.full(self.size, "", object)
        self.decimal = np.array([str(i) for i in range(self.size)], object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + self.mark] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; -1 where it never merges."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def _merge(self, words: list[bytes], leaves: int) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of words of at most ``leaves`` bytes, and how many each word has."""
        n, width = len(words), leaves + 2  # a free cell before and after each word
        sizes = np.array([len(w) for w in words])
        cells = np.arange(leaves) < sizes[:, None]
        symbol = np.full((n, width), -1)
        symbol[:, 1:-1][cells] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        row = np.arange(n)
        symbol[row, sizes] = self.last[[w[-1] for w in words]]
        following, before = np.tile(np.arange(1, width + 1), (n, 1)), np.tile(np.arange(-1, width - 1), (n, 1))
        entry = lambda rank, place: np.where(rank >= 0, rank * width + place, NO_PAIR)
        tree = np.full((n, 2 * leaves), NO_PAIR)
        tree[:, leaves:] = entry(self._rank(symbol[:, 1:-1], symbol[:, 2:]), np.arange(1, leaves + 1))
        level = leaves // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2

        def update(row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
            at = place - 1 + leaves
            tree[row, at] = value
            while at[0] > 1:
                at = at // 2
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])

        row = row[tree[:, 1] != NO_PAIR]
        while len(row):
            rank, left = np.divmod(tree[row, 1], width)
            right = following[row, left]
            symbol[row, left], symbol[row, right] = self.merged[rank], -1
            beyond, ahead = following[row, right], before[row, left]
            following[row, left], before[row, beyond] = beyond, left
            update(row, right, np.full(len(row), NO_PAIR))
            update(row, left, entry(self._rank(symbol[row, left], symbol[row, beyond]), left))
            some = ahead > 0
            if some.any():
                r, a = row[some], ahead[some]
                update(r, a, entry(self._rank(symbol[r, a], symbol[r, left[some]]), a))
            row = row[tree[row, 1] != NO_PAIR]
        kept = symbol >= 0
        return symbol[kept], kept.sum(axis=1)

    def shown(self, words: list[str]) -> list[tuple[int, str, str]]:
        """Of each word: the number of ids, the ids in decimal and the decoded tokens, both joined by spaces."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        by_size: dict[int, list[int]] = {}
        for i, w in enumerate(coded):
            by_size.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(i)
        found: list = [None] * len(words)
        for leaves, members in by_size.items():
            step = max(1, MAX_LEAVES // leaves)
            for k in range(0, len(members), step):
                some = members[k:k + step]
                ids, counts = self._merge([coded[i] for i in some], leaves)
                decimal, tokens, begin = self.decimal[ids].tolist(), self.tokens[ids].tolist(), 0
                for i, n in zip(some, counts.tolist(), strict=True):
                    found[i] = (n, " ".join(decimal[begin:begin + n]), " ".join(tokens[begin:begin + n]))
                    begin += n
        return found


def normalise(text: str) -> str:
    """Composed characters in lower case, letter by letter (so a final sigma is an ordinary one)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_texts(texts: list[str], encoder: WordEncoder, words: PieceCache) -> list[tuple[int, str, str]]:
    """As ``WordEncoder.shown``, for whole texts. Strings of special tokens become those tokens."""
    special = re.compile("(" + "|".join(map(re.escape, encoder.special)) + ")") if encoder.special else None
    parts, owner = [], []
    for i, text in enumerate(texts):
        for part in special.split(text) if special and "<" in text else [text]:
            parts.append(part)
            owner.append(i)
    pieces = Pieces(["" if p in encoder.special else normalise(p) for p in parts], spaced=False)
    values, index = words.of(pieces)
    counts, ids, tokens = (np.array([v[i] for v in values], kind)[index] for i, kind in enumerate((np.int64, object, object)))
    found: list[list[tuple[int, str, str]]] = [[] for _ in texts]
    for k, (i, part) in enumerate(zip(owner, parts, strict=True)):
        if part in encoder.special:
            found[i].append((1, str(encoder.special[part]), part))
        elif (begin := pieces.bounds[k]) < (end := pieces.bounds[k + 1]):
            found[i].append((int(counts[begin:end].sum()), " ".join(ids[begin:end].tolist()), " ".join(tokens[begin:end].tolist())))
    return [f[0] if len(f) == 1 else (sum(x[0] for x in f), " ".join(x[1] for x in f), " ".join(x[2] for x in f)) for f in found]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: ``n_tokens``, and digests of its ids and of the text decoded from them.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces), ``decoded_sha256``. The vocabulary has no decoder, so the decoded text
    is its tokens joined by spaces. Null, empty and blank texts have no tokens.
    Repeated rows come out repeated; an empty table gives an empty result.

    vocabulary: path of a word-level BPE file, readable on every executor.
    """
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        words = PieceCache(encoder.shown)
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for block in text_blocks(batches):
            rows = encode_texts([t or "" for t in block.column("text").to_pylist()], encoder, words)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([n for n, _, _ in rows], pa.int64()),
                 pa.array([digest(ids) for _, ids, _ in rows], pa.string()), pa.array([digest(t) for _, _, t in rows], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def corpus_encoding(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document with the 49k word vocabulary."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_documents(spark, tables_dir), os.path.join(folder, "word_bpe_49k.json"))
