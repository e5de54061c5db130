"""Byte-pair encoding and decoding with a public vocabulary file.

A word's parts stand in one short array with the merge rank of every adjacent
pair beside it.  The lowest rank is found by a scan, its boundary is deleted
and the two neighbouring ranks are looked up anew, until no pair can merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A word always begins at a space that follows something other than white space,
# so texts can be cut there first; most pieces are then single, well-known words.
PIECE = re.compile(r" ?[^ ]*(?:(?<=\s) [^ ]*)*")
# A scan of the ranks is quickest for short words; longer ones use a heap.
SHORT_WORD = 200
CACHED_PIECES = 600_000
# Texts are cut together until they reach this many characters, which bounds the memory it takes.
CHARACTERS_AT_ONCE = 4_000_000
_NO_MERGE = 1 << 60


def byte_characters() -> dict[int, str]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PieceIds(dict):
    """Ids of pieces seen lately, as little-endian 32-bit numbers; emptied when full.

    With ``after_space``, keys lack the space before them.
    """

    def __init__(self, encode, after_space: bool = False):
        super().__init__()
        self.encode, self.after_space = encode, after_space

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = self.encode(" " + piece if self.after_space else piece)
        return ids


class PlainTexts:
    """Ids of texts without special tokens, joined from those of their pieces."""

    def __init__(self, encode):
        self.pieces, self.words = PieceIds(encode), PieceIds(encode, after_space=True)

    def of_words(self, piece: str, encode_word) -> bytes:
        """Ids of a piece from those of its words; ``encode_word`` gives them for a single word."""
        after = piece[1:] if piece[:1] == " " else piece
        if after.isalpha():
            return encode_word(piece)
        if after is not piece:
            # Whatever follows the letters, a single character is a word of its own, and so is a line break between two words.
            if after[:-1].isalpha():
                return self.words[after[:-1]] + self.pieces[after[-1]]
            line, _, rest = after.partition("\n")
            if line and rest and not line[-1].isspace() and not rest[0].isspace():
                return self.words[line] + self.pieces["\n"] + self.pieces[rest]
        words = WORD.findall(piece)
        if len(words) == 1:
            return encode_word(piece)
        return b"".join([self.words[w[1:]] if w[0] == " " and len(w) > 1 else self.pieces[w] for w in words])

    def of_text(self, text: str) -> bytes:
        """Ids of one text."""
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def of_texts(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of several texts that are not empty."""
        first, held = 0, 0
        for k, text in enumerate(texts, 1):
            held += len(text)
            if held >= CHARACTERS_AT_ONCE or k == len(texts):
                yield from self._cut_at_spaces(texts[first:k])
                first, held = k, 0

    def _cut_at_spaces(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts cut at every space, each different part being looked up once.

        Where a part is empty or ends in white space, it belongs together with
        the next one; such texts are cut by :meth:`of_text`.
        """
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        parts, bounds = cut.values.dictionary_encode(), cut.offsets.to_numpy()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = parts.indices.to_numpy().astype(np.int64)
        complete = np.array([part != "" and not part[-1].isspace() for part in different])
        ids = [self.words[part] if whole else b"" for part, whole in zip(different, complete.tolist())]
        apart = np.logical_and.reduceat(complete[numbers], bounds[:-1])
        # No space stands before a text's first part.
        ids += [self.pieces[different[k]] if ok else b"" for k, ok in zip(numbers[bounds[:-1]].tolist(), apart.tolist())]
        numbers[bounds[:-1]] = len(different) + np.arange(len(texts))
        lengths = np.array([len(i) // 4 for i in ids])
        many = lengths[numbers]
        ends = np.cumsum(many)
        places = np.repeat((np.cumsum(lengths) - lengths)[numbers] - ends + many, many)
        places += np.arange(len(places))
        found, start = np.frombuffer(b"".join(ids), dtype="<u4")[places], 0
        for text, end, ok in zip(texts, ends[bounds[1:] - 1].tolist(), apart.tolist()):
            yield found[start:end].tobytes() if ok else self.of_text(text)
            start = end


class BytePairs:
    """The encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        to_byte = {c: b for b, c in byte_characters().items()}
        self.byte_ids = [vocabulary[c] for _, c in sorted(byte_characters().items())]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): k for k, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        bytes_of |= {i: token.encode() for token, i in self.special.items()}
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.all_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.plain = PlainTexts(lambda piece: self.plain.of_words(piece, self._packed_word))

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._encode_long_word(parts)
        known, merged = self.ranks, self.merged
        ranks = [known[pair] if pair in known else _NO_MERGE for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == _NO_MERGE:
                break
            at = ranks.index(best)
            parts[at] = new = merged[best]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                pair = (new, parts[at + 1])
                ranks[at] = known[pair] if pair in known else _NO_MERGE
            if at:
                pair = (parts[at - 1], new)
                ranks[at - 1] = known[pair] if pair in known else _NO_MERGE
        return parts

    def _encode_long_word(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with the next merge taken from a heap."""
        size = len(parts)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        waiting = [(self.ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            right = after[at]
            if parts[at] < 0 or right >= size or self.ranks.get((parts[at], parts[right])) != rank:
                continue
            parts[at], parts[right] = self.merged[rank], -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size and (r := self.ranks.get((parts[left], parts[after[left]]))) is not None:
                    heappush(waiting, (r, left))
        return [p for p in parts if p >= 0]

    def _packed_word(self, word: str) -> bytes:
        ids = self.encode_word(word.encode("utf-8", "replace"))
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit numbers; none for a null text."""
        if not text:
            return b""
        found, at = [], 0
        for special in self.special_pattern.finditer(text):
            found += self.plain.of_text(text[at:special.start()]), self.special[special[0]].to_bytes(4, "little")
            at = special.end()
        return b"".join([*found, self.plain.of_text(text[at:])])

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of every text, as :meth:`encode` gives them."""
        texts = list(texts)
        plain = [bool(text) and not self.special_pattern.search(text) for text in texts]
        found = self.plain.of_texts([text for text, is_plain in zip(texts, plain) if is_plain])
        for text, is_plain in zip(texts, plain):
            yield next(found) if is_plain else self.encode(text)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        tokens = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[tokens] - ends + lengths, lengths)
        places += np.arange(len(places))
        return self.all_bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    """One encoder per process, so that its known pieces serve later tasks too."""
    return BytePairs(path)


def encoded(text: Column, vocabulary: str) -> Column:
    """Ids of a text column as binary, four little-endian bytes each; empty for a null or empty text.

    ``vocabulary`` is the path of a byte-level vocabulary file that exists on every machine.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(load_byte_pairs(vocabulary).encode_all(texts)), dtype=object)

    return encode(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of a binary column made by :func:`encoded`; a null stays null."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(load_byte_pairs(vocabulary).decode, na_action="ignore")

    return decode(ids)


def round_trip_digests(text: Column, vocabulary: str, keep_ids: bool = False) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256): a text encoded, and its ids decoded again.

    Encoding and decoding in one step keeps ids and texts inside the task, so
    that only the digests are moved.  With ``keep_ids`` the struct also has
    ``ids``, as :func:`encoded` writes them.
    """
    columns = ["n_tokens long", "ids_sha256 string", "decoded_sha256 string", *["ids binary"] * keep_ids]

    @F.pandas_udf(", ".join(columns))
    def digest(texts: pd.Series) -> pd.DataFrame:
        pairs = load_byte_pairs(vocabulary)
        rows = []
        for ids in pairs.encode_all(texts):
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest(), ids)[:len(columns)])
        return pd.DataFrame(rows, columns=[column.split()[0] for column in columns])

    return digest(text)
