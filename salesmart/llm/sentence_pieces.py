"""SentencePiece encoding and decoding with a public model file.

The library writes every space as a marker and puts one more in front of the
text.  Where no piece of a model has a marker after another character, no
merge reaches from one marked word into the next.  A text is then cut before
its markers, each different marked word is segmented once and kept in a table,
and the text's ids are the table's entries joined in the words' order.

The table lives in the Python process that encodes, so words are never
shuffled; later tasks of the same process find it filled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MARKER = "▁"
# A run of markers and the word after it; markers at the text's end stay with the last word,
# because the library gives an empty text no marker of its own.
MARKED_WORD = re.compile(f"{MARKER}+(?:[^{MARKER}]+(?:{MARKER}+\\Z)?)?")
# The table is emptied once its words have so many characters.
KEPT_CHARACTERS = 4_000_000
# Texts are cut together until they reach this many characters, which bounds the memory it takes.
CHARACTERS_AT_ONCE = 4_000_000


def words_stand_alone(path: str) -> bool:
    """Whether a model segments every marked word without regard to its neighbours."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    texts, training = model.normalizer_spec, model.trainer_spec
    return (training.model_type == training.BPE and not training.treat_whitespace_as_suffix
            and texts.add_dummy_prefix and texts.escape_whitespaces and not texts.remove_extra_whitespaces
            and not texts.precompiled_charsmap
            and not any(MARKER in piece.piece.lstrip(MARKER) for piece in model.pieces))


class SentencePieces:
    """The encoder and decoder of one model file."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        self.by_word = words_stand_alone(path)
        self.end = self.processor.eos_id()
        self.table: dict[str, list[int]] = {}
        self.kept = 0

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Ids of every text with the end id after them; a null text is an empty one."""
        held, characters = [], 0
        for text in texts:
            held.append(text or "")
            characters += len(held[-1])
            if characters >= CHARACTERS_AT_ONCE:
                yield from self._encode_together(held)
                held, characters = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> Iterator[list[int]]:
        if not self.by_word:
            yield from self.processor.encode(texts, num_threads=1, add_eos=True)
            return
        cut = [MARKED_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        self._segment(set(chain.from_iterable(cut)))
        for words in cut:
            yield [*chain.from_iterable(map(self.table.__getitem__, words)), self.end]

    def _segment(self, words: set[str]) -> None:
        """Add the words that the table lacks."""
        if self.kept > KEPT_CHARACTERS:
            self.table.clear()
            self.kept = 0
        new = [word for word in words if word not in self.table]
        # The library puts a word's first marker back itself.
        self.table.update(zip(new, self.processor.encode([word[1:] for word in new], num_threads=1)))
        self.kept += sum(map(len, new))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; the end id adds nothing to it."""
        return self.processor.decode(list(map(int, ids)))


@lru_cache(maxsize=2)
def load_sentence_pieces(path: str) -> SentencePieces:
    """One encoder per process, so that its table serves later tasks too."""
    return SentencePieces(path)


def piece_ids(text: Column, model: str) -> Column:
    """Ids of a text column as an array, the end id last; a null or empty text has the end id alone.

    ``model`` is the path of a model file that exists on every machine.
    """
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(load_sentence_pieces(model).encode_all(texts)), dtype=object)

    return encode(text)


def piece_text(ids: Column, model: str) -> Column:
    """The text of an array column made by :func:`piece_ids`; a null stays null."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(load_sentence_pieces(model).decode, na_action="ignore")

    return decode(ids)


def piece_digests(text: Column, model: str) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256): a text encoded, and its ids decoded again.

    The first digest is that of the decimal ids joined by spaces.  Both ways
    run in one step, so that only the digests leave the task.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        pieces = load_sentence_pieces(model)
        rows = [(len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                 sha256(pieces.processor.decode(ids).encode()).hexdigest()) for ids in pieces.encode_all(texts)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
