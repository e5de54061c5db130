"""Token ids of a corpus in compressed files with random access to documents.

Documents are sorted by id and cut into blocks.  Each block is compressed by
a grammar: frequent pairs of neighbouring ids are replaced by new symbols,
whose own pairs may be replaced again.  A block keeps its rules, how many ids
every symbol stands for, and where each document begins, so a single document
can be decoded without the others.  The files are Parquet, one row per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.byte_pairs import PlainTexts, byte_characters

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 21
# A pair is replaced where it occurs at least this often in its block.
LEAST_PAIRS = 48
MOST_PASSES = 8
_SLOTS = 18
LATIN = re.compile("[\x00-\u024f]*")

BLOCK_SCHEMA = ("shard long, block long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
                "symbol_starts array<long>, first_symbol long, rules binary, rule_lengths binary, symbols binary")


class LibraryEncoder:
    """Ids by the tokenizers library, which is asked once for each piece of text seen lately."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.space = self.characters[ord(" ")]
        self.packed = [pack("<I", k) for k in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.special = re.compile("|".join(
            re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.plain = PlainTexts(self._of_piece)

    def _of_text(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _of_word(self, word: str) -> bytes:
        # Of the printable ASCII characters, vocabularies write only the space in another way.
        plain = word.isascii() and word.isprintable()
        written = word.replace(" ", self.space) if plain else word.encode().decode("latin-1").translate(self.characters)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(written)])

    def _of_piece(self, piece: str) -> bytes:
        """Ids of one piece; Latin words go straight to the library's model, other text through all its steps."""
        return self.plain.of_words(piece, self._of_word) if piece.isascii() or LATIN.fullmatch(piece) else self._of_text(piece)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of every text as little-endian 32-bit numbers, by a byte-level vocabulary; none for a null text."""
        texts = list(texts)
        plain = [bool(text) and not self.special.search(text) for text in texts]
        found = self.plain.of_texts([text for text, is_plain in zip(texts, plain) if is_plain])
        for text, is_plain in zip(texts, plain):
            yield next(found) if is_plain else self._of_text(text or "")


@lru_cache(maxsize=2)
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def compress(ids: np.ndarray, ends: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rules, ids per rule, symbols, where each document's symbols begin) of one block.

    ``ends`` holds the position after each document; no rule reaches across
    one.  Each pass replaces all pairs that are frequent at its start, from
    left to right where they overlap, and passes go on while they find any.
    """
    symbols, last = ids.astype(np.int64), np.zeros(len(ids), dtype=bool)
    last[ends[ends > 0] - 1] = True
    rules, lengths = np.zeros((0, 2), dtype=np.int64), np.zeros(0, dtype=np.int64)
    for _ in range(MOST_PASSES):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << 32) | symbols[1:]
        slots = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)
        pairs[last[:-1]] = -1
        holder = np.full(1 << _SLOTS, -1, dtype=np.int64)
        holder[slots] = pairs
        usable = (holder[slots] == pairs) & (pairs >= 0)
        counts = np.bincount(slots[usable], minlength=1 << _SLOTS)
        frequent = np.flatnonzero(counts >= LEAST_PAIRS)
        if len(frequent) == 0:
            break
        number = np.full(1 << _SLOTS, -1, dtype=np.int64)
        number[frequent] = first_symbol + len(rules) + np.arange(len(frequent))
        at = np.flatnonzero(usable & (number[slots] >= 0))
        run_begins = np.concatenate(([True], np.diff(at) > 1))
        at = at[(at - at[run_begins][np.cumsum(run_begins) - 1]) % 2 == 0]
        new = np.stack([holder[frequent] >> 32, holder[frequent] & 0xFFFFFFFF], axis=1)
        stands_for = np.concatenate((np.ones(first_symbol, dtype=np.int64), lengths))
        lengths = np.concatenate((lengths, stands_for[new].sum(axis=1)))
        rules = np.concatenate((rules, new))
        symbols[at] = number[slots[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
    stops = np.flatnonzero(last) + 1
    starts = np.zeros(len(ends), dtype=np.int64)
    filled = np.diff(np.concatenate(([0], ends))) > 0
    after = np.zeros(len(ends), dtype=np.int64)
    after[filled] = np.diff(np.concatenate(([0], stops)))
    starts[1:] = np.cumsum(after)[:-1]
    return rules, lengths, symbols, starts


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that symbols stand for."""
    stands_for = np.concatenate((np.ones(first_symbol, dtype=np.int64), lengths))
    begins = np.concatenate((np.arange(first_symbol), first_symbol + np.cumsum(lengths) - lengths))
    known = np.empty(first_symbol + lengths.sum(), dtype=np.uint32)
    known[:first_symbol] = np.arange(first_symbol)
    for k, (left, right) in enumerate(rules.tolist()):
        at, middle = begins[first_symbol + k], stands_for[left]
        known[at:at + middle] = known[begins[left]:begins[left] + middle]
        known[at + middle:at + lengths[k]] = known[begins[right]:begins[right] + stands_for[right]]
    many = stands_for[symbols]
    places = np.repeat(begins[symbols] - np.cumsum(many) + many, many)
    places += np.arange(len(places))
    return known[places]


def write_token_store(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode (doc_id, text) and write the blocks to ``path`` in ascending doc_id order.

    ``end_id`` follows each document's ids; a null or empty text is only that
    id.  Rows with a null doc_id come first and repeated ids stay, ordered by text.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, end = _encoder(vocabulary), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        first_symbol = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        doc_ids, parts, held, number = [], [], 0, 0

        def block() -> pd.DataFrame:
            sizes = np.array([len(p) // 4 for p in parts])
            rules, lengths, symbols, starts = compress(np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes), first_symbol)
            return pd.DataFrame([(shard, number, int(sizes.sum()), doc_ids, sizes.tolist(), starts.tolist(), first_symbol,
                                  rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u4").tobytes())],
                                columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                doc_ids.append(None if doc_id == "" else int(doc_id))
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield block()

    # As text, ids keep all their digits beside null ones.
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path))


def _documents_of(row) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids in one stored block."""
    lengths = np.frombuffer(row.rule_lengths, "<u4").astype(np.int64)
    rules = np.frombuffer(row.rules, "<u4").astype(np.int64).reshape(-1, 2)
    ids = expand(np.frombuffer(row.symbols, "<u4").astype(np.int64), rules, lengths, row.first_symbol)
    end = 0
    for doc_id, size in zip(row.doc_ids, row.n_tokens):
        yield doc_id, ids[end:end + size]
        end += size


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a token store, from its decoded ids.

    ``start`` counts the ids of all documents before it in the whole store.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rows, start = [], 0
                for doc_id, ids in _documents_of(row):
                    rows.append((row.shard, row.block, doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"], dtype=object)

    stored = spark.read.parquet(path)
    # One row per block, each of about two million ids, takes part in the running total.
    before = stored.select("shard", "block", (F.coalesce(F.sum("n_ids").over(
        Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("before"))
    found = stored.mapInPandas(digest, "shard long, block long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids) of some documents; only their own symbols are decoded."""
    wanted = set(doc_ids)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.frombuffer(row.rule_lengths, "<u4").astype(np.int64)
                rules = np.frombuffer(row.rules, "<u4").astype(np.int64).reshape(-1, 2)
                symbols = np.frombuffer(row.symbols, "<u4").astype(np.int64)
                ends = [*row.symbol_starts[1:], len(symbols)]
                rows = [(i, expand(symbols[a:b], rules, lengths, row.first_symbol).tolist())
                        for i, a, b in zip(row.doc_ids, row.symbol_starts, ends) if i in wanted]
                yield pd.DataFrame(rows, columns=["doc_id", "ids"])

    stored = spark.read.parquet(path)
    return stored.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)))).mapInPandas(pick, "doc_id long, ids array<long>")
