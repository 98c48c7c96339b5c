"""BPE encoding that reuses content-defined chunks.

A rolling hash cuts each text where its last 16 bytes say so, hence a passage that many
documents share is cut alike in all of them. A chunk is encoded once for all documents
of a worker. A cut can fall inside a word, so the text around each join is taken back to
the nearest white space on both sides and encoded again. The tokenizer drops white space
and never merges across it, so the ids then agree exactly with those of the whole text.

Chunks are shared within a Python worker. Moving them between executors would ship the
whole corpus twice to save the encoding of its few repeated parts.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from voltcast.llm.tables import ASCII_SPACE, read_text_table

WINDOW = 16
CHUNK_BYTES = 1024
# Memory of a worker's dictionaries: the older half goes when the newer one is full.
MAX_WORDS = 150_000
MAX_CHUNK_STORE = 8 << 20
_LONG_WORD = 64
_OUT_ROWS = 200
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which content-defined chunks end, by a rolling hash of 16 bytes."""
    h = data.astype(np.uint32)
    factor, span = np.uint32(0x9E3779B1), 1
    with np.errstate(over="ignore"):
        h = h * np.uint32(0x85EBCA6B) + np.uint32(1)
        while span < WINDOW:
            h[span:] = h[span:] + h[:-span] * factor
            factor, span = factor * factor, span * 2
    return np.flatnonzero(h >> np.uint32(8) & np.uint32(CHUNK_BYTES - 1) == 0) + 1


class WordIds(dict):
    """Packed token ids by word, encoded when first asked for.

    Most words are letters with some punctuation behind them. Where the tokenizer treats
    letters one by one and splits before punctuation, those go straight to its merge
    model; all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, {}
        self.simple = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)").fullmatch
        letters = [chr(c) for c in range(256) if re.match(f"[{_LETTERS}]", chr(c))]
        self.table = {ord(c): "".join(self._pieces(c)) for c in letters}
        word = "".join(letters)
        if self._pieces(word + ".,") != [word.translate(self.table), ".,"]:
            self.simple = lambda word: None

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, word: bytes) -> bytes:
        text = word.decode()
        if parts := self.simple(text):
            ids = [t.id for t in self.model.tokenize(parts[1].translate(self.table))]
            if parts[2]:
                return struct.pack(f"<{len(ids)}I", *ids) + self._punctuation(parts[2])
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @functools.lru_cache(1000)
    def _punctuation(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word) or self.encode(word)
        if len(word) <= _LONG_WORD:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def __hash__(self):
        return id(self)


class ChunkEncoder:
    """Encodes texts with a tokenizer whose pre-tokenizer drops white space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordIds(self.tokenizer)
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        self.stored = 0
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """Open start, ids of the whole words, open end; ids are None without white space."""
        got = self.chunks.get(chunk)
        if got is None:
            words = chunk.split()
            starts, ends = chunk[0] in ASCII_SPACE, chunk[-1] in ASCII_SPACE
            if len(words) == 1 and not starts and not ends:
                return chunk, None, b""
            head = b"" if starts else words.pop(0)
            tail = b"" if ends else words.pop()
            got = head, b"".join(map(self.words.__getitem__, words)), tail
            if self.stored > MAX_CHUNK_STORE:
                self.chunks.clear()
                self.stored = 0
            self.chunks[chunk] = got
            self.stored += len(chunk) + len(got[1]) + 200
        return got

    def encode(self, text: bytes, cuts: list[int]) -> bytes:
        """Token ids of a text cut at ``cuts``, as little-endian 32-bit integers."""
        out, joined, start = [], [], 0
        for end in [*cuts, len(text)]:
            if end == start:
                continue
            head, ids, tail = self._chunk(text[start:end])
            start = end
            joined.append(head)
            if ids is not None:
                if word := b"".join(joined):
                    out.append(self.words[word])
                out.append(ids)
                joined = [tail]
        if word := b"".join(joined):
            out.append(self.words[word])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokenizer's own decoding, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join([self.tokens[i] for i in numbers])
        return self.tokenizer.decode(numbers, skip_special_tokens=False)

    def encode_all(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text. Cuts that depend on the text before are left out."""
        ends = np.cumsum([len(t) for t in texts])
        cuts = chunk_cuts(np.frombuffer(b"".join(texts), np.uint8)) if len(ends) and ends[-1] else ends[:0]
        start = 0
        for text, end in zip(texts, ends.tolist()):
            own = cuts[np.searchsorted(cuts, start + WINDOW):np.searchsorted(cuts, end)] - start
            yield self.encode(text, [c for c in own.tolist() if text[c] & 0xC0 != 0x80])
            start = end


@functools.lru_cache(1)
def shared_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder that all tasks of one Python worker use."""
    return ChunkEncoder(tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian 32-bit integers), ``n_tokens`` and ``decoded``.

    A null or empty text has no ids and an empty decoding. Columns of those three names in
    ``docs`` are replaced; all others are kept. The tokenizer file must be readable on
    every executor.
    """
    docs = docs.drop("token_ids", "n_tokens", "decoded")
    kept = docs.columns

    def encode(batches):
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _OUT_ROWS):
                part = batch.slice(at, _OUT_ROWS)
                texts = part.column(text).cast(pa.binary()).fill_null(b"").to_pylist()
                ids = list(encoder.encode_all(texts))
                columns = [part.column(c) for c in kept] + [
                    pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([encoder.decode(i) for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "token_ids", "n_tokens", "decoded"])

    schema = StructType([*docs.schema.fields, StructField("token_ids", BinaryType()),
                         StructField("n_tokens", LongType()), StructField("decoded", StringType())])
    return docs.mapInArrow(encode, schema)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
