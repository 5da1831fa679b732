"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The pairs of neighbouring symbols of a piece are the leaves of a segment tree that keeps the
lowest merge rank, leftmost first, at its root. Each merge changes at most three leaves, so it
costs a logarithmic number of steps, and encoding ends when no pair at the root can be merged.

The vocabulary is of the kind with word-end signs, which drops white space. Text between two
spaces is therefore encoded on its own, and each worker keeps what it has encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import ship_package
from runnel.sources.tables import read_table

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also splits at these, which Unicode doesn't count as white space.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
NO_MERGE = 1 << 62
CACHE_CHUNKS = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairTree:
    """A segment tree whose root is the lowest of its keys."""

    def __init__(self, keys: list[int]):
        self.size = 1 << max(0, len(keys) - 1).bit_length()
        self.nodes = nodes = [NO_MERGE] * self.size + keys + [NO_MERGE] * (self.size - len(keys))
        for i in range(self.size - 1, 0, -1):
            left, right = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = left if left < right else right

    def update(self, leaf: int, key: int) -> None:
        nodes, i = self.nodes, leaf + self.size
        nodes[i] = key
        while i > 1:
            other = nodes[i ^ 1]
            i >>= 1
            if other < key:
                key = other
            if nodes[i] == key:
                return
            nodes[i] = key


class Tokenizer:
    """Encodes and decodes with the contents of a vocabulary file."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        model = data["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.specials).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.symbols = byte_symbols()
        self.byte_ids = [self.ids[s] for s in self.symbols]
        self.last_byte_ids = [self.ids[s + self.word_end] for s in self.symbols]
        self.known: dict[str, tuple[bytes, str]] = {}
        self.known_before: dict[str, tuple[bytes, str]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none is left."""
        n = len(symbols)
        if n < 2:
            return symbols
        find, following, before = self.merges.get, list(range(1, n + 1)), list(range(-1, n - 1))
        # A key is the rank, then the place: the lowest key is the leftmost of the lowest rank.
        keys = [NO_MERGE if (m := find(pair)) is None else m[0] * n + i
                for i, pair in enumerate(zip(symbols, symbols[1:]))]
        tree = PairTree(keys)
        nodes, update = tree.nodes, tree.update
        while (top := nodes[1]) != NO_MERGE:
            left = top % n
            right = following[left]
            merged = symbols[left] = find((symbols[left], symbols[right]))[1]
            symbols[right] = -1
            after = following[left] = following[right]
            if after < n:
                before[after] = left
                update(right, NO_MERGE)
                found = find((merged, symbols[after]))
                update(left, NO_MERGE if found is None else found[0] * n + left)
            else:
                update(left, NO_MERGE)
            previous = before[left]
            if previous >= 0:
                found = find((symbols[previous], merged))
                update(previous, NO_MERGE if found is None else found[0] * n + previous)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> tuple[bytes, str]:
        """Ids, as little-endian 32-bit integers, and decoded tokens of one piece."""
        data = piece.encode("utf-8")
        ids = self.merge([self.byte_ids[b] for b in data[:-1]] + [self.last_byte_ids[data[-1]]])
        return struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """The same of normalised text without white space. A piece is a chunk of its own elsewhere, so
        both share what is known."""
        found = self.known.get(chunk) or self.known_before.get(chunk)
        if found is None:
            pieces = (chunk,) if chunk.isalpha() else PIECES.findall(chunk)
            if len(pieces) == 1 and pieces[0] == chunk:
                found = self._piece(chunk)
            else:
                parts = [self._chunk(piece) for piece in pieces]
                found = b"".join([ids for ids, _ in parts]), " ".join([tokens for _, tokens in parts])
        if len(chunk) <= 64:
            if len(self.known) >= CACHE_CHUNKS:  # what was used since the last change stays
                self.known_before, self.known = self.known, {}
            self.known[chunk] = found
        return found

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def encode_array(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join([ids for ids, _ in self._chunks(text)]), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The tokens, separated by spaces: the vocabulary file names no other decoder."""
        return " ".join([self.tokens[i] for i in ids])

    def decode_text(self, ids: list[int]) -> str:
        """Readable text: bytes restored, a space after each word end."""
        values = {s: b for b, s in enumerate(self.symbols)}
        joined = "".join(self.tokens[i].replace(self.word_end, " ") for i in ids)
        return b"".join(bytes([values[c]]) if c in values else c.encode() for c in joined).decode("utf-8", "replace").strip()

    def _chunks(self, text: str) -> list[tuple[bytes, str]]:
        """Ids and decoded tokens of each part between white space."""
        out = []
        for part in self.special.split(text) if "<|" in text else (text,):
            if part in self.specials:
                out.append((struct.pack("<I", self.specials[part]), part))
                continue
            plain = unicodedata.normalize("NFC", part)
            # Letter by letter, a capital sigma has the same lower case everywhere.
            plain = "".join([c.lower() for c in plain]) if "\u03a3" in plain else plain.lower()
            chunks = WHITE_SPACE.split(plain) if SEPARATORS.search(plain) else plain.split()
            for chunk in chunks:
                if chunk:
                    out.append(self.known.get(chunk) or self._chunk(chunk))
        return out

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids as little-endian 32-bit integers, and of the decoded text."""
        chunks = self._chunks(text)
        ids = b"".join([i for i, _ in chunks])
        decoded = " ".join([d for _, d in chunks])
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8")).hexdigest()


def shared_tokenizer(spark: SparkSession, vocabulary_path: str):
    """The file is read once, here; workers get its contents."""
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Tokenizer(file.read()))


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``ids`` (array of int) to every row; a null or blank text has none."""
    shared = shared_tokenizer(docs.sparkSession, vocabulary_path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.encode_array)

    return docs.withColumn("ids", encode(F.coalesce("text", F.lit(""))))


def decode_ids(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """Replace ``text`` with the readable text of ``ids``; null ids give an empty text."""
    shared = shared_tokenizer(tokens.sparkSession, vocabulary_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode_text)

    return tokens.withColumn("text", decode(F.coalesce("ids", F.array().cast("array<int>"))))


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its ids and of what they decode to.

    A null text is encoded as an empty one. Special tokens spelled in a text are recognised.
    Repeated rows get equal digests.
    """
    shared = shared_tokenizer(docs.sparkSession, vocabulary_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.digests(t) for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, base, "documents"), default_vocabulary())
