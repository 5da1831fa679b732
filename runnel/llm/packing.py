"""Packing documents into training sequences of fixed length, hierarchically.

Documents are cut only where they are longer than a sequence. The pieces are dealt at random to
nodes, and every node packs its own by best fit, the longest first. Sequences that are then nearly
full are final. The others go up a tree as single items: each parent packs the open sequences of its
children by best fit again, until one node is left.

Two sequences that a node leaves open never fit together, so at most one of them is half empty or more. A
parent can thus fill up no more sequences than it has children, and of each length a node hands up
only that many. This bounds what any task holds, at every size of the corpus.
"""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.bpe import default_vocabulary
from runnel.llm.common import ship_package
from runnel.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
KNOWN_CHARACTERS = 8_000_000
# A comma or full stop between a letter or digit and a space is encoded on its own in any case.
CLOSING = re.compile(r"(?<=[^\W_])([.,])(?= )")


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, each stretch between spaces only once."""

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            vocabulary = file.read()
        self.library = tokenizers.Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        model = json.loads(vocabulary)["model"]
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        parts = CLOSING.sub(r" \1", text.replace("\n", " ")).split(" ")
        if self.characters > KNOWN_CHARACTERS:
            self.known, self.characters = {}, 0
        new = set(parts).difference(self.known)
        if new:
            self.characters += sum(map(len, new))
            words = [part for part in new if part.isalpha()]
            self.known.update(zip(words, self._encode_words(words)))
            others = list(new.difference(words))
            self.known.update(zip(others, self._encode_each(others)))
        return b"".join(map(self.known.__getitem__, parts))

    def _encode_each(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text, which takes a third of the time of many short ones."""
        data, = self._encode_each([" ".join(words)])
        ends = 4 * np.flatnonzero(self.ends_word[np.frombuffer(data, "<u4")]) + 4
        if len(ends) != len(words):  # a letter that counts as a letter and a mark ends a word early
            return self._encode_each(words)
        return [data[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document and the end sign, in pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length and ids, as
    little-endian unsigned 32-bit integers. A null text is an empty one: its only piece is the end sign.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocabulary_path))
    width = 4 * capacity

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        encoded = (shared.value.encode(text) + end for text in texts)
        return pd.Series([[ids[at:at + width] for at in range(0, len(ids), width)] for ids in encoded])

    pieces = docs.select("doc_id", F.posexplode(cut(F.coalesce("text", F.lit("")))).alias("piece", "ids"))
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each item, in the given order, into the open bin that it fills best, or else into a new one.

    Returns the first item of each item's bin, and the item's offset in the bin.
    """
    first, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by the room they have left
    rooms = 0  # bit r is set if a bin has room r
    for i, length in enumerate(lengths.tolist()):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            start = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, start = capacity, i
        first[i], offset[i] = start, capacity - room
        left = room - length
        if left:
            bins[left].append(start)
            rooms |= 1 << left
    return first, offset


def merge_bins(rows: pd.DataFrame, capacity: int, spare: int, per_length: int) -> pd.DataFrame:
    """Pack the bins of one node into fewer. ``rows`` are their members: bin, item, offset, length.

    Adds open: whether the bin should go on to the parent node.
    """
    rows = rows.sort_values(["bin", "offset"], kind="stable", ignore_index=True)
    bins = rows.groupby("bin", sort=True)["length"].sum()
    order = np.lexsort([bins.index.to_numpy(), -bins.to_numpy()])
    ids, loads = bins.index.to_numpy()[order], bins.to_numpy()[order]
    first, offset = best_fit(loads, capacity)

    filled = np.zeros(len(loads), np.int64)
    np.add.at(filled, first, loads)
    heads = np.unique(first)
    heads = heads[capacity - filled[heads] > spare]
    of_length = pd.Series(filled[heads]).groupby(filled[heads]).cumcount().to_numpy()
    is_open = np.zeros(len(loads), bool)
    is_open[heads[of_length < per_length]] = True

    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    at = place[np.searchsorted(bins.index.to_numpy(), rows["bin"].to_numpy())]
    return rows.assign(bin=ids[first[at]], offset=rows["offset"].to_numpy() + offset[at], open=is_open[first[at]])


def pack_items(items: DataFrame, capacity: int = SEQUENCE_TOKENS, node_items: int = 20_000, fan_in: int = 16) -> DataFrame:
    """Place every row of ``items`` in a sequence: its columns, then sequence_id and offset.

    ``length`` (1 to ``capacity``) is the room a row takes. Rows may repeat, and each gets its own place.
    Offsets in a sequence are gapless from 0. A node first packs about ``node_items`` rows.
    """
    ship_package(items.sparkSession)
    # The checkpoint fixes the numbers of the rows, whatever is computed again later.
    numbered = items.drop("sequence_id", "offset").select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")).checkpoint()
    length = F.col("row.length").cast("long").alias("length")
    full = numbered.select("item", length).filter(F.col("length") == capacity)
    rows = numbered.select("item", length).filter(F.col("length") < capacity)
    nodes = max(1, math.ceil(rows.count() / node_items))
    rows = rows.select(F.pmod(F.xxhash64("item"), F.lit(nodes)).alias("node"), F.col("item").alias("bin"), "item",
                       F.lit(0).cast("long").alias("offset"), "length")
    placed = full.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    while True:
        spare, per_length = (capacity // 100, fan_in) if nodes > 1 else (capacity, 0)

        def merge(group: pd.DataFrame) -> pd.DataFrame:
            return merge_bins(group, capacity, spare, per_length)

        packed = rows.groupBy("node").applyInPandas(
            merge, "node long, bin long, item long, offset long, length long, open boolean").checkpoint()
        placed = placed.unionByName(packed.filter("not open").select("item", F.col("bin").alias("sequence_id"), "offset"))
        if nodes == 1:
            break
        nodes = math.ceil(nodes / fan_in)
        rows = packed.filter("open").drop("open").withColumn("node", F.floor(F.col("node") / fan_in))
    return numbered.join(placed, "item").select("row.*", "sequence_id", "offset")


def token_sequences(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed training sequences themselves: sequence_id, length and ids, as in :func:`cut_documents`."""
    packed = pack_items(cut_documents(docs, vocabulary_path, capacity), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = cut_documents(read_table(spark, base, "documents"), default_vocabulary())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_items(pieces)
