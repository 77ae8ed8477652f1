"""Byte-pair encoding of whole texts with a public vocabulary, and decoding."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import read_documents, whole_texts

# Words that each worker remembers, about 200 bytes apiece; further ones are encoded anew.
REMEMBERED_WORDS = 700_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe(dict):
    """A lower-casing byte-level BPE vocabulary whose words end in a marker.

    Built from the JSON text of a tokenizer file. ``self[word]`` gives the
    packed ids of a normalised word.
    """

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model = parts["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.strings = {i: s for s, i in self.ids.items()}
        self.ranks, self.merged = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[self.ids[left] << 16 | self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings.update({i: s for s, i in self.special.items()})
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.piece = regex.compile(next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        letters = byte_characters()
        self.inner = [self.ids[x] for x in letters]
        self.final = {self.ids[x]: self.ids[x + self.end] for x in letters}

    def merge(self, symbols: list[int]) -> list[int]:
        """Join neighbouring symbols, always the pair of lowest merge rank, leftmost first.

        Live symbols form a doubly linked list. The queue holds ``rank * n +
        position``; an entry whose pair has changed since is skipped.
        """
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair_rank = [rank_of(left << 16 | right, -1) for left, right in zip(symbols, symbols[1:])]
        pair_rank.append(-1)
        queue = [r * n + i for i, r in enumerate(pair_rank) if r >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry % n
            rank = entry // n
            if pair_rank[i] != rank:
                continue
            gone = after[i]
            symbols[i] = joined = merged[rank]
            symbols[gone] = pair_rank[gone] = -1
            right = after[i] = after[gone]
            if right < n:
                before[right] = i
                pair_rank[i] = r = rank_of(joined << 16 | symbols[right], -1)
                if r >= 0:
                    heappush(queue, r * n + i)
            else:
                pair_rank[i] = -1
            left = before[i]
            if left >= 0:
                pair_rank[left] = r = rank_of(symbols[left] << 16 | joined, -1)
                if r >= 0:
                    heappush(queue, r * n + left)
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: str) -> bytes:
        symbols = [self.inner[b] for b in piece.encode()]
        symbols[-1] = self.final[symbols[-1]]
        return array("I", self.merge(symbols)).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Encode a run of characters without spaces, and remember it while there is room."""
        pieces = [word] if word.isalpha() else self.piece.findall(word)
        if pieces == [word]:
            found = self.encode_piece(word)
        else:
            found = b"".join([self[p] for p in pieces])
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """A text's ids, packed as little-endian unsigned 32-bit integers."""
        encoded = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                encoded.append(self.special[part].to_bytes(4, "little"))
                continue
            # Each capital sigma becomes the medial form, wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No piece holds white space, so a text may be cut at any of it.
            encoded += map(self.__getitem__, part.replace("\n", " ").split(" "))
        return b"".join(encoded)

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings of packed ids, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


_loaded: dict[int, WordBpe] = {}


def _vocabulary(definition: str) -> WordBpe:
    """The vocabulary, built once in each worker, as remembered words outlive a task."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(definition)
    return _loaded[key]


def encode_texts(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Returns ``doc_id, token_ids, decoded``: ids packed as little-endian
    unsigned 32-bit integers, and their vocabulary strings joined by spaces.
    Special tokens written in a text count as such; none are added. Null and
    empty texts give no tokens; repeated rows are encoded each time. The
    tokenizer file is read by the driver and must fit its memory.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [vocabulary.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.binary()),
                     pa.array(map(vocabulary.decode, found), pa.string())],
                    ["doc_id", "token_ids", "decoded"])

    texts = whole_texts(documents, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
