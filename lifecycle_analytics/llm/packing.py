"""Training sequences of related documents, packed by lexical retrieval.

Documents are dealt to shards of about ``SHARD_TOKENS`` tokens, in the order of
a short profile of their vocabulary, so that documents of one language or
subject meet.  Each shard builds a BM25 inverted index over its documents.  A
seed document opens a sequence, and its best neighbours that are not yet used
fill it; the document that reaches the end is cut there and opens the next
sequence with its rest.  What is left at the end of a shard becomes sequences
whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifecycle_analytics.llm.exchange import runs
from lifecycle_analytics.llm.tokens import WordEncoder, encode_all, spread, tokenizer_path
from lifecycle_analytics.llm.words import mix
from lifecycle_analytics.llm.workspace import Workspace

SHARD_TOKENS = 4_000_000
END_ID = 2

_PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def profile(ids: np.ndarray) -> int:
    """A 15-bit number whose leading bits agree for texts of similar vocabulary.

    Each term votes on every bit.  The number only decides which documents are
    near each other in the shards.
    """
    # Each term counts where it stands last.
    places = np.arange(len(ids))
    last = np.empty(int(ids.max()) + 1, np.int64)
    last[ids] = places
    terms = ids[last[ids] == places]
    votes = mix(terms.astype(np.uint64) + np.uint64(1)).astype(np.uint16)
    ones = np.unpackbits(votes.view(np.uint8)).reshape(-1, 16).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(terms)).tobytes(), "big") >> 1


class Shard:
    """BM25 scores between the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        found = [np.unique(d, return_counts=True) for d in docs]
        self.terms = [terms for terms, _ in found]
        term, often = np.concatenate(self.terms), np.concatenate([c for _, c in found]).astype(np.float32)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        length = np.array([len(d) for d in docs], np.float32)
        order = np.argsort(term, kind="stable")
        starts, held_by = runs(term[order])
        self.first = np.zeros(int(term.max()) + 2, np.int64)
        self.first[term[order][starts].astype(np.int64) + 1] = held_by
        self.spread = self.first[1:].copy()
        self.first = np.cumsum(self.first)
        rarity = np.log1p((len(docs) - self.spread + 0.5) / (self.spread + 0.5)).astype(np.float32)
        weight = often * (k1 + 1) / (often + k1 * (1 - b + b * length[doc] / length.mean())) * rarity[term]
        self.docs, self.weights = doc[order], weight[order].astype(np.float64)
        # Terms of at least an eighth of the documents are rows of a matrix, which add up faster than postings.
        often_used = np.flatnonzero(8 * self.spread >= max(len(docs), 16))
        self.row = np.full(len(self.spread), -1)
        self.row[often_used] = np.arange(len(often_used))
        self.matrix = np.zeros((len(often_used), len(docs)))
        held = self.row[term] >= 0
        self.matrix[self.row[term[held]], doc[held]] = weight[held]
        self.unused = np.ones(len(docs), bool)
        #: The documents that postings and matrix columns stand for.
        self.columns = np.arange(len(docs))

    def _drop_used(self) -> None:
        """Keep scores of unused documents only, since no sequence asks for the others again."""
        kept = self.unused[self.columns]
        self.matrix = self.matrix.compress(kept, 1)
        held = kept[self.docs]
        self.first = np.concatenate(([0], np.cumsum(held)))[self.first]
        self.docs, self.weights = (np.cumsum(kept) - 1)[self.docs[held]], self.weights[held]
        self.columns = self.columns[kept]

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share any of the seed's terms, best first."""
        terms = self.terms[seed]
        terms = terms[self.spread[terms] > 1]
        rows = self.row[terms]
        if 5 * np.count_nonzero(self.unused) < 4 * len(self.columns):
            self._drop_used()
        usual, rarer = rows[rows >= 0], terms[rows < 0].astype(np.int64)
        if 3 * len(usual) > len(self.matrix):
            # Most rows are wanted, so a product with the whole matrix costs less than copying them.
            scores = np.bincount(usual, minlength=len(self.matrix)).astype(np.float64) @ self.matrix
        else:
            scores = self.matrix[usual].sum(0)
        if len(rarer):
            at = spread(self.first[rarer], self.first[rarer + 1] - self.first[rarer])
            scores += np.bincount(self.docs[at], self.weights[at], len(scores))
        found = np.flatnonzero((scores > 0) & self.unused[self.columns])
        return self.columns[found[np.argsort(-scores[found], kind="stable")]]


def pack_shard(docs: list[np.ndarray], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token once."""
    shard = Shard(docs)
    waiting: list[tuple[int, int, int]] = []
    free = capacity
    following = 0
    seed, near, at = -1, np.zeros(0, np.int64), 0
    while True:
        while at < len(near) and not shard.unused[near[at]]:
            at += 1
        if at < len(near):
            doc = int(near[at])
        else:
            while following < len(docs) and not shard.unused[following]:
                following += 1
            if following == len(docs):
                break
            doc = following
        shard.unused[doc] = False
        start, closed = 0, seed < 0 or at >= len(near)
        while start < len(docs[doc]):
            taken = min(free, len(docs[doc]) - start)
            waiting.append((doc, start, taken))
            start, free = start + taken, free - taken
            if not free:
                yield waiting
                waiting, free, closed = [], capacity, True
        if closed:
            seed, near, at = doc, shard.neighbours(doc), 0
    left = capacity - free
    while left:
        size = 1 << (left.bit_length() - 1)
        sequence, room = [], size
        while room:
            doc, start, length = waiting.pop(0)
            taken = min(room, length)
            sequence.append((doc, start, taken))
            room -= taken
            if taken < length:
                waiting.insert(0, (doc, start + taken, length - taken))
        yield sequence
        left -= size


def _tokenize(path: str, kind: str):
    def run(batches):
        encoder = WordEncoder(path)
        for batch in batches:
            ids = [np.append(x, np.uint32(END_ID)) for x in encode_all(batch["text"], encoder)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([profile(x.astype(kind)) for x in ids], pa.int32()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.astype(kind).tobytes() for x in ids], pa.binary())],
                names=["id", "profile", "tokens", "ids"])
    return run


def _pack(capacity: int, kind: str):
    def run(batches):
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("profile", "ascending"), ("id", "ascending"), ("tokens", "ascending")])
        ids = [np.frombuffer(x.as_buffer(), kind) for x in table["ids"]]
        first = TaskContext.get().partitionId() << 32
        rows = []
        for number, sequence in enumerate(pack_shard(ids, capacity)):
            offset = 0
            for doc, start, length in sequence:
                piece = ids[doc][start:start + length].astype("<u4")
                rows.append((doc, start, length, zlib.crc32(piece), len(ids[doc]), first + number, offset))
                offset += length
        doc, *columns = zip(*rows)
        kept = table["id"].take(pa.array(doc)).combine_chunks()
        names = ["id", *(x.split()[0] for x in _PIECES.split(", "))]
        yield from pa.Table.from_arrays([kept, *(pa.array(c, pa.int64()) for c in columns)], names).to_batches(10_000)
    return run


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document's tokens are those of its whole text and an end id; a null text
    is empty.  Columns: the id, ``start`` and ``length`` of the piece among
    them, ``ids_crc32`` of the piece's packed ids, ``doc_tokens``, and its
    ``offset`` in sequence ``sequence_id``.  Rows that repeat an id are
    documents of their own.  Further columns are ignored.
    """
    space = Workspace(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    path = tokenizer or tokenizer_path()
    stored = "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"
    tokens = space.write(rows.mapInArrow(_tokenize(path, stored), f"id {kind}, profile int, tokens long, ids binary"),
                         "tokens")
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    pieces = (tokens.repartitionByRange(max(1, -(-total // shard_tokens)), "profile", "id")
              .mapInArrow(_pack(capacity, stored), f"id {kind}, {_PIECES}"))
    return pieces.withColumnRenamed("id", id_col)
