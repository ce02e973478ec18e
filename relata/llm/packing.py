"""Packing of tokenised documents into near-equal windows by multiway differencing."""

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = 1024
CACHED_WORDS = 300_000  # about 80 MB, held by every Python worker for as long as it lives
MAY_SPLIT = re.compile("[İ\u0590-\U0010ffff]")  # lower-casing or composing may add marks to these


class WordIds:
    """Ids of words as little-endian bytes, kept for later texts of the same Python worker."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.ends = np.zeros(self.model.get_vocab_size(), bool)
        self.ends[[i for piece, i in self.model.get_vocab().items() if piece.endswith("</w>")]] = True

    def single(self, words: list[str]) -> None:
        for w, e in zip(words, self.model.encode_batch_fast(words, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Letters before closing punctuation are encoded together, and cut at their word ends."""
        parts = {}
        for w in words:
            stem = w.rstrip(".,;:!?")
            if stem.isalpha():
                if stem.isascii():
                    parts[w] = stem.lower(), w[len(stem):]
                elif not MAY_SPLIT.search(stem):
                    parts[w] = stem, w[len(stem):]
        stems = list({s for s, _ in parts.values() if s not in self.known})
        if stems:
            ids = np.array(self.model.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
            cuts = (np.flatnonzero(self.ends[ids]) + 1) * 4
            data, start = ids.tobytes(), 0
            for s, end in zip(stems, cuts.tolist(), strict=True):
                self.known[s] = data[start:end]
                start = end
        others = (words.difference(parts) | {t for _, t in parts.values()}).difference(self.known)
        if others:
            self.single(list(others))
        for w, (stem, tail) in parts.items():
            self.known[w] = self.known[stem] + self.known[tail] if tail else self.known[stem]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set(words).difference(self.known)
        if new:
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def even_windows(sizes: list[int], room: int) -> list[int]:
    """Window of each size, by Karmarkar-Karp; windows are added until none exceeds ``room``."""
    count = -(-sum(sizes) // room)
    while True:
        heap, sums, merges = [], {}, []
        for i, size in enumerate(sizes):
            sums[i] = np.zeros(count, np.int64)
            sums[i][0] = size
            heap.append((-size, i))
        heapq.heapify(heap)
        while len(heap) > 1:
            a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
            both = sums.pop(a) + sums.pop(b)[::-1]
            order = np.argsort(-both, kind="stable")
            spot = np.empty(count, np.int32)
            spot[order] = np.arange(count)
            new = len(sizes) + len(merges)
            merges.append((a, b, spot))
            sums[new] = both[order] - both[order[-1]]
            heapq.heappush(heap, (-int(sums[new][0]), new))
        place = {heap[0][1]: np.arange(count)}
        for k in range(len(merges) - 1, -1, -1):
            a, b, spot = merges[k]
            own = place.pop(len(sizes) + k)
            place[a], place[b] = own[spot], own[spot[::-1]]
        windows = [int(place[i][0]) for i in range(len(sizes))]
        most = np.bincount(windows, sizes).max()
        if most <= room:
            return windows
        count += max(1, int(count * (most / room - 1) / 2))


def pack(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of all documents with their ids (little-endian unsigned 32-bit) and their place.

    A null text is empty and still has its end id. Full windows are cut off first; what is left of
    ``GROUP`` documents at a time is packed inside the task, so nothing is shuffled.
    """
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(tokenizer).encode
        end = np.uint32(end_id).tobytes()
        sequence, rest, out = TaskContext.get().partitionId() << 32, [], []

        def close() -> None:
            nonlocal sequence
            fill: dict[int, int] = {}
            for (doc, start, ids, total), w in zip(rest, even_windows([len(r[2]) // 4 for r in rest], room)):
                out.append((doc, start, len(ids) // 4, ids, total, sequence + w, fill.get(w, 0)))
                fill[w] = fill.get(w, 0) + len(ids) // 4
            sequence += max(fill) + 1
            rest.clear()

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, room):
                    piece = ids[4 * start : 4 * (start + room)]
                    if len(piece) == 4 * room:
                        out.append((doc, start, room, piece, total, sequence, 0))
                        sequence += 1
                    else:
                        rest.append((doc, start, piece, total))
                if len(rest) >= GROUP:
                    close()
                if len(out) >= GROUP:
                    yield pd.DataFrame(out, columns=columns)
                    out.clear()
        if rest:
            close()
        yield pd.DataFrame(out, columns=columns)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, one row per piece with its checksum."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
