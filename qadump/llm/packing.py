"""Training sequences packed from documents under several limits at once.

Placing examples into sequences is vector bin packing: each example needs tokens, one segment
and loss-bearing tokens, and each sequence offers a limited amount of all three.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.tables import text_table

#: Pieces a task chooses from when it fills a sequence.
POOL = 1024
#: Id that ends a document.
END = 0
#: White space in a row that the fast encoder can't be given: its pattern would overflow the stack.
LONG_SPACE = 200_000

_SCHEMA = ("doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
           "sequence_id long, offset long")


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, run by ``tiktoken``.

    Its merges give each token the rank of the merge that makes it, which is all that
    ``tiktoken`` needs; the ids are the same, several times faster.  The file's added tokens,
    such as ``<|endoftext|>``, are found in a text before anything else and have their own ids.
    Texts with very long runs of white space go to ``tokenizers`` itself.
    """
    import json

    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    added = {token["content"]: np.array([token["id"]], "<u4") for token in content.get("added_tokens") or []}
    # Byte-level vocabularies write each byte as one printable character: the printable bytes
    # of Latin-1 as themselves, the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocab = {token: i for token, i in model["vocab"].items() if all(c in to_byte for c in token)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
    single = [token for token in vocab if len(token) == 1]
    order = [*single, *merged]
    as_bytes = {token: bytes(to_byte[c] for c in token) for token in order}
    ranks = {as_bytes[token]: rank for rank, token in enumerate(order)}
    ids = np.array([vocab[token] for token in order], "<u4")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    # The longest of several tokens that begin at one place.
    special = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")

    complete = Tokenizer.from_str(json.dumps(content))
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and long_space.search(text):
            return np.array(complete.encode(text, add_special_tokens=False).ids, "<u4")
        if not any(token in text for token in added):
            return ids[np.array(encoder.encode_ordinary(text), np.int64)]
        return np.concatenate([added[part] if part in added else ids[np.array(encoder.encode_ordinary(part), np.int64)]
                               for part in special.split(text)])

    return encode


class _Packer:
    """Fills one sequence after the other from a bounded pool of pieces."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, float)
        self.needs = np.zeros((POOL, 3))
        self.pieces: list = [None] * POOL
        self.free = list(range(POOL))
        self.sequences = count(first_sequence)

    def add(self, piece: dict) -> Iterator[dict]:
        if not self.free:
            yield from self.fill()
        slot = self.free.pop()
        self.pieces[slot] = piece
        self.needs[slot] = len(piece["ids"]), 1, piece["loss"].sum()

    def take(self, slot: int) -> dict:
        piece, self.pieces[slot] = self.pieces[slot], None
        self.needs[slot] = 0
        self.free.append(slot)
        return piece

    def fill(self) -> Iterator[dict]:
        """The pieces of one full sequence.

        The next piece is the one that fits and whose needs, as shares of the limits, have the
        largest dot product with what is left: large pieces first, and of these the ones that
        spend what the sequence has most of.  If none fits, the best of all is cut.
        """
        left, offset, sequence = self.limits.copy(), 0, next(self.sequences)
        while left.min() > 0 and len(self.free) < POOL:
            score = (self.needs / self.limits) @ (left / self.limits)
            fits = (self.needs <= left).all(axis=1) & (self.needs[:, 1] > 0)
            whole = fits.any()
            slot = int(np.argmax(np.where(fits, score, -1) if whole else score))
            piece = self.take(slot)
            if not whole:
                room = min(int(left[0]), int(np.searchsorted(np.cumsum(piece["loss"]), left[2], side="right")))
                if not room:
                    self.add_back(piece)
                    break
                rest = piece | {"start": piece["start"] + room, "ids": piece["ids"][room:], "loss": piece["loss"][room:]}
                self.add_back(rest)
                piece = piece | {"ids": piece["ids"][:room], "loss": piece["loss"][:room]}
            used = np.array([len(piece["ids"]), 1, piece["loss"].sum()])
            yield piece | {"sequence_id": sequence, "offset": offset}
            offset += len(piece["ids"])
            left -= used

    def add_back(self, piece: dict) -> None:
        for _ in self.add(piece):  # a slot is free, so nothing is filled
            pass

    def finish(self) -> Iterator[dict]:
        while len(self.free) < POOL:
            yield from self.fill()


def _rows(pieces: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([p["doc_id"] for p in pieces], pa.int64()), pa.array([p["start"] for p in pieces], pa.int64()),
        pa.array([len(p["ids"]) for p in pieces], pa.int64()), pa.array([int(p["loss"].sum()) for p in pieces], pa.int64()),
        pa.array([p["doc_tokens"] for p in pieces], pa.int64()), pa.array([p["ids"].tobytes() for p in pieces], pa.binary()),
        pa.array([p["sequence_id"] for p in pieces], pa.int64()), pa.array([p["offset"] for p in pieces], pa.int64()),
    ], ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "ids", "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer: str, max_tokens: int = 1024, max_segments: int = 256,
                   max_loss_tokens: int = 1024) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``max_tokens`` tokens.

    ``documents`` has ``doc_id``, ``text`` and, for instruction data, ``prompt``: tokens of the
    prompt stand before those of the text and bear no loss.  Each document ends with id 0,
    so an empty or NULL text is that one token.  A sequence also holds at most
    ``max_segments`` pieces and ``max_loss_tokens`` loss-bearing tokens.

    Returns ``doc_id, start, length, loss_tokens, doc_tokens, ids, sequence_id, offset``:
    ``ids`` are little-endian unsigned 32-bit integers, ``start`` is the piece's place in its
    document and ``offset`` its place in the sequence.  Pieces are cut where a sequence ends,
    so only the last sequence of a task has room left.  Tasks pack their own rows in the order
    they read them, which needs no shuffle and gives a repeated task the same result.  Other
    columns are ignored.
    """
    limits = (max_tokens, max_segments, max_loss_tokens)
    most = min(max_tokens, max_loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        done: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, prompt = (column[i].as_py() for column in batch.columns)
                silent = encode(prompt or "")
                ids = np.concatenate([silent, encode(text or ""), np.array([END], "<u4")])
                loss = np.arange(len(ids)) >= len(silent)
                for start in range(0, len(ids), most):
                    part = slice(start, start + most)
                    done += packer.add({"doc_id": doc_id, "start": start, "ids": ids[part], "loss": loss[part],
                                        "doc_tokens": len(ids)})
                if len(done) >= 2000:
                    yield _rows(done)
                    done = []
        yield _rows(done + list(packer.finish()))

    prompt = F.col("prompt") if "prompt" in documents.columns else F.lit(None)
    return documents.select(F.col("doc_id").cast("long"), "text", prompt.cast("string").alias("prompt")).mapInArrow(
        pack, _SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = text_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(documents, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "loss_tokens")
