"""Texts as ids of a SentencePiece byte-pair vocabulary, and back.

Texts are cut into words wherever no piece can cross, so URLs, code and scripts without spaces
keep every piece they can have.  The substrings of a word that are pieces are the edges of a lattice.
Byte-pair encoding joins neighbours in the order of their scores, so the path it takes is not that
of the highest sum: it is the only one on which any two neighbours, encoded as one text, come out
as the same two pieces.  A fold over the word's places follows the links that pass this test.

Texts are encoded where they are read: nothing is shuffled or written, and a task keeps no more
than a fixed number of words and links in memory.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import per_batch, to_arrow, written
from quarry.sources import read_table

__all__ = ["Vocabulary", "decode", "default_vocabulary", "encode", "run_pieces", "written"]

#: Spaces belong to the word behind them; a line break joins nothing.
SPACED = re.compile(r" *[^ \n]+| +|\n")
#: Words and links of pieces that a task keeps in memory; frequent ones are soon back after a clearing.
MOST_KNOWN, MOST_LINKS = 300_000, 500_000
#: Bytes of text that are encoded together, and words whose lattices are built together.
PART_BYTES, PART_WORDS = 1 << 20, 50_000


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def stay_apart(model: bytes, texts: list[str], ids: list[list[int]]) -> np.ndarray:
    """Whether each of ``texts`` is encoded as the pieces ``ids``.  A line break, which joins
    nothing, keeps the space before every text out of it."""
    found = _processor(model).encode(["\n" + text for text in texts], num_threads=1)
    return np.fromiter((f[2:] == i for f, i in zip(found, ids)), dtype=bool, count=len(ids))


class Vocabulary:
    """``pieces`` maps the text of each piece to its id, ``spelled`` holds the bytes of every id,
    and ``byte_ids`` the id of every byte.  Pieces that encoding never gives are left out."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        model = _processor(self.model)
        self.spelled, self.byte_ids, pieces = [], {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelled.append(b"")
            else:
                self.spelled.append(piece.encode())
                pieces[piece] = i
        given = stay_apart(self.model, list(pieces), [[i] for i in pieces.values()])
        self.pieces = {piece: i for (piece, i), is_given in zip(pieces.items(), given) if is_given}
        # What pieces begin with, as numbers: ``steps`` leads from each to those one character longer.
        nodes = {"": 0}
        for piece in self.pieces:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        steps = sorted((nodes[part[:-1]] << 21 | ord(part[-1]), node) for part, node in nodes.items() if part)
        self.steps, self.leads_to = (np.array(column, dtype=np.int64) for column in zip(*steps))
        self.piece_at = np.array([self.pieces.get(part, -1) for part in nodes])
        pairs = {ord(piece[i]) << 21 | ord(piece[i + 1]) for piece in self.pieces for i in range(len(piece) - 1)}
        self.neighbours = np.array(sorted(pairs), dtype=np.int64)


def spaced_words(text: str | None) -> list[str]:
    """A text cut before its spaces, with the space that encoding puts before it."""
    return SPACED.findall(" " + text.replace("▁", " ")) if text else []


def find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted array ``known``, and where."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def build_lattice(chars: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, list[np.ndarray]]:
    """The piece of every single character of a text, -1 if there is none, and the start, end and
    id of all longer pieces, by their starts."""
    start, node, length, edges = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64), 0, []
    single = np.full(len(chars), -1)
    while len(start):
        known, at = find(node << 21 | chars[start + length], vocabulary.steps)
        length += 1
        start, node = start[known], vocabulary.leads_to[at[known]]
        piece = vocabulary.piece_at[node]
        if length == 1:
            single[start] = piece
        else:
            edges.append((start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0]))
        inside = start + length < len(chars)
        start, node = start[inside], node[inside]
    columns = [np.concatenate(column) for column in zip(*edges)] or [start] * 3
    order = np.argsort(columns[0], kind="stable")
    return single, [column[order] for column in columns]


class Links(dict):
    """Whether two pieces stay apart when they are encoded as one text, by ``first << 32 | second``."""

    def __init__(self, vocabulary: Vocabulary):
        self.encode, self.text_of = _processor(vocabulary.model).encode, {i: piece for piece, i in vocabulary.pieces.items()}

    def __missing__(self, link: int) -> bool:
        if len(self) >= MOST_LINKS:
            self.clear()
        pair = [link >> 32, link & 0xFFFFFFFF]
        # A line break joins nothing.
        self[link] = fits = self.encode("\n" + self.text_of[pair[0]] + self.text_of[pair[1]])[2:] == pair
        return fits


def encode_words(words: list[str], vocabulary: Vocabulary, links: Links) -> dict[str, bytes]:
    """The ids of each word as 32-bit numbers; a character without a piece is spelled in bytes."""
    chars = np.frombuffer("".join(word + "\n" for word in words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    single, (start, end, piece) = build_lattice(chars, vocabulary)
    # Two characters that are neighbours in no piece are always cut apart.
    cut = np.append(True, ~find(chars[:-1] << 21 | chars[1:], vocabulary.neighbours)[0])
    # The last piece of the path to every place, and its length.  Exactly one link fits each place,
    # so that of a single character does if no other is found.
    last, length = [-1, *single.tolist()], [1] * (len(chars) + 1)
    for a, b, i, fits in zip(start.tolist(), end.tolist(), piece.tolist(), cut[start].tolist()):
        if length[b] == 1 and (fits or links[last[a] << 32 | i]):
            last[b], length[b] = i, b - a
    found, at = {}, len(chars)
    for word in reversed(words):
        at -= 1  # the line break
        ids, first = [], at - len(word)
        while at > first:
            ids += [last[at]] if last[at] >= 0 else [vocabulary.byte_ids[b] for b in reversed(chr(chars[at - 1]).encode())]
            at -= length[at]
        found[word] = array("i", reversed(ids)).tobytes()
    return found


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about ``PART_BYTES`` of text at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, ids) for every document, as the SentencePiece library gives them; a NULL or empty
    text has no ids.  Characters without a piece are spelled in bytes."""
    vocabulary = Vocabulary(vocabulary_file)
    fields = docs.sparkSession.createDataFrame([], "doc_id long, ids array<int>").schema
    target = to_arrow(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, known = Links(vocabulary), {}
        for rows in (part for batch in batches for part in in_parts(batch)):
            texts = [spaced_words(text.as_py()) for text in rows.column(1)]
            if len(known) > MOST_KNOWN:
                known.clear()
            new = list(set().union(*texts).difference(known))
            for i in range(0, len(new), PART_WORDS):
                known |= encode_words(new[i : i + PART_WORDS], vocabulary, links)
            found = [b"".join([known[word] for word in words]) for words in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column(0), ids.cast(target.field(1).type)], schema=target)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, fields)


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids).  The mark U+2581, which stands for a space in the
    vocabulary, comes back as a space."""
    spelled = Vocabulary(vocabulary_file).spelled

    def run(columns: list[list]) -> dict[str, list]:
        texts = [b"".join(spelled[i] for i in ids or []).decode(errors="replace")[1:] for ids in columns[1]]
        return {"doc_id": columns[0], "text": texts}

    return per_batch(encoded, ["doc_id", "ids"], run, "doc_id long, text string")


def run_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents of ``folder``."""
    return encode(read_table(spark, folder, "documents"), default_vocabulary())
