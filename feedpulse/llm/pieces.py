"""SentencePiece encoding and decoding of whole tables with a given BPE model.

A batch's distinct words are laid end to end and indexed by a suffix array; a
binary search finds the occurrences of every piece of the vocabulary. Sorted by
position, they are the edges over which words are built up: in each step, every
word joins the neighbours that make up its best-ranked piece, until none is left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, strings, type_of
from feedpulse.llm.suffix_match import SuffixIndex, byte_rows

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
INDEXED_BYTES = 250_000
CACHED_WORDS = 500_000
WORD = re.compile(r" *[^ \n]+| +|\n")
NORMAL, BYTE = 1, 6


def words_of(text: str) -> list[str]:
    """The stretches of a text that no piece reaches across."""
    return WORD.findall(" " + text) if text else []


class PieceModel:
    """The pieces of a SentencePiece BPE model file with byte fallback."""

    def __init__(self, path: str | None = None):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        normal = [(i, p.piece.replace(SPACE, " "), p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.name != "identity"
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(re.search(r"[^ ] |.\n|\n.", piece) for _, piece, _ in normal)):
            raise ValueError("only BPE models with byte fallback, plain normalisation and pieces within words are supported")
        self.texts = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        self.byte_ids = np.zeros(256, np.int32)
        for i, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece.piece[3:5], 16)])
        self.chars, self.lengths = byte_rows([piece.encode() for _, piece, _ in normal])
        self.ids = np.array([i for i, _, _ in normal], np.int32)
        scores, self.ranks = np.unique([-score for _, _, score in normal], return_inverse=True)
        #: The rank that several pieces share, if any; those are joined one at a time.
        self.tied = int(np.argmax(np.bincount(self.ranks))) if len(scores) < len(normal) else -1
        self.longest = int(self.lengths.max())

    def coded(self, words: set[str]) -> Iterable[tuple[str, bytes]]:
        """Each word with its ids."""
        words = list(words)
        return zip(words, self.encode_words(words))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word's pieces, as bytes of an int32 array."""
        out: list[bytes] = []
        part, size = [], 0
        for word in map(str.encode, words):
            part.append(word)
            size += len(word) + 1
            if size >= INDEXED_BYTES:
                out += self._encode_part(part)
                part, size = [], 0
        return out + (self._encode_part(part) if part else [])

    def _encode_part(self, words: list[bytes]) -> list[bytes]:
        sizes = np.array([len(w) for w in words])
        firsts = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        positions, found = SuffixIndex(text, self.longest).occurrences(self.chars, self.lengths)
        width = self.longest + 1
        edges = positions * width + self.lengths[found]
        order = np.argsort(edges)
        edges, found = edges[order], found[order]

        def piece(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Index of the piece that spans each stretch, or -1."""
            key = start * width + (end - start)
            at = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
            return np.where((edges[at] == key) & (end - start < width), found[at], -1) if len(edges) else key * 0 - 1

        start, end = self._join(text, np.repeat(np.arange(len(words)), sizes), firsts, sizes, piece)
        which = piece(start, end)
        known = which >= 0
        counts = np.where(known, 1, end - start)
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = np.where(np.repeat(known, counts), np.repeat(self.ids[which], counts),
                       self.byte_ids[text[np.repeat(start, counts) + offsets]]).astype(np.int32)
        ends = np.cumsum(counts)[np.searchsorted(start, firsts + sizes) - 1]
        data, bounds = ids.tobytes(), [0, *(ends * 4).tolist()]
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def _join(self, text, owner, firsts, sizes, piece) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the final pieces, by position."""
        inside = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owner))
        lead = text[inside] & 0xC0 != 0x80
        start, word = inside[lead], owner[lead]
        last = np.append(word[1:] != word[:-1], True)
        end = np.where(last, (firsts + sizes)[word], np.append(start[1:], 0))

        def rank(at: np.ndarray) -> np.ndarray:
            """How early each of these neighbours joins the one after it."""
            at_next = np.minimum(at + 1, len(start) - 1)
            made = piece(start[at], end[at_next])
            return np.where(last[at] | (made < 0), NEVER, self.ranks[made])

        ranks = rank(np.arange(len(start)))
        done = []
        while len(start):
            heads = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(heads, len(start)))
            best = np.repeat(np.minimum.reduceat(ranks, heads), lengths)
            over = best == NEVER
            if over.any():
                done.append((start[over], end[over]))
                start, end, last, ranks, best = (x[~over] for x in (start, end, last, ranks, best))
                if not len(start):
                    break
            joins = ranks == best
            index = np.arange(len(start))
            opens = joins & ~np.append(False, joins[:-1] & ~last[:-1])
            run = np.maximum.accumulate(np.where(opens, index, 0))
            joins &= (index - run) % 2 == 0
            if self.tied >= 0 and (best == self.tied).any():
                number = np.cumsum(joins)
                head = np.maximum.accumulate(np.where(np.append(True, last[:-1]), index, 0))
                joins &= (best != self.tied) | (number - number[head] + joins[head] == 1)
            left = np.flatnonzero(joins)
            end[left], last[left] = end[left + 1], last[left + 1]
            keep = ~np.append(False, joins[:-1])
            new = np.cumsum(keep) - 1
            start, end, last, ranks = start[keep], end[keep], last[keep], ranks[keep]
            touched = np.zeros(len(start) + 1, bool)
            touched[new[left]] = touched[new[left] - 1] = True
            changed = np.flatnonzero(touched[:-1])
            ranks[changed] = rank(changed)
        start, end = (np.concatenate(x) for x in zip(*done)) if done else (start, end)
        order = np.argsort(start)
        return start[order], end[order]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that make up no character become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encoded(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text",
            verify: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id and ``token_ids``, as SentencePiece
    encodes the text; with ``verify`` also ``restored``, whether they decode to it.

    Null and empty texts have no ids. A text that holds the model's own mark for
    spaces is read with spaces, and so not restored. Repeated rows each give a row;
    other columns are not read.
    """

    def work(batches):
        known: dict[str, bytes] = {}
        for batch in slices(batches):
            given = strings(batch.column(1))
            texts = [t.replace(SPACE, " ") for t in given]
            if len(known) > CACHED_WORDS:
                known = {}
            known.update(model.coded(set().union(*(words_of(t) for t in texts)) - known.keys()))
            coded = [b"".join(map(known.__getitem__, words_of(t))) for t in texts]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            ids = np.frombuffer(b"".join(coded), np.int32)
            columns = [batch.column(0), pa.ListArray.from_arrays(ends, ids)]
            if verify:
                columns.append(pa.array([model.decode(ids[a:b]) == t for t, a, b in zip(given, ends, ends[1:])]))
            yield pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "restored"][: len(columns)])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {type_of(slim, 'id')}, token_ids array<int>" + ", restored boolean" * verify
    return slim.mapInArrow(work, schema).withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, model: PieceModel, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per row of ``tokens``: its id and the ``text`` of its ids; null and
    empty lists give an empty text."""

    def work(batches):
        for batch in slices(batches):
            texts = [model.decode(np.asarray(ids.values)) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    slim = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return slim.mapInArrow(work, f"id {type_of(slim, 'id')}, text string").withColumnRenamed("id", id_col)
