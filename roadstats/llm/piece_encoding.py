"""SentencePiece encoding that shares work between words with a common beginning.

Each text's words, marked with the word sign, are sorted, which lays them out as
a depth-first walk through their trie.  A forward pass keeps, for every prefix on
the path, the last piece of its best segmentation; the next word starts from the
prefix it shares with the one before.  For a byte-pair model the best segmentation
is the one its merges produce.  It has a property that makes this pass exact: a
piece may follow another exactly if merging the two pieces' text gives just them.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space, and is put in front of every text
# No piece joins letters with other signs, so a word may be cut there: fewer distinct words remain.
OTHER = r"\W\d_²"
WORD = re.compile(f"{MARK}*(?:[^{OTHER}]+|(?:(?!{MARK})[{OTHER}])+)|{MARK}+")
REMEMBERED = 250_000  # words, and steps, until the memory of each starts afresh
REMEMBERED_PAIRS = 1_000_000  # of pieces
GROUP_CHARS = 1_000_000


class PieceEncoder:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        self.size = m.get_piece_size()
        ids = range(self.size)
        plain = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in plain}
        self.score = {m.id_to_piece(i): m.get_score(i) for i in plain}
        if any(s != round(s) for s in self.score.values()) or any(len(WORD.findall(p)) > 1 for p in self.ids):
            raise ValueError(f"{path} is not a byte-pair model whose pieces lie within words")
        self.bytes = {bytes([int(m.id_to_piece(i)[3:5], 16)]): i for i in ids if m.is_byte(i)}
        self.unknown = m.unk_id()
        # While a word is read, its longest ending with which a piece begins tells all pieces that end there.
        self.beginnings = {p[:i] for p in self.ids for i in range(len(p) + 1)}
        self.steps: dict[str, tuple[str, tuple]] = {}
        spelled = {i: b for b, i in self.bytes.items()} | {i: p.replace(MARK, " ").encode() for p, i in self.ids.items()}
        self.spelling = [spelled.get(i, b" \xe2\x81\x87 " if i == self.unknown else b"") for i in ids]
        # The number after the last id stands for what no piece merges with: a word's start, or a character without a piece.
        self.pieces = [m.id_to_piece(i) for i in ids] + [""]
        self.coded = [i.to_bytes(4, "little") for i in ids]
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """What the merges make of a short text: always the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in itertools.pairwise(parts)]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, before: int, piece: int) -> bool:
        texts = [self.pieces[i] for i in (before, piece) if i < self.size]
        return self._merged("".join(texts)) == texts

    def _step(self, read: str) -> tuple[str, tuple]:
        """The ending to go on from after `read`, and length and id of the pieces that end there, longest first."""
        while read not in self.beginnings:
            read = read[1:]
        return read, tuple((len(read) - i, self.ids[read[i:]]) for i in range(len(read)) if read[i:] in self.ids)

    def _extend(self, word: str, last: list[int], endings: list[str]) -> None:
        """Carry the forward pass on to the end of `word`; last[i] is the last piece of its first i letters."""
        steps, fits = self.steps, self.fits
        for end in range(len(last), len(word) + 1):
            read = endings[-1] + word[end - 1]
            step = steps.get(read)
            if step is None:
                step = steps[read] = self._step(read)
            endings.append(step[0])
            for length, piece in step[1]:
                pair = last[end - length] * self.size + piece
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._follows(last[end - length], piece)
                if fit:
                    last.append(piece)
                    break
            else:
                last.append(self.size)

    def _spell(self, letter: str) -> bytes:
        """A character without a piece, as its bytes where the model has them."""
        return b"".join(self.coded[self.bytes[bytes([b])]] for b in letter.encode()) if self.bytes else self.coded[self.unknown]

    def _learn(self, words: list[str]) -> None:
        if len(self.fits) > REMEMBERED_PAIRS:
            self.fits = {}
        if len(self.steps) > REMEMBERED:
            self.steps = {}
        before, last, endings = "", [self.size], [""]
        for word in sorted(words):
            if MARK * 2 in word:
                # Runs of spaces merge with equal scores, in an order that prefixes don't share.
                self.known[word] = np.array(self.model.encode(word[1:]), "<i4").tobytes()
                continue
            shared = len(os.path.commonprefix([before, word])) + 1
            del last[shared:], endings[shared:]
            self._extend(word, last, endings)
            before, end, codes = word, len(word), []
            while end:
                piece = last[end]
                codes.append(self.coded[piece] if piece < self.size else self._spell(word[end - 1]))
                end -= len(self.pieces[piece]) or 1
            self.known[word] = b"".join(reversed(codes))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(WORD.findall(self.model.normalize(text)) if text else [])
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                yield from self._resolve(group)
                group, chars = [], 0
        yield from self._resolve(group)

    def _resolve(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(list(set().union(*group).difference(self.known)))
        for words in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder; later tasks of the process find its words remembered."""
    return PieceEncoder(path)


def _ids(encoder: PieceEncoder, texts: pa.Array) -> pa.Array:
    found = list(encoder.encode(texts.to_pylist()))
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.empty(0, "<i4")]), pa.int32()))


def _texts(encoder: PieceEncoder, ids: pa.Array) -> pa.Array:
    # One document's ids at a time become Python numbers; a batch of them would fill the memory.
    return pa.array([encoder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids], pa.string())


def encode_pieces(text: Column, model: str) -> Column:
    """Piece ids of whole texts, as the sentencepiece library gives them; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield _ids(piece_encoder(model), batch)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Texts of arrays of piece ids; null for null."""

    @F.arrow_udf("string")
    def decode(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces:
            yield _texts(piece_encoder(model), batch)

    return decode(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Every whole text as piece ids, and whether they decode to the text again.

    Reads doc_id and text, whatever other columns there are.  A null text counts
    as empty and has no pieces; every row gets a row; an empty table stays empty.

    Returns doc_id, piece_ids, n_pieces, round_trip.
    """

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model)
        for batch in texts:
            ids = _ids(encoder, batch)
            yield pa.StructArray.from_arrays([ids, pc.equal(_texts(encoder, ids), batch.cast(pa.string()))], ["piece_ids", "round_trip"])

    encoded = docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("found"))
    return encoded.select("doc_id", "found.piece_ids", F.size("found.piece_ids").cast("long").alias("n_pieces"), "found.round_trip")
