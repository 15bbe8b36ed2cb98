"""Encoding whole texts with a public tokenizer file, remembering repeated words.

A byte-pair tokenizer never merges across the places where it first splits a
text.  A single space between two non-space characters is always such a place,
so a text may be cut there, each distinct piece encoded once by the tokenizers
library, and the ids joined again: the result is the library's own.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

# A tokenizer that keeps spaces puts one in front of the word that follows it.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
WORDS = re.compile(r"[^ \t\n\r\f\v]+")

# Texts in Latin-1 are cut finer, just where these tokenizers cut them, which leaves
# fewer distinct pieces.  Letters, numbers and white space of Latin-1:
L, N, S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_WITH_SPACES = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")
LATIN_WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{L}]+|[{N}]|[^{S}{L}{N}]+")

# The memory grows to this many characters of distinct words, then starts afresh.
REMEMBERED_CHARS = 8_000_000
GROUP_CHARS = 1_000_000


def is_latin(text: str) -> bool:
    """Whether all characters are Latin-1, and no special token (they all hold one of these signs) can be inside."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "<" not in text and "[" not in text


class ByteLevelPieces(dict):
    """Ids of the pieces of texts, as bytes, found when a piece is first looked up.

    Latin pieces are split here where the tokenizer would, so only the merges are
    left to the library; it encodes the others whole.  When many are remembered,
    those not looked up lately are forgotten.
    """

    def __init__(self, tokenizer, width: int):
        self.tokenizer, self.width = tokenizer, width
        self.merge = tokenizer.model.tokenize
        self.spelling = {i: tokenizer.pre_tokenizer.pre_tokenize_str(chr(i))[0][0] for i in range(256)}
        self.older: dict[str, bytes] = {}
        self.chars = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        self[piece] = ids
        self.chars += len(piece)
        return ids

    def _encode(self, piece: str) -> bytes:
        if is_latin(piece):
            words = LATIN_WITH_SPACES.findall(piece)
            if len(words) > 1:
                return b"".join(map(self.__getitem__, words))
            found = [x.id for x in self.merge(piece.translate(self.spelling))]
        else:
            found = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return b"".join([x.to_bytes(self.width, "little") for x in found])

    def forget_unused(self) -> None:
        if self.chars > REMEMBERED_CHARS // 2:
            self.older = {}
            self.older = dict(self)
            self.clear()
            self.chars = 0


class TextEncoder:
    """Ids of texts as bytes of little-endian unsigned integers, two or four bytes each."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, object] = {}
        self.known_chars = 0
        self.byte_level: ByteLevelPieces | None = None
        self.split = self._splitter(spec)

    def _splitter(self, spec: dict):
        """How texts may be cut for this tokenizer; whole texts where no rule is known."""
        for token in spec.get("added_tokens") or []:
            if token["lstrip"] or token["rstrip"] or token["single_word"] or not re.fullmatch(r"[<\[]\S+", token["content"]):
                return lambda text: [text]
        if spec["model"].get("end_of_word_suffix"):  # white space only separates words, and case is dropped
            return lambda text: LATIN_WORDS.findall(text.lower()) if is_latin(text) else WORDS.findall(text)
        before = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space"):
            self.byte_level = ByteLevelPieces(self.tokenizer, self.dtype.itemsize)

            def with_spaces(text: str) -> list[str]:
                if is_latin(text):
                    return LATIN_WITH_SPACES.findall(text)
                first, *rest = BETWEEN_WORDS.split(text)
                return [first, *[" " + x for x in rest]]

            return with_spaces
        return lambda text: [text]

    def encode_pieces(self, pieces: list[str]) -> list:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def values(self, texts: list[str | None]):
        """For each text, the values of its pieces in order; a null counts as empty."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(self.split(text) if text else [])
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                yield from self._resolve(group)
                group, chars = [], 0
        yield from self._resolve(group)

    def _resolve(self, group: list[list[str]]):
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        new = list(set().union(*group).difference(self.known))
        if new:
            self.known.update(zip(new, self.encode_pieces(new), strict=True))
            self.known_chars += sum(map(len, new))
        for pieces in group:
            yield map(self.known.__getitem__, pieces)

    def encode(self, texts: list[str | None]):
        if self.byte_level is None:
            for found in self.values(texts):
                yield b"".join(found)
            return
        for text in texts:
            self.byte_level.forget_unused()
            yield b"".join(map(self.byte_level.__getitem__, self.split(text))) if text else b""


class TokenCounter(TextEncoder):
    """Counts of tokens, looking up whole tokens before merging anything.

    `whole` holds the vocabulary strings that encode alone as one token.  A
    pre-token among them counts one; only the others go through the merges.
    """

    def __init__(self, path: str, whole: frozenset[str]):
        super().__init__(path)
        self.whole = whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode_pieces(self, pieces: list[str]) -> list[int]:
        counts, rest = [0] * len(pieces), []
        normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for i, piece in enumerate(pieces):
            if any(s in piece for s in self.special):
                counts[i] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
                continue
            for pre, _ in pre_tokenize(normalize(piece)):
                if pre in self.whole:
                    counts[i] += 1
                else:
                    rest.append((i, pre))
        for i, pre in rest:
            counts[i] += len(self.tokenizer.model.tokenize(pre))
        return counts

    def count(self, texts: list[str | None]):
        for found in self.values(texts):
            yield sum(found)


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings, in the model's own spelling, that encode alone as one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = {x.removesuffix(suffix) for x in tokenizer.get_vocab(with_added_tokens=False) if x.endswith(suffix)}
    return frozenset(x for x in words if x and len(tokenizer.model.tokenize(x)) == 1)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a file; later tasks of the process find its words remembered."""
    return TextEncoder(path)
