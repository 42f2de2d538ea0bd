"""Encode whole texts with a tokenizer file, fast enough for a corpus.

The ``tokenizers`` library costs several microseconds a word. Words repeat, and the two
supported split rules never build a token across certain white-space borders, so each batch
is cut there, only chunks not seen before go through the library, and the ids of the texts
are put together from the chunks. The ids equal those of the library on the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The mark between chunks; texts that hold it are encoded whole.
CUT = "\x00"

# Memory for chunks per Python worker, after which it is emptied, and what a chunk takes beside
# its text.
MAX_BYTES, CHUNK_BYTES = 40_000_000, 150

# New chunks that go through the library in one call.
SLICE_CHUNKS = 2_000

# Latin letters only: normalizing turns some others into a letter and a mark.
LETTERS = r"[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{17f}]"

# Texts per batch that are cut and looked up together, in characters.
BATCH_CHARS = 2_000_000


class ChunkEncoder:
    """Encoder of one tokenizer file; keep one per Python worker (see ``encoder``)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a worker per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # With a normalizer that drops white space, borders are all spaces and line ends;
        # without one, a word owns the single space before it.
        self.keeps_space = spec["normalizer"] is None
        self.lowers = any(n["type"] == "Lowercase" for n in (spec["normalizer"] or {}).get("normalizers", []))
        self.mark = next(t["content"] for t in spec["added_tokens"] if t["special"])
        self.mark_id = self.tokenizer.token_to_id(self.mark)
        # Tokens that begin a word after a space (written as a G with a dot), or that end a word.
        suffix = spec["model"]["end_of_word_suffix"]
        self.borders = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.borders[[i for token, i in self.tokenizer.get_vocab().items()
                      if (token[0] == "\u0120" if self.keeps_space else suffix and token.endswith(suffix))]] = True
        # Texts whose tokens may cross a border: long or closing runs of white space, white
        # space other than blank and line end, marks, and special tokens spelled out.
        runs = r"[ \n]{3}|[ \n]{2}$|" if self.keeps_space else ""
        self.odd = runs + r"[\x00\t\r\v\f\x1c-\x1f\x{85}\p{Zl}\p{Zp}\x{a0}\x{1680}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]|<\|"
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)
        self.sizes = np.zeros(1 << 18, np.int64)
        self.used = self.held = 0

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks and keep their ids."""
        is_word = pc.match_substring_regex(pa.array(chunks), rf"^{' ' if self.keeps_space else ''}{LETTERS}+$")
        is_word = is_word.to_numpy(zero_copy_only=False).tolist()
        for words in (True, False):
            group = [chunk for chunk, word in zip(chunks, is_word) if word is words]
            for start in range(0, len(group), SLICE_CHUNKS):
                self._keep(group[start:start + SLICE_CHUNKS], words)

    def _keep(self, chunks: list[str], words: bool) -> None:
        """Encode chunks in one call. Where all are single words, their own tokens show the
        borders; others are parted by a special token."""
        text = (self.mark if not words else "" if self.keeps_space else " ").join(chunks)
        ids = np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        if words and self.keeps_space:
            sizes = np.diff(np.flatnonzero(self.borders[ids]), append=len(ids))
        elif words:
            sizes = np.diff(np.flatnonzero(self.borders[ids]), prepend=-1)
        else:
            sizes = np.diff(np.append(np.flatnonzero(ids == self.mark_id), len(ids)), prepend=-1) - 1
            ids = ids[ids != self.mark_id]
        if len(sizes) != len(chunks):
            raise ValueError("a chunk holds a special token")
        first, n = len(self.rows), len(chunks)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while first + n > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.sizes[first:first + n] = sizes
        self.starts[first:first + n] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        self.held += sum(map(len, chunks)) + CHUNK_BYTES * n
        self.rows.update(zip(chunks, range(first, first + n)))

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of texts in which every border is safe."""
        if self.lowers:  # Fewer different words.
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, rf"({LETTERS})([.,])([ \n]|$)", "\\1\x00\\2\\3")
        if self.keeps_space:
            texts = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n\x00")
        else:
            texts = pc.replace_substring(pc.replace_substring(texts, " ", CUT), "\n", CUT)
        lists = pc.split_pattern(texts, CUT)
        coded = pc.dictionary_encode(lists.flatten())
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.held > MAX_BYTES:
            self.clear()
        if new := [w for w in words if w not in self.rows]:
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[rows] - (ends - sizes), sizes)
        places += np.arange(len(places))
        offsets = np.concatenate([[0], ends])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return self.flat[places], np.diff(offsets)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end] or "") <= BATCH_CHARS):
                chars += len(texts[end] or "")
                end += 1
            part = pa.array([t or "" for t in texts[start:end]], pa.large_string() if chars > 2**28 else pa.string())
            odd = pc.match_substring_regex(part, self.odd).to_numpy(zero_copy_only=False)
            plain = np.flatnonzero(~odd)
            ids, counts = self._plain(part.take(pa.array(plain)))
            for i, piece in zip(plain, np.split(ids, np.cumsum(counts)[:-1])):
                out[start + i] = piece
            for i in np.flatnonzero(odd):
                out[start + i] = np.asarray(
                    self.tokenizer.encode(texts[start + i], add_special_tokens=False).ids, np.uint32)
            start = end
        return out


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder of a tokenizer file, read once."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def free_encoders() -> None:
    """Forget all chunks. Spark keeps a worker process for later stages; those that do not
    encode call this first, as they need the memory."""
    for known in _encoders.values():
        known.clear()
    pa.default_memory_pool().release_unused()


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
