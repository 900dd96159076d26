"""Token ids of whole texts, encoding each distinct piece of text once.

Pre-tokenizers never join characters across the start of white space after a
visible character, so a text can be cut there and its ids are those of the
pieces in a row. Few pieces are distinct: a worker remembers their ids and
asks the tokenizer only for new ones.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from langmood.llm import words

#: A worker's memory of pieces is begun anew beyond this many.
REMEMBERED_PIECES = 3_000_000
#: Bytes of new pieces that go to the tokenizer in one call.
_CALL_BYTES = 200_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path below ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is non-ASCII white space."""
    last, middle, lead = (np.where(at >= k, data[np.maximum(at - k, 0)], 0).astype(np.int32) for k in (1, 2, 3))
    two, three = middle << 8 | last, lead << 16 | middle << 8 | last
    general = (three >= 0xE28080) & (three <= 0xE2808A)
    return general | np.isin(two, (0xC285, 0xC2A0)) | np.isin(three, (0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080))


class PieceEncoder:
    """Encodes texts with one tokenizer file; ``load`` shares it in a worker."""

    def __init__(self, json_text: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(json_text)
        special = self._tokenizer.get_added_tokens_decoder()
        self._mark_id, mark = next((k, str(t.content)) for k, t in special.items() if t.special)
        self._mark = mark.encode()
        self._forget()

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def load(json_text: str) -> PieceEncoder:
        return PieceEncoder(json_text)

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted hashes of the pieces
        self._where = np.zeros((0, 2), np.int64)  # each one's start and length in _ids
        self._ids = np.zeros(0, np.uint16)

    def _ids_of(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece: one call for many, parted by a special token."""
        out = []
        if any(self._mark in piece for piece in pieces):
            return [np.array(self._encode(piece), np.int64) for piece in pieces]
        ids = np.array(self._encode(self._mark.join(pieces)), np.int64)
        marks = np.flatnonzero(ids == self._mark_id)
        for start, end in zip(np.append(0, marks + 1), np.append(marks, len(ids)), strict=True):
            out.append(ids[start:end])
        return out

    def _encode(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw, found, group, size = data.tobytes(), [], [], 0
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            group.append(raw[start:end])
            size += end - start
            if size > _CALL_BYTES:
                found += self._ids_of(group)
                group, size = [], 0
        found += self._ids_of(group) if group else []
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        where = np.stack([np.cumsum(lengths) - lengths + len(self._ids), lengths], axis=1)
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known, self._where = known[order], np.concatenate([self._where, where])[order]
        self._ids = np.concatenate([self._ids, *found]).astype(np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the pieces and each text's first piece."""
        solid = ~words._SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = solid[:-1] & ~solid[1:]
        at = np.flatnonzero(cut)
        wide = at[data[at - 1] >= 0x80] if len(at) else at
        cut[wide[_after_wide_space(data, wide)]] = False
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        return starts, np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets into them) of the texts that ``offsets`` cuts ``data`` into."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        starts, first = self._pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, example, which = np.unique(words.range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self._known, hashes), max(len(self._known) - 1, 0))
        new = self._known[at] != hashes if len(self._known) else np.ones(len(hashes), dtype=bool)
        if new.any():
            self._learn(hashes[new], data, starts[example[new]], ends[example[new]])
        begin, length = self._where[np.searchsorted(self._known, hashes)][which].T
        before = np.append(0, np.cumsum(length))
        ids = self._ids[np.arange(before[-1]) + np.repeat(begin - before[:-1], length)]
        return ids, before[first]


def encode_column(encoder: PieceEncoder, column: pa.Array):
    """Yield (first row, end row, ids, offsets) of runs of a text column."""
    for row, end, data, offsets in words.text_slices(column):
        yield row, end, *encoder.encode(data, offsets)
