"""Token ids of many texts, encoding each distinct word piece once.

A space followed by a character other than white space always starts a new
pre-token, so a text's ids are the ids of its parts between such spaces, put
together.  The parts of natural text repeat, and a worker keeps the ids of
those it has met, up to ``KEPT_PIECES``.

New parts are encoded together as one text where the tokenizer works on bytes:
the lengths of its tokens then tell where each part ends.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

KEPT_PIECES = 1_000_000
_BREAK = re.compile(r"(?= \S)")
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_encoders: dict[str, "PieceEncoder"] = {}


class _Numbering(dict):
    """Numbers new keys in the order they come, and lists those that came since ``new`` was last emptied."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key):
        number = self[key] = len(self)
        self.new.append(key)
        return number


class _Growing:
    """An array that is appended to; its room doubles, so what it holds is rarely copied."""

    def __init__(self, first: np.ndarray):
        self.room, self.size = first, len(first)

    def append(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self.room):
            room = np.empty(2 * (self.size + len(more)), dtype=self.room.dtype)
            room[:self.size] = self.room[:self.size]
            self.room = room
        self.room[self.size:self.size + len(more)] = more
        self.size += len(more)


def _token_bytes(tokenizer) -> np.ndarray | None:
    """How many bytes of text each id stands for, or None if the tokenizer doesn't work on bytes."""
    from tokenizers.pre_tokenizers import ByteLevel

    if not isinstance(tokenizer.pre_tokenizer, ByteLevel) or tokenizer.normalizer is not None:
        return None
    vocabulary, added = tokenizer.get_vocab(), tokenizer.get_added_tokens_decoder()
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
    for token, number in vocabulary.items():
        # Tokens have one character for each byte, but added ones stand as they are written.
        sizes[number] = len(token.encode()) if number in added else len(token)
    return sizes


class PieceEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.token_bytes = _token_bytes(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbering()
        self.ids = _Growing(np.zeros(0, dtype=np.uint32))
        self.ends = _Growing(np.zeros(1, dtype=np.int64))

    def _pieces(self, text: str) -> list:
        """Keys of the text's parts: what follows the leading space, or a 1-tuple of a part without one."""
        if not text:
            return []
        if _LOOSE_SPACE.search(text) is None and text[0] != " ":
            parts = text.split(" ")
            parts[0] = (parts[0],)
            return parts
        return [part[1:] if part[0] == " " else (part,) for part in _BREAK.split(text) if part]

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        if not new:
            return
        first = np.fromiter((isinstance(key, tuple) for key in new), dtype=bool, count=len(new))
        ids, sizes = self._encode_joined([" " + key for key in new if isinstance(key, str)])
        others, other_sizes = self._encode_each([key[0] for key in new if isinstance(key, tuple)])
        place = np.concatenate([np.repeat(np.flatnonzero(~first), sizes), np.repeat(np.flatnonzero(first), other_sizes)])
        every = np.zeros(len(new), dtype=np.int64)
        every[~first], every[first] = sizes, other_sizes
        self.ends.append(self.ids.size + np.cumsum(every))
        self.ids.append(np.concatenate([ids, others])[np.argsort(place, kind="stable")])

    def _encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The parts' ids one after another, and how many each part has."""
        ids = [one.ids for one in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _encode_joined(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that start with a space and another character, encoded as one text if possible."""
        if self.token_bytes is None or not parts:
            return self._encode_each(parts)
        text = "".join(parts)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        bounds = characters[np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))]
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        reached = np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(reached, bounds)
        # A token that takes in the space after it, say, leaves no bound between two parts.
        if last[-1] != len(ids) - 1 or (reached[last] != bounds).any():
            return self._encode_each(parts)
        return ids, np.diff(last + 1, prepend=0)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and the n + 1 bounds of the texts; a null is an empty text."""
        if len(self.numbers) > KEPT_PIECES:
            self._forget()
        number, parts, counts = self.numbers.__getitem__, [], []
        for text in texts:
            keys = self._pieces(text or "")
            parts.append(np.fromiter(map(number, keys), dtype=np.int64, count=len(keys)))
            counts.append(len(keys))
        self._learn()
        pieces = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        ends = self.ends.room
        sizes = ends[pieces + 1] - ends[pieces]
        total = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(total[-1]) + np.repeat(ends[pieces] - total[:-1], sizes)
        return self.ids.room[source], total[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, made once."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
