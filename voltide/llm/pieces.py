"""Byte-level tokenization of whole texts through their distinct pieces.

The split rule of byte-level tokenizers never lets a token reach across a space that
stands before a visible character, nor on from a letter to a sign or white space.
Texts can therefore be cut there, each distinct piece encoded once, and a text's ids joined
from its pieces' ids.  Cutting, counting and joining work on whole arrays of bytes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex

# Whether a visible character can begin with these two bytes.  Some that share theirs with a
# white space outside ASCII are left out, which only makes a piece longer.
_VISIBLE = np.ones((256, 256), bool)
for _blank in filter(str.isspace, map(chr, range(0x3001))):
    _VISIBLE[tuple(_blank.encode()[:2])] = False


class PieceEncoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit bytes.

    ``encode_new`` turns a list of distinct text pieces into the ids of each, as such bytes.  It is
    told whether all of them begin with a space before a visible character; the ids of such
    pieces are the same where they stand behind each other in one text.
    ``special`` maps the strings that stand for one id wherever they occur.  Beyond
    ``keep`` remembered pieces only those of the last texts are kept.
    """

    def __init__(self, encode_new: Callable[[list[str], bool], Iterable[bytes]], special: dict[str, int], keep: int = 650_000):
        self._new, self._keep = encode_new, keep
        self._special = {s.encode(): np.uint32(i).tobytes() for s, i in special.items()}
        self._split = regex.compile(b"(" + b"|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + b")") if special else None
        self._known = dict(self._special)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        parts = [self._parts((t or "").encode()) for t in texts]
        flat = [p for row in parts for p in row]
        data = b"".join(flat)
        if not data:
            return [b""] * len(texts)
        ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)))
        starts = self._starts(data, flat, ends)
        bounds = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        _, offsets, joined = ids.buffers()
        # A text ends with its last part, and that with a piece.
        last = np.append(0, ends)[np.cumsum([0, *map(len, parts)])]
        cuts = np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, last)].tolist()
        joined = memoryview(joined)
        return [bytes(joined[i:j]) for i, j in zip(cuts, cuts[1:])]

    def _parts(self, text: bytes) -> list[bytes]:
        """The special strings of a text and the stretches between them."""
        if not any(s in text for s in self._special):
            return [text] if text else []
        return [p for p in self._split.split(text) if p]

    def _starts(self, data: bytes, parts: list[bytes], ends: np.ndarray) -> np.ndarray:
        """Where the pieces of ``data`` begin, which is all ``parts`` behind each other."""
        chars = np.frombuffer(data + b"  ", np.uint8)
        letter = ((chars | 32) - 97) < 26
        sign = ~letter & ((chars - 48) > 9) & (chars < 128)
        cut = np.zeros(len(data), bool)
        cut[1:] = letter[:-3] & sign[1:-2]
        spaces = np.flatnonzero(chars[:-2] == 32)
        cut[spaces] |= _VISIBLE[chars[spaces + 1], chars[spaces + 2]]
        cut[ends - 1] = False  # what follows there is another part
        cut[np.append(0, ends[:-1])] = True
        for part, end in zip(parts, ends.tolist()):
            if part in self._special:
                cut[end - len(part) + 1 : end] = False
        return np.flatnonzero(cut)

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces; those not met before are encoded."""
        known = self._known
        found = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        apart = [_follows_space(pieces[i]) for i in new]
        for kind in (True, False):
            some = [i for i, a in zip(new, apart) if a is kind]
            for i, ids in zip(some, self._new([pieces[i].decode() for i in some], kind) if some else ()):
                found[i] = known[pieces[i]] = ids
        if len(known) > self._keep:
            self._known = self._special | dict(zip(pieces, found))
        return found


def _follows_space(piece: bytes) -> bool:
    """Whether the piece is a space and then a visible character."""
    return piece[:1] == b" " and len(piece) > 1 and bool(_VISIBLE[piece[1], piece[2] if len(piece) > 2 else 32])


def cut_ids(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """``ids`` as little-endian unsigned 32-bit bytes, cut at the positions ``ends``."""
    flat, cuts = ids.astype("<u4").tobytes(), (4 * ends).tolist()
    return [flat[i:j] for i, j in zip([0, *cuts], cuts)]


def special_ids(spec: str) -> dict[str, int]:
    """Strings that the tokenizer file declares to be one id wherever they occur."""
    declared = json.loads(spec)["added_tokens"]
    odd = [t["content"] for t in declared if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]]
    if odd:
        raise ValueError(f"added tokens with matching options are not supported: {odd}")
    return {t["content"]: t["id"] for t in declared}
