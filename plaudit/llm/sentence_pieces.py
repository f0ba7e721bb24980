"""SentencePiece encoding and decoding for merge-type vocabularies.

An agenda holds the neighbouring symbols that form a piece, the best score first and, of equal
scores, the leftmost; taking from it until it is empty gives the pieces. No piece crosses certain
places, such as the start of a word, so texts are cut into parts there, and the different parts of
a batch are encoded together, each once. ``differences`` checks the results against the
sentencepiece library.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plaudit.llm.bpe import replace_column

#: Parts of up to so many characters are merged together, longer ones one by one.
SHORT = 32
#: Texts encoded together.
ROWS = 1024

_SPACE = "▁"  # stands for a space in pieces
_TYPES = sentencepiece_model_pb2.ModelProto.SentencePiece


class PieceBpe:
    """The encoder of a model file, given as its bytes."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = [p.type for p in proto.pieces]
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback or _TYPES.UNUSED in kinds:
            raise ValueError("only merge-type models with bytes for unknown characters and without unused pieces are supported")
        self.library = SentencePieceProcessor(model_proto=model)
        self._rank = {p.piece: -p.score for p in proto.pieces if p.type == _TYPES.NORMAL}
        self._ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (_TYPES.NORMAL, _TYPES.USER_DEFINED)}
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _TYPES.BYTE}
        fixed = sorted((p.piece for p in proto.pieces if p.type == _TYPES.USER_DEFINED), key=len, reverse=True)
        self._parts = re.compile("|".join([*map(re.escape, fixed), *_parts_without_merges_between(self._rank)]), re.DOTALL)
        self._fixed = frozenset(fixed)

        # Every pair of pieces that forms a piece, by one number for both.
        self._count = len(proto.pieces)
        self._letter_ids = np.full(0x110000, -1, np.int32)
        pairs = []
        for piece, rank in self._rank.items():
            if len(piece) == 1:
                self._letter_ids[ord(piece)] = self._ids[piece]
            for k in range(1, len(piece)):
                left, right = (self._ids.get(half, -1) for half in (piece[:k], piece[k:]))
                if left >= 0 and right >= 0:
                    pairs.append((left * self._count + right, self._ids[piece], rank))
        pairs.sort()
        self._pairs, self._pair_ids = (np.array([pair[k] for pair in pairs], np.int64) for k in (0, 1))
        self._pair_ranks = np.array([pair[2] for pair in pairs], np.float64)

        surfaces = [_surface(p, proto.trainer_spec.unk_surface) for p in proto.pieces]
        self._letters = np.frombuffer(b"".join(surfaces), np.uint8)
        self._offsets = np.cumsum([0, *map(len, surfaces)])
        self._silent = np.array([kind == _TYPES.CONTROL for kind in kinds])
        spaced = proto.normalizer_spec.add_dummy_prefix or proto.normalizer_spec.remove_extra_whitespaces
        self._spaced = np.array([spaced and p.piece.startswith(_SPACE) for p in proto.pieces])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of the pieces of each text."""
        numbers: dict[str, int] = {}
        number, ends, every = numbers.setdefault, [0], array("q")
        for text in texts:
            every.extend([number(part, len(numbers)) for part in self._parts.findall(self.library.normalize(text))])
            ends.append(len(every))
        ids, starts = self._encode_parts(list(numbers))
        parts = np.frombuffer(every, np.int64)
        sizes = starts[parts + 1] - starts[parts]
        after = np.cumsum(np.concatenate([[0], sizes]))
        places = np.repeat(starts[parts] - after[:-1], sizes) + np.arange(after[-1])
        return pa.ListArray.from_arrays(pa.array(after[ends], pa.int32()), pa.array(ids[places], pa.int32()))

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and where each part starts, with the end."""
        sizes = np.array([len(part) for part in parts], np.int64)
        letters = self._letter_ids[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        owners = np.repeat(np.arange(len(parts)), sizes)
        short = (sizes <= SHORT) & (np.bincount(owners, letters < 0, len(parts)) == 0)
        if self._fixed:
            short &= [part not in self._fixed for part in parts]
        ids, counts = self._merge_short(letters[short[owners]], sizes[short])
        owners = [np.repeat(np.flatnonzero(short), counts)]
        found = [ids]
        for i in np.flatnonzero(~short):
            found.append(np.array(self._ids_of(parts[i]), np.int64))
            owners.append(np.full(len(found[-1]), i))
        owners = np.concatenate(owners)
        starts = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(parts)))])
        return np.concatenate(found)[np.argsort(owners, kind="stable")], starts

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair forms; the rank is infinite if there is none."""
        wanted = np.where((left < 0) | (right < 0), -1, left * self._count + right)
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], np.inf), self._pair_ids[at]

    def _merge_short(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of many parts, given by their letters, and how many each part has. A row of
        ``ranks`` is the agenda of one part; every step takes the best pair of every row."""
        width = int(sizes.max(initial=1))
        symbols = np.full((len(sizes), width + 1), -1, np.int64)  # the last column stands for the end
        symbols[:, :-1][np.arange(width) < sizes[:, None]] = letters
        after = np.tile(np.arange(1, width + 2), (len(sizes), 1))
        before = after - 2
        ranks, merged = self._rank_pairs(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(sizes))
        while len(rows):
            best = ranks[rows].argmin(axis=1)
            left = ranks[rows, best] < np.inf
            rows, best = rows[left], best[left]
            right = after[rows, best]
            end = after[rows, right]
            symbols[rows, best], symbols[rows, right] = merged[rows, best], -1
            ranks[rows, right] = np.inf
            after[rows, best], before[rows, end] = end, best
            ranks[rows, best], merged[rows, best] = self._rank_pairs(symbols[rows, best], symbols[rows, end])
            start = before[rows, best]
            inner = start >= 0
            some, start = rows[inner], start[inner]
            ranks[some, start], merged[some, start] = self._rank_pairs(symbols[some, start], symbols[some, best[inner]])
        kept = symbols >= 0
        return symbols[kept], kept.sum(axis=1)

    def _ids_of(self, part: str) -> list[int]:
        """The ids of one part of any length, with bytes for characters that are no pieces."""
        ids: list[int] = []
        for piece in [part] if part in self._fixed else self._merge_long(part):
            ids += [self._ids[piece]] if piece in self._ids else [self._bytes[b] for b in piece.encode()]
        return ids

    def _merge_long(self, part: str) -> list[str]:
        """The pieces of one part, with its agenda in a heap, in a time that grows little faster
        than the part."""
        symbols = list(part)
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        rank, agenda = self._rank.get, []
        for i in range(count - 1):
            if (r := rank(symbols[i] + symbols[i + 1])) is not None:
                agenda.append((r, i, i + 1, 2))
        agenda.sort()
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != size:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = a + b, ""
            after[left] = end = after[right]
            if end < count:
                before[end] = left
                if (r := rank(symbols[left] + symbols[end])) is not None:
                    heappush(agenda, (r, left, end, size + len(symbols[end])))
            if (start := before[left]) >= 0 and (r := rank(symbols[start] + symbols[left])) is not None:
                heappush(agenda, (r, start, left, size + len(symbols[start])))
        return [s for s in symbols if s]

    def decode(self, ids: np.ndarray) -> str:
        """The text of pieces. A byte that belongs to no character becomes U+FFFD."""
        silent = self._silent[ids]
        if silent.any():  # bytes on either side of a control piece form no character together
            runs = [run[~self._silent[run]] for run in np.split(ids, np.flatnonzero(silent))]
            return "".join([self._decode(run, first=k == 0) for k, run in enumerate(filter(len, runs))])
        return self._decode(ids, first=True)

    def _decode(self, ids: np.ndarray, first: bool) -> str:
        if not len(ids):
            return ""
        sizes = self._offsets[ids + 1] - self._offsets[ids]
        ends = np.cumsum(sizes)
        letters = self._letters[np.repeat(self._offsets[ids] - ends + sizes, sizes) + np.arange(ends[-1])]
        return letters[int(first and self._spaced[ids[0]]):].tobytes().decode("utf-8", "replace-each-byte")


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _replace_byte)


def _surface(piece, unknown: str) -> bytes:
    if piece.type == _TYPES.BYTE:
        return bytes([int(piece.piece[3:5], 16)])
    if piece.type == _TYPES.CONTROL:
        return b""
    return (unknown if piece.type == _TYPES.UNKNOWN else piece.piece.replace(_SPACE, " ")).encode()


def _parts_without_merges_between(pieces: Iterable[str]) -> list[str]:
    """Patterns for the parts of a text that can be encoded one by one: words with the spaces
    before them, if no piece holds a space after another character, and characters that are
    joined with none."""
    joined = set()
    for piece in pieces:
        if len(piece) > 1:
            joined.update(piece)
            if _SPACE in piece.lstrip(_SPACE):
                return [".+"]
    word = "[" + "".join(map(re.escape, sorted(joined - {_SPACE}))) + "]+"
    return [f"{_SPACE}*{word}", f"{_SPACE}+", "."]


_loaded: dict[bytes, PieceBpe] = {}


def _model(model: bytes) -> PieceBpe:
    """The tables of a model, built once in a worker, which keeps those of one model."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = PieceBpe(model)
    return _loaded[model]


def encode_texts(texts: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``texts`` with the text replaced by ``ids_col``, the ids of its pieces without begin and end.

    A null text has no pieces, like an empty one. Every row gives a row, repeated ones too. Other
    columns stay, but one named like ``ids_col`` is replaced. An empty table gives an empty one.
    """
    return replace_column(texts, text_col, ids_col, pa.list_(pa.int32()), lambda texts: _model(model).encode([text or "" for text in texts.to_pylist()]), ROWS)


def decode_ids(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the ids replaced by ``text_col``, the text of the pieces. Null ids give an
    empty text; rows and other columns are treated as by ``encode_texts``."""
    return replace_column(encoded, ids_col, text_col, pa.string(), lambda column: pa.array([_model(model).decode(np.array(ids or [], np.int32)) for ids in column.to_pylist()], pa.string()))


def differences(encoded: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The rows of ``encoded`` whose ids are not those that the sentencepiece library gives for
    the text. Null texts and ids count as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = _model(model).library.encode([text or "" for text in batch.column(text_col).to_pylist()], num_threads=1)
            found = batch.column(ids_col).to_pylist()
            yield batch.filter(pa.array([a != (b or []) for a, b in zip(expected, found)], pa.bool_()))

    return encoded.mapInArrow(run, encoded.schema)
