"""Byte-pair encoding without replaying merges, and decoding.

An Aho-Corasick automaton finds the longest token at every place of a word. Tokens are taken
greedily; two neighbours may stand together only if no merge would have crossed their boundary,
and where they may not, the encoder falls back to shorter tokens. This gives exactly the tokens
that the merges give, in linear time. Decoding copies slices of one flat text by an offset table.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

#: So many words, texts between spaces and pairs of tokens are remembered by a worker, the first
#: ones, and only those of so many letters, as a worker keeps them in memory while it lives.
REMEMBERED, LETTERS = 60_000, 40
#: Rows and tokens handled at once, to bound memory.
ROWS, TOKENS = 256, 1 << 17

_END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordBpe:
    """The BPE of a tokenizer file whose tokens mark the end of a word.

    ``definition`` is the JSON text of the file. Its steps must be: NFC, white space to one
    space, lower case, a split by pattern, byte letters, merges; special tokens stand alone.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, ids = parts["model"], dict(parts["model"]["vocab"])
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if model["end_of_word_suffix"] != _END or parts["decoder"] is not None:
            raise ValueError("only tokenizers with word ends and without a decoder are supported")
        self._split = re.compile(_spelt_out(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]))
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._special_ids = {text: np.uint32(i).tobytes() for text, i in special.items()}

        # Tokens are numbered by the order in which merges make them, single bytes first.
        letters = _byte_letters()
        self._id, self._text, number = [], [], {}

        def add(token: str) -> int:
            body = token.removesuffix(_END)
            codes = [letters[c] for c in body]
            codes[-1] += 256 * (body != token)  # a byte that ends a word is a letter of its own
            number[token] = len(self._id)
            self._id.append(ids[token])
            self._text.append("".join(map(chr, codes)))
            return number[token]

        for letter in letters:
            add(letter)
            add(letter + _END)
        self._parts = [(n, n) for n in range(len(self._id))]
        self._merged = {}
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            a, b = number[left], number[right]
            self._merged[a, b] = add(left + right)
            self._parts.append((a, b))
        # Of two ways to a token only one can be undone; no known vocabulary has both.
        if len(number) != len(self._id):
            raise ValueError("a token is made by two merges")

        self._compatible: dict[tuple[int, int], bool] = {}
        self._matches = ahocorasick.Automaton()
        usable = {}
        for n, text in enumerate(self._text):
            if n < 512 or not self._crossed(*self._parts[n], below=n):
                usable[text] = n
                self._matches.add_word(text, (n, len(text) - 1))
        self._matches.make_automaton()
        self._shorter = [next((usable[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in usable), -1) for text in self._text]
        self._sizes = [len(text) for text in self._text]
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

        tokens = {i: text for text, i in ids.items()} | {i: text for text, i in special.items()}
        pieces = [(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)]
        self._letters = np.frombuffer(b"".join(pieces), np.uint8)
        self._offsets = np.cumsum([0, *map(len, pieces)])

    def _crossed(self, a: int, b: int, below: int | None = None) -> bool:
        """Whether a merge joins the end of token a with the start of token b. Undoes the
        merges on either side, last one first, and looks for one that came earlier. With
        ``below``, only merges before that one count."""
        limit = len(self._id) if below is None else below
        while True:
            if self._merged.get((a, b), limit) < limit:
                return True
            left, right = self._parts[a][1], self._parts[b][0]
            if a > b and left != a or right == b:
                if left == a:
                    return False
                limit, a = min(limit, a), left
            else:
                limit, b = min(limit, b + 1), right

    def _tokens(self, text: str) -> list[int]:
        """The tokens of one word, given as letters."""
        longest = [-1] * len(text)
        for end, (n, back) in self._matches.iter(text):  # by end, so the last of a start is its longest
            longest[end - back] = n
        sizes, shorter, fits = self._sizes, self._shorter, self._compatible
        taken: list[int] = []
        closed: set[int] = set()
        at, last, token = 0, -1, longest[0]
        while at < len(text):
            while token >= 0:
                end = at + sizes[token]
                if end not in closed and (last < 0 or fits.get((last, token)) or self._fit(last, token)):
                    break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at, last = end, token
                token = longest[at] if at < len(text) else -1
            else:  # nothing fits here: no token may end at this place
                closed.add(at)
                token = taken.pop()
                at -= sizes[token]
                last = taken[-1] if taken else -1
        return taken

    def _fit(self, a: int, b: int) -> bool:
        known = self._compatible.get((a, b))
        if known is None:
            known = not self._crossed(a, b)
            if len(self._compatible) < REMEMBERED:
                self._compatible[a, b] = known
        return known

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a text without white space."""
        words = self._split.findall(chunk)
        found = b"".join([self._words.get(word) or self._word(word) for word in words])
        if len(words) != 1 and len(self._chunks) < REMEMBERED and len(chunk) <= LETTERS:
            self._chunks[chunk] = found
        return found

    def _word(self, word: str) -> bytes:
        codes = word.encode().decode("latin-1")
        tokens = self._tokens(codes[:-1] + chr(ord(codes[-1]) + 256))
        found = np.array([self._id[n] for n in tokens], np.uint32).tobytes()
        if len(self._words) < REMEMBERED and len(word) <= LETTERS:
            self._words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        if self._special is None:
            return self._encode_plain(text)
        parts = self._special.split(text)
        return b"".join([self._special_ids[part] if k % 2 else self._encode_plain(part) for k, part in enumerate(parts)])

    def _encode_plain(self, text: str) -> bytes:
        # Letter by letter, a capital sigma becomes the same small one everywhere.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = _SPACES.split(lowered) if any(c in lowered for c in _NO_SPACES) else lowered.split()
        words, others = self._words.get, self._chunks.get
        return b"".join([words(chunk) or others(chunk) or self._chunk(chunk) for chunk in chunks])

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts, separated by spaces, in UTF-8."""
        every, out = np.frombuffer(ids, np.uint32), []
        for i in range(0, len(every), TOKENS):
            part = every[i : i + TOKENS].astype(np.int64)
            sizes = self._offsets[part + 1] - self._offsets[part]
            ends = np.cumsum(sizes)
            out.append(self._letters[np.repeat(self._offsets[part] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out)[:-1]


#: White space, but for the separators that only Python counts as such.
_SPACE, _NO_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", "\x1c\x1d\x1e\x1f"
_SPACES = re.compile(f"[{_SPACE}]+")


def _spelt_out(pattern: str) -> str:
    """The pattern with its classes of letters, numbers and white space as ranges of characters."""
    kinds = {"L": [], "N": []}
    for kind, run in groupby(range(0x110000), lambda c: unicodedata.category(chr(c))[0]):
        if kind in kinds:
            first = last = next(run)
            for last in run:
                pass
            kinds[kind].append(f"\\U{first:08x}-\\U{last:08x}")
    for kind, ranges in kinds.items():
        pattern = pattern.replace(rf"[\p{{{kind}}}]", f"[{''.join(ranges)}]").replace(rf"\p{{{kind}}}", "".join(ranges))
    return pattern.replace(r"\s", _SPACE)


_loaded: dict[int, WordBpe] = {}


def _model(definition: str) -> WordBpe:
    """The tables of a tokenizer, built once in a worker."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordBpe(definition)
    return _loaded[key]


def replace_column(frame: DataFrame, column: str, name: str, kind: pa.DataType, convert: Callable, rows: int = ROWS,
                   keep: bool = False) -> DataFrame:
    """``frame`` with ``column`` replaced by column ``name`` of type ``kind``, which also takes the
    place of an earlier column of that name. ``convert`` is given up to ``rows`` values as an array.
    With ``keep``, ``column`` stays too."""
    others = [c for c in frame.columns if c != name and (keep or c != column)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.slice(i, rows)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), convert(part.column(column))], [*others, name])

    return frame.mapInArrow(run, StructType([*(frame.schema[c] for c in others), StructField(name, from_arrow_type(kind))]))


def encode_texts(texts: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``texts`` with the text replaced by ``ids``: its tokens as little-endian unsigned 32-bit
    integers. A null text has no tokens, like an empty one. Other columns stay."""
    return replace_column(texts, text_col, "ids", pa.binary(), lambda texts: pa.array([_model(definition).encode(text.as_py() or "") for text in texts], pa.binary()))


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids", keep: bool = False) -> DataFrame:
    """``encoded`` with the ids replaced by ``text``: the tokens' texts separated by spaces, as
    a tokenizer without a decoder gives them. Null ids give an empty text. Other columns stay,
    with ``keep`` the ids too."""
    return replace_column(encoded, ids_col, "text", pa.string(), lambda column: pa.array([_model(definition).decode(ids.as_py() or b"").decode() for ids in column], pa.string()), keep=keep)
