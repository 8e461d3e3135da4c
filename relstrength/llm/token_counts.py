"""Token counts of a byte-level byte-pair encoding, without producing the tokens.

A word starts as its bytes in a linked list; a heap gives the adjacent pair of
lowest rank to merge next. The count is the number of bytes less the number of
merges. Counts of words met before are looked up, so most of a text costs one
dictionary access per word.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: White space as the vocabulary's split pattern knows it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BREAKS = re.compile(f"([{_SPACE}]{{2,}}|[{_SPACE.replace(' ', '')}])")
#: The public split pattern of the vocabulary, for text without inner white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")
_LONGEST_KEPT = 64


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges:
    """Counts tokens by a vocabulary's ranked merges; ``definition`` is the text of its JSON file."""

    def __init__(self, definition: str, kept_words: int = 500_000):
        parts = json.loads(definition)
        ids, letters = parts["model"]["vocab"], _byte_letters()
        self._of_byte = [0] * 256
        for letter, b in letters.items():
            self._of_byte[b] = ids[letter]
        self._merges: dict[int, int] = {}  # pair of symbols -> rank and merged symbol in one number
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges.setdefault(ids[left] << 32 | ids[right], rank << 32 | ids[left + right])
        added = sorted((t["content"] for t in parts.get("added_tokens") or ()), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._recent: dict[str, int] = {}
        self._older: dict[str, int] = {}
        self._kept_words = kept_words

    def merged(self, piece: bytes) -> int:
        """Symbols left of one piece after all merges."""
        symbols = [self._of_byte[b] for b in piece]
        n = count = len(symbols)
        find = self._merges.get
        heap = []  # rank and left position in one number
        for i in range(n - 1):
            pair = find(symbols[i] << 32 | symbols[i + 1])
            if pair is not None:
                heap.append(pair >> 32 << 32 | i)
        if not heap:
            return count
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            best = heappop(heap)
            i = best & 0xFFFFFFFF
            j = after[i]
            if j == n or symbols[i] < 0:
                continue
            pair = find(symbols[i] << 32 | symbols[j])
            if pair is None or pair >> 32 != best >> 32:
                continue  # a neighbour has merged since
            new = symbols[i] = pair & 0xFFFFFFFF
            symbols[j] = -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                pair = find(new << 32 | symbols[k])
                if pair is not None:
                    heappush(heap, pair >> 32 << 32 | i)
            h = before[i]
            if h >= 0:
                pair = find(symbols[h] << 32 | new)
                if pair is not None:
                    heappush(heap, pair >> 32 << 32 | h)
        return count

    def _word(self, word: str) -> int:
        """Tokens of a word that the recent ones don't hold."""
        count = self._older.get(word)
        if count is None:
            pieces = _PIECES.findall(word)
            count = self.merged(word.encode()) if len(pieces) == 1 else sum(self._recent.get(p) or self._word(p) for p in pieces)
        if len(word) <= _LONGEST_KEPT:
            if len(self._recent) >= self._kept_words:
                self._older, self._recent = self._recent, {}
            self._recent[word] = count
        return count

    def _stretch(self, text: str) -> int:
        """Tokens of text that holds no added token."""
        total, spaced, parts = 0, False, _BREAKS.split(text)
        slow = self._word
        for k in range(0, len(parts), 2):
            words = parts[k].split(" ") if parts[k] else []
            if words:
                if not spaced:
                    first = words.pop(0)
                    total += slow(first) if first else 0
                look = self._recent.get
                for word in words:
                    word = " " + word
                    total += look(word) or slow(word)
            if k + 1 < len(parts):
                gap = parts[k + 1]
                ends = k + 2 == len(parts) - 1 and not parts[k + 2]
                spaced = not ends and len(gap) > 1 and gap[-1] == " "
                total += slow(gap) if ends or len(gap) == 1 else slow(gap[:-1]) + (0 if spaced else slow(gap[-1]))
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; an added token's own string in it counts as one."""
        if self._added and self._added.search(text):
            return len(self._added.findall(text)) + sum(map(self._stretch, self._added.split(text)))
        return self._stretch(text)


_loaded: dict[int, PairMerges] = {}


def token_count(docs: DataFrame, definition: str, text: str = "text") -> Column:
    """Column with the tokens of ``text`` (long) by the vocabulary in ``definition``; null counts as empty.

    The definition is a vocabulary file's content: a few megabytes whatever the
    corpus, sent to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf(LongType())
    def counted(texts: pa.Array) -> pa.Array:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded[key] = PairMerges(shared.value)
        count = _loaded[key].count
        return pa.array([count(t.as_py() or "") for t in texts], type=pa.int64())

    return counted(F.col(text))
