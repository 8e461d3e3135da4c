"""Document quality by weak supervision.

Simple rules vote that a text is junk, others that it is good, or abstain. No
rule is trusted outright: expectation-maximisation over the votes of all
documents estimates how often each rule fires on good and on bad texts, and a
document is judged by the posterior probability that follows from all its votes
together. So a table or a refrain in an otherwise good text doesn't condemn it.

The counts the estimate needs are one row per combination of votes, at most
``2 ** len(RULES)``, however large the corpus is.
"""

from __future__ import annotations

from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from relstrength.llm.words import BLANKS

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_shouts", "n_echoes", "n_sentences", "n_distinct", "n_plain_words")
_DROPPED_FOR_CHARS = BLANKS + bytes(range(0x80, 0xC0))
_SENTENCE_ENDS = [mark + blank for mark in (b".", b"!", b"?") for blank in (b" ", b"\n")]
_ODD = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    last = dict(zip(words, range(len(words))))
    if len(last) == len(words):
        return 0
    ids = np.fromiter(map(last.__getitem__, words), dtype=np.uint64, count=len(words))
    sums = sum(ids[i : i + n] * _ODD[i] for i in range(window))
    ordered = np.sort(sums)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # Some sums agree: tell the runs apart exactly, doubling the compared length.
    runs, width = ids.astype(np.int64), 1
    while width < window:
        step = min(width, window - width)
        runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)[1]
        width += step
    twice = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += twice
    edges[window : window + n] -= twice
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def plain_words(words: list[bytes], part: int = 8) -> int:
    """Words in those parts of ``part`` words each that hold no symbol."""
    parts = (words[i : i + part] for i in range(0, len(words), part))
    return sum(len(p) for p in parts if (whole := b"".join(p)) == whole.translate(None, SYMBOLS))


def _measured(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        len(text.translate(None, _DROPPED_FOR_CHARS)),
        n_symbols,
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count(b"!") + text.count(b"?"),
        sum(map(eq, words, words[1:])),
        sum(map(text.count, _SENTENCE_ENDS)) + text.endswith((b".", b"!", b"?")),
        len(set(words)),
        plain_words(words) if n_symbols else len(words),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [_measured(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()]
    columns = np.array(rows, dtype=np.int64).reshape(len(rows), len(_MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(_MEASURES))


def _rules(m: Column) -> dict[str, Column]:
    """True where a rule votes; measures of the same fault share one vote."""
    return {
        "symbols": (25 * m.n_symbols > m.word_chars) | (4 * m.n_symbols > m.n_words),
        "shouting": 2 * m.n_upper_words > m.n_words,
        "many_marks": 3 * m.n_shouts > m.n_words,
        "repetition": ((m.n_dup_lines > 1) & (10 * m.n_dup_lines > 3 * m.n_lines))
        | (4 * m.n_repeat_words > m.n_words)
        | (4 * m.n_echoes > m.n_words),
        "sentences": (4 * m.n_sentences <= m.n_words) & (m.n_words <= 40 * m.n_sentences),
        "word_lengths": (3 * m.n_words <= m.word_chars) & (m.word_chars <= 10 * m.n_words),
        "varied_words": (2 * m.n_distinct > m.n_words) | (m.n_distinct > 200),
        "plain_text": 2 * m.n_plain_words > m.n_words,
    }


JUNK_RULES = ("symbols", "shouting", "many_marks", "repetition")
GOOD_RULES = ("sentences", "word_lengths", "varied_words", "plain_text")
RULES = JUNK_RULES + GOOD_RULES
#: No rule is taken to fire, or to stay silent, on fewer of the good or of the bad texts.
LEAST_RATE = 0.02


def junk_probabilities(patterns: list[tuple[int, int]], rounds: int = 100) -> np.ndarray:
    """The probability of junk for each of the ``2 ** len(RULES)`` combinations of votes.

    ``patterns`` holds (votes as bits in the order of ``RULES``, documents). Junk
    comes in kinds, one for each fault, as symbols and repetition seldom meet in
    one text. The start is the balance of votes for junk and for good. Bounds on
    the rates, the same for any size of corpus, keep a single vote from deciding
    alone, and a vote never counts against its own meaning.
    """
    kinds = len(JUNK_RULES)
    bits = (np.arange(1 << len(RULES))[:, None] >> np.arange(len(RULES)) & 1).astype(float)
    n = np.zeros(len(bits))
    for votes, count in patterns:
        n[votes] += count
    against = bits[:, :kinds].sum(1)
    junk = 1 / (1 + np.exp(bits[:, kinds:].sum(1) - against))
    of = bits[:, :kinds] * (junk / np.maximum(against, 1))[:, None]
    of = np.column_stack([of, 1 - of.sum(1)])  # the last kind is good text
    # A few documents' worth of expectation, for small corpora and kinds that don't occur.
    expected = np.full((kinds + 1, len(RULES)), 5.0)
    expected[-1] = [0.5] * kinds + [9.5] * len(GOOD_RULES)
    for _ in range(rounds):
        weight = n[:, None] * of
        size = weight.sum(0)
        share = size + np.array([0.25] * kinds + [19.0])
        rate = np.clip((weight.T @ bits + expected) / (size + 10)[:, None], LEAST_RATE, 1 - LEAST_RATE)
        rate[:-1, :kinds] = np.maximum(rate[:-1, :kinds], rate[-1, :kinds])
        rate[:-1, kinds:] = np.minimum(rate[:-1, kinds:], np.minimum(rate[-1, kinds:], 0.5))
        fit = np.log(share / share.sum()) + bits @ np.log(rate).T + (1 - bits) @ np.log(1 - rate).T
        of = np.exp(fit - fit.max(1, keepdims=True))
        of /= of.sum(1, keepdims=True)
    return 1 - of[:, -1]


def judged(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out``: the measures, ``base_failed``, ``junk_probability`` and ``kept``.

    A text of fewer than 20 words, or with over 30 % of its words in repeated
    runs of eight words, fails outright; a null text counts as empty and fails.
    Any other is kept unless the votes make junk more likely than not. An
    existing column named ``out`` is replaced. Every row is judged by its own
    text, so repeated rows get equal results.
    """
    measured = docs.withColumn(out, _measures(F.col(text)))
    rules = _rules(F.col(out))
    votes = reduce(lambda a, b: a + b, [F.when(rules[r], 1 << j).otherwise(0) for j, r in enumerate(RULES)])
    enough = F.col(out).n_words >= MIN_WORDS
    # Grouped by length as well: a filter would measure every text twice.
    found = measured.groupBy(votes.alias("votes"), enough.alias("enough")).agg(F.count("*").alias("n")).collect()
    junk = junk_probabilities([(r.votes, r.n) for r in found if r.enough])
    probability = F.element_at(F.lit(junk.tolist()), votes + 1)
    m = F.col(out)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    return measured.withColumn(
        out,
        F.struct(
            *[m[name].alias(name) for name in _MEASURES],
            failed.alias("base_failed"),
            probability.alias("junk_probability"),
            (~failed & (probability < 0.5)).alias("kept"),
        ),
    )
