"""Quality rules on whole texts: how well a public vocabulary covers a text, and plain counts.

Text that a vocabulary was not made for (symbols between words, capitals
throughout, tables of fragments) breaks into more and shorter tokens than
prose of the same language, and repeated text uses few different tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import once_per_worker

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
REMEMBERED = 400_000
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
RATES = ("chars_per_token", "tokens_per_word", "byte_share", "token_entropy", "latin_share")
#: Code points below this are ASCII and the Latin letters of European languages.
LATIN_END = 0x250


@dataclass(frozen=True)
class Band:
    """What a text must keep to; entropy is in bits over the text's own tokens."""

    least_chars_per_token: float
    most_tokens_per_word: float
    most_byte_share: float = 0.1
    least_entropy: float = 4.0


#: For the 32,000-piece vocabulary with byte fallback: just outside the middle 99% of clean prose.
BANDS: Mapping[str, Band] = {
    "en": Band(1.98, 2.85),
    "de": Band(2.01, 3.2),
    "fr": Band(1.85, 3.1),
    "es": Band(1.81, 3.2),
}
#: Rates of short texts vary more, and one number in them breaks into many tokens.  The limits on
#: tokens give way by the square of SHORT / tokens, at most by MOST_GIVEN: 20% up to 179 tokens, 4% at 400, under 1% from 800.
SHORT, MOST_GIVEN = 80, 0.2
#: For other languages, by script: Latin text, and text that is mostly not Latin, which may fall back to bytes.
LATIN, OTHER = Band(1.5, 3.5), Band(0.25, math.inf, 1.0)


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Words inside a window of ``width`` words that occurs at least twice; overlapping windows count."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    odd = np.random.default_rng(8).integers(0, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows += odd[i] * (ids[i : i + n] ^ (ids[i : i + n] >> np.uint64(32)))
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    edges[:n] += again
    edges[width:] -= again
    return int((np.cumsum(edges) > 0).sum())


class PieceIds(dict):
    """Maps a word (UTF-8) to its token ids in a piece vocabulary, as 16-bit numbers."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.model.encode(word.decode()), np.uint16).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


def measures(text: str, pieces: PieceIds) -> tuple:
    """FIELDS and RATES of one text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # of bytes: at the six ASCII blanks only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    chars = len(text) - len(raw) + len(raw.translate(None, BLANKS))
    tokens = np.frombuffer(b"".join(map(pieces.__getitem__, words)), np.uint16)
    counts = (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(tokens))
    if not len(tokens):
        return (*counts, 0.0, 0.0, 0.0, 0.0, 0.0)
    ordered = np.sort(tokens)
    runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))) / len(tokens)
    latin = 1.0 if text.isascii() else float((np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) < LATIN_END).mean())
    return (
        *counts, chars / len(tokens), len(tokens) / len(words), float(pieces.is_byte[tokens].mean()),
        float(-(runs * np.log2(runs)).sum()), latin,
    )


def text_measures(text: Column, model_file: str) -> Column:
    """A struct of the counts and rates of a whole text; a null text has no words.

    ``n_repeat_words`` are the words in 8-word windows found twice or more,
    ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    schema = ",".join([f"{f}:long" for f in FIELDS] + [f"{f}:double" for f in RATES])

    @arrow_udf(f"struct<{schema}>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = once_per_worker(f"pieces of {model_file}", lambda: PieceIds(model_file))
        for batch in batches:
            rows = [measures(value.as_py() or "", pieces) for value in batch]
            columns = list(zip(*rows)) or [[]] * (len(FIELDS) + len(RATES))
            kinds = [pa.int64()] * len(FIELDS) + [pa.float64()] * len(RATES)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*FIELDS, *RATES])

    return measured(text)


def inside(measured: Column, language: Column, bands: Mapping[str, Band] = BANDS) -> Column:
    """Whether a text keeps to the band of its language, or else of its script; bands are wider for short texts."""
    counted = 1 - F.least(F.pow(SHORT / F.greatest(measured["n_tokens"], F.lit(1)), F.lit(2)), F.lit(MOST_GIVEN))

    def keeps(band: Band) -> Column:
        return (
            (measured["chars_per_token"] >= band.least_chars_per_token * counted) & (measured["tokens_per_word"] * counted <= band.most_tokens_per_word)
            & (measured["byte_share"] <= band.most_byte_share) & (measured["token_entropy"] >= band.least_entropy)
        )

    verdict = F.when(measured["latin_share"] >= 0.5, keeps(LATIN)).otherwise(keeps(OTHER))
    for name, band in bands.items():
        verdict = F.when(language == name, keeps(band)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, model_file: str, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``docs`` (columns text and lang) with the struct ``quality`` added.

    It holds the measures, ``base_failed`` (under ``least_words`` words, or over
    ``most_repeated`` percent of them in repeated windows) and ``kept``: not
    base_failed, and inside the band.  Null and empty texts fail.
    """
    measured = docs.withColumn("quality", text_measures(F.col("text"), model_file))
    q = F.col("quality")
    failed = (q["n_words"] < least_words) | (100 * q["n_repeat_words"] > most_repeated * q["n_words"])
    kept = ~failed & inside(q, F.col("lang"))
    return measured.withColumn("quality", q.withField("base_failed", failed).withField("kept", F.coalesce(kept, F.lit(False))))
