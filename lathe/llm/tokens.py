"""Token ids of whole documents by a public vocabulary, cut into pieces of bounded length."""

from __future__ import annotations

import array
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import once_per_worker

#: Words whose ids a worker remembers; others are encoded again, with the same result.
REMEMBERED = 600_000


class WordIds(dict):
    """Maps a text without blanks to its token ids, as little-endian unsigned 32-bit bytes.

    Valid for vocabularies that never join characters across white space or
    across a letter and a following comma or full stop.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array.array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text: those of its parts between blanks, one after the other."""
        lower = text.lower()
        # Lower case first means fewer distinct words.  It gives other ids only with a
        # final sigma or with letters that compose differently in lower case.
        if "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower):
            text = lower
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """One row per piece of each document, with all other columns of ``docs`` kept.

    A document is the ids of its whole text (null: none), then ``end_id``.
    Documents over ``length`` ids are cut into pieces of ``length``; the last
    may be shorter.  New columns: ``piece`` (from 0), ``start`` (ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  The
    tokenizer must lower-case its input and drop white space, as WordIds says.
    """

    @arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = once_per_worker(f"ids of {tokenizer_file}", lambda: WordIds(tokenizer_file))
        end, step = array.array("I", [end_id]).tobytes(), 4 * length
        for batch in batches:
            cut = []
            for value in batch:
                ids = words.of(value.as_py() or "") + end
                cut.append([ids[i : i + step] for i in range(0, len(ids), step)])
            yield pa.array(cut, pa.list_(pa.binary()))

    others = [c for c in docs.columns if c != text and c not in ("piece", "start", "length", "ids")]
    return docs.select(*others, F.posexplode(pieces(F.col(text))).alias("piece", "ids")).select(
        *others, "piece", (F.col("piece").cast("long") * length).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
    )
