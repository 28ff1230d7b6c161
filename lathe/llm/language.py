"""Language of whole texts by compression: the dictionary that shortens a text most names its language."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import bounded_sample

NOT_LETTERS = re.compile(r"[\W\d_]+")
LEVEL = 5
#: A text is compressed in parts of this many bytes, so that it leans on the dictionary, not on itself.
PART = 2048


def letters(text: str) -> bytes:
    """The lower-case words of a text, without digits and signs; empty if it has no letter."""
    words = NOT_LETTERS.sub(" ", text.lower())
    return words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def dictionaries(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", texts: int = 300, size: int = 32_768) -> dict[str, bytes]:
    """Raw content of about ``size`` bytes for each language, from at most ``texts`` documents each.

    Lines that several of these documents share (licences, quoted passages)
    say little about a language and are left out.
    """
    chosen = bounded_sample(docs.select(F.col(key).alias("_key"), F.col(language).alias("_language")).distinct(), "_language", ["_key"], texts)
    # One row for each chosen document, even if its key is repeated.
    rows = docs.join(F.broadcast(chosen), (docs[key] == F.col("_key")) & (docs[language] == F.col("_language"))).groupBy("_key", "_language").agg(
        F.min(text).alias("_text")).select("_language", "_text").collect()
    lines: dict[str, list[bytes]] = defaultdict(list)
    for name, value in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        lines[name] += {letters(line) for line in (value or "").split("\n")} - {b""}
    seen = Counter(line for own in lines.values() for line in own)
    content = {}
    for name, own in sorted(lines.items()):
        unique = sorted(line for line in own if seen[line] == 1) or sorted(own)
        content[name], at = b"", np.random.default_rng(0).permutation(len(unique))
        for i in at:
            if len(content[name]) >= size:
                break
            content[name] += unique[i][: size // 8] + b"\n"
    return {name: value for name, value in content.items() if value}


def classify(text: Column, content: Mapping[str, bytes], least_margin: float = 0.01) -> Column:
    """A struct: ``lang_pred``, ``score`` and ``sure`` of a whole text.

    ``score`` is the share of the best language among all, each weighing half
    for every two bytes more; ``sure`` is false if the second best needs less
    than ``least_margin`` more bytes.  Ties go to the first language by name.
    A null text and one without letters are ``und`` with score 0.
    """
    names = sorted(content)

    @arrow_udf("struct<lang_pred:string,score:double,sure:boolean>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard

        makers = []
        for name in names:
            words = zstandard.ZstdCompressionDict(content[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            makers.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False).compress)
        for batch in batches:
            rows = []
            for value in batch:
                raw = letters(value.as_py() or "")
                if not raw or not names:
                    rows.append(("und", 0.0, False))
                    continue
                parts = [raw[i : i + PART] for i in range(0, len(raw), PART)]
                sizes = np.array([sum(len(make(part)) for part in parts) for make in makers])
                best, rest = int(sizes.argmin()), np.sort(sizes)
                share = 1 / np.exp2(-(np.minimum(sizes - rest[0], 2000)) / 2).sum()
                rows.append((names[best], float(share), len(rest) < 2 or rest[1] - rest[0] >= least_margin * rest[0]))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], ["lang_pred", "score", "sure"])

    return predicted(text)
