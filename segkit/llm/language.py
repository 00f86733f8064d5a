"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed with
zstandard once per language, the dictionary given as raw content; the language
whose dictionary makes it smallest is the answer.  Where two languages come out
nearly the same size, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

UNKNOWN = "und"
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 512
BLOCK_BYTES = 1 << 12
#: Matches of four bytes and a lazy search: word pieces are short.
_PARAMETERS = {"window_log": 17, "hash_log": 16, "chain_log": 15, "search_log": 2, "min_match": 4,
               "strategy": zstandard.STRATEGY_LAZY, "write_content_size": 0}
_LETTER = regex.compile(r"\p{L}")
_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def fit_dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """One dictionary per language from ``labelled`` (text, lang).

    The sample is bounded: the first ``chars`` characters of ``texts`` texts per
    language, picked by a hash of the text, so a rerun picks the same ones.
    Null, empty and letterless texts and null languages are not used.
    """
    pick = Window.partitionBy("lang").orderBy("pick", "text")
    rows = (labelled.select("lang", F.substring("text", 1, chars).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).distinct()
            .withColumn("pick", F.xxhash64("text")).withColumn("n", F.row_number().over(pick))
            .where(F.col("n") <= texts).select("lang", "text", "n").collect())
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.n)):
        out.setdefault(r.lang, []).append(r.text)
    return {lang: b" ".join(map(_plain, parts)) for lang, parts in out.items()}


def _plain(text: str) -> bytes:
    """Lower-case letters in UTF-8, with one space for any ASCII between them."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_SPACED).split())


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries.values():
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
        d.precompute_compress(compression_params=parameters)
        out.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=d))
    return out


def _sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Compressed size per language.  Blocks are compressed apart, so the dictionary counts throughout a long text."""
    raw = _plain(text)
    blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
    return np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_score: float = 0.5,
             softness: float = 2.0) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` to every row of ``docs``.

    The score is the best language's share when each language weighs
    exp(-size / softness bytes); rows with a score under ``min_score`` are
    rejected (no language holds half the weight) but keep their closest language.  A null text, or one without any
    letter, is ``und`` with score 0 and rejected.  Only ``text`` is read; the
    other columns pass through.  Columns of these three names are replaced.
    """
    langs = sorted(dictionaries)
    dictionaries = {k: dictionaries[k] for k in langs}

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            out = []
            for text in texts:
                if text is None or not langs or not _LETTER.search(text):
                    out.append((UNKNOWN, 0.0))
                    continue
                size = _sizes(text, compressors)
                best = int(size.argmin())
                out.append((langs[best], float(1 / np.exp((size[best] - size) / softness).sum())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    return (kept.withColumn("_found", classify(F.col("text").cast("string")))
            .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score"),
                          "lang_rejected": (F.col("_found.lang") == UNKNOWN) | (F.col("_found.score") < min_score)})
            .drop("_found"))
