"""Identify a text's language by finding the per-language dictionary that compresses it best."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import map_texts
from earshot.llm.documents import valid_text, with_struct_fields
from earshot.llm.samples import sample_per_label

UNDETERMINED_LANGUAGE = "und"

_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"closest": pa.string(), "margin": pa.float64(), "language": pa.string()}
)
_SAMPLING_RANGE = 1 << 40

# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 4096
# Zstandard leaves very short inputs uncompressed unless they include highly compressible data.
_PADDING = bytes(40)
# Dictionaries are built round-robin from pieces of this size so that they cover many texts.
_PIECE_BYTES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content Zstandard dictionaries of sample text per language, most frequent language first."""

    dictionaries: Mapping[str, bytes]
    level: int = 6

    def closest(self, text: str) -> tuple[str, float]:
        """Return the language whose dictionary compresses ``text`` best, and its margin."""
        data = _normalize_text(text) + _PADDING
        chunks = [
            data[offset : offset + _CHUNK_BYTES]
            for offset in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = {
            lang: sum(map(len, map(compressor.compress, chunks)))
            for lang, compressor in self._compressors.items()
        }
        lang = min(sizes, key=sizes.get)
        best_size = sizes.pop(lang)
        return lang, max(1 - best_size / min([len(data), *sizes.values()]), 0)

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            lang: _build_compressor(content, self.level)
            for lang, content in self.dictionaries.items()
        }


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, dict_size=len(content), min_match=4, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def train(
    docs: DataFrame,
    dictionary_bytes: int = 64 << 10,
    sample_rows: int = 1000,
    max_languages: int = 500,
) -> LanguageModel:
    """Build a dictionary for each non-null ``lang``, skipping texts that contain no letters.

    Each language is downsampled to about ``sample_rows`` distinct texts, of which at most eight
    times ``dictionary_bytes`` are collected to the driver.
    """
    labelled = docs.select(
        F.col("lang").alias("label"), valid_text().alias("text")
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    counts_df = labelled.groupBy("label").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    if not counts:
        return LanguageModel({})
    n_texts = F.create_map(*map(F.lit, itertools.chain(*counts.items())))[
        F.col("label")
    ]
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    sampled = sample_per_label(
        labelled.filter(hash_fraction * n_texts < sample_rows), 8 * dictionary_bytes
    )
    texts_by_lang = defaultdict(list)
    for lang, _, text in sorted(sampled.collect()):
        texts_by_lang[lang].append(text)
    languages = sorted(texts_by_lang, key=lambda lang: -counts[lang])
    return LanguageModel(
        {
            lang: _build_dictionary(texts_by_lang[lang], dictionary_bytes)
            for lang in languages
        }
    )


def _build_dictionary(texts: list[str], max_bytes: int) -> bytes:
    normalized = list(map(_normalize_text, texts))
    offsets = range(0, max(map(len, normalized)), _PIECE_BYTES)
    return b"".join(
        text[offset : offset + _PIECE_BYTES]
        for offset in offsets
        for text in normalized
    )[:max_bytes]


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.03
) -> DataFrame:
    """Classify each full text, adding its ``closest`` language, ``margin`` and accepted ``language``.

    The margin, from 0 to 1, is the fraction of bytes saved relative to the second-best language, or
    to the uncompressed text if that is smaller. Below ``min_margin``, as with mixed or unknown
    languages, ``language`` is ``und``. Ties go to the more frequent language, then the first by name.

    If the text is null or has no letters, or the model has no languages, both language columns are
    ``und`` and the margin is 0. Rows are classified independently by their text alone, including
    duplicates, and no shuffle is needed. Empty input produces empty output.
    """

    def predict(text: str, has_letters: bool) -> tuple[str, float, str]:
        lang, margin = (
            model.closest(text)
            if has_letters and model.dictionaries
            else (UNDETERMINED_LANGUAGE, 0)
        )
        return lang, margin, lang if margin >= min_margin else UNDETERMINED_LANGUAGE

    def predict_batch(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
        return pa.array(
            list(map(predict, texts.to_pylist(), has_letters.to_pylist())),
            _PREDICTION_TYPE,
        )

    result_schema = "closest string, margin double, language string"
    text = valid_text()
    return with_struct_fields(
        docs, map_texts(predict_batch, result_schema, text, text.rlike(_LETTER_PATTERN))
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse ASCII non-letters into single spaces.

    Case, digits and punctuation carry little signal and would break dictionary matches.
    """
    return (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
        + b" "
    )
