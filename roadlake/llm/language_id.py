"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a Zstandard raw-content dictionary of its words with the highest document frequency.
The most frequent come last, where matches are cheapest to encode. Texts are compressed in passages,
because a long text would soon match against itself rather than against the dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    isnotnull,
    length,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from roadlake.functions.columns import ColumnLike, map_lookup
from roadlake.llm.batches import (
    as_list,
    to_binary_array,
    passages,
    raw,
    slice_batches,
    to_string_array,
    segment_sums,
    words,
)
from roadlake.llm.documents import text_bytes, text_hash, texts_for_python, uniform
from roadlake.operators.frames import flatten
from roadlake.sources.scratch import materialize

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_PASSAGE_BYTES = 1024
_COMPRESSION_LEVEL = 5
# Zstandard leaves barely compressible blocks uncompressed, so short texts would tie. This padding always compresses.
_TAIL_PADDING = b" " + bytes(32)
_LETTER_LOOKUP = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)
_WORD_PATTERN = re.compile(rb"[^ ]{1,64}")


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language. Ties go to the language listed first."""

    dictionaries: Mapping[str, bytes]

    def predict(self, text: ColumnLike = "text", min_margin: float = 0.02) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected` for the full text, without a shuffle.

        The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best,
        or over no dictionary if there is only one language. A text scoring below `min_margin` is rejected
        but still gets the top prediction. A text that is null or has no letters is `und`, scores 0 and is
        rejected. An empty model predicts `und` for every text and rejects only null or letterless ones.
        """
        dictionaries = dict(self.dictionaries)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            contents = [*dictionaries.values(), b"", b""][: max(len(dictionaries), 2)]
            compressors = [_build_compressor(content) for content in contents]
            for texts in text_batches:
                chunks = (
                    chunk["text"]
                    for chunk in slice_batches([pa.record_batch({"text": texts})])
                )
                yield pa.concat_arrays(
                    [
                        _judge(chunk, list(dictionaries), compressors, min_margin)
                        for chunk in chunks
                    ]
                )

        return predict_language(text_bytes(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table with one row per language."""
        rows = [
            (position, *entry)
            for position, entry in enumerate(self.dictionaries.items())
        ]
        spark.createDataFrame(
            rows, "place int, lang string, dictionary binary"
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        return cls(
            {
                row.lang: bytes(row.dictionary)
                for row in sorted(spark.read.parquet(path).collect())
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.predict` fields for every row, including duplicates and null ids."""
    return flatten(docs, model.predict("text", min_margin), ["doc_id"])


def learn_languages(
    docs: DataFrame,
    docs_per_language: int = 1000,
    dictionary_bytes: int = 32 << 10,
    max_languages: int = 500,
) -> LanguageModel:
    """Build a dictionary for each value of `lang` from a sample of at most `docs_per_language` full texts.

    Rows with a null language or no letters are ignored, and duplicate texts count once. The model size
    is at most `max_languages` times `dictionary_bytes`. Exceeding `max_languages` raises `ValueError`.
    """
    labelled = docs.filter(isnotnull("lang"))
    labelled = labelled.select(
        col("lang").cast("string"),
        "text",
        uniform("doc_id", text_hash()).alias("chance"),
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not counts:
        return LanguageModel({})

    texts = texts_for_python(
        _sample_per_language(labelled, counts, docs_per_language), "lang"
    ).distinct()
    doc_words = texts.mapInArrow(_extract_distinct_words, "lang string, word binary")
    by_doc_freq = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    ranked = (
        doc_words.groupBy("lang", "word")
        .count()
        .withColumn("end", F.sum(length("word") + 1).over(by_doc_freq))
    )
    sorted_words = sort_array(collect_list(struct("end", "word")), asc=False)["word"]
    top_words = dict(
        ranked.filter(col("end") < dictionary_bytes)
        .groupBy("lang")
        .agg(sorted_words)
        .collect()
    )
    return LanguageModel(
        {
            lang: b" ".join([b"", *top_words[lang], b""])
            for lang in counts
            if lang in top_words
        }
    )


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the `sample_size` texts with the lowest `chance` per language, skipping texts without letters.

    A prefilter bounds the number of texts that are shuffled and sorted. It uses the total row `counts`,
    which can be computed without reading the text. Usable texts are counted only if too few pass it.
    """
    usable = labelled.filter(col("text").rlike(r"\p{L}"))
    oversample_size = sample_size * 1.2 + 20
    rank = row_number().over(Window.partitionBy("lang").orderBy("chance"))

    def draw_sample(population_sizes: Mapping[str, int]) -> DataFrame:
        candidates = usable.filter(
            col("chance") * map_lookup(population_sizes, "lang") < oversample_size
        )
        return materialize(
            candidates.withColumn("place", rank).filter(col("place") <= sample_size)
        )

    def count_by_lang(df: DataFrame) -> dict[str, int]:
        return dict.fromkeys(counts, 0) | dict(df.groupBy("lang").count().collect())

    sample = draw_sample(counts)
    needs_resample = any(
        n < sample_size and counts[lang] > oversample_size
        for lang, n in count_by_lang(sample).items()
    )
    return draw_sample(count_by_lang(usable)) if needs_resample else sample


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        distinct_words = [
            list(set(_WORD_PATTERN.findall(text)))
            for text in as_list(_letters_only(batch["text"]))
        ]
        word_lists = pa.array(distinct_words, pa.list_(pa.binary()))
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(word_lists.value_parent_indices()),
                "word": word_lists.flatten(),
            }
        )


def _judge(
    texts: pa.Array,
    languages: list[str],
    compressors: list[zstandard.ZstdCompressor],
    min_margin: float,
) -> pa.Array:
    text_passages, offsets = passages(_letters_only(texts), _PASSAGE_BYTES)
    padded = as_list(
        pc.binary_join_element_wise(b" ", text_passages, _TAIL_PADDING, b"")
    )
    sizes = segment_sums(
        np.array(
            [
                list(map(len, map(compressor.compress, padded)))
                for compressor in compressors
            ]
        ).T,
        offsets,
    )
    has_letter = pc.match_substring_regex(to_string_array(texts), r"\pL").to_numpy(
        zero_copy_only=False
    )
    labels = np.array(languages or [UNDETERMINED], object)
    best_idx = sizes[:, : len(labels)].argmin(axis=1)
    margin = (
        1 - sizes[np.arange(len(texts)), best_idx] / np.sort(sizes, axis=1)[:, 1]
    ) * has_letter
    rejected = ~has_letter | ((margin < min_margin) & bool(languages))
    predictions = pa.array(
        np.where(has_letter, labels[best_idx], UNDETERMINED), pa.string()
    )
    return pa.StructArray.from_arrays(
        [predictions, margin, rejected], ["lang_pred", "score", "rejected"]
    )


def _letters_only(texts: pa.Array) -> pa.Array:
    """Normalize to lowercase, single-spaced words; ASCII digits and punctuation carry no language signal."""
    data, offsets = raw(pc.utf8_lower(to_string_array(texts)))
    tokens, word_offsets = words(to_binary_array(_LETTER_LOOKUP[data], offsets))
    return pc.binary_join(pa.ListArray.from_arrays(word_offsets, tokens), b" ")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PASSAGE_BYTES,
        dict_size=len(content),
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
