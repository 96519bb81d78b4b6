"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector with thousands of dimensions. A trigram binds its letters
by multiplying their vectors, each rotated by its position. A text profile bundles (sums) its trigram
vectors, and a language profile bundles those of all its texts. The predicted language is the one
with the highest cosine similarity.

Profile size is independent of the script and the amount of text. Trigrams are weighted by the
square root of their count, so that stop words and heavily duplicated texts do not dominate.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.batches import (
    materialize_in_small_batches,
    map_texts,
    iter_utf8_bytes,
)
from listenlake.llm.documents import sanitized_text

UNDETERMINED = "und"

# More distinct labels suggest a column that is not a language. Also bounds the broadcast prototypes.
MAX_LANGUAGES = 2_000

# A trigram is packed into one integer, with 21 bits per code point.
SHIFTS = np.array([[42], [21], [0]])
SPACE, MARK, LETTER = range(3)

CACHED_LETTERS = 16_384
TRIGRAMS_AT_ONCE = 192

# Small enough that the unpacked vectors stay in the CPU cache and their sign counts fit in a byte.
TRIGRAMS_PER_COUNT = 64


class LanguageProfiles(NamedTuple):
    """Sorted language labels, their prototypes as L2-normalized rows, and the letter vector seed."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int


class HypervectorEncoder:
    """Encode trigrams as hypervectors. Signs are stored as bits, so multiplication becomes XOR."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions, self.seed = dimensions, seed
        self.rotations = lru_cache(CACHED_LETTERS)(self._rotations)

    def letter(self, code_point: int) -> np.ndarray:
        """Return a letter's random vector, with 1 for a negative sign. Deterministic across tasks."""
        return np.random.default_rng([self.seed, code_point]).integers(
            0, 2, self.dimensions
        )

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the vectors of one or more trigrams.

        A text's trigrams have few distinct weights. Negative signs are counted in ``uint8`` for each
        run of equal weights, so only the counts need to be multiplied.
        """
        order = np.argsort(weights)
        trigrams = trigrams[order]
        weights = weights[order]
        letters, letter_indices = np.unique(
            trigrams >> SHIFTS & (2**21 - 1), return_inverse=True
        )
        first, second, third = np.stack(
            [*map(self.rotations, letters.tolist())], axis=1
        )
        letter_indices = letter_indices.reshape(3, -1)
        negative_sums = np.zeros(self.dimensions, weights.dtype)
        for offset in range(0, len(trigrams), TRIGRAMS_AT_ONCE):
            chunk = slice(offset, offset + TRIGRAMS_AT_ONCE)
            a, b, c = letter_indices[:, chunk]
            negative_sums += self._weighed_bits(
                first[a] ^ second[b] ^ third[c], weights[chunk]
            )
        return weights.sum() - 2 * negative_sums

    def _weighed_bits(self, packed_bits: np.ndarray, weights: np.ndarray) -> np.ndarray:
        is_run_start = np.concatenate([[True], weights[1:] != weights[:-1]])
        is_run_start[::TRIGRAMS_PER_COUNT] = True
        starts = np.flatnonzero(is_run_start).tolist()
        counts = np.empty((len(starts), self.dimensions), np.uint8)
        for row, start, end in zip(counts, starts, [*starts[1:], len(weights)]):
            bits = np.unpackbits(packed_bits[start:end], axis=1, count=self.dimensions)
            np.add.reduce(bits, dtype=np.uint8, out=row)
        return weights[is_run_start] @ counts.astype(weights.dtype)

    def _rotations(self, code_point: int) -> np.ndarray:
        signs = self.letter(code_point)
        return np.packbits([np.roll(signs, shift) for shift in (2, 1, 0)], axis=1)


def learn_profiles(
    docs: DataFrame, dimensions: int = 4096, seed: int = 0
) -> LanguageProfiles:
    """Train one prototype for each non-null ``lang`` from all of its texts.

    Bundling is linear, so Spark first counts each language's trigrams and then encodes each of
    them once. Texts without letters are ignored, and duplicate rows are counted each time.
    """
    counts = count_trigrams(docs)
    labels = counts.select("lang").distinct()
    if labels.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = HypervectorEncoder(dimensions, seed)
        sums = defaultdict(float)
        for batch in batches:
            for lang, group in batch.to_pandas().groupby("lang"):
                sums[lang] += encoder.bundle(
                    group["trigram"].to_numpy(), group["weight"].to_numpy()
                )
        for lang, vector in sums.items():
            yield pa.record_batch({"lang": [lang], "vector": [vector]})

    # Integer-valued weights sum exactly, so the result does not depend on task completion order.
    weighted_trigrams = counts.select(
        "lang", "trigram", F.round(16 * F.sqrt("n")).alias("weight")
    )
    profile_table = (
        weighted_trigrams.mapInArrow(
            bundle_partition, "lang string, vector array<double>"
        )
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
                "vector"
            )
        )
        .toArrow()
        .sort_by("lang")
    )
    vectors = (
        profile_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageProfiles(
        profile_table["lang"].to_pylist(), _l2_normalize(vectors), seed
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *extra_cols: Column
) -> DataFrame:
    """Return each row's ``doc_id``, any ``extra_cols``, ``lang_pred`` and ``score``.

    The prediction uses only the text, and the score is its cosine similarity clipped to [0, 1]. Ties
    resolve to the first language. The result is ``und`` with score 0 if the text is null or has no
    letters, or if ``profiles`` contains no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (*profiles, _character_classes())
    )

    def make_predictor() -> Callable[[bytes], tuple]:
        languages, prototypes, seed, char_classes = broadcast_model.value
        encoder = HypervectorEncoder(prototypes.shape[1], seed)

        def predict(text: bytes) -> tuple[str, float]:
            trigrams, counts = np.unique(
                _extract_trigrams(text, char_classes), return_counts=True
            )
            if not len(trigrams) or not languages:
                return UNDETERMINED, 0.0
            profile = encoder.bundle(trigrams, np.sqrt(counts, dtype=np.float32))
            similarities = prototypes @ _l2_normalize(profile)
            return languages[similarities.argmax()], min(
                max(float(similarities.max()), 0.0), 1.0
            )

        return predict

    texts = docs.select("doc_id", *extra_cols, sanitized_text().alias("text"))
    return map_texts(
        texts, make_predictor, "lang_pred string, score double", "languages"
    )


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``trigram`` per ``lang``."""
    broadcast_classes = docs.sparkSession.sparkContext.broadcast(_character_classes())

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trigrams_by_lang = defaultdict(list)
            for lang, text in zip(
                batch["lang"].to_pylist(), iter_utf8_bytes(batch["text"])
            ):
                trigrams_by_lang[lang].append(
                    _extract_trigrams(text, broadcast_classes.value)
                )
            for lang, trigram_arrays in trigrams_by_lang.items():
                trigrams, n = np.unique(
                    np.concatenate(trigram_arrays), return_counts=True
                )
                langs = pa.repeat(lang, len(n))
                yield pa.record_batch({"lang": langs, "trigram": trigrams, "n": n})

    return materialize_in_small_batches(
        docs.select(F.col("lang").cast("string"), sanitized_text().alias("text"))
        .dropna()
        .mapInArrow(count_per_batch, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n")),
        "trigrams",
    )


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point as a letter, a combining mark or (for all others) a space."""
    class_by_category = {"L": LETTER, "M": MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], SPACE) for category in categories), np.uint8
    )


def _extract_trigrams(text: bytes, char_classes: np.ndarray) -> np.ndarray:
    """Return trigrams of the lowercased, single-space-padded words, or none if there are no letters."""
    code_points = np.frombuffer(f" {text.decode().lower()} ".encode("utf-32-le"), "<u4")
    text_classes = char_classes[code_points]
    if text_classes.max() < LETTER:
        return np.empty(0, np.int64)
    in_word = text_classes != SPACE
    keep_mask = in_word | np.concatenate([[True], in_word[:-1]])
    letters = np.where(in_word, code_points, ord(" "))[keep_mask].astype(np.int64)
    return letters[:-2] << SHIFTS[0] | letters[1:-1] << SHIFTS[1] | letters[2:]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64)
    return vectors_f64 / np.maximum(
        np.linalg.norm(vectors_f64, axis=-1, keepdims=True), 1e-30
    )
