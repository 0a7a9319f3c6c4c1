"""Language identification with a small byte-level recurrent network, trained on the corpus's own labels."""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    when,
    xxhash64,
)

from doortally.functions.numbers import array_literal
from doortally.llm import gru
from doortally.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from doortally.llm.columns import unpack_row_struct, pack_row_struct
from doortally.llm.runtime import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_WINDOW_BYTES = 64
_WINDOWS_PER_TRAINING_STEP = 64
# Windows per batch, sized so that the arrays for one time step fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and the network that classifies them. Picklable, and tens of kilobytes in size."""

    languages: list[str]
    network: gru.Network | None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all its bytes.

        Texts are never truncated: each is split into consecutive windows, which run through the network in batches.
        """
        data, offsets = get_bytes_and_offsets(texts)
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // _WINDOW_BYTES))
        text_ids = offsets_to_segment_ids(window_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * _WINDOW_BYTES
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            probabilities = self.network.probabilities(
                _build_windows(data, starts[batch], offsets[text_ids[batch] + 1])
            )
            np.add.at(sums, text_ids[batch], probabilities.sum(axis=1).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8000,
    excerpt_chars: int = 1024,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a sample of the ``text`` and ``lang`` columns. Only the sample is collected to the driver.

    The sample has at most ``max_examples`` excerpts of ``excerpt_chars`` characters, stratified evenly across up to
    ``MAX_LANGUAGES`` languages. Sampling is hash-based, so the model does not depend on row order. Rows with no
    label or no letters are ignored. By default, the hidden ``units`` per direction and the training ``steps`` scale
    with the number of languages.
    """
    examples = _sample_excerpts(labelled_docs, max_examples, excerpt_chars, seed)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageModel([], None)
    scale_factor = max(math.ceil(math.log2(len(languages))), 2)
    rng = np.random.default_rng(seed)
    network = gru.Network.untrained(len(languages), units or 4 * scale_factor, rng)
    network = gru.train(
        network,
        _generate_training_batches(examples["excerpt"], labels, rng),
        steps or 200 * scale_factor,
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its pooled probability ``score``, and ``lang_scores``, a map of every language's probability.

    Predictions use only ``text``. A text that is null or has no letters is labelled ``und`` with score 0, as is
    every text if the model has no languages. Ties go to the language whose name sorts first.
    """
    rows = docs.select(
        pack_row_struct(docs),
        _predict_pooled_probabilities(docs, model).alias("pooled"),
        _has_letter().alias("readable"),
    )
    scores = when(col("readable"), col("pooled"))
    languages = array_literal(model.languages, "string")
    top_language = get(
        languages, (array_position(scores, array_max(scores)) - 1).cast("int")
    )
    output_columns = {
        "lang_pred": coalesce(top_language, lit(UNDETERMINED)),
        "score": coalesce(array_max(scores), lit(0.0)),
        "lang_scores": map_from_arrays(languages, scores),
    }
    return unpack_row_struct(rows, output_columns)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` (default: any) with at least ``min_score``.

    The default score admits a text that is split evenly between two languages. If the model has no languages,
    only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    predictions = identify_languages(docs.select(pack_row_struct(docs), "text"), model)
    is_allowed = col("lang_pred").isin(
        sorted(
            set(model.languages if languages is None else languages) - {UNDETERMINED}
        )
    )
    return unpack_row_struct(
        predictions.filter(is_allowed & (col("score") >= min_score)), {}
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_pooled_probabilities(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return lit(None).cast("array<double>")
    ship_library(docs.sparkSession)

    @arrow_udf("array<double>")
    def pooled_probabilities(texts: pa.Array) -> pa.Array:
        pooled = model.pooled(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, pooled.size + 1, pooled.shape[1], dtype=np.int32),
            pooled.ravel(),
        )

    # Mark the UDF nondeterministic, or Spark may evaluate it once for a filter and again for the projection.
    return pooled_probabilities.asNondeterministic()("text")


def _sample_excerpts(
    labelled_docs: DataFrame, max_examples: int, excerpt_chars: int, seed: int
) -> pa.Table:
    labelled_docs = labelled_docs.select(
        "doc_id", "text", col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
    hash_thresholds = [
        _HASH_RANGE * max_examples // (len(counts) * row_count)
        for row_count in counts.values()
    ]
    hash_threshold = map_from_arrays(
        array_literal(counts, "string"), array_literal(hash_thresholds, "double")
    )[col("lang")]
    row_hash = pmod(xxhash64("doc_id", "text", lit(seed)), lit(_HASH_RANGE))
    start = (
        pmod(row_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast("int")
        + 1
    )
    excerpts = labelled_docs.filter((row_hash < hash_threshold) & _has_letter())
    excerpts = excerpts.select(
        "lang", substring("text", start, excerpt_chars).alias("excerpt")
    ).distinct()
    return excerpts.orderBy(xxhash64("excerpt"), "lang").limit(max_examples).toArrow()


def _generate_training_batches(
    excerpts: pa.ChunkedArray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels indefinitely. Some are truncated to mimic a text's last window."""
    data, offsets = get_bytes_and_offsets(excerpts)
    while True:
        indices = rng.integers(len(labels), size=_WINDOWS_PER_TRAINING_STEP)
        excerpt_starts = offsets[indices]
        excerpt_ends = offsets[indices + 1]
        starts = rng.integers(
            excerpt_starts, np.maximum(excerpt_ends - _WINDOW_BYTES, excerpt_starts) + 1
        )
        lengths = rng.integers(_WINDOW_BYTES // 8, 4 * _WINDOW_BYTES, size=len(indices))
        yield _build_windows(
            data, starts, np.minimum(starts + lengths, excerpt_ends)
        ), labels[indices]


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a (time step, window) array of the bytes from each start offset, padded from each end offset onward."""
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PAD)
    )
