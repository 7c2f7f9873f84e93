"""Language identification using word frequencies, with backoff to character n-grams.

Implements the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). The cost of a word seen
in training is its negative log frequency in each language. An out-of-vocabulary word uses the
mean cost of its longest known n-grams. The language with the lowest total cost is predicted.

Texts are scored without truncation, using memory proportional to the longest text.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    create_map,
    desc,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reviewdesk.llm.batches import map_texts, find_run_offsets, sum_by_offsets
from reviewdesk.llm.columns import sanitized_text
from reviewdesk.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Training rejects more labels than this, because every text is scored against every language.
MAX_LANGUAGES = 1000

# Cost (negative log10 frequency) of a feature seen in other languages but not in this one.
_UNSEEN_FEATURE_PENALTY = 7.0

# Size of a model entry, excluding its feature string.
_ENTRY_BYTES = 24

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "n_words": pa.int64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse weight matrix with one entry per observed (feature, language) pair.

    The entries for ``features[f]`` start at ``offsets[f]``. For each entry, ``owners`` holds the
    language index and ``savings`` holds the weight: the unseen-feature penalty minus the cost.
    A feature is either an n-gram of a space-padded word or a whole word followed by ``=``.
    Languages are sorted by descending frequency, which is used to break ties.
    """

    languages: list[str]
    features: pa.Array
    offsets: np.ndarray
    owners: np.ndarray
    savings: np.ndarray
    max_gram: int


def train_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 2000,
    sample_bytes: int = 8 << 20,
    max_gram: int = 5,
    model_bytes: int = 64 << 20,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a bounded, hash-based sample of distinct texts. Each language contributes at
    most ``rows_per_language`` rows and an equal share of ``sample_bytes``. The text that exceeds
    a language's byte budget is downsampled to as many evenly spaced words as fit.

    The model size is computed before collecting it to the driver. If it exceeds ``model_bytes``,
    which is far more than typical prose needs, the minimum feature count is doubled until it fits.
    """
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(count_distinct("draw").alias("n_texts"))
        .orderBy(desc("n_texts"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in lang_counts]
    counts_df = (
        _sample_training_texts(
            valid_df,
            dict(lang_counts),
            rows_per_language,
            sample_bytes // max(1, len(lang_counts)),
        )
        .mapInArrow(
            partial(_count_features, max_gram),
            "lang string, feature string, count long",
        )
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_scope(labelled_df.sparkSession):
        entries = _select_top_features(
            materialize(counts_df, "features"), model_bytes
        ).sort_by("feature")
    features = entries["feature"].combine_chunks().dictionary_encode()
    return LanguageModel(
        languages,
        features.dictionary,
        find_run_offsets(features.indices.to_numpy()),
        pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
        np.maximum(
            _UNSEEN_FEATURE_PENALTY + np.log10(entries["frequency"].to_numpy()), 0
        ),
        max_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a 0-1 ``score`` for each row, using only its text.

    The score is the predicted language's normalised likelihood, multiplied by the fraction of
    words with at least one known feature. Text in an unknown script therefore gets the most
    frequent language with score 0. The prediction is ``und`` with score 0 if the text has no
    letters or the model has no languages.
    """
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("found")
    ).selectExpr("doc_id", "found.lang AS lang_pred", "found.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    into: str | None = None,
) -> DataFrame:
    """Keep rows that contain a letter and whose language score is at least ``min_score``.

    If ``wanted`` is given, the predicted language must be in it. If ``into`` is given, the
    prediction is written to that column, which is added or overwritten. ``min_score`` is ignored
    for a model with no languages, since it cannot score any text.
    """
    prediction = _prediction_column(docs.sparkSession, model).alias("found")
    scored_df = docs.select(struct("*").alias("doc"), prediction).select(
        "doc", "found.*"
    )
    scored_df = scored_df.filter(
        f"n_words > 0 AND score >= {min_score if model.languages else 0}"
    )
    if wanted is not None:
        scored_df = scored_df.filter(col("lang").isin(*wanted))
    if into is not None:
        scored_df = scored_df.withColumn("doc", col("doc").withField(into, col("lang")))
    return scored_df.select("doc.*")


def _sample_training_texts(
    df: DataFrame, lang_counts: dict[str, int], max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample each language's texts in ``draw`` order, with the remaining byte budget as ``room``.

    Rows are downsampled first to keep the window partitions small.
    """
    sample_rates = chain.from_iterable(
        (lang, 2 * max_rows / count) for lang, count in lang_counts.items()
    )
    sample_rate = create_map(*map(lit, sample_rates)).cast("map<string, double>")[
        col("lang")
    ]
    lang_window = Window.partitionBy("lang").orderBy("draw")
    text_size = octet_length("text")
    return (
        df.filter(col("draw") <= sample_rate)
        .dropDuplicates(["lang", "draw"])
        .withColumn("number", row_number().over(lang_window))
        .withColumn("room", max_bytes - F.sum(text_size).over(lang_window) + text_size)
        .filter(f"number <= {max_rows} AND room > 0")
        .select("lang", "text", "room")
    )


def _select_top_features(counts_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect ``lang``, ``feature`` and ``frequency`` for the top features within ``max_bytes``.

    Frequencies are relative to the language and feature kind (whole word or n-gram length).
    """
    kind_expr = "if(endswith(feature, '='), 0, length(feature)) AS kind"
    counts_df = counts_df.selectExpr("*", kind_expr, "length(bin(count)) AS digits")
    total_bytes = F.sum(octet_length("feature") + _ENTRY_BYTES)
    bucket_bytes = dict(counts_df.groupBy("digits").agg(total_bytes).take(64))
    while sum(bucket_bytes.values()) > max_bytes:
        del bucket_bytes[min(bucket_bytes)]
    # Small enough to broadcast: one row per language and feature kind.
    totals_df = broadcast(
        counts_df.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
    )
    top_df = counts_df.filter(col("digits").isin(list(bucket_bytes))).join(
        totals_df, ["lang", "kind"]
    )
    return top_df.selectExpr("lang", "feature", "count / total AS frequency").toArrow()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lowercase words and per-text offsets, ending with the total count."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    return tokens.values, tokens.offsets.to_numpy()


def _is_word(token: str) -> bool:
    return any(map(str.isalpha, token))


def _char_ngrams(word: str, length: int) -> Iterator[str]:
    padded = f" {word} " if length > 1 else word
    return (padded[start : start + length] for start in range(len(padded) - length + 1))


def _sample_words(text: pa.Array, max_bytes: int) -> pa.Array:
    """Return a text's words, or an evenly spaced sample if they exceed ``max_bytes``."""
    words, _ = _tokenize(text)
    sizes = pc.binary_length(words).to_numpy()
    eligible = np.flatnonzero((sizes > 0) & (sizes <= max_bytes))
    sampled = eligible[:: max(1, ceil(sizes[eligible].sum() / max_bytes))]
    return words.take(sampled[np.cumsum(sizes[sampled]) <= max_bytes])


def _count_features(
    max_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            texts, budgets = lang_batch["text"], enumerate(
                lang_batch["room"].to_pylist()
            )
            words = pa.concat_arrays(
                [_sample_words(texts[i : i + 1], budget) for i, budget in budgets]
            )
            counts = Counter()
            for word, count in zip(
                *(field.to_pylist() for field in words.value_counts().flatten())
            ):
                if _is_word(word):
                    ngrams = (
                        _char_ngrams(word, length + 1) for length in range(max_gram)
                    )
                    for feature in chain([f"{word}="], *ngrams):
                        counts[feature] += count
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "feature": pa.array(counts.keys(), pa.string()),
                    "count": pa.array(counts.values(), pa.int64()),
                }
            )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    def make_predictor() -> partial:
        local_model = LanguageModel(**broadcast_model.value)
        feature_index = {
            feature: index
            for index, feature in enumerate(local_model.features.to_pylist())
        }
        return partial(_predict, local_model, feature_index)

    return map_texts(sanitized_text(), make_predictor, _PREDICTION_TYPE, just_once=True)


def _lookup_with_backoff(word: str, places: dict[str, int], max_gram: int) -> list[int]:
    """Return the word's feature index, or the indices of its longest known n-grams if unseen."""
    if (index := places.get(f"{word}=")) is not None:
        return [index]
    for length in range(max_gram, 0, -1):
        if ngram_indices := [
            places[ngram] for ngram in _char_ngrams(word, length) if ngram in places
        ]:
            return ngram_indices
    return []


def _iter_language_weights(
    model: LanguageModel, feature_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the weights of the given features for each language in turn."""
    for lang_index in range(len(model.languages)):
        entries = np.flatnonzero(model.owners == lang_index)
        weights = np.zeros(len(model.features))
        weights[np.searchsorted(model.offsets, entries, "right") - 1] = model.savings[
            entries
        ]
        yield weights[feature_ids]


def _predict(model: LanguageModel, places: dict[str, int], texts: pa.Array) -> pa.Array:
    words, offsets = _tokenize(texts)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_pylist()
    word_ids = words.indices.to_numpy()

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return sum_by_offsets(word_values[word_ids], offsets)

    is_word = np.array([_is_word(word) for word in vocabulary], np.int64)
    n_words = sum_per_text(is_word)
    labels = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    if model.languages:
        word_features = [
            _lookup_with_backoff(word, places, model.max_gram) for word in vocabulary
        ]
        n_features = np.array([len(ids) for ids in word_features], np.int64)
        feature_ids = np.fromiter(chain.from_iterable(word_features), np.int64)
        word_offsets = np.cumsum([0, *n_features])
        scale = is_word / np.maximum(n_features, 1)
        lang_weights = _iter_language_weights(model, feature_ids)
        lang_scores = np.stack(
            [
                sum_per_text(sum_by_offsets(weights, word_offsets) * scale)
                for weights in lang_weights
            ]
        )
        # Words in a text are strongly correlated, so divide margins by sqrt(word count).
        margins = (lang_scores.max(axis=0) - lang_scores) / np.sqrt(
            np.maximum(n_words, 1)
        )
        coverage = sum_per_text(is_word * (n_features > 0)) / np.maximum(n_words, 1)
        score = coverage / (10.0**-margins).sum(axis=0)
        top_languages = np.array(model.languages, object)[lang_scores.argmax(axis=0)]
        labels = np.where(n_words > 0, top_languages, labels)
    columns = [pa.array(labels, pa.string()), pa.array(score), pa.array(n_words)]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))
