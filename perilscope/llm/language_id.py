"""Language identification with one interpolated Kneser-Ney character model per language.

Texts are normalised to lower-cased letters with one space between words. Spark counts the n-grams
of all labelled texts and smooths the counts. The models are then sent to the tasks as sorted hash
arrays, and entries that do not fit are looked up with a join, so no counted n-gram is dropped. Each
text is assigned the language with the lowest cross-entropy in bits per character.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    log2,
    median,
    percentile,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from perilscope.llm.batches import map_batches, map_texts, iter_text_chunks
from perilscope.llm.documents import stage_with_row_ids, sanitized_text
from perilscope.runtime import lookup_join, sparse_join, stage

UNDETERMINED_LANG = "und"
ORDER = 4

_SPACE_CODE_POINT = ord(" ")
_LETTER = regex.compile(r"\p{L}")
_LETTER_OR_MARK = regex.compile(r"[\p{L}\p{M}]")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Approximate number of Unicode letters. The lowest order backs off to a uniform distribution over them.
_ALPHABET_SIZE = 150_000
# One in this many labelled texts is held out to calibrate the rejection threshold.
_CALIBRATION_FOLDS = 5
# At this many characters, sampling noise adds as much variance to the cross-entropy as the topic does.
_SHORT_TEXT_LENGTH = 100
# Processing takes about 40 bytes per character, so texts are read in windows of this many characters.
STRETCH_CHARACTERS = 2**20
# Appended to each text so that no n-gram spans two texts.
_PADDING = " " * (ORDER - 1)
# Appended to a context to form its backoff weight key. Not a letter, so it cannot collide with an n-gram key.
_WILDCARD = "*"

_RESULT_TYPE = "struct<lang_pred: string, score: double, rejected: boolean, cross_entropy: double, length: long>"
_COST_SUMS_TYPE = """struct<costs: array<double>, length: long, no_letter: boolean,
                       unlisted: array<struct<gram: string, uses: long>>>"""


@dataclass(frozen=True)
class HashTable:
    """A lookup table from short-string hashes to numbers, stored as two arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: pd.Series) -> "HashTable":
        """Build a table from a series indexed by strings of at most `ORDER` characters."""
        padded_keys = np.array(
            [key.rjust(ORDER, "\0") for key in values.index], f"U{ORDER}"
        )
        hashes = _hash_rows(padded_keys.view(np.uint32).reshape(-1, ORDER))
        return cls(np.sort(hashes), values.to_numpy(float)[np.argsort(hashes)])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning `default` for missing ones."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharNgramModel:
    """One language's discounted n-gram probabilities (`shares`) and context backoff weights (`leftovers`)."""

    shares: HashTable
    leftovers: HashTable
    typical_entropy: float = np.inf

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each row's last code point given the preceding ones."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for order in range(1, ORDER + 1):
            backoff_weight = self.leftovers.get(_hash_rows(ngrams[:, -order:-1]), 1.0)
            probability = (
                self.shares.get(_hash_rows(ngrams[:, -order:]), 0.0)
                + backoff_weight * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and a rejection threshold, in bits per character above the typical entropy.

    Models too large for a task stay on the cluster in `stored`, which holds each `lang`'s discounted
    probabilities and backoff weights as `key`/`value` rows. In that case `models` holds only the
    most frequent contexts, each with all of its n-grams.
    """

    models: dict[str, CharNgramModel]
    tolerance: float = np.inf
    stored: DataFrame | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Score a chunk of texts. Each distinct n-gram is looked up once per window."""
        if self.stored is not None:
            raise ValueError(
                "These models do not fit one process; use identify_languages"
            )
        cost_sums = _sum_costs(self.models, texts, whole=True)
        return self.judge(*map(cost_sums.field, ("costs", "length", "no_letter")))

    def judge(
        self, costs: pa.Array, lengths: pa.Array, no_letter: pa.Array
    ) -> pa.StructArray:
        """Build a prediction for each text from its list of per-language costs in bits."""
        costs = costs.flatten().to_numpy().reshape(len(lengths), len(self.models)).T
        lengths = lengths.to_numpy()
        no_letter = no_letter.to_numpy(zero_copy_only=False)
        predictions = pd.DataFrame(
            {
                "lang_pred": UNDETERMINED_LANG,
                "score": 0.0,
                "rejected": no_letter,
                "cross_entropy": np.nan,
                "length": lengths,
            }
        )
        if self.models:
            for name, values in self._choose(
                costs[:, ~no_letter], lengths[~no_letter]
            ).items():
                predictions.loc[~no_letter, name] = values
        return pa.RecordBatch.from_pandas(predictions).to_struct_array()

    def _choose(self, costs: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        entropies = costs / lengths
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        typical_entropy = np.array(
            [model.typical_entropy for model in self.models.values()]
        )[best_idx]
        return {
            "lang_pred": np.array(list(self.models), object)[best_idx],
            # Characters are strongly correlated, so use sqrt(length) as the effective sample size.
            "score": 1
            / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0),
            "rejected": _excess_entropy(min_entropy, typical_entropy, lengths)
            > self.tolerance,
            "cross_entropy": min_entropy,
        }


def train_language_identifier(
    labelled_df: DataFrame,
    false_rejection_rate: float = 0.001,
    min_tolerance: float = 1.0,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    Args:
        labelled_df: The training documents.
        false_rejection_rate: The fraction of unseen texts in a known language that may be rejected.
            It is calibrated on a held-out fifth of the texts, using models fitted on the rest.
        min_tolerance: Lower bound on the rejection threshold, in excess bits per character.
        max_grams: Maximum number of n-grams sent to every task. The rest are looked up with a
            join, which gives the same results.
    """
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    texts = labelled_df.where("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    texts = texts.withColumn("calibrates", is_holdout)
    counts = map_batches(
        texts, _count_ngrams, "lang string, calibrates boolean, gram string, n long"
    )
    counts = stage(
        counts.groupBy("lang", "calibrates", "gram").agg(F.sum("n").alias("n"))
    )

    calibration_identifier = _fit_ngram_models(
        counts.where("NOT calibrates"), max_grams
    )
    scores = _predict_languages(texts.where("calibrates"), calibration_identifier)
    medians, tolerance = _calibrate(
        stage(scores.where("cross_entropy IS NOT NULL")), false_rejection_rate
    )
    final = _fit_ngram_models(counts, max_grams)
    models = {
        lang: replace(model, typical_entropy=medians.get(lang, np.inf))
        for lang, model in final.models.items()
    }
    return replace(final, models=models, tolerance=max(tolerance, min_tolerance))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each document's language from its text alone, without shuffling the texts.

    Returns:
        One row per input row, regardless of its id (empty input gives empty output): `doc_id`,
        `lang_pred`, `score` (0 to 1), `rejected` (even the best language is a poor fit),
        `cross_entropy` and `length`. Ties go to the first language in code point order. Null texts
        and texts without letters are `und` with score 0, and are rejected. With an untrained
        identifier, other texts are also `und` but are not rejected. Texts are never truncated, and
        all other input columns are ignored.
    """
    return _predict_languages(docs, identifier, "doc_id")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving all columns."""
    if identifier.stored is None:
        return docs.where(~_prediction_column(identifier)["rejected"])
    digest = unhex(sha2(sanitized_text(), 256)).alias("digest")
    predictions = _predict_languages(docs.select(digest, "text"), identifier, "digest")
    rejected_digests = stage(predictions.where("rejected").select("digest").distinct())
    keyed_docs = docs.select(digest, struct("*").alias("doc"))
    return sparse_join(keyed_docs, rejected_digests, ["digest"], "left_anti").select(
        "doc.*"
    )


def _prediction_column(identifier: LanguageIdentifier) -> Column:
    return map_texts(lambda: identifier.predict, _RESULT_TYPE)


def _predict_languages(
    docs: DataFrame, identifier: LanguageIdentifier, *keep_cols: str
) -> DataFrame:
    """Return each row's `keep_cols` along with the language prediction for its text."""
    if identifier.stored is None:
        return docs.select(
            *keep_cols, _prediction_column(identifier).alias("verdict")
        ).select(*keep_cols, "verdict.*")
    local_identifier = replace(identifier, stored=None)

    @arrow_udf(_RESULT_TYPE)
    def predict_from_costs(
        costs: pa.Array, lengths: pa.Array, no_letter: pa.Array
    ) -> pa.Array:
        return local_identifier.judge(costs, lengths, no_letter)

    sums = map_texts(
        lambda: partial(_sum_costs, local_identifier.models, whole=False),
        _COST_SUMS_TYPE,
    )
    sums = stage_with_row_ids(
        docs.select(*keep_cols, sums.alias("sums")).select(*keep_cols, "sums.*")
    )
    rare_ngrams = sums.selectExpr("row_id", "inline(unlisted)")
    bits = stage(
        _compute_bits_by_join(
            stage(rare_ngrams.select("gram").distinct()), identifier.stored
        )
    )
    totals = array(
        *(
            expr(f"sum(uses * bits[{lang_idx}])")
            for lang_idx in range(len(local_identifier.models))
        )
    )
    rare_costs = (
        lookup_join(rare_ngrams, bits, "gram", col("row_id"))
        .groupBy("row_id")
        .agg(totals.alias("rare_costs"))
    )
    costs = expr("coalesce(zip_with(costs, rare_costs, (a, b) -> a + b), costs)")
    prediction = predict_from_costs(costs, "length", "no_letter").alias("verdict")
    return (
        sums.join(rare_costs, "row_id", "left")
        .select(*keep_cols, prediction)
        .select(*keep_cols, "verdict.*")
    )


def _sum_costs(
    models: dict[str, CharNgramModel], texts: pa.Array, whole: bool
) -> pa.StructArray:
    """Sum each text's bits per language. Unless `whole` is set, also list the n-grams that need a join."""
    strings = texts.to_pylist()
    lengths = np.zeros(len(strings), np.int64)
    costs = np.zeros((len(models), len(strings)))
    rare_ngrams = [
        (np.empty(0, np.int64), np.empty(0, f"U{ORDER}"), np.empty(0, np.int64))
    ]
    for window in _iter_text_windows(strings):
        mask = _is_not_padding(window.grams)
        lengths += window.sums_by_text(mask.astype(np.int64))
        if not whole:
            context_hashes = _hash_rows(window.grams[:, :-1])
            is_local = np.any(
                [
                    model.leftovers.get(context_hashes, 0.0) > 0
                    for model in models.values()
                ],
                axis=0,
            )
            rare_ngrams.append(window.uses_by_text(mask & ~is_local))
            mask &= is_local
        for lang_costs, model in zip(costs, models.values(), strict=True):
            lang_costs += window.sums_by_text(model.bits(window.grams) * mask)
    text_indices, ngrams, counts = zip(*rare_ngrams, strict=True)
    fields = [
        pa.concat_arrays([pa.array(part.tolist(), pa.string()) for part in ngrams]),
        np.concatenate(counts),
    ]
    row_offsets = np.arange(len(strings) + 1)
    columns = {
        "costs": pa.ListArray.from_arrays(row_offsets * len(models), costs.T.ravel()),
        "length": lengths,
        "no_letter": np.array([_LETTER.search(text) is None for text in strings], bool),
        "unlisted": pa.ListArray.from_arrays(
            np.searchsorted(np.concatenate(text_indices), row_offsets),
            pa.StructArray.from_arrays(fields, ["gram", "uses"]),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_bits_by_join(ngrams: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute `CharNgramModel.bits` with a join, giving each distinct `gram` a `bits` array sorted by language."""
    keys, probability = [], lit(1 / _ALPHABET_SIZE)
    for order in range(1, ORDER + 1):
        discounted_prob, backoff_weight = (
            F.max(when(col("place") == len(keys) + i, col("value"))) for i in (0, 1)
        )
        keys += [
            f"right(gram, {order})",
            f"left(right(gram, {order}), {order - 1}) || '{_WILDCARD}'",
        ]
        probability = (
            coalesce(discounted_prob, lit(0.0))
            + coalesce(backoff_weight, lit(1.0)) * probability
        )
    lookup_keys = ngrams.selectExpr(
        "gram", f"posexplode(array({', '.join(keys)})) AS (place, key)"
    )
    # Every language has the empty context, so each n-gram matches at least one row per language.
    matched = lookup_join(lookup_keys, stored, "key", col("gram"))
    bits = matched.groupBy("gram", "lang").agg((-log2(probability)).alias("bits"))
    return bits.groupBy("gram").agg(
        sort_array(collect_list(struct("lang", "bits")))["bits"].alias("bits")
    )


def _fit_ngram_models(counts: DataFrame, max_grams: int) -> LanguageIdentifier:
    """Apply Kneser-Ney smoothing. The models are collected in full if they have at most `max_grams` n-grams."""
    top_order = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Lower orders use continuation counts: the number of distinct characters seen before the n-gram.
    suffixes = top_order.selectExpr(
        "lang",
        f"explode(transform(sequence(1, {ORDER - 1}), i -> substr(gram, i))) AS gram",
    )
    lower_orders = (
        suffixes.distinct()
        .groupBy("lang", expr("substr(gram, 2) AS gram"))
        .agg(expr("count(*) AS n"))
    )
    ngrams = stage(
        top_order.union(lower_orders).selectExpr(
            "*", "length(gram) AS size", "left(gram, size - 1) AS context"
        )
    )
    discounts = ngrams.groupBy("lang", "size").agg(
        expr(
            "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2) AS discount"
        ),
    )
    context_window = Window.partitionBy("lang", "context")
    context_total = F.sum("n").over(context_window)
    num_successors = count("*").over(context_window)
    smoothed = ngrams.join(discounts, ["lang", "size"]).select(
        "lang",
        "gram",
        "context",
        ((col("n") - col("discount")) / context_total).alias("share"),
        (col("discount") * num_successors / context_total).alias("leftover"),
    )
    if ngrams.count() <= max_grams:
        return LanguageIdentifier(_collect_models(smoothed))

    smoothed = stage(smoothed)
    local_models = _collect_models(
        smoothed.join(_select_top_contexts(ngrams, max_grams), "context", "left_semi")
    )
    empty_table = HashTable.of(pd.Series([], dtype=float))
    languages = sorted(row.lang for row in smoothed.select("lang").distinct().collect())
    backoff_weights = smoothed.selectExpr(
        "lang", f"context || '{_WILDCARD}'", "leftover"
    ).distinct()
    return LanguageIdentifier(
        {
            lang: local_models.get(lang, CharNgramModel(empty_table, empty_table))
            for lang in languages
        },
        stored=stage(
            smoothed.selectExpr("lang", "gram AS key", "share AS value").union(
                backoff_weights
            )
        ),
    )


def _select_top_contexts(ngrams: DataFrame, max_grams: int) -> DataFrame:
    """Select the most frequent contexts that fit in `max_grams`. Their suffixes are no rarer, so are included."""
    suffix_expr = (
        f"explode(transform(sequence(1, {ORDER}), i -> substr(context, i))) AS context"
    )
    counts = (
        ngrams.where(f"size = {ORDER}")
        .selectExpr(suffix_expr, "n")
        .groupBy("context")
        .agg(expr("sum(n) AS uses"))
    )
    contexts = stage(
        counts.join(ngrams.groupBy("context").agg(expr("count(*) AS grams")), "context")
    )
    histogram = contexts.groupBy("uses").agg(expr("sum(grams) AS grams"))
    within_limit = histogram.selectExpr(
        "uses", "sum(grams) OVER (ORDER BY uses DESC) AS total"
    ).where(f"total <= {max_grams}")
    return contexts.where(
        col("uses") >= lit(within_limit.agg(F.min("uses")).first()[0])
    ).select("context")


def _collect_models(smoothed: DataFrame) -> dict[str, CharNgramModel]:
    return {
        lang: CharNgramModel(
            HashTable.of(rows["share"]),
            HashTable.of(rows.groupby("context")["leftover"].first()),
        )
        for lang, rows in smoothed.toArrow()
        .to_pandas()
        .set_index("gram")
        .groupby("lang")
    }


def _calibrate(
    scores: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language median entropies and the rejection threshold. Rounding limits exact-quantile memory use."""
    medians = scores.groupBy("lang_pred").agg(
        median(F.round("cross_entropy", 3)).alias("typical")
    )
    excess = _excess_entropy(col("cross_entropy"), col("typical"), col("length"))
    tolerance = scores.join(medians, "lang_pred").agg(
        percentile(F.round(excess, 3), 1 - false_rejection_rate)
    )
    return dict(medians.collect()), tolerance.first()[0] or 0.0


def _excess_entropy(entropy, typical_entropy, length):
    """Return bits per character above the typical entropy, scaled down for short texts. Accepts arrays or columns."""
    return (entropy - typical_entropy) / (1 + _SHORT_TEXT_LENGTH / length) ** 0.5


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group_key in (
            pa.table(batch).group_by(["lang", "calibrates"]).aggregate([]).to_pylist()
        ):
            group_mask = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group_key.items())
            )
            for texts in iter_text_chunks([batch["text"].filter(group_mask)]):
                for window in _iter_text_windows(texts.to_pylist()):
                    key_columns = {
                        name: pa.repeat(value, len(window.grams))
                        for name, value in group_key.items()
                    }
                    counts = {
                        "gram": window.grams.view(f"U{ORDER}").ravel(),
                        "n": np.bincount(window.gram_at),
                    }
                    yield pa.record_batch(key_columns | counts).filter(
                        _is_not_padding(window.grams)
                    )


@dataclass(frozen=True)
class _Stretch:
    """A text window: distinct n-grams as rows of code points, the n-gram index per position, and text offsets."""

    grams: np.ndarray
    gram_at: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, offsets: np.ndarray) -> "_Stretch":
        ngrams = np.lib.stride_tricks.sliding_window_view(code_points, ORDER)
        hashes = pa.array(_hash_rows(ngrams)).dictionary_encode()
        ngram_indices = hashes.indices.to_numpy()
        positions = np.empty(len(hashes.dictionary), np.int32)
        positions[ngram_indices] = np.arange(len(ngram_indices), dtype=np.int32)
        return cls(ngrams[positions], ngram_indices, offsets)

    def sums_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the n-gram values for each text. Texts outside the window get 0."""
        sums = np.zeros(len(self.bounds) - 1, values.dtype)
        non_empty = np.flatnonzero(np.diff(self.bounds))
        sums[non_empty] = np.add.reduceat(
            values.take(self.gram_at), self.bounds[non_empty]
        )
        return sums

    def uses_by_text(self, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count the n-grams selected by `mask` in each text, returning text indices, n-grams and counts."""
        positions = np.flatnonzero(mask[self.gram_at])
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        pair_keys, counts = np.unique(
            text_indices * len(self.grams) + self.gram_at[positions], return_counts=True
        )
        return (
            pair_keys // len(self.grams),
            self.grams.view(f"U{ORDER}").ravel()[pair_keys % len(self.grams)],
            counts,
        )


def _iter_text_windows(texts: list[str]) -> Iterator[_Stretch]:
    """Yield windows over the concatenated texts. Context carries over between windows, so no n-gram is lost."""
    stream = _PADDING.join([*texts, ""])
    offsets = np.cumsum([0, *(len(text) + len(_PADDING) for text in texts)])
    pad_positions = (offsets[1:, None] - np.arange(1, ORDER)).ravel()
    context = _normalize_code_points(_PADDING)
    for start in range(0, len(stream), STRETCH_CHARACTERS):
        code_points = _normalize_code_points(stream[start : start + STRETCH_CHARACTERS])
        keep_mask = code_points != _SPACE_CODE_POINT
        keep_mask |= np.append(context[-1] != _SPACE_CODE_POINT, keep_mask[:-1])
        keep_mask[
            pad_positions[
                (pad_positions >= start) & (pad_positions < start + len(code_points))
            ]
            - start
        ] = True
        if keep_mask.any():
            code_points = np.append(context, code_points[keep_mask])
            context = code_points[1 - ORDER :]
            yield _Stretch.of(
                code_points, np.searchsorted(np.flatnonzero(keep_mask), offsets - start)
            )


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the text's code points, with letters and marks lower-cased and anything else replaced by a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup_table = np.full(code_points.max() + 1, _SPACE_CODE_POINT, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if _LETTER_OR_MARK.match(chr(code_point)):
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table[code_points]


def _is_not_padding(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that do not end in two spaces, which occur only in padding."""
    return (ngrams[:, -2:] != _SPACE_CODE_POINT).any(axis=1)


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes += column
    return hashes
