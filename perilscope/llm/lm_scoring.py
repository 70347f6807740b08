"""Text scoring with a log-bilinear neural language model over the full corpus vocabulary.

Texts are tokenised into ASCII-lower-cased words followed by an end token. The neural model predicts
a token's class: each frequent word has its own class, and other words are bucketed by suffix.
Within a class, word probabilities come from add-one smoothed counts, with one pseudo-count reserved
for unknown words. Probabilities therefore sum to 1 for any vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from perilscope.llm.batches import (
    map_batches,
    map_texts,
    get_bytes_and_offsets,
    sum_segments,
    iter_text_chunks,
)
from perilscope.llm.documents import stage_with_row_ids, sanitized_text
from perilscope.llm.log_bilinear import LogBilinear, Softmax
from perilscope.runtime import salted_join, stage

END = ""
NUM_SUFFIX_CLASSES = 256

_MAX_LEXICON_WORD_BYTES = 1024
TRIGRAMS_PER_TRAINER = 500_000
_MAX_TRAINERS = 64
# Number of trigrams a trainer holds in memory at a time, regardless of its partition size.
TRIGRAMS_PER_BLOCK = 2**19

_PARTIAL_SCORES_TYPE = """struct<n_tokens: long, n_listed: long, listed_counts: double, class_score: double,
                       unlisted: array<struct<word: string, uses: long>>>"""


@dataclass(frozen=True)
class Lexicon:
    """The top `words` and their `counts`, most frequent first. The first `word_classes` each have their own class."""

    words: pa.Array
    counts: np.ndarray
    word_classes: int

    def classes_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's class id, falling back to a hash of its last two bytes if it has no class of its own."""
        class_ids = (
            pc.index_in(words.cast(self.words.type), self.words[: self.word_classes])
            .fill_null(-1)
            .to_numpy()
        )
        data, offsets = get_bytes_and_offsets(words)
        data = np.append(data, [0, 0])
        lengths = np.diff(offsets)
        suffix_hash = data[offsets[1:] - 1] * (lengths > 0) + 37 * data[
            offsets[1:] - 2
        ] * (lengths > 1)
        return np.where(
            class_ids >= 0,
            class_ids,
            self.word_classes + suffix_hash % NUM_SUFFIX_CLASSES,
        )

    def counts_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 if absent. `words` must be distinct, and is hashed as the smaller side."""
        counts = np.zeros(len(words) + 1, np.int64)
        counts[
            pc.index_in(self.words, words.cast(self.words.type))
            .fill_null(-1)
            .to_numpy()
        ] = self.counts
        return counts[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The `counts` table (`word`, `n`) stays on the cluster; the other fields are bounded in size."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    class_masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    word_classes: int = 1792,
    embedding_dim: int = 24,
    epochs: int = 2,
    lexicon_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of `docs`. Rows are not deduplicated, and empty input gives an untrained model.

    Spark counts all words and then all class trigrams. In each epoch, every task trains on one
    partition of the trigrams, and the resulting parameters are averaged.

    Args:
        docs: Documents with a `text` column.
        word_classes: Number of most frequent words that get their own embedding.
        embedding_dim: Size of the embedding vectors.
        epochs: Number of passes over the trigrams.
        lexicon_bytes: Size limit for the word counts sent to every task. Rarer words are looked up with a join.
        seed: Random seed for the initial embeddings, the example order and the noise samples.
    """
    texts = docs.select(sanitized_text().alias("text"))
    counts = stage(
        map_batches(texts, _count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    lexicon = _lexicon(counts, lexicon_bytes, word_classes)
    masses = _compute_class_masses(counts, lexicon)

    trigrams = map_batches(
        texts, partial(_count_trigrams, lexicon, masses), "trigram long, n long"
    )
    trigrams = stage(trigrams.groupBy("trigram").agg(F.sum("n").alias("n")))
    num_distinct_trigrams = trigrams.count()
    num_trainers = min(
        _MAX_TRAINERS, math.ceil(num_distinct_trigrams / TRIGRAMS_PER_TRAINER)
    )
    trainer_id = pmod(F.hash("trigram"), lit(max(num_trainers, 1)))
    partition_sizes = dict(trigrams.groupBy(trainer_id).count().collect())
    network = LogBilinear.untrained(masses / masses.sum(), embedding_dim, seed)
    for epoch in range(epochs if num_trainers else 0):
        random_sort_key = xxhash64(lit(seed), lit(epoch), "trigram")
        partitioned = trigrams.repartitionById(
            num_trainers, trainer_id
        ).sortWithinPartitions(random_sort_key)
        train_fn = partial(_train_partition, network, [seed, epoch], partition_sizes)
        results = (
            partitioned.withColumn("trainer", trainer_id)
            .mapInArrow(train_fn, "values array<float>")
            .toArrow()
        )
        trainer_params = (
            pc.list_flatten(results["values"])
            .to_numpy()
            .reshape(-1, *network.values.shape)
        )
        network = replace(network, values=trainer_params.mean(axis=0))
    return LanguageModel(counts, num_tokens, vocab_size, lexicon, masses, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log-probability and perplexity of each document's text.

    Words that were frequent in training are looked up locally in each task. The rest are joined to
    their counts, with salting to handle skew from words that are frequent only in these texts.

    Returns:
        One row per input row, regardless of its id (empty input gives empty output): `doc_id`,
        `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability under
        add-one smoothed unigram counts), `score` (log10 probability under the model) and
        `perplexity`. A null or empty text is scored as a single end token. Texts are never
        truncated, and all other input columns are ignored.
    """
    make_scorer = partial(_TextScorer, model.lexicon, model.class_masses, model.network)
    sums = stage_with_row_ids(
        docs.select(
            "doc_id", map_texts(make_scorer, _PARTIAL_SCORES_TYPE).alias("sums")
        ).select("doc_id", "sums.*")
    )
    rare_df = salted_join(
        sums.selectExpr("row_id", "inline(unlisted)"),
        model.counts,
        "word",
        col("row_id"),
    )
    rare_df = rare_df.groupBy("row_id").agg(
        expr("sum(uses) AS n_rare"), expr("sum(uses * log10(n + 1)) AS rare_counts")
    )
    log_counts = expr("listed_counts + coalesce(rare_counts, 0)")
    scores = sums.join(rare_df, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_listed + coalesce(n_rare, 0) AS n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + col("class_score")).alias("score"),
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


class _TextScorer:
    """Computes each text's partial scores within a task and lists the words missing from the lexicon."""

    def __init__(self, lexicon: Lexicon, masses: np.ndarray, network: LogBilinear):
        self._lexicon, self._masses = lexicon, masses
        self._softmax = Softmax(network)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, token_ids, offsets = _tokenize(texts)
        classes = self._lexicon.classes_of(words)
        counts = self._lexicon.counts_of(words)
        far_context, near_context, target = _build_trigrams(classes[token_ids], offsets)
        class_scores = (
            self._softmax.log_probabilities(far_context, near_context, target)
            - np.log(self._masses)[target]
        )

        in_lexicon = counts[token_ids] > 0
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pair_keys, pair_counts = np.unique(
            (text_indices * len(words) + token_ids)[~in_lexicon], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [words.take(pair_keys % len(words)), pair_counts], ["word", "uses"]
        )
        columns = {
            "n_tokens": np.diff(offsets),
            "n_listed": sum_segments(in_lexicon, offsets),
            "listed_counts": sum_segments(np.log10(counts + 1)[token_ids], offsets),
            "class_score": sum_segments(class_scores, offsets) / math.log(10),
            "unlisted": pa.ListArray.from_arrays(
                np.searchsorted(pair_keys, np.arange(len(offsets)) * len(words)),
                rare_words,
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the token id at each position, and the text offsets."""
    # Splitting on a trailing space yields the empty string, which is the end token.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = token_lists.values.dictionary_encode()
    return (
        tokens.dictionary,
        tokens.indices.to_numpy(),
        token_lists.offsets.to_numpy().astype(np.int64),
    )


def _build_trigrams(target: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the (far context, near context, target) classes. Each text is left-padded with two end tokens."""
    far_context = np.roll(target, 2)
    far_context[offsets[:-1]] = target[-1]
    return far_context, np.roll(target, 1), target


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, token_ids, _ in map(
        _tokenize, iter_text_chunks(batch["text"] for batch in batches)
    ):
        yield pa.record_batch({"word": words, "n": np.bincount(token_ids)})


def _count_trigrams(
    lexicon: Lexicon, masses: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words, token_ids, offsets in map(
        _tokenize, iter_text_chunks(batch["text"] for batch in batches)
    ):
        classes = _build_trigrams(lexicon.classes_of(words)[token_ids], offsets)
        trigrams, counts = np.unique(
            np.ravel_multi_index(classes, 3 * [len(masses)]), return_counts=True
        )
        yield pa.record_batch({"trigram": trigrams, "n": counts})


def _train_partition(
    network: LogBilinear,
    seed: list[int],
    sizes: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train for one epoch, streaming a randomly ordered partition. `sizes` maps trainer ids to trigram counts."""

    def decode_examples(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        classes = np.unravel_index(
            block["trigram"].to_numpy(), 3 * [len(network.prior)]
        )
        return np.stack(classes, axis=1, dtype=np.int32), block["n"].to_numpy()

    blocks = _rebatch(batches, TRIGRAMS_PER_BLOCK)
    if first_block := next(blocks, None):
        trainer_id = first_block["trainer"][0].as_py()
        rng = np.random.default_rng([*seed, trainer_id])
        trained = network.after_epoch(
            map(decode_examples, chain([first_block], blocks)), sizes[trainer_id], rng
        )
        yield pa.record_batch({"values": [trained.values.ravel()]})


def _rebatch(batches: Iterator[pa.RecordBatch], num_rows: int) -> Iterator[pa.Table]:
    """Yield tables of `num_rows` rows, then any remainder, so that results do not depend on input batch sizes."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= num_rows:
            yield table[:num_rows]
            table = table[num_rows:]
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _lexicon(counts: DataFrame, max_bytes: int, word_classes: int) -> Lexicon:
    """Collect the most frequent words that fit in `max_bytes`. N tokens have under sqrt(2N) distinct counts."""
    words = counts.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    histogram = words.groupBy("n").agg(expr("sum(octet_length(word) + 12) AS size"))
    within_limit = histogram.selectExpr(
        "n", "sum(size) OVER (ORDER BY n DESC) AS total"
    ).filter(col("total") <= max_bytes)
    top_words = words.filter(
        col("n") >= lit(within_limit.agg(F.min("n")).first()[0])
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    return Lexicon(
        top_words["word"].combine_chunks(),
        top_words["n"].to_numpy(),
        min(word_classes, len(top_words)),
    )


def _compute_class_masses(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the add-one smoothed word counts per class. Each suffix class gets one extra count for unknown words."""

    @arrow_udf("long")
    def get_class_ids(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.classes_of(words))

    masses = np.repeat([0.0, 1.0], [lexicon.word_classes, NUM_SUFFIX_CLASSES])
    for class_id, mass in (
        counts.groupBy(get_class_ids("word")).agg(expr("sum(n + 1)")).collect()
    ):
        masses[class_id] += mass
    return masses
