"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous one and processes texts without truncation. All
stages except the last return rows unmodified and preserve every input column, regardless of its
name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from perilscope.llm import queries
from perilscope.llm.exact_dedup import drop_exact_duplicates
from perilscope.llm.language_id import drop_rejected
from perilscope.llm.piece_encoding import encode_and_decode
from perilscope.llm.simhash import drop_near_duplicates
from perilscope.runtime import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages learned from `lang`.

    Filtering depends only on the text, so null ids, null labels and duplicate rows may remain.
    """
    return drop_rejected(docs, queries.train_default_identifier(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id per group.

    Null text is treated as empty, null ids sort last, and identical rows are kept at most once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster.

    Clusters are the connected components of fingerprints within Hamming distance 2. Texts without
    words form one cluster, null ids sort last, and identical rows are kept at most once.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample full rows according to the default source mix, in mix order and at most twice each.

    Texts without words are dropped, null is treated as its own source, and duplicate rows are
    sampled independently.
    """
    return queries.plan_default_mix(docs).whole_rows(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute SentencePiece token ids and their digests, preserving row order. Null text has no ids."""
    return queries.with_piece_digests(
        encode_and_decode(docs, queries.SENTENCEPIECE_MODEL_FILE)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
