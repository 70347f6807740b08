"""Predefined queries. Each applies one operator to a full table in the given data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perilscope.llm.documents import is_in_fold
from perilscope.llm.exact_dedup import verify_duplicates, find_exact_duplicates
from perilscope.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    train_language_identifier,
)
from perilscope.llm.lm_scoring import score_texts, train_language_model
from perilscope.llm.mixing import MixPlan, round_robin_source_weights, plan_mix
from perilscope.llm.neighbours import build_index, stage_valid_vectors
from perilscope.llm.personal_data import BASE_PII_TYPES, detect_pii
from perilscope.llm.piece_encoding import encode_and_decode
from perilscope.llm.simhash import group_near_duplicates
from perilscope.llm.token_files import read_token_files, write_token_files
from perilscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from perilscope.runtime import create_scratch_dir

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM lowered
WINDOW same_text AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_default_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier, holding out a quarter of the documents."""
    return train_language_identifier(docs.filter(~is_in_fold(2, 4)))


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the total word count, with round-robin source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(
        docs, round_robin_source_weights([5, 2, 1]), share=1.5, max_epochs=2
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with the same text."""
    docs = read_documents(spark, data_dir)
    return verify_duplicates(find_exact_duplicates(docs), docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    return with_piece_digests(
        encode_and_decode(read_documents(spark, data_dir), SENTENCEPIECE_MODEL_FILE)
    ).drop("ids")


def with_piece_digests(encoded_df: DataFrame) -> DataFrame:
    """Add the token count and digests to the output of `encode_and_decode`, and drop the decoded text."""
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out of training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, train_default_identifier(docs)).withColumn(
        "held_out", is_in_fold(2, 4)
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a GBT model trained on the rule-labelled pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(
        pages, train_url_model(label_by_rules(pages, URL_RULES)), URL_RULES
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and digest of each document's base PII spans, and all its spans as a string."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = detect_pii(read_documents(spark, data_dir))
    return pii_df.selectExpr(
        "*", "filter(spans, span -> span.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{pii_type.name}'))) AS n_{pii_type.name}"
            for pii_type in BASE_PII_TYPES
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def packed_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, length and checksum."""
    output_dir = f"{create_scratch_dir(spark, 'tokens')}/files"
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        WORD_VOCABULARY_FILE,
        end_id=2,
        by_word=True,
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words the default mix samples from it."""
    return plan_default_mix(read_documents(spark, data_dir)).taken()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under a model trained with a seventh of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each vector whose id is divisible by 100."""
    index = build_index(
        stage_valid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    )
    return index.search(
        index.vectors.filter("vec_id % 100 = 0"), k=10, ratio=index.calibrate(k=10)
    )
