"""Allow or block URLs by rule, falling back to gradient-boosted trees when no rule matches.

The model uses only features of the URL string: lengths, depths, digit ratios, entropy, parameter
counts, and the block rates of labelled URLs with the same affixes (target encoding).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    when,
)

from perilscope.functions.building import nested_literal
from perilscope.llm.documents import lower_ascii
from perilscope.llm.sampling import bounded_sample
from perilscope.runtime import lookup_join, stage

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# URL components that are target-encoded.
_AFFIX_EXPRS = {
    "host_suffix": "substring_index(host, '.', -1)",
    "file_suffix": "regexp_extract(path, '[.]([^./]*+)$')",
    "first_folder": "regexp_extract(path, '^/([^/]*+)/')",
}
# Each affix's block rate is smoothed towards the global rate, with a prior weight of this many URLs.
_PRIOR_URL_COUNT = 20
# Each URL uses out-of-fold statistics only. Otherwise a rare affix would leak the URL's own label.
_NUM_FOLDS = 5
_FOLD_SQL = f"int(pmod(xxhash64(url), {_NUM_FOLDS}))"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Per-affix statistics, the global block rate, and a GBT model if the labels had both classes."""

    statistics: dict[str, DataFrame]
    block_rate: float
    trees: GBTClassificationModel | None = None

    def with_features(self, urls: DataFrame, salt_col: Column) -> DataFrame:
        """Add `features` to parsed URLs. `salt_col` should vary across rows that share an affix."""
        features = _build_lexical_features()
        for name, stats_df in self.statistics.items():
            urls = lookup_join(
                urls.withColumn(name, expr(_AFFIX_EXPRS[name])),
                stats_df,
                name,
                salt_col,
                "left",
            )
            url_count, blocked_count = (
                expr(f"coalesce({name}_{stat}[{_FOLD_SQL}], 0)")
                for stat in ("seen", "blocked")
            )
            features += [
                (blocked_count + _PRIOR_URL_COUNT * self.block_rate)
                / (url_count + _PRIOR_URL_COUNT),
                length(name),
            ]
        return urls.withColumn(
            "features", array_to_vector(array(*features).cast("array<double>"))
        )

    def with_block_probability(self, urls: DataFrame, salt_col: Column) -> DataFrame:
        """Add `block_probability` to parsed URLs."""
        if self.trees is None:
            return urls.withColumn("block_probability", lit(self.block_rate))
        scored_df = self.trees.transform(self.with_features(urls, salt_col))
        return scored_df.withColumn(
            "block_probability", vector_to_array("probability")[1]
        )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the `url` and `blocked` label of each page that matches a rule."""
    labelled_df = _parse_urls(pages.select("url")).select(
        "url", (_find_matching_rule(rules)["verdict"] == BLOCK).alias("blocked")
    )
    return labelled_df.filter("blocked IS NOT NULL")


def train_url_model(
    labelled_df: DataFrame, max_rows: int = 100_000, trees: int = 20, max_depth: int = 4
) -> UrlModel:
    """Train a model from the `url` and `blocked` columns, ignoring rows where either is null.

    URLs are deduplicated and labelled blocked if any of their rows is. The statistics cover all
    URLs, and the trees are fitted on at most `max_rows` of them. With a single class, the model
    always predicts that class; with no labels, it allows every URL.
    """
    deduplicated_df = (
        labelled_df.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(expr("int(bool_or(blocked)) AS label"))
    )
    urls = stage(_parse_urls(deduplicated_df))
    statistics = {
        name: stage(
            urls.groupBy(expr(affix_sql).alias(name)).agg(
                _out_of_fold_sums("1").alias(f"{name}_seen"),
                _out_of_fold_sums("label").alias(f"{name}_blocked"),
            )
        )
        for name, affix_sql in _AFFIX_EXPRS.items()
    }
    model = UrlModel(statistics, urls.agg(avg("label")).first()[0] or 0.0)
    if model.block_rate in (0.0, 1.0):
        return model
    sample_df = model.with_features(bounded_sample(urls, "url", max_rows), col("url"))
    # Sort for reproducibility: the candidate split thresholds depend on row order.
    train_df = stage(
        sample_df.repartition(1).sortWithinPartitions("url").select("features", "label")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=2, seed=0
    )
    return UrlModel(statistics, model.block_rate, classifier.fit(train_df))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to the model.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased,
    and the path continues up to `?` or `#`. Ties in rule length are broken by the longer host, then
    in favour of blocking.

    Returns:
        One row per input row, regardless of id (empty for empty input): `page_id`, `host`, `path`,
        `rule`, `verdict` and `block_probability`. A URL that is null or has no `://` gets an empty
        host and path and is scored like any other. A probability equal to the threshold is allowed.
        URLs are never truncated, and extra columns are ignored regardless of name.
    """
    urls = model.with_block_probability(
        _parse_urls(pages.select("page_id", "url")), struct("page_id", "url")
    )
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return urls.withColumn("fit", _find_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        concat("fit.host", "fit.path").alias("rule"),
        coalesce("fit.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = coalesce(col("url"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return urls.withColumns(
        {"url": url, "host": lower_ascii(host), "path": path, "query": query}
    )


def _out_of_fold_sums(value_sql: str) -> Column:
    return array(
        *(
            expr(f"sum(IF({_FOLD_SQL} = {fold}, 0, {value_sql}))")
            for fold in range(_NUM_FOLDS)
        )
    )


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict must be {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rules_array = nested_literal(
        [vars(rule) for rule in ranked_rules],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    return get(F.filter(rules_array, matches_url), 0)


def _build_lexical_features() -> list[Column]:
    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern))

    lengths = [length(col_name) for col_name in ("url", "host", "path", "query")]
    depths = [count_matches("host", "[^.]+"), count_matches("path", "[^/]+")]
    digit_ratios = [
        count_matches(col_name, "[0-9]") / greatest(length(col_name), lit(1))
        for col_name in ("url", "host", "path")
    ]
    pattern_counts = [
        count_matches("query", "[^&]+"),
        count_matches("query", "=[^&]"),
        count_matches("host", "-"),
        count_matches("url", "%"),
    ]
    return [
        *lengths,
        *depths,
        *digit_ratios,
        *pattern_counts,
        entropy("url"),
        entropy("host"),
    ]


def entropy(col_name: str) -> Column:
    """Compute each string's Shannon entropy in bits per character, from its own character frequencies."""
    distinct_chars_sql = f"array_distinct(regexp_extract_all({col_name}, '(?s).', 0))"
    frequencies_sql = f"transform({distinct_chars_sql}, c -> 1 - length(replace({col_name}, c)) / length({col_name}))"
    return expr(
        f"aggregate({frequencies_sql}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"
    )
