"""Detect personally identifiable information (PII) with weak supervision, using only DataFrame operations.

Regexes extract candidate spans. The four base PII types are decided by strict validation. For the
others, regex, gazetteer and context labeling functions vote, and a classifier trained on their votes
across the corpus decides. The labeling functions also vote on base spans, which helps estimate their reliability.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from perilscope.llm.documents import sanitized_text
from perilscope.llm.gazetteers import Gazetteers
from perilscope.llm.weak_supervision import WeakClassifier, train_weak_classifier
from perilscope.runtime import stage

CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class PiiType:
    """The detection rules for one type of PII.

    Attributes:
        name: The value of `kind` in the output.
        pattern: The regex for candidate spans. Possessive quantifiers and lookbehinds keep matching linear
            and avoid stack overflows on very long runs, without changing what a greedy pattern would match.
        needs: A cheap SQL prefilter that is true for every text containing a match.
        check: An optional SQL predicate that validates the `span` and its `digits`.
        cues: Context words that often appear shortly before a span of this type.
    """

    name: str
    pattern: str
    needs: str
    check: str | None
    cues: str


_LUHN_CHECK_SQL = """aggregate(transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
                     0, (total, value) -> total + IF(value > 9, value - 9, value)) % 10 = 0"""
_MOD_97_CHECK_SQL = """aggregate(transform(split(replace(substr(span, 5) || left(span, 4), ' '), ''), c -> int(conv(c, 36, 10))),
                       0, (rest, value) -> (rest * IF(value > 9, 100, 10) + value) % 97) = 1"""
_MAIL_CUES = "contact email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

BASE_PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        "true",
        _MAIL_CUES,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "has_digit",
        "forall(split(span, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
        "address client host ip server",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "has_digit",
        f"IF(length(digits) BETWEEN 16 AND 19, {_LUHN_CHECK_SQL}, false)",
        "card carte karte mastercard tarjeta visa",
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "contains(text, '+')",
        "length(digits) BETWEEN 8 AND 15",
        _PHONE_CUES,
    ),
)
LEARNED_PII_TYPES = (
    PiiType(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        "contains(text, '[at]') OR contains(text, '(at)')",
        "true",
        _MAIL_CUES,
    ),
    PiiType(
        "telephone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        "has_digit",
        "IF(startswith(span, '('), true, NULL)",
        _PHONE_CUES,
    ),
    PiiType(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "has_digit",
        "span NOT RLIKE '^(000|666|9)|-00-|0000$'",
        "security ssn taxpayer",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "has_digit",
        _MOD_97_CHECK_SQL,
        "account compte cuenta iban konto",
    ),
    PiiType(
        "secret",
        r"(?<![\w+-])(?![A-Za-z][a-z-]*+(?![\w+]))[\w+-]{20,}+",
        "true",
        None,
        "apikey bearer credential key passwd password secret token",
    ),
    PiiType(
        "person",
        r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        "true",
        None,
        "author customer name named patient regards signed sincerely",
    ),
    PiiType(
        "address",
        r"[0-9](?<![0-9.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}",
        "has_digit",
        None,
        "address deliver live lives resides ship",
    ),
)
PII_TYPES = (*BASE_PII_TYPES, *LEARNED_PII_TYPES)


def extract_candidate_spans(
    docs: DataFrame, gazetteers: Gazetteers = Gazetteers()
) -> DataFrame:
    """Scan each full text once and stage every candidate span's extent, votes and features, but not its text.

    Each input row gets a `row_id` and at least one output row, with a null `length` if it has no candidates.
    """
    texts = docs.select(
        "doc_id",
        sanitized_text().alias("text"),
        monotonically_increasing_id().alias("row_id"),
    )
    match_structs = [
        struct(
            lit(pii_type.name).alias("kind"),
            lit(pii_type.pattern).alias("pattern"),
            when(
                expr(pii_type.needs),
                regexp_extract_all("text", lit(pii_type.pattern), 0),
            ).alias("matches"),
        )
        for pii_type in PII_TYPES
    ]
    matched = texts.withColumn("has_digit", col("text").rlike("[0-9]")).select(
        "doc_id",
        "row_id",
        "text",
        inline_outer(F.filter(array(*match_structs), lambda x: size(x.matches) > 0)),
    )
    # The text between consecutive matches provides their context, and its length gives their relative offset.
    with_gaps = matched.selectExpr(
        "doc_id", "row_id", "kind", "matches", "split(text, pattern) AS gaps"
    )
    zipped_sql = "arrays_zip(matches, slice(gaps, 1, size(matches)), slice(gaps, 2, size(matches)))"
    structs_sql = (
        f"CAST({zipped_sql} AS array<struct<span string, lead string, trail string>>)"
    )
    spans = with_gaps.selectExpr(
        "doc_id", "row_id", "kind", f"posexplode_outer({structs_sql}) AS (place, part)"
    ).selectExpr(
        "* EXCEPT (part)",
        "part.span",
        "length(part.lead) AS gap",
        f"lower(right(part.lead, {CONTEXT_CHARACTERS})) AS before",
        "left(part.trail, 2) AS after",
        "regexp_replace(part.span, '[^0-9]++', '') AS digits",
    )
    checked = spans.withColumn(
        "checked", _case_by_pii_type(lambda pii_type: expr(pii_type.check or "NULL"))
    )
    return stage(
        checked.select(
            *("doc_id", "row_id", "kind", "place", "gap"),
            length("span").alias("length"),
            when(
                col("kind").isin([pii_type.name for pii_type in BASE_PII_TYPES]),
                col("checked"),
            ).alias("known"),
            *(
                vote.alias(name)
                for name, (_, vote) in _build_labeling_functions(gazetteers).items()
            ),
            *(feature.alias(name) for name, feature in _build_features().items()),
        )
    )


def train_span_classifier(candidates: DataFrame) -> WeakClassifier:
    """Fit the labeling function reliabilities and the classifier on the full output of `extract_candidate_spans`."""
    priors = {
        name: reliability
        for name, (reliability, _) in _build_labeling_functions(Gazetteers()).items()
    }
    return train_weak_classifier(
        candidates.filter("length IS NOT NULL"), priors, list(_build_features())
    )


def detect_pii(
    docs: DataFrame,
    gazetteers: Gazetteers = Gazetteers(),
    classifier: WeakClassifier | None = None,
) -> DataFrame:
    """Detect the PII spans in each text, training a classifier on `docs` unless one is provided.

    A base span is kept if and only if it passes validation. A learned span is kept if its
    probability exceeds 0.5 and it is not contained in a base span.

    Returns:
        Exactly one row per input row, regardless of its id: `doc_id` and `spans`, in `PII_TYPES` order
        and then by start. Each span has `kind`, `start` and `end` (code points, end exclusive),
        `is_base` and `probability`. A null or empty text has no spans.
        Texts are never truncated, and extra columns are ignored regardless of name.
    """
    candidates = extract_candidate_spans(docs, gazetteers)
    classifier = classifier or train_span_classifier(candidates)
    scored = candidates.select(
        *("doc_id", "row_id", "kind", "place", "gap", "length"),
        expr("known IS TRUE AS is_base"),
        coalesce(col("known").cast("double"), classifier.probability()).alias(
            "probability"
        ),
    )
    doc_window = Window.partitionBy("row_id")
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row_id", "kind").orderBy("place")
    )
    with_offsets = (
        scored.repartition("row_id")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    with_base_end = with_offsets.withColumn(
        "base_reach",
        F.max(expr("IF(is_base, end, 0)")).over(doc_window.orderBy("start")),
    )

    should_keep = expr("is_base OR probability > 0.5 AND end > base_reach")
    span = struct("kind", "start", "end", "is_base", "probability").alias("span")
    ranked_span = struct(
        _case_by_pii_type(lambda pii_type: lit(PII_TYPES.index(pii_type))).alias(
            "rank"
        ),
        span,
    )
    spans = sort_array(collect_list(when(should_keep, ranked_span)))["span"]
    return (
        with_base_end.groupBy("row_id", "doc_id")
        .agg(spans.alias("spans"))
        .drop("row_id")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the `spans` in `text` with `[kind]`. Overlapping spans each get their own placeholder."""

    def append_mask(acc: Column, span: Column) -> Column:
        gap = substr(text, acc.reach + 1, span.start - acc.reach)
        masked = concat(acc.written, gap, lit("["), span.kind, lit("]"))
        return struct(
            masked.alias("written"), greatest(acc.reach, span.end).alias("reach")
        )

    sorted_spans = array_sort(spans, lambda a, b: signum(a.start - b.start).cast("int"))
    initial = expr("struct('' AS written, 0L AS reach)")
    return aggregate(
        sorted_spans,
        initial,
        append_mask,
        lambda acc: concat(acc.written, substr(text, acc.reach + 1)),
    )


def _build_labeling_functions(
    gazetteers: Gazetteers,
) -> dict[str, tuple[float, Column]]:
    """Return each labeling function's prior reliability, which training updates, and its vote expression."""
    span = col("span")
    before = col("before")
    after = col("after")
    kind = col("kind")
    first, last = (
        lower(regexp_extract(span, pattern, 0))
        for pattern in (r"^\p{L}++", r"(?<!\p{L})\p{L}++$")
    )
    is_person = kind == "person"
    is_secret = kind == "secret"
    char_transitions = regexp_count(span, lit("[0-9][A-Za-z]|[a-z][A-Z0-9]|[A-Z][0-9]"))
    is_placeholder = (
        col("digits").rlike(r"^(.)\1{6,}+$")
        | (is_person & (first == last))
        | span.rlike("(?i)x{6}|your_")
    )
    return {
        # Regex labeling functions
        "well_formed": (0.95, _vote(col("checked")) - _vote(~col("checked"))),
        "random_looking": (
            0.75,
            _vote(is_secret & (char_transitions * 6 >= length(span))),
        ),
        "placeholder": (0.95, -_vote(is_placeholder)),
        "embedded": (
            0.8,
            -_vote(before.rlike(r"(?:[\w/]|\w-)\z") | after.rlike(r"^(?:[\w/]|-\w)")),
        ),
        # Gazetteer labeling functions
        "given_name": (0.75, _vote(is_person & first.isin(*gazetteers.given_names))),
        "family_name": (0.9, _vote(is_person & last.isin(*gazetteers.family_names))),
        "common_word": (
            0.9,
            -_vote(
                is_person
                & (
                    first.isin(*gazetteers.common_words)
                    | last.isin(*gazetteers.common_words)
                )
            ),
        ),
        "street_type": (
            0.95,
            _vote((kind == "address") & last.isin(*gazetteers.street_types)),
        ),
        "mail_domain": (
            0.8,
            _vote(kind.isin("email", "mailbox") & last.isin(*gazetteers.mail_domains)),
        ),
        "key_prefix": (
            0.95,
            _vote(
                is_secret
                & span.rlike(f"^{_alternation_pattern(gazetteers.key_prefixes)}")
            ),
        ),
        # Context labeling functions
        "cue": (
            0.9,
            _vote(
                _case_by_pii_type(
                    lambda pii_type: before.rlike(
                        _whole_word_pattern(pii_type.cues.split())
                    )
                )
            ),
        ),
        "honorific": (
            0.95,
            _vote(
                is_person
                & before.rlike(rf"{_whole_word_pattern(gazetteers.honorifics)}\.? \z")
            ),
        ),
        "assigned": (0.7, _vote(is_secret & before.rlike("""[=:] ?["']?\\z"""))),
        "counter_cue": (
            0.95,
            -_vote(
                before.rlike(
                    rf"{_whole_word_pattern(gazetteers.counter_cues)}\W*+(?:no|number)?\W*+\z"
                )
            ),
        ),
    }


def _build_features() -> dict[str, Column]:
    return {
        f"is_{pii_type.name}": col("kind") == pii_type.name for pii_type in PII_TYPES
    } | {
        "is_long": length("span") >= 24,
        "is_quoted": col("after").rlike("""^["']"""),
        "opens_sentence": col("before").rlike(r"(?:^|[.!?\n]) ?\z"),
    }


def _case_by_pii_type(value_fn: Callable[[PiiType], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == pii_type.name, value_fn(pii_type))
            for pii_type in PII_TYPES
        )
    )


def _vote(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _alternation_pattern(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"


def _whole_word_pattern(words: Iterable[str]) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"
