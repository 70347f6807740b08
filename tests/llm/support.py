"""Small test corpora and helpers. All texts, names, addresses and keys are synthetic."""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string"

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "address doc row_id salt digest kept keep_id fingerprint component_id size target taken key weight place "
    "score rejected verdict calibrates result ids start spans kind sums held_out with.dot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "two  words",
    "  Leading and trailing  \n",
    "ÀÉÎ İstanbul ǅ ß ΣΑΣ Привет мир",
    "e\u0301 a\u00a0b\u2003c\x1cd\x85e",
    "日本語のテキスト 한국어 😀👍🏽 \U0001d400",
    "nul\x00 byte \ufffd ▁mark▁",
    "<s> <unk> <0x41> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "it's WE'RE can't 1234 5.6 ...!!! a.b,c;\r\n}\r\r\r",
    "a" + " " * 70 + "b" + "=" * 90 + "a" * 101,
]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add the conflicting columns."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return with_conflicting_columns(table(spark, SCHEMA, padded_rows).coalesce(3))


def with_conflicting_columns(df, *extra_cols):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def random_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "tu", "ren", "sa", "vi", "po", "der", "an"),
):
    """Generate a text of random words with one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows with all edge-case texts, a text exceeding the chunk size, null ids, and duplicate ids and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 450_000)], start=-3))
    return [
        *rows,
        (None, "no id"),
        (None, None),
        (4, "an id again"),
        (40, "twice over"),
        (40, "twice over"),
    ]


def row_multiset(df, *columns):
    """Collect the rows of `df` as a multiset, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def measure_peak_memory(action):
    """Return the peak memory, in bytes, allocated by Python and NumPy while running `action`."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def capture_executed_plans(spark, action):
    """Return the physical plans of all SQL executions triggered by `action` as a single string."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(0, executions.size() - 40), executions.size())
        ]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return "\n".join(
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    )


def max_broadcast_row_count(spark, action):
    """Return the row count of the largest table broadcast for a join while running `action`."""
    row_counts = re.findall(
        r"BroadcastQueryStage.*rowCount=([\d.E+]+)",
        capture_executed_plans(spark, action),
    )
    return max(map(float, row_counts))


def spy_on_calls(monkeypatch, module, name):
    """Patch a module's function and return a list that records each call's `arguments` and `result`."""
    original_func, calls = getattr(module, name), []

    def spy(*args):
        calls.append(SimpleNamespace(arguments=args, result=original_func(*args)))
        return calls[-1].result

    monkeypatch.setattr(module, name, spy)
    return calls
