"""Split CSV files into records in parallel, including records with newlines in quoted fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside quotes. Here, a first pass computes how each split changes the quote state, and a
second pass merges lines into records from the correct initial state. Only records at batch or split
boundaries are shuffled.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, monotonically_increasing_id

from perilscope.runtime import stage

# Match complete fields followed by an unclosed quoted field. Quotes inside unquoted fields are literal.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)

_POSITION_COLUMNS = ["file", "offset", "line"]
_FRAGMENT_SCHEMA = "place struct<file string, offset long, line long>, text string, begins boolean, ends boolean"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the `text` of each non-blank record, with its `file` and its sort key within that file (`place`)."""
    text = col("value")
    unclosed_if_outside, unclosed_if_inside = (
        line.rlike(_UNCLOSED_QUOTE_PATTERN) for line in (text, concat(lit('"'), text))
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        expr(
            "struct(_metadata.file_path file, _metadata.file_block_start offset) AS split"
        ),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        unclosed_if_outside.alias("if_outside"),
        unclosed_if_inside.alias("if_inside"),
    )
    fragments_df = stage(
        _merge_multiline_records(lines_df, _find_splits_inside_quotes(lines_df))
    )
    reassembled_df = (
        fragments_df.filter("NOT (begins AND ends)")
        .withColumn(
            "record",
            expr("count_if(begins) OVER (PARTITION BY place.file ORDER BY place)"),
        )
        .groupBy("place.file", "record")
        .agg(
            F.min("place"),
            expr(
                r"array_join(sort_array(collect_list(struct(place, text))).text, '\n')"
            ),
        )
    )
    records_df = (
        fragments_df.filter("begins AND ends")
        .select("place", "text")
        .union(reassembled_df.drop("file", "record"))
    )
    return records_df.selectExpr(
        "place.file", "place", r"trim(TRAILING '\r' FROM text) AS text"
    ).filter("trim(text) != ''")


def _find_splits_inside_quotes(lines_df: DataFrame) -> set[tuple[str, int]]:
    """Return the (file, offset) of each split that starts inside a quoted field.

    Each line sets the quote state to a fixed value, toggles it or leaves it unchanged. A split's net
    effect depends only on the last line that sets the state and the parity of the toggles after it.
    """
    transitions_df = lines_df.groupBy("split").agg(
        expr(
            "max(struct(line, if_inside)) FILTER (WHERE if_outside = if_inside) AS settled"
        ),
        expr("collect_list(line) FILTER (WHERE if_outside > if_inside) AS flips"),
    )
    is_toggled_sql = (
        "size(filter(flips, line -> line > coalesce(settled.line, -1))) % 2 = 1"
    )
    splits = sorted(
        transitions_df.selectExpr(
            "split.*", "settled.if_inside", is_toggled_sql
        ).collect()
    )
    splits_inside_quotes = set()
    for file, file_splits in groupby(splits, key=lambda split: split.file):
        in_quotes = False
        for _, offset, fixed_state, is_toggled in file_splits:
            if in_quotes:
                splits_inside_quotes.add((file, offset))
            in_quotes = (
                in_quotes if fixed_state is None else fixed_state
            ) != is_toggled
    return splits_inside_quotes


def _merge_multiline_records(
    lines_df: DataFrame, splits_inside_quotes: set[tuple[str, int]]
) -> DataFrame:
    """Merge each Arrow batch's lines into records, emitting partial fragments at batch or split boundaries."""

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_quotes_by_split = dict.fromkeys(splits_inside_quotes, True)
        for batch in batches:
            files, offsets = batch["split"].flatten()
            splits = (
                pa.table([files, offsets], ["file", "offset"])
                .group_by(["file", "offset"])
                .aggregate([])
            )
            for file, offset in zip(*splits.to_pydict().values(), strict=True):
                split_batch = batch.filter(
                    pc.and_(pc.equal(files, file), pc.equal(offsets, offset))
                )
                transitions = zip(
                    *(
                        np.asarray(split_batch[name]).tolist()
                        for name in ("if_outside", "if_inside")
                    ),
                    strict=True,
                )
                initial_state = in_quotes_by_split.get((file, offset), False)
                states = np.fromiter(
                    accumulate(
                        transitions,
                        lambda state, transition: transition[state],
                        initial=initial_state,
                    ),
                    bool,
                )
                in_quotes_by_split[file, offset] = bool(states[-1])

                bounds = np.union1d(np.flatnonzero(~states), [0, len(split_batch)])
                positions = pa.StructArray.from_arrays(
                    [*split_batch["split"].flatten(), split_batch["line"]],
                    _POSITION_COLUMNS,
                )
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(bounds, split_batch["text"]), "\n"
                )
                boundary_flags = {
                    "begins": ~states[bounds[:-1]],
                    "ends": ~states[bounds[1:]],
                }
                yield pa.record_batch(
                    {"place": positions.take(bounds[:-1]), "text": texts}
                    | boundary_flags
                )

    return lines_df.mapInArrow(merge_lines, _FRAGMENT_SCHEMA)
