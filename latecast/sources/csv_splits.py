"""Read CSV files that are too large for one task in splits, producing the same records as a whole-file read.

A line starts a record unless a quoted field is still open. A task sees only its own split, so it numbers its lines
for both possible initial states: outside quotes and inside quotes. One summary row per split is then used to resolve
the actual state and the number of preceding records. Only the lines of multiline records are shuffled.

An unclosed quote is treated as a literal character, so every line after a file's last possible closing quote is
a separate record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.matrices import to_vectors
from latecast.shipping import register_pickle_by_value
from latecast.sources.csv_records import ends_inside_quotes_sql, with_header
from latecast.sources.scratch import write_scratch_table

register_pickle_by_value(__name__)

_SPLIT_KEY = ["path", "split_start"]
_IS_NON_EMPTY_LINE = r"line NOT IN ('', '\r')"


def read_lines(text_scan: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the headers and single-record blocks of ``files`` (``path``, ``file_id``, ``dataset``) from a text scan."""
    lines = write_scratch_table(_with_split_local_state(text_scan), "lines")
    splits = write_scratch_table(
        _resolve_split_states(lines).join(files, "path"), "splits"
    )

    max_header_split_start = (
        splits.filter("records_before <= 1").agg(F.max("split_start")).first()[0] or 0
    )
    first_records = _assemble_records(
        lines.filter(f"split_start <= {max_header_split_start}"), splits
    ).filter("record_no = 0")
    headers = with_header(
        files.join(first_records, ["file_id", "dataset"], "left"), "text"
    )
    headers = write_scratch_table(headers.drop("path", "record_no", "text"), "headers")
    records = _assemble_records(lines, splits).filter("record_no > 0")
    return headers, records.selectExpr(
        "file_id", "record_no AS first_record_no", "array(text) AS records"
    ).join(headers, "file_id")


def _count_within_splits(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each line's starting quote state and running record count per initial state, and the non-empty line count."""
    current_split = None
    in_quotes = None
    totals = None
    for batch in batches:
        split_ids, non_empty, opens, stays_open = (
            column.to_numpy() for column in batch
        )
        counts = np.empty((len(split_ids), 5), dtype=np.int64)
        for indices in np.split(
            np.arange(len(split_ids)),
            np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
        ):
            if split_ids[indices[0]] != current_split:
                current_split = split_ids[indices[0]]
                in_quotes = np.array([0, 1])
                totals = 0
            # A line resets, keeps or toggles the quote state, so the last reset and the toggles since determine it.
            toggle_parity = np.cumsum(opens[indices] > stays_open[indices]) % 2
            last_reset = np.maximum.accumulate(
                np.where(
                    opens[indices] == stays_open[indices], np.arange(len(indices)), -1
                )
            )
            state_after = (
                np.where(
                    last_reset[:, None] < 0,
                    in_quotes,
                    (opens[indices] ^ toggle_parity)[last_reset, None],
                )
                ^ toggle_parity[:, None]
            )
            state_before = counts[indices, :2] = np.vstack(
                [in_quotes, state_after[:-1]]
            )
            counts[indices, 2:] = totals + np.column_stack(
                [non_empty[indices, None] * (1 - state_before), non_empty[indices]]
            ).cumsum(axis=0)
            in_quotes = state_after[-1]
            totals = counts[indices[-1], 2:]
        yield to_vectors(counts)


def _with_split_local_state(text_scan: DataFrame) -> DataFrame:
    """Add each line's split-local quote state and counts. Arrays are indexed by state: 0 outside quotes, 1 inside."""
    # The counts depend on scan order, so mark the UDF nondeterministic to stop the optimizer from moving it.
    count_udf = F.arrow_udf(_count_within_splits, "array<bigint>").asNondeterministic()
    opens_sql = ends_inside_quotes_sql("line")
    stays_open_sql = ends_inside_quotes_sql("""concat('"', line)""")
    udf_inputs = map(
        F.expr, (f"int({_IS_NON_EMPTY_LINE})", "open_after[0]", "open_after[1]")
    )
    return (
        text_scan.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS line_id",
            "make_valid_utf8(value) AS line",
            """contains(replace(line, '""'), '"') AS can_close""",
            f"IF(can_close, array(int({opens_sql}), int({stays_open_sql})), array(0, 1)) AS open_after",
        )
        .withColumn("counts", count_udf(F.xxhash64(*_SPLIT_KEY), *udf_inputs))
        .selectExpr(
            "* EXCEPT (counts)",
            "slice(counts, 1, 2) AS open_before",
            "slice(counts, 3, 2) AS starts",
            "counts[4] AS filled",
        )
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (``inside``), its offsets and its file's last possible closing quote.

    The window functions process one row per split, or about 8,000 rows for a 1 TB file.
    """
    preceding_window = "OVER (PARTITION BY path ORDER BY split_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ends_open_sql = "transform(open_before, state -> open_after[int(state)])"
    continuation_count_sql = (
        "filled_before + closer.filled - records_before - closer.starts[inside]"
    )
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.expr(
                f"max(struct(line_id, {ends_open_sql} AS ends_open, starts, filled)) AS final"
            ),
            F.expr(
                "max(struct(line_id, starts, filled)) FILTER (WHERE can_close) AS closer"
            ),
        )
        .selectExpr(*_SPLIT_KEY, "closer", "final.*")
        .selectExpr(
            "*",
            f"int(coalesce(count_if(ends_open[0] > ends_open[1]) {preceding_window}, 0) % 2) AS flips",
        )
        .selectExpr(
            "*", "IF(ends_open[0] = ends_open[1], ends_open[0] ^ flips, NULL) AS sets"
        )
        .selectExpr(
            "*", f"coalesce(last(sets, true) {preceding_window}, 0) ^ flips AS inside"
        )
        .selectExpr(
            "*",
            f"coalesce(sum(starts[inside]) {preceding_window}, 0) AS records_before",
            f"coalesce(sum(filled) {preceding_window}, 0) AS filled_before",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "inside",
            "records_before",
            "filled_before",
            f"max(IF(closer IS NULL, NULL, struct(struct(split_start, closer.line_id) AS place, {continuation_count_sql} AS glued)))"
            " OVER (PARTITION BY path) AS last_closer",
        )
    )


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble lines into the ``text`` of each record. A file's header has ``record_no`` 0."""
    record_key = ["file_id", "dataset", "record_no"]
    line_position_sql = "struct(split_start, line_id)"
    numbered_lines = lines.join(splits, _SPLIT_KEY).selectExpr(
        "*",
        f"({line_position_sql} > last_closer.place) IS TRUE AS is_past",
        "IF(is_past, filled_before + filled - last_closer.glued, records_before + starts[inside]) - 1 AS record_no",
        "NOT is_past AND (open_before[inside] = 1 OR open_after[0] = 1) AS is_part",
    )
    single_line_records = numbered_lines.filter(
        f"NOT is_part AND {_IS_NON_EMPTY_LINE}"
    ).select(*record_key, "line")
    sorted_lines_sql = (
        "sort_array(collect_list(struct(split_start, line_id, line))).line"
    )
    multiline_records = (
        numbered_lines.filter("is_part")
        .groupBy(*record_key)
        .agg(F.expr(rf"array_join({sorted_lines_sql}, '\n') AS line"))
    )
    strip_cr_sql = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return single_line_records.unionByName(multiline_records).selectExpr(
        *record_key, f"{strip_cr_sql} AS text"
    )
