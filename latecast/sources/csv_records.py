"""Parse raw CSV files into numbered, typed records, with a rejection reason for each invalid record.

Spark's CSV reader matches columns by position, supports a single null value and cannot report which record or
value failed to parse. The input files have varying headers and need all of these features, so they are parsed with
built-in string and array functions. All processing stays in the JVM.

A *file* is a row of ``file_id``, ``dataset`` and ``content``. A *block* holds consecutive ``records`` of a file,
starting at ``first_record_no``, plus the columns added by ``with_header``. Blocks are the unit of parallelism.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.literals import sql_text, to_sql_string_literals
from latecast.sources.schemas import DATASET_SCHEMAS, RECORD_KEY

# Field values parsed as null, whether quoted or not.
NULL_VALUES = ("", "NA", "N/A", "NaN", "NULL", "null")

RECORDS_PER_BLOCK = 2000
REJECTED_COLUMNS = {
    **RECORD_KEY,
    "dataset": "string",
    "reason": "string",
    "column_name": "string",
    "text": "string",
}

# File content with any leading byte-order mark stripped.
_CONTENT_WITHOUT_BOM = "IF(startswith(content, '\ufeff'), substr(content, 2), content)"
_IS_KNOWN_DATASET = f"dataset IN ({to_sql_string_literals(DATASET_SCHEMAS)})"

# Follows RFC 4180, except that a quote inside an unquoted field is a literal character. Possessive
# quantifiers prevent backtracking and stack overflows on arbitrarily long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_START_PATTERN = r"(?<![^,\n])"
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|{_FIELD_START_PATTERN}{_QUOTED_PATTERN}|"|\r(?!\n|\z))++'
)
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+[^,]*+"

# Required format for each type. Spark's casts alone would also accept padding, "Infinity" or a bare year.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _per_dataset_array_sql(element_sql: Callable[[str, str], str]) -> str:
    """Build SQL for an array of ``element_sql(name, data_type)`` for each declared column of the row's dataset."""
    cases = (
        f"WHEN {sql_text(dataset)} THEN array({', '.join(element_sql(name, data_type) for name, data_type in columns.items())})"
        for dataset, columns in DATASET_SCHEMAS.items()
    )
    return f"CASE dataset {' '.join(cases)} END"


_DECLARED_NAMES = _per_dataset_array_sql(lambda name, data_type: sql_text(name))

# A column's check is the index of its type in _TYPE_PATTERNS, or NULL for strings, which need no validation.
_DECLARED_TYPE_CHECKS = _per_dataset_array_sql(
    lambda name, data_type: (
        str(list(_TYPE_PATTERNS).index(data_type))
        if data_type in _TYPE_PATTERNS
        else "NULL"
    )
)


def _split_fields_sql(record_sql: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and use a plain split."""
    unquoted_sql = """IF(raw LIKE '"%"', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""IF(
        contains({record_sql}, '"'),
        transform(regexp_extract_all(concat({record_sql}, ','), r'({_FIELD_PATTERN}),', 1), raw -> {unquoted_sql}),
        split({record_sql}, ',')
    )"""


def ends_inside_quotes_sql(text_sql: str) -> str:
    """Build a SQL predicate for whether text that starts at a record boundary ends inside a quoted field."""
    return rf"""{text_sql} RLIKE r'\A(?:[^"]++|{_FIELD_START_PATTERN}{_QUOTED_PATTERN}|(?!{_FIELD_START_PATTERN})")*+"'"""


def with_header(files: DataFrame, first_record_sql: str) -> DataFrame:
    """Add each file's ``header``, the ``positions`` of the declared columns in it and the per-column type ``checks``."""
    return files.selectExpr(
        "*", f"coalesce({_split_fields_sql(first_record_sql)}, array()) AS header"
    ).selectExpr(
        "*",
        f"transform({_DECLARED_NAMES}, name -> int(array_position(header, name)) - 1) AS positions",
        f"transform(header, name -> map_from_arrays({_DECLARED_NAMES}, {_DECLARED_TYPE_CHECKS})[name]) AS checks",
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split the files of known datasets into blocks. A file with no records yields one empty block."""
    blocks_sql = f"""transform(
        sequence(1, greatest(size(lines) - 1, 1), {RECORDS_PER_BLOCK}),
        at -> struct(bigint(at) AS first_record_no, slice(lines, at + 1, {RECORDS_PER_BLOCK}) AS records)
    )"""
    known_files = files.filter(_IS_KNOWN_DATASET)
    lines = known_files.selectExpr(
        "file_id",
        "dataset",
        f"regexp_extract_all({_CONTENT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0) AS lines",
    )
    return with_header(lines, "get(lines, 0)").selectExpr(
        "* EXCEPT (lines)", f"inline({blocks_sql})"
    )


def extract_headers(files: DataFrame) -> DataFrame:
    """Extract the ``header`` of each file of a known dataset, parsing only the first record."""
    first_record_sql = f"nullif(regexp_extract({_CONTENT_WITHOUT_BOM}, r'{_RECORD_PATTERN}', 0), '') AS first_record"
    return with_header(
        files.filter(_IS_KNOWN_DATASET).selectExpr(
            "file_id", "dataset", first_record_sql
        ),
        "first_record",
    )


def missing_columns() -> Column:
    """Return the declared columns missing from a row's ``header`` as a sorted, comma-separated string."""
    return F.expr(
        f"array_join(sort_array(array_except({_DECLARED_NAMES}, header)), ',')"
    )


def check_headers(headers: DataFrame) -> DataFrame:
    """Report the missing and extra columns in each file's ``header``, relative to the declared schema."""
    extra_columns = F.expr(
        f"array_join(sort_array(array_except(header, {_DECLARED_NAMES})), ',')"
    )
    return headers.select(
        "file_id",
        "dataset",
        missing_columns().alias("missing_columns"),
        extra_columns.alias("extra_columns"),
    ).selectExpr("*", "missing_columns = '' AS is_complete")


def _type_check_sql() -> str:
    """Build a SQL predicate for whether the field ``value`` passes its column's type ``check``."""
    cases = []
    for check_index, (data_type, pattern) in enumerate(_TYPE_PATTERNS.items()):
        cast_sql = f"try_cast(value AS {data_type})"
        in_range_sql = (
            f"abs({cast_sql}) < double('inf')"
            if data_type == "double"
            else f"{cast_sql} IS NOT NULL"
        )
        cases.append(
            rf"WHEN {check_index} THEN value RLIKE r'\A{pattern}\z' AND {in_range_sql}"
        )
    return f"check IS NULL OR CASE check {' '.join(cases)} END OR {_is_null_value_sql('value')}"


def _is_null_value_sql(field_sql: str) -> str:
    return f"{field_sql} IN ({to_sql_string_literals(NULL_VALUES)})"


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse blocks into one row per record, numbered from 1 within each file. ``reason`` is null for valid records.

    'field_count' means the number of fields differs from the header. 'bad_value' means a value does not match
    its declared type, in which case ``column_name`` is the leftmost invalid column.
    """
    # Split inside the generator so that a downstream filter does not re-evaluate it for every field reference.
    split_sql = f"transform(records, (text, at) -> struct(text, at, {_split_fields_sql('text')}))"
    records = blocks.selectExpr("*", f"inline({split_sql}) AS (text, at, fields)")
    valid_flags_sql = f"zip_with(fields, checks, (value, check) -> {_type_check_sql()})"
    reason_sql = "CASE WHEN size(fields) != size(header) THEN 'field_count' WHEN unfit IS NOT NULL THEN 'bad_value' END"
    return records.selectExpr(
        "*", f"get(header, int(array_position({valid_flags_sql}, false)) - 1) AS unfit"
    ).selectExpr(
        "file_id",
        "first_record_no + at AS record_no",
        "dataset",
        f"{reason_sql} AS reason",
        "IF(reason = 'bad_value', unfit, NULL) AS column_name",
        "IF(reason IS NULL, NULL, text) AS text",
        "transform(positions, position -> get(fields, position)) AS declared_fields",
    )


def get_valid_records(parsed_records: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid records, cast to its declared schema. Columns missing from a file are null."""
    columns = []
    for index, (name, data_type) in enumerate(DATASET_SCHEMAS[dataset].items()):
        field_sql = f"get(declared_fields, {index})"
        columns.append(
            f"IF({_is_null_value_sql(field_sql)}, NULL, try_cast({field_sql} AS {data_type})) AS {name}"
        )
    return parsed_records.filter(
        f"dataset = {sql_text(dataset)} AND reason IS NULL"
    ).selectExpr(*RECORD_KEY, *columns)


def get_rejected_records(parsed_records: DataFrame) -> DataFrame:
    """Return the rejected records with their record key, rejection reason and raw text."""
    return parsed_records.filter("reason IS NOT NULL").selectExpr(*REJECTED_COLUMNS)
