"""Tests for CSV parsing: quoting, null markers, data types, headers and file splits."""

import random

import pytest

from latecast.queries import ingestion
from latecast.sources import csv_records
from latecast.sources.csv_files import read_csv_blocks, read_headers
from latecast.sources.schemas import DATASET_SCHEMAS
from tests.plain_csv import read_files, parse_records
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_final_plan,
    read_rows,
    settings,
    write_tables,
)

REVIEWS_HEADER = "order_id,review_score,review_comment_message,review_answer_timestamp"
COMMENTS = [
    '"a,b"',
    '"x\r\n\r\ny"',
    '"""q"""',
    '""',
    '"NA"',
    " NA",
    "na",
    "back\\",
    '"back\\"',
    "😡é",
    '","',
    '"\n"',
]
SCORES = [
    "01",
    "+5",
    "-0",
    " 5",
    "5.0",
    "2147483647",
    "2147483648",
    "٣",
    '"4"',
    "N/A",
    "1e1",
    '"5\n"',
]
TIMESTAMPS = [
    "2021-02-28 23:59:59",
    "2021-02-30 00:00:00",
    "2021-03-14 02:30:00",
    "2021-1-01 00:00:00",
    "2021-01-01",
    "2021-01-01T00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01 23:59:60",
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
]
AMOUNTS = [
    "1.",
    ".5",
    "-1E-3",
    '"12,50"',
    "1e999",
    "Infinity",
    "nan",
    "NaN",
    "1d",
    "0x10",
    ".",
    "1e",
    "1_0",
]

# Synthetic test data with deliberately corrupt values and records.
EDGE_CASE_CONTENTS = [
    (
        "order_reviews",
        "\ufeff"
        + REVIEWS_HEADER
        + "\r\n"
        + "\r\n".join(f"o,1,{comment}," for comment in COMMENTS),
    ),
    (
        "order_reviews",
        "\n\r\n"
        + REVIEWS_HEADER
        + "\n\n"
        + "".join(f"o,{score},,\n" for score in SCORES),
    ),
    (
        "order_reviews",
        REVIEWS_HEADER
        + "\n"
        + "".join(f"o,1,,{timestamp}\n" for timestamp in TIMESTAMPS),
    ),
    (
        "order_reviews",
        '\ufeff"review_answer_timestamp",extra,"review_score"\nnever,x,bad\nNULL,"a""b",2\n',
    ),
    ("order_reviews", REVIEWS_HEADER + '\no,1\no,bad,,,\n \n""\n,,,\n'),
    (
        "order_reviews",
        REVIEWS_HEADER + '\no,1,"' + 'long ""quoted"" line\n' * 20_000 + '",\no,2,,',
    ),
    (
        "order_reviews",
        REVIEWS_HEADER
        + "\n"
        + "".join(f'o{n},{n % 7 or "x"},"two\nlines",\n' for n in range(4500)),
    ),
    ("order_reviews", REVIEWS_HEADER),
    (
        "order_payments",
        "Order_id,payment_value\n" + "\n".join(f"o,{amount}" for amount in AMOUNTS),
    ),
    (
        "sellers",
        "seller_zip_code_prefix\n01037\n01037\n9223372036854775808\n-9223372036854775808",
    ),
    ("sellers", "\r\n"),
    ("sellers", ""),
    ("invoices", "a,b\n1,2\n"),
]
EDGE_CASE_FILES = [
    {"file_id": file_id, "dataset": dataset, "content": content}
    for file_id, (dataset, content) in enumerate(EDGE_CASE_CONTENTS, start=1)
]


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd-files"), source_files=EDGE_CASE_FILES
    )


@pytest.fixture(params=["medium", "odd", "empty"])
def delivery(request) -> str:
    return request.getfixturevalue(request.param)


def assert_matches_reference_parser(blocks_df, files):
    valid, rejected = read_files(files)
    parsed_df = csv_records.parse_blocks(blocks_df).checkpoint()
    assert_same_rows(csv_records.get_rejected_records(parsed_df).drop("text"), rejected)
    for dataset, rows in valid.items():
        assert_same_rows(
            csv_records.get_valid_records(parsed_df, dataset),
            (row.values() for row in rows),
        )


def test_every_record_is_parsed_or_rejected(spark, delivery):
    assert_matches_reference_parser(
        read_csv_blocks(spark, delivery), read_rows(delivery, "source_files")
    )


def test_review_scan_preserves_text_and_file_order(spark, delivery):
    reviews = read_files(read_rows(delivery, "source_files"))[0]["order_reviews"]
    assert_same_rows(
        ingestion.csv_scan_reviews(spark, delivery), (row.values() for row in reviews)
    )


def test_header_check_reports_missing_and_extra_columns(spark, delivery):
    expected = []
    for file in read_rows(delivery, "source_files"):
        if file["dataset"] in DATASET_SCHEMAS:
            declared, actual = set(DATASET_SCHEMAS[file["dataset"]]), set(
                next(iter(parse_records(file["content"])), [])
            )
            missing, extra = (
                ",".join(sorted(names))
                for names in (declared - actual, actual - declared)
            )
            expected.append(
                (file["file_id"], file["dataset"], missing, extra, not missing)
            )
    assert_same_rows(ingestion.csv_header_check(spark, delivery), expected)


def test_rejected_records_are_quarantined_with_raw_text(spark, odd, tmp_path):
    assert_same_rows(
        ingestion.csv_rejected_records(spark, odd, str(tmp_path)),
        read_files(EDGE_CASE_FILES)[1],
    )
    texts = {
        row.text for row in spark.read.parquet(str(tmp_path / "rejected")).collect()
    }
    assert {'o,"12,50"', "never,x,bad", "o,bad,,,"} <= texts


def test_malformed_quotes_and_duplicate_columns_do_not_affect_other_files(
    spark, tmp_path
):
    # Synthetic test data: the first three files are deliberately malformed.
    contents = [
        'seller_id\n"never closed\nb\n',
        'seller_id\n"a"b"\n',
        "seller_id,seller_id\na,b",
        'seller_id\n5" disk\nz',
    ]
    files = [
        {"file_id": file_id, "dataset": "sellers", "content": text}
        for file_id, text in enumerate(contents)
    ]
    parsed_df = csv_records.parse_blocks(
        read_csv_blocks(spark, write_tables(tmp_path, source_files=files))
    )
    sellers = csv_records.get_valid_records(parsed_df, "sellers").collect()
    assert sorted(row.seller_id for row in sellers if row.file_id == 3) == [
        '5" disk',
        "z",
    ]


@pytest.mark.parametrize("whole_file_bytes", [10**9, 150], ids=["whole", "in_splits"])
def test_whole_file_and_split_reads_match_reference(spark, tmp_path, whole_file_bytes):
    folder = tmp_path / "incoming files"
    folder.mkdir()
    for file in EDGE_CASE_FILES:
        (folder / f"{file['file_id']:02d}_{file['dataset']}.csv").write_bytes(
            file["content"].encode()
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "30000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(
        spark, LARGE_TABLE_CONF | split_conf | {"spark.sql.files.openCostInBytes": "0"}
    ):
        assert_matches_reference_parser(
            read_csv_blocks(spark, str(folder), whole_file_bytes), EDGE_CASE_FILES
        )


def test_splits_can_start_anywhere_in_a_record(spark, tmp_path):
    rng, files = random.Random(11), []
    for file_id, line_sep in enumerate(["\n", "\r\n", "\n\n"], start=1):
        comments = (
            "".join(rng.choices(['""', "\n", "\r\n", ",", "é"], k=rng.randrange(90)))
            for _ in range(40)
        )
        records = [f'o{i},1,"{comment}",' for i, comment in enumerate(comments)]
        files.append(
            {
                "file_id": file_id,
                "dataset": "order_reviews",
                "content": line_sep.join([REVIEWS_HEADER, *records]),
            }
        )
        (tmp_path / f"order_reviews_{file_id}.csv").write_bytes(
            files[-1]["content"].encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        blocks_df = read_csv_blocks(spark, str(tmp_path), whole_file_bytes=0)
    assert_matches_reference_parser(blocks_df, files)
    assert_matches_reference_parser(read_csv_blocks(spark, str(tmp_path)), files)


@pytest.mark.parametrize("strays", [['"never closed'], ['5" disk', '3" disk']])
def test_unbalanced_quote_does_not_consume_rest_of_large_file(spark, tmp_path, strays):
    # Synthetic test data: the lines in `strays` have deliberately unbalanced quotes.
    seller_ids = [f"s{i}" for i in range(50)]
    lines = [strays[0], *seller_ids, *strays[1:], "last"]
    (tmp_path / "sellers.csv").write_text("\n".join(["seller_id", *lines]))
    parsed_df = csv_records.parse_blocks(
        read_csv_blocks(spark, str(tmp_path), whole_file_bytes=10)
    )
    sellers_df = csv_records.get_valid_records(parsed_df, "sellers").select(
        "record_no", "seller_id"
    )
    assert_same_rows(sellers_df, enumerate(lines, start=1))


@pytest.mark.parametrize("split_bytes", [61, 700, 10**6])
def test_unbalanced_quotes_near_multiline_records_parse_identically_at_any_split_size(
    spark, tmp_path, split_bytes
):
    # Synthetic test data: one comment with an inch mark, then files with deliberately random quoting.
    multiline_records = [f'o{i},1,"two\nlines",' for i in range(100)]
    reviews = [
        REVIEWS_HEADER,
        *multiline_records[:50],
        'o,1,tela de 5" ok,',
        *multiline_records[50:],
    ]
    (tmp_path / "order_reviews_0.csv").write_text("\n".join(reviews))
    rng = random.Random(split_bytes)
    for i in range(1, 13):
        body = "".join(
            rng.choices(
                ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "é"],
                k=rng.randrange(250),
            )
        )
        header = "seller_id\n" if i % 4 else ""
        (tmp_path / f"sellers_{i:02d}.csv").write_bytes(
            f"{header}{body}\nz\n\nz".encode()
        )

    def collect_records(whole_file_bytes: int) -> list:
        parsed_df = csv_records.parse_blocks(
            read_csv_blocks(spark, str(tmp_path), whole_file_bytes)
        )
        return sorted(parsed_df.collect(), key=lambda row: row[:2])

    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with settings(spark, split_conf):
        split_records = collect_records(whole_file_bytes=0)
    assert split_records == collect_records(whole_file_bytes=10**9)
    assert [row.reason for row in split_records if row.file_id == 1] == [None] * 101


def test_headers_are_read_without_splitting_files_into_blocks(spark, odd, tmp_path):
    assert "Generate" not in get_final_plan(ingestion.csv_header_check(spark, odd))
    for file in EDGE_CASE_FILES:
        (tmp_path / f"{file['file_id']:02d}_{file['dataset']}.csv").write_bytes(
            file["content"].encode()
        )
    assert_same_rows(
        read_headers(spark, str(tmp_path), whole_file_bytes=0),
        read_headers(spark, str(tmp_path)),
    )


def test_dataset_is_inferred_from_file_or_folder_name(spark, tmp_path):
    dataset_by_path = {
        "a/customers/part-7.csv": "customers",
        "b/export_order_items_2022.csv": "order_items",
        "c/products/Sellers.csv": "sellers",
        "d/all_orders_dataset.csv": "shop_orders",
        "e/borders.csv": None,
        "f/sellers.txt": None,
    }
    for path in dataset_by_path:
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text("x\n")
    actual_df = ingestion.csv_header_check(spark, str(tmp_path)).select(
        "file_id", "dataset"
    )
    assert_same_rows(
        actual_df, enumerate(filter(None, dataset_by_path.values()), start=1)
    )


def test_empty_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_blocks(spark, str(tmp_path))
