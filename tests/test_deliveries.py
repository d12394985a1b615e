"""Test reading, parsing and loading CSV input files. The malformed lines are synthetic."""

import re

import pytest

from runrate.models.staging import RAW_TABLE
from runrate.plans import csv_intake
from runrate.plans.full_build import build_from_csv
from runrate.schemas import RAW_COLUMNS
from runrate.sources import deliveries
from tests.builders import (
    HEADER,
    csv_file,
    collect_sorted,
    settings,
    table,
    collect_values,
)

VALID_LINE = "7,0012,3,2024-01-01,Web,active,2024-01-01,2024-12-31,1e-9"


def line_with_field(position: int, text: str) -> str:
    fields = VALID_LINE.split(",")
    fields[position] = text
    return ",".join(fields)


def make_csv_lines(spark, *files):
    return table(
        spark, "subscription_csv_lines", [line for file in files for line in file]
    )


def test_malformed_lines_report_rejection_reason(spark):
    reasons = {
        VALID_LINE + ",": "structure",
        VALID_LINE.rpartition(",")[0]: "structure",
        " ": "structure",
        line_with_field(1, '"open'): "structure",
        line_with_field(1, 'in"side'): "structure",
        line_with_field(1, '"a"b'): "structure",
        HEADER: "account_id",
        line_with_field(0, " 7"): "account_id",
        line_with_field(0, str(2**63)): "account_id",
        line_with_field(2, str(2**31)): "subscription_quantity",
        line_with_field(2, "3.0"): "subscription_quantity",
        line_with_field(3, "2023-02-29"): "subscription_deal_close_date",
        line_with_field(6, "2024-1-1"): "subscription_start_date",
        line_with_field(7, "31.12.2024"): "subscription_end_date",
        line_with_field(8, "NaN"): "subscription_arr_usd",
        line_with_field(8, "12d"): "subscription_arr_usd",
        VALID_LINE + "\r\r": "subscription_arr_usd",
    }
    parsed_df = deliveries.parse_lines(
        make_csv_lines(spark, csv_file("a.csv", VALID_LINE, *reasons))
    )
    assert (
        dict(
            collect_sorted(
                deliveries.select_malformed(parsed_df), "line_text", "reason"
            )
        )
        == reasons
    )


def test_values_are_cast_without_normalization(spark):
    quoted_line = '"7","a,""b""","-3",""," Web ",,"2024-02-29","2023-01-01","-2.5E2"\r'
    parsed_df = deliveries.parse_lines(
        make_csv_lines(spark, csv_file("a.csv", VALID_LINE, "", "\r", quoted_line))
    )
    assert collect_sorted(deliveries.select_well_formed(parsed_df), *RAW_COLUMNS) == [
        (7, "0012", 3, "2024-01-01", "Web", "active", "2024-01-01", "2024-12-31", 1e-9),
        (7, 'a,"b"', -3, None, " Web ", None, "2024-02-29", "2023-01-01", -250),
    ]


def test_long_field_is_parsed_without_truncation(spark):
    line = line_with_field(4, '"' + 'ab,""' * 100_000 + '"')
    parsed_df = deliveries.parse_lines(make_csv_lines(spark, csv_file("a.csv", line)))
    assert collect_values(parsed_df, "subscription_product_line") == ['ab,"' * 100_000]


def test_rejects_only_files_with_malformed_lines(spark, warehouse):
    lines_df = make_csv_lines(
        spark,
        csv_file("good.csv", VALID_LINE),
        csv_file("bad.csv", VALID_LINE, "x", HEADER),
    )
    csv_intake.load_whole_files(warehouse, lines_df)
    assert collect_values(warehouse.table(RAW_TABLE).read(), "file_name") == [
        "good.csv"
    ]
    rejected_df = warehouse.table(csv_intake.REFUSED_FILES_TABLE).read()
    assert collect_sorted(rejected_df) == [("bad.csv", 2, 3, "structure")]


def test_load_by_line_overwrites_raw_and_rejected_tables(spark, warehouse):
    csv_intake.load_good_lines(
        warehouse, make_csv_lines(spark, csv_file("old.csv", VALID_LINE, "y"))
    )
    csv_intake.load_good_lines(
        warehouse, make_csv_lines(spark, csv_file("new.csv", VALID_LINE, "x\r"))
    )
    assert collect_values(warehouse.table(RAW_TABLE).read(), "file_name") == ["new.csv"]
    rejected_df = warehouse.table(csv_intake.REJECTED_LINES_TABLE).read()
    assert collect_sorted(rejected_df, "line_no", "line_text") == [(3, "x\r")]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "large + odd name%.csv": [f"line {n}" for n in range(500)],
        "sub/b.csv": ["", "x\r"],
    }
    (tmp_path / "sub").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = deliveries.read_lines(spark, str(tmp_path))
    assert collect_sorted(lines_df, "file_name", "line_no", "line_text") == [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER.replace('status', 'x')}\n{VALID_LINE}",
        f"{HEADER}\n{VALID_LINE},",
        f"{HEADER}\n{VALID_LINE.rpartition(',')[0]}",
        HEADER + "\n" + line_with_field(1, '"a"b'),
    ],
    ids=["header", "too many fields", "too few fields", "quoting"],
)
def test_read_csv_fails_on_invalid_structure(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deliveries.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("position", "text"),
    [
        (0, " 7"),
        (2, "+2"),
        (6, "2024-01"),
        (7, "2024-12-31 junk"),
        (8, "5d"),
        (8, "free"),
    ],
)
def test_build_and_load_reject_same_invalid_values(
    spark, warehouse, tmp_path, position, text
):
    line = line_with_field(position, text)
    column = list(RAW_COLUMNS)[position]
    parsed_df = deliveries.parse_lines(make_csv_lines(spark, csv_file("a.csv", line)))
    assert collect_values(parsed_df, "reason") == [column]

    (tmp_path / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\n{line}")
    with pytest.raises(Exception, match=re.escape(f"a.csv: {column} '{text}'")):
        build_from_csv(spark, str(tmp_path / "a.csv"), warehouse.root)
    assert warehouse.table_names() == []
