"""Tests for CSV parsing, validation and type casting. All malformed files are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import row_multiset
from tests.examples import make_landing_objects, parse_utc
from tillworks.datasets import MONEY, PRODUCTS, Dataset, get_dataset
from tillworks.functions.csv_text import NULL_TOKENS, cast_text
from tillworks.jobs.repair import recover_typed_rows
from tillworks.operators.loading import parse_rows
from tillworks.operators.validation import (
    validate_files,
    compare_quick_and_full_validation,
)
from tillworks.sources.landing import (
    explode_chunks_to_lines,
    filter_data_files,
    split_files_into_chunks,
    read_file_lines,
)
from tillworks.storage.tables import create_small_df

HEADER = "id,category,name,department,brand,retail_price,cost"
ROW = "p1,Toys,Kite,Kids,Bolt,25.00,9.00"


def parse_csv_bodies(spark, bodies: dict[str, str | None], **options):
    objects = make_landing_objects(
        spark, {1: {f"products/{name}.csv": body for name, body in bodies.items()}}
    )
    return read_file_lines(filter_data_files(objects), **options).withColumn(
        "uri", F.regexp_extract("uri", r"([^/]*)\.csv", 1)
    )


def reference_fields(line: str) -> tuple[str, ...] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else tuple(fields)


def reference_rows(body: str) -> list[tuple]:
    header_line, *lines = [
        line for line in re.split("\r?\n", body.removeprefix("\ufeff")) if line
    ] or [None]
    header = header_line and reference_fields(header_line)
    parsed_fields = [reference_fields(line) for line in lines]
    validated_fields = [
        fields if header and fields and len(fields) <= len(header) else None
        for fields in parsed_fields
    ]
    rows = [
        (header, row_no, *row)
        for row_no, row in enumerate(zip(lines, validated_fields, strict=True), start=1)
    ]
    return rows or [(header, 0, None, None)]


@pytest.mark.parametrize("lines_per_block", [1, 3, 2000])
def test_parser_matches_reference_on_random_text(spark, lines_per_block):
    rng = Random(lines_per_block)
    fragments = [
        "a",
        "é",
        "\U0001f9f8",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
    ]
    bodies = {str(i): "".join(rng.choices(fragments, k=i % 50)) for i in range(1500)}
    lines_df = parse_csv_bodies(spark, bodies, lines_per_block=lines_per_block)
    actual = row_multiset(lines_df, "uri", "header", "row_no", "line", "fields")
    assert actual == Counter(
        (name, *row) for name, body in bodies.items() for row in reference_rows(body)
    )


def test_parser_handles_long_fields_and_many_empty_lines(spark):
    name = 'a,""' * 100_000
    lines_df = parse_csv_bodies(
        spark, {"long": f'{HEADER}\np1,Toys,"{name}",Kids,Bolt,1,2' + "\n" * 200_000}
    )
    assert row_multiset(parse_rows(lines_df, PRODUCTS), "name") == Counter(
        [(name.replace('""', '"'),)]
    )


def test_precomputed_column_positions_return_same_rows_without_per_line_lookup(
    spark, capsys
):
    bodies = {
        "products/a.csv": f"{HEADER}\n{ROW}",
        "products/b.csv": "cost,id,id\n1,p2,p3\n2",
        "products/c.csv": '"\nx',
    }
    chunks_df = split_files_into_chunks(
        filter_data_files(make_landing_objects(spark, {1: bodies}))
    )
    parsed_df = parse_rows(
        explode_chunks_to_lines(chunks_df, locate=PRODUCTS.columns), PRODUCTS
    )
    parsed_df.explain()
    per_line_plan, _, per_chunk_plan = capsys.readouterr().out.partition("Generate")
    assert "array_position" in per_chunk_plan and "array_position" not in per_line_plan
    assert row_multiset(parsed_df) == row_multiset(
        parse_rows(explode_chunks_to_lines(chunks_df), PRODUCTS)
    )


def test_recovered_rows_are_not_recast_on_read(spark, warehouse, capsys):
    body = f"{HEADER.replace('cost', 'Unit_Cost')}\n{ROW}\n,Toys\n{ROW},"
    chunks_df = split_files_into_chunks(
        filter_data_files(
            make_landing_objects(
                spark, {1: {"products/a.csv": body, "products/b.csv": ""}}
            )
        )
    )
    recovered_df = recover_typed_rows(warehouse, chunks_df)[PRODUCTS.name]
    recovered_df.explain()
    assert "RLIKE" not in capsys.readouterr().out
    assert row_multiset(recovered_df, "id", "cost", "batch_no") == Counter(
        [("p1", Decimal(9), 1)]
    )


def test_validate_files_reports_each_failure_type(spark):
    bodies = {
        "reordered": "cost,id,category,name,department,brand,retail_price,extra\n1,p1",
        "header_only": HEADER,
        "missing": "id,Category,name,department,brand,retail_price\np1",
        "nulls": f'{HEADER}\n{ROW}\n"NA",Toys',
        "long_line": f"{HEADER}\n{ROW},",
        "open_quote": f'{HEADER}\n"{ROW}',
        "empty": "",
        "unfetched": None,
    }
    validation_df = validate_files(parse_csv_bodies(spark, bodies))
    assert row_multiset(
        validation_df,
        "uri",
        "status",
        "unreadable",
        "row_count",
        "missing_cols",
        "null_violations",
    ) == Counter(
        [
            ("reordered", "passed", False, 1, (), ()),
            ("header_only", "passed", False, 0, (), ()),
            ("missing", "failed", False, 1, ("category", "cost"), ()),
            ("nulls", "failed", False, 2, (), ("cost", "id")),
            *(
                (name, "failed", True, None, (), ())
                for name in ("long_line", "open_quote", "empty", "unfetched")
            ),
        ]
    )


def test_only_exact_null_tokens_are_parsed_as_null(spark):
    texts = [*NULL_TOKENS, "na", " NA", "NONE"]
    parsed_df = parse_rows(
        parse_csv_bodies(spark, {"a": "\n".join([HEADER, *texts])}), PRODUCTS
    )
    assert row_multiset(parsed_df, "id") == Counter(
        {(None,): len(NULL_TOKENS), ("na",): 1, (" NA",): 1, ("NONE",): 1}
    )


def test_quick_validation_catches_row_500_and_misses_row_501(spark):
    bodies = {
        str(bad_row_no): "\n\n".join([HEADER, *[ROW] * (bad_row_no - 1), ",Toys"])
        for bad_row_no in (500, 501)
    }
    comparison_df = compare_quick_and_full_validation(
        parse_csv_bodies(spark, bodies, lines_per_block=64), rows=500
    )
    assert row_multiset(
        comparison_df, "first_bad_row", "quick_status", "missed"
    ) == Counter([(500, "failed", False), (501, "passed", True)])


@pytest.mark.parametrize(
    ("sql_type", "converted", "unconvertible"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1.0", "1e2", "\u0661", "1\r"],
        ),
        (
            MONEY,
            {
                "10.005": Decimal("10.01"),
                "-10.005": Decimal("-10.01"),
                "0." + "0" * 60 + "9": Decimal("0.00"),
            },
            ["12,50", "$19.99", ".5", "5.", "1" + "0" * 16],
        ),
        (
            "timestamp",
            {
                "2024-03-10 02:30:00": parse_utc("2024-03-10 02:30"),
                "2024-02-29T23:59:59.5Z": parse_utc("2024-02-29 23:59:59.5"),
            },
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-01-01 00:00:00+01:00",
            ],
        ),
    ],
)
def test_cast_text_is_strict(spark, sql_type, converted, unconvertible):
    cases = [*converted.items(), *((text, None) for text in unconvertible)]
    cases_df = create_small_df(spark, cases, f"text string, expected {sql_type}")
    assert (
        cases_df.filter(
            ~cast_text("text", sql_type).eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_unknown_dataset_raises(spark):
    with pytest.raises(ValueError, match="refunds"):
        get_dataset("refunds")
    with pytest.raises(SparkRuntimeException, match="No rules for refunds"):
        validate_files(
            parse_csv_bodies(spark, {"a": HEADER}).withColumn(
                "dataset", F.lit("refunds")
            )
        ).collect()


def test_validate_files_supports_custom_datasets(spark):
    custom_datasets = [
        Dataset(
            "stores",
            (("code", "string"), ("staff", "int")),
            not_null=("code",),
            optional=("staff",),
        )
    ]
    objects = make_landing_objects(
        spark,
        {
            1: {
                "stores/a.csv": "code\nx",
                "stores/b.csv": "code,staff\n,3",
                "orders/c.csv": "",
            }
        },
    )
    validation_df = validate_files(
        read_file_lines(filter_data_files(objects, custom_datasets)), custom_datasets
    )
    assert row_multiset(validation_df, "status", "null_violations") == Counter(
        [("passed", ()), ("failed", ("code",))]
    )
