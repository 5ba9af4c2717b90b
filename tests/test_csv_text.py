"""Tests for CSV record and field splitting against the standard library's csv module."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from routelake.functions.csv_text import (
    make_unique_column_names,
    parse_header,
    split_raw_fields,
    split_records,
    unquote,
)
from routelake.functions.names import table_name
from tests.brute_force import fields, split_csv_records
from tests.support import assert_rows, make_df


def test_split_records_matches_csv_module(spark):
    rng = random.Random(3)
    alphabets = ('a,"\r\né', "a,\n", "a,\r\n")
    texts = ["".join(rng.choices(rng.choice(alphabets), k=n % 40)) for n in range(3000)]
    texts.append('a,"' + '""\n' * 100_000 + '"\nb')
    actual_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", F.array_remove(split_records(F.col("text")), "")
    )
    assert_rows(actual_df, [(text, split_csv_records(text)) for text in texts])


def test_fields_round_trip_through_csv(spark):
    rng = random.Random(7)

    def generate_field():
        return "".join(rng.choices('ab ,"\r\n\\#$1é😀', k=rng.randrange(6)))

    rows = [[generate_field() for _ in range(rng.randint(1, 5))] for _ in range(2000)]
    rows.append(['"' * 100_001, "x" * 1_000_000 + ",", '",' * 50_000])
    csv_records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
        csv_records.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_fields = F.transform(split_raw_fields(F.col("record")), unquote)
    assert_rows(
        make_df(spark, "record string", csv_records).select(parsed_fields),
        [(row,) for row in rows],
    )


def test_duplicate_and_blank_header_names_are_made_unique(spark):
    headers_df = make_df(spark, "header string", [('\ufeffa,a,,b,"a",""',)])
    names_df = headers_df.select(
        make_unique_column_names(parse_header(F.col("header")))
    )
    assert names_df.first()[0] == ["a", "a.1", "Unnamed: 2", "b", "a.2", "Unnamed: 5"]


def test_table_names(spark):
    expected = [
        ("Flights(2).csv", "Flights2", "Flights2"),
        ("Air Ports.csv", "AirPorts", "AirPorts"),
        ("a_b.csv", "ab", "ab"),
        ("sales.2024.csv", "sales", "sales2024"),
        ("(é).csv", "", ""),
    ]
    name_col = F.col("name")
    files_df = make_df(spark, "name string", [row[:1] for row in expected])
    assert_rows(
        files_df.select(name_col, table_name(name_col), table_name(name_col, "stem")),
        expected,
    )
    with pytest.raises(ValueError, match="rule"):
        table_name(name_col, "last_dot")
