"""Tests for discovering and reading CSV files in a landing folder."""

import random

import pytest
from routelake.settings import defaults
from routelake.sources import landing
from tests.brute_force import split_csv_records
from tests.support import assert_rows


def test_discovery_includes_unusual_names_and_empty_files(spark, tmp_path):
    expected_files = {
        "a.csv": "x\n",
        "_b [1].csv": "é\n",
        ".hidden.csv": "x",
        "Zürich.csv": "",
    }
    (tmp_path / "sub.csv").mkdir()
    for name, text in {
        **expected_files,
        "c.CSV": "",
        "d.csv.bak": "",
        "sub.csv/e.csv": "",
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    files_df = landing.discover_csvs(spark, f"file:{tmp_path}").select(
        "file_name", "size_bytes"
    )
    assert_rows(
        files_df, [(name, len(text.encode())) for name, text in expected_files.items()]
    )


@pytest.mark.parametrize("split_bytes", [64, 1 << 27])
def test_records_match_sequential_read(spark, tmp_path, split_bytes):
    # Deliberately malformed synthetic CSV, with arbitrarily placed quotes and long quoted fields.
    rng = random.Random(split_bytes)
    tokens = [
        "a",
        "é",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\r\n",
        "\r",
        '"\n',
        "long " * 20,
    ]
    contents = {
        f"{n}.csv": "h\n" + "".join(rng.choices(tokens, k=150)) for n in range(8)
    }
    contents["mark.csv"] = '\ufeff"h\n\nh",i\r\n1,2'
    contents["blank lines first.csv"] = "\n" * 70 + "h\n1\n"
    contents["empty.csv"] = ""
    contents |= {
        f"unclosed {len(end)}.csv": f'h\n"a\n\nb{end}' for end in ("", "\n", "\r\n")
    }
    contents["returns.csv"] = 'h\r"a\r\rb",1\r\r2\r"c\r'
    contents["_hidden.csv"] = contents["a+b 100% [é].csv"] = (
        '\ufeffh,i\r\n"1,""",5" disk\r\n\r\n' * 20
    )
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())

    with defaults(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        csv = landing.read_landing_folder(spark, str(tmp_path))

    rows = csv.records.orderBy("record_id").collect()
    assert csv.files.count() == len(contents)
    assert len({(row.file_id, row.record_id) for row in rows}) == len(rows)
    for file in csv.files.collect():
        expected = split_csv_records(
            contents[file.file_name].removeprefix("\ufeff")
        ) or [None]
        assert [
            file.header,
            *(row.record for row in rows if row.file_id == file.file_id),
        ] == expected


def test_csv_with_single_line_records_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(10_000))
    )
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        csv = landing.read_landing_folder(spark, str(tmp_path))
    assert sum("file_id=1" in file for file in csv.records.inputFiles()) > 4


def test_invalid_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b"city\nZ\xfcrich\n")
    csv = landing.read_landing_folder(spark, str(tmp_path))
    assert_rows(csv.records.select("record"), [("Z\ufffdrich",)])


def test_empty_folder_returns_no_files_or_records(spark, tmp_path):
    csv = landing.read_landing_folder(spark, str(tmp_path))
    assert csv.files.isEmpty() and csv.records.isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_with_multiline_records_is_split_across_tasks(spark, tmp_path, line_end):
    # Some quoted values look like records, and one spans several input splits.
    remarks = ["", line_end, f'a{line_end}7,""b""{line_end}{line_end},', '"",""']
    records = [f'{n},"{remarks[n % 4]}"' for n in range(8000)]
    records[4000] = '4000,"' + f"long{line_end}" * 6000 + '"'
    (tmp_path / "a.csv").write_bytes(line_end.join(["n,remark", *records]).encode())
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        csv = landing.read_landing_folder(spark, str(tmp_path))
    assert sum("file_id=1" in file for file in csv.records.inputFiles()) > 10
    assert [row.record for row in csv.records.orderBy("record_id").collect()] == records
