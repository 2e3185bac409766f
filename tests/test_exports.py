"""Tests for reading CSV exports. All lines are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import random
import shutil

import pytest

from orderlens.queries import jobs, live
from orderlens.schemas import ORDER_COLUMNS
from orderlens.session import temporary_settings
from orderlens.sources import exports
from tests.support import assert_same_rows, make_df, collect_tuples

RECORD = ",".join("abcdefghijklmno")
ARCHIVE_SCHEMA = "file_name string, line_no long, line_text string"


def parse_valid_rows(lines):
    return exports.classify_lines(lines).filter("verdict = 'good'").drop("verdict")


def bad_lines(lines):
    return exports.bad_lines(exports.classify_lines(lines).filter("verdict = 'bad'"))


def test_arbitrary_values_round_trip_through_csv_writer(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "'",
        "#",
        "a",
        "0",
        "é",
        "🌿",
        "NULL",
        "\\N",
        "\0",
    ]
    rows = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in ORDER_COLUMNS
        )
        for _ in range(2000)
    ]
    rows.append(('say "hi", ' * 20_000,) * 15)
    for name, quoting in (
        ("plain.csv", csv.QUOTE_MINIMAL),
        ("quoted.csv", csv.QUOTE_ALL),
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(rows)
        (tmp_path / name).write_bytes(buffer.getvalue().encode())

    lines = exports.read_lines(spark, tmp_path)
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(parse_valid_rows(lines).drop("file_name"), expected * 2)
    assert bad_lines(lines).isEmpty()


def test_quarantines_malformed_lines_without_affecting_adjacent_rows(spark, tmp_path):
    malformed = [
        RECORD[:-2],
        RECORD + ",p",
        '"' + RECORD,
        RECORD + '"',
        RECORD.replace("b", ' "b"'),
        RECORD.replace("b", '"b"x'),
        RECORD.replace(",", ";"),
        " ",
    ]
    content = [exports.BYTE_ORDER_MARK + exports.HEADER, "", exports.HEADER] * 2
    content += [line for bad_line in malformed for line in (bad_line, RECORD)]
    (tmp_path / "orders.csv").write_text("\n".join(content), encoding="utf-8")

    lines = exports.read_lines(spark, tmp_path)
    assert collect_tuples(bad_lines(lines)) == [
        ("orders.csv", line) for line in malformed
    ]
    assert collect_tuples(parse_valid_rows(lines)) == [
        ("orders.csv", *"abcdefghijklmno")
    ] * len(malformed)


def test_preserves_names_of_nested_and_compressed_files(spark, tmp_path):
    (tmp_path / "june").mkdir()
    (tmp_path / "june" / "a b+c 100%.csv").write_text(RECORD)
    (tmp_path / "july.csv.gz").write_bytes(gzip.compress(RECORD.encode()))
    expected = [("a b+c 100%.csv", RECORD), ("july.csv.gz", RECORD)]
    assert_same_rows(exports.read_lines(spark, tmp_path), expected)


def test_restores_archive_as_one_ordered_file_per_export(spark, tmp_path):
    names = ["orders.csv", "", "_März/1%+.csv"]
    rows = [
        (name, line_no, f" line {line_no} ") for line_no in (3, 1, 2) for name in names
    ]
    archive_df = make_df(spark, ARCHIVE_SCHEMA, rows)
    exports.write_lines(archive_df, tmp_path / "out")

    files = list((tmp_path / "out").glob("export=*/part-*"))
    assert [path.read_text() for path in files] == [
        " line 1 \n line 2 \n line 3 \n"
    ] * 3
    assert_same_rows(
        exports.read_lines(spark, tmp_path / "out"), archive_df.drop("line_no")
    )


def test_restore_preserves_bom_on_non_header_first_line(spark, tmp_path):
    line = exports.BYTE_ORDER_MARK + exports.HEADER.replace(",", ";")
    archive_df = make_df(spark, ARCHIVE_SCHEMA, [("a.csv", 1, line)])
    exports.write_lines(archive_df, tmp_path / "out")
    assert collect_tuples(exports.read_lines(spark, tmp_path / "out")) == [
        ("a.csv", line)
    ]


def test_export_split_across_part_files_round_trips(spark, tmp_path):
    prefixes = [exports.BYTE_ORDER_MARK, exports.BYTE_ORDER_MARK * 2, "\N{WORD JOINER}"]
    rows = [
        ("a.csv", line_no, f"{prefixes[line_no % 3]}line {line_no}")
        for line_no in range(1, 3001)
    ]
    archive_df = make_df(spark, ARCHIVE_SCHEMA, rows).repartition(8)
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        exports.write_lines(archive_df, tmp_path / "out")
    assert len(list((tmp_path / "out").glob("export=*/part-*"))) > 3
    assert_same_rows(
        exports.read_lines(spark, tmp_path / "out"), archive_df.drop("line_no")
    )


@pytest.fixture
def long_names(spark, awkward_dir, tmp_path):
    """Return three file names too long to escape as directories, and a dataset with one row each."""
    names = ["выгрузка_заказов_за_февраль_2025.csv", "é" * 123 + ".csv", "%" * 3000]
    lines = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [(name, 1, f"{n}{RECORD}") for n, name in enumerate(names)],
    )
    lines.write.parquet(str(tmp_path / "export_lines.parquet"))
    for lookup in ("city_rules", "city_zip_mapping"):
        shutil.copy(f"{awkward_dir}/{lookup}.parquet", tmp_path)
    return names, str(tmp_path)


def test_batch_and_streaming_imports_support_long_file_names(spark, long_names):
    names, data_dir = long_names
    assert jobs.import_order_files(spark, data_dir).count() == 3
    assert collect_tuples(
        jobs.files_to_dashboard(spark, data_dir).filter("panel = 'kpi'"), "orders"
    ) == [(3,)]
    assert_same_rows(
        live.stream_import_files(spark, data_dir).select("file_name"), [*zip(names)]
    )
