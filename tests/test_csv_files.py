"""Tests for CSV reading and writing, checked against Python's csv module and pandas."""

import codecs
import csv
import io
import random
from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_date, transform

from starsift import schemas
from starsift.jobs.analyse import export_analysed, import_csv_files, scan_clean_reviews
from starsift.sources import csv_files, csv_syntax
from starsift.sources.tables import read_landed
from tests.building import make_df, labelled
from tests.comparing import assert_rows_equal

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    '\\"',
    " padded\t",
    "😀",
    "#1",
    "none",
]
EDGE_CASE_TEXTS += ["long " * 10_000]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\n\r\t#😀', max_size=4), min_size=1, max_size=6),
        min_size=50,
        max_size=80,
    )
)
def test_parses_records_written_by_python_csv_writer(spark, field_lists):
    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records_df = make_df(
        spark,
        [(n, "f", to_csv_record(fields)) for n, fields in enumerate(field_lists)],
        schemas.CSV_RECORDS,
    )
    parsed_df = csv_files.select_parsed_reviews(
        csv_files.parse_records(records_df)
    ).drop("rating", "date")
    expected = [
        (n, *(fields[i] or None for i in (0, 3, 4)))
        for n, fields in enumerate(field_lists)
        if len(fields) == 5
    ]
    assert_rows_equal(parsed_df, expected)


@pytest.fixture(params=["a task per file", "files in pieces"])
def either_way_of_reading(request, configure):
    if request.param == "files in pieces":
        configure("spark.sql.files.maxPartitionBytes", 40)
        configure("spark.sql.files.maxPartitionNum", 8)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("either_way_of_reading")
def test_reads_files_in_name_order_and_rejects_malformed_records(spark, tmp_path):
    # Synthetic files, with two deliberately malformed records. The larger file sorts last by name.
    input_dir = tmp_path / "clean files"
    input_dir.mkdir()
    header = "review,rating,date,bank,source"
    (input_dir / "a.csv").write_text(
        f'{header}\r\n"one, ""two""",4.0,2025-3-7,A,S\r\nN/A,five,soon,,S\r\n',
        "utf-8-sig",
    )
    valid_records = "".join(f"text {n},5,2025-01-01,B,S\n" for n in range(50))
    (input_dir / "b.csv").write_text(
        f'{header}\nshort,1,x\n" two\nlines\\",1,,B,S\n{header}\n1,2,3,4,5,6\n{valid_records}'
    )

    result = scan_clean_reviews(spark, str(input_dir), str(tmp_path / "out"))

    assert result.rows.orderBy("record_seq").drop("record_seq").collect() == [
        ('one, "two"', 4, date(2025, 3, 7), "A", "S"),
        (None, None, None, None, "S"),
        (" two\nlines\\", 1, None, "B", "S"),
        *((f"text {n}", 5, date(2025, 1, 1), "B", "S") for n in range(50)),
    ]
    assert_rows_equal(
        result.reports["rejected_records"].select("record_text"),
        [("short,1,x",), ("1,2,3,4,5,6",)],
    )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.read_clean_records(spark, str(tmp_path / "absent.csv"))


def test_exported_files_have_bom_and_round_trip_through_pandas(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        labelled(n, review=text, sentiment_score=-0.0001)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]

    exported_df = export_analysed(
        make_df(spark, rows[::-1], schemas.LABELLED_REVIEWS), str(tmp_path / "out")
    )

    assert_rows_equal(exported_df, rows)
    files = sorted((tmp_path / "out").glob("*.csv"))
    assert len(files) > 1
    assert all(
        file.read_bytes().startswith(codecs.BOM_UTF8 + b"review_id,") for file in files
    )
    assert (
        list(
            pd.concat(pd.read_csv(file, encoding="utf-8-sig") for file in files)[
                "review"
            ]
        )
        == EDGE_CASE_TEXTS
    )


@pytest.mark.usefixtures("either_way_of_reading")
def test_reads_analysed_csv_written_by_pandas(spark, tmp_path):
    multiline_reviews = ["a\nb", '\n\n"quoted"\n', 'one " quote\n' * 21]
    rows = [
        labelled(n, review=text, review_date="2025-03-07")
        for n, text in enumerate(multiline_reviews)
    ]
    rows += [labelled(9, rating=None, sentiment_score=0.25)]
    pd.DataFrame(rows, columns=schemas.ANALYSED_COLUMNS).to_csv(
        tmp_path / "a.csv", index=False, encoding="utf-8-sig"
    )
    assert_rows_equal(csv_files.read_analysed(spark, str(tmp_path / "a.csv")), rows)


@pytest.mark.usefixtures("either_way_of_reading")
def test_reads_all_rows_from_edge_case_files_at_any_split_size(spark, tmp_path):
    def format_records(*reviews: str, end: str = "\n") -> str:
        return "".join(f"{review},5,2025-01-01,B,S{end}" for review in reviews)

    header = "review,rating,date,bank,source"
    stray_quote_review = 'my 5" screen'
    plain_reviews = [f"text {n}" for n in range(30)]
    contents = {
        "stray quotes": f"{header}\n{format_records(stray_quote_review, *plain_reviews, stray_quote_review)}",
        "no header": format_records("first", "second"),
        "old line ends": header
        + "\r"
        + format_records("one", '"two\rlines"', end="\r"),
        "non-character": header + "\n" + format_records("a\uffffb"),
        "other order": "\nbank,note,review,rating,date,source\nB,x,moved,5,2025-01-01,S",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    expected = [
        stray_quote_review,
        stray_quote_review,
        *plain_reviews,
        "first",
        "second",
        "one",
        "two\rlines",
        "a\uffffb",
        "moved",
    ]
    parsed_df = csv_files.select_parsed_reviews(
        csv_files.read_clean_records(spark, str(tmp_path))
    )
    assert_rows_equal(
        parsed_df.drop("record_seq"),
        [(review, 5, date(2025, 1, 1), "B", "S") for review in expected],
    )


def test_parsing_random_quotes_and_line_endings_matches_python_csv_reader(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 64)
    configure("spark.sql.files.maxPartitionNum", 4)
    monkeypatch.setattr(csv_syntax, "_LARGE_FILE_BYTES", 0)
    contents = [
        "".join(random.Random(0).choices(alphabet, k=3_000)) + 'a"a'
        for alphabet in ('aa,,""\n\r', 'aa,,""\r')
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index} odd.csv").write_bytes(content.encode())

    records_df = csv_syntax.read_records(spark, str(tmp_path))

    raw_fields = csv_syntax.split_fields(col("record_text"))
    fields_df = records_df.select(
        "record_seq", transform(raw_fields, csv_syntax.unquote)
    )
    expected = [
        row
        for content in contents
        for row in csv.reader(io.StringIO(content, newline=""))
        if row
    ]
    assert [values for _, values in sorted(fields_df.collect())] == expected


def test_quote_left_open_past_line_limit_does_not_merge_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_syntax, "MAX_RECORD_LINES", 3)
    lines = ['"opened', "a", "b", 'closed"', '"never closed', "c"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert_rows_equal(
        csv_syntax.read_records(spark, str(tmp_path)).select("record_text"), zip(lines)
    )


@pytest.mark.usefixtures("either_way_of_reading")
def test_flags_first_record_of_each_file_regardless_of_line_count(
    spark, tmp_path, monkeypatch
):
    # Synthetic files. In the last two, the first quoted field exceeds the line limit or is never closed.
    monkeypatch.setattr(csv_syntax, "MAX_RECORD_LINES", 3)
    contents = [
        '\n\n"a\n\nb",c\n"d\ne"\n',
        "\r\n\n",
        "",
        'f\n"g\nh"\nf\n\nf',
        '"i\nj\nk\nl"\n',
        '"m\nn\n',
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())

    records_df = csv_syntax.read_records(spark, str(tmp_path)).select(
        "record_seq", "record_text", "opens_file"
    )

    first_records = [(3, '"a\n\nb",c'), (10, "f"), (16, '"i'), (20, '"m')]
    other_records = [
        (6, '"d\ne"'),
        (11, '"g\nh"'),
        (13, "f"),
        (15, "f"),
        (17, "j"),
        (18, "k"),
        (19, 'l"'),
        (21, "n"),
    ]
    assert_rows_equal(
        records_df,
        [
            (*record, record in first_records)
            for record in first_records + other_records
        ],
    )


def test_import_rejects_short_records_and_raises_on_missing_header_column(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "source,bank,date,rating,review,review_id\n,A,,5,text 7,7\ntoo,few\n"
    )
    result = import_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows_equal(result.rows, [labelled(7)])
    assert_rows_equal(
        result.reports["rejected_records"].select("record_text"), [("too,few",)]
    )

    (tmp_path / "in" / "b.csv").write_text("review,Rating,date,bank,source\n")
    with pytest.raises(ValueError, match="b.csv lacks these columns: rating"):
        import_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()


def test_parquet_read_accepts_date_column_alias_and_raises_on_missing_column(
    spark, tmp_path
):
    rows = [labelled(1, review_date="2025-03-07")]
    path = str(tmp_path / "analysed")
    reviews_df = make_df(spark, rows, schemas.LABELLED_REVIEWS).withColumn(
        "date", to_date("review_date")
    )
    reviews_df.drop("review_date").write.parquet(path)
    assert_rows_equal(csv_files.read_analysed(spark, path), rows)
    with pytest.raises(ValueError, match="ingest_seq"):
        read_landed(spark, path)
