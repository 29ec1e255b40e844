"""Test CSV readers and jobs against files on disk."""

import gzip
from io import StringIO

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring_index

from sightmill.plans.revenue import run_revenue_job
from sightmill.queries.files import inferred_revenue_rows
from sightmill.session import settings
from sightmill.sources.csv_files import read_with_inferred_schema, read_lines
from sightmill.sources.events import read_device_files
from sightmill.sources.staging import read_staging
from sightmill.sources.tables import read_used_cars
from tests.support import assert_same_rows, collect_tuples


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["x" * (i % 17) for i in range(3000)] + ["last"]
    (tmp_path / "a b+c%.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = read_lines(spark, str(tmp_path)).withColumn(
            "file_path", substring_index("file_path", "/", -1)
        )
        expected = [("a b+c%.csv", *line) for line in enumerate(lines, 1)]
        assert_same_rows(
            actual,
            [*expected, ("packed.csv.gz", 1, "one"), ("packed.csv.gz", 2, "two")],
        )


def test_staging_resolves_columns_by_name_and_ignores_subdirectories(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\ufeffdetection_id,x_min,x_max\na_0,1,10.0\nb_0,1,2,3\n"
    )
    (tmp_path / "b.bak").write_text("x_max,other,detection_id\n7,?,c_0\n")
    for subdir in ("old", "day=1"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "c.csv").write_text("detection_id\nnested_0\n")

    staged, malformed = read_staging(spark, str(tmp_path))

    expected = [("a_0", 1, 10, 2), ("c_0", None, 7, 2)]
    assert_same_rows(
        staged.select("detection_id", "x_min", "x_max", "line_no"), expected
    )
    assert collect_tuples(malformed) == [(f"file:{tmp_path}/a.csv", 3, "b_0,1,2,3")]


def test_device_files_are_conformed_to_event_schema(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        " zonainteres,nombreimagencapturada\nHIGH,shots\\a.jpg\n"
    )
    events = read_device_files(spark, str(tmp_path)).rows.drop("file_path")
    assert collect_tuples(events) == [(None, None, "shots/a.jpg", None, "HIGH", None)]


def test_rows_are_read_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user id,v1.5,line_no,empty\n1,2,007,\n2,nan,x,\n")
    (tmp_path / "b.csv").write_text("user id,v1.5\n,2.5\n")
    lines = read_lines(spark, str(tmp_path))

    single_file_df = read_with_inferred_schema(lines, f"file:{tmp_path}/a.csv")
    assert single_file_df.dtypes == [
        ("user id", "bigint"),
        ("v1.5", "bigint"),
        ("line_no", "string"),
        ("empty", "string"),
    ]
    assert_same_rows(single_file_df, [(1, 2, "007", None), (2, None, "x", None)])
    assert read_with_inferred_schema(lines).dtypes[:2] == [
        ("user id", "bigint"),
        ("v1.5", "double"),
    ]


def test_inferred_revenue_rows_match_pandas_read_csv(spark, sample_dir):
    lines = pd.read_parquet(f"{sample_dir}/csv_lines.parquet").query(
        "folder == 'revenue' and line_no > 1"
    )
    buffer = StringIO("\n".join(["ventas,region,revenue", *lines.line_text]))
    expected = pd.read_csv(
        buffer,
        dtype_backend="pyarrow",
        keep_default_na=False,
        na_values=[""],
        on_bad_lines="skip",
    )
    assert_same_rows(
        inferred_revenue_rows(spark, sample_dir), pa.Table.from_pandas(expected)
    )


def test_revenue_job_overwrites_output_with_single_parquet_file(spark, tmp_path):
    sales_path = tmp_path / "sales.txt"
    output_path = tmp_path / "output"
    sales_path.write_text(
        "ventas,region,revenue\n10,Sur,2500\n15,Norte,3800\n1,Sur,-5\n"
    )
    for _ in range(2):
        assert_same_rows(
            run_revenue_job(spark, str(sales_path), str(output_path)),
            [("Sur", 2500.0), ("Norte", 3800.0)],
        )
        assert len(list(output_path.glob("*.parquet"))) == 1
    assert len(list(tmp_path.glob("output_versions/replaced-*/*.parquet"))) == 1


def test_revenue_job_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("revenue,region,ventas\n2500,Sur,10,more\n")
    (tmp_path / "b.csv").write_text("units,area,income\n1,Sur,500\n")
    (tmp_path / "c.csv").write_text("ventas,revenue\n1,7\n")
    assert_same_rows(
        run_revenue_job(spark, str(tmp_path), str(tmp_path / "output")),
        [("Sur", 1500.0), (None, 7.0)],
    )


def test_revenue_job_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "sales.txt").write_text("ventas,region,revenue\n")
    for output_path in (tmp_path, tmp_path / "sales.txt"):
        with pytest.raises(FileExistsError):
            run_revenue_job(spark, str(tmp_path), str(output_path))


def test_used_cars_reader_resolves_columns_by_position_with_quoting_disabled(
    spark, tmp_path
):
    expected_by_line = {
        '2017,"Tilcara, 4x4",14400,verde,auto,more': (
            2017,
            '"Tilcara',
            None,
            14400,
            "verde",
            "auto",
        ),
        "+2020, Zorzal ,\\N,99999999999,,\\N": (
            2020,
            " Zorzal ",
            None,
            None,
            None,
            None,
        ),
        "#20, ,1.0, 7,Ñ\\": (None, " ", None, None, "Ñ\\", None),
        '-5,""': (-5, '""', None, None, None, None),
        "٣,\x00a,１２,5": (None, "\x00a", None, 5, None, None),
        "   ": (None,) * 6,
        ",": (None,) * 6,
    }
    text = "\n\n".join(expected_by_line)
    (tmp_path / "cars.txt").write_text(text)
    assert_same_rows(read_used_cars(spark, str(tmp_path)), expected_by_line.values())
    assert [path.read_text() for path in tmp_path.iterdir()] == [text]
