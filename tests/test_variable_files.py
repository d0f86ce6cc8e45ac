"""Test multi-block CSV parsing against Python's csv reader. All malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
    substring_index,
    transform,
)

from cohortloom.plans.variables.loading import ingest_variable_files
from cohortloom.sources.lines import scan_text
from cohortloom.sources.manifests import read_first_lines
from cohortloom.sources.own_headers import load_extracts_with_inferred_schema
from cohortloom.sources.quoted import (
    field_text,
    merge_lines_within_blocks,
    read_records,
    split_fields,
)
from cohortloom.sources.study import StudyData
from cohortloom.sources.variable_files import read_variable_files
from tests.builders import write_files
from tests.compare import assert_rows_equal, collect_sorted_rows

HEADER = "EMPI,Dt_yr,Dt_diff,ResultVal,Remark"


@pytest.fixture
def in_blocks_of(configure):
    return lambda size: configure(
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.fixture
def in_batches_of(configure):
    return lambda size: configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": size}
    )


def reference_records(lines: list[str], max_lines: int) -> list[str]:
    """Group lines into records with csv.reader. Unterminated records or those over max_lines stay as separate lines."""
    reader = csv.reader([*(f"{line}\n" for line in lines), "beyond the end"])
    start = 0
    records = []
    for _ in reader:
        span = lines[start : reader.line_num]
        start = reader.line_num
        records += (
            ["\n".join(span)]
            if len(span) <= max_lines and start <= len(lines)
            else span
        )
    return records


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_parsing_matches_csv_reader_across_block_boundaries(
    spark, tmp_path, in_blocks_of, in_batches_of, batch_rows
):
    in_blocks_of("200")
    in_batches_of(batch_rows)
    rng, well_formed = random.Random(1), io.StringIO()
    fields = ["".join(rng.choices('ab é,"\n', k=rng.randint(0, 6))) for _ in range(900)]
    csv.writer(well_formed).writerows(
        [*zip(*[iter(fields)] * 3), ("over", "many blocks\r\n" * 100, "")]
    )
    files = {
        "well formed": well_formed.getvalue(),
        "plain": 'a,"b,c"\n5" needle,\n' * 20,
    }
    files |= {
        f"noise {i}": "".join(rng.choices('a,,""\n', k=1500)) + 'a"\n' for i in range(3)
    }
    write_files(tmp_path, files)

    records = read_records(spark, [str(tmp_path / name) for name in files]).filter(
        "record != ''"
    )
    actual = records.select(
        substring_index("file_path", "/", -1),
        transform(split_fields("record"), field_text),
    )
    expected = [
        (name, row)
        for name, text in files.items()
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    assert_rows_equal(
        [(name, [field or "" for field in row]) for name, row in actual.collect()],
        expected,
    )


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    lines = ['1,"a', "b", 'c"', '2,"slip', "3", "4", '5,x"', '6,"never closed', "7"]
    write_files(tmp_path, {"file": "\n".join(lines)})
    records = read_records(spark, [str(tmp_path / "file")], max_lines=3)
    assert_rows_equal(
        records.select("record"), [("\n".join(lines[:3]),), *zip(lines[3:])]
    )
    assert collect_sorted_rows(
        records.filter(split_fields("record").isNull()), "record"
    ) == [(lines[3],), (lines[7],)]


@pytest.mark.parametrize("max_lines", [1, 4])
def test_max_lines_is_enforced_across_blocks_and_batches(
    spark, tmp_path, in_blocks_of, in_batches_of, max_lines
):
    in_blocks_of("700")
    in_batches_of("11")
    rng = random.Random(2)
    templates = ["{}", '{},"a', '{}",b', '{},"a",b', '{}""', '"{}', '",{},"']
    samples = (
        rng.choices(templates, [unquoted_weight, 1, 1, 1, 1, 1, 1], k=600)
        for unquoted_weight in (2, 8, 30)
    )
    files = {
        f"file{i}": [template.format(j) for j, template in enumerate(sample)]
        for i, sample in enumerate(samples)
    }
    write_files(tmp_path, {name: "\n".join(lines) for name, lines in files.items()})

    records = read_records(spark, [str(tmp_path / name) for name in files], max_lines)
    expected = [
        (name, record)
        for name, lines in files.items()
        for record in reference_records(lines, max_lines)
    ]
    assert_rows_equal(
        records.select(substring_index("file_path", "/", -1), "record"), expected
    )


@pytest.mark.parametrize("broken_every", [1, 50, 200_000])
def test_shuffled_lines_are_bounded_for_any_multiline_record_frequency(
    spark, tmp_path, in_blocks_of, broken_every
):
    in_blocks_of("400k")
    records = [
        f"{i},2003" if i % broken_every else f'{i},"a,\nb"' for i in range(200_000)
    ]
    write_files(tmp_path, {"file": "\n".join(records)})
    merged = merge_lines_within_blocks(
        scan_text(spark, [str(tmp_path / "file")]), max_lines=100
    )
    n_blocks, n_unmerged = merged.agg(
        count_distinct("block"), count("position")
    ).first()
    assert n_blocks >= 6 and n_unmerged <= 100 * n_blocks


@pytest.mark.parametrize("remark", ['"a, b"', '"a,\nb"'])
def test_large_file_is_read_in_parallel(spark, tmp_path, in_blocks_of, plan_of, remark):
    in_blocks_of("100k")
    records = "".join(
        f"{i},2003,1,5,{'' if i % 50 else remark}\n" for i in range(100_000)
    )
    write_files(tmp_path, {"Gluc_a.csv": f"{HEADER}\n{records}"})
    df = read_variable_files(spark, [str(tmp_path / "Gluc_a.csv")]).records
    counts = df.groupBy(spark_partition_id()).agg(
        count("dt_yr"), count_if(col("remark") == remark[1:-1])
    )
    _, row_counts, remark_counts = zip(*counts.collect())
    assert (sum(row_counts), sum(remark_counts)) == (100_000, 2000) and max(
        row_counts
    ) < 15_000
    assert "\n" in remark or "hashpartitioning" not in plan_of(df)


def test_bytes_read_for_header_do_not_grow_with_file_size(spark, tmp_path, bytes_read):
    def measure_bytes_read(n_lines: int) -> int:
        write_files(
            tmp_path,
            {
                f"{n_lines}.txt": "EMPI|Code\n" + "1|x\n" * n_lines,
                "list": f"{n_lines}.txt",
            },
        )
        return bytes_read(
            lambda: load_extracts_with_inferred_schema(
                spark, {"Prc": [f"{tmp_path}/list"]}, str(tmp_path)
            ).table("Prc")
        )

    assert measure_bytes_read(2_000_000) < 1.1 * measure_bytes_read(100_000) < 400_000


def test_read_first_lines_handles_edge_cases(spark, tmp_path):
    write_files(
        tmp_path,
        {"marked": "\ufeffé,b \r\nc", "blank": "\nc", "empty": "", "folder/file": "a"},
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"a\nb\n"))
    paths = [
        f"{tmp_path}/{name}"
        for name in ("marked", "blank", "packed.gz", "empty", "folder", "gone")
    ]
    assert list(read_first_lines(spark, paths)) == list(zip(paths, ["é,b", "", "a"]))


def test_ingest_preserves_valid_values_and_reports_rejected_input(spark, tmp_path):
    padded_header = HEADER.replace(",", ", ")
    files = {
        "in/Gluc_a.csv": f'{padded_header}\n007,1999,-.5,,"not done,\nsee ""chart"""\n8,x,1,2,\n',
        "in/Pulse.csv": "ResultVal,Dt_diff,Dt_yr,EMPI\r\n"
        + "1e2,,2003, 9\r\n" * 2
        + "NaN,1,2003,9\r\n1,2003\r\n",
        "in/Sleep_a.csv": "EMPI,ResultVal\n1,7\n",
    }
    write_files(
        tmp_path,
        {
            **files,
            "list": "\n".join([*files, "in/Pulse.csv", "in/gone.csv"]),
            "nothing": "",
        },
    )
    empty_result = ingest_variable_files(
        spark, [f"{tmp_path}/nothing"], f"{tmp_path}/out"
    )
    assert (
        empty_result.report["n_rows"]
        == StudyData(spark, f"{tmp_path}/out")["variable_rows"].count()
        == 0
    )
    result = ingest_variable_files(
        spark, [f"{tmp_path}/list"], f"{tmp_path}/out", str(tmp_path)
    )

    expected = [
        ("in/Gluc_a.csv", "Gluc", "007", 1999, -0.5, None, 'not done,\nsee "chart"')
    ]
    expected += [("in/Pulse.csv", "Pulse.csv", " 9", 2003, None, 100.0, None)] * 2
    assert (
        collect_sorted_rows(result.table)
        == collect_sorted_rows(StudyData(spark, f"{tmp_path}/out")["variable_rows"])
        == expected
    )
    counts = {
        "loaded_files": 2,
        "rejected_files": 1,
        "missing_files": 1,
        "ragged_records": 1,
        "unreadable_records": 2,
    }
    assert result.report == {**counts, "n_rows": 3}
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/out/variable_rows_quarantine", header=True)
    ) == [
        ("in/Gluc_a.csv", "unreadable", "8,x,1,2,"),
        ("in/Pulse.csv", "ragged", "1,2003"),
        ("in/Pulse.csv", "unreadable", "NaN,1,2003,9"),
    ]
    statuses = spark.read.csv(
        f"{tmp_path}/out/variable_rows_files", header=True
    ).filter("status != 'loaded'")
    assert collect_sorted_rows(statuses, "status", "lacking") == [
        ("missing", None),
        ("rejected", "dt_yr, dt_diff"),
    ]
