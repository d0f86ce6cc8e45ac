"""Tests for reading and writing files on disk. The malformed files are synthetic."""

import csv
import datetime as dt
import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortloom import workspace
from cohortloom.errors import InputError
from cohortloom.layouts import DIAGNOSES, MEDICATIONS
from cohortloom.operators.concepts import Concepts
from cohortloom.plans.ingest.loading import ingest_extract
from cohortloom.plans.variables.export import export_variable_files
from cohortloom.plans.variables.summaries import baseline_years, select_study_rows
from cohortloom.plans.vocabulary.items import export_folder_items, export_item_list
from cohortloom.sources import delimited, sinks
from cohortloom.sources.lines import read_lines, read_list
from cohortloom.sources.specs import MatchSpec, find_specs, load_specs
from cohortloom.sources.study import StudyData
from cohortloom.sources.variable_files import read_listed_variables, read_variable_files
from tests.builders import CONCEPTS, table, write_files
from tests.compare import lines_of, collect_sorted_rows

MEDICATIONS_HEADER = MEDICATIONS.header


def test_ingest_rejects_invalid_files_and_quarantines_malformed_lines(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a [1] 50%+.txt": f'{MEDICATIONS_HEADER}\r\n007|1/2/2003|"Half tablet||Out\r\n\r\n{MEDICATIONS_HEADER}\n2||EMPIRIC cover| x |\n',
            "in/twice.txt": f"\ufeff{MEDICATIONS_HEADER}\n3|||| \nshort|line\nshort|line\n4|a|long|line|with|more",
            "in/swapped.txt": f"EMPI|Medication|Medication_Date|Clinic|Inpatient_Outpatient\n{MEDICATIONS_HEADER}\n5|a|b|c|d\n",
            "in/unlisted.txt": f"{MEDICATIONS_HEADER}\n6||||\n",
            "first": "in/a [1] 50%+.txt \n\nin/twice.txt\nin/gone.txt\n",
            "second": f"{tmp_path}/in/twice.txt\r\nin/swapped.txt",
        },
    )
    manifests = [str(tmp_path / "first"), str(tmp_path / "second")]
    output_dir = tmp_path / "out"
    ingest_extract(spark, MEDICATIONS, manifests[1:], str(output_dir), str(tmp_path))
    result = ingest_extract(
        spark, MEDICATIONS, manifests, str(output_dir), str(tmp_path)
    )

    assert collect_sorted_rows(StudyData(spark, str(output_dir))["medications"]) == [
        ("007", "1/2/2003", '"Half tablet', None, "Out"),
        ("2", None, "EMPIRIC cover", " x ", None),
        *[("3", None, None, None, None)] * 2,
    ]
    load_counts = {
        "loaded_files": 2,
        "rejected_files": 1,
        "missing_files": 1,
        "ragged_lines": 3,
    }
    assert result.report == {
        **load_counts,
        "n_rows": 4,
        "n_subjects": 3,
        "multiple_per_subject": True,
    }
    quarantine_df = spark.read.csv(
        str(output_dir / "medications_quarantine"), header=True
    )
    source_uri = f"file:{tmp_path}/in/twice.txt"
    assert collect_sorted_rows(quarantine_df) == [
        (source_uri, "2", "short|line", "2"),
        (source_uri, "6", "4|a|long|line|with|more", "1"),
    ]


def test_rejected_file_line_counts_are_aggregated_by_kind(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "wider": f"{MEDICATIONS_HEADER}|Site\n"
            + "".join(f"{i}|||||north\n" for i in range(50_000))
        },
    )
    counts_df = delimited.count_lines_by_kind(
        read_lines(spark, [str(tmp_path / "wider")]), [MEDICATIONS]
    )
    assert collect_sorted_rows(counts_df, "kind", "line_text", "n_lines") == [
        ("data", None, 50_000),
        ("header", None, 1),
    ]


def test_header_check_and_row_order_are_preserved_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    body = "".join(f"{MEDICATIONS_HEADER}\n{i}||||\n" for i in range(200))
    write_files(
        tmp_path,
        {"good": body, "bad": f"a note\n{body}", "list": "packed.gz\nbad\ngood"},
    )
    (tmp_path / "packed.gz").write_bytes(
        gzip.compress(f"{MEDICATIONS_HEADER}\nfirst||||\n".encode())
    )
    df = delimited.read_extract(
        spark, MEDICATIONS, [str(tmp_path / "list")], str(tmp_path)
    )
    assert [row.empi for row in df.orderBy("row_order").collect()] == [
        "first",
        *map(str, range(200)),
    ]


def test_header_mismatch_raises_unless_layout_is_inferred(spark, tmp_path):
    write_files(
        tmp_path,
        {"wide": "EMPI|Site|Date|Name\n1|north|1/2/2003|Cough\n", "list": "gone\nwide"},
    )
    manifest_args = [str(tmp_path / "list")], str(tmp_path)
    with pytest.raises(InputError, match="no listed file starts with"):
        delimited.read_extract(spark, DIAGNOSES, *manifest_args)
    layout = delimited.infer_layout_from_header(
        spark, DIAGNOSES, *manifest_args, renames={"Name": "diagnosis_name"}
    )
    row = delimited.load_manifests(spark, layout, *manifest_args).rows.first()
    assert row.asDict() == {
        "empi": "1",
        "site": "north",
        "diagnosis_date": "1/2/2003",
        "diagnosis_name": "Cough",
    }


@pytest.mark.parametrize("listed", ["", "gone\n"])
def test_manifest_without_existing_files_loads_no_rows(spark, tmp_path, listed):
    write_files(tmp_path, {"list": listed})
    result = delimited.load_manifests(
        spark, MEDICATIONS, [str(tmp_path / "list")], str(tmp_path)
    )
    assert result.rows.isEmpty() and result.summary()["missing_files"] == len(
        listed.split()
    )
    with pytest.raises(InputError, match="does not exist"):
        delimited.load_manifests(spark, MEDICATIONS, [str(tmp_path / "no list")])


def test_directory_in_manifest_does_not_duplicate_rows(spark, tmp_path):
    write_files(
        tmp_path,
        {"Med/a.txt": f"{MEDICATIONS_HEADER}\n1||||\n", "list": "Med\nMed/a.txt\n"},
    )
    result = delimited.load_manifests(
        spark, MEDICATIONS, [str(tmp_path / "list")], str(tmp_path)
    )
    assert result.rows.count() == 1 and result.summary()["missing_files"] == 1


def test_file_discovery_matches_nested_files_by_relative_path(spark, tmp_path):
    root = tmp_path / "Medical"
    files = {
        "a/Med_1.txt": f"{MEDICATIONS_HEADER}\n1||Aspirin||\n2||aspirin ||\n3||||\n4|ragged|Niacin\n",
        "b/Med/rest.txt": f"{MEDICATIONS_HEADER}\n1||Aspirin||\n",
        "b/Med_wrong.txt": f"{DIAGNOSES.header}\n1||Misfiled||\n",
        "b/other.txt": f"{MEDICATIONS_HEADER}\n1||Unnamed||\n",
        "Dia.txt": f"{DIAGNOSES.header}\n1||Cough||\n",
    }
    write_files(root, files)
    result = export_folder_items(
        spark, str(root), ["Med", "Dia", "Lab"], str(tmp_path / "out")
    )

    assert collect_sorted_rows(result.table) == [
        ("Dia", "Cough"),
        ("Med", None),
        ("Med", "Aspirin"),
        ("Med", "aspirin "),
    ]
    assert result.report == {
        "files_found": 4,
        "rejected_files": 1,
        "ragged_lines": 1,
        "unlisted_items": 1,
    }
    assert sorted(lines_of(tmp_path / "out/items/extract_name=Med")) == [
        "Aspirin",
        "aspirin ",
    ]
    manifest = tmp_path / "out/manifests/extract_name=Med"
    assert lines_of(manifest) == [f"file:{root}/{name}" for name in list(files)[:3]]
    assert (
        delimited.load_manifests(spark, MEDICATIONS, [str(manifest)]).rows.count() == 4
    )
    assert delimited.load_folder(spark, MEDICATIONS, str(root)).rows.count() == 4


def test_specs_load_into_concepts(spark, tmp_path, chart):
    labs_df = chart.lab("1", None, "GLU", "5", specimen_type="blood (a+b)").lab(
        "2", None, "K", "5"
    )["labs"]
    export_item_list(
        labs_df.filter("empi = '1'"), "group_id", str(tmp_path / "written list")
    )
    glucose_spec = {
        "Group_Id": {"Method": "exact", "Path": str(tmp_path / "written list")},
        "specimen_type": {"Method": "pattern", "Path": "../specimens.txt"},
    }
    no_match_spec = {
        "Group_Id": glucose_spec["Group_Id"],
        "Result": {"Method": "exact", "Path": "empty.txt"},
    }
    files = {
        "labs/glucose.json": json.dumps(glucose_spec),
        "labs/never.json": json.dumps(no_match_spec),
        "labs/empty.txt": "",
    }
    write_files(
        tmp_path / "specs",
        {**files, "specimens.txt": " blood\r\n\nblood\nwhole\\s+blood"},
    )

    terms_df = load_specs(spark, find_specs(spark, str(tmp_path / "specs")))
    assert collect_sorted_rows(
        terms_df.filter("concept = 'glucose' AND term <> ''").drop(
            "concept", "source_table"
        )
    ) == [
        ("group_id", "exact", "GLU"),
        ("specimen_type", "pattern", "blood"),
        ("specimen_type", "pattern", r"whole\s+blood"),
    ]
    assert collect_sorted_rows(
        Concepts.from_table(terms_df).label(labs_df, "labs"), "empi", "concept"
    ) == [("1", "glucose")]


@pytest.mark.parametrize(
    ("spec", "message"),
    [
        ({"Group_Id": {"Method": "fuzzy", "Path": "terms"}}, "unknown method"),
        ({"Colour": {"Method": "exact", "Path": "terms"}}, "unknown column"),
        ({"Group_Id": {"Method": "exact", "Path": "gone"}}, "missing term file"),
        ({"Group_Id": {"Method": "pattern", "Path": "terms"}}, "invalid pattern"),
        ({"Group_Id": "terms"}, "not of the form"),
        ({}, "not of the form"),
    ],
)
def test_invalid_spec_raises(spark, tmp_path, spec, message):
    write_files(
        tmp_path, {"spec.json": json.dumps(spec), "terms": "unclosed (bracket\n"}
    )
    with pytest.raises(InputError, match=message):
        load_specs(spark, [MatchSpec("glucose", "labs", str(tmp_path / "spec.json"))])


def test_variable_files_with_differing_headers(spark, tmp_path):
    files = {
        "clinical/Gluc_a.csv": " EMPI , Dt_yr,Dt_diff ,ResultVal\n007,1999,0,90\n007,2002.0,-1,95\n007,2003,0,NA\n",
        "clinical/Gluc_b.csv": 'ResultVal,Note,EMPI,Dt_diff,Dt_yr\n99,"a, ""b""",007,1,2004\n',
        "other/Sleep_a.csv": "EMPI,ResultVal\n8,7.5\n",
        "other/Bad_a.csv": "id,ResultVal\n8,7.5\n",
    }
    write_files(tmp_path, {**files, "list": "\n".join(files)})
    manifest_args = [str(tmp_path / "list")], str(tmp_path)
    df = read_listed_variables(spark, *manifest_args, containing=["Gluc", "Sleep"]).rows

    assert collect_sorted_rows(df.filter("resultval IN (99, 7.5)")) == [
        ("clinical/Gluc_b.csv", "007", 2004, 1.0, 99.0),
        ("other/Sleep_a.csv", "8", None, None, 7.5),
    ]
    assert collect_sorted_rows(baseline_years(select_study_rows(df))) == [("007", 2002)]
    assert collect_sorted_rows(baseline_years(select_study_rows(df), legacy=True)) == [
        ("007", 2003)
    ]
    with pytest.raises(InputError, match="no EMPI column"):
        read_listed_variables(spark, *manifest_args)


def test_multiline_records_are_parsed_and_ragged_records_are_reported(spark, tmp_path):
    records = 'EMPI,Note,Dt_yr,Dt_diff,ResultVal\r\n1,"a\nb",2003,1,5\r\n\r\n2,short\r\n3,a,b,2004,1,5\r\n4,,2005,,\r\n'
    write_files(tmp_path, {"Gluc_a.csv": records})
    result = read_variable_files(spark, [str(tmp_path / "Gluc_a.csv")], str(tmp_path))
    assert collect_sorted_rows(result.rows) == [
        ("Gluc_a.csv", "1", 2003, 1.0, 5.0),
        ("Gluc_a.csv", "4", 2005, None, None),
    ]
    assert [record.strip() for _, record in collect_sorted_rows(result.ragged)] == [
        "2,short",
        "3,a,b,2004,1,5",
    ]
    assert result.rows.count() == result.ragged.count() == 2


def test_spark_job_count_is_independent_of_variable_file_count(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"})
    write_files(
        tmp_path, {f"Gluc_{i}.csv": f"EMPI,ResultVal\n{i},1\n" for i in range(500)}
    )

    def count_jobs(n_files: int) -> int:
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{n_files} variable files"
        )
        result = read_variable_files(
            spark, [f"{tmp_path}/Gluc_{i}.csv" for i in range(n_files)]
        )
        assert len(result.rows.collect()) == n_files
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{n_files} variable files"
            )
        )

    assert count_jobs(5) == count_jobs(500)


def test_header_renames_apply_only_to_output_file(spark, tmp_path):
    df = table(
        spark,
        "empi string, period_1_mean double, period_10_mean double",
        [("1", 2.0, None)],
    )
    written_df = sinks.write_csv(
        df, str(tmp_path), headers={"empi": "EMPI", "period_*_mean": "Period_*.Mean"}
    )
    assert lines_of(tmp_path) == ["EMPI,Period_1.Mean,Period_10.Mean", "1,2.0,"]
    assert written_df.columns == df.columns and collect_sorted_rows(
        written_df
    ) == collect_sorted_rows(df)
    with pytest.raises(InputError, match="no column date to rename"):
        sinks.write_csv(df, str(tmp_path), headers={"date": "Date"})


def test_exported_variable_files_round_trip(spark, tmp_path, chart):
    chart.visit("01", "1/10/2005 23:00").vital("01", "1/8/2005", "BMI", "31").lab(
        "2", "1/1/2007", "HBA1C", "7%"
    )
    sources = chart["encounters"], chart["vitals"], chart["labs"], CONCEPTS
    for _ in range(2):
        output_dir = export_variable_files(
            *sources, str(tmp_path), dt.date(2021, 3, 4)
        ).report["path"]
    names = ["bmi_2021-03-04", "hba1c_2021-03-04", "hdl_2021-03-04"]
    df = select_study_rows(
        read_variable_files(spark, [f"{output_dir}/{name}" for name in names]).rows,
        folder="",
    )
    assert collect_sorted_rows(df, "label", "empi", "dt_diff", "resultval") == [
        ("bmi", "01", -2, 31),
        ("hba1c", "2", None, 7),
    ]


def test_csv_special_characters_round_trip_in_spark_and_python(spark, tmp_path):
    texts = [
        "007",
        "a,b",
        '"quoted" twice"',
        " padded ",
        "back\\slash\\",
        "line\nfeed",
        "return\r",
        "#no comment",
        "é",
    ]
    rows = [
        (text, dt.datetime(2018, 3, 11, 2, 30), 0.1 + 0.2)
        for text in [*texts, "", None]
    ]
    df = table(spark, "text string, at timestamp_ntz, x double", rows).coalesce(1)
    assert collect_sorted_rows(
        sinks.write_csv(df, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)

    with next((tmp_path / "out").glob("part-*")).open(
        newline="", encoding="utf-8"
    ) as part_file:
        assert [row["text"] for row in csv.DictReader(part_file)] == [*texts, "", ""]


def test_overwrite_replaces_previous_output_but_not_unrelated_files(spark, tmp_path):
    for values in (["1", "2"], ["03", None, "two\nlines"]):
        sinks.write_list(
            table(spark, "empi string", [(value,) for value in values]),
            "empi",
            str(tmp_path / "ids"),
        )
    assert collect_sorted_rows(read_list(spark, str(tmp_path / "ids"), "empi")) == [
        ("03",)
    ]

    write_files(tmp_path, {"mine/notes.txt": "keep"})
    for existing_path in ("mine", "mine/notes.txt", "ids"):
        with pytest.raises(InputError, match="not an earlier output"):
            sinks.write_csv(spark.range(1), str(tmp_path / existing_path))
    assert (tmp_path / "mine/notes.txt").read_text() == "keep"


def test_temporary_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_paths(spark):
    materialized_df = workspace.materialize(spark.range(3), "kept")
    with workspace.temporary_scratch():
        path = Path(workspace.new_scratch_path(spark, "passing"))
        spark.range(3).write.parquet(str(path))
        assert (
            path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists() and materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
