"""End-to-end CLI tests, from raw files to deliverables, on a synthetic study of three subjects."""

import csv
import json
from collections import defaultdict

import pytest

from cohortloom.catalog import all_queries
from cohortloom.cli import main
from cohortloom.cli.commands import COMMANDS
from cohortloom.layouts import ALL_LAYOUTS, VITALS
from tests.builders import TERMS, Chart, write_files
from tests.compare import lines_of, collect_sorted_rows


def manifests(site, *extracts: str) -> str:
    return " ".join(
        [
            f"--root {site}",
            *(f"--manifest {name}={site}/lists/{name}" for name in extracts),
        ]
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory containing raw extracts, manifests, specs and the data ingested from them."""
    chart = Chart(spark).person("01", "Female").person("2")
    chart.add("contacts", "01", address1='1 "Old" Road, A', zip="02110")
    chart.add("crosswalk", "01", subject_id="S1").add("crosswalk", "2", subject_id="S2")
    chart.visit("01", "1/1/2005").visit("01", "2/1/2005").visit(
        "01", "1/1/2009", "Cardiology"
    ).visit("2", "1/1/2006")
    chart.vital("01", "1/11/2005", "BMI", "31").vital(
        "01", "1/1/2018", "BMI", "33"
    ).vital("3", "1/1/2018", "BMI", "20")
    chart.lab("01", "12/31/2018 9:00", "HBA1C", "7.5%", test_id="T1").drug(
        "01", "6/1/2018", "Metformin"
    )
    chart.diagnosis("2", "1/1/2010", "N19")

    files = {"ids": "01\n 2 \n\n", "directory": "Internal Medicine (101)\n"}
    files["ids.json"] = json.dumps({"EMPI": {"Method": "exact", "Path": "ids"}})
    for layout in ALL_LAYOUTS:
        files |= {
            f"raw/{layout.name}_1.txt": chart.as_text(layout),
            f"lists/{layout.name}": f"raw/{layout.name}_1.txt",
        }
    specs, terms = defaultdict(dict), defaultdict(str)
    for concept, table, column, method, term in TERMS:
        specs[f"specs/{table}/{concept}.json"][column] = {
            "Method": method,
            "Path": f"{concept}-{column}.txt",
        }
        terms[f"specs/{table}/{concept}-{column}.txt"] += f"{term}\n"
    site = tmp_path_factory.mktemp("site")
    write_files(
        site, files | terms | {name: json.dumps(spec) for name, spec in specs.items()}
    )

    manifest_args = manifests(site, *(layout.name for layout in ALL_LAYOUTS))
    assert (
        main(
            f"ingest {manifest_args} --delivered-at 2022-01-15 --output {site}/data".split()
        )
        == 0
    )
    assert main(f"terms --specs {site}/specs --output {site}/data".split()) == 0
    return site


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(site, out, capsys):
    def run_job(command: str, output_dir=out) -> dict:
        capsys.readouterr()
        assert main(f"{command} --data {site}/data --output {output_dir}".split()) == 0
        return json.loads(capsys.readouterr().out)

    return run_job


def cells(output_dir, *columns: str) -> list[tuple[str, ...]]:
    readers = (
        csv.DictReader(part_file.read_text().splitlines())
        for part_file in output_dir.glob("part-*")
    )
    return sorted(
        tuple(row[column] for column in columns) for reader in readers for row in reader
    )


def test_diabetes_runs_on_raw_files_with_generated_id_list(run, site, out, tmp_path):
    assert run("visit-cohorts", tmp_path / "ids")["subjects_with_two_visits"] == 1
    manifest_args = manifests(site, "Bib", "Phy", "Lab", "Med", "Dia")
    report = run(
        f"diabetes {manifest_args} --specs {site}/specs --ids {tmp_path}/ids/two_visits"
    )
    assert report["rt2dcase"]["by_code"] == {"2.0": 2}
    assert cells(out, "subject_id", "empi", "period", "t2drxdt_min")[-1] == (
        "S1",
        "01",
        "9",
        "2018-06-01 00:00:00",
    )


def test_phenotypes(run, site, out):
    run(f"phenotypes --ids {site}/ids --morbid-bmi 40 --since 2018-01-01")
    columns = "empi", "obese", "morbid_obese", "ckd_60", "oadmed_now_max"
    assert cells(out, *columns) == [("01", "1", "0", "", "1"), ("2", "", "", "1", "")]
    run(f"phenotypes --ids {site}/ids --legacy --no-header {manifests(site, 'Lab')}")
    assert sorted(line.split(",")[0] for line in lines_of(out)) == ["01", "2", "3"]


def test_rosters(run, out):
    run("roster")
    assert cells(out, "subject_id", "empi", "gender") == [
        ("S1", "01", "Female"),
        ("S2", "2", "Male"),
    ]
    run("contacts")
    assert cells(out, "zip", "address1", "last_visit_date")[1] == (
        "02110",
        '1 "Old" Road, A',
        "2009-01-01 00:00:00",
    )
    run("contacts --clinics listed_clinic")
    assert cells(out, "last_visit_date")[0] == ("2005-02-01 00:00:00",)


def test_data_request(run, site, out):
    run(f"data-request --ids {site}/ids.json")
    assert cells(out / "hba1c", "empi", "result_value", "test_id") == [
        ("01", "7.5%", "T1"),
        ("2", "", ""),
    ]
    assert "test_id" not in lines_of(out / "bmi")[0] and cells(
        out / "glucose", "empi"
    ) == [("01",), ("2",)]


def test_trajectory(run, out):
    run("trajectory --periods 3 9")
    (trajectory_dir,) = out.glob("trajectory_BMI_????-??-??")
    assert cells(trajectory_dir, "empi", "period_3_max", "period_9_nobs") == [
        ("01", "31.0", "1.0"),
        ("3", "", "1.0"),
    ]


def test_baseline_and_summary_read_generated_variable_files(run, out, tmp_path):
    run("variable-files", tmp_path / "variables")
    (bmi_path,) = tmp_path.glob("variables/*/bmi_*")
    run(f"baseline --variable-file {bmi_path} --label bmi")
    assert cells(out, "empi", "dt_yr") == [("01", "2005")]
    write_files(tmp_path, {"list": str(bmi_path)})
    run(f"variable-summary --variable-manifest {tmp_path}/list")
    assert cells(out, "label", "median") == [
        ("bmi", "20.0"),
        ("bmi", "31.0"),
        ("bmi", "33.0"),
    ]


def test_ingest_variables_output_is_usable_as_data_dir(run, out, tmp_path):
    records = "EMPI,Dt_yr,Dt_diff,ResultVal\n007,2004,1,90\n007,2003,0,high\n"
    write_files(
        tmp_path, {"clinical/Gluc_a.csv": records, "list": "clinical/Gluc_a.csv"}
    )
    report = run(
        f"ingest-variables --variable-manifest {tmp_path}/list --root {tmp_path}",
        tmp_path / "data",
    )
    assert (report["n_rows"], report["unreadable_records"]) == (1, 1)
    assert main(f"baseline --data {tmp_path}/data --output {out}".split()) == 0
    assert cells(out, "empi", "dt_yr") == [("007", "2004")]


def test_timeline_request(run, site, out, tmp_path):
    assert run("timeline", tmp_path / "timeline")["vitals"] == {
        "n_rows": 3,
        "n_subjects": 2,
    }
    run(
        f"timeline-request {tmp_path}/timeline --ids {site}/ids --start 2018-01-01 --end 2018-06-01"
    )
    assert cells(out, "empi", "item", "day_no") == [
        ("01", "BMI", "5"),
        ("01", "Metformin", "6"),
    ]


def test_term_list_helper_commands(run, site, out):
    run("items Enc --column clinic_name")
    assert lines_of(out) == ["Cardiology", "Internal Medicine"]
    run(f"clinic-terms {site}/directory")
    assert lines_of(out) == ["Internal Medicine (101)", "Internal Medicine", "(101)"]
    assert run(f"folder-items {site}/raw Med Lab", out / "found")["files_found"] == 2


def test_select_and_query(spark, run, out, tmp_path):
    assert (
        run("select Phy bmi --table recent_bmi --start 2018-01-01 --columns empi")[
            "matched_rows"
        ]
        == 3
    )
    assert collect_sorted_rows(spark.table("recent_bmi")) == [("01", 1), ("3", 1)]
    assert (
        run("select Phy bmi --start 2018-01-01 --no-counts", tmp_path / "uncounted")
        == {}
    )
    assert cells(tmp_path / "uncounted", "empi") == [("01",), ("3",)]
    assert run("query extract_profile --format csv", tmp_path / "profile") == {
        "n_rows": 8
    }


def test_unknown_extract_with_custom_date_format_and_headers(run, site, out, tmp_path):
    rows = "Code|EMPI|Ordered|Done\nA1|01|1/1/2018|5.1.2017\nA1|01|1/1/2017|5.1.2018\nB2|3||?\n"
    spec = json.dumps({"Code": {"Method": "exact", "Path": "codes"}})
    write_files(
        tmp_path,
        {
            "Prc.txt": rows,
            "list": f"{tmp_path}/Prc.txt",
            "spec.json": spec,
            "codes": "A1",
        },
    )
    source_args = f"--manifest Prc={tmp_path}/list --own-headers"
    date_args = "--date-format d.M.yyyy"

    command = f"select Prc scan --spec Prc.scan={tmp_path}/spec.json --time-column Done --start 2018-01-01"
    assert (
        run(
            f"{command} {source_args} {date_args} --columns EMPI Done --header done=Date"
        )["matched_rows"]
        == 2
    )
    assert lines_of(out) == ["empi,Date,scan", "01,2018-01-05 00:00:00,1"]
    assert (
        run(f"date-formats Prc {source_args} {date_args} --columns Done")["formats"][
            "11"
        ]
        == "d.M.yyyy"
    )
    assert cells(out, "format_no", "n_rows") == [("-1", "1"), ("11", "2")]
    report = run(f"handover {source_args} --ids {site}/ids", tmp_path / "handed")
    assert report["extracts"] == {"Prc": {"n_rows": 2, "n_subjects": 1}}


def test_custom_date_formats_propagate_to_study_jobs(spark, out, tmp_path):
    rows = f"{VITALS.header}\n1|1/5/2018 3:04:00 PM|BMI||30||||\n1|2018-02-01|BMI||32||||\n"
    write_files(tmp_path, {"Phy.txt": rows, "list": f"{tmp_path}/Phy.txt"})
    source_args = [
        "--manifest",
        f"Phy={tmp_path}/list",
        "--date-format",
        "M/d/yyyy h:mm:ss a",
    ]
    assert (
        main(
            [
                "trajectory",
                *source_args,
                "--header",
                "period_*_mean=Period_*_Mean",
                "--output",
                str(out),
            ]
        )
        == 0
    )
    assert cells(next(out.glob("trajectory_*")), "Period_9_Mean") == [("31.0",)]


def test_subject_variables_from_three_manifests(run, out, tmp_path):
    files = {
        "a/Sleep_1.csv": " EMPI ,Dt_yr,Dt_diff,ResultVal\n007,2001,1,8\nragged\n",
        "answers": "a/Sleep_1.csv",
    }
    files |= {
        "Dob_gluc_bsl.csv": "EMPI,Dt_yr\n007,1950\n",
        "lives": "Dob_gluc_bsl.csv\nDob_unwanted.csv",
    }
    files |= {
        "LastClinical_gluc_bsl.csv": "EMPI,Dt_yr\n7,2020\n",
        "last": "LastClinical_gluc_bsl.csv",
    }
    write_files(tmp_path, files)
    manifest_args = " ".join(
        f"{tmp_path}/{name}" for name in ("answers", "lives", "last")
    )
    assert run(f"subject-variables {manifest_args} --root {tmp_path}") == {
        "ragged_records": 1
    }
    actual = cells(out, "empi", "birth_year", "last_record_year", "sleep_value")
    assert actual == [("007", "1950", "", "8.0"), ("7", "", "2020", "")]


def test_jobs_that_maintain_persistent_tables(run, site, tmp_path):
    assert run("merge labs") == {"superseded_folders": []}
    assert run(f"refresh-status --table {tmp_path}/status", tmp_path / "changes") == {
        "changed_periods": 1
    }
    assert run(f"stream lab-files {site}/raw", tmp_path / "stream") == {"batches": 1}
    assert (
        len(run(f"clinic-study {site}/directory", tmp_path / "study")["stages_run"])
        == 4
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("roster", "crosswalk is needed"),
        ("query nothing", "name of a query"),
        ("query diabetes_cohort --data x --ids y", "reads --data alone; for --ids"),
        ("ingest --manifest X=y", "unknown extract"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, out, capsys, line, message):
    assert main([*line.split(), "--output", str(out)]) == 2
    assert message in capsys.readouterr().err and not out.exists()


def test_rejects_invalid_paths_and_never_overwrites_inputs(site, out, capsys):
    (site / "no ids").write_text(" \n")
    args_by_error = {
        "is an input": [
            "query",
            "extract_profile",
            "--output",
            f"{site}/data/../data/labs.parquet/",
        ],
        "names no subject": [
            "diabetes",
            "--ids",
            f"{site}/no ids",
            "--output",
            str(out),
        ],
        "must test EMPI alone": [
            "diabetes",
            "--ids",
            f"{site}/specs/labs/hdl.json",
            "--output",
            str(out),
        ],
        "does not exist": ["diabetes", "--ids", f"{site}/gone", "--output", str(out)],
    }
    for message, args in args_by_error.items():
        assert main([*args, "--data", f"{site}/data"]) == 2
        assert message in capsys.readouterr().err


def test_stream_handles_empty_landing_dir(run, tmp_path):
    (tmp_path / "landing").mkdir()
    assert run(f"stream new-prescriptions {tmp_path}/landing") == {"batches": 0}


@pytest.mark.parametrize("job", COMMANDS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_list_prints_one_line_description_per_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(all_queries()) and all(
        line.endswith(".") for line in lines
    )
