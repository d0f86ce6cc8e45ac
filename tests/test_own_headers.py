"""Test loading unknown extract types with schemas inferred from headers. The malformed files are synthetic."""

import datetime as dt

import pytest

from cohortloom.errors import InputError
from cohortloom.operators.concepts import Concepts
from cohortloom.plans.ingest import handover
from cohortloom.plans.results.site_request import export_site_request
from cohortloom.sources.own_headers import load_extracts_with_inferred_schema
from tests.builders import archive, ids, write_files
from tests.compare import assert_rows_equal, lines_of

FILES = {
    "manifests/filelist_Prc": [" b ", "a", "b", "", "gone", "no id", "twice named"],
    "manifests/filelist_007": ["c"],
    "manifests/notes": ["a"],
    "a": ["Code|EMPI\r", '"x, y|1', "Code|EMPI", " ", "z|2", "z| 1", "short"],
    "b": ["EMPI|Site|Code|Date", "1|north||1/2/2003", "EMPI|ragged header"],
    "c": ["EMPI", "2"],
    "no id": ["empi|Code", "1|x"],
    "twice named": ["EMPI|Code|Code", "1|x|y"],
}


def test_cohort_export_aligns_columns_by_name_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(handover, "ROWS_PER_FILE", 2)
    loaded = handover.load_all_archived(archive(spark, FILES))
    handover.export_cohort_extracts(loaded, ids(spark, "2"), str(tmp_path))
    result = handover.export_cohort_extracts(
        loaded, ids(spark, "1", "1"), str(tmp_path)
    )

    expected_records = ['"x, y|1||', *["|1|1/2/2003|north"] * 2]
    assert_rows_equal(
        result.table,
        [("Prc", "1", "Code|EMPI|Date|Site", record) for record in expected_records],
    )
    extract_counts = {
        "Prc": {"n_rows": 3, "n_subjects": 1},
        "007": {"n_rows": 0, "n_subjects": 0},
    }
    assert result.report == {
        "extracts": extract_counts,
        "rejected_files": 2,
        "missing_files": 1,
        "ragged_lines": 1,
    }
    assert lines_of(tmp_path / "quarantine")[-1] == "Prc,a,short"

    reloaded = load_extracts_with_inferred_schema(
        spark,
        {
            name: [f"{tmp_path}/manifests/extract_name={name}"]
            for name in extract_counts
        },
    )
    assert_rows_equal(
        reloaded.files.select("extract_name", "status"),
        [(name, "loaded") for name in extract_counts] * 2,
    )
    assert_rows_equal(
        reloaded.records.select("fields"),
        [(record.split("|"),) for record in expected_records],
    )


def test_cohort_export_handles_empty_archive(spark, tmp_path):
    result = handover.export_cohort_extracts(
        handover.load_all_archived(archive(spark, {})), ids(spark, "1"), str(tmp_path)
    )
    assert result.table.isEmpty() and result.report["extracts"] == {}


@pytest.fixture
def serve(spark, tmp_path):
    first_extract = "Sent|Assay|EMPI|Drawn\n2017-01-01|HbA1c|1|31.12.2018 11:59 PM\n2018-01-01|A1C|1|1.1.2019 12:00 AM\n"
    second_extract = "EMPI|Drawn|Assay\n02|2018-01-01 00:00|a1c\n3|unknown|a1c\n4|2018-05-05 10:00|sodium\n"
    write_files(
        tmp_path,
        {"one": first_extract, "two": second_extract, "list": "one\ntwo\ngone"},
    )

    def run_site_request(tested="assay", time_field="Drawn", **headers):
        concepts = Concepts(
            ("hba1c", "Out", tested, "pattern", term) for term in ("hba1c", "a1c")
        )
        date_filter = {
            "time_field": time_field,
            "start": dt.date(2018, 1, 1),
            "end": dt.date(2018, 12, 31),
        }
        options = {
            "date_formats": ["d.M.yyyy h:mm a", "yyyy-MM-dd HH:mm"],
            "headers": headers,
            "root": str(tmp_path),
        }
        source_args = spark, "Out", [f"{tmp_path}/list"]
        return export_site_request(
            *source_args, concepts, "hba1c", f"{tmp_path}/out", **date_filter, **options
        )

    return run_site_request


def test_site_request_filters_on_given_time_field_and_renames_columns(serve, tmp_path):
    result = serve(EMPI="EMPI", Drawn="Date")
    assert result.report == {
        "matched_rows": 4,
        "matched_subjects": 3,
        "loaded_files": 2,
        "missing_files": 1,
    }
    assert set(lines_of(tmp_path / "out")) == {
        "EMPI,Date",
        "1,2018-12-31 23:59:00",
        "02,2018-01-01 00:00:00",
    }


@pytest.mark.parametrize(
    "mistake", [{"tested": "colour"}, {"time_field": "Colour"}, {"Colour": "Hue"}]
)
def test_site_request_rejects_column_missing_from_header(serve, mistake):
    with pytest.raises(InputError, match="no column colour"):
        serve(**mistake)
