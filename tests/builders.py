"""Builders for small test extracts. All subjects, records and term lists here and in the tests are synthetic."""

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortloom.layouts import ALL_LAYOUTS, Layout, get_layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import create_small_table
from cohortloom.sources.lines import archive_to_lines
from cohortloom.sources.study import ClinicalRecords

DELIVERED_AT = dt.datetime(2022, 1, 15)
VARIABLES_SCHEMA = (
    "file_path string, empi string, dt_yr int, dt_diff double, resultval double"
)

TERMS = [
    ("weight", "vitals", "concept_name", "exact", "Weight"),
    ("bmi", "vitals", "concept_name", "exact", "BMI"),
    ("microalbumin", "vitals", "concept_name", "exact", "Microalbumin"),
    ("hba1c", "vitals", "concept_name", "pattern", "hba1c"),
    ("hba1c", "labs", "group_id", "exact", "HBA1C"),
    ("glucose", "vitals", "concept_name", "exact", "Glucose"),
    ("glucose", "labs", "group_id", "exact", "GLU"),
    ("glucose", "labs", "specimen_type", "pattern", "blood"),
    ("creatinine", "vitals", "concept_name", "exact", "Creatinine"),
    ("creatinine", "labs", "group_id", "exact", "CREAT"),
    ("egfr", "vitals", "concept_name", "exact", "eGFR"),
    ("egfr", "labs", "group_id", "exact", "EGFR"),
    ("hdl", "labs", "group_id", "exact", "HDL"),
    ("triglycerides", "labs", "group_id", "exact", "TRIG"),
    ("t1_drug", "medications", "medication", "pattern", "insulin"),
    ("t2_drug", "medications", "medication", "pattern", "metformin"),
    ("insulin", "medications", "medication", "pattern", "insulin"),
    ("noninsulin_drug", "medications", "medication", "pattern", "metformin"),
    ("diabetes_drug", "medications", "medication", "pattern", "(insulin|metformin)"),
    ("statin", "medications", "medication", "pattern", r"\w+vastatin"),
    ("lipid_drug", "medications", "medication", "pattern", r"\w+vastatin"),
    ("lipid_drug", "medications", "medication", "pattern", "fenofibrate"),
    ("t1_diagnosis", "diagnoses", "code", "exact", "E10"),
    ("t2_diagnosis", "diagnoses", "code", "exact", "E11"),
    ("renal_name", "diagnoses", "diagnosis_name", "pattern", "renal failure"),
    ("renal_code", "diagnoses", "code", "exact", "N19"),
    ("esrd_name", "diagnoses", "diagnosis_name", "pattern", "end stage renal"),
    ("esrd_code", "diagnoses", "code", "exact", "N18.6"),
    ("listed_clinic", "encounters", "clinic_name", "pattern", "internal medicine"),
]
CONCEPTS = Concepts(TERMS)

# Low thresholds that make Spark plan small test data as if it were large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows and a flat schema such as ``"empi string, n long"``."""
    return create_small_table(
        spark, list(rows), **dict(column.split() for column in schema.split(","))
    )


def ids(spark: SparkSession, *empis: str) -> DataFrame:
    return table(spark, "empi string", [(empi,) for empi in empis])


def archive(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Build the lines table from a mapping of file paths to lines."""
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return archive_to_lines(
        table(spark, "file_path string, line_no long, line_text string", rows)
    )


def write_files(folder: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


class Chart:
    """Test record builder with one method per extract; ``chart["labs"]`` returns that extract as a DataFrame."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: dict[str, list[dict]] = {layout.table: [] for layout in ALL_LAYOUTS}

    def add(self, name: str, empi: str, **fields) -> "Chart":
        self.rows[name].append({"empi": empi, "delivered_at": DELIVERED_AT, **fields})
        return self

    def person(self, empi, gender="Male", age="50", race="White", **fields):
        return self.add(
            "demographics", empi, gender=gender, age=age, race=race, **fields
        )

    def visit(self, empi, date, clinic="Internal Medicine", **fields):
        return self.add(
            "encounters", empi, admit_date=date, clinic_name=clinic, **fields
        )

    def vital(self, empi, date, item, result, **fields):
        return self.add(
            "vitals",
            empi,
            chart_date=date,
            concept_name=item,
            result_value=result,
            **fields,
        )

    def lab(self, empi, date, item, result, **fields):
        return self.add(
            "labs",
            empi,
            seq_date_time=date,
            group_id=item,
            result_value=result,
            **fields,
        )

    def drug(self, empi, date, name, **fields):
        return self.add(
            "medications", empi, medication_date=date, medication=name, **fields
        )

    def diagnosis(self, empi, date, code, **fields):
        return self.add("diagnoses", empi, diagnosis_date=date, code=code, **fields)

    def __getitem__(self, name: str) -> DataFrame:
        return self.ordered(name).drop("row_order")

    def ordered(self, name: str) -> DataFrame:
        types = {
            **dict.fromkeys(get_layout(name).columns, "string"),
            "delivered_at": "timestamp_ntz",
        }
        rows = [
            (*(row.get(column) for column in types), index)
            for index, row in enumerate(self.rows[name])
        ]
        return create_small_table(self.spark, rows, **types, row_order="long")

    def extracts(self, layouts) -> dict[str, DataFrame]:
        return {layout.table: self[layout.table] for layout in layouts}

    @property
    def records(self) -> ClinicalRecords:
        return ClinicalRecords(*(self[name] for name in ClinicalRecords._fields))

    def as_text(self, layout: Layout) -> str:
        """Serialize the extract as pipe-delimited text."""
        lines = [
            "|".join(row.get(column) or "" for column in layout.columns)
            for row in self.rows[layout.table]
        ]
        return "".join(f"{line}\r\n" for line in (layout.header, *lines))
