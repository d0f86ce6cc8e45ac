"""Layouts of the eight extract types: their file headers, target tables and column mappings."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

from cohortloom.errors import InputError
from cohortloom.functions.times import parse_time, normalize_timestamp_string

SEPARATOR = "|"
SUBJECT_FIELD = "EMPI"


@dataclass(frozen=True, eq=False)
class Layout:
    """The file layout and target table of an extract.

    ``name`` is the short code used in file names. Column names default to the lowercased header fields.
    ``date_formats`` lists the formats of the time column for sites that do not use the default formats.
    """

    name: str
    table: str
    header: str
    renames: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None
    item_column: str | None = None
    other_date_columns: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = ()

    @property
    def fields(self) -> list[str]:
        return self.header.split(SEPARATOR)

    @property
    def columns(self) -> list[str]:
        return [self.column_for(name) for name in self.fields]

    @property
    def date_columns(self) -> list[str]:
        return [
            column for column in (self.time_column, *self.other_date_columns) if column
        ]

    @property
    def delivery_schema(self) -> str:
        """The DDL schema of the raw extract: string columns plus each row's delivery timestamp."""
        return ", ".join(
            [
                *(f"`{column}` string" for column in self.columns),
                "delivered_at timestamp_ntz",
            ]
        )

    def column_for(self, header_field: str) -> str:
        return self.renames.get(header_field, re.sub("[.`]", "_", header_field.lower()))

    def time(self) -> Column:
        """Return the parsed event timestamp, or null for undated rows."""
        return parse_time(self.time_column, self.date_formats)

    def with_header(
        self, header: str, renames: Mapping[str, str] | None = None
    ) -> "Layout":
        """Return a copy of this layout with a site-specific header, which may add, omit or rename fields."""
        layout = replace(
            self, header=header, renames={**self.renames, **(renames or {})}
        )
        if "empi" not in layout.columns or len(set(layout.columns)) < len(
            layout.columns
        ):
            raise InputError(
                f"the header {header} of {self.name} lacks {SUBJECT_FIELD} or repeats a name"
            )
        return layout

    def with_standard_dates(self, df: DataFrame, formats: Sequence[str]) -> DataFrame:
        """Normalize dates that match one of ``formats`` so that every job can parse them."""
        columns = [
            column for column in self.date_columns if formats and column in df.columns
        ]
        return (
            df.withColumns(
                {
                    column: normalize_timestamp_string(column, formats)
                    for column in columns
                }
            )
            if columns
            else df
        )


# The expected header line for each extract type.
CROSSWALK = Layout("Bib", "crosswalk", "EMPI|Subject_Id|Hospital_MRN")
CONTACTS = Layout(
    "Con",
    "contacts",
    "EMPI|Address1|Address2|City|State|Zip|Country|Insurance_1|Insurance_2|Insurance_3",
    renames={"State": "state_code"},
)
DEMOGRAPHICS = Layout(
    "Dem",
    "demographics",
    "EMPI|Gender|Date_of_Birth|Age|Language|Race|Marital_status|Religion|Is_a_veteran|Vital_status"
    "|Date_Of_Death",
    renames={"Language": "spoken_language"},
    other_date_columns=("date_of_birth", "date_of_death"),
)
ENCOUNTERS = Layout(
    "Enc",
    "encounters",
    "EMPI|Admit_Date|Clinic_Name|Encounter_number",
    time_column="admit_date",
)
VITALS = Layout(
    "Phy",
    "vitals",
    "EMPI|Date|Concept_Name|Code_Type|Result|Units|Clinic|Inpatient_Outpatient|Encounter_number",
    renames={"Date": "chart_date", "Result": "result_value"},
    time_column="chart_date",
    item_column="concept_name",
)
LABS = Layout(
    "Lab",
    "labs",
    "EMPI|Seq_Date_Time|Group_Id|Test_Id|Test_Description|Result|Result_Text|Abnormal_Flag|Reference_Units"
    "|Reference_Range|Specimen_Type|Correction_Flag|Test_Status",
    renames={"Result": "result_value"},
    time_column="seq_date_time",
    item_column="group_id",
)
MEDICATIONS = Layout(
    "Med",
    "medications",
    "EMPI|Medication_Date|Medication|Clinic|Inpatient_Outpatient",
    time_column="medication_date",
    item_column="medication",
)
DIAGNOSES = Layout(
    "Dia",
    "diagnoses",
    "EMPI|Date|Diagnosis_Name|Code_Type|Code",
    renames={"Date": "diagnosis_date"},
    time_column="diagnosis_date",
    item_column="diagnosis_name",
)

ITEM_LAYOUTS = (VITALS, LABS, MEDICATIONS, DIAGNOSES)
EVENT_LAYOUTS = (ENCOUNTERS, *ITEM_LAYOUTS)
ALL_LAYOUTS = (CROSSWALK, CONTACTS, DEMOGRAPHICS, *EVENT_LAYOUTS)


def get_layout(name: str, or_new: bool = False) -> Layout:
    """Look up an extract's layout by its short code or table name.

    With ``or_new``, an unknown name returns a placeholder layout whose header must still be read from its files.
    """
    for layout in ALL_LAYOUTS:
        if name in (layout.name, layout.table):
            return layout
    if or_new:
        return Layout(name, name, SUBJECT_FIELD)
    raise InputError(
        f"unknown extract {name!r}; use one of {', '.join(known.table for known in ALL_LAYOUTS)}"
    )
