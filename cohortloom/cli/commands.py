"""CLI subcommands. Each is a thin wrapper that passes its options to a library function and returns a report."""

import datetime as dt
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortloom.catalog import all_queries
from cohortloom.cli.inputs import Inputs, get_used_input_flags, named_value
from cohortloom.errors import InputError
from cohortloom.functions.times import STUDY_PERIODS
from cohortloom.layouts import EVENT_LAYOUTS
from cohortloom.outcome import JobResult
from cohortloom.plans.cohorts.clinic_study import run_clinic_study
from cohortloom.plans.cohorts.visits import CLINIC_CONCEPT, deliver_visit_cohorts
from cohortloom.plans.diabetes.cohort import deliver_cohort
from cohortloom.plans.diabetes.refresh import StatusTable
from cohortloom.plans.ingest.bucketing import ROSTER_TABLES, bucket_by_subject
from cohortloom.plans.ingest.current import CurrentDemographics, CurrentLabResults
from cohortloom.plans.ingest.handover import export_cohort_extracts
from cohortloom.plans.ingest.loading import ingest_extract
from cohortloom.plans.phenotypes.extremes import ObesityThresholds
from cohortloom.plans.phenotypes.legacy import build_legacy_phenotypes
from cohortloom.plans.phenotypes.medication import CURRENT_SINCE
from cohortloom.plans.phenotypes.table import deliver_phenotypes
from cohortloom.plans.quality.dates import CANDIDATE_FORMATS, count_date_formats
from cohortloom.plans.results.data_request import (
    MEASURES,
    REQUEST_END,
    REQUEST_START,
    export_data_request,
)
from cohortloom.plans.results.selection import (
    select_concept_rows_with_counts,
    select_concept_rows,
)
from cohortloom.plans.results.trajectories import TRAJECTORY_PERIODS, export_trajectory
from cohortloom.plans.subjects.rosters import (
    export_clinic_contacts,
    export_contacts,
    export_roster,
)
from cohortloom.plans.subjects.timeline import read_timeline, write_timeline
from cohortloom.plans.variables.export import export_variable_files
from cohortloom.plans.variables.loading import ingest_variable_files
from cohortloom.plans.variables.subjects import SURVEY_LABELS, export_subject_table
from cohortloom.plans.variables.summaries import (
    BASELINE_LABEL,
    baseline_years,
    summarize_by_period,
)
from cohortloom.plans.vocabulary.clinics import export_clinic_terms, read_directory
from cohortloom.plans.vocabulary.items import export_folder_items, export_item_list
from cohortloom.sources.own_headers import load_extracts_with_inferred_schema
from cohortloom.sources.sinks import with_headers, write_csv, write_parquet, write_table
from cohortloom.sources.specs import export_term_table
from cohortloom.streaming.kidney_alerts import KidneyAlerts
from cohortloom.streaming.lab_files import LabFileIngest
from cohortloom.streaming.prescriptions import NewPrescriptions
from cohortloom.streaming.running_totals import PeriodStatistics, VisitCohorts

CommandHandler = Callable[[Inputs, Namespace], dict]
Option = tuple[str, dict]


class Command(NamedTuple):
    run: CommandHandler
    options: tuple[Option, ...]


COMMANDS: dict[str, Command] = {}

STREAMS = {
    "lab-files": LabFileIngest,
    "visit-cohorts": VisitCohorts,
    "period-stats": PeriodStatistics,
    "kidney-alerts": KidneyAlerts,
    "new-prescriptions": NewPrescriptions,
}


def option(flag: str, description: str, **settings) -> Option:
    help_text = (
        f"{description} (default: %(default)s)"
        if "default" in settings
        else description
    )
    return flag, {"help": help_text, **settings}


def command(name: str, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = Command(
            handler, (*options, option("--output", "where to write", required=True))
        )
        return handler

    return register


def day_or_moment(text: str) -> dt.date:
    """Parse ``2018-12-31`` as a date (the whole day) and ``2018-12-31T00:00`` as a datetime."""
    return (
        dt.datetime.fromisoformat(text) if ":" in text else dt.date.fromisoformat(text)
    )


def _row_count_summary(written_df: DataFrame) -> dict:
    return {"n_rows": written_df.count()}


def _headers(args: Namespace) -> dict[str, str]:
    return dict(args.headers or ())


def _write_variable_result(
    inputs: Inputs, args: Namespace, result_df: DataFrame
) -> dict:
    ragged_report = (
        {"ragged_records": inputs.variable_files.ragged.count()}
        if inputs.variable_files
        else {}
    )
    return (
        _row_count_summary(write_csv(result_df, args.output, headers=_headers(args)))
        | ragged_report
    )


LEGACY = option(
    "--legacy", "reproduce legacy deliveries, defects included", action="store_true"
)
EXTRACT = option(
    "extract",
    "table name or short code, such as labs or Lab, or the name of another kind",
)
HEADERS = option(
    "--header",
    "name in the file of an output column; a * on both sides stands for the same text",
    metavar="COLUMN=NAME",
    dest="headers",
    type=named_value,
    action="append",
)
DIRECTORY = option("directory", "file with one 'Name (code)' clinic a line")


@command(
    "query",
    option("name", "a name from the list job"),
    option("--format", "output format", choices=["parquet", "csv"], default="parquet"),
    HEADERS,
)
def query(inputs: Inputs, args: Namespace) -> dict:
    """Run a built-in query on the tables in --data."""
    queries = all_queries()
    if args.name not in queries or not args.data:
        raise InputError("give --data, and the name of a query that the list job shows")
    if extra_flags := [flag for flag in get_used_input_flags(args) if flag != "--data"]:
        raise InputError(
            f"a ready-made query reads --data alone; for {', '.join(extra_flags)} use the job of its kind"
        )
    result_df = queries[args.name](inputs.spark, args.data)
    write = write_csv if args.format == "csv" else write_parquet
    return _row_count_summary(
        write(with_headers(result_df, _headers(args)), args.output)
    )


@command(
    "ingest",
    option("--delivered-at", "arrival time to stamp on the rows", type=day_or_moment),
)
def ingest(inputs: Inputs, args: Namespace) -> dict:
    """Ingest each --manifest extract into a data directory, quarantining invalid files and lines."""
    if not inputs.manifests:
        raise InputError("give at least one --manifest")
    reports = {}
    for table, layout in inputs.layouts.items():
        layout = replace(layout, date_formats=tuple(args.date_format))
        manifests = inputs.manifests[table]
        result = ingest_extract(
            inputs.spark, layout, manifests, args.output, args.root, args.delivered_at
        )
        reports[table] = result.report
    return reports


@command("ingest-variables")
def ingest_variables(inputs: Inputs, args: Namespace) -> dict:
    """Load the files of each --variable-manifest into a data folder, setting bad files and records aside."""
    if not args.variable_manifest:
        raise InputError("give at least one --variable-manifest")
    return ingest_variable_files(
        inputs.spark, args.variable_manifest, args.output, args.root
    ).report


@command(
    "bucket",
    option("buckets", "number of buckets, each of which one task will read", type=int),
    option("--tables", "tables to copy", nargs="+", default=ROSTER_TABLES),
)
def bucket(inputs: Inputs, args: Namespace) -> dict:
    """Add table copies bucketed by subject to the --output data directory, so roster joins avoid a shuffle."""
    return bucket_by_subject(inputs.spark, args.output, args.buckets, args.tables)


@command("terms")
def terms(inputs: Inputs, args: Namespace) -> dict:
    """Validate the match specs and write them to a data directory as the concept_terms table."""
    output_path = f"{args.output}/concept_terms.parquet"
    return export_term_table(
        inputs.spark, inputs.specs, output_path, inputs.spec_layouts
    ).report


@command("items", EXTRACT, option("--column", "column to list, if not the item name"))
def items(inputs: Inputs, args: Namespace) -> dict:
    """List the distinct values of an extract's column."""
    layout = inputs.layout(args.extract)
    column = layout.column_for(args.column) if args.column else layout.item_column
    if not column:
        raise InputError(f"{layout.table} has no item column: give --column")
    return export_item_list(inputs.study[layout.table], column, args.output).report


@command(
    "date-formats",
    EXTRACT,
    option("--columns", "date columns, if not the usual ones", nargs="+"),
)
def date_formats(inputs: Inputs, args: Namespace) -> dict:
    """Count an extract's dates by format, trying the known ones and those of --date-format."""
    layout = inputs.layout(args.extract)
    formats = [*CANDIDATE_FORMATS, *args.date_format]
    columns = (
        [layout.column_for(name) for name in args.columns]
        if args.columns
        else layout.date_columns
    )
    if not columns:
        raise InputError(f"{layout.table} has no known date column: give --columns")
    write_csv(
        count_date_formats(inputs.study.as_delivered(layout.table), columns, formats),
        args.output,
    )
    return {"formats": dict(enumerate(formats, 1))}


@command("handover")
def handover(inputs: Inputs, args: Namespace) -> dict:
    """Filter each --manifest extract, of any type, to the cohort and export it in its source format."""
    if not args.manifest:
        raise InputError("give at least one --manifest")
    manifests = {
        name: [path for extract, path in args.manifest if extract == name]
        for name, _ in args.manifest
    }
    return export_cohort_extracts(
        load_extracts_with_inferred_schema(inputs.spark, manifests, args.root),
        inputs.members,
        args.output,
    ).report


@command(
    "folder-items",
    option("folder", "folder to search"),
    option("extracts", "such as Phy Lab", nargs="+"),
)
def folder_items(inputs: Inputs, args: Namespace) -> dict:
    """Discover extract files under a directory and write their manifests and item lists."""
    return export_folder_items(
        inputs.spark, args.folder, args.extracts, args.output
    ).report


@command("clinic-terms", DIRECTORY)
def clinic_terms(inputs: Inputs, args: Namespace) -> dict:
    """Expand a clinic directory into a list of exact-match terms."""
    return export_clinic_terms(
        read_directory(inputs.spark, args.directory), args.output
    ).report


@command(
    "select",
    EXTRACT,
    option("concept", "concept whose rows to keep"),
    option("--table", "name in the catalog; without it, the rows are written as CSV"),
    option(
        "--logic",
        "how the tests of several columns combine",
        choices=["AND", "OR"],
        default="AND",
    ),
    option(
        "--time-column", "column to read as a time and to bound, if not the usual one"
    ),
    option("--start", "earliest time", type=day_or_moment),
    option("--end", "latest time", type=day_or_moment),
    option("--excluding", "pattern of look-alike items to leave out"),
    option("--columns", "columns to keep", nargs="+"),
    option(
        "--no-counts",
        "do not count the matches of other dates, and so skip other years",
        action="store_true",
    ),
    HEADERS,
)
def select(inputs: Inputs, args: Namespace) -> dict:
    """Filter any extract to the rows matching a concept and write them as a catalog table or CSV."""
    study, layout = inputs.study, inputs.layout(args.extract)
    if args.time_column:
        layout = replace(layout, time_column=layout.column_for(args.time_column))
    elif args.no_counts:
        study = study.during(args.start, args.end)
    options = {
        name: getattr(args, name) for name in ("logic", "start", "end", "excluding")
    }
    options["columns"] = [layout.column_for(name) for name in args.columns or ()]
    extract_df = layout.with_standard_dates(
        study.as_delivered(layout.table), args.date_format
    )
    select_args = extract_df, layout, study.concepts, args.concept
    result = (
        JobResult(select_concept_rows(*select_args, **options))
        if args.no_counts
        else select_concept_rows_with_counts(*select_args, **options)
    )
    if args.table:
        write_table(with_headers(result.table, _headers(args)), args.table, args.output)
    else:
        write_csv(result.table, args.output, headers=_headers(args))
    return result.report


@command(
    "visit-cohorts",
    option("--clinics", "concept of the clinics", default=CLINIC_CONCEPT),
)
def visit_cohorts(inputs: Inputs, args: Namespace) -> dict:
    """Write the one_visit and two_visits cohort ID lists."""
    output_paths = f"{args.output}/one_visit", f"{args.output}/two_visits"
    return deliver_visit_cohorts(
        inputs.study["encounters"], inputs.study.concepts, *output_paths, args.clinics
    ).report


@command("clinic-study", DIRECTORY)
def clinic_study(inputs: Inputs, args: Namespace) -> dict:
    """Compute diabetes status for regular patients of the listed clinics, resuming any interrupted run."""
    study = inputs.study
    directory = read_directory(inputs.spark, args.directory)
    return run_clinic_study(
        directory, study["encounters"], study.records, study.concepts, args.output
    ).report


@command("roster", HEADERS)
def roster(inputs: Inputs, args: Namespace) -> dict:
    """Write study IDs, insurers and demographics as CSV."""
    extracts = map(inputs.study.by_subject, ("crosswalk", "contacts", "demographics"))
    return export_roster(*extracts, args.output, _headers(args)).report


@command(
    "contacts",
    option("--clinics", "count only visits that match this concept"),
    LEGACY,
    HEADERS,
)
def contacts(inputs: Inputs, args: Namespace) -> dict:
    """Write addresses with the latest visit as CSV."""
    study = inputs.study
    options = {"legacy": args.legacy, "headers": _headers(args)}
    extracts = map(study.by_subject, ("crosswalk", "contacts", "encounters"))
    if args.clinics:
        return export_clinic_contacts(
            *extracts, study.concepts, args.output, args.clinics, **options
        ).report
    return export_contacts(*extracts, args.output, **options).report


@command("timeline")
def timeline(inputs: Inputs, args: Namespace) -> dict:
    """Write the five event extracts as one timeline, tagged with concepts and partitioned by year."""
    return write_timeline(
        inputs.study.extracts(EVENT_LAYOUTS), inputs.study.concepts, args.output
    ).report


@command(
    "timeline-request",
    option("timeline", "folder that the timeline job wrote"),
    option("--start", "earliest time", type=day_or_moment),
    option("--end", "latest time", type=day_or_moment),
    HEADERS,
)
def timeline_request(inputs: Inputs, args: Namespace) -> dict:
    """Write the cohort's events within a time range as CSV, reading only the overlapping year partitions."""
    events_df = read_timeline(
        inputs.spark, args.timeline, inputs.members, args.start, args.end
    )
    return _row_count_summary(write_csv(events_df, args.output, headers=_headers(args)))


@command(
    "data-request",
    option("--measures", "measurement concepts", nargs="+", default=MEASURES),
    option("--start", "earliest time", type=day_or_moment, default=REQUEST_START),
    option("--end", "latest time", type=day_or_moment, default=REQUEST_END),
    HEADERS,
)
def data_request(inputs: Inputs, args: Namespace) -> dict:
    """Write the cohort's raw results, one CSV per measure."""
    study = inputs.study.during(args.start, args.end)
    output_paths = {measure: f"{args.output}/{measure}" for measure in args.measures}
    sources = (
        study["crosswalk"],
        study["vitals"],
        study["labs"],
        inputs.members,
        study.concepts,
    )
    return export_data_request(
        *sources, output_paths, args.start, args.end, _headers(args)
    ).report


@command(
    "diabetes",
    option(
        "--periods", "periods to carry status over", type=int, default=STUDY_PERIODS
    ),
    LEGACY,
    HEADERS,
)
def diabetes(inputs: Inputs, args: Namespace) -> dict:
    """Write the cohort's longitudinal diabetes table as CSV."""
    study = inputs.study
    options = {"n_periods": args.periods, "legacy": args.legacy}
    sources = study["crosswalk"], study.records, inputs.members, study.concepts
    return deliver_cohort(*sources, args.output, _headers(args), **options).report


@command(
    "phenotypes",
    option(
        "--since",
        "first day of current prescriptions",
        type=day_or_moment,
        default=CURRENT_SINCE,
    ),
    option(
        "--morbid-bmi",
        "BMI limit of morbid obesity",
        type=float,
        default=ObesityThresholds().morbid_bmi,
    ),
    option(
        "--no-header", "leave out the header line", action="store_false", dest="header"
    ),
    LEGACY,
    HEADERS,
)
def phenotypes(inputs: Inputs, args: Namespace) -> dict:
    """Write the cohort's cardiometabolic table as CSV."""
    study = inputs.study
    options = {
        "since": args.since,
        "limits": ObesityThresholds(morbid_bmi=args.morbid_bmi),
    }
    records = study.ordered_records if args.legacy else study.records
    sources = study["demographics"], records, inputs.members, study.concepts
    output_args = args.output, args.header, _headers(args)
    if args.legacy:
        return _row_count_summary(
            write_csv(build_legacy_phenotypes(*sources, **options), *output_args)
        )
    return deliver_phenotypes(*sources, *output_args, **options).report


@command(
    "trajectory",
    option("--item", "exact name of the charted item", default="BMI"),
    option(
        "--periods",
        "periods to give columns",
        type=int,
        nargs="+",
        default=list(TRAJECTORY_PERIODS),
    ),
    HEADERS,
)
def trajectory(inputs: Inputs, args: Namespace) -> dict:
    """Write an item's statistics, pivoted by period, as a date-stamped CSV."""
    vitals_df = inputs.study["vitals"]
    return export_trajectory(
        vitals_df, args.output, args.item, args.periods, headers=_headers(args)
    ).report


@command("variable-files", HEADERS)
def variable_files(inputs: Inputs, args: Namespace) -> dict:
    """Write one date-stamped variable file per measurement."""
    study = inputs.study
    extracts = study["encounters"], study["vitals"], study["labs"]
    return export_variable_files(
        *extracts, study.concepts, args.output, headers=_headers(args)
    ).report


@command(
    "baseline",
    option("--label", "label of the variable", default=BASELINE_LABEL),
    LEGACY,
    HEADERS,
)
def baseline(inputs: Inputs, args: Namespace) -> dict:
    """Write each subject's baseline year as CSV."""
    return _write_variable_result(
        inputs, args, baseline_years(inputs.variables, args.label, args.legacy)
    )


@command("variable-summary", HEADERS)
def variable_summary(inputs: Inputs, args: Namespace) -> dict:
    """Write statistics of every variable per subject and period as CSV."""
    return _write_variable_result(inputs, args, summarize_by_period(inputs.variables))


@command(
    "subject-variables",
    option("answers", "list of questionnaire files"),
    option("lives", "list of birth and death files"),
    option("last_records", "list of last-record files"),
    option(
        "--labels", "labels of the questions to take", nargs="+", default=SURVEY_LABELS
    ),
    HEADERS,
)
def subject_variables(inputs: Inputs, args: Namespace) -> dict:
    """Write birth, death, last record and survey answers as a wide CSV with one row per subject."""
    manifests = args.answers, args.lives, args.last_records
    return export_subject_table(
        inputs.spark, *manifests, args.output, args.labels, args.root, _headers(args)
    ).report


@command(
    "merge", option("extract", "extract to merge", choices=["demographics", "labs"])
)
def merge(inputs: Inputs, args: Namespace) -> dict:
    """Merge deliveries into the stored table of current records."""
    current = (CurrentLabResults if args.extract == "labs" else CurrentDemographics)(
        inputs.spark, args.output
    )
    current.merge(inputs.study[args.extract])
    return {"superseded_folders": current.table.superseded()}


@command(
    "refresh-status",
    option("--table", "folder of the stored status table", required=True),
)
def refresh_status(inputs: Inputs, args: Namespace) -> dict:
    """Apply new deliveries to the stored diabetes status table and write the changes as CSV."""
    changes_df = StatusTable(inputs.spark, args.table).refresh(
        inputs.study.records, inputs.study.concepts
    )
    return {"changed_periods": write_csv(changes_df, args.output).count()}


@command(
    "stream",
    option("stream", "streaming job", choices=STREAMS),
    option("landing", "folder to watch"),
    option("--every", "keep running and check at this interval, such as '10 minutes'"),
)
def stream(inputs: Inputs, args: Namespace) -> dict:
    """Process files added to the landing directory since the last run."""
    if args.date_format:
        raise InputError("streams read the standard date formats alone")
    job_class = STREAMS[args.stream]
    extra_args = () if job_class is NewPrescriptions else (inputs.study.concepts,)
    streaming_query = job_class(inputs.spark, args.output, *extra_args).start(
        args.landing, args.every
    )
    streaming_query.awaitTermination()
    return {
        "batches": sum(
            progress.numInputRows > 0 for progress in streaming_query.recentProgress
        )
    }
