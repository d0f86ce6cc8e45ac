"""Input sources for CLI jobs: Parquet tables, raw file manifests, match specs and ID lists."""

import argparse
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InputError
from cohortloom.layouts import ALL_LAYOUTS, SEPARATOR, Layout, get_layout
from cohortloom.plans.variables.summaries import select_study_rows
from cohortloom.sources.delimited import infer_layout_from_header, read_extract
from cohortloom.sources.specs import MatchSpec, find_specs, load_specs, read_members
from cohortloom.sources.study import STUDY_TABLES, StudyData
from cohortloom.sources.variable_files import (
    VariableFiles,
    read_listed_variables,
    read_variable_files,
)
from cohortloom.storage import Location


def add_input_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "inputs", "Anything not given by another option is read from --data."
    )
    repeated = {"action": "append", "default": []}
    group.add_argument("--data", metavar="FOLDER", help="folder of <table>.parquet")
    pairs = {"type": named_value, **repeated}
    group.add_argument(
        "--manifest",
        metavar="EXTRACT=PATH",
        help="list of an extract's pipe-delimited files",
        **pairs,
    )
    group.add_argument(
        "--root", metavar="FOLDER", help="where relative manifest entries are looked up"
    )
    group.add_argument(
        "--own-headers",
        action="store_true",
        help="expect the first listed file's header; allows extracts of any name",
    )
    group.add_argument(
        "--rename",
        metavar="FIELD=COLUMN",
        help="column for a field of such a header",
        **pairs,
    )
    group.add_argument(
        "--date-format",
        metavar="FORMAT",
        help="another way of writing dates, as d.M.yyyy",
        **repeated,
    )
    group.add_argument(
        "--specs", metavar="FOLDER", help="match specs as <table>/<concept>.json"
    )
    group.add_argument(
        "--spec",
        metavar="TABLE.CONCEPT=PATH",
        type=_parse_spec,
        help="one match spec",
        **repeated,
    )
    group.add_argument(
        "--ids",
        metavar="PATH",
        help="id list, one subject a line, or a match spec that names one",
    )
    group.add_argument(
        "--cohort", metavar="NAME", help="id list in the cohort_lists table"
    )
    group.add_argument(
        "--variable-file",
        metavar="PATH",
        help="comma-separated variable file",
        **repeated,
    )
    group.add_argument(
        "--variable-manifest", metavar="PATH", help="list of variable files", **repeated
    )


def get_used_input_flags(args: argparse.Namespace) -> list[str]:
    """Return the ``add_input_options`` flags that were set on the command line."""
    parser = argparse.ArgumentParser()
    add_input_options(parser)
    return [
        f"--{name.replace('_', '-')}"
        for name in vars(parser.parse_args([]))
        if getattr(args, name)
    ]


class Inputs:
    """Job inputs specified on the command line, each loaded lazily."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self._args = args
        self.manifests: dict[str, list[str]] = defaultdict(list)
        for extract, path in args.manifest:
            self.manifests[get_layout(extract, or_new=True).table].append(path)

    def protect_from(self, output_path: str) -> None:
        """Raise ``InputError`` if the output path is also an input, to avoid overwriting it."""
        args = self._args
        table_paths = (
            [f"{args.data}/{table}.parquet" for table in STUDY_TABLES]
            if args.data
            else []
        )
        file_paths = [
            args.ids,
            *(path for _, path in args.manifest),
            *args.variable_file,
            *args.variable_manifest,
        ]
        target = Location(self.spark, output_path).qualified()
        if any(
            path and Location(self.spark, path).qualified() == target
            for path in [*table_paths, *file_paths]
        ):
            raise InputError(f"{output_path} is an input; choose another --output")

    @cached_property
    def layouts(self) -> dict[str, Layout]:
        """The layout of each extract read from manifests, keyed by table name."""
        args, layouts = self._args, {}
        for table, manifests in self.manifests.items():
            layouts[table] = get_layout(table, or_new=args.own_headers)
            if args.own_headers:
                layouts[table] = infer_layout_from_header(
                    self.spark, layouts[table], manifests, args.root, dict(args.rename)
                )
        return layouts

    def layout(self, extract: str) -> Layout:
        """Return an extract's layout. For an unknown type in the data directory, infer it from the table's columns."""
        layout = get_layout(extract, or_new=True)
        if layout.table in self.layouts or layout in ALL_LAYOUTS:
            return self.layouts.get(layout.table, layout)
        return layout.with_header(
            SEPARATOR.join(StudyData(self.spark, self._args.data)[layout.table].columns)
        )

    @property
    def spec_layouts(self) -> dict[str, Layout]:
        """The layout of each extract referenced by a match spec, keyed by table name."""
        return {
            layout.table: layout
            for layout in (self.layout(spec.table) for spec in self.specs)
        }

    @cached_property
    def specs(self) -> list[MatchSpec]:
        return [
            *(find_specs(self.spark, self._args.specs) if self._args.specs else []),
            *self._args.spec,
        ]

    @cached_property
    def study(self) -> StudyData:
        tables = {
            table: read_extract(
                self.spark, layout, self.manifests[table], self._args.root
            )
            for table, layout in self.layouts.items()
        }
        if self.specs:
            tables["concept_terms"] = load_specs(
                self.spark, self.specs, self.spec_layouts
            )
        return StudyData(self.spark, self._args.data, self._args.date_format, **tables)

    @property
    def members(self) -> DataFrame:
        args = self._args
        if not (args.ids or args.cohort):
            raise InputError("this job needs an id list: give --ids or --cohort")
        members_df = (
            read_members(self.spark, args.ids)
            if args.ids
            else self.study.members(args.cohort)
        )
        if members_df.isEmpty():
            raise InputError(f"the id list {args.ids or args.cohort} names no subject")
        return members_df

    @cached_property
    def variable_files(self) -> VariableFiles | None:
        args = self._args
        if args.variable_file:
            return read_variable_files(self.spark, args.variable_file)
        return (
            read_listed_variables(self.spark, args.variable_manifest, args.root)
            if args.variable_manifest
            else None
        )

    @property
    def variables(self) -> DataFrame:
        """``study_rows`` of the named variable files, or else of the clinical ones in ``variable_rows``."""
        files = self.variable_files
        return (
            select_study_rows(files.rows, folder="")
            if files
            else select_study_rows(self.study["variable_rows"])
        )


def named_value(text: str, separator: str = "=") -> tuple[str, str]:
    name, _, value = text.partition(separator)
    if not name or not value:
        raise argparse.ArgumentTypeError(
            f"{text!r} needs text on both sides of {separator!r}"
        )
    return name, value


def _parse_spec(text: str) -> MatchSpec:
    name, path = named_value(text)
    table, concept = named_value(name, ".")
    return MatchSpec(concept, table, path)
