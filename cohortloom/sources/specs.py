"""Load match specs: JSON files that define a concept by mapping each matched column to a term file.

An example spec is ``{"Medication": {"Method": "pattern", "Path": "insulin.txt"}}``. Columns may use either
their file header name or their table column name. Relative paths are resolved against the spec's folder.
"""

import json
import posixpath
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortloom.errors import InputError
from cohortloom.functions.text import strip
from cohortloom.layouts import Layout, get_layout
from cohortloom.operators.concepts import METHODS, TERM_COLUMNS
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.word_index import is_literal
from cohortloom.outcome import JobResult
from cohortloom.sources.lines import read_list, scan_text
from cohortloom.sources.sinks import write_parquet
from cohortloom.storage import Location, under


class MatchSpec(NamedTuple):
    concept: str
    table: str
    path: str


def find_specs(spark: SparkSession, folder: str) -> list[MatchSpec]:
    """Find the specs in a folder laid out as ``<table>/<concept>.json``."""
    specs = [
        MatchSpec(name.removesuffix(".json"), table, f"{folder}/{table}/{name}")
        for table in Location(spark, folder).names()
        for name in Location(spark, f"{folder}/{table}").names()
        if name.endswith(".json") and name != table
    ]
    if not specs:
        raise InputError(
            f"{folder} holds no match spec of the form <table>/<concept>.json"
        )
    return specs


def load_specs(
    spark: SparkSession,
    specs: Sequence[MatchSpec],
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Load the distinct stripped lines of all term files into a term table for ``Concepts``.

    Every column rule also gets one blank term, so that a rule with an empty list fails to match
    instead of being skipped. ``layouts`` overrides or extends the standard layouts, by table name.
    Raises ``InputError`` for an unknown table, column or method, a missing term file or an invalid pattern.
    """
    if not specs:
        raise InputError("no match spec was given")
    entries = [
        entry
        for spec in specs
        for entry in _resolve_spec_entries(spark, spec, layouts or {})
    ]
    term_files = create_small_table(
        spark, entries, **dict.fromkeys([*TERM_COLUMNS[:-1], "file_path"], "string")
    )
    lines = scan_text(spark, sorted({path for *_, path in entries}))
    terms = lines.join(term_files, "file_path").withColumn("term", strip("line_text"))
    terms = (
        terms.select(*TERM_COLUMNS)
        .union(term_files.withColumn("term", lit("")).select(*TERM_COLUMNS))
        .distinct()
    )
    _validate_patterns(terms)
    return terms


def export_term_table(
    spark: SparkSession,
    specs: Sequence[MatchSpec],
    output_path: str,
    layouts: Mapping[str, Layout] | None = None,
) -> JobResult:
    """Write ``load_specs`` output as Parquet for a study's ``concept_terms``, and return the non-blank terms."""
    terms = write_parquet(load_specs(spark, specs, layouts), output_path)
    return JobResult(
        terms.filter(col("term") != ""),
        {"concepts": sorted({spec.concept for spec in specs})},
    )


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read ``empi`` values from an id list, or from the list referenced by a ``.json`` match spec on the subject id.

    Unlike other terms, these are joined rather than collected, so the list can be of any size.
    """
    if path.endswith(".json"):
        rules = _read_column_rules(spark, path)
        if [(column.lower(), method) for column, method, _ in rules] != [
            ("empi", "exact")
        ]:
            raise InputError(
                f"{path} must test EMPI alone, by the exact method, to serve as an id list"
            )
        path = under(posixpath.dirname(path), rules[0][2])
    return read_list(spark, path, "empi")


def _read_column_rules(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    spec_file = Location(spark, path)
    if not spec_file.exists():
        raise InputError(f"match spec {path} does not exist")
    with suppress(ValueError, KeyError, TypeError, AttributeError):
        if spec := json.loads(spec_file.read_text()):
            return [
                (column, rule["Method"], str(rule["Path"]))
                for column, rule in spec.items()
            ]
    raise InputError(
        f'{path} is not of the form {{column: {{"Method": ..., "Path": ...}}}}'
    )


def _resolve_spec_entries(
    spark: SparkSession, spec: MatchSpec, layouts: Mapping[str, Layout]
) -> list[tuple[str, ...]]:
    layout = layouts.get(get_layout(spec.table, or_new=True).table) or get_layout(
        spec.table
    )
    entries = []
    for name, method, path in _read_column_rules(spark, spec.path):
        if layout.column_for(name) not in layout.columns:
            raise InputError(
                f"{spec.path} tests unknown column {name!r} of {layout.table}"
            )
        if method not in METHODS:
            raise InputError(
                f"{spec.path} has unknown method {method!r}; use exact or pattern"
            )
        term_file = Location(spark, under(posixpath.dirname(spec.path), path))
        if not term_file.exists():
            raise InputError(f"{spec.path} names missing term file {path}")
        parts = (
            [""]
            if term_file.is_file()
            else [f"/{part}" for part in term_file.names() if part[0] not in "._"]
        )
        rule_key = (spec.concept, layout.table, layout.column_for(name), method)
        entries += [(*rule_key, term_file.qualified() + part) for part in parts or [""]]
    return entries


def _validate_patterns(terms: DataFrame) -> None:
    """Check that each non-literal pattern compiles as a Java regex, the dialect that Spark uses."""
    java_pattern = getattr(terms.sparkSession._jvm, "java.util.regex.Pattern")
    for row in terms.filter(
        (col("match_method") == "pattern") & ~is_literal("term")
    ).collect():
        try:
            java_pattern.compile(row.term)
        except IllegalArgumentException as error:
            raise InputError(
                f"concept {row.concept} has invalid pattern {row.term!r}"
            ) from error
