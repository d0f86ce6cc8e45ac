import datetime as dt

import pytest

from cohortloom.errors import InputError
from cohortloom.layouts import CROSSWALK, LABS, MEDICATIONS
from cohortloom.operators.concepts import TERM_COLUMNS, Concepts
from cohortloom.operators.filters import exclude_pattern, filter_value
from cohortloom.plans.results.selection import (
    match_any_column,
    select_concept_rows,
    write_concept_table,
)
from cohortloom.plans.vocabulary import coverage
from cohortloom.plans.vocabulary.clinics import expand_directory
from tests.builders import CONCEPTS, TERMS, table
from tests.compare import assert_rows_equal, collect_sorted_rows

TERM_SCHEMA = ",".join(f"{name} string" for name in TERM_COLUMNS)


@pytest.fixture
def labs(chart):
    chart.lab("both", "12/31/2018 9:00", "GLU", "90", specimen_type="Whole BLOOD")
    chart.lab("undated", None, "GLU", "91", specimen_type="blood")
    chart.lab("early", "12/31/2017 23:59", "GLU", "92", specimen_type="blood")
    chart.lab("name only", "1/1/2018", "GLU", "93")
    chart.lab("specimen only", "1/1/2018", None, "94", specimen_type="blood")
    return chart.lab("neither", "1/1/2018", "NA", "95", specimen_type="urine")["labs"]


def test_and_logic_requires_all_columns_while_or_logic_requires_any(labs):
    assert collect_sorted_rows(CONCEPTS.select(labs, "labs", "glucose"), "empi") == [
        ("both",),
        ("early",),
        ("undated",),
    ]
    expected = [
        ("both", True),
        ("early", True),
        ("undated", True),
        ("name only", False),
        ("specimen only", False),
    ]
    assert_rows_equal(
        match_any_column(labs, LABS, CONCEPTS, "glucose").select("empi", "passes_all"),
        expected,
    )


def test_unmatched_returns_rows_matching_no_concept(labs):
    assert collect_sorted_rows(CONCEPTS.unmatched(labs, "labs"), "empi") == [
        ("name only",),
        ("neither",),
        ("specimen only",),
    ]


def test_labels_each_row_once_per_concept(chart):
    drug_chart = (
        chart.drug("1", None, "metformin and METFORMIN")
        .drug("2", None, "aspirin")
        .drug("3", None, None)
    )
    labelled_df = CONCEPTS.label(drug_chart["medications"], "medications")
    assert collect_sorted_rows(labelled_df, "empi", "concept") == [
        ("1", "diabetes_drug"),
        ("1", "noninsulin_drug"),
        ("1", "t2_drug"),
    ]
    assert CONCEPTS.label(drug_chart["medications"], "medications", ["bmi"]).isEmpty()


def test_padded_blank_and_duplicate_terms_do_not_affect_labels(labs):
    unnormalized_terms = [
        (*row[:4], term)
        for row in reversed(TERMS)
        for term in (f"\t{row[4]} \r", row[4], " ")
    ]
    assert_rows_equal(
        Concepts(unnormalized_terms).label(labs, "labs"), CONCEPTS.label(labs, "labs")
    )


def test_blank_term_list_matches_no_rows(labs):
    term_rows = [
        ("glucose", "labs", "group_id", "exact", "GLU"),
        ("glucose", "labs", "specimen_type", "pattern", " "),
    ]
    assert Concepts(term_rows).select(labs, "labs", "glucose").isEmpty()


def test_invalid_arguments_raise_input_error(labs):
    with pytest.raises(InputError, match="unknown method"):
        Concepts([("glucose", "labs", "group_id", "fuzzy", "GLU")])
    with pytest.raises(InputError, match="no column group_name"):
        Concepts([("glucose", "labs", "group_name", "exact", "GLU")]).select(
            labs, "labs", "glucose"
        )
    with pytest.raises(InputError, match="unknown logic"):
        select_concept_rows(labs, LABS, CONCEPTS, "glucose", logic="XOR")
    with pytest.raises(InputError, match="missing concept"):
        select_concept_rows(labs, LABS, CONCEPTS, "bmi")
    with pytest.raises(InputError, match="no column colour"):
        select_concept_rows(labs, LABS, CONCEPTS, "glucose", columns=["colour"])
    id_concepts = Concepts([("listed", "crosswalk", "empi", "exact", "1")])
    with pytest.raises(InputError, match="no date"):
        select_concept_rows(
            labs, CROSSWALK, id_concepts, "listed", start=dt.date(2018, 1, 1)
        )


def test_join_based_matching_equals_inline_matching(spark, labs):
    term_rows = [
        *TERMS,
        ("glucose", "labs", "group_id", "pattern", "na"),
        ("hdl", "labs", "group_id", "exact", " GLU"),
    ]
    joined = Concepts.from_table(
        table(spark, TERM_SCHEMA, term_rows * 2), inline_terms=0
    )
    inlined = Concepts(term_rows)
    for operation in (
        lambda concepts: concepts.select(labs, "labs", "glucose", "OR"),
        lambda concepts: concepts.flag(labs, "labs", ["glucose", "hdl"]),
        lambda concepts: concepts.label(labs, "labs"),
        lambda concepts: concepts.unmatched(labs, "labs"),
        lambda concepts: match_any_column(labs, LABS, concepts, "glucose"),
    ):
        assert operation(joined).columns == operation(inlined).columns
        assert_rows_equal(operation(joined), operation(inlined))


def test_scales_to_250k_exact_terms(spark, chart):
    literals = "'coded'", "'labs'", "'group_id'", "'exact'"
    terms_df = (
        spark.range(250_000)
        .selectExpr(*literals, "concat('T', id)")
        .toDF(*TERM_COLUMNS)
    )
    for group_id in ("T0", "T249999", "T250000", "t7", None):
        chart.lab("1", None, group_id, "1")
    concepts = Concepts.from_table(terms_df.union(table(spark, TERM_SCHEMA, TERMS)))
    assert (
        not concepts.tests("coded", "labs")["group_id"].exact
        and concepts.tests("hdl", "labs")["group_id"].exact
    )
    assert collect_sorted_rows(
        concepts.select(chart["labs"], "labs", "coded"), "group_id"
    ) == [("T0",), ("T249999",)]
    hits_df = coverage.count_term_hits({"labs": chart["labs"]}, terms_df).filter(
        "n_rows > 0"
    )
    assert collect_sorted_rows(hits_df, "term") == [("T0",), ("T249999",)]


def test_end_date_includes_full_day_but_end_timestamp_does_not(labs):
    def select_empis(**bounds):
        return [
            empi
            for empi, in collect_sorted_rows(
                select_concept_rows(labs, LABS, CONCEPTS, "glucose", **bounds), "empi"
            )
        ]

    assert select_empis() == ["both", "early", "undated"]
    assert select_empis(start=dt.date(2018, 1, 1), end=dt.date(2018, 12, 31)) == [
        "both"
    ]
    assert select_empis(end=dt.datetime(2018, 12, 31)) == ["early"]


def test_exclusion_pattern_removes_false_positives(chart):
    medications_df = chart.drug("1", None, "INSULIN ASPART").drug(
        "2", None, "Insulin-free Aspartame"
    )["medications"]
    filtered_df = select_concept_rows(
        medications_df,
        MEDICATIONS,
        CONCEPTS,
        "insulin",
        excluding="aspartame",
        columns=["empi"],
    )
    assert [row.asDict() for row in filtered_df.collect()] == [
        {"empi": "1", "insulin": 1}
    ]


def test_negated_filters_keep_nulls(spark):
    clinics_df = table(
        spark, "clinic string", [("EMERGENCY",), ("emergency room",), (None,)]
    )
    filtered_df = filter_value(
        clinics_df, "clinic", "emergency", ignore_case=True, negate=True
    )
    assert collect_sorted_rows(filtered_df) == [(None,), ("emergency room",)]
    assert collect_sorted_rows(filter_value(clinics_df, "clinic", "emergency")) == []
    assert collect_sorted_rows(exclude_pattern(clinics_df, "clinic", "merge")) == [
        (None,)
    ]


def test_write_concept_table_overwrites_and_counts_matches_before_date_filter(
    spark, labs
):
    write_concept_table(labs, LABS, CONCEPTS, "glucose", "stored_glucose")
    result = write_concept_table(
        labs, LABS, CONCEPTS, "glucose", "stored_glucose", start=dt.date(2018, 1, 1)
    )
    assert result.report == {"matched_rows": 3, "matched_subjects": 3}
    assert collect_sorted_rows(spark.table("stored_glucose"), "empi", "glucose") == [
        ("both", 1)
    ]


def test_coverage_reports_include_unmatched_concepts_and_terms(spark, labs):
    term_rows = [
        ("glucose", "labs", "group_id", "exact", "GLU "),
        ("glucose", "labs", "group_id", "pattern", "GLU"),
        ("glucose", "labs", "specimen_type", "pattern", "blood"),
        ("zinc", "labs", "group_id", "exact", "ZN"),
        ("blank", "labs", "group_id", "pattern", ""),
    ]
    terms_df = table(spark, TERM_SCHEMA, term_rows)
    expected_counts = [
        ("blank", "labs", 0, 0),
        ("glucose", "labs", 3, 3),
        ("zinc", "labs", 0, 0),
    ]
    assert (
        collect_sorted_rows(coverage.count_concept_matches({"labs": labs}, terms_df))
        == expected_counts
    )
    hits = collect_sorted_rows(
        coverage.count_term_hits({"labs": labs}, terms_df), "term", "n_rows", "n_values"
    )
    assert hits == [("GLU", 4, 1), ("ZN", 0, 0), ("blood", 4, 2)]


def test_expand_directory_handles_unbalanced_and_nested_parentheses(spark):
    lines = [
        "Cardiology (202) ",
        "Emergency",
        ") Annex (closed",
        "(997)",
        "Outreach (north (old))",
        "",
    ]
    expanded_df = expand_directory(
        table(spark, "line string", [(line,) for line in lines])
    )
    names = [("name", name) for name in ("Cardiology", "", "Outreach")]
    codes = [("code", code) for code in ("(202)", "(997)", "(north (old)")]
    assert_rows_equal(
        expanded_df, [*(("line", line.strip()) for line in lines), *names, *codes]
    )
