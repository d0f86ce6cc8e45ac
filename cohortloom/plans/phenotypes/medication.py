"""Lipid and diabetes drug exposure features: lifetime use, current use and the latest drug name."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from cohortloom.functions.aggregates import any_since, presence_flag, max_where
from cohortloom.functions.logic import any_of
from cohortloom.functions.text import equals_ignoring_case
from cohortloom.layouts import MEDICATIONS
from cohortloom.operators.concepts import Concepts

# Column prefix for each drug class, and the output columns for the two classes that report their latest drug name.
DRUG_CLASSES = {
    "statin": "statin",
    "lipid_drug": "lipid",
    "diabetes_drug": "diamed",
    "insulin": "insulin",
    "noninsulin_drug": "oadmed",
}
LATEST_NAME_COLUMNS = {"lipid_drug": "lipidmed_name", "noninsulin_drug": "oad_names"}

# Prescriptions on or after this date count as current.
CURRENT_SINCE = dt.date(2019, 3, 3)


def prescriptions(
    medications: DataFrame, concepts: Concepts, all_matches: bool = False
) -> DataFrame:
    """Return rows matching a drug class, with ``time`` and, per class, ``matches_<class>`` and an exposure flag.

    Insulin counts as exposure only for outpatients, because inpatients without diabetes also receive it. ``exposes``
    is true if any exposure flag is set; other rows are filtered out unless ``all_matches`` is true.
    """
    is_outpatient = equals_ignoring_case("inpatient_outpatient", ["outpatient"])
    match_cols = {f"matches_{name}": col(name) for name in DRUG_CLASSES}
    flagged = (
        concepts.flag(medications, MEDICATIONS.table, list(DRUG_CLASSES))
        .withColumns(
            {
                **match_cols,
                "insulin": col("insulin") & is_outpatient,
                "time": MEDICATIONS.time(),
            }
        )
        .withColumn("exposes", any_of(col(name) for name in DRUG_CLASSES))
    )
    return flagged if all_matches else flagged.filter("exposes")


def exposure_features(
    since: dt.date = CURRENT_SINCE, legacy: bool = False
) -> list[Column]:
    """Build exposure aggregates over ``prescriptions``. Each is null for subjects never exposed to its drug class.

    For the latest drug, dated rows take precedence and ties resolve to the name that sorts last. In legacy mode,
    undated rows take precedence and ties resolve to the last row in file order, which requires ``row_order``.
    """
    sort_keys = [col("time").isNull(), "time", "row_order"] if legacy else ["time"]
    features = []
    for concept, prefix in DRUG_CLASSES.items():
        features.append(presence_flag(concept).alias(f"{prefix}_ever"))
        features.append(any_since(concept, "time", since).alias(f"{prefix}_now_max"))
        if concept in LATEST_NAME_COLUMNS:
            latest = max_where(concept, struct(*sort_keys, "medication"))
            features.append(latest["medication"].alias(LATEST_NAME_COLUMNS[concept]))
    return features


def profile(
    medications: DataFrame,
    concepts: Concepts,
    since: dt.date = CURRENT_SINCE,
    legacy: bool = False,
) -> DataFrame:
    """Compute ``exposure_features`` for each subject with a prescription in any of the drug classes."""
    return (
        prescriptions(medications, concepts)
        .groupBy("empi")
        .agg(*exposure_features(since, legacy))
    )
