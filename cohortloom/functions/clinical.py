"""Clinical conversions and scales."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from cohortloom.functions.logic import ColumnOrName, as_column, holds
from cohortloom.functions.text import contains_pattern, equals_ignoring_case

# Unit names that trigger conversion to pounds, and the conversion factor.
KILOGRAM_UNITS = ("kilogram", "kilograms")
POUNDS_PER_KILOGRAM = 2.2046

# HbA1c thresholds in percent, and the codes of the bands they define.
HBA1C_PREDIABETIC = 5.7
HBA1C_DIABETIC = 6.5
BAND_MISSING = -9
BAND_NORMAL = 0
BAND_PREDIABETIC = 1
BAND_DIABETIC = 2


class SexConstants(NamedTuple):
    knot: float
    exponent_below_knot: float
    factor: float


# Constants of the 2009 CKD-EPI creatinine equation (Levey et al., Annals of Internal Medicine 150:604).
EGFR_SCALE = 141.0
FEMALE = SexConstants(knot=0.7, exponent_below_knot=-0.329, factor=1.018)
MALE = SexConstants(knot=0.9, exponent_below_knot=-0.411, factor=1.0)
EGFR_EXPONENT_ABOVE_KNOT = -1.209
EGFR_AGE_FACTOR = 0.993
EGFR_RACE_FACTOR = 1.159


def to_pounds(weight: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert weights to pounds if the unit is spelled out as kilograms. Others, including ``kg``, are unchanged."""
    weight = as_column(weight)
    return when(
        equals_ignoring_case(units, KILOGRAM_UNITS), weight * POUNDS_PER_KILOGRAM
    ).otherwise(weight)


def hba1c_band(hba1c: ColumnOrName) -> Column:
    """Classify HbA1c as 2 (diabetic), 1 (prediabetic), 0 (normal) or -9 (missing)."""
    hba1c = as_column(hba1c)
    return (
        when(hba1c.isNull(), BAND_MISSING)
        .when(hba1c < HBA1C_PREDIABETIC, BAND_NORMAL)
        .when(hba1c < HBA1C_DIABETIC, BAND_PREDIABETIC)
        .otherwise(BAND_DIABETIC)
    )


def is_female(gender: ColumnOrName) -> Column:
    """Check whether gender is exactly ``Female``, the only value that selects the female eGFR constants."""
    return as_column(gender).eqNullSafe("Female")


def uses_race_factor(gender: ColumnOrName, race: ColumnOrName) -> Column:
    """Check whether the eGFR race factor applies: race contains ``black`` and gender is ``Female`` or ``Male``."""
    return holds(as_column(gender).isin("Female", "Male")) & contains_pattern(
        race, "black"
    )


def creatinine_term(creatinine: ColumnOrName, sex: SexConstants) -> Column:
    """Compute the eGFR term for a creatinine result in mg/dL; null unless the result is positive."""
    creatinine = as_column(creatinine)
    exponent = when(creatinine < sex.knot, sex.exponent_below_knot).otherwise(
        EGFR_EXPONENT_ABOVE_KNOT
    )
    return when(
        creatinine > 0,
        F.pow(creatinine / sex.knot, exponent) * (EGFR_SCALE * sex.factor),
    )


def demographic_term(age: ColumnOrName, apply_race_factor: Column) -> Column:
    """Compute the eGFR term for age and race; null if age is null."""
    return F.pow(lit(EGFR_AGE_FACTOR), age) * when(
        apply_race_factor, EGFR_RACE_FACTOR
    ).otherwise(1.0)


def egfr_from_terms(
    creatinine: ColumnOrName, female: ColumnOrName, demographic_factor: ColumnOrName
) -> Column:
    """Compute eGFR from creatinine and a precomputed ``demographic_term``, which keeps joined rows narrow."""
    female_term = when(as_column(female), creatinine_term(creatinine, FEMALE))
    return female_term.otherwise(creatinine_term(creatinine, MALE)) * as_column(
        demographic_factor
    )


def egfr(
    creatinine: ColumnOrName,
    age: ColumnOrName,
    gender: ColumnOrName,
    race: ColumnOrName,
) -> Column:
    """Compute the estimated glomerular filtration rate in mL/min/1.73 m2."""
    return egfr_from_terms(
        creatinine,
        is_female(gender),
        demographic_term(age, uses_race_factor(gender, race)),
    )
