"""Build the BMI panel used by the trajectory and imputation models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortloom.operators.concepts import Concepts
from cohortloom.operators.filters import filter_min_year
from cohortloom.operators.frames import add_pushdown_barrier
from cohortloom.operators.measurements import measurements
from cohortloom.operators.summaries import period_stats

PLAUSIBLE_BMI = (10.0, 100.0)
TYPICAL_BMI = 28.0


def aggregate_bmi_by_period(vitals: DataFrame, concepts: Concepts) -> DataFrame:
    """Return the mean (``bmi``) and count (``nobs``) of plausible BMI values per subject and study period."""
    bmi_df = add_pushdown_barrier(
        measurements(vitals, None, concepts, ["bmi"]), "value"
    )
    valid_df = filter_min_year(
        bmi_df.filter(col("value").between(*PLAUSIBLE_BMI)), "measured_at"
    )
    return period_stats(valid_df, "measured_at", "value").select(
        "empi", "period", col("mean").alias("bmi"), "nobs"
    )
