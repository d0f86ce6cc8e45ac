"""Combine charted and laboratory results into one long-format table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cohortloom.functions.clinical import to_pounds
from cohortloom.functions.numbers import clean_number
from cohortloom.layouts import LABS, VITALS, Layout
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import stack

MEASUREMENT_CONCEPTS = (
    "weight",
    "bmi",
    "microalbumin",
    "hba1c",
    "glucose",
    "creatinine",
    "egfr",
    "hdl",
    "triglycerides",
)

# Results that are routinely recorded with a unit or flag attached, such as "7.2%".
ANNOTATED_CONCEPTS = ("hba1c",)


def extract_measurements(
    df: DataFrame,
    layout: Layout,
    concepts: Concepts,
    names: Sequence[str] = MEASUREMENT_CONCEPTS,
) -> DataFrame:
    """Return one row per input row and matching concept. ``df`` may be a streaming DataFrame.

    Adds ``concept``, ``data_source``, the ``measured_at`` timestamp and the numeric ``value``. The last two
    are null where the text cannot be parsed.
    """
    return concepts.label(df, layout.table, names).withColumns(
        {
            "data_source": lit(layout.name),
            "measured_at": layout.time(),
            "value": clean_number(
                "result_value", only_if=col("concept").isin(*ANNOTATED_CONCEPTS)
            ),
        }
    )


def measurements(
    vitals: DataFrame,
    labs: DataFrame | None,
    concepts: Concepts,
    names: Sequence[str] = MEASUREMENT_CONCEPTS,
) -> DataFrame:
    """Union ``extract_measurements`` of both sources with a shared ``units`` column, without deduplicating.

    ``labs`` may be ``None`` for measurements that are only ever charted, such as weight.
    """
    sources = [extract_measurements(vitals, VITALS, concepts, names)]
    if labs is not None:
        sources.append(
            extract_measurements(labs, LABS, concepts, names).withColumnRenamed(
                "reference_units", "units"
            )
        )
    return stack(sources)


def convert_weights_to_pounds(df: DataFrame) -> DataFrame:
    """Convert ``value`` to pounds for weight rows. Other measurements are unchanged."""
    pounds = when(col("concept") == "weight", to_pounds("value", "units"))
    return df.withColumn("value", pounds.otherwise(col("value")))
