"""Record linkage: identify subject IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, split

from cohortloom.functions.text import strip
from cohortloom.operators.components import connected_components
from cohortloom.operators.joins import join_details


def extract_mrns(crosswalk: DataFrame) -> DataFrame:
    """Return ``empi`` and ``mrn`` for each medical record number, dropping non-numeric values such as UNKNOWN."""
    exploded_df = crosswalk.select(
        "empi", explode(split("hospital_mrn", ",")).alias("mrn")
    )
    return exploded_df.withColumn("mrn", strip("mrn")).filter(
        col("mrn").rlike(r"\A[0-9]+\z")
    )


def link_subjects(crosswalk: DataFrame) -> DataFrame:
    """Return each ID with its ``person_id`` (the smallest ID transitively linked by shared MRNs) and ``group_size``.

    IDs that share an MRN are linked to the smallest of them rather than pairwise, so a widely shared MRN adds
    only one edge per ID.
    """
    mrns = extract_mrns(crosswalk)
    min_id_per_mrn = mrns.groupBy("mrn").agg(F.min("empi").alias("holder"))
    components = connected_components(
        join_details(mrns, min_id_per_mrn, ["mrn"]).select("empi", "holder")
    )
    components = components.toDF("empi", "person_id")

    group_sizes = components.groupBy("person_id").agg(
        (count("*") + 1).alias("group_size")
    )
    subjects = crosswalk.select("empi").distinct().join(components, "empi", "left")
    subjects = subjects.withColumn("person_id", coalesce("person_id", "empi"))
    return join_details(subjects, group_sizes, ["person_id"]).fillna({"group_size": 1})
