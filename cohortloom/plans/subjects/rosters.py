"""Build rosters by joining registration, contact and demographic data.

Values are kept as raw text. The inputs are full outer joined without deduplication: every subject appears, and
multiple input rows produce multiple output rows, so conflicting records stay visible for manual review.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from cohortloom.layouts import ENCOUNTERS
from cohortloom.operators.concepts import Concepts
from cohortloom.operators.frames import select_required
from cohortloom.operators.joins import outer_join_subjects
from cohortloom.outcome import JobResult
from cohortloom.plans.cohorts.visits import CLINIC_CONCEPT, filter_clinic_visits
from cohortloom.sources.sinks import write_csv

# Output columns from each source, in order.
ID_COLUMNS = ("subject_id", "empi", "hospital_mrn")
INSURANCE_COLUMNS = ("insurance_1", "insurance_2", "insurance_3")
ADDRESS_COLUMNS = ("address1", "address2", "city", "state_code", "zip", "country")
PERSONAL_COLUMNS = (
    "gender",
    "date_of_birth",
    "spoken_language",
    "race",
    "marital_status",
    "religion",
    "is_a_veteran",
    "vital_status",
    "date_of_death",
)


def roster(
    crosswalk: DataFrame, contacts: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Join study IDs, insurers and demographics by subject."""
    dfs = [
        select_required(crosswalk, ID_COLUMNS, "crosswalk"),
        select_required(contacts, ["empi", *INSURANCE_COLUMNS], "contacts"),
        select_required(demographics, ["empi", *PERSONAL_COLUMNS], "demographics"),
    ]
    return outer_join_subjects(dfs).select(
        *ID_COLUMNS, *INSURANCE_COLUMNS, *PERSONAL_COLUMNS
    )


def get_last_visit_dates(encounters: DataFrame, legacy: bool = False) -> DataFrame:
    """Return each subject's ``last_visit_date``. In ``legacy`` mode, it is null if any of their visits is undated."""
    visits = select_required(
        encounters, ["empi", ENCOUNTERS.time_column], "encounters"
    ).withColumn("time", ENCOUNTERS.time())
    latest_time = (
        when(count("time") == count("*"), F.max("time")) if legacy else F.max("time")
    )
    return visits.groupBy("empi").agg(latest_time.alias("last_visit_date"))


def contact_list(
    crosswalk: DataFrame,
    contacts: DataFrame,
    encounters: DataFrame,
    legacy: bool = False,
) -> DataFrame:
    """Return addresses with the latest visit time, which indicates how current each address is likely to be."""
    dfs = [
        select_required(crosswalk, ["empi"], "crosswalk"),
        select_required(contacts, ["empi", *ADDRESS_COLUMNS], "contacts"),
    ]
    last_visits = get_last_visit_dates(encounters, legacy)
    return outer_join_subjects([*dfs, last_visits], unique=[last_visits])


def export_roster(
    crosswalk: DataFrame,
    contacts: DataFrame,
    demographics: DataFrame,
    output: str,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Write ``roster`` as CSV."""
    return JobResult(
        write_csv(roster(crosswalk, contacts, demographics), output, headers=headers)
    )


def export_contacts(
    crosswalk: DataFrame,
    contacts: DataFrame,
    encounters: DataFrame,
    output: str,
    legacy: bool = False,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Write ``contact_list`` as CSV."""
    return JobResult(
        write_csv(
            contact_list(crosswalk, contacts, encounters, legacy),
            output,
            headers=headers,
        )
    )


def export_clinic_contacts(
    crosswalk: DataFrame,
    contacts: DataFrame,
    encounters: DataFrame,
    concepts: Concepts,
    output: str,
    clinic_concept: str = CLINIC_CONCEPT,
    legacy: bool = False,
    headers: Mapping[str, str] | None = None,
) -> JobResult:
    """Run ``export_contacts`` using only visits to the listed clinics."""
    visits = filter_clinic_visits(encounters, concepts, clinic_concept)
    return export_contacts(crosswalk, contacts, visits, output, legacy, headers)
