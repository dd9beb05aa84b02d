"""Schema and extraction settings for clinical registry study documents."""

from studyfacts.spec import Fact, FactSpec, Field, SectionHeaders

KEY = "nct_id"
MODULES_PATH = "protocolSection"
KEY_PATH = f"{MODULES_PATH}.identificationModule.nctId"

# Modelled fields of a study document: column name, JSON path relative to MODULES_PATH, Spark type.
STUDY_FIELDS = {
    name: Field(name, f"{MODULES_PATH}.{path}", spark_type)
    for name, path, spark_type in [
        ("title", "identificationModule.briefTitle", "string"),
        ("official_title", "identificationModule.officialTitle", "string"),
        ("lead_sponsor", "sponsorCollaboratorsModule.leadSponsor.name", "string"),
        ("sponsor_class", "sponsorCollaboratorsModule.leadSponsor.class", "string"),
        ("study_type", "designModule.studyType", "string"),
        ("phases", "designModule.phases", "array<string>"),
        ("enrollment", "designModule.enrollmentInfo.count", "bigint"),
        ("overall_status", "statusModule.overallStatus", "string"),
        ("start_date_raw", "statusModule.startDateStruct.date", "string"),
        ("conditions", "conditionsModule.conditions", "array<string>"),
        (
            "interventions",
            "armsInterventionsModule.interventions",
            "array<struct<type:string,name:string,description:string>>",
        ),
        ("min_age_raw", "eligibilityModule.minimumAge", "string"),
        ("max_age_raw", "eligibilityModule.maximumAge", "string"),
        ("sex", "eligibilityModule.sex", "string"),
        ("healthy_volunteers", "eligibilityModule.healthyVolunteers", "boolean"),
        ("criteria_text", "eligibilityModule.eligibilityCriteria", "string"),
    ]
}

HEADERS = SectionHeaders(inclusion="inclusion criteria", exclusion="exclusion criteria")

FACTS = FactSpec(
    instruction=(
        "Below are the entry rules of one medical study. Fill in each requested fact. "
        "Use only the given text, answer null for what it leaves unstated, and do not guess. "
        "A yes/no fact that the text does not support is false.\n\n"
    ),
    facts=(
        Fact(
            "min_bmi",
            "number",
            "Lowest body mass index, in kg/m2, at which a person may join. "
            "A growth-chart percentile is not such a value: answer null.",
        ),
        Fact(
            "max_bmi",
            "number",
            "Highest body mass index, in kg/m2, at which a person may join.",
        ),
        Fact(
            "hba1c_threshold",
            "number",
            "The HbA1c cut-off in percent. A cut-off in mmol/mol has to be converted.",
        ),
        Fact(
            "requires_diabetes",
            "flag",
            "Whether only people diagnosed with diabetes may join.",
        ),
        Fact(
            "excludes_diabetes",
            "flag",
            "Whether having diabetes bars a person, even if only one of its subtypes is named.",
        ),
        Fact(
            "excludes_prior_bariatric_surgery",
            "flag",
            "Whether an earlier weight-loss operation bars a person.",
        ),
        Fact(
            "excludes_pregnancy",
            "flag",
            "Whether being pregnant, nursing or planning a pregnancy bars a person.",
        ),
    ),
)

# An additional fact that ``backfill_new_fact`` adds to a table that already has the seven in FACTS.
HBA1C_DIRECTION = Fact(
    "hba1c_direction",
    "choice",
    "Whether a person's HbA1c must reach the cut-off to join (floor) or stay within it (ceiling). "
    "A rule among the exclusions has the opposite effect of the same rule among the inclusions.",
    options=("floor", "ceiling"),
)

# Report column name and SQL predicate for each eligibility restriction derived from a study's facts.
RESTRICTIONS = {
    "excl_pregnancy": "excludes_pregnancy",
    "excl_bariatric": "excludes_prior_bariatric_surgery",
    "excl_diabetes": "excludes_diabetes",
    "req_diabetes": "requires_diabetes",
    "has_hba1c_gate": "hba1c_threshold IS NOT NULL",
}

# Phrases known to cause extraction errors, keyed by their slice name in accuracy reports.
HARD_WORDINGS = {
    "subtype": ("insulin-dependent", "type 1 diabetes"),
    "units": ("mmol/mol",),
    "bands": ("bmi band",),
    "percentile": ("percentile",),
}

# Keywords that mark a line as relevant to each fact.
FACT_KEYWORDS = {
    "min_bmi": ("bmi", "body mass"),
    "max_bmi": ("bmi", "body mass"),
    "hba1c_threshold": ("a1c", "glycated", "glycosylated"),
    "requires_diabetes": ("diabet",),
    "excludes_diabetes": ("diabet",),
    "excludes_prior_bariatric_surgery": ("bariatric", "gastric", "surgery"),
    "excludes_pregnancy": ("pregnan", "breastfeed", "lactat", "nursing"),
}

# Run names used in the model service's call log.
PRODUCTION_RUN = "production"
FIRST_EVAL_RUN = "eval_first"
REFINED_EVAL_RUN = "eval_refined"
