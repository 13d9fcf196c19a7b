"""Constants for the health programme and its messaging server, used as job defaults."""

from datetime import UTC, datetime

# Local time is UTC-6 all year, so a local day starts at 06:00 UTC.
DAY_START_HOUR = 6
COUNTRY_PREFIX = "+52"
LANGUAGE = "spa"

# Maximum number of contacts the server accepts in one group or flow-start request.
REQUEST_BATCH_SIZE = 100

# Maximum column name length supported by downstream statistics packages.
MAX_COLUMN_NAME_LENGTH = 32

# Statuses that indicate whether an outgoing message was sent; all others are inconclusive.
FAILURE_STATUSES = ("failed", "errored")
SUCCESS_STATUSES = ("wired", "sent", "delivered")

# Groups monitored for undelivered messages.
MONITORED_GROUPS = (
    "PUERPERIUM",
    "PREGNANT",
    "ALTOPD",
    "Muerte",
    "AUXVO",
    "SE-T Pregnancy",
    "SE-T Baby",
    "SE-C Pregnancy",
    "SE-C Baby",
)

# Message filters for the recurring extracts requested by staff.
PREDEFINED_EXTRACTS = {
    "undelivered": {"direction": "out", "status": FAILURE_STATUSES},
    "drive": {
        "created_on": {"after": "2016-05-06T06:00Z", "before": "2016-05-07T06:00Z"}
    },
    "yes": {"folder": "flows", "text": ("si", "Si", "sí", "SI")},
    "recent_in": {"direction": "in", "created_on": {"after": "2016-01-01T00:00Z"}},
}

# Date of the enrolment drive, in the format staff enter it (DD/MM/YYYY).
ENROLMENT_DAY = "06/05/2016"

# Start timestamp for splitting the run history into 24-hour slices.
HISTORY_ANCHOR = datetime(2015, 5, 1, 23, 58, 24, 268244, tzinfo=UTC)

# Models train on data before this timestamp and score the rest.
TRAINING_CUTOFF = datetime(2016, 6, 1, tzinfo=UTC)

# The flow that collects the details needed to pay incentives in the third study arm.
INCENTIVE_FLOW = "incentivesCollect5"

# Contact field that stores the date of the last roster update.
STAMP_FIELD = "rp_datemodified"

# Roster date columns, and the placeholder staff enter to mean "any day now".
DATE_FIELDS = ("rp_duedate", "rp_apptdate")
DATE_PLACEHOLDER = "a punto"

# Roster columns that hold 0 or 1.
FLAG_FIELDS = (
    "rp_ispregnant",
    "rp_isaux_decl",
    "rp_isvocal_decl",
    "rp_isbeneficiary",
    "rp_ispuerperium",
    "rp_auxbb",
)

# Columns uploaded from each roster. Dicts map column names to contact field keys.
ENROLMENT_FIELDS = (
    "rp_name",
    "rp_duedate",
    "rp_ispregnant",
    "rp_isaux_decl",
    "rp_isvocal_decl",
    "rp_isbeneficiary",
    "rp_apptdate",
    "ext_clues",
    "ext_cl_treatmentarm",
)
ARM_FIELDS = ("rp_name", "ext_clues", "ext_folio", "ext_cl_treatmentarm")
RECOVERY_FIELDS = {
    "rp_ispregnant": "rp_ispregnant",
    "rp_isvocal_decl": "rp_isvocal_decl",
    "rp_duedate": "rp_duedate",
    "rp_auxbb": "rp_auxBB",
}
AGE_FIELDS = {"age": "rp_age"}

# The group of all participants.
ALL_PARTICIPANTS_GROUP = "ALL"

# A roster row qualifies for a group if every listed column has one of its allowed values.
GROUP_RULES = {
    ALL_PARTICIPANTS_GROUP: {},
    "PREGNANT": {"rp_ispregnant": ["1"]},
    "PUERPERIUM": {"rp_ispuerperium": ["1"]},
    "spillovers": {
        "rp_ispregnant": ["1"],
        "rp_isbeneficiary": ["0"],
        "rp_isaux_decl": ["0"],
        "rp_isvocal_decl": ["0"],
    },
    "NOT3": {"ext_cl_treatmentarm": ["1", "2"]},
    "T1": {"ext_cl_treatmentarm": ["1"]},
    "T2": {"ext_cl_treatmentarm": ["2"]},
    "T3": {"ext_cl_treatmentarm": ["3"]},
}

# Groups that each roster can assign.
ENROLMENT_GROUPS = ("PREGNANT", "spillovers", "NOT3", "T1", "T2", "T3")
ARM_GROUPS = ("T1", "T2", "T3")
RECOVERY_GROUPS = (ALL_PARTICIPANTS_GROUP, "PREGNANT", "PUERPERIUM")

# Study arms, and the groups derived from a contact's arm.
STUDY_ARMS = ("1", "2", "3")
STUDY_GROUPS = ("T1", "T2", "T3", "NOT3")

# Group membership changes applied when migrating a contact to the third arm.
MIGRATION_GROUP_ACTIONS = {
    "T3": "add",
    "NOT3": "remove",
    "T2": "remove",
    "T1": "remove",
}
