"""Record layouts for raw flight lines: 17 fields, split at every comma."""

from gaugeway.delays.features import SCHEDULE_COLUMNS
from gaugeway.sources.records import RecordLayout
from gaugeway.sources.schemas import FLIGHT_SCHEMA

# Airport ids are only used as identifiers here, so they are kept as strings.
_RECORD_FIELDS = {**FLIGHT_SCHEMA, "org_id": "string", "dest_id": "string"}
_INT_DAY_FIELDS = {**_RECORD_FIELDS, "dofm": "int", "dofw": "int"}

# Completed flights. Cancelled flights have no actual times and are rejected.
FLIGHT_LAYOUT = RecordLayout(",", _RECORD_FIELDS, allow_extra=True)

# Training examples, whose day fields must also parse as integers.
EXAMPLE_LAYOUT = RecordLayout(",", _INT_DAY_FIELDS, allow_extra=True)

# Flights to score, for which only the schedule fields need values.
SCHEDULE_LAYOUT = RecordLayout(
    ",",
    {
        name: type_name if name in SCHEDULE_COLUMNS else None
        for name, type_name in _INT_DAY_FIELDS.items()
    },
    allow_extra=True,
)
