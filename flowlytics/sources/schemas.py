"""Explicit schemas for the landed tables and the step log. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_fields(names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), STRING)


NAMED_REF_SCHEMA = record(uuid=STRING, name=STRING)

RUN_SCHEMA = record(
    id=LONG,
    flow=NAMED_REF_SCHEMA,
    contact=NAMED_REF_SCHEMA,
    responded=BOOLEAN,
    created_on=TIMESTAMP,
    modified_on=TIMESTAMP,
    exited_on=TIMESTAMP,
    exit_type=STRING,
    path=ArrayType(record(node=STRING, time=TIMESTAMP)),
    values=MapType(
        STRING, record(node=STRING, time=TIMESTAMP, value=STRING, category=STRING)
    ),
)

MESSAGE_SCHEMA = record(
    id=LONG,
    broadcast=LONG,
    contact=NAMED_REF_SCHEMA,
    urn=STRING,
    channel=NAMED_REF_SCHEMA,
    **_string_fields("direction folder status text"),
    created_on=TIMESTAMP,
    sent_on=TIMESTAMP,
)

FLAT_MESSAGE_SCHEMA = record(
    id=LONG,
    broadcast=LONG,
    **_string_fields("contact_uuid contact_name urn channel_uuid channel_name"),
    **_string_fields("direction folder status text"),
    created_on=TIMESTAMP,
    sent_on=TIMESTAMP,
)

CONTACT_SCHEMA = record(
    **_string_fields("uuid name language phone"),
    urns=STRING_ARRAY,
    groups=ArrayType(NAMED_REF_SCHEMA),
    fields=MapType(STRING, STRING),
    blocked=BOOLEAN,
    stopped=BOOLEAN,
    created_on=TIMESTAMP,
    modified_on=TIMESTAMP,
)

GROUP_SCHEMA = record(uuid=STRING, name=STRING, query=STRING, count=LONG)

FLOW_SCHEMA = record(
    seq=LONG,
    **_string_fields("listing uuid name"),
    archived=BOOLEAN,
    labels=ArrayType(NAMED_REF_SCHEMA),
    expires=INT,
    created_on=TIMESTAMP,
)

_ACTION_SET_SCHEMA = record(
    uuid=STRING, destination=STRING, actions=ArrayType(record(type=STRING, msg=STRING))
)
_RULE_SCHEMA = record(category=STRING, destination=STRING)
_DEFINITION_SCHEMA = record(
    metadata=record(uuid=STRING, name=STRING, revision=INT),
    entry=STRING,
    action_sets=ArrayType(_ACTION_SET_SCHEMA),
    rule_sets=ArrayType(
        record(uuid=STRING, label=STRING, rules=ArrayType(_RULE_SCHEMA))
    ),
)

TABLE_SCHEMAS = {
    "flow_runs": RUN_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "contacts": CONTACT_SCHEMA,
    "contacts_later": CONTACT_SCHEMA,
    "flows": FLOW_SCHEMA,
    "flow_definitions": record(
        fetch_no=LONG, requested_uuid=STRING, flows=ArrayType(_DEFINITION_SCHEMA)
    ),
    "contact_fields": record(**_string_fields("key label value_type")),
    "clinics": record(**_string_fields("clues cl_treatmentarm clinic_name area")),
    "api_pages": record(
        page_id=LONG, endpoint=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "change_requests": record(
        request_id=LONG,
        requested_on=TIMESTAMP,
        **_string_fields("urn action target new_value"),
    ),
    "processed_contacts": record(
        **_string_fields(
            "contact phone contact_created_on has_duedate has_apptdate fields_rp_name"
            " fields_rp_isbeneficiary fields_rp_ispregnant fields_rp_isaux_decl"
            " fields_rp_isvocal_decl fields_rp_duedate fields_rp_apptdate"
        )
    ),
    "roster_rows": record(
        row_id=LONG,
        **_string_fields(
            "sheet phone date rp_name rp_duedate rp_apptdate rp_ispregnant rp_isaux_decl"
            " rp_isvocal_decl rp_isbeneficiary rp_ispuerperium rp_auxbb ext_clues ext_folio age"
        ),
    ),
    "field_reports": record(
        row_id=LONG,
        **_string_fields(
            "sheet numero clues nombre_de_clinica fecha iniciales se_hizo por_que_no empezo_alta"
            " empezo_prueba problemas_senal se_resolvio que_hicieron num_asistentes num_vocales"
            " num_altas num_altas_vocales num_celulares observaciones"
        ),
    ),
}

STEP_SCHEMA = record(
    id=LONG,
    **_string_fields("flow_uuid flow_name contact_uuid contact_name"),
    responded=BOOLEAN,
    created_on=TIMESTAMP,
    modified_on=TIMESTAMP,
    exited_on=TIMESTAMP,
    exit_type=STRING,
    node=STRING,
    time=TIMESTAMP,
    **_string_fields("origin label category value type text"),
    mistakes=INT,
    order=INT,
)
