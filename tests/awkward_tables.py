"""Generate small landing tables dominated by edge-case values.

All data is synthetic, including the contacts, phone numbers and malformed API pages.
Values are sampled from short lists so that nulls, ties, duplicates and boundaries often coincide.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from flowlytics.programme import FLAG_FIELDS, HISTORY_ANCHOR
from flowlytics.sources.schemas import TABLE_SCHEMAS

TEXTS = [
    *[
        "si",
        "Si",
        " si ",
        "no",
        "NA",
        " NA",
        "0",
        "027",
        "null",
        "#x",
        "\\",
        'a\\"b',
        '"',
        '"\0',
    ],
    *["it's; ok, –…", "Ñandú $5 1ª ü É", "⏎☭😀", "ｚ"],
    *[
        None,
        "",
        " ",
        "\t\xa0x\N{EM SPACE}",
        "a\r\nb",
        "a\r,\nb",
        "\r\r\n\n",
        "a\rb",
        "a\n",
    ],
]
NODES = [*"abcdefg", "ｚ", "😀", "", None]
FLOWS = ["f1", "f1", "f1", "f2", "f3", "undefined", "", None]
FLOW_NAMES = ["incentivesCollect5", "IncentivesCollect5", "aviso", "", None]
EXIT_TYPES = [
    "completed",
    "completed",
    "expired",
    "expired",
    "interrupted",
    "open",
    "",
    None,
]
LABELS = ["acepta", "Acepta", "operador", "trato", "comentario", "0", "", "a.b", "sí,"]
CATEGORIES = ["Si", "No", "si", "Other", "", None]
GROUPS = [
    "PREGNANT",
    "Pregnant",
    "T1",
    "T2",
    "T3",
    "NOT3",
    "ALL",
    "SE-T Baby",
    " T1",
    "",
    None,
]
STATUSES = (
    ["delivered"] * 3 + ["failed"] * 6 + ["errored", "wired", "queued", "Failed", None]
)
CLINICS = ["C1", "C1", "C2", "C3", "C4", "C5", "C6", " C1", "c1", "NA", "", None]
FLAGS = ["0", "0", "0", "1", "1", "1", " 1", "si", "", None]
NUMBERS = [f"55000000{number:02}" for number in range(0, 40, 3)]
TYPED_PHONES = [
    *NUMBERS,
    *[
        "55 0000 0003",
        "5500000004",
        "550000003",
        "55000000033",
        "5500000030\n",
        "55-00000003",
    ],
    *[
        "525500000003",
        "52 5500000006",
        "525500000009",
        "tel:+525500000003",
        " ",
        "",
        None,
    ],
]
DATES = [
    *["06/05/2016"] * 8,
    *[
        "6/5/2016",
        "31/05/2016",
        "01/06/2016",
        "29/02/2016",
        "29/02/2015",
        "31/04/2016",
        "0/1/2016",
    ],
    *[
        "01/01/1900",
        "31/12/1899",
        "31/12/2999",
        "6/5/16",
        "2016-05-06",
        " 6/5/2016",
        "6/5/2016\n",
    ],
    *["a punto", "finales de mayo", "😀" * 10, "٦/٥/2016", "", None],
]
FIELD_KEYS = [
    *["rp_name", "rp_age", "rp_duedate", "rp_ispregnant", "rp_auxBB", "rp_auxbb"],
    *["a.b", "a`b", 'a,"b', "", "k" * 25, "k" * 26, "ñ" * 25],
]
NUMERIC_TEXTS = ["12", "-3.5", "1.", ".5", "1e3", "12\n", "1234567"]
TIME_BOUNDARIES = [
    HISTORY_ANCHOR,
    datetime(2016, 1, 1, 6, tzinfo=UTC),
    datetime(2016, 3, 13, 6, tzinfo=UTC),
    datetime(2016, 5, 1, tzinfo=UTC),
    datetime(2016, 5, 1, 6, tzinfo=UTC),
    datetime(2016, 6, 1, tzinfo=UTC),
    HISTORY_ANCHOR + timedelta(days=410),
    datetime(2016, 6, 30, 6, tzinfo=UTC),
]
BOUNDARY_OFFSETS_SECONDS = [
    0,
    0,
    1e-6,
    -1e-6,
    1800,
    1800.000001,
    3600,
    -86400,
    86400,
    86400.000001,
    604800,
]
ENDPOINTS = ["runs", "contacts", "groups", "messages"] * 3 + ["", "a/b"]
MALFORMED_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        "<html>",
        '{"wait": 30}',
        '{"results": null}',
        '{"results": {}}',
    ],
    *[
        '{"results": [{"id": 1}',
        '{"results": [{"id": 1}]} x',
        '{"results": [{"id": 1}]}{}',
    ],
    *["{'results': [{'id': 1}]}", '[{"results": [{"id": 1}]}]', '{"results": "[]"}'],
]
PROMPTS = [
    *[
        '{"spa": "Hola\\n\\u00f1", "eng": "Hi"}',
        '{"eng": "Hi"}',
        '{"spa": null}',
        '{"spa": 7}',
    ],
    *[
        '{"spa": ""}',
        '{"spa": {"a": "b"}}',
        '{"spa": "x"} y',
        '["spa"]',
        "espacio",
        "",
        None,
    ],
]


class EdgeCaseTableGenerator:
    """Generate test rows with one method per landing table. Deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.uuids = [f"c{i:02}" for i in range(38)] + ["ｚ", "😀"]

    def all(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in TABLE_SCHEMAS}

    def flow_runs(self):
        versions = {}
        for _ in range(400):
            version = self._run(self.random.randrange(260))
            versions[version["id"], version["modified_on"]] = version
        return self._with_repeats(list(versions.values()))

    def messages(self):
        return self._with_repeats(
            [self._message(message_id) for message_id in range(900)]
        )

    def contacts(self):
        return [self._contact(uuid) for uuid in self.uuids]

    def contacts_later(self):
        generator = EdgeCaseTableGenerator(seed=len(self.uuids))
        return [
            generator._contact(uuid)
            for uuid in [*self.uuids[5:], "new 1", "new 2", "new 3"]
        ] + [
            generator._contact(f"created {digit}") | {"phone": f"+52550000000{digit}"}
            for digit in "34"
        ]

    def flows(self):
        first_stored_flow = {
            "seq": 3,
            "listing": "stored",
            "uuid": "f1",
            "name": "incentivesCollect5",
        }
        return [first_stored_flow] + [
            {
                "seq": seq,
                "listing": self.pick(["live", "Stored"] + ["stored"] * (seq > 3)),
                "uuid": self.pick(["f1", "f2", "f9"]),
                "name": self.pick(FLOW_NAMES),
                "archived": self.pick([True, False, None]),
                "labels": self._some(self._group, 3),
                "expires": self.pick([0, 720, None]),
                "created_on": self._or_none(self._time()),
            }
            for seq in range(0, 30, 2)
        ]

    def flow_definitions(self):
        return [
            {
                "fetch_no": fetch_no,
                "requested_uuid": "f1",
                "flows": self._some(self._definition, 3),
            }
            for fetch_no in range(12)
        ]

    def contact_fields(self):
        field_types = {
            "rp_age": "numeric",
            "rp_duedate": "datetime",
            "unused": "numeric",
            "a.b": "odd",
        }
        field_types |= {f"key {i}": "text" for i in range(20)}
        return [
            {"key": key, "label": self.pick(TEXTS), "value_type": value_type}
            for key, value_type in field_types.items()
        ]

    def clinics(self):
        treatment_arms = ["1", "2", "3", " 3", "0", "NA", "", None]
        return [
            {"clues": self.pick(CLINICS), "cl_treatmentarm": self.pick(treatment_arms)}
            for _ in range(20)
        ]

    def api_pages(self):
        return [
            {
                "page_id": page_id,
                "endpoint": (endpoint := self.pick(ENDPOINTS)),
                "fetched_at": self._time(),
                "body": self.pick(
                    [self.pick(MALFORMED_BODIES)] + [self._body(endpoint)] * 2
                ),
            }
            for page_id in range(150)
        ]

    def change_requests(self):
        targets = {
            "set": FIELD_KEYS,
            "add": GROUPS,
            "remove": GROUPS,
            "start": FLOW_NAMES,
        }
        return [
            {
                "request_id": request_id,
                "urn": self._urn(),
                "action": (action := self.pick([*targets, *targets, "ADD", None])),
                "target": self.pick(targets.get(action, GROUPS)),
                "new_value": self.pick(TEXTS),
            }
            for request_id in self.random.sample(range(-50, 1000), 400)
        ]

    def processed_contacts(self):
        timestamps = [
            "2016-05-06T06:00:00.000Z",
            "2016-05-07T06:00:00.000Z",
            "2016-05-07",
            "2016-05-1",
        ]
        timestamps += [
            " 2016-05-06T06:00:00.001Z\xa0",
            "2016-05-07 23:00:00",
            "2016-05-32",
            "NA",
            None,
        ]
        return self._with_repeats(
            [
                self._any_cells("processed_contacts")
                | {"contact_created_on": self.pick(timestamps)}
                | {
                    name: self.pick([*FLAGS, " 0"])
                    for name in ("has_duedate", "has_apptdate")
                }
                for _ in range(120)
            ]
            + [{}]
        )

    def roster_rows(self):
        sheets = ["enrol", "enrol", "arms", "recover", "migrate", "ages", "Enrol"]
        return [
            self._any_cells("roster_rows")
            | {name: self.pick(FLAGS) for name in FLAG_FIELDS}
            | {name: self.pick(DATES) for name in ("date", "rp_duedate", "rp_apptdate")}
            | {"phone": self.pick(TYPED_PHONES), "ext_clues": self.pick(CLINICS)}
            | {"row_id": row_id, "sheet": self.pick(sheets)}
            for row_id in self.random.sample(range(1000), 300)
        ] + [
            {"row_id": -i, "sheet": sheet, "date": "06/05/2016", "phone": NUMBERS[0]}
            for i, sheet in enumerate(sheets, 1)
        ]

    def field_reports(self):
        counts = [*NUMERIC_TEXTS, " 7 ", "007", "0", "999999", "", None]
        reports = [
            self._any_cells("field_reports")
            | {name: self.pick(FLAGS) for name in ("se_hizo", "problemas_senal")}
            | {
                name: self.pick(counts)
                for name in ("num_asistentes", "num_altas", "num_celulares")
            }
            | {"sheet": "south", "clues": self.pick(CLINICS), "fecha": self.pick(DATES)}
            for _ in range(60)
        ]
        return [
            row | {"row_id": row_id}
            for row_id, row in enumerate(self._with_repeats(reports))
        ]

    def _run(self, run_id):
        def make_answer():
            return self._visit() | {
                "value": self.pick(TEXTS),
                "category": self.pick(CATEGORIES),
            }

        labels = self.random.sample(LABELS, self.random.randrange(5))
        return {
            "id": run_id,
            "flow": {"uuid": self.pick(FLOWS), "name": self.pick(TEXTS)},
            "contact": self._contact_named(),
            "responded": self.pick([True, False]),
            "created_on": self._time(),
            "modified_on": self._time(),
            "exited_on": self._or_none(self._time()),
            "exit_type": self.pick(EXIT_TYPES),
            "path": self._some(self._visit, 12),
            "values": self._or_none(
                {label: self._or_none(make_answer()) for label in labels}
            ),
        }

    def _message(self, message_id):
        return {
            "id": message_id,
            "broadcast": self.pick([None, 7]),
            "contact": self._contact_named(),
            "urn": self._urn(),
            "channel": self._or_none({"uuid": self.pick(["k1", "k2", "", None])}),
            "direction": self.pick(["in", "in", "out", "out", "out", "out", "IN"]),
            "folder": self.pick(["inbox", "inbox", "Inbox", "sent", None]),
            "status": self.pick(STATUSES),
            "text": self.pick(TEXTS),
            "created_on": self._time(),
            "sent_on": self._or_none(self._time()),
        }

    def _contact(self, uuid):
        keys = self.random.sample(FIELD_KEYS, self.random.randrange(9))
        fields = {
            key: self.pick(self.pick([TEXTS, DATES, NUMERIC_TEXTS])) for key in keys
        }
        return {
            "uuid": uuid,
            "name": self.pick(TEXTS),
            "phone": self.pick(
                [f"+52{number}" for number in NUMBERS] + ["+52", "+", "", None]
            ),
            "urns": self._some(self._urn, 2),
            "groups": self._some(self._group, 5),
            "fields": self._or_none(fields | {"ext_clues": self.pick(CLINICS)}),
            "blocked": self.random.random() < 0.1,
            "stopped": self.random.random() < 0.1,
            "created_on": self._time(),
            "modified_on": self.pick(TIME_BOUNDARIES[:3]),
        }

    def _definition(self):
        def make_action():
            return {
                "type": self.pick(["reply", "save", None]),
                "msg": self.pick(PROMPTS),
            }

        def make_rule():
            return {"destination": self.pick([*NODES, "nowhere"])}

        def make_action_set():
            return {
                "uuid": self.pick(NODES),
                "actions": self._some(make_action, 4),
                **make_rule(),
            }

        def make_rule_set():
            return {"uuid": self.pick(NODES), "rules": self._some(make_rule, 3)}

        return {
            "metadata": self._or_none(
                {"uuid": self.pick(["f1", "f2", "f3", "f4", "f5", None])}
            ),
            "entry": self.pick(NODES),
            "action_sets": self._some(make_action_set, 14),
            "rule_sets": self._some(make_rule_set, 5),
        }

    def _body(self, endpoint):
        def make_record():
            if endpoint == "runs":
                record = self._run(self.pick([1, 2, 3, 4, -5, 6, None, "7", 7.5]))
                record["responded"] = self.pick([True, False, None, "true", 1])
            elif endpoint == "messages":
                record = self._message(self.pick([*range(20), None, "7"]))
            elif endpoint == "contacts":
                record = self._contact(
                    self.pick([*self.uuids, "new1", "new2", "", None])
                )
            else:
                record = self._group() | {"count": self.pick([3, 0, None, "3"])}
            record |= self.pick(
                [{}, {}, {"modified_on": "2016-02-30T06:00:00.000000Z"}]
            )
            record |= self.pick(
                [{}, {}, {"created_on": "pendiente", "ID": 9, "x.y": [[1], {"": 2}]}]
            )
            return self.pick(
                [record] * 8 + [{}, 5, [record], '{"id": 1, "uuid": "c01"}']
            )

        results = self._some(make_record, 5) or []
        return json.dumps(
            {"results": results}, default="{:%Y-%m-%dT%H:%M:%S.%f}Z".format
        )

    def _visit(self):
        return {
            "node": self.pick(NODES[:2] * 4 + NODES),
            "time": self._or_none(self._time()),
        }

    def _contact_named(self):
        uuid = self.pick(["c00"] * 20 + self.uuids + ["stranger", "", None, None])
        return {"uuid": uuid, "name": self.pick(TEXTS)}

    def _group(self):
        return {
            "uuid": self.pick(["g1", "g2", "g3", "", None]),
            "name": self.pick(GROUPS),
        }

    def _urn(self):
        known_urns = [f"tel:+52{number}" for number in NUMBERS[:6]]
        return self.pick(
            [*known_urns, *(f"ext:{i}" for i in range(20)), "tel:", "", None]
        )

    def _time(self):
        return self.pick(TIME_BOUNDARIES) + timedelta(
            seconds=self.pick(BOUNDARY_OFFSETS_SECONDS)
        )

    def _any_cells(self, table_name):
        return {name: self.pick(TEXTS) for name in TABLE_SCHEMAS[table_name].names}

    def _or_none(self, value):
        return None if self.random.random() < 0.1 else value

    def _some(self, factory, max_items):
        return self._or_none(
            [self._or_none(factory()) for _ in range(self.random.randint(0, max_items))]
        )

    def _with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))
