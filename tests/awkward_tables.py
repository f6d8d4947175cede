"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and CSV. Each table is split into
several files, so that jobs which rewrite only some files have others to leave untouched.
"""

import json
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, IntegerType, LongType

from devigil.sources.schemas import TIMESTAMP_NTZ, TABLE_SCHEMAS, TEXT, record

_EVENT_FIELDS = {
    "event_key": LongType(),
    "date_received": DateType(),
    "product_code": TEXT,
    "event_type": TEXT,
}
_LISTING_COLUMNS = (
    "manufacturer_name",
    "brand_name",
    "product_code",
    "device_class",
    "listing_status",
    "trace_code",
)
SCHEMAS = {
    **TABLE_SCHEMAS,
    "device_listings": record(
        listing_id=LongType(),
        extracted_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        **dict.fromkeys(_LISTING_COLUMNS, TEXT),
    ),
    "event_register": record(
        **_EVENT_FIELDS,
        health_professional=TEXT,
        device_count=IntegerType(),
        loaded_at=TIMESTAMP_NTZ,
    ),
    "event_changes": record(
        change_id=LongType(),
        **_EVENT_FIELDS,
        device_count=LongType(),
        report_source=TEXT,
        loaded_at=TIMESTAMP_NTZ,
    ),
}

REPORT_KEYS = [
    *map(str, range(1, 400)),
    "007",
    " 7",
    "+8",
    "x",
    "",
    "99999999999999999999",
]
BRANDS = [
    *["C", "B-C", "PLAIN"] * 4,
    *(
        None,
        "",
        "  ",
        "\t",
        " zor-ba d'or/2nd ",
        "ÉLAN ÖST·RA",
        "a\nMULTI\nb",
        "A_B",
        "AxB",
        "it's",
        "a\\b",
    ),
    *("${env:HOME}", "N/A", "n/a", " N/A", "junk", "Unknown"),
]
MANUFACTURERS = [
    *["A-B", "A"] * 5,
    *(
        None,
        "",
        " ",
        "unknown",
        " UNKNOWN ",
        "Unknown",
        "nordia\nworks",
        " NORDIA",
        "é-ü",
        "ABCDE",
        "ABCDEF",
    ),
    *(
        "ABCDEG",
        "abc-deg x",
        "XABCDEGX",
        "LONG" * 20,
        "LONG" * 20 + "S",
        "LONG" * 16,
        "LONG" * 15 + "LON",
    ),
]
PRODUCT_CODES = ["DYE"] * 5 + ["MUD", "MUD", "dye", "DYE ", "", None, "Unknown", "ZZZ"]
EVENT_TYPES = ["Death", "Injury"] * 4 + [
    "Malfunction",
    "Other",
    None,
    "",
    "Unknown",
    "DEATH",
    "Injury ",
    "Injury/Death",
]
DATE_STRINGS = [
    *["20250309", "20250310"] * 4,
    *(
        "20240229",
        "20241231",
        "20250101",
        "20250131",
        "20250630",
        "20250701",
        "20251205",
        "20251206",
        "20240101",
    ),
    *(
        "20240106",
        "20240107",
        "20200101",
        "20191231",
        "19000101",
        "20991231",
        "20250229",
        "2025031",
        "20250309\n",
    ),
    *(" 20250309", "2025-03-09", "２０２５０３０９", "00000000", "", None),
]
PROBLEM_TERMS = [
    *("Leak", "Leak", " Leak ", "leak", "Big Leak", "Torn, Cut", "Cut", "Clot"),
    *("100%", "a_b", "\tClot", ",", "", None),
]
LOAD_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 6, 30, 23, 59, 59, 120000),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 24),
]
SOURCE_FILES = [
    "heart-valves/DYE_20250105_20250111_1.json",
    "a/b/c_d.json",
    "plain",
    "/x",
    "é ü/_.json",
    "Z/z_1_2",
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    write_tables(
        output_dir,
        {
            "raw_reports": _make_raw_reports(rng),
            "landed_files": _make_landed_files(rng),
            "api_pages": _make_api_pages(rng),
            "device_listings": _make_device_listings(rng),
            "event_register": [_make_event(rng, key) for key in range(60)],
            "event_changes": [
                {
                    **_make_event(rng, rng.choice([None, 3, 3, *range(40, 80)])),
                    "change_id": change_id,
                }
                | {"device_count": rng.choice([None, 1, 2**40])}
                for change_id in range(150)
            ],
            "backfill_requests": _make_backfill_requests(rng),
            "name_rules": _make_name_rules(),
            "problem_rules": _make_problem_rules(),
            "code_list_files": [
                {"file_name": "empty.csv", "body": ""},
                {"file_name": "cut.csv", "body": 'h\n"a,b'},
            ],
        },
    )


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir()
        rows = tables.get(name, [])
        rows_per_file = len(rows) // 3 + 1
        for part in range(3):
            arrow_table = pa.Table.from_pylist(
                rows[part * rows_per_file : (part + 1) * rows_per_file],
                to_arrow_schema(schema),
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _random_list(rng, make_element):
    """Return None or a list of zero to three generated elements."""
    length = rng.choice([None, 0, 1, 1, 1, 1, 2, 2, 3])
    return None if length is None else [make_element() for _ in range(length)]


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _make_report(rng, key):
    def make_problem_terms():
        return _random_list(rng, lambda: rng.choice(PROBLEM_TERMS))

    def make_device():
        openfda = {
            "device_class": rng.choice(
                ["3"] * 12 + ["2", "03", " 2\t", "2.5", "", "-1", "2147483648", None]
            ),
            "device_name": rng.choice(["Valve", "Élan", "zone", None]),
        }
        return {
            "brand_name": rng.choice(BRANDS),
            "manufacturer_d_name": rng.choice(MANUFACTURERS),
            "device_operator": rng.choice(["NURSE", "", None]),
            "device_report_product_code": rng.choice(PRODUCT_CODES),
            "generic_name": rng.choice(["VALVE", "SENSOR", "", None]),
            "openfda": _maybe_null(rng, openfda),
        }

    return {
        "mdr_report_key": key,
        "listing_id": rng.choice([None, 999, *range(12)]),
        "date_received": rng.choice(DATE_STRINGS),
        "event_type": rng.choice(EVENT_TYPES),
        "health_professional": rng.choice(["Y", "N", "y", "", None]),
        "device": _random_list(rng, lambda: _maybe_null(rng, make_device())),
        "patient": _random_list(
            rng, lambda: _maybe_null(rng, {"patient_problems": make_problem_terms()})
        ),
        "product_problems": make_problem_terms(),
        "event_text": rng.choice([None, "", 'It "failed".\n', "heart \U0001fac0 ok"]),
    }


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 5)


def _make_raw_reports(rng):
    file_loads = [
        (loaded_at, source_file)
        for loaded_at in LOAD_TIMESTAMPS
        for source_file in SOURCE_FILES
    ]
    rows = [
        {**_make_report(rng, key), "loaded_at": loaded_at, "source_file": source_file}
        for key in REPORT_KEYS
        for loaded_at, source_file in rng.sample(file_loads, rng.choice([1, 1, 2, 5]))
    ]
    return sorted(_add_duplicates(rng, rows), key=lambda row: row["source_file"])


def _make_documents(rng, count):
    reports = [
        _make_report(rng, rng.choice([None, 12, 5000, "5001", *REPORT_KEYS[:30]]))
        for _ in range(count)
    ]
    return [
        {name: value for name, value in report.items() if rng.random() < 0.9}
        for report in reports
    ]


def _make_landed_files(rng):
    def make_json_array(count):
        return json.dumps(_make_documents(rng, count), indent=rng.choice([None, 1]))

    malformed_records = [
        None,
        3,
        {"mdr_report_key": "600", "device": "none", "event_type": "Death"},
        {
            "mdr_report_key": "601",
            "device": {"brand_name": "X"},
            "Event_Type": "Death",
            "other": [{"a": 1}],
        },
        {
            "mdr_report_key": "602",
            "device": [7, {"brand_name": "X"}],
            "date_received": 20250309,
            "listing_id": "x",
        },
    ]
    early = datetime(2025, 11, 2, 1, 30)
    late = datetime(2025, 12, 6, 0, 0, 0, 500)
    files = [
        (SOURCE_FILES[0], early, make_json_array(9)),
        (SOURCE_FILES[0], late, make_json_array(30)),
        (SOURCE_FILES[1], early, make_json_array(5)),
        (SOURCE_FILES[1], late, make_json_array(5)[:-9]),
        (SOURCE_FILES[2], late, " [ ]\n"),
        (SOURCE_FILES[4], early, "{}"),
        (SOURCE_FILES[4], late, make_json_array(4)),
        ("new/a.json", late, make_json_array(30)),
        ("new/b.json", early, make_json_array(30)),
        ("new/misshapen.json", early, json.dumps(malformed_records)),
        ("new/nothing.json", early, "[]"),
        ("new/blank.json", early, ""),
        ("new/null.json", early, "null"),
        ("new/twice.json", early, make_json_array(2) * 2),
        ("new/object.json", early, '{"mdr_report_key": "700"}'),
        ("new/quotes.json", early, "[{'mdr_report_key': '701'}]"),
    ]
    return _add_duplicates(
        rng, [dict(zip(("source_file", "landed_at", "body"), file)) for file in files]
    )


def _make_api_pages(rng):
    def make_response(total, limit):
        meta = {
            "results": {
                name: value
                for name, value in (("total", total), ("limit", limit))
                if value is not None
            }
        }
        valid_body = json.dumps(
            {"meta": meta, "results": _make_documents(rng, rng.choice([0, 2, 2, 2, 3]))}
        )
        bad_responses = [
            (200, valid_body[:-3]),
            (200, None),
            (200, '{"results": 1}'),
            (500, valid_body),
            (404, "{}"),
            (503, "<html>"),
        ]
        return (200, valid_body) if rng.random() < 0.8 else rng.choice(bad_responses)

    rows = []
    for request_id in range(60):
        total, limit = rng.choice([None, 0, -1, 2, 4, 5, 5, 9]), rng.choice(
            [None, 0, 2, 2, 2, 3]
        )
        request = {
            "request_id": request_id,
            "product_code": rng.choice(["DYE", "../x"]),
            "start_date": "1",
        }
        for attempt in range(1, rng.choice([2, 2, 3])):
            for skip in rng.choice([[0], [0, 2], [0, 2, 4], [0, 3], [2]]):
                status, body = make_response(total, limit)
                rows.append(
                    request
                    | dict(
                        attempt=attempt,
                        page_skip=skip,
                        http_status=status,
                        body=body,
                        end_date="2",
                    )
                )
    return _add_duplicates(rng, rows)


def _make_device_listings(rng):
    extract_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 7, 1),
        datetime(2024, 12, 31, 0, 0, 0, 1),
    ]
    extract_times += [
        datetime(2025, 1, 1),
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30),
    ]
    rows = []
    for listing_id in range(40):
        listing = {"listing_id": listing_id, **dict.fromkeys(_LISTING_COLUMNS, "a")}
        for extracted_at in extract_times:
            listing = {
                **listing,
                rng.choice(_LISTING_COLUMNS): rng.choice(["a", "a", "b", "", None]),
            }
            if rng.random() < 0.7:
                rows.append(
                    {
                        **listing,
                        "extracted_at": extracted_at,
                        "updated_at": rng.choice(LOAD_TIMESTAMPS),
                    }
                )
    return _add_duplicates(rng, rows)


def _make_event(rng, key):
    dates = [
        None,
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2025, 9, 1),
        date(2025, 10, 31),
        date(2025, 11, 1),
    ]
    return {
        "event_key": key,
        "date_received": rng.choice(dates),
        "product_code": rng.choice(["DYE", "MUD", "", None]),
        "event_type": rng.choice(EVENT_TYPES),
        "health_professional": rng.choice(["Y", None]),
        "device_count": rng.choice([None, 1, 2]),
        "report_source": rng.choice(["clinic", None]),
        "loaded_at": rng.choice(LOAD_TIMESTAMPS),
    }


def _make_backfill_requests(rng):
    date_ranges = [
        "20250309",
        " 20250308 , 20250311",
        "20241230,20250102",
        "20250310,20250309",
        "20250309,",
        ",",
        "",
        None,
    ]
    date_ranges += [
        "20250229",
        "20250309-20250310",
        "20250309,20250309,20250310",
        "\t20250309",
        "20250309,20250309",
    ]
    return [
        {
            "backfill_id": backfill_id,
            "product_code": rng.choice(PRODUCT_CODES),
            "date_range": date_range,
        }
        for backfill_id, date_range in enumerate(date_ranges * 3)
    ]


def _make_name_rules():
    rules = [
        (90, "brand", "%b", True, "Ends In B"),
        (10, "brand", "%multi%", True, "Multi Line"),
        (20, "brand", "A_B", False, "Underscore"),
        (30, "brand", "IT'S", True, "It's ${user.name}"),
        (40, "brand", "a\\b", False, "Back\\slash"),
        (50, "brand", "${env:HOME}", False, "Dollar"),
        (60, "brand", "N/A", False, "Unknown"),
        (70, "brand", "j%k", True, None),
        (80, "brand", " %  %", False, "Spaces"),
        (85, "brand", "  ", False, "Never"),
        (2**40, "manufacturer", "", False, None),
        (-1, "manufacturer", "UNKNOWN", True, None),
        (110, "manufacturer", "NORDIA%", True, "Nordia"),
        (120, "manufacturer", "É%", True, "Accented"),
        (130, "packaging", "%", True, "Never"),
    ]
    return [dict(zip(TABLE_SCHEMAS["name_rules"].names, rule)) for rule in rules]


def _make_problem_rules():
    patterns = [
        ("Leak", "Leaks", 3),
        ("%Leak%", "Broad", 3),
        ("Torn, Cut", "Whole", 1),
        ("Cut", "Leaks", 9),
    ]
    patterns += [("%lot", "Zed", 4), ("a_b", "Literal", 8), ("Leak", "Shadowed", 0)]
    scopes = [
        ("patient", "Death"),
        ("product", "Death"),
        ("product", "Injury"),
        ("product", "Unknown"),
        ("x", "Death"),
    ]
    rules = [(*scope, *pattern) for scope in scopes for pattern in patterns]
    return [
        dict(zip(TABLE_SCHEMAS["problem_rules"].names, (index, *rule)))
        for index, rule in enumerate(rules)
    ][::-1]
