"""Edge-case test tables with ties, nulls, duplicates and boundary values.

All data is synthetic, including the phone numbers and malformed text. Values are sampled
from short lists to force key collisions and exercise every tie-breaker.
"""

import random
import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from daylake.days import span, to_date
from daylake.feeds import FEED_TABLES

SETTINGS_TABLES = ("feed_config", "date_blocks")
TICK = timedelta(microseconds=1)

DAYS = [
    20250309,
    20251028,
    20251203,
    *span(20251029, 20251202)[::2],
    20251110,
    20251115,
    20251117,
    20251201,
]
SUBSCRIBERS = [7, 7, 7, 7, 1, 2, 3, -4, 0, 9990000000001]
TIMESTAMPS = [
    datetime(2025, 11, 10, 23, 59) + timedelta(seconds=seconds) + ticks * TICK
    for seconds in (0, 59, 60, 120, 180, 3600)
    for ticks in (-1, 0, 1)
] + [
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(1970, 1, 1),
    datetime(2025, 3, 9, 0, 30),
    datetime(2035, 1, 1),
]
VALIDITY_TIMESTAMPS = [
    datetime(2025, month, day) - ticks * TICK
    for month, day in (
        (1, 1),
        (10, 28),
        (10, 29),
        (10, 30),
        (11, 5),
        (11, 6),
        (11, 7),
        (12, 2),
        (12, 3),
    )
    for ticks in (0, 1)
] + [datetime(2099, 12, 31)]
NUMBERS = ["131", "12345", "123456", "１２３４５６", "9990000000002", ""]
TIME_TEXT = [
    *(
        "2025-11-10 00:00:00",
        " 2025-11-10 23:59:59 ",
        "2025-11-10 24:00:00",
        "2025-11-10 10:00:60",
    ),
    *(
        "2025-02-29 10:00:00",
        "2025-11-10T10:00:00",
        "2025-11-10 1:00:00",
        "2025-03-09 00:30:00",
        "0000-01-01 00:00:00",
    ),
]
AMOUNT_TEXT = [
    "150.00",
    "0",
    " 7.5 ",
    "1.",
    ".5",
    "1.234",
    "-3.10",
    "NaN",
    "1e3",
    "9" * 16 + ".99",
    "9" * 17,
    "٣",
]

VALUES_BY_TYPE = {
    pa.string(): ["", " ", "a", "A", "a ", "ñ", "😀", "～"],
    pa.int32(): [-1, 0, 1, 2, 5],
    pa.int64(): [-1, 0, 1, 2, 5, 5_000_000_000],
    pa.float64(): [-2.5, 0.0, 1.25, 30.5, float("nan"), float("inf"), float("-inf")],
    pa.decimal128(18, 2): [
        Decimal(text) for text in ("-1.50", "0.00", "1.50", "20.00", "9" * 16 + ".99")
    ],
    pa.timestamp("us"): TIMESTAMPS,
}
FEED_VALUES = {
    "msisdn_key": SUBSCRIBERS,
    "msg_unique_id_enrich": range(40),
    "date_key": [20251110, 20251109, 19700101, 20351231, 20251131],
    "hr": [0, 5, 23, 24, -1],
    "msisdn": [
        "9990000000002",
        "+9990000000002",
        " 9990000002 ",
        "++9990000000002",
        "999000000",
        "9990000000002\n",
    ],
    "dt": [
        "20251110",
        " 2025-11-10 ",
        "2025-1110",
        "2-0251110",
        "20251131",
        "00000101",
        "00010101",
        "20251110\n",
        "",
    ],
    "transaction_date_time": TIME_TEXT,
    "charging_amount": [*AMOUNT_TEXT, "1,500.00", ""],
    "status": ["SUCCESS", " success ", "FAILURE", "failure", "PENDING", "\tSUCCESS"],
    "channel_name": ["USSD", " ussd", "APP"],
    "product_id": ["P1", "p1", "P2"],
    "activation_time": VALIDITY_TIMESTAMPS,
    "expiry_time": VALIDITY_TIMESTAMPS,
    "subscribercreateddeleted": ["CREATED"] * 150 + ["deleted", "DELETED"],
    "adjustment_type_enrich": ["REFILL", "refill", "LOAN"],
    "record_type": ["MOC"] * 5 + ["moc", "MTC", "SMSMO"],
    "call_status": ["ANSWERED"] * 5 + ["BUSY"],
    "standarized_terminating": NUMBERS,
    "otherpartymsisdn": NUMBERS,
    "originating_equipment_id": ["0" * 15, "1" * 14, "1" * 16, "1" * 15 + "\n", ""] * 60
    + [f"{number:015d}" for number in range(1, 13)],
    "network_type_enrich": ["4G", "4g", " 4G", "", " ", "UNKNOWN"],
    "servicetypeenrich": [
        "VOICE",
        "VOICE",
        "VoLTE",
        "VAS",
        "VAS",
        "SMS",
        "sms",
        "GPRS",
        "",
        "a/b=c",
        "unknown",
    ],
}


def write_edge_case_tables(template_dir, output_dir, seed=1):
    """Write edge-case tables using the schemas and settings tables from `template_dir`."""
    rng = random.Random(seed)
    schemas = _read_schemas(template_dir, output_dir)
    tables = {name: _generate_feed_rows(rng, schemas[name]) for name in FEED_TABLES}
    tables["yellow_tripdata"] = _generate_trips(rng, schemas["yellow_tripdata"])
    tables["landing_files"] = _generate_landing_files(rng)
    tables |= _metadata(rng)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schemas[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(template_dir, output_dir):
    for name, schema in _read_schemas(template_dir, output_dir).items():
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _read_schemas(template_dir, output_dir):
    for name in SETTINGS_TABLES:
        shutil.copyfile(
            template_dir / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    return {
        file.stem: pq.read_schema(file)
        for file in template_dir.glob("*.parquet")
        if file.stem not in SETTINGS_TABLES
    }


def _pick_nullable(rng, values):
    return None if rng.random() < 0.12 else rng.choice(values)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_feed_rows(rng, schema):
    rows = []
    for _ in range(400):
        row = {
            field.name: _pick_nullable(
                rng, FEED_VALUES.get(field.name) or VALUES_BY_TYPE[field.type]
            )
            for field in schema
        }
        day = rng.choice(DAYS)
        day_start = datetime.combine(to_date(day), datetime.min.time())
        arrival_times = [
            day_start + timedelta(hours=hours) - ticks * TICK
            for hours in (1, 32, 80, 200)
            for ticks in (0, 1)
        ]
        rows.append(
            row
            | {
                "tbl_dt": day,
                "processed_timestamp": _pick_nullable(
                    rng, [*arrival_times, *[datetime(2026, 1, 1)] * 3]
                ),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_trips(rng, schema):
    midnights = [datetime(2026, 1, day) for day in (1, 2, 12, 13, 16, 31)] + [
        datetime(2026, 2, 1)
    ]
    pickup_times = [
        midnight - ticks * TICK for midnight in midnights for ticks in (0, 1)
    ]
    rows = [
        {
            field.name: _pick_nullable(rng, VALUES_BY_TYPE[field.type])
            for field in schema
        }
        for _ in range(200)
    ]
    return _with_duplicates(
        rng,
        [
            row | {"tpep_pickup_datetime": _pick_nullable(rng, pickup_times)}
            for row in rows
        ],
    )


def _generate_landing_files(rng):
    headers = [
        "pickup_time,pickup_zone,total_amount,payment_type,remark",
        " pickup_time , pickup_zone,total_amount ,payment_type, remark ",
    ]
    fields = [
        "",
        '""',
        "NULL",
        " x ",
        '"a,b|c"',
        '"say ""hi"""',
        "back\\",
        '"back\\"',
        "a#b",
        "路口",
        "007",
        '"#"',
    ]
    ignored_lines = ["", "# note", '#"']

    def generate_line(delimiter):
        typed_fields = [
            rng.choice([*TIME_TEXT, *['"2026-01-05 10:00:00"'] * 9]),
            "Z1",
            rng.choice(AMOUNT_TEXT),
        ]
        data_line = delimiter.join(
            (typed_fields if rng.random() < 0.7 else [])
            + rng.choices(fields, k=rng.randint(0, 7))
        )
        return rng.choice(
            [data_line] * 20 + [*ignored_lines, *headers, "  ", " #", delimiter]
        )

    files = []
    for index in range(16):
        folder, delimiter = ("trips", ",") if index % 2 else ("usage", "|")
        lines = rng.choices(ignored_lines, k=rng.randint(0, 2)) + (
            [rng.choice(headers)] if folder == "trips" else []
        )
        lines += [generate_line(delimiter) for _ in range(rng.choice([0, 3, 25]))]
        content = "" if index < 2 else "\n".join(lines) + rng.choice(["", "\n"])
        path = f"{folder}/{rng.choice(['', '_', '.', 'a b+%'])}{index}.csv"
        files.append(
            {
                "file_path": path,
                "folder": folder,
                "modified_ts": TIMESTAMPS[0],
                "content": content,
            }
        )
    return files


def _metadata(rng):
    feeds = ["dpi_cdr", "DPI_CDR", "cis_cdr", "cs6_ccn_cdr_cst", "other", "😀", "～"]
    suffixes = [
        *span(20251028, 20251202)[::3],
        20251131,
        "00000101",
        "20251101_20251102",
        "20251101_tmp",
        "202511",
    ]
    schemas = [
        "refs.core",
        "REFS.CORE",
        "store.core.dpi_cdr_days",
        "STORE.CORE.DPI_CDR_DAYS",
        "store.core.x",
    ]
    names = {
        (rng.choice(schemas), f"{rng.choice(feeds)}_{rng.choice(suffixes)}")
        for _ in range(400)
    }
    names |= {("semantic.core", feed) for feed in feeds} | {
        ("analysts", f"report{index}") for index in range(30)
    }
    names |= {
        (folder, f"part{file_suffix}")
        for folder in ("store.landing.a", "store.landing.b", "store_landing.c")
        for file_suffix in (
            ".parquet",
            "1.parquet",
            ".PARQUET",
            ".parquet.crc",
            "_parquet",
        )
    }
    paths = [f"{schema}.{name}" for schema, name in sorted(names)]
    reports = [path for path in paths if path.startswith("analysts")]
    upstream_paths = [*paths, *reports * 10, *["gone", None] * 9]
    catalog = [
        {
            "table_schema": schema,
            "table_name": name,
            "table_type": (
                "TABLE"
                if (rng.random() < 0.9) == schema.lower().startswith("store")
                else "VIEW"
            ),
            "reads_from": _pick_nullable(
                rng, [rng.choices(upstream_paths, k=count) for count in range(4)]
            ),
        }
        for schema, name in sorted(names)
    ]
    datasets = [
        *rng.sample(paths, 25),
        "analysts.report1",
        "core.dpi",
        "a",
        "",
        "gone",
        ", analysts",
        "%_",
    ]
    statuses = [
        "OK",
        "ok",
        "ACTIVE",
        "can_accelerate",
        " OK",
        "FAILED",
        "invalid",
        "DEPRECATED",
        "REFRESHING",
        "",
    ]
    registry = [
        {
            "reflection_id": f"{rng.choice('aB😀～')}{index}",
            "reflection_name": f"rfl_{rng.choice(feeds[:3])}_{rng.choice(suffixes)}",
            "status": _pick_nullable(rng, statuses),
            "dataset_name": rng.choice(datasets),
            "created_ts": _pick_nullable(rng, TIMESTAMPS[:2]),
            "size_bytes": _pick_nullable(rng, [0, 10]),
        }
        for index in range(90)
    ]
    dataset_lists = [
        "",
        "[]",
        *(
            f"[{', '.join(rng.choices([*datasets, *reports], k=k))}]"
            for k in (1, 2, 6) * 12
        ),
    ]
    end_times = [
        *TIMESTAMPS,
        *(TIMESTAMPS[1] + timedelta(seconds=7200 + offset) for offset in (0, 0.5, 1)),
    ]
    jobs = [
        {
            "job_id": f"{rng.choice('aB😀～')}{index}",
            "queried_datasets": _pick_nullable(rng, dataset_lists),
            "query_type": rng.choice(
                ["ACCELERATOR_CREATE", "ACCELERATOR_CREATE", "REST", "JDBC", "rest"]
            ),
            "submitted_ts": rng.choice(TIMESTAMPS),
            "status": _pick_nullable(
                rng, ["COMPLETED", "FAILED", "CANCELED", "failed"]
            ),
            "final_state_ts": _pick_nullable(rng, end_times),
        }
        for index in range(260)
    ]
    return {
        "catalog_objects": catalog,
        "reflection_registry": registry,
        "jobs_recent": jobs,
    }
