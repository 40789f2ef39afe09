"""Small test tables of edge-case rows. All values and data corruption are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from blockgauge.schemas import FINDING_SCHEMAS, LONG
from tests import plain_bson

NAN, INF = math.nan, math.inf
STARTER_PROJECT_ID = 5

# Includes a pre-epoch timestamp, one in a DST gap of the session time zone, and one at midnight.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 1, 3),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ids = [*range(-4, 330), 2**63 - 1, -(2**63)]
    names = ["", "Ann", "ann", "ann ", "zoë", "zoë", *(f"user{n}" for n in range(40))]
    scores = [None, -8, 0, 1, 7, 7, 8, 14, 15, 15, 18, 21, 21, 22, 40]
    collections = {
        "metadata": [_metadata(rng, project_id, names) for project_id in ids],
        "reports": [
            {"_id": p, **_make_findings(rng)}
            for p in [*ids, 900]
            if rng.random() < 0.95
        ],
        "metrics": [_make_metrics(rng, p) for p in [*ids, 901] if rng.random() < 0.95],
        "creators": [
            {"_id": "classroom", "mastery": {"total": 16}},
            {"_id": "unrated", "mastery": None},
            *(
                {"_id": name, "mastery": {"total": rng.choice(scores)}}
                for name in names
            ),
        ],
    }
    return {
        "project_metadata": collections["metadata"],
        "smell_reports": collections["reports"],
        "project_metrics": collections["metrics"],
        "creators": collections["creators"],
        "report_writes": _make_writes(rng),
        "json_export": _make_json_export(rng, collections),
        "bson_dumps": _make_bson_dumps(rng, collections),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _metadata(rng: random.Random, project_id: int, creator_names: list[str]) -> dict:
    if 280 < project_id <= 320:
        original_id = project_id - 1
    elif project_id in (321, 322, 323, 324):
        original_id = {321: 322, 322: 323, 323: 321, 324: 321}[project_id]
    elif project_id in (STARTER_PROJECT_ID, 280) or rng.random() < 0.75:
        original_id = project_id
    else:
        original_id = rng.choice(
            [STARTER_PROJECT_ID, STARTER_PROJECT_ID, None, 900, 777, rng.randrange(330)]
        )
    use_hot_key = rng.random() < 0.35
    return {
        "_id": project_id,
        "creator": (
            "classroom"
            if use_hot_key
            else rng.choice([*creator_names, None, "nobody", "unrated"])
        ),
        "original": original_id,
        "title": rng.choice([None, "", ' a "b",\nc ', "\U0001f3ae\0", "x" * 3000]),
        "shared_at": _maybe_null(rng, rng.choice(EDGE_CASE_TIMESTAMPS)),
    }


def _make_findings(rng: random.Random) -> dict:
    def random_value(data_type):
        choices = (
            [0, 0, 0, 0, 1, 1, 2, 5, 40, -1]
            if data_type == LONG
            else [0.0, 2.5, 7.25, NAN]
        )
        return _maybe_null(rng, rng.choice(choices))

    findings = {
        name: _maybe_null(
            rng, {field.name: random_value(field.dataType) for field in fields}
        )
        for name, fields in FINDING_SCHEMAS.items()
    }
    # Include one smell that is never measured (UW), never present (UBC) and always present (US).
    return findings | {
        "UW": None,
        "UBC": {"count": 0},
        "US": {"count": rng.randint(1, 3)},
    }


def _make_metrics(rng: random.Random, project_id: int) -> dict:
    def random_array(values):
        return _maybe_null(
            rng, [_maybe_null(rng, rng.choice(values)) for _ in range(rng.randrange(6))]
        )

    lengths = random_array([0, 1, 1, 2, 3, 8, 60, 299, -2])
    sizes = [
        None,
        0.0,
        -5.0,
        NAN,
        INF,
        0.5,
        12.25,
        299.0,
        300.0,
        301.0,
        999.0,
        1000.0,
        4000.0,
    ]
    sizes += [float(sum(filter(None, lengths or [])))] * 4 + [
        float(rng.randint(1, 600))
    ] * 12
    purities = [0.0, 0.1, 0.25, 1 / 3, 0.5, 0.5, 1.0, 1.0, NAN, -INF]
    elements = {
        name: rng.choice([None, -1, 0, 3]) for name in ("varCount", "customBlockCount")
    }
    organization = {
        "avg": _maybe_null(rng, rng.choice(purities)),
        "purity_vals": random_array(purities),
    }
    return {
        "_id": project_id,
        "MS": _maybe_null(rng, {"total": rng.randrange(22)}),
        "PE": _maybe_null(rng, elements),
        "PS": {
            "bloc": rng.choice(sizes),
            "blocPerScript": lengths,
            "blocPerSprite": random_array([0, 5, 300]),
            "script": rng.choice([None, 0, *range(1, 25)]),
            "script_length": 2.5,
            "sprite": _maybe_null(rng, 2),
        },
        "SCI": _maybe_null(rng, {"impurity_vals": random_array(purities)}),
        "SO": _maybe_null(rng, organization),
    }


def _make_writes(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(2),
        -timedelta(1),
    ]
    writes = []
    for write_id in range(-3, 300):
        analyzed_at = rng.choice(EDGE_CASE_TIMESTAMPS)
        project_id = rng.choice(
            [STARTER_PROJECT_ID] * 4 + [None, 555] + [rng.randrange(120)] * 6
        )
        timestamps = {
            "analyzed_at": _maybe_null(rng, analyzed_at),
            "received_at": analyzed_at + rng.choice(delays),
        }
        writes.append(
            {
                "write_id": write_id,
                "project_id": project_id,
                **timestamps,
                **_make_findings(rng),
            }
        )
    writes += [writes[9]] * 40 + rng.sample(writes, 30)
    rng.shuffle(writes)
    return writes


def _versions(rng: random.Random, documents: list[dict], convert_scalar) -> list[dict]:
    """Add documents with duplicate IDs, then randomly drop, rename or change the type of fields."""

    def corrupt(value):
        if rng.random() < 0.015:
            return rng.choice(["7", 7, 7.0, True, [], {}, [1, "x"], {"count": 1}])
        if isinstance(value, dict):
            fields = [pair for pair in value.items() if rng.random() > 0.01]
            rng.shuffle(fields)
            return {
                k.swapcase() if rng.random() < 0.01 else k: corrupt(v)
                for k, v in fields
            }
        return (
            [corrupt(item) for item in value]
            if isinstance(value, list)
            else convert_scalar(value)
        )

    duplicates = [
        document | {"_id": rng.choice(documents)["_id"]} for document in documents[:20]
    ]
    corrupted = [corrupt(document) for document in documents + duplicates]
    rng.shuffle(corrupted)
    return [document for document in corrupted if isinstance(document, dict)]


def _make_json_export(
    rng: random.Random, collections: dict[str, list[dict]]
) -> list[dict]:
    def to_json_scalar(value):
        if isinstance(value, datetime):
            return value.isoformat() + "Z"
        return None if isinstance(value, float) and not math.isfinite(value) else value

    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        '{"_id": 1',
        '{"_id": 1} x',
        '{"_id":1}{"_id":2}',
    ]
    malformed += ['{"_id": 1}]', '{"_id": 1.0}', '{"_id": 9223372036854775808}', "{}"]
    lines = [("crawl_log", '{"_id": 1}')]
    for name, documents in collections.items():
        lines += [
            (name, json.dumps(document))
            for document in _versions(rng, documents, to_json_scalar)
        ]
        lines += [(name, body) for body in malformed]
    lines.append(
        ("reports", ' {\n"\\u005fid" :\t6, "DC": {"count": 3, "groupSize": 1e1}} ')
    )
    rng.shuffle(lines)
    return [
        {"line_id": n - 9, "collection": c, "body": b} for n, (c, b) in enumerate(lines)
    ]


def _make_bson_dumps(
    rng: random.Random, collections: dict[str, list[dict]]
) -> list[dict]:
    def to_bson_scalar(value):
        if isinstance(value, datetime):
            return plain_bson.Millis(
                (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            )
        use_int32 = type(value) is int and abs(value) < 2**31 and rng.random() < 0.5
        return plain_bson.Int32(value) if use_int32 else value

    def encode_with_corruption(document: dict) -> bytes:
        data = plain_bson.dump(document)
        return rng.choice(
            [data] * 30 + [data[:-1] + b"\1", data[:4] + b"\x55" + data[5:]]
        )

    extra_fields = [
        {},
        {"fetch": plain_bson.ObjectId(range(12)), "icon": b"\0\xff"},
        {"fetch": "ab"},
    ]
    metadata = [
        document | rng.choice(extra_fields) for document in collections["metadata"]
    ]
    files = [("../crawl log", plain_bson.dump({}))]
    for name, documents in (collections | {"metadata": metadata}).items():
        documents = [
            encode_with_corruption(document)
            for document in _versions(rng, documents, to_bson_scalar)
        ]
        suffixes = [b"", b"\0" * 9, documents[0][:-2], b"\7\7"]
        files += [
            (name, b"".join(documents[n::4]) + suffix)
            for n, suffix in enumerate(suffixes)
        ]
        files += [(name, None), (name, b""), (name, b"\xff" * 6)]
    rng.shuffle(files)
    return [
        {"file_id": n - 2, "collection": c, "content": b}
        for n, (c, b) in enumerate(files)
    ]
