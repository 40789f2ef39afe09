"""Test JSON ingestion. All malformed lines are synthetic."""

import json
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from blockgauge.plans import json_ingest
from blockgauge.schemas import TABLE_SCHEMAS
from blockgauge.session import using_settings
from blockgauge.sources import json_text
from blockgauge.sources.json_lines import (
    group_by_document_shape,
    profile_export_fields,
    infer_schemas,
    read_export,
)
from blockgauge.sources.samples import (
    build_load_schemas,
    get_sample_texts,
    infer_sample_schema,
)
from tests.support import assert_same_rows, make_sample_rows, read_rows, write_tables


def export(spark, bodies):
    return spark.createDataFrame(
        [(n, "c", b) for n, b in enumerate(bodies)], TABLE_SCHEMAS["json_export"]
    )


def read(spark, bodies, fields_ddl):
    parsed = read_export(
        export(spark, bodies), {"c": StructType.fromDDL(f"_id long, {fields_ddl}")}
    )
    return sorted(parsed.records.collect())


def objects(data_dir, collections):
    for line in read_rows(data_dir, "json_export"):
        try:
            document = json.loads(line["body"] or "")
        except ValueError:
            continue
        if isinstance(document, dict) and line["collection"] in collections:
            yield line["collection"], line["line_id"], document


def test_invalid_lines_have_rejection_reason(spark):
    reasons = {
        None: "empty",
        "  ": "empty",
        '{"_id": 1': "invalid_json",
        '{"_id": 1} trailing': "invalid_json",
        '{"_id": 1}, {"_id": 2}': "invalid_json",
        '{"_id": 1}]': "invalid_json",
        '{"_id": 1,}': "invalid_json",
        "{'_id': 1}": "invalid_json",
        '{"_id": 01}': "invalid_json",
        '{"_id": 1, "a": NaN}': "invalid_json",
        '[{"_id": 1}]': "not_an_object",
        "null": "not_an_object",
        '{"_ID": 1}': "bad_id",
        '{"_id": "1"}': "bad_id",
        '{"_id": 1e0}': "bad_id",
        '{"_id": 9223372036854775808}': "bad_id",
        '\t{ "\\u005fid"\n: -9223372036854775808 }\r\n': None,
        '{"_id": 1, "a": 1, "a": 2}': None,
    }
    records = read(spark, reasons, "a long")
    assert [record.reason for record in records] == list(reasons.values())
    assert [record.body for record in records] == [
        reason and body for body, reason in reasons.items()
    ]


@pytest.mark.parametrize(
    ("column_type", "values"),
    [
        ("long", {"7": 7, "-0": 0, "7.0": None, "7e0": None, '"7"': None, '""': None}),
        ("long", {"true": None, "[7]": None, "{}": None, str(2**63): None}),
        (
            "double",
            {'"NaN"': None, '"Infinity"': None, '""': None, "1e999": float("inf")},
        ),
        (
            "double",
            {"7": 7.0, "0.1": 0.1, "1E-3": 0.001, str(10**40): 1e40, '"1.5"': None},
        ),
        ("string", {'"\\u00e9 "': "é ", '""': "", "7": None, "{}": None, "null": None}),
        ("boolean", {"true": True, "1": None, '"true"': None}),
        (
            "array<long>",
            {"[]": [], '[1, 2.0, "3", null, [4]]': [1, *[None] * 4], '"[1]"': None},
        ),
        ("array<array<double>>", {'[[1, "x"], 2, []]': [[1.0, None], None, []]}),
        (
            "struct<`b c`: long>",
            {'{"b c": 1, "B C": 2}': (1,), "{}": (None,), "[]": None},
        ),
        (
            "timestamp_ntz",
            {
                '"2024-03-10T02:30:00Z"': datetime(2024, 3, 10, 2, 30),
                '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
                '"2024-03-10T02:30:00+02:00"': datetime(2024, 3, 10, 0, 30),
                '"2024-03-10T02:30:00+99:00"': None,
                "1710037800": None,
            },
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_value(spark, column_type, values):
    records = read(
        spark, [f'{{"a": {text}, "_id": 1}}' for text in values], f"a {column_type}"
    )
    assert [record.c for record in records] == [(1, value) for value in values.values()]


def test_conform_reports_quarantines_invalid_lines_and_overwrites_table(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        document_count = json_ingest.conform_reports(
            spark, odd_dir, str(tmp_path)
        ).count()
    lines = read_rows(odd_dir, "json_export")
    key_by_line = {
        line_id: document.get("_id")
        for _, line_id, document in objects(odd_dir, ["reports"])
    }
    valid_keys = {
        line_id: key
        for line_id, key in key_by_line.items()
        if type(key) is int and key < 2**63
    }
    invalid_line_ids = {
        line["line_id"] for line in lines if line["collection"] == "reports"
    } - set(valid_keys)
    assert sorted(pd.read_parquet(tmp_path / "reports_quarantine").line_id) == sorted(
        invalid_line_ids
    )
    assert document_count == len(set(valid_keys.values()))
    assert (
        "count"
        in spark.read.parquet(str(tmp_path / "reports")).schema["DC"].dataType.names
    )


def test_schema_from_sample_infers_field_types(spark, tmp_path):
    body = """{"i": 1, "huge": 99999999999999999999, "d": 42.0, "e": 1e2, "b": false, "n": null,
        "o": {"s": "", "S": 1, "none": {}, "deep": {"mixed": [1, 2.5]}},
        "empty": [], "nested": [[1], []]}"""
    bodies = {
        "a_b c.d+%": body,
        "list": "[1]",
        "cut": '{"a": 1',
        "blank": "",
        "nan": '{"a": NaN}',
    }
    data_dir = write_tables(
        tmp_path,
        format_samples=[{"collection": c, "body": b} for c, b in bodies.items()],
    )
    expected = {
        "i": "bigint",
        "huge": "bigint",
        "d": "double",
        "e": "double",
        "b": "boolean",
    }
    expected |= {
        "n": "string",
        "o.s": "string",
        "o.S": "bigint",
        "o.deep.mixed": "array<double>",
    }
    expected |= {"empty": "array<string>", "nested": "array<array<bigint>>"}
    fields_df = json_ingest.schema_from_sample(spark, data_dir)
    assert_same_rows(fields_df, [("a_b c.d+%", *field) for field in expected.items()])


def test_schema_from_sample_is_empty_without_samples(spark, tmp_path):
    data_dir = write_tables(tmp_path, format_samples=[])
    assert json_ingest.schema_from_sample(spark, data_dir).isEmpty()


def test_sample_schemas_are_widened_only_for_loading(spark):
    samples_df = spark.createDataFrame(
        make_sample_rows(), TABLE_SCHEMAS["format_samples"]
    )
    sample_schema = infer_sample_schema(get_sample_texts(samples_df)["reports"])
    assert sample_schema["EFGS"].simpleString().endswith("size:bigint>")
    assert (
        build_load_schemas(samples_df)["reports"]["EFGS"]
        .simpleString()
        .endswith("size:double>")
    )
    with pytest.raises(ValueError, match="metrics"):
        build_load_schemas(samples_df.where("collection = 'reports'"))


def expected_type_name(values: list) -> str:
    value_types = {
        float if type(v) is int and not -(2**63) <= v < 2**63 else type(v)
        for v in values
    }
    value_types.discard(type(None))
    if value_types == {list}:
        return f"array<{expected_type_name([item for value in values for item in value or []])}>"
    type_mappings = [
        ({int}, "bigint"),
        ({float}, "double"),
        ({int, float}, "double"),
        ({bool}, "boolean"),
    ]
    return next(
        (name for python_types, name in type_mappings if value_types == python_types),
        "string",
    )


def iter_leaf_fields(documents: list[dict], prefix: str = ""):
    for name in {name for document in documents for name in document}:
        values = [
            document[name] for document in documents if document.get(name) is not None
        ]
        if values and all(isinstance(value, dict) for value in values):
            yield from iter_leaf_fields(values, f"{prefix}{name}.")
        else:
            yield prefix + name, expected_type_name(values), len(values)


def assert_inference_matches_brute_force(spark, data_dir, output_dir):
    documents = defaultdict(list)
    for collection, _, document in objects(data_dir, ["metadata", "creators"]):
        documents[collection].append(document)
    expected = [
        (name, *leaf)
        for name, docs in documents.items()
        for leaf in iter_leaf_fields(docs)
    ]
    assert_same_rows(
        json_ingest.scan_inferred(spark, data_dir, str(output_dir)), expected
    )

    def count_rows(table):
        return spark.read.parquet(str(output_dir / table)).count()

    line_collections = [
        line["collection"] for line in read_rows(data_dir, "json_export")
    ]
    invalid_count = 0
    for name in ("metadata", "creators"):
        assert count_rows(name) == len(documents[name])
        invalid_count += line_collections.count(name) - len(documents[name])
    assert count_rows("quarantine") == invalid_count


def test_schema_inference_matches_brute_force(spark, data_dir, tmp_path):
    assert_inference_matches_brute_force(spark, data_dir, tmp_path)


def test_schema_inference_handles_special_field_names_and_deep_nesting(spark, tmp_path):
    deep_object = {"end": 1}
    for _ in range(43):
        deep_object = {"down": deep_object}
    documents = [
        {
            "a": 1,
            "A": "x",
            "a_": True,
            "": 2,
            "it's `b`.c?": {'é"': [1]},
            "deep": deep_object,
            "é": 1,
        },
        {"objects": [{"x": 1}], "lists": [[], [1, None]], "hollow": {}},
        {"wide": 2**63, "k": [{"v": 1}]},
        {
            "lists": [[2.5]],
            "either": {"x": 1},
            "hollow": None,
            "k": [{"V": 1}],
            "line_id": 3,
        },
        {"either": 3, "reason": "none", "document": {"document": 1}},
    ]
    lines = [
        {"line_id": n, "collection": "metadata", "body": json.dumps(document)}
        for n, document in enumerate(documents)
    ]
    lines.append({"line_id": -1, "collection": "creators", "body": "{}"})
    data_dir = write_tables(tmp_path / "data", json_export=lines)
    assert_inference_matches_brute_force(spark, data_dir, tmp_path / "out")


def parse_document(spark, body):
    lines_df = export(spark, [body])
    schemas = infer_schemas(profile_export_fields(lines_df, ["c"]), ["c"])
    return read_export(lines_df, schemas, inferred=True).records.first().c


def nested(depth: int, leaf: str = "1") -> str:
    return '{"a":' * depth + leaf + "}" * depth


def test_deeply_nested_arrays_are_not_truncated(spark):
    deep_array = "[" * 300 + "]" * 300
    assert (
        json.dumps(parse_document(spark, f'{{"a": {deep_array}}}').a).replace('"', "")
        == deep_array
    )


def test_document_with_high_cardinality_keys_is_stored_as_map(spark):
    document = {f"key{n}": [n, str(n), None][n % 3] for n in range(1_001)}
    (entries,) = parse_document(spark, json.dumps(document))
    assert {name: json.loads(text) for name, text in entries.items()} == document


def test_all_field_paths_are_listed_for_wide_and_deep_documents(spark, tmp_path):
    scores = {f"user{n}": n for n in range(100_001)}
    bodies = [
        json.dumps({"_id": 1, "scores": scores}),
        f'{{"b": {nested(990)}}}',
        nested(1_100),
    ]
    fields_pdf = json_ingest.load_with_inferred_schemas(
        export(spark, bodies), ["c"], str(tmp_path)
    ).toPandas()
    paths = [
        "_id",
        "b" + ".a" * 990,
        ".".join("a" * 1_100),
        *(f"scores.{n}" for n in scores),
    ]
    assert sorted(fields_pdf.path) == sorted(paths)
    assert set(zip(fields_pdf.data_type, fields_pdf.filled)) == {("bigint", 1)}
    output_df = spark.read.parquet(str(tmp_path / "c"))
    assert output_df.where("_id = 1").first().scores == {
        name: str(n) for name, n in scores.items()
    }
    assert output_df.select(".".join("a" * 40)).dropna().first()[0] == {
        "a": nested(1_059)
    }


def test_valid_lines_exceeding_parser_limits_are_kept(spark):
    title = "x" * 21_000_000
    extra_fields = [
        f'"title": "{title}"',
        f'"more": {nested(1_100)}',
        f'"more": {nested(30_000)}',
    ]
    extra_fields += [
        f'"{"n" * 60_000}": 1',
        f'"more": {"9" * 5_000}',
        '"title": 1, "title": "last"',
    ]
    prefix = '{"_id": 1, "at": "2024-03-10T02:30:00+02:00", "sizes": [1, "2"], '
    bodies = [f"{prefix}{field}}}" for field in extra_fields]
    bodies += [
        bodies[1][:-1],
        nested(30_000, "NaN"),
        nested(1_100),
        f"[{nested(1_100)}]",
    ]
    with using_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        records = read(
            spark, bodies, "title string, at timestamp_ntz, sizes array<double>"
        )
    common_values = datetime(2024, 3, 10, 0, 30), [1.0, None]
    assert [r.c for r in records[:6]] == [
        (1, t, *common_values) for t in [title, *[None] * 4, "last"]
    ]
    reasons = ["invalid_json", "invalid_json", "bad_id", "not_an_object"]
    assert [record.reason for record in records] == [None] * 6 + reasons
    drift_df = json_ingest.detect_schema_drift(
        export(spark, bodies[1:7]), {"c": {"gone": 1}}
    )
    assert drift_df.where("path = 'gone'").first().documents == 5


def test_oversized_line_replaces_older_version(spark, tmp_path):
    newer_document = {"_id": 1, "UV": {"count": 2}, "log": "x" * 21_000_000}
    lines = [
        {"line_id": n, "collection": "reports", "body": json.dumps(document)}
        for n, document in enumerate([{"_id": 1, "UV": {"count": 1}}, newer_document])
    ]
    reports_df = json_ingest.conform_reports(
        spark, write_tables(tmp_path, json_export=lines)
    )
    assert reports_df.select("line_id", "uv_count").collect() == [(1, 2)]


def test_deeply_nested_json_round_trips():
    text = nested(
        20_000, f'["]}}\\"",{{}},{nested(900)},{"7" * 30},null,{{"é":1.5,"b":[]}}]'
    )
    assert json_text.dump(json_text.load(text)) == text


def test_line_matching_sample_schema_is_parsed_losslessly(spark):
    body = f'{{"_id": 1, "parts": [{{"n": 1}}, {{"m": "x"}}], "odd": [{{}}], "z": {nested(42)}}}'
    records_df = read_export(
        export(spark, [body]), {"c": infer_sample_schema(body)}
    ).records
    actual = records_df.select("c.parts", "c.odd", "c.z" + ".a" * 39).first()
    assert actual == ([(None, 1), ("x", None)], [{}], {"a": nested(2)})


def test_large_ids_and_varying_floats_share_document_shape(spark):
    bodies = [
        json.dumps({"_id": 2**62 + n, "size": n / 7, "wide": 2**64 + n})
        for n in range(500)
    ]
    bodies.append(json.dumps({"_id": 2**62, "size": 0.5, "wide": 0.5}))
    shapes = group_by_document_shape(export(spark, bodies), ["c"]).collect()
    assert sorted(shape.documents for shape in shapes) == [1, 500]


def fits(value, sample) -> bool:
    if isinstance(value, list) and isinstance(sample, list):
        return all(item is None or fits(item, sample[0]) for item in value)
    return type(value) is type(sample) or (type(value), type(sample)) == (int, float)


def find_schema_drift(document: dict, sample: dict, prefix: str = ""):
    yield from (
        (prefix + name, "unexpected") for name in document if name not in sample
    )
    for name, sample_value in sample.items():
        if document.get(name) is None:
            yield prefix + name, "missing"
        elif not fits(document[name], sample_value):
            yield prefix + name, "mistyped"
        elif isinstance(sample_value, dict):
            yield from find_schema_drift(
                document[name], sample_value, f"{prefix}{name}."
            )


def test_schema_drift(spark, data_dir):
    rows = read_rows(data_dir, "format_samples")
    samples = {row["collection"]: json.loads(row["body"]) for row in rows}
    line_ids_by_drift = defaultdict(list)
    for collection, line_id, document in objects(data_dir, samples):
        for drift in find_schema_drift(document, samples[collection]):
            line_ids_by_drift[(collection, *drift)].append(line_id)
    expected = [(*key, len(ids), min(ids)) for key, ids in line_ids_by_drift.items()]
    assert_same_rows(json_ingest.schema_drift_audit(spark, data_dir), expected)
