"""Test raw file access on object stores. All credentials and hosts are fake."""

from blockgauge.operators.batches import flat_map_rows
from blockgauge.schemas import TEXT, struct
from blockgauge.session import using_settings
from blockgauge.sources import files

SETTINGS = {
    "spark.hadoop.fs.s3a.access.key": "general",
    "spark.hadoop.fs.s3a.secret.key": "not a secret",
    "spark.hadoop.fs.s3a.endpoint": "store.invalid:9000",
    "spark.hadoop.fs.s3a.endpoint.region": "eu-west-1",
    "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    "spark.hadoop.fs.s3a.bucket.dumps.access.key": "own",
}


def test_session_s3_config_propagates_to_tasks(spark):
    expected = {
        "access_key": "own",
        "secret_key": "not a secret",
        "endpoint_override": "store.invalid:9000",
        "region": "eu-west-1",
        "scheme": "http",
    }
    schema = struct(**dict.fromkeys(expected, TEXT))
    with using_settings(spark, SETTINGS):
        task_options_df = flat_map_rows(
            spark.range(1), lambda _: [files.s3_options("dumps")], schema
        )
        assert task_options_df.first().asDict() == files.s3_options("dumps") == expected
        assert files.s3_options("other")["access_key"] == "general"
    assert files.s3_options("dumps") == {}


def test_s3a_path_resolves_to_configured_filesystem(spark):
    with using_settings(spark, SETTINGS):
        filesystem, path = files._resolve_filesystem("s3a://dumps/first crawl/1.bson")
    assert (filesystem.region, path) == ("eu-west-1", "dumps/first crawl/1.bson")
