"""Explicit schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FINDING_SCHEMAS = {
    "BVS": struct(count=LONG),
    "DC": struct(
        count=LONG,
        groupSize=DOUBLE,
        instanceSize=DOUBLE,
        interSpriteClone=LONG,
        sameSpriteClone=LONG,
    ),
    "DV": struct(
        count=LONG,
        groupSize=DOUBLE,
        numberCount=LONG,
        stringCount=LONG,
        stringLength=DOUBLE,
    ),
    "EFGS": struct(count=LONG, size=DOUBLE),
    "HCMS": struct(count=LONG, groupSize=DOUBLE),
    "LS": struct(count=LONG, size=DOUBLE),
    "UBC": struct(count=LONG),
    "UC": struct(count=LONG, nonHatCount=LONG, unMatchedMessageCount=LONG),
    "UCB": struct(count=LONG),
    "UN": struct(count=LONG, message=LONG, sprite=LONG),
    "US": struct(count=LONG),
    "UV": struct(count=LONG),
    "UW": struct(count=LONG),
}

METADATA_SCHEMA = struct(
    _id=LONG, creator=TEXT, original=LONG, title=TEXT, shared_at=TIME
)
REPORTS_SCHEMA = struct(_id=LONG, **FINDING_SCHEMAS)
METRICS_SCHEMA = struct(
    _id=LONG,
    MS=struct(total=LONG),
    PE=struct(customBlockCount=LONG, varCount=LONG),
    PS=struct(
        bloc=DOUBLE,
        blocPerScript=ArrayType(LONG),
        blocPerSprite=ArrayType(LONG),
        script=LONG,
        script_length=DOUBLE,
        sprite=LONG,
    ),
    SCI=struct(impurity_vals=ArrayType(DOUBLE)),
    SO=struct(avg=DOUBLE, purity_vals=ArrayType(DOUBLE)),
)
CREATORS_SCHEMA = struct(_id=TEXT, mastery=struct(total=LONG))

TABLE_SCHEMAS = {
    "project_metadata": METADATA_SCHEMA,
    "smell_reports": REPORTS_SCHEMA,
    "project_metrics": METRICS_SCHEMA,
    "creators": CREATORS_SCHEMA,
    "report_writes": struct(
        write_id=LONG,
        project_id=LONG,
        analyzed_at=TIME,
        received_at=TIME,
        **FINDING_SCHEMAS
    ),
    "json_export": struct(line_id=LONG, collection=TEXT, body=TEXT),
    "bson_dumps": struct(file_id=LONG, collection=TEXT, content=BinaryType()),
    "format_samples": struct(collection=TEXT, body=TEXT),
}

# Maps each of the study's four collections to its table name in a data directory.
COLLECTION_TABLES = {
    "metadata": "project_metadata",
    "reports": "smell_reports",
    "metrics": "project_metrics",
    "creators": "creators",
}
