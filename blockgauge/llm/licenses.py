"""Resolve each file's license from its own notice, falling back to the nearest license file."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    nvl,
    size,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from blockgauge.llm.license_matching import LICENSE_KEYWORD_PATTERN, LicenseMatcher
from blockgauge.llm.license_templates import LICENSE_TEMPLATES
from blockgauge.llm.rows import join_salted_by_count, only
from blockgauge.llm.words import sanitize_text
from blockgauge.operators.joins import join_many_to_one
from blockgauge.storage import materialize

Templates = Mapping[str, Sequence[str]]

# Directory-level license files, such as LICENSE, LICENSE-MIT, COPYING.LESSER or licence.md.
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?\z"
)

# SPDX value for a license that could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"

NOTICE_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("similarity", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)


def detect_license_notice(
    text: Column | str,
    templates: Templates = LICENSE_TEMPLATES,
    min_similarity: float = 0.6,
) -> Column:
    """Detect a license notice anywhere in a text.

    Returns a struct of ``license``, ``similarity``, ``start`` and ``end``, or null if no passage
    meets ``min_similarity``. ``templates`` maps each license to its template texts.
    """
    matcher = LicenseMatcher(templates)

    @arrow_udf(from_arrow_type(NOTICE_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        notices = [None] * len(texts)
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN, ignore_case=True)
        )
        for index in candidate_indices.to_pylist():
            notices[index] = matcher.find(texts[index].as_py(), min_similarity)
        return pa.array(notices, NOTICE_TYPE)

    return find_notices(sanitize_text(text))


def scan_licenses(
    files: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Resolve ``license`` and ``evidence`` for each row of ``doc_id``, ``path`` and ``text``.

    ``evidence`` is ``notice`` if the file has its own notice, ``license_file`` if it is a license
    file, or ``inherited`` if the license comes from a license file in its directory or the nearest
    ancestor. If none applies, both columns are null. A license file that matches no template yields
    ``NOASSERTION`` and still overrides those in ancestor directories. Also returns the
    ``similarity`` and ``evidence_path`` of the file that determined the license, and the code point
    offsets ``notice_start`` and ``notice_end`` of the notice in that file.

    Paths are split on ``/``, ignoring empty and ``.`` segments. A null path inherits no license.
    Null or empty text has no notice, and long texts are not truncated. Null ids and duplicate rows
    are preserved. If a directory has several license files, the one most similar to a template is
    used, with ties broken by path. Other columns are ignored. Empty input produces empty output.
    """
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    scanned_files = materialize(
        only(files, "doc_id", "path", "text").select(
            "doc_id",
            "path",
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias(
                "directory"
            ),
            col("path").rlike(LICENSE_FILE_PATTERN).alias("is_license_file"),
            detect_license_notice("text", templates, min_similarity).alias("notice"),
        )
    )
    direct_source = when(
        expr("is_license_file OR notice IS NOT NULL"), struct("path", "notice")
    )
    license_source = coalesce(direct_source, "above")
    evidence = expr(
        """CASE WHEN is_license_file THEN 'license_file' WHEN notice IS NOT NULL THEN 'notice'
        WHEN above IS NOT NULL THEN 'inherited' END"""
    )
    notice = license_source["notice"]
    return join_many_to_one(
        scanned_files,
        _find_nearest_license_files(scanned_files),
        ["directory"],
        ["path"],
        "left",
    ).select(
        "doc_id",
        "path",
        when(
            license_source.isNotNull(), nvl(notice["license"], lit(UNKNOWN_LICENSE))
        ).alias("license"),
        evidence.alias("evidence"),
        notice["similarity"].alias("similarity"),
        license_source["path"].alias("evidence_path"),
        notice["start"].alias("notice_start"),
        notice["end"].alias("notice_end"),
    )


def _find_nearest_license_files(scanned_files: DataFrame) -> DataFrame:
    """For each directory, return the nearest license file in it or its ancestors as ``above``.

    The ancestor join runs on distinct directories rather than files, and skewed keys are salted.
    """
    license_file = struct("path", "notice")
    sort_key = struct(-zeroifnull("notice.similarity"), license_file)
    directory_licenses = scanned_files.where("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licenses = directory_licenses.agg(
        min_by(license_file, sort_key).alias("above")
    )
    directories = scanned_files.select("directory").dropna().distinct()
    ancestors = directories.selectExpr(
        "directory",
        "explode(transform(sequence(0, size(directory)), n -> slice(directory, 1, n))) AS ancestor",
    )
    ancestors = materialize(ancestors)
    licenses_with_counts = directory_licenses.join(
        ancestors.groupBy("ancestor").count(), "ancestor"
    )
    candidates = join_salted_by_count(
        ancestors, licenses_with_counts, ["ancestor"], "count", "directory"
    )
    return candidates.groupBy("directory").agg(
        max_by("above", size("ancestor")).alias("above")
    )
