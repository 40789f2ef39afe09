"""Join the four collections into one row per project and define the study populations.

Each population is a subset of the previous one:

* **joined**: projects with metadata, a report, metrics and a known creator;
* **analyzed**: those with scripts, blocks and a creator whose score is above 0;
* **originals**: those that are not remixes of another project;
* **cohort**: those by proficient creators, used as the benchmark for deriving thresholds.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from blockgauge.catalog import SMELL_ALIASES, Catalog
from blockgauge.functions.levels import PROFICIENT, mastery_level, origin, size_level
from blockgauge.functions.names import quote_name
from blockgauge.functions.numbers import ColumnOrName, finite
from blockgauge.operators.joins import join_many_to_one
from blockgauge.schemas import COLLECTION_TABLES, METADATA_SCHEMA
from blockgauge.sources.tables import publish, read_collections, table_path
from blockgauge.storage import SharedPath

# Filters on the joined table. Size filters reference stored fields to allow predicate pushdown.
HAS_SCRIPTS = "script > 0"
HAS_BLOCKS = "PS.bloc > 0 AND PS.bloc < double('infinity')"
HAS_MASTERY = "mastery_total > 0"
IS_ANALYZED = f"{HAS_SCRIPTS} AND {HAS_BLOCKS} AND {HAS_MASTERY}"
IS_ORIGINAL = "origin = 'original'"
IS_REMIX = "origin = 'remix'"
IS_PROFICIENT = f"mastery_level = {PROFICIENT}"
HAS_VARIABLES = "PE.varCount > 0"
HAS_CUSTOM_BLOCKS = "PE.customBlockCount > 0"

# Table names in a prepared (pre-joined) data directory.
JOINED_TABLE = "joined_projects"
COLLECTED_TABLE = "collected_projects"

SEGMENT_COLUMNS = ("size_level", "mastery_level")

# Maps each clone scope to the field of a duplicate-code finding that holds its count.
CLONE_FIELDS = {
    "all": "count",
    "same_sprite": "sameSpriteClone",
    "inter_sprite": "interSpriteClone",
}


@dataclass(frozen=True)
class StudyRules:
    """Options for the parts of the study's methodology that are open to interpretation.

    ``aliases`` maps report fields to smell codes. ``clone_scope`` selects which clones count as
    duplicate code. ``close_size_gap`` classifies a project of exactly 300 blocks as medium.
    ``resolution`` is the number of units the cohort's total weight is quantized into when deriving
    thresholds; values weighing less than one unit are dropped, and ``None`` keeps exact weights.
    """

    aliases: Mapping[str, str] = field(default_factory=SMELL_ALIASES.copy)
    clone_scope: str = "all"
    close_size_gap: bool = False
    resolution: int | None = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """The projects under study.

    ``joined`` has the metadata and metrics columns, with ``_id`` as ``project_id``; the nested
    ``report``; one count column per smell; and ``dc_inter``, ``script``, ``bloc``, ``origin``,
    ``mastery_total``, ``size_level`` and ``mastery_level``. ``collected`` is the unfiltered metadata.
    """

    collected: DataFrame
    joined: DataFrame
    catalog: Catalog
    rules: StudyRules

    @classmethod
    def of(
        cls,
        metadata: DataFrame,
        reports: DataFrame,
        metrics: DataFrame,
        creators: DataFrame,
        rules: StudyRules = StudyRules(),
        authorship: DataFrame | None = None,
    ) -> "Corpus":
        """Join the four collections, inferring the smell catalog from the reports' schema.

        Skewed creator keys are detected by sampling the metadata. If that is expensive to compute,
        pass ``authorship``, a stored table with a similar ``creator`` column, to sample instead.
        """
        catalog = Catalog.from_schema(reports.schema, rules.aliases)
        fields = ", ".join(quote_name(smell.field) for smell in catalog)
        findings = apply_clone_scope(reports, rules.clone_scope).select(
            expr("_id AS project_id"),
            expr(f"struct({fields}) AS report"),
            *catalog.counts(),
            expr("DC.interSpriteClone AS dc_inter"),
        )
        projects = _join_project_attributes(
            metadata, metrics, creators, rules, authorship
        )
        return cls(metadata, projects.join(findings, "project_id"), catalog, rules)

    @property
    def analyzed(self) -> DataFrame:
        return self.joined.filter(IS_ANALYZED)

    @property
    def originals(self) -> DataFrame:
        return self.analyzed.filter(IS_ORIGINAL)

    @property
    def remixes(self) -> DataFrame:
        return self.analyzed.filter(IS_REMIX)

    @property
    def with_variables(self) -> DataFrame:
        return self.analyzed.filter(HAS_VARIABLES)

    @property
    def cohort(self) -> DataFrame:
        return self.originals.filter(IS_PROFICIENT)

    @property
    def smells(self) -> list[str]:
        return self.catalog.codes

    def normalized(self, *columns: ColumnOrName) -> DataFrame:
        """Select the given columns and each smell's normalized value from the originals."""
        return self.originals.select(*columns, *self.catalog.values())


def select_candidate_originals(
    metadata: DataFrame, metrics: DataFrame, creators: DataFrame
) -> DataFrame:
    """Return projects that qualify as originals once they have a report, for jobs where reports change."""
    return (
        _join_project_attributes(metadata, metrics, creators)
        .filter(IS_ANALYZED)
        .filter(IS_ORIGINAL)
    )


def _join_project_attributes(
    metadata: DataFrame,
    metrics: DataFrame,
    creators: DataFrame,
    rules: StudyRules = StudyRules(),
    authorship: DataFrame | None = None,
) -> DataFrame:
    """Join metadata, creator scores and metrics, giving the joined table without the reports.

    Creators are joined first, so only narrow metadata rows are shuffled by creator, with skewed
    keys salted. The wide rows are shuffled only once, by project.
    """
    block_count = finite("PS.bloc")
    metadata = metadata.select(
        [name for name in METADATA_SCHEMA.names if name in metadata.columns]
    )
    return (
        join_many_to_one(
            metadata,
            extract_creator_scores(creators),
            ["creator"],
            ["_id"],
            like=authorship,
        )
        .join(metrics, "_id")
        .withColumnRenamed("_id", "project_id")
        .select(
            "*",
            "PS.script",
            block_count.alias("bloc"),
            size_level(block_count, rules.close_size_gap).alias("size_level"),
            mastery_level(col("mastery_total")).alias("mastery_level"),
            origin(col("project_id"), col("original")).alias("origin"),
        )
    )


def extract_creator_scores(creators: DataFrame) -> DataFrame:
    """Select ``creator`` and ``mastery_total``, whether ``mastery`` is stored as a struct or a map."""
    return creators.selectExpr("_id AS creator", "mastery['total'] AS mastery_total")


def apply_clone_scope(reports: DataFrame, scope: str) -> DataFrame:
    """Replace the duplicate-code count with the clone count for the given scope."""
    if scope == "all":
        return reports
    clones = col("DC")
    return reports.withColumn(
        "DC", clones.withField("count", clones[CLONE_FIELDS[scope]])
    )


def load_corpus(
    spark: SparkSession, data_dir: str, rules: StudyRules = StudyRules()
) -> Corpus:
    """Load a corpus by joining the four source tables, or by reading the output of ``save_corpus``.

    A directory that contains both is rejected, since the pre-joined table may be stale.
    """
    joined_path = table_path(data_dir, JOINED_TABLE)
    if not SharedPath(spark, joined_path).exists():
        return Corpus.of(**read_collections(spark, data_dir), rules=rules)
    _check_no_source_tables(spark, data_dir)
    if rules != StudyRules(resolution=rules.resolution):
        raise ValueError(
            "a prepared corpus is already joined; only its resolution can be chosen"
        )
    joined = spark.read.parquet(joined_path)
    catalog = Catalog.from_schema(joined.schema["report"].dataType)
    collected = spark.read.parquet(table_path(data_dir, COLLECTED_TABLE))
    return Corpus(collected, joined, catalog, rules)


def save_corpus(collections: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write the joined collections to a new data directory, so the corpus loads without a join.

    Each file is sorted by origin and mastery level to enable data skipping on population filters.
    """
    _check_no_source_tables(collections["metadata"].sparkSession, output_dir)
    publish(
        collections["metadata"].select("_id", "original"),
        output_dir,
        f"{COLLECTED_TABLE}.parquet",
    )
    joined = Corpus.of(**collections).joined.sortWithinPartitions(
        "origin", "mastery_level"
    )
    publish(joined, output_dir, f"{JOINED_TABLE}.parquet")


def _check_no_source_tables(spark: SparkSession, data_dir: str) -> None:
    for table in COLLECTION_TABLES.values():
        if SharedPath(spark, table_path(data_dir, table)).exists():
            raise ValueError(
                f"{data_dir} holds {table}; a prepared corpus needs a folder of its own"
            )
