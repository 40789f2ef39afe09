"""Catalog of code smells, with their codes, families and units."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, getbit, lit
from pyspark.sql.types import StructType

from blockgauge.functions.names import quote_name
from blockgauge.functions.numbers import density

# Maps report field names to the smell codes used in results, where the two differ.
SMELL_ALIASES = {"LS": "TLS", "EFGS": "TFGS", "UW": "BCW"}

# Smells that are normalized to instances per block. All others are raw counts.
PER_BLOCK_SMELLS = ("DC", "DV", "TFGS", "TLS")

# Smell codes by family, in the column order of that family's report.
SMELL_FAMILIES = {
    "dead_code": ("US", "UV", "UCB"),
    "duplication": ("DC", "DV", "HCMS"),
    "readability": ("TLS", "UN", "TFGS"),
    "complexity": ("BCW", "UBC", "BVS"),
}
NO_FAMILY = "none"


@dataclass(frozen=True, order=True)
class Smell:
    """A code smell, with the code used in results and the report field that holds its findings."""

    code: str
    field: str

    @property
    def per_block(self) -> bool:
        return self.code in PER_BLOCK_SMELLS

    @property
    def family(self) -> str:
        return next(
            (name for name, codes in SMELL_FAMILIES.items() if self.code in codes),
            NO_FAMILY,
        )


@dataclass(frozen=True)
class Catalog:
    """The smells in a report schema, sorted alphabetically, with builders for derived columns.

    ``counts`` reads a nested report. The other column builders read the output of ``counts``.
    """

    smells: tuple[Smell, ...]

    @classmethod
    def from_schema(
        cls, schema: StructType, aliases: Mapping[str, str] = SMELL_ALIASES
    ) -> "Catalog":
        """Treat every struct with a ``count`` field as a smell, so new detectors need no change here."""
        smells = [
            Smell(aliases.get(field.name, field.name), field.name)
            for field in schema
            if isinstance(field.dataType, StructType)
            and "count" in field.dataType.names
        ]
        return cls(tuple(sorted(smells)))

    def __iter__(self) -> Iterator[Smell]:
        return iter(self.smells)

    @property
    def codes(self) -> list[str]:
        return [smell.code for smell in self]

    def in_report_order(self) -> "Catalog":
        """Return the catalog sorted by report field, matching the column order of project tables."""
        return Catalog(tuple(sorted(self, key=lambda smell: smell.field)))

    def require(self, *families: str) -> None:
        """Raise ``ValueError`` if the reports are missing any smell in the given families."""
        missing = [
            code
            for name in families
            for code in SMELL_FAMILIES[name]
            if code not in self.codes
        ]
        if missing:
            raise ValueError(f"the reports lack the smells {', '.join(missing)}")

    def counts(self) -> list[Column]:
        """Return an instance count column for each smell, aliased to its code."""
        return [
            expr(f"{quote_name(smell.field)}.count AS {quote_name(smell.code)}")
            for smell in self
        ]

    def values(self) -> list[Column]:
        """Return each smell's normalized value: its density over the ``bloc`` column, or its count.

        A null count gives a density of 0, but stays null as a raw count.
        """
        return [
            density(name).alias(smell.code) if smell.per_block else expr(name)
            for smell, name in zip(self, self._names())
        ]

    def flags(self) -> list[Column]:
        """Return an indicator column for each smell: 1 if present, 0 if absent or null."""
        return [expr(f"{_indicator_sql(name)} AS {name}") for name in self._names()]

    def kinds(self) -> Column:
        """Return the number of distinct smells in a project."""
        return expr(" + ".join(_indicator_sql(name) for name in self._names()))

    def mask(self) -> Column:
        """Encode a project's smells as a bitmask in which bit ``i`` represents ``codes[i]``."""
        bits = (
            f"if({name} > 0, {1 << bit}L, 0L)" for bit, name in enumerate(self._names())
        )
        return expr(" | ".join(bits))

    def smells_in(self, mask: Column) -> Column:
        """Decode a bitmask into an alphabetically sorted array of smell codes."""
        return F.filter(lit(self.codes), lambda _, bit: getbit(mask, bit) == 1)

    def _names(self) -> list[str]:
        return [quote_name(code) for code in self.codes]


def _indicator_sql(column: str) -> str:
    return f"if({column} > 0, 1, 0)"
