"""Report layout and star definition.

Two small value objects describe everything that is fixed about a report family: how the data
block of a delivered text file is laid out, and how the wide rows turn into a star schema.
Every operator takes them as arguments, so another report family is a different configuration,
not different code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven measures of a report, in the order their column pairs appear in the data block.
# Ids of the metric dimension are their 1-based positions in this list.
METRIC_CODES = (
    "homicidio_doloso",
    "latrocinio",
    "lesao_corporal_morte",
    "policiais_vitimas",
    "intervencao_policial",
    "mvi_absoluto",
    "mvi_taxa",
)

# Display names and units of the metric dimension, in the same order as METRIC_CODES.
METRIC_NAMES = (
    "Homicídio Doloso",
    "Latrocínio",
    "Lesão Corporal Seguida de Morte",
    "Policiais Vítimas de CVLI",
    "Morte por Intervenção Policial",
    "Total MVI",
    "Taxa MVI por 100k hab.",
)
METRIC_UNITS = (
    "Absoluto",
    "Absoluto",
    "Absoluto",
    "Absoluto",
    "Absoluto",
    "Absoluto",
    "Taxa per 100k",
)

# Metrics that add up across locations (all counts); the rate does not.
ADDITIVE_METRICS = METRIC_CODES[:6]

# Cell texts that mean "no value" after stripping, compared exactly (case matters).
NULL_TOKENS = ("", "-", "(-)", "NaN", "None")

# The grammar a normalised number must match before it is parsed: ASCII digits, an optional
# sign, an optional decimal point and an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Name of the pre-aggregated national total row.
TOTAL_LABEL = "Total Nacional"

# The name of the change column that follows the metric pairs; it stops at silver.
VARIATION_COLUMN = "mvi_variacao_pct"


@dataclass(frozen=True)
class ReportLayout:
    """How a data block line of a delivered report is framed.

    ``delimiter`` is a literal (not a pattern). A block line holds ``location_raw``, then one
    ``<metric>_prev`` / ``<metric>_curr`` pair per metric, then the variation column.
    """

    delimiter: str = ";"
    metrics: tuple[str, ...] = METRIC_CODES
    null_tokens: tuple[str, ...] = NULL_TOKENS
    variation_column: str = VARIATION_COLUMN
    key_column: str = "location_raw"

    @property
    def measure_columns(self) -> list[str]:
        cols = []
        for m in self.metrics:
            cols += [f"{m}_prev", f"{m}_curr"]
        return cols + [self.variation_column]

    @property
    def field_names(self) -> list[str]:
        return [self.key_column] + self.measure_columns

    @property
    def width(self) -> int:
        return len(self.field_names)


@dataclass(frozen=True)
class StarDefinition:
    """How wide rows become the location / metric / fact star.

    ``years`` are the two years of the wide ``<metric>_<year>`` columns of supplied silver.
    """

    metrics: tuple[str, ...] = METRIC_CODES
    metric_names: tuple[str, ...] = METRIC_NAMES
    metric_units: tuple[str, ...] = METRIC_UNITS
    years: tuple[int, ...] = (2024, 2025)
    total_label: str = TOTAL_LABEL
    additive_metrics: tuple[str, ...] = field(default=ADDITIVE_METRICS)

    def metric_id(self, code: str) -> int:
        return self.metrics.index(code) + 1


DEFAULT_LAYOUT = ReportLayout()
DEFAULT_STAR = StarDefinition()
