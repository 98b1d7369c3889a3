"""Schemas and keys of the four source tables and the KPI table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """Mapping from a raw source column to its cleaned name and type."""

    raw_name: str
    name: str
    type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Source table definition, including the columns covered by each kind of quality check."""

    name: str
    fields: tuple[Field, ...]
    business_key: tuple[str, ...]
    checked_dates: tuple[str, ...] = ()
    checked_numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    optional: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return sorted(field.name for field in self.fields if field.required)

    @property
    def renames(self) -> dict[str, str]:
        return {field.raw_name: field.name for field in self.fields}

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        """DDL schema of the cleaned columns plus the source quarter."""
        return (
            ", ".join(f"{field.name} {field.type}" for field in self.fields)
            + ", quarter string"
        )


FILINGS = TableSpec(
    name="sub",
    fields=(
        Field("adsh", "filing_id", required=True),
        Field("cik", "company_id", "bigint"),
        Field("name", "company_name"),
        Field("sic", "sic_code", "int"),
        Field("countryba", "country", required=True),
        Field("stprba", "state", required=True),
        Field("cityba", "city"),
        Field("zipba", "zip_code"),
        Field("bas1", "address_line1"),
        Field("bas2", "address_line2"),
        Field("period", "report_period", "date", required=True),
        Field("fy", "fiscal_year", "int", required=True),
        Field("fp", "fiscal_period"),
        Field("filed", "filing_date", "date", required=True),
        Field("form", "form_type", required=True),
        Field("accepted", "accepted", "timestamp", required=True),
        Field("countryinc", "countryinc", required=True),
        Field("stprinc", "stprinc", required=True),
    ),
    business_key=("filing_id",),
    checked_dates=("accepted", "filing_date", "report_period"),
    checked_numbers=("fiscal_year",),
    categories=("form_type", "country", "countryinc", "state", "stprinc"),
)

FACTS = TableSpec(
    name="num",
    fields=(
        Field("adsh", "filing_id", required=True),
        Field("tag", "financial_tag", required=True),
        Field("version", "taxonomy_version", required=True),
        Field("ddate", "report_date", "date", required=True),
        Field("qtrs", "quarters", "int", required=True),
        Field("uom", "unit", required=True),
        Field("segments", "segment"),
        Field("coreg", "co_registrant", required=True),
        Field("value", "reported_value", "double", required=True),
        Field("footnote", "footnote", required=True),
    ),
    business_key=(
        "filing_id",
        "financial_tag",
        "taxonomy_version",
        "report_date",
        "quarters",
        "unit",
    ),
    checked_dates=("report_date",),
    checked_numbers=("reported_value", "quarters"),
    categories=("financial_tag", "taxonomy_version", "unit", "co_registrant"),
)

TAXONOMY = TableSpec(
    name="tag",
    fields=(
        Field("tag", "financial_tag", required=True),
        Field("version", "taxonomy_version", required=True),
        Field("custom", "is_custom", "int", required=True),
        Field("abstract", "is_abstract", "int"),
        Field("datatype", "data_type", required=True),
        Field("iord", "balance_type"),
        Field("crdr", "normal_balance", required=True),
        Field("tlabel", "label"),
        Field("doc", "description"),
    ),
    business_key=("financial_tag", "taxonomy_version"),
    categories=("data_type", "normal_balance"),
    optional=True,
)

PRESENTATION = TableSpec(
    name="pre",
    fields=(
        Field("adsh", "filing_id", required=True),
        Field("report", "report_number", "int", required=True),
        Field("line", "line_number", "int", required=True),
        Field("stmt", "statement_type", required=True),
        Field("inpth", "is_parenthetical", "int", required=True),
        Field("rfile", "report_file", required=True),
        Field("tag", "financial_tag", required=True),
        Field("version", "taxonomy_version", required=True),
        Field("plabel", "presentation_label"),
    ),
    business_key=("filing_id", "report_number", "line_number", "financial_tag"),
    checked_numbers=("line_number", "report_number", "is_parenthetical", "report_file"),
    categories=("statement_type", "financial_tag", "taxonomy_version"),
    optional=True,
)

TABLES = (FILINGS, FACTS, TAXONOMY, PRESENTATION)


def select_tables(name: str | None = None) -> tuple[TableSpec, ...]:
    """Return the spec of the named table, or all four specs if no name is given."""
    selected = tuple(spec for spec in TABLES if name in (None, spec.name))
    if not selected:
        raise ValueError(
            f"Unknown table {name!r}; choose one of {[spec.name for spec in TABLES]}"
        )
    return selected


# The KPIs that filings report, in the order used by every table and list.
REPORTED_KPIS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "depreciation_amortization",
    "income_before_tax",
    "net_income",
    "total_assets",
    "total_liabilities",
    "equity",
    "receivables",
    "payables",
    "inventory",
    "operating_cash_flow",
    "investing_cash_flow",
    "financing_cash_flow",
    "capex",
)
KPIS = (*REPORTED_KPIS, "ebitda")

# Balance sheet KPIs, measured at a point in time. All others are flows over a period.
BALANCE_SHEET_KPIS = (
    "total_assets",
    "total_liabilities",
    "equity",
    "receivables",
    "payables",
    "inventory",
)

FILING_METADATA_COLUMNS = (
    "company_id",
    "company_name",
    "fiscal_year",
    "fiscal_period",
    "form_type",
    "report_period",
)

KPI_TABLE_KEY = ("company_name", "report_period")
KPI_TABLE_COLUMNS = ("filing_id", *FILING_METADATA_COLUMNS, *KPIS)
KPI_TABLE_SCHEMA = ", ".join(
    f"{name} {FILINGS.types.get(name, 'double')}" for name in KPI_TABLE_COLUMNS
)

ARCHIVES_SCHEMA = (
    "archive_id bigint, file_name string, received_at timestamp, content binary"
)
