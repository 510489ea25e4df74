"""Schemas and constraints for the raw inputs and the six warehouse tables."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints. The first column is the primary key.

    If ``partitioned_by`` is set, the table is hash-partitioned on those columns.
    """

    name: str
    ddl: str
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=(), compare=False)
    partitioned_by: tuple[str, ...] = ()

    @property
    def dtypes(self) -> list[tuple[str, ...]]:
        return [tuple(column.split()) for column in self.ddl.split(",")]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.dtypes]

    @property
    def id(self) -> str:
        return self.columns[0]


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null ``parent`` id referenced by ``child`` must exist in ``parent``."""

    name: str
    child: Table
    parent: Table


@dataclass(frozen=True)
class RangeConstraint:
    """A column must be null or within an inclusive range."""

    name: str
    column: str
    low: float
    high: float


STATE = Table(
    "dim_state",
    "state_id bigint, state_code string, state_name string",
    natural_key=("state_code",),
    required=("state_code", "state_name"),
)
COUNTY = Table(
    "dim_county",
    "county_id bigint, state_id bigint, county_name string",
    natural_key=("state_id", "county_name"),
    required=("state_id", "county_name"),
)
OPERATOR = Table(
    "dim_operator",
    "operator_id bigint, operator_name string",
    natural_key=("operator_name",),
    required=("operator_name",),
)
STATUS = Table(
    "dim_well_status",
    "status_id bigint, status_desc string",
    natural_key=("status_desc",),
)
WELL = Table(
    "dim_well",
    "well_id bigint, source_well_id string, well_name string, state_id bigint, county_id bigint, "
    "operator_id bigint, status_id bigint, latitude double, longitude double, spud_date date, "
    "last_updated date",
    natural_key=("source_well_id",),
    required=("source_well_id", "state_id"),
    partitioned_by=("source_well_id",),
)
FACT = Table(
    "fact_state_production_monthly",
    "prod_id bigint, state_id bigint, period_month date, oil_bbl double, gas_mcf double, "
    "source string, load_ts timestamp_ntz",
    natural_key=("state_id", "period_month"),
    required=("state_id", "period_month", "load_ts"),
    partitioned_by=("state_id",),
)
WAREHOUSE_TABLES = (STATE, COUNTY, OPERATOR, STATUS, WELL, FACT)

# Dimensions populated from the registry. A well's foreign keys to them are nullable.
WELL_DIMENSIONS = (OPERATOR, STATUS, COUNTY)

FOREIGN_KEYS = (
    ForeignKey("fk_county_state", COUNTY, STATE),
    ForeignKey("fk_well_state", WELL, STATE),
    ForeignKey("fk_well_county", WELL, COUNTY),
    ForeignKey("fk_well_operator", WELL, OPERATOR),
    ForeignKey("fk_well_status", WELL, STATUS),
    ForeignKey("fk_prod_state", FACT, STATE),
)
COORDINATE_RANGE_CHECKS = (
    RangeConstraint("ck_lat", "latitude", -90.0, 90.0),
    RangeConstraint("ck_lon", "longitude", -180.0, 180.0),
)

# Monthly volume column per product: oil in barrels, gas in thousand cubic feet.
PRODUCT_VOLUME_COLUMNS = {"oil": "oil_bbl", "gas": "gas_mcf"}
VOLUME_COLUMNS = tuple(PRODUCT_VOLUME_COLUMNS.values())

# Status descriptions for producing wells and permanently sealed wells.
ACTIVE, PLUGGED = "Active", "Plugged"

# Required registry file headers. They are lowercased to form the table's column names.
REGISTRY_HEADERS = (
    "API_WellNo",
    "Well_Name",
    "County",
    "Company_name",
    "GeneralWellStatus",
    "Surface_latitude",
    "Surface_Longitude",
    "Date_Spudded",
    "Dt_Mod",
)
REGISTRY_COLUMNS = tuple(header.lower() for header in REGISTRY_HEADERS)

REGISTRY = Table(
    "well_registry",
    "record_id bigint, sent_at timestamp_ntz, state_code string, "
    + ", ".join(f"{column} string" for column in REGISTRY_COLUMNS),
)
DELIVERIES = Table(
    "rate_deliveries",
    "delivery_id bigint, received_at timestamp_ntz, oil_csv string, gas_csv string",
)
REVISIONS = Table(
    "production_revisions",
    "revision_id bigint, state_name string, period_month date, oil_bbl double, gas_mcf double, "
    "source string, load_ts timestamp_ntz",
)
REMOVALS = Table(
    "removal_requests",
    "request_id bigint, state_id bigint, county_id bigint, operator_id bigint, status_id bigint",
)
