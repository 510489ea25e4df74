"""Set up the warehouse: create the six tables, seed the states and register the SQL views."""

from pyspark.sql import DataFrame

from wellstead.plans.loads.supplied_states import add_states, insert_states
from wellstead.plans.wells.counts import register_county_view
from wellstead.schema import COUNTY, STATE, WAREHOUSE_TABLES, WELL
from wellstead.sources.warehouse import Warehouse

# The postal codes and names of the 50 US states and the District of Columbia.
US_STATES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}
US_STATES_SQL = "SELECT * FROM (VALUES {}) AS us (state_code, state_name)".format(
    ", ".join(f"('{code}', '{name}')" for code, name in US_STATES.items())
)

# Session config key for the warehouse exposed to SQL, so its views can be refreshed on commit.
_OPEN_WAREHOUSE_SETTING = "spark.wellstead.openWarehouse"


def create_warehouse(warehouse: Warehouse, own_states: DataFrame | None = None) -> None:
    """Create missing tables and seed the states, preserving existing rows. The caller commits.

    ``own_states`` are validated and inserted first, using ``add_states``. Any US states whose codes
    are still missing are inserted next, with ids assigned in name order.
    """
    if own_states is not None:
        add_states(warehouse, own_states)
    for table in WAREHOUSE_TABLES:
        warehouse.create(table)
    insert_states(warehouse, warehouse.spark.sql(US_STATES_SQL))


def commit_load(warehouse: Warehouse) -> None:
    """Commit pending changes and refresh the session's views."""
    warehouse.commit()
    refresh_views(warehouse)


def register_views(warehouse: Warehouse) -> None:
    """Register a temp view for each table, plus the county view, as of the latest commit."""
    warehouse.spark.conf.set(_OPEN_WAREHOUSE_SETTING, warehouse.root)
    refresh_views(warehouse)


def refresh_views(warehouse: Warehouse) -> None:
    """Refresh the county view, and the table views if this warehouse is the one exposed to SQL."""
    if warehouse.spark.conf.get(_OPEN_WAREHOUSE_SETTING, None) == warehouse.root:
        for name, layout in warehouse.layouts.items():
            warehouse.read(layout.table).createOrReplaceTempView(name)
    if all(table in warehouse for table in (WELL, COUNTY, STATE)):
        register_county_view(warehouse)
