"""Clean and type raw registry records. Unparseable values become null instead of raising."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wellstead.functions.dates import try_date
from wellstead.functions.geo import has_valid_coordinates
from wellstead.functions.numbers import try_double
from wellstead.functions.text import normalize_missing, strip_text, title_case
from wellstead.schema import REGISTRY_COLUMNS
from wellstead.sources.inputs import require_columns

# Map raw column names to cleaned column names.
TEXT_COLUMN_MAP = {
    "api_wellno": "source_well_id",
    "well_name": "well_name",
    "county": "county_name",
    "company_name": "operator_name",
    "generalwellstatus": "status_desc",
}
NUMERIC_COLUMN_MAP = {"surface_latitude": "latitude", "surface_longitude": "longitude"}
DATE_COLUMN_MAP = {"date_spudded": "spud_date", "dt_mod": "last_updated"}
CLEANED_COLUMN_MAP = (
    {"state_code": "state_code"}
    | TEXT_COLUMN_MAP
    | NUMERIC_COLUMN_MAP
    | DATE_COLUMN_MAP
)

# Well attributes of a cleaned record, excluding the well number.
ATTRIBUTE_COLUMNS = [
    "well_name",
    "state_code",
    "county_name",
    "operator_name",
    "status_desc",
    "latitude",
    "longitude",
    "spud_date",
    "last_updated",
]
CLEANED_COLUMNS = ["source_well_id", *ATTRIBUTE_COLUMNS, "coord_valid"]


def clean_records(
    raw: DataFrame,
    keep: Sequence[str] = ("record_id",),
    missing_text: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return one typed record per raw record, with the ``keep`` columns first and unchanged.

    Text is trimmed, so blank values become empty strings, and county names are title-cased. Missing
    values become null, or ``missing_text`` in text columns. ``coord_valid`` flags records with
    valid coordinates. ``date_formats`` are datetime patterns to try in addition to the defaults.
    """
    require_columns(raw.columns, ["state_code", *REGISTRY_COLUMNS], "The well registry")
    typed = raw.withColumns(_typed_columns(missing_text, tuple(date_formats)))
    return typed.withColumn("coord_valid", has_valid_coordinates()).select(
        *keep, *CLEANED_COLUMNS
    )


@lru_cache
def _typed_columns(
    missing_text: str | None, date_formats: tuple[str, ...]
) -> dict[str, Column]:
    """Build the cleaning expressions, cached to avoid hundreds of JVM calls per micro-batch."""
    text_exprs = {
        name: strip_text(normalize_missing(col(raw_name), missing_text))
        for raw_name, name in TEXT_COLUMN_MAP.items()
    }
    text_exprs["county_name"] = title_case(text_exprs["county_name"])
    numeric_exprs = {
        name: try_double(col(raw_name)) for raw_name, name in NUMERIC_COLUMN_MAP.items()
    }
    date_exprs = {
        name: try_date(col(raw_name), date_formats)
        for raw_name, name in DATE_COLUMN_MAP.items()
    }
    return text_exprs | numeric_exprs | date_exprs
