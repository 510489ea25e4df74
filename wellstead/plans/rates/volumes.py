"""Convert rate file deliveries to monthly volumes per area, without a shuffle."""

from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    arrays_zip,
    col,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from wellstead.functions.numbers import rate_to_volume
from wellstead.operators.merge import last_per_key
from wellstead.operators.staging import (
    BLOCK_COLUMN,
    BlockPartitioning,
    Staging,
    get_block_columns,
)
from wellstead.plans.rates.sheets import NO_ERROR, DUPLICATE_KEY, parse_rates
from wellstead.runtime import checkpoint
from wellstead.schema import PRODUCT_VOLUME_COLUMNS
from wellstead.sources.exports import write_rejects
from wellstead.sources.inputs import repartition_small_input

AREA_MONTH_KEY = ["state_name", "period_month"]
DELIVERY_ORDER = ["received_at", "delivery_id"]

# A file with duplicate keys can still be converted, but cannot be joined one-to-one.
_CONVERTIBLE_ERROR_CODES = (NO_ERROR, DUPLICATE_KEY)

# Low-end estimate of the cells (areas x months) per delivery. Only used to size blocks.
_CELLS_PER_DELIVERY = 32


def _repartition_for_parsing(deliveries: DataFrame) -> DataFrame:
    """Repartition to several splits per core, as one Parquet row group takes minutes to parse."""
    return repartition_small_input(deliveries, "delivery_id", splits_per_core=4)


def explode_rate_files(
    deliveries: DataFrame, products: Collection[str] = PRODUCT_VOLUME_COLUMNS
) -> DataFrame:
    """Return one row per delivery and ``product``, with the file contents in ``text``."""
    files = (
        struct(lit(p).alias("product"), col(f"{p}_csv").alias("text")) for p in products
    )
    return _repartition_for_parsing(deliveries).select(
        "delivery_id", inline(array(*files))
    )


def parse_files(files: DataFrame, include: Collection[str] = ()) -> DataFrame:
    """Parse each file's text into ``months``, ``areas``, ``rates`` and ``fault`` columns."""
    # Use a generator expression so that filters on the parsed fields do not repeat the parse.
    parsed = inline(array(parse_rates(col("text"), include)))
    return files.select("delivery_id", "product", parsed)


def explode_file_volumes(parsed_files: DataFrame) -> DataFrame:
    """Explode convertible files into one monthly ``volume`` row per retained cell."""
    areas = parsed_files.filter(col("fault").isin(*_CONVERTIBLE_ERROR_CODES)).select(
        "delivery_id",
        "product",
        "months",
        inline(arrays_zip("areas", "rates")).alias("state_name", "series"),
    )
    cells = areas.select(
        "*", inline(arrays_zip("months", "series")).alias("period_month", "rate")
    )
    volume = rate_to_volume(col("rate"), "period_month").alias("volume")
    return cells.select("delivery_id", "product", "period_month", "state_name", volume)


def extract_valid_file_volumes(
    deliveries: DataFrame, product: str, out_dir: str, include: Collection[str] = ()
) -> DataFrame:
    """Return one product's volumes per file, recording unconvertible files as rejects."""
    parsed = checkpoint(parse_files(explode_rate_files(deliveries, [product]), include))
    rejected = parsed.filter(~col("fault").isin(*_CONVERTIBLE_ERROR_CODES))
    write_rejects(
        rejected.drop("months", "areas", "rates"), out_dir, f"refused_{product}_files"
    )
    return (
        explode_file_volumes(parsed)
        .drop("product")
        .withColumnRenamed("volume", PRODUCT_VOLUME_COLUMNS[product])
    )


def parse_deliveries(deliveries: DataFrame, include: Collection[str] = ()) -> DataFrame:
    """Parse each delivery's files into the ``oil`` and ``gas`` struct columns."""
    parsed_files = _parsed_file_columns(tuple(include))
    parsed = _repartition_for_parsing(deliveries).withColumn(
        "files", explode(array(parsed_files))
    )
    return parsed.selectExpr(
        "delivery_id", "received_at", "files[0] AS oil", "files[1] AS gas"
    )


@lru_cache
def _parsed_file_columns(include: tuple[str, ...]) -> Column:
    """Build the file parsing expression. Cached to avoid hundreds of JVM calls per micro-batch."""
    return transform(
        array("oil_csv", "gas_csv"), lambda text: parse_rates(text, include)
    )


def is_valid_delivery() -> Column:
    """Check that neither file of a parsed delivery has an error, as loading is all-or-nothing."""
    return (col("oil.fault") == NO_ERROR) & (col("gas.fault") == NO_ERROR)


def get_rejected_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the deliveries that fail validation, with each file's error code."""
    return parsed.filter(~is_valid_delivery()).selectExpr(
        "delivery_id", "received_at", "oil.fault AS oil_fault", "gas.fault AS gas_fault"
    )


def pair_oil_and_gas_volumes(parsed: DataFrame) -> DataFrame:
    """Return oil and gas volumes for every area and month in either file of a valid delivery.

    This is a full outer join of the two files, performed within the delivery's row. Each
    delivery's output rows are ordered by area, then month.
    """

    def index_of(array_column: str, value: Column) -> Column:
        return array_position(array_column, value).cast("int") - 1

    month_spine = transform(
        sort_array(array_union("oil.months", "gas.months")),
        lambda month: struct(
            month.alias("period_month"),
            *(
                index_of(f"{p}.months", month).alias(f"{p}_line")
                for p in PRODUCT_VOLUME_COLUMNS
            ),
        ),
    )
    areas = (
        parsed.filter(is_valid_delivery())
        .withColumn("calendar", month_spine)
        .withColumn(
            "state_name", explode(sort_array(array_union("oil.areas", "gas.areas")))
        )
    )
    rates_by_product = {
        p: get(f"{p}.rates", index_of(f"{p}.areas", col("state_name")))
        for p in PRODUCT_VOLUME_COLUMNS
    }
    cells = (
        areas.withColumns(rates_by_product)
        .select("*", inline("calendar"))
        .filter(
            "(oil IS NOT NULL AND oil_line >= 0) OR (gas IS NOT NULL AND gas_line >= 0)"
        )
    )
    volumes = (
        rate_to_volume(get(product, f"{product}_line"), "period_month").alias(volume)
        for product, volume in PRODUCT_VOLUME_COLUMNS.items()
    )
    return cells.select(
        "delivery_id",
        "received_at",
        "period_month",
        "state_name",
        *volumes,
        *get_block_columns(parsed),
    )


def extract_valid_delivery_volumes(
    deliveries: DataFrame,
    out_dir: str,
    include: Collection[str] = (),
    strict: bool = False,
    stage: Staging | None = None,
) -> DataFrame:
    """Return the paired volumes of valid deliveries and write rejects under ``out_dir``.

    With ``strict``, a rejected delivery raises ``ValueError`` instead of only being reported.
    With ``stage``, parsed files are materialized there, and the result is valid only while it exists.
    """
    materialize = (
        BlockPartitioning(
            stage, _repartition_for_parsing(deliveries), _CELLS_PER_DELIVERY
        ).save
        if stage
        else checkpoint
    )
    parsed = materialize(parse_deliveries(deliveries, include))
    rejected = write_rejects(
        get_rejected_deliveries(parsed), out_dir, "refused_deliveries"
    )
    if strict and (first_rejected := rejected.first()):
        raise ValueError(
            f"A delivery of rate files is faulty: {first_rejected.asDict()}"
        )
    return pair_oil_and_gas_volumes(parsed)


def get_latest_volumes(paired_volumes: DataFrame) -> DataFrame:
    """Return the latest row per area and month; ``first_seen`` is its first delivery's sort key."""
    first_seen = F.min(struct(*DELIVERY_ORDER)).alias("first_seen")
    latest = last_per_key(
        paired_volumes,
        [*get_block_columns(paired_volumes), *AREA_MONTH_KEY],
        DELIVERY_ORDER,
        first_seen,
    )
    if not get_block_columns(paired_volumes):
        return latest
    # Each block now has one row per area and month. These compress well when shuffled by area.
    by_area = latest.drop(BLOCK_COLUMN).repartition("state_name")
    latest = last_per_key(
        by_area, AREA_MONTH_KEY, DELIVERY_ORDER, F.min("first_seen").alias("_first")
    )
    return latest.drop("first_seen").withColumnRenamed("_first", "first_seen")
