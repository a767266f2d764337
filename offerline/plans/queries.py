"""Entry points for one-off runs of the batch jobs on a folder of tables.

Each function writes to new stores in scratch space and returns the job's output; the input
tables are never modified. To persist the stores across runs, call the jobs directly.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerline.operators.cleaning import clean
from offerline.operators.increments import filter_after_cursor, paginate
from offerline.operators.star import union_key_mappings
from offerline.parallel import run_in_parallel
from offerline.plans.lake import (
    Lake,
    daily_load_via_export,
    import_and_export,
    import_files,
    import_table,
)
from offerline.plans.publishing import backfill_index, publish
from offerline.plans.staging import StagingArea, stage_new_rows
from offerline.plans.warehouse import (
    SURROGATE_KEY_DIMENSIONS,
    Warehouse,
    extend_dimension,
    extract_listings,
    load_extract,
    load_star_schema,
    merge_dimension,
    parse_extract,
    refresh_fact,
)
from offerline.schemas import (
    CLEANED,
    CSV_RECORD,
    LAKE,
    PRODUCT,
    ROW_SEQ,
    SELLER,
    SERVICE,
    SHIPPING,
    Dimension,
)
from offerline.scratch import materialize, create_scratch_folder
from offerline.sources import csv
from offerline.sources.cursors import get_job_cursor
from offerline.sources.dataset import read_star, read_table, table_path
from offerline.sources.landing import LandedRecords
from offerline.sources.tables import FolderTable, KeyedTable, RangePartitionedTable
from offerline.sources.topic import FolderTopic

# A fixed default load time keeps results comparable across runs.
DEFAULT_LOAD_TIME = datetime(2025, 4, 28, 22, tzinfo=UTC)


def _read_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "listings"))


def _working_copy(spark: SparkSession, data_dir: str, name: str) -> FolderTable:
    """Return a writable scratch copy of the named table."""
    return FolderTable(
        spark, create_scratch_folder(spark), initial=read_table(spark, data_dir, name)
    )


def read_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV extract into typed listings and quarantine malformed records."""
    parsed_df = parse_extract(spark, table_path(data_dir, "listing_csv"))
    FolderTable(spark, create_scratch_folder(spark), CSV_RECORD).replace(
        csv.rejected_records(parsed_df)
    )
    return extract_listings(parsed_df)


def clean_listings(
    spark: SparkSession, data_dir: str, export: str | None = None
) -> DataFrame:
    """Clean the listings with the batch rules, overwrite the CSV ``export`` and return the cleaned rows."""
    cleaned_df = materialize(_read_cleaned_listings(spark, data_dir))
    csv.CsvExport(spark, export or f"{create_scratch_folder(spark)}/export").replace(
        cleaned_df
    )
    return cleaned_df


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extract into the existing warehouse and return the fact table joined to its dimensions."""
    scratch_dir = create_scratch_folder(spark)
    warehouse = Warehouse.in_folder(
        spark, f"{scratch_dir}/warehouse", read_star(spark, data_dir)
    )
    load_extract(
        spark,
        table_path(data_dir, "listing_csv"),
        warehouse,
        f"{scratch_dir}/export",
        f"{scratch_dir}/quarantine",
    )
    return warehouse.sales()


def warehouse_load_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings into an empty warehouse and return each row's new shipping and service surrogate keys."""
    key_cols = [dimension.key for dimension in SURROGATE_KEY_DIMENSIONS]
    loaded_df = load_star_schema(
        _read_cleaned_listings(spark, data_dir).drop(*key_cols),
        Warehouse.in_folder(spark, create_scratch_folder(spark)),
    )
    typed_df = loaded_df.withColumns(
        {key: F.col(key).cast("bigint") for key in key_cols}
    )
    return typed_df.select(
        "row_seq",
        "itemid",
        *SHIPPING.attributes,
        SHIPPING.key,
        *SERVICE.attributes,
        SERVICE.key,
    )


def extend_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new routes and services to the existing dimensions and return the listings' surrogate key mappings."""
    cleaned_df = _read_cleaned_listings(spark, data_dir)
    steps = (
        partial(
            extend_dimension,
            cleaned_df,
            dimension,
            _working_copy(spark, data_dir, f"wh_{dimension.name}"),
        )
        for dimension in SURROGATE_KEY_DIMENSIONS
    )
    return union_key_mappings(
        dict(zip(SURROGATE_KEY_DIMENSIONS, run_in_parallel(spark, *steps), strict=True))
    )


def sales_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the listings and return the result."""
    fact_table = _working_copy(spark, data_dir, "wh_fact")
    refresh_fact(_read_cleaned_listings(spark, data_dir), fact_table)
    return fact_table.read()


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    table = _working_copy(spark, data_dir, f"wh_{dimension.name}")
    merge_dimension(_read_cleaned_listings(spark, data_dir), dimension, table)
    return table.read()


def upsert_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into the product dimension and return the result."""
    return _upsert_dimension(spark, data_dir, PRODUCT)


def upsert_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into the shipping dimension and return the result."""
    return _upsert_dimension(spark, data_dir, SHIPPING)


def upsert_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into the service dimension and return the result."""
    return _upsert_dimension(spark, data_dir, SERVICE)


def upsert_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into the seller dimension and return the result."""
    return _upsert_dimension(spark, data_dir, SELLER)


def incremental_extract(
    spark: SparkSession, data_dir: str, page_size: int = 5
) -> DataFrame:
    """Paginate the listings after the saved cursor. Each page includes the next cursor to save."""
    cursor = get_job_cursor(
        read_table(spark, data_dir, "load_marks"), "incremental_extract"
    )
    pending_df = filter_after_cursor(read_table(spark, data_dir, "listings"), cursor)
    return paginate(pending_df.select("row_seq", "itemid"), page_size)


def stage_increment(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Stage the cleaned listings after the saved cursor and return the contents of both staging targets."""
    staging_area = StagingArea.in_folder(
        spark,
        create_scratch_folder(spark),
        marks=read_table(spark, data_dir, "load_marks"),
    )
    stage_new_rows(_read_cleaned_listings(spark, data_dir), staging_area, load_time)
    return staging_area.read()


def csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landing CSV into the lake and return the rows with their source file and line number."""
    lake = Lake.in_folder(spark, create_scratch_folder(spark))
    import_files(LandedRecords(spark, table_path(data_dir, "landing_csv")), lake)
    return lake.from_files.read()


def db_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the staging table's rows after the saved cursor into the lake and return them."""
    lake = Lake.in_folder(
        spark,
        create_scratch_folder(spark),
        marks=read_table(spark, data_dir, "load_marks"),
    )
    import_table(_working_copy(spark, data_dir, "staging_rows"), lake)
    return lake.from_table.read().select(*LAKE.names)


def lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both imports and the export, and return the warehouse table with the latest version of each staged row."""
    scratch_dir = create_scratch_folder(spark)
    landing = LandedRecords(spark, table_path(data_dir, "landing_csv"))
    lake = Lake.in_folder(spark, f"{scratch_dir}/lake")
    target = RangePartitionedTable(spark, f"{scratch_dir}/warehouse")
    import_and_export(
        landing, _working_copy(spark, data_dir, "staging_rows"), lake, target
    )
    return target.read()


def extract_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two daily extracts via the CSV export, staged as CRLF and LF files, and return the warehouse table."""
    scratch_dir = create_scratch_folder(spark)
    lake = Lake.in_folder(spark, f"{scratch_dir}/lake")
    target = RangePartitionedTable(spark, f"{scratch_dir}/warehouse")
    extracts = {
        "\r\n": read_table(spark, data_dir, "listings"),
        "\n": read_listing_csv(spark, data_dir),
    }
    for day, (line_end, listings_df) in enumerate(extracts.items()):
        staging_area = StagingArea.in_folder(
            spark, f"{scratch_dir}/staging", line_end=line_end
        )
        daily_load_via_export(
            listings_df,
            f"{scratch_dir}/export",
            staging_area,
            lake,
            target,
            DEFAULT_LOAD_TIME + timedelta(day),
        )
    exported_df = csv.CsvExport(spark, f"{scratch_dir}/export").read(
        StructType([ROW_SEQ, *CLEANED])
    )
    export_flags_df = exported_df.select("row_seq", F.lit(True).alias("in_export"))
    return (
        target.read()
        .join(export_flags_df, "row_seq", "left")
        .fillna(False, ["in_export"])
    )


def publish_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all listings to a topic and return its messages, with keys and payloads cast to strings."""
    topic = FolderTopic(spark, create_scratch_folder(spark))
    publish(read_table(spark, data_dir, "listings"), topic)
    string_cols = (F.col(name).cast("string") for name in ("msg_key", "msg_value"))
    return topic.read().select(
        F.col("msg_offset").alias("row_seq"), "topic", *string_cols
    )


def search_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the search index from historical listings using the real-time rules and return its documents."""
    index = KeyedTable(spark, create_scratch_folder(spark), ["id"], unique_input=True)
    backfill_index(read_table(spark, data_dir, "listings"), index)
    return index.read()
