"""Loading billing exports delivered as CSV files under their original headers."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonledger.sources import schemas
from carbonledger.sources.readers import SchemaMismatchError
from carbonledger.sources.sinks import Warehouse

#: How the files are written: a quote inside quotes is doubled, and blanks count.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Deliveries may lie in subfolders, by month for example.
NESTED = {"recursiveFileLookup": True}
#: Stands for an absent value while a file is parsed, as "" is an empty text. No text holds this noncharacter.
ABSENT = "\uffff"


def _number(text: F.Column) -> F.Column:
    """The number in a text; absent for an empty one, and an error for any other text."""
    value = text.try_cast("double")
    wrong = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
    return F.when(F.trim(text) == "", None).when(text.isNull() | value.isNotNull(), value).otherwise(wrong)


def read_deliveries(spark: SparkSession, folder: str, headers: dict[str, str], declared: T.StructType) -> DataFrame:
    """All lines of the CSV files in and below ``folder``, under the declared column names.

    ``headers`` maps the original headers, in file order, to declared names. Every
    file must start with exactly these; a file without a header fails, an empty one
    too. ``source_file`` is the file's path in ``folder``, ``loaded_at`` the time of the load.
    """
    files = spark.read.format("binaryFile").load(folder, **NESTED)
    # Spark lists empty files but reads no rows for them, so their missing header would go unnoticed.
    if empty := len(files.inputFiles()) - files.count():
        raise SchemaMismatchError(f"{folder}: {empty} empty files without a header")
    original = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    checked = {"enforceSchema": False, "mode": "FAILFAST", "multiLine": True, "nullValue": ABSENT, "emptyValue": ""}
    lines = spark.read.options(**CSV_FORMAT, **NESTED, **checked).schema(original).csv(folder)
    columns = []
    for old, new in headers.items():
        text = F.col(f"`{old}`")
        columns.append((_number(text) if declared[new].dataType == T.DoubleType() else text).alias(new))
    name = F.substring_index("_metadata.file_path", urlparse(folder).path.rstrip("/") + "/", -1)
    return lines.select(*columns, name.alias("source_file"), F.current_timestamp().alias("loaded_at"))


def load_csv_deliveries(spark: SparkSession, usage_folder: str, bill_folder: str, wh: Warehouse) -> DataFrame:
    """Replace both raw tables with the CSV deliveries, and return every loaded line.

    A file with another header or a bad number fails the load, and both tables
    stay as they were.
    """
    usage = read_deliveries(spark, usage_folder, schemas.USAGE_EXPORT_HEADERS, schemas.PROJECT_USAGE_EXPORT)
    bills = read_deliveries(spark, bill_folder, schemas.BILL_EXPORT_HEADERS, schemas.SKU_BILL_EXPORT)
    stored = wh.replace_together({"raw_project_usage": usage, "raw_sku_bills": bills})
    loaded = [
        spark.read.parquet(stored[table]).withColumn("source_table", F.lit(source))
        for table, source in (("raw_project_usage", schemas.USAGE_TABLE), ("raw_sku_bills", schemas.BILLS_TABLE))
    ]
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True).select(
        "source_table",
        "source_file",
        "provider",
        "product",
        "sku_description",
        "region",
        "emissions_pct_of_total",
        "usage_category",
        "product_category",
        "total_emissions_kgco2",
    )
