"""All-or-nothing load of the ERP drops into typed tables.

A file with a single bad record stays out as a whole and is reported with the
number of that record; other files are not affected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.plans.file_loads import category_columns, category_table, table_name, upper_identifier
from malltide.session import checkpointed, work_dir
from malltide.sinks.tablestore import TableStore
from malltide.sources import landed as L
from malltide.sources.tables import Tables

DATES = ("DATA",)
AMOUNTS = ("VALOR", "VALOR_BRUTO", "VALOR_LIQUIDO", "QTD", "QTD_CUPONS", "CUSTO", "ENTRADA", "SAIDA")
AMOUNT_TYPE = "decimal(15,2)"


def as_date(value: Column) -> Column:
    """A yyyy-MM-dd text as a date; null for anything else."""
    return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value.try_cast("date"))


def fits(name: Column, value: Column) -> Column:
    """Whether a field's text converts to the type of its column."""
    return (F.when(value.isin(*L.NULL_TOKENS), True)
            .when(name.isin(*DATES), as_date(value).isNotNull())
            .when(name.isin(*AMOUNTS), value.try_cast(AMOUNT_TYPE).isNotNull())
            .otherwise(True))


def checked_records(files: DataFrame) -> DataFrame:
    """Records of the files with a flag ``bad``."""
    records = L.csv_records(files, ["categoria", "file_key"]).withColumn(
        "header", F.transform("header", upper_identifier))
    unfit = F.exists(F.arrays_zip("header", "fields"), lambda f: ~fits(f["header"], f["fields"]))
    return records.withColumn("bad", (F.col("n_fields") != F.size("header")) | unfit)


def typed(table: DataFrame) -> DataFrame:
    """A category table of text columns with nulls, dates and amounts in place."""
    def column(name: str) -> Column:
        text = F.col(f"`{name}`")
        value = F.when(~text.isin(*L.NULL_TOKENS), text)
        if name in DATES:
            return as_date(value)
        return value.try_cast(AMOUNT_TYPE) if name in AMOUNTS else value

    return table.select(*[column(name).alias(name) if kind == "string" else name for name, kind in table.dtypes])


def run_strict_typed_load(store: TableStore, landed: DataFrame, prefix: str = "erp/") -> DataFrame:
    """Load every good file into the typed table of its category; returns one row per file.

    Each table is written as a new version, so its old rows stay until then.
    """
    files = landed.where(F.col("file_key").startswith(prefix) & F.col("file_key").endswith(".csv")).select(
        "file_key", "content", L.name_metadata(F.col("file_key"))["categoria"].alias("categoria"))
    records = checkpointed(checked_records(files))
    found = records.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad"))
    status = (F.when(F.col("first_bad").isNotNull(), "failed").when(F.col("n").isNull(), "empty").otherwise("success"))
    report = checkpointed(files.select("file_key", "categoria").distinct().join(found, "file_key", "left").select(
        F.col("file_key").alias("s3_key"), "categoria", status.alias("status"),
        F.when(status == "success", F.col("n")).otherwise(0).cast("bigint").alias("n_linhas"),
        F.col("first_bad").cast("bigint").alias("nr_linha_erro")))
    loaded = report.where("status = 'success'").select(F.col("s3_key").alias("file_key"))
    good = records.join(loaded, "file_key", "left_semi")
    for category, columns in category_columns(files.join(loaded, "file_key", "left_semi")).items():
        store.replace(f"typed_{table_name(category)}", typed(category_table(good, category, columns)))
    return report


def strict_typed_load_at(spark: SparkSession, root: str) -> DataFrame:
    """Run the strict load in a fresh work folder; returns the outcome of every file."""
    return run_strict_typed_load(TableStore(spark, work_dir(spark, "strict-load")), Tables(spark, root).landed_files)
