"""The jobs as loads: from delivered files or tables to committed table sets.

Each load reads its delivery, builds the job's tables, keeps what the target refuses in a
quarantine beside them and commits everything as one set. A run that stops leaves no set,
and a rerun over the same delivery commits an equal one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.catalog import dense_ids, list_bridge
from relform.operators.conform import insert_if_absent
from relform.operators.load import UNREADABLE, check_tables, load_counts, write_load
from relform.operators.tableset import write_table_set
from relform.plans import clinical, media, sales
from relform.plans.checks import MEDIA_LOAD_SPECS, SALES_SPECS, stored_order_details
from relform.plans.exports import export_dir
from relform.session import materialize
from relform.sources.csv import column_types, delivered_text, header_names
from relform.sources.delimited import read_delivered_lines
from relform.sources.tables import read_table

# Columns of delivered title and encounter files, in order.
TITLE_COLUMNS = [
    (name, "bigint" if name == "release_year" else "string")
    for name in ("show_id", "type", "title", "director", "cast", "country", "date_added", "release_year",
                 "rating", "duration", "listed_in", "description")
]
ENCOUNTER_HEADER = (
    ",encounter_id,patient_id,hospital_id,died_in_hospital,age,bmi,planned_surgery,ethnicity,gender,"
    "height_cm,icu_admit_source,icu_id,stay_kind,icu_type,weight_kg,apache_3j_diagnosis,"
    "apache_3j_bodysystem,vitals_source,d1_pulse_max,d1_pulse_min,d1_bp_sys_max,d1_bp_sys_min,"
    "d1_breaths_max,d1_o2sat_min,d1_temp_max,d1_temp_min,d1_sugar_max,d1_creat_max,d1_lact_max,"
    "h1_pulse_max,h1_pulse_min,h1_bp_sys_max,h1_bp_sys_min,h1_o2sat_min,h1_breaths_max,h1_temp_max,"
)
ENCOUNTER_WHOLE = {"encounter_id", "patient_id", "hospital_id", "died_in_hospital", "planned_surgery", "icu_id"}
ENCOUNTER_TEXT = {"ethnicity", "gender", "icu_admit_source", "stay_kind", "icu_type", "apache_3j_bodysystem",
                  "vitals_source"}


def _encounter_type(name: str) -> str:
    if name in ENCOUNTER_WHOLE:
        return "bigint"
    return "string" if name in ENCOUNTER_TEXT or name.startswith("Unnamed") else "double"


ENCOUNTER_COLUMNS = [(name, _encounter_type(name)) for name in header_names(ENCOUNTER_HEADER)]


def in_delivery_order(records: DataFrame) -> DataFrame:
    """Delivered records with their position, file by file, as ``line_no``; read once."""
    position = F.struct("file_name", "record_no").alias("line_no")
    data = [F.col(f"`{c}`") for c in records.columns if c not in ("file_name", "record_no")]
    return materialize(records.select(position, *data))


def load_sales(lines: DataFrame, out_dir: str, unreadable: DataFrame | None = None) -> str:
    """Load the sales tables made from invoice ``lines``; return the set's folder."""
    checked = check_tables(sales.sales_tables(lines), SALES_SPECS)
    return write_load(checked, SALES_SPECS, out_dir, unreadable, {"Order_Details": stored_order_details})


def load_media(titles: DataFrame, out_dir: str, unreadable: DataFrame | None = None) -> str:
    """Load the media tables made from ``titles``; return the set's folder."""
    checked = check_tables(media.media_tables(titles), MEDIA_LOAD_SPECS)
    return write_load(checked, MEDIA_LOAD_SPECS, out_dir, unreadable)


def load_clinical(encounters: DataFrame, out_dir: str, unreadable: DataFrame | None = None) -> str:
    """Write the clinical tables, whose types follow the data; return the set's folder."""
    tables = clinical.clinical_tables(encounters)
    return write_table_set(tables if unreadable is None else {**tables, UNREADABLE: unreadable}, out_dir)


def sales_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered invoice files, then read each order line with its product, invoice
    and customer; what the target refused is null."""
    records, unreadable = read_delivered_lines(read_table(spark, tables_dir, "landing_lines"))
    folder = load_sales(in_delivery_order(records), export_dir(spark, "sales"), unreadable)
    details, products, invoices, customers = (
        spark.read.parquet(f"{folder}/{name}") for name in ("Order_Details", "Products", "Invoices", "Customers")
    )
    return (
        details.join(products, "StockCode", "left").join(invoices, "InvoiceNo", "left")
        .join(customers, "CustomerID", "left")
        .select("InvoiceNo", "StockCode", "Quantity", "UnitPrice", "Description", "CustomerID", "Date", "Time",
                "Country")
    )


def media_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered title files, then read each show with the names linked to it."""
    records, unreadable = read_delivered_lines(read_table(spark, tables_dir, "title_file_lines"), TITLE_COLUMNS)
    folder = load_media(in_delivery_order(records), export_dir(spark, "media"), unreadable)
    links = None
    for name, spec in media.LIST_COLUMNS.items():
        linked = spark.read.parquet(f"{folder}/{spec.bridge}").join(
            spark.read.parquet(f"{folder}/{spec.catalog}"), spec.id_col
        ).select("show_id", F.lit(name).alias("_list"), "name")
        links = linked if links is None else links.unionByName(linked)
    names = links.groupBy("show_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("_list") == name, F.col("name")))).alias(name)
        for name in media.LIST_COLUMNS
    ])
    none = F.array().cast("array<string>")
    return spark.read.parquet(f"{folder}/shows").join(names, "show_id", "left").select(
        "show_id", "type", "title", "release_year", "rating",
        *[F.coalesce(name, none).alias(name) for name in media.LIST_COLUMNS],
    )


def clinical_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered encounter files, then read each encounter with its patient, unit,
    diagnosis and the number and sum of its measurements."""
    lines = read_table(spark, tables_dir, "encounter_file_lines")
    records, unreadable = read_delivered_lines(lines, ENCOUNTER_COLUMNS, ENCOUNTER_HEADER)
    folder = load_clinical(in_delivery_order(records), export_dir(spark, "clinical"), unreadable)
    encounters, patients, units, diagnoses, measurements = (
        spark.read.parquet(f"{folder}/{name}") for name in clinical.TABLE_ORDER[3:4] + clinical.TABLE_ORDER[:3]
        + clinical.TABLE_ORDER[4:]
    )
    totals = measurements.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("measurements"), F.sum("metric_value").alias("metric_total"))
    return (
        encounters.join(patients, "patient_id", "left").join(units, "icu_id", "left")
        .join(diagnoses.withColumnRenamed("diagnosis_code", "apache_3j_diagnosis"), "apache_3j_diagnosis", "left")
        .join(totals, "encounter_id", "left")
        .select("encounter_id", "patient_id", "icu_id", "died_in_hospital", "age", "apache_3j_diagnosis", "gender",
                "ethnicity", "icu_type", "hospital_id", "icu_admit_source", "body_system", "measurements",
                "metric_total")
    )


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the media and sales tables and count, per table, the rows built, refused,
    orphaned and loaded."""
    media_rows = check_tables(media.media_tables(read_table(spark, tables_dir, "titles")), MEDIA_LOAD_SPECS)
    sales_rows = check_tables(
        sales.sales_tables(read_table(spark, tables_dir, "invoice_lines")), SALES_SPECS)
    write_load(media_rows, MEDIA_LOAD_SPECS, export_dir(spark, "media"))
    write_load(sales_rows, SALES_SPECS, export_dir(spark, "sales"), stored={"Order_Details": stored_order_details})
    return load_counts(media_rows).select(F.lit("media").alias("job"), "*").unionByName(
        load_counts(sales_rows).select(F.lit("sales").alias("job"), "*"))


def extend_catalog(catalog: DataFrame, items: DataFrame, id_col: str) -> DataFrame:
    """``catalog`` with the names it lacks under the next ids; ``is_new`` marks these."""
    fresh = dense_ids(items.join(catalog, "name", "left_anti"), "name", id_col)
    last = catalog.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return catalog.withColumn("is_new", F.lit(False)).unionByName(
        fresh.select((F.col(id_col) + last).alias(id_col), "name", F.lit(True).alias("is_new")))


def media_catalog_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a title delivery to the loaded media tables; list the catalogs' names and ids.

    Loaded shows and ids stay as they are. New shows, names and links are added, and the
    nine tables are committed as one set.
    """
    loaded = media.media_tables(read_table(spark, tables_dir, "titles"))
    records, _ = read_delivered_lines(read_table(spark, tables_dir, "title_file_lines"), TITLE_COLUMNS)
    delivered = in_delivery_order(records)
    updated = {"shows": insert_if_absent(loaded["shows"], media.shows_table(delivered), ["show_id"])[0]}
    catalogs = None
    for name, spec in media.LIST_COLUMNS.items():
        items = media.items_of(delivered, name)
        catalog = materialize(extend_catalog(loaded[name], items, spec.id_col))
        updated[name] = catalog.drop("is_new")
        updated[spec.bridge] = loaded[spec.bridge].unionByName(
            list_bridge(items, updated[name], "show_id", spec.id_col)).distinct()
        rows = catalog.select(F.lit(name).alias("catalog"), "name", F.col(spec.id_col).alias("id"), "is_new")
        catalogs = rows if catalogs is None else catalogs.unionByName(rows)
    write_table_set({name: updated[name] for name in media.TABLE_ORDER}, export_dir(spark, "media"))
    return catalogs


def delivered_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of every column of the delivered title, encounter and invoice files, inferred
    from all their records, with the number of missing and present fields."""
    out = spark.createDataFrame(
        [], "source string, column_name string, inferred_type string, missing long, present long")
    for source, table in (("titles", "title_file_lines"), ("encounters", "encounter_file_lines"),
                          ("invoices", "landing_lines")):
        records, names = delivered_text(read_table(spark, tables_dir, table))
        if names:
            types = column_types(records, names).replace("bigint", "integer", "inferred_type")
            out = out.unionByName(types.select(F.lit(source).alias("source"), "*"))
    return out
