"""Load checks of the normalized tables and row-level validation of deliveries.

The declared target schema of each job is written down once here as
:class:`~relform.operators.conform.TableSpec` objects; the same specs drive type
conformance, key checks, foreign-key checks and the SQL export.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.dates import parse_added_date, parse_invoice_ts
from relform.operators.conform import (
    ForeignKey, Rule, TableSpec, accepted_rows, foreign_key_orphans, insert_if_absent,
    key_violations, money, plain_text, type_rejects,
)
from relform.plans import clinical, media, sales
from relform.sources.tables import read_table


def _bridge_spec(name: str, id_col: str, parent: str | None) -> TableSpec:
    fks = ()
    if parent:
        fks = (ForeignKey("show_id", "shows", "show_id"), ForeignKey(id_col, parent, id_col))
    return TableSpec(name, ("show_id", id_col),
                     (Rule("show_id", "not_null"), Rule("show_id", "max_len", 20)), fks)


# Declared media schema: column lengths in characters, keys and foreign keys.
MEDIA_SPECS = {
    "shows": TableSpec("shows", ("show_id",), (
        Rule("show_id", "not_null"), Rule("show_id", "max_len", 20), Rule("type", "max_len", 50),
        Rule("title", "max_len", 500), Rule("date_added", "max_len", 100),
        Rule("rating", "max_len", 50), Rule("duration", "max_len", 100),
    )),
    "actors": TableSpec("actors", ("actor_id",), (Rule("name", "max_len", 500),)),
    "directors": TableSpec("directors", ("director_id",),
                           (Rule("name", "not_null"), Rule("name", "max_len", 255))),
    "countries": TableSpec("countries", ("country_id",),
                           (Rule("name", "not_null"), Rule("name", "max_len", 100))),
    "genres": TableSpec("genres", ("genre_id",),
                        (Rule("name", "not_null"), Rule("name", "max_len", 100))),
    "shows_actors": _bridge_spec("shows_actors", "actor_id", None),
    "shows_directors": _bridge_spec("shows_directors", "director_id", "directors"),
    "shows_countries": _bridge_spec("shows_countries", "country_id", "countries"),
    "shows_genres": _bridge_spec("shows_genres", "genre_id", "genres"),
}

# What a load into the target checks besides: its INT column holds no larger years.
MEDIA_LOAD_SPECS = {
    **MEDIA_SPECS,
    "shows": replace(MEDIA_SPECS["shows"],
                     rules=(*MEDIA_SPECS["shows"].rules, Rule("release_year", "int32"))),
}

# Declared sales schema.
SALES_SPECS = {
    "Customers": TableSpec("Customers", ("CustomerID",), (
        Rule("CustomerID", "int32"), Rule("Country", "max_len", 100))),
    "Products": TableSpec("Products", ("StockCode",), (
        Rule("StockCode", "not_null"), Rule("StockCode", "max_len", 50))),
    "Invoices": TableSpec("Invoices", ("InvoiceNo",), (
        Rule("InvoiceNo", "not_null"), Rule("InvoiceNo", "max_len", 50), Rule("CustomerID", "int32")),
        types={"Time": "TIME"}),
    "Order_Details": TableSpec("Order_Details", ("InvoiceNo", "StockCode"), (
        Rule("InvoiceNo", "max_len", 50), Rule("StockCode", "max_len", 50),
        Rule("Quantity", "int32"), Rule("UnitPrice", "money", (10, 2)))),
}

# Declared clinical keys and foreign keys (types are inferred from the data).
CLINICAL_SPECS = {
    "pacientes": TableSpec("pacientes", ("patient_id",)),
    "unidades_uci": TableSpec("unidades_uci", ("icu_id",)),
    "diagnosticos": TableSpec("diagnosticos", ("diagnosis_code",)),
    "encuentros": TableSpec("encuentros", ("encounter_id",), (), (
        ForeignKey("patient_id", "pacientes", "patient_id"),
        ForeignKey("icu_id", "unidades_uci", "icu_id"))),
    "mediciones": TableSpec("mediciones", (), (), (
        ForeignKey("encounter_id", "encuentros", "encounter_id"),)),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _all_tables(spark: SparkSession, tables_dir: str, jobs=("media", "sales", "clinical")):
    out = {}
    if "media" in jobs:
        out.update(media.media_tables(read_table(spark, tables_dir, "titles")))
    if "sales" in jobs:
        out.update(sales.sales_tables(read_table(spark, tables_dir, "invoice_lines")))
    if "clinical" in jobs:
        out.update(clinical.clinical_tables(read_table(spark, tables_dir, "encounters")))
    return out


def loadable_tables(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
    """Rows a load would accept: no broken type rule, and every foreign key present in
    the (already filtered) parent. ``specs`` must list parents before children."""
    kept = {}
    for name, df in tables.items():
        spec = specs.get(name)
        rows = accepted_rows(df, spec) if spec else df
        for fk in spec.foreign_keys if spec else ():
            parents = kept[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
            rows = rows.join(parents, fk.column, "left_semi")
        kept[name] = rows.select(*df.columns)
    return kept


def media_type_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media rows the declared column types and keys would refuse, with the reason."""
    tables = _all_tables(spark, tables_dir, ("media",))
    return _union([type_rejects(tables[n], spec) for n, spec in MEDIA_SPECS.items()])


def sales_type_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows the declared column types and keys would refuse, with the reason."""
    tables = _all_tables(spark, tables_dir, ("sales",))
    return _union([type_rejects(tables[n], spec) for n, spec in SALES_SPECS.items()])


def conform_order_details(order_details: DataFrame) -> DataFrame:
    """Accepted order lines in target types."""
    return stored_order_details(accepted_rows(order_details, SALES_SPECS["Order_Details"]))


def stored_order_details(accepted: DataFrame) -> DataFrame:
    """Order lines in target types: 32-bit quantity, two-decimal money."""
    return accepted.select(
        "InvoiceNo", "StockCode", F.col("Quantity").cast("int").alias("Quantity"),
        money("UnitPrice", 2).cast("decimal(10,2)").alias("UnitPrice"),
    )


def sales_conform_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order_Details as the target stores it, rejected rows removed."""
    return conform_order_details(sales.order_details(spark, tables_dir))


def normalized_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key value that is null in a part or repeated, over the eighteen tables."""
    tables = _all_tables(spark, tables_dir)
    specs = {**MEDIA_SPECS, **SALES_SPECS, **CLINICAL_SPECS}
    return _union([
        key_violations(tables[n], n, spec.key) for n, spec in specs.items() if spec.key
    ])


def normalized_foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose parent is missing or was rejected by type conformance."""
    tables = _all_tables(spark, tables_dir, ("media", "clinical"))
    kept = {
        n: accepted_rows(df, MEDIA_SPECS[n]) if n in MEDIA_SPECS else df for n, df in tables.items()
    }
    specs = {**MEDIA_SPECS, **CLINICAL_SPECS}
    return _union([
        foreign_key_orphans(kept[n], n, fk, kept[fk.parent])
        for n, spec in specs.items() for fk in spec.foreign_keys
    ])


def products_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products table after loading the sales job's products into the existing one.

    Loaded rows never change; only codes the target lacks are added, stamped
    with one load time. The null-code product is rejected (see
    :func:`products_load_rejects`).
    """
    target = read_table(spark, tables_dir, "loaded_products")
    batch = sales.products(spark, tables_dir)
    return insert_if_absent(target, batch, ["StockCode"], stamp_col="loaded_at")[0]


def products_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch products the load refuses, with the reason."""
    target = read_table(spark, tables_dir, "loaded_products")
    batch = sales.products(spark, tables_dir)
    return insert_if_absent(target, batch, ["StockCode"], stamp_col="loaded_at")[1]


def load_products_if_absent(spark: SparkSession, target_path: str, tables_dir: str) -> int:
    """Append the sales job's products whose code the stored target lacks; return rows added.

    The target is appended to, never rewritten: loaded rows keep their description
    and load time. Rerunning the same batch adds nothing, and a rerun after a stop
    adds exactly the rows the stopped run did not commit.
    """
    target = spark.read.parquet(target_path)
    batch = sales.products(spark, tables_dir).where(F.col("StockCode").isNotNull())
    fresh = batch.join(target.select("StockCode"), "StockCode", "left_anti").withColumn(
        "loaded_at", F.current_timestamp().cast(dict(target.dtypes)["loaded_at"])
    )
    return write_counted_append(fresh.select(*target.columns), target_path)


def write_counted_append(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path``; return the rows appended."""
    import uuid

    from pyspark.sql import Observation

    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


# Dependencies the jobs assume: key -> the columns that should depend on it alone.
DEPENDENCIES = [
    ("titles", "show_id", None),
    ("invoice_lines", "StockCode", ["Description"]),
    ("invoice_lines", "CustomerID", ["Country"]),
    ("invoice_lines", "InvoiceNo", ["CustomerID", "InvoiceDate"]),
    ("encounters", "patient_id", ["gender", "ethnicity"]),
    ("encounters", "icu_id", ["icu_type", "hospital_id"]),
    ("encounters", "apache_3j_diagnosis", ["apache_3j_bodysystem"]),
    ("encounters", "encounter_id", None),
]


def dependency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose rows disagree on attributes that should depend on the key alone.

    Two aggregations, both combined map-side: distinct (key, attributes) with a
    row count, then per key the number of variants and rows.
    """
    frames = []
    for table, key, deps in DEPENDENCIES:
        df = read_table(spark, tables_dir, table)
        deps = deps or [c for c in df.columns if c not in ("line_no", key)]
        variants = df.where(F.col(key).isNotNull()).groupBy(key, *deps).agg(
            F.count(F.lit(1)).alias("_rows"))
        per_key = variants.groupBy(key).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("rows"))
        bad = per_key.where(F.col("variants") > 1)
        frames.append(bad.select(
            F.lit(f"{table}.{key}").alias("dependency"),
            plain_text(F.col(key), dict((f.name, f.dataType) for f in df.schema.fields)[key])
            .alias("key_text"),
            "variants", "rows",
        ))
    return _union(frames)


def titles_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each delivered title record breaks (for a quarantine table)."""
    t = read_table(spark, tables_dir, "titles")
    rules = [
        ("null_show_id", F.col("show_id").isNull()),
        ("long_show_id", F.char_length("show_id") > 20),
        ("long_title", F.char_length("title") > 500),
        ("null_type", F.col("type").isNull()),
        ("bad_date_added", F.col("date_added").isNotNull() & parse_added_date("date_added").isNull()),
        ("bad_duration", F.col("duration").isNotNull()
         & ~F.col("duration").rlike(r"^\d+ min\z") & ~F.col("duration").rlike(r"^\d+ Seasons?\z")),
        ("null_year", F.col("release_year").isNull()),
    ]
    return _rule_rows(t, ["line_no", "show_id"], rules)


def invoice_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each delivered invoice line breaks (lines stay in the sales job)."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    q, p = F.col("Quantity"), F.col("UnitPrice")
    rules = [
        ("null_invoice", F.col("InvoiceNo").isNull()),
        ("null_stock_code", F.col("StockCode").isNull()),
        ("long_stock_code", F.char_length("StockCode") > 50),
        ("bad_date", parse_invoice_ts("InvoiceDate").isNull()),
        ("null_quantity", q.isNull()),
        ("quantity_out_of_range", (q < -2147483648) | (q > 2147483647)),
        ("null_price", p.isNull() | F.isnan(p)),
        ("negative_price", p < 0),
    ]
    return _rule_rows(lines, ["line_no"], rules)


def _rule_rows(df: DataFrame, keep: list[str], rules) -> DataFrame:
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(*keep, F.explode(broken).alias("rule"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

TITLES_VALIDATION_SQL = r"""
WITH t AS (SELECT *, regexp_replace(date_added, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x{85}]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x{85}]+$', '', 'g') AS d FROM titles),
r AS (
  SELECT line_no, show_id, 'null_show_id' AS rule FROM t WHERE show_id IS NULL
  UNION ALL SELECT line_no, show_id, 'long_show_id' FROM t WHERE length(show_id) > 20
  UNION ALL SELECT line_no, show_id, 'long_title' FROM t WHERE length(title) > 500
  UNION ALL SELECT line_no, show_id, 'null_type' FROM t WHERE type IS NULL
  UNION ALL SELECT line_no, show_id, 'bad_date_added' FROM t WHERE date_added IS NOT NULL AND
    (NOT regexp_full_match(d, '(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), [0-9]{4}')
     OR try_strptime(d, '%B %-d, %Y') IS NULL)
  UNION ALL SELECT line_no, show_id, 'bad_duration' FROM t WHERE duration IS NOT NULL AND
    NOT regexp_full_match(duration, '[0-9]+ min') AND NOT regexp_full_match(duration, '[0-9]+ Seasons?')
  UNION ALL SELECT line_no, show_id, 'null_year' FROM t WHERE release_year IS NULL)
SELECT * FROM r
"""

INVOICE_LINE_VALIDATION_SQL = r"""
WITH t AS (SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                          THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts FROM invoice_lines)
SELECT line_no, 'null_invoice' AS rule FROM t WHERE InvoiceNo IS NULL
UNION ALL SELECT line_no, 'null_stock_code' FROM t WHERE StockCode IS NULL
UNION ALL SELECT line_no, 'long_stock_code' FROM t WHERE length(StockCode) > 50
UNION ALL SELECT line_no, 'bad_date' FROM t WHERE ts IS NULL
UNION ALL SELECT line_no, 'null_quantity' FROM t WHERE Quantity IS NULL
UNION ALL SELECT line_no, 'quantity_out_of_range' FROM t WHERE Quantity < -2147483648 OR Quantity > 2147483647
UNION ALL SELECT line_no, 'null_price' FROM t WHERE UnitPrice IS NULL OR isnan(UnitPrice)
UNION ALL SELECT line_no, 'negative_price' FROM t WHERE UnitPrice < 0
"""


def _dependency_sql(table: str, key: str, deps: list[str], key_expr: str) -> str:
    cols = ", ".join(f'"{d}"' for d in deps)
    return (
        f"SELECT '{table}.{key}' AS dependency, {key_expr} AS key_text, count(*) AS variants, "
        f"CAST(sum(n) AS BIGINT) AS rows FROM "
        f"(SELECT \"{key}\" AS k, {cols}, count(*) AS n FROM {table} WHERE \"{key}\" IS NOT NULL "
        f"GROUP BY ALL) GROUP BY k HAVING count(*) > 1"
    )


_TITLE_COLS = ["type", "title", "director", "cast", "country", "date_added", "release_year",
               "rating", "duration", "listed_in", "description"]
_ENCOUNTER_COLS = [
    "patient_id", "hospital_id", "died_in_hospital", "age", "bmi", "planned_surgery", "ethnicity",
    "gender", "height_cm", "icu_admit_source", "icu_id", "stay_kind", "icu_type", "weight_kg",
    "unnamed_16", "apache_3j_diagnosis", "apache_3j_bodysystem", "vitals_source", "d1_pulse_max",
    "d1_pulse_min", "d1_bp_sys_max", "d1_bp_sys_min", "d1_breaths_max", "d1_o2sat_min", "d1_temp_max",
    "d1_temp_min", "d1_sugar_max", "d1_creat_max", "d1_lact_max", "h1_pulse_max", "h1_pulse_min",
    "h1_bp_sys_max", "h1_bp_sys_min", "h1_o2sat_min", "h1_breaths_max", "h1_temp_max",
]

DEPENDENCY_VIOLATIONS_SQL = " UNION ALL ".join([
    _dependency_sql("titles", "show_id", _TITLE_COLS, "k"),
    _dependency_sql("invoice_lines", "StockCode", ["Description"], "k"),
    _dependency_sql("invoice_lines", "CustomerID", ["Country"], "CAST(k AS VARCHAR)"),
    _dependency_sql("invoice_lines", "InvoiceNo", ["CustomerID", "InvoiceDate"], "k"),
    _dependency_sql("encounters", "patient_id", ["gender", "ethnicity"], "CAST(k AS VARCHAR)"),
    _dependency_sql("encounters", "icu_id", ["icu_type", "hospital_id"], "CAST(k AS VARCHAR)"),
    _dependency_sql("encounters", "apache_3j_diagnosis", ["apache_3j_bodysystem"],
                    r"regexp_replace(CAST(k AS VARCHAR), '\.0$', '')"),
    _dependency_sql("encounters", "encounter_id", _ENCOUNTER_COLS, "CAST(k AS VARCHAR)"),
])
