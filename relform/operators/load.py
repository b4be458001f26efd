"""Loading tables under declared types and keys, with a quarantine for what is refused.

A row is *refused* when it breaks a rule of its table, and *orphaned* when it breaks none
but a row it points to was not loaded. All other rows are loaded. The loaded tables and the
quarantine form one committed table set, so a rerun replaces both as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.operators.conform import TableSpec, key_text, row_faults
from relform.operators.tableset import write_table_set
from relform.session import materialize

FAULTS = "_faults"
NO_PARENT = "no_parent"
QUARANTINE, UNREADABLE = "quarantine", "unreadable_records"


def check_tables(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> dict[str, DataFrame]:
    """``tables`` (parents first) with an array of each row's faults, checkpointed."""
    checked: dict[str, DataFrame] = {}
    for name, df in tables.items():
        rows = df.withColumn(FAULTS, row_faults(specs[name]))
        for fk in specs[name].foreign_keys:
            parents = accepted(checked[fk.parent]).select(F.col(fk.parent_column).alias("_parent"))
            fault = F.struct(F.lit(fk.column).alias("column_name"), F.lit(NO_PARENT).alias("reason"))
            orphaned = F.col(fk.column).isNotNull() & F.col("_parent").isNull()
            rows = rows.join(parents, F.col(fk.column) == F.col("_parent"), "left").withColumn(
                FAULTS, F.when(orphaned, F.array_append(FAULTS, fault)).otherwise(F.col(FAULTS))
            ).drop("_parent")
        checked[name] = materialize(rows)
    return checked


def accepted(checked: DataFrame) -> DataFrame:
    """Rows without faults."""
    return checked.where(F.size(FAULTS) == 0).drop(FAULTS)


def quarantine(checked: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """(table_name, key_text, column_name, reason) for every fault of every table."""
    out = None
    for name, df in checked.items():
        faults = df.select(F.lit(name).alias("table_name"), key_text(df, specs[name].key).alias("key_text"),
                           F.inline(FAULTS))
        out = faults if out is None else out.unionByName(faults)
    return out


def load_counts(checked: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, built, refused, orphaned, loaded) per table."""
    refused = F.exists(FAULTS, lambda f: f["reason"] != NO_PARENT)
    out = None
    for name, df in checked.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("built"), F.count_if(refused).alias("refused"),
            F.count_if(~refused & (F.size(FAULTS) > 0)).alias("orphaned"),
            F.count_if(F.size(FAULTS) == 0).alias("loaded"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def write_load(
    checked: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], out_dir: str,
    unreadable: DataFrame | None = None,
    stored: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> str:
    """Write accepted rows and the quarantine as one committed set; return its folder.

    ``stored`` gives tables their target types; ``unreadable`` holds delivered records
    that could not be read at all.
    """
    tables = {name: (stored or {}).get(name, lambda rows: rows)(accepted(df)) for name, df in checked.items()}
    tables[QUARANTINE] = quarantine(checked, specs)
    if unreadable is not None:
        tables[UNREADABLE] = unreadable
    return write_table_set(tables, out_dir)
