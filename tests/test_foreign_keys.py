"""Foreign keys found from values, against a comparison of all pairs of columns. All rows are made up."""

import datetime as dt
import math
import random

from relform.operators.conform import ForeignKey
from relform.plans import foreign_keys
from relform.plans.checks import MEDIA_LOAD_SPECS


def plainly(tables):
    columns = {}
    for name, (schema, rows) in tables.items():
        for k, column in enumerate(c.split()[0] for c in schema.split(", ")):
            columns[name, column] = [r[k] for r in rows if r[k] is not None and not (isinstance(r[k], float) and math.isnan(r[k]))]
    out = set()
    for child, held in columns.items():
        for parent, known in columns.items():
            if child[0] != parent[0] and len(known) == len(set(known)) and set(held) & set(known):
                orphans = sum(v not in set(known) for v in held)
                out.add((*child, *parent, len(held), orphans, orphans / len(held)))
    return out


def test_against_all_pairs(spark):
    rng = random.Random(2)
    day = dt.date(2020, 1, 1)
    tables = {
        "parents": ("id long, name string, day date", [(k, f"n{k}" if k % 5 else None, day + dt.timedelta(k)) for k in range(50)]),
        "children": ("parent double, name string, other string, price decimal(6,2)", [
            (rng.choice([float(rng.randint(0, 60)), None, float("nan"), 2.5]), f"n{rng.randint(0, 49)}", str(k), rng.randint(0, 9)) for k in range(300)]),
        "long_texts": ("text string, id int", [("x" * 100 + str(k), 2 * k) for k in range(40)]),
        "copies": ("text string, day date", [("x" * 100 + str(k % 60), day) for k in range(80)]),
        "empty": ("id long", []),
    }
    frames = [(name, spark.createDataFrame([tuple(map(_decimal, r, schema.split(", "))) for r in rows], schema)) for name, (schema, rows) in tables.items()]
    got = {tuple(r) for r in foreign_keys.foreign_keys(frames).collect()}
    assert len(got) > 8 and got == plainly(tables)


def _decimal(value, column):
    from decimal import Decimal

    return Decimal(value) if "decimal" in column else value


def test_declared_keys_are_found(spark, sf0001):
    got = {(r.child_table, r.child_column, r.parent_table, r.parent_column): r.orphans
           for r in foreign_keys.discovered_foreign_keys(spark, sf0001).collect()}
    for name, spec in MEDIA_LOAD_SPECS.items():
        for fk in spec.foreign_keys:
            assert isinstance(fk, ForeignKey) and got[name, fk.column, fk.parent, fk.parent_column] == 0
    assert got["encuentros", "patient_id", "pacientes", "patient_id"] == 0
