"""Writers of the finished tables: layout, order and missing-value text."""

from __future__ import annotations

import datetime as dt
import glob
import os

from macrolake.operators.observables import OBSERVABLE_COLUMNS
from macrolake.plans.observables import export_observables


def _read_files(folder: str) -> list[list[str]]:
    files = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    return [open(f).read().splitlines() for f in files if os.path.getsize(f) > 0]


def test_observables_export_one_sorted_file_per_entity(spark, tmp_path):
    rows = []
    for entity, n in [("AA", 6), ("BB", 3)]:
        for q in reversed(range(n)):
            values = [float(q * 10 + i) for i in range(len(OBSERVABLE_COLUMNS))]
            values[1] = None if q == 2 else values[1]
            rows.append((entity, dt.date(2000 + q // 4, 3 * (q % 4) + 1, 1), *values))
    schema = "entity string, quarter date, " + ", ".join(f"{c} double" for c in OBSERVABLE_COLUMNS)
    df = spark.createDataFrame(rows, schema).repartition(4)
    target = str(tmp_path / "obs")
    export_observables(df, target)

    assert sorted(d for d in os.listdir(target) if d.startswith("entity=")) == ["entity=AA", "entity=BB"]
    for entity, n in [("AA", 6), ("BB", 3)]:
        files = _read_files(os.path.join(target, f"entity={entity}"))
        assert len(files) == 1
        header, *body = files[0]
        assert header.split(",") == OBSERVABLE_COLUMNS
        assert [float(line.split(",")[0]) for line in body] == [q * 10.0 for q in range(n)]
        assert body[2].split(",")[1] == "NaN"
