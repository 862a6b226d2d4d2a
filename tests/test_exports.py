import csv
import io

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hourweave.functions.dates import slot_timestamp
from hourweave.plans import exports, profiles
from hourweave.sources.tables import read_table
from hourweave.sources.workbooks import xlsx_cells


def test_export_files(spark, sf001):
    rows = exports.car_park_exports(spark, sf001).toPandas()
    files = read_table(spark, sf001, "parking_exports").collect()
    lines = 0
    for f in files:
        text = bytes(f.content).decode("utf-8-sig") if f.file_path in set(rows[rows.charset == "utf-8-sig"].file_path) else bytes(f.content).decode("cp949", "replace")
        table = list(csv.reader(io.StringIO(text, newline="")))
        if f.file_path in set(rows.file_path):
            lines += sum("합계" not in [c.strip() for c in line] for line in table[1:] if line)
    assert len(rows) == lines > 0
    assert rows.lot.notna().all() and (rows.lot == rows.lot.str.strip()).all()
    assert rows.date.notna().mean() > 0.95 and rows.cars.notna().mean() > 0.95


def test_workbook_totals(spark, sf001):
    rows = exports.traffic_workbook_totals(spark, sf001).toPandas()
    assert len(rows) and not rows.duplicated(["folder", "year", "month", "site", "hour"]).any()
    assert set(rows.hour) == set(range(6, 24))
    assert set(rows.month) == set(range(1, 13))
    some = rows.iloc[0]
    files = {f.file_path: bytes(f.content) for f in read_table(spark, sf001, "traffic_workbooks").collect()}
    path = min((p for p in files if p.startswith(f"{some.folder}/{some.month:02}월")), key=lambda p: (len(p), p))
    cells = pd.DataFrame(xlsx_cells(path, files[path]), columns=["path", "sheet", "name", "row", "col", "text"])
    cells["text"] = cells.text.str.replace(r"\s+", "", regex=True)
    head = cells[cells.text.isin([f"{some.hour}시", f"{some.hour:02}시"])].iloc[0]
    table = cells[(cells.sheet == head.sheet) & (cells.row > head.row)]
    mine = set(table[table.text == some.site.replace(" ", "")].row)
    counts = pd.to_numeric(table[table.row.isin(mine) & (table.col == head.col)].text, errors="coerce").fillna(0)
    assert counts.sum() == some.total


def test_restored_dates(spark, sf001):
    rows = exports.ledger_dates_restored(spark, sf001).toPandas()
    assert len(rows) == read_table(spark, sf001, "parking_undated").dropDuplicates(["zone_code", "year", "position"]).count()
    ledger = read_table(spark, sf001, "parking_ledger").toPandas().drop_duplicates(["zone_code", "position"]).sort_values("position")
    ledger["year"] = pd.to_datetime(ledger.usage_date).dt.year
    for key, part in rows.sort_values("position").groupby(["zone_code", "year"]):
        own = ledger[(ledger.zone_code == key[0]) & (ledger.year == key[1])]
        same = len(own) == len(part) and all(
            a == b and (c == d or pd.isna(c) and pd.isna(d)) for a, b, c, d in zip(own.lot, part.lot, own.cars, part.cars))
        assert (part.aligned == same).all()
        assert part.date.tolist() == own.usage_date.tolist() if same else part.date.isna().all()


def test_slot_times_have_no_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = ["2023-03-12 02:00:00", "2023-03-12 02", "2023.03.12T02:30", "2023-02-30 01", "junk", None]
        found = spark.createDataFrame([(t,) for t in texts], "t string").select(slot_timestamp(F.col("t")).cast("string").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.s for r in found] == ["2023-03-12 02:00:00", "2023-03-12 02:00:00", "2023-03-12 02:30:00", None, None, None]


def test_missing_direction_is_left_out_of_shares(spark, tmp_path):
    hours = [f"slot_{h:02}" for h in range(6, 24)]
    blank = {c: 0 for c in ("slot_before_06", "slot_after_24")}
    subway = [
        dict(ride_date=f"2023-01-0{d}", line="2호선", station="가역", direction=label, **blank, **{c: v(i) for i, c in enumerate(hours)})
        for d, label, v in [(1, "승차", lambda i: i), (1, "하차", lambda i: 2 * i), (2, "승차", lambda i: None if i == 4 else 3 * i)]
    ]
    columns = ", ".join(f"{c} long" for c in ["slot_before_06", *hours, "slot_after_24"])
    spark.createDataFrame([tuple(r.values()) for r in [{k: r[k] for k in ["ride_date", "line", "station", "direction", "slot_before_06", *hours, "slot_after_24"]} for r in subway]],
                          f"ride_date string, line string, station string, direction string, {columns}").withColumn("ride_date", F.to_date("ride_date")).write.parquet(f"{tmp_path}/subway_counts.parquet")
    traffic = [(20230101, "다리", d, *([0.0] * 24)) for d in ("유입", "유출")]
    spark.createDataFrame(traffic, "count_date long, site string, direction string, " + ", ".join(f"h{h:02} double" for h in range(24))).write.parquet(f"{tmp_path}/road_traffic.parquet")
    spark.createDataFrame([(1, "subway", "가역", "2호선", 9), (2, "traffic", "다리", None, 9)], "site_id long, source string, site_name string, line string, district_code long").write.parquet(f"{tmp_path}/site_registry.parquet")
    # board means 2i (i at the NULL cell), alight 2i: the profile is 2i, and 1.5 * 4 at the fifth hour.
    profile = [6.0 if i == 4 else 2.0 * i for i in range(18)]
    found = {r.hour: r.share for r in profiles.blended_share_weights(spark, str(tmp_path)).collect()}
    assert np.allclose([found[h] for h in range(6, 24)], np.array(profile) / sum(profile))
