"""Header CSV exports in mixed Korean charsets, with drifting headers.

Exports of the same table arrive in UTF-8 or CP949 and with headers that
changed between years.  Charsets are detected per file by strict decoding in
an Arrow-batched ``mapInPandas`` over ``binaryFile`` (the first charset in the
caller's order that decodes the whole file wins; a wrong charset would
otherwise corrupt text silently).  Files are then grouped by (charset,
header) - a listing with one row per file - and each group is read by the
native CSV reader and conformed to fixed column names, so the rows
themselves never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.dates import loose_date
from hourweave.functions.numbers import loose_number
from hourweave.functions.text import station_key

# Python codec names and the JVM charsets the CSV reader needs for them.  MS949
# is the JVM name matching Python's cp949 (the JVM's own "cp949" differs on
# extended Hangul).
JVM_CHARSETS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "cp949": "MS949", "euc-kr": "EUC-KR"}


def detect_charsets(spark: SparkSession, paths: str | list[str], charsets: tuple[str, ...] = ("utf-8", "cp949")) -> DataFrame:
    """(path, charset, header, broken) per file; charset is NULL when no candidate decodes the file strictly.

    ``broken`` tells whether a quoted cell holds a line break, so that the file cannot be split at line ends.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    order = list(charsets)

    def label(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                found, header, broken = None, None, False
                for cs in order:
                    try:
                        text = bytes(content).decode(cs, errors="strict")
                    except UnicodeDecodeError:
                        continue
                    found = cs
                    header = text.lstrip("﻿").split("\n", 1)[0].rstrip("\r")
                    broken = any(line.count('"') % 2 for line in text.split("\n"))
                    break
                rows.append((path, found, header, broken))
            yield pd.DataFrame(rows, columns=["path", "charset", "header", "broken"])

    return files.mapInPandas(label, "path string, charset string, header string, broken boolean")


def read_csv_groups(spark: SparkSession, paths: str | list[str], charsets: tuple[str, ...] = ("utf-8", "cp949")):
    """Yield (charset, header, DataFrame) per group of files sharing charset and header, plus undecodable paths."""
    listing = detect_charsets(spark, paths, charsets).collect()
    groups: dict[tuple[str, str, bool], list[str]] = {}
    bad = []
    for r in listing:
        if r.charset is None:
            bad.append(r.path)
        else:
            groups.setdefault((r.charset, r.header, r.broken), []).append(r.path)
    if any(JVM_CHARSETS.get(cs, cs) not in ("UTF-8", "US-ASCII", "ISO-8859-1") for cs, _, _ in groups):
        # Spark 4 accepts only Unicode and Latin charsets unless the full JVM set is enabled.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    out = []
    for (cs, header, broken), files in sorted(groups.items()):
        df = (spark.read.option("header", True).option("encoding", JVM_CHARSETS.get(cs, cs))
              .option("multiLine", broken).csv(files))
        out.append((cs, header, df.withColumn("source_file", F.col("_metadata.file_path"))))
    return out, bad


#: Headers of subway ridership exports by what they hold, without white space.
SUBWAY_HEADERS = {
    "date": ("수송일자", "날짜", "일자"),
    "line": ("호선",),
    "station": ("역명",),
    "direction": ("승하차구분", "구분"),
}
#: Headers of columns that are not used: running numbers, station numbers and totals.
OTHER_HEADERS = ("연번", "역번호", "합계")
#: Ways to head the riders of one hour, from ``{0}`` to ``{1}``.
HOUR_HEADERS = ("{0:02d}-{1:02d}시간대", "{0:02d}시-{1:02d}시", "{0:02d}시", "{0}시")


def subway_header_meanings() -> dict[str, str | int | None]:
    """What every known header holds: a role, the start hour of its riders, or nothing of use."""
    known: dict[str, str | int | None] = dict.fromkeys(OTHER_HEADERS)
    known |= {name: role for role, names in SUBWAY_HEADERS.items() for name in names}
    known |= {form.format(hour, hour + 1): hour for hour in range(24) for form in HOUR_HEADERS}
    return known | {"06시이전": 5, "24시이후": 24}


def conform_subway_export(df: DataFrame) -> DataFrame:
    """Long rows (ride_date, line, raw_station, direction, hour, value, source_file) from one header group.

    Unknown headers, and two columns that hold the same thing, are refused; only the line may be missing.
    """
    known = subway_header_meanings()
    columns = {c: "".join(c.split()) for c in df.columns if c != "source_file"}
    unknown = [c for c, name in columns.items() if name not in known]
    held = [(known[name], c) for c, name in columns.items() if known.get(name) is not None]
    at = dict(held)
    missing = SUBWAY_HEADERS.keys() - at.keys() - {"line"}
    if unknown or missing or len(at) < len(held):
        raise ValueError(f"not a subway export: unknown columns {unknown}, missing {sorted(missing)}, all columns {list(columns)}")
    line = F.col(at["line"]) if "line" in at else F.lit(None).cast("string")
    riders = [F.struct(F.lit(hour).alias("hour"), loose_number(F.col(c)).alias("value")) for hour, c in held if isinstance(hour, int)]
    return df.select(
        loose_date(F.col(at["date"])).alias("ride_date"), line.alias("line"),
        F.col(at["station"]).alias("raw_station"), F.col(at["direction"]).alias("direction"), "source_file",
        F.inline(F.array(*riders)),
    )


def subway_exports_long(spark: SparkSession, paths: str | list[str], charsets: tuple[str, ...] = ("utf-8", "cp949")) -> DataFrame:
    """Every subway export under ``paths`` as one long table, whatever its charset and header spelling."""
    groups, bad = read_csv_groups(spark, paths, charsets)
    if bad:
        raise ValueError(f"no charset of {charsets} decodes: {bad[:10]}")
    frames = [conform_subway_export(df) for _, _, df in groups]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("station_key", station_key(F.col("raw_station")))


def read_any(spark: SparkSession, paths: list[str], charsets: tuple[str, ...] = ("utf-8-sig", "cp949", "euc-kr")) -> DataFrame:
    """One table from files of mixed formats, chosen by extension, with ``source_file``.

    ``.parquet`` is read natively, ``.csv`` per charset group (first charset
    that decodes strictly), ``.xlsx`` from its first sheet with the first row
    as header; frames are united by column name, missing columns as NULL.  CSV
    and workbook columns are text, and Parquet columns too when other formats
    are mixed in; other extensions are refused.
    """
    from hourweave.sources.workbooks import first_sheet_table, workbook_cells

    kinds = {"parquet": [], "csv": [], "xlsx": []}
    for p in paths:
        ext = p.rsplit(".", 1)[-1].lower() if "." in p.rsplit("/", 1)[-1] else ""
        if ext not in kinds:
            raise ValueError(f"unsupported file type: {p}")
        kinds[ext].append(p)
    frames = []
    if kinds["parquet"]:
        frames.append(spark.read.parquet(*kinds["parquet"]).withColumn("source_file", F.col("_metadata.file_path")))
    if kinds["csv"]:
        groups, bad = read_csv_groups(spark, kinds["csv"], charsets)
        if bad:
            raise ValueError(f"no charset decodes: {sorted(bad)}")
        frames += [df for _, _, df in groups]
    if kinds["xlsx"]:
        frames.append(first_sheet_table(workbook_cells(spark, kinds["xlsx"])))
    if not frames:
        raise ValueError("no files given")
    if kinds["parquet"] and len(frames) > 1:
        # Text formats carry no types, so mixed inputs meet as text.
        frames[0] = frames[0].select(*[F.col(c).cast("string").alias(c) for c in frames[0].columns])
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
