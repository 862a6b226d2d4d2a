"""Shared fragments of the reference SQL (DuckDB dialect) that state what the jobs compute."""

# Unicode-aware trim: \s plus the \p{Z} separators (U+3000, U+00A0, ...).
TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
PACKED_DATE = ("CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '\\d{{8}}') "
               "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")
SLOT_TS = ("coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d %H'), "
           "try_strptime({c}, '%Y.%m.%dT%H:%M'))")
_YMD = "'(\\d{{4}})[-/.](\\d{{1,2}})[-/.](\\d{{1,2}})'"
LOOSE_DATE = (
    f"CASE WHEN regexp_matches({{c}}, {_YMD}) THEN try_cast(printf('%s-%02d-%02d', regexp_extract({{c}}, {_YMD}, 1), "
    f"CAST(regexp_extract({{c}}, {_YMD}, 2) AS INTEGER), CAST(regexp_extract({{c}}, {_YMD}, 3) AS INTEGER)) AS DATE) "
    "WHEN regexp_full_match(trim({c}), '\\d{{8}}') THEN CAST(try_strptime(trim({c}), '%Y%m%d') AS DATE) END"
)
LOOSE_NUMBER = ("CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9.\\-]', '', 'g'), '-?\\d+(\\.\\d+)?') "
                "THEN CAST(trunc(CAST(regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS DOUBLE)) AS BIGINT) END")

# Distinct daily export rows with dates and counts read.
PARKING_DAILY_ROWS = f"""
pd_rows AS (
  SELECT lot, district_code, {LOOSE_DATE.format(c='usage_date')} AS date, {LOOSE_NUMBER.format(c='cars_text')} AS cars, usage_time
  FROM (SELECT DISTINCT usage_date, district_code, lot, cars_text, usage_time FROM parking_daily)
)"""

# Distinct gate rows with parsed slot date and hour, and the hourly cells.
PARKING_CELLS = f"""
gates AS (
  SELECT *, CAST({SLOT_TS.format(c='slot_text')} AS DATE) AS date, hour({SLOT_TS.format(c='slot_text')}) AS hour
  FROM (SELECT DISTINCT * FROM parking_hourly)
), cells AS (
  SELECT lot, date, CAST(hour AS INTEGER) AS hour, max(capacity) AS capacity, sum(coalesce(cars_in, 0)) AS cars_in,
         sum(coalesce(cars_out, 0)) AS cars_out, count(*) AS gate_rows
  FROM gates WHERE date IS NOT NULL GROUP BY ALL
)"""

HOLIDAYS = "hol AS (SELECT DISTINCT day FROM calendar_days WHERE kind = 'holiday')"
