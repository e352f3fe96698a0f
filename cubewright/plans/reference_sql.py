"""Reference SQL (DuckDB dialect) stating what the queries return, for tests.

Tables are registered as views under their own names.  These statements are
written for clarity, not speed, and are used only to check the Spark plans.
"""

from __future__ import annotations

from itertools import combinations

# One row per sale: rows equal in sale_id are copies.
SALES = "(SELECT DISTINCT ON (sale_id) * FROM home_sales)"

# English month and weekday abbreviations, as in the long sale-date layout.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_LONG = f"({_WEEKDAYS}) ({_MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [A-Za-z]+ [0-9]{{4}}"
_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

SALE_DAY = (
    f"(CASE WHEN regexp_full_match(sale_date, '{_LONG}') THEN "
    "CAST(try_strptime(concat(right(sale_date, 4), '-', split_part(sale_date, ' ', 2), '-', "
    "split_part(sale_date, ' ', 3)), '%Y-%b-%d') AS DATE) "
    f"WHEN regexp_full_match(sale_date, '{_ISO}') THEN try_cast(sale_date AS DATE) END)"
)
SALE_DATE_FORMAT = (
    f"(CASE WHEN sale_date IS NULL THEN 'null' "
    f"WHEN regexp_full_match(sale_date, '{_LONG}') AND {SALE_DAY} IS NOT NULL THEN 'long' "
    f"WHEN regexp_full_match(sale_date, '{_ISO}') AND {SALE_DAY} IS NOT NULL THEN 'iso' ELSE 'bad' END)"
)
UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER))"


def _utc(col: str) -> str:
    """A zone-aware timestamp as the plain timestamp of its UTC wall time."""
    return f"timezone('UTC', {col})"
PRICE_OR_ZERO = "coalesce(price, 0)"


def _dollar(*cols: str) -> str:
    return "concat(" + ", ".join(f"coalesce(CAST({c} AS VARCHAR), ''), '$'" for c in cols) + ")"


CITY_TYPE_CUBOID_OF_REGION_QX = f"""
SELECT city, type, {_dollar('city', 'type')} AS dimensions, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM {SALES} WHERE state = 'QX' GROUP BY city, type
"""

NESTED_BLUE_SMALL_AREA_CUBOID = f"""
SELECT features.Area AS area, color, h, {_dollar('features.Area', 'color', 'h')} AS dimensions,
       SUM(coalesce(y, 0.0)) AS fact_value
FROM shape_docs WHERE color = 'blue' AND features.Area < 100 GROUP BY ALL
"""

STATE_BEDS_BATHS_CUBOID = f"""
SELECT state, beds, baths, {_dollar('state', 'beds', 'baths')} AS dimensions,
       CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM {SALES} WHERE beds >= 2 AND sq__ft > 0 GROUP BY state, beds, baths
"""

TOTAL_OF_LAST_TYPE_CITY_PRICES = """
WITH cells AS (SELECT type, city, arg_max(price, sale_id) AS v FROM home_sales WHERE price IS NOT NULL GROUP BY type, city)
SELECT 'total_sum' AS label, CAST(SUM(v) AS BIGINT) AS fact_value FROM cells HAVING count(*) > 0
"""

_CELL_LINES = """
WITH p AS (SELECT *, CASE WHEN contains(line, ',') THEN regexp_extract(line, '^(.*),[^,]*$', 1) END AS key,
                     CASE WHEN contains(line, ',') THEN regexp_extract(line, ',([^,]*)$', 1) END AS raw FROM cell_lines),
v AS (SELECT *, CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN try_cast(raw AS INTEGER) END AS value FROM p)
"""

TOTAL_OF_WELL_FORMED_STAGED_FILES = _CELL_LINES + """
, f AS (SELECT file_name, bool_and(value IS NOT NULL) AS good, SUM(value) AS total FROM v GROUP BY file_name)
SELECT 'total_sum' AS label, CAST(SUM(total) AS BIGINT) AS fact_value FROM f WHERE good HAVING count(*) > 0
"""

TOTAL_OF_COMPLETE_STAGED_FILES = _CELL_LINES + """
, f AS (SELECT file_name, count(*) AS lines, bool_and(value IS NOT NULL) AS good, SUM(value) AS total FROM v GROUP BY file_name)
SELECT 'total_sum' AS label, CAST(SUM(total) AS BIGINT) AS fact_value FROM f
WHERE good AND EXISTS (SELECT 1 FROM cell_files c WHERE c.file_name = f.file_name AND c.line_count = f.lines)
HAVING count(*) > 0
"""

STAGED_FILE_SUMMARY = _CELL_LINES + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS bad,
       min(line_no) FILTER (WHERE value IS NULL) AS first_bad,
       count(DISTINCT key) FILTER (WHERE value IS NOT NULL) AS keys,
       count(*) FILTER (WHERE value IS NOT NULL) - count(DISTINCT key) FILTER (WHERE value IS NOT NULL) AS repeated,
       CAST(coalesce(SUM(value), 0) AS BIGINT) AS total
FROM v GROUP BY file_name
"""

STAGED_LINE_VALUES = _CELL_LINES + "SELECT line_id, raw, value, value IS NOT NULL AS ok FROM v"

SHAPES_MARKED_OR_WARM_NOT_H5 = """
SELECT doc_id, color, h FROM shape_docs
WHERE (list_contains(tags, 'marked') OR color IN ('red', 'green')) AND NOT (h = 5)
"""

SHAPES_IN_AREA_RANGE = """
SELECT doc_id, features.Area AS area, y FROM shape_docs
WHERE features.Area >= 40 AND features.Area <= 100 AND y > 0 AND h < 9
"""

TAG_COLOR_CUBOID = """
SELECT tag, color, count(*) AS docs, SUM(coalesce(y, 0.0)) AS fact_value
FROM (SELECT color, y, unnest(list_distinct(tags)) AS tag FROM shape_docs) GROUP BY tag, color
"""

NESTED_AREA_LABEL_COLOR_LATTICE = """
SELECT CAST(GROUPING(area, label, color) AS INTEGER) AS gid, area, label, color, count(*) AS docs,
       SUM(coalesce(y, 0.0)) AS fact_value
FROM (SELECT features.Area AS area, features.Label AS label, color, y FROM shape_docs)
GROUP BY CUBE (area, label, color)
"""

STATE_TYPE_BEDS_LATTICE = f"""
SELECT CAST(GROUPING(state, type, beds) AS INTEGER) AS gid, state, type, beds,
       CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value, count(*) AS sales
FROM {SALES} GROUP BY CUBE (state, type, beds)
"""

STATE_TYPE_BEDS_LATTICE_MEASURES = f"""
SELECT CAST(GROUPING(state, type, beds) AS INTEGER) AS gid, state, type, beds, count(*) AS sales,
       count(price) AS priced, CAST(SUM(price) AS BIGINT) AS total, min(price) AS min_price,
       max(price) AS max_price, SUM(price) / count(price) AS avg_price
FROM {SALES} GROUP BY CUBE (state, type, beds)
"""

CITY_TYPE_LATTICE = f"""
SELECT CAST(GROUPING(city, type) AS INTEGER) AS gid, city, type, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value,
       count(*) AS sales
FROM {SALES} GROUP BY CUBE (city, type)
"""

ICEBERG_CELLS_OF_100_SALES = f"""
SELECT CAST(GROUPING(state, city, type, beds) AS INTEGER) AS gid, state, city, type, beds, count(*) AS sales,
       CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM {SALES} GROUP BY CUBE (state, city, type, beds) HAVING count(*) >= 100
"""

STATE_CITY_ZIP_ROLLUP = f"""
SELECT CAST(3 - bit_count(CAST(GROUPING(state, city, zip) AS INTEGER)) AS INTEGER) AS level, state, city, zip,
       CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value, count(*) AS sales
FROM {SALES} GROUP BY ROLLUP (state, city, zip)
"""

CHOSEN_CUBOIDS_OF_SALES = f"""
SELECT CASE GROUPING(city, type, beds, state) WHEN 3 THEN 'city_type' WHEN 9 THEN 'type_beds'
            WHEN 14 THEN 'state' WHEN 15 THEN 'all' END AS cuboid,
       city, type, beds, state, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value, count(*) AS sales
FROM {SALES} GROUP BY GROUPING SETS ((city, type), (type, beds), (state), ())
"""

_LATTICE = ["state", "city", "type", "beds", "baths"]


def _lattice_names() -> str:
    n = len(_LATTICE)
    arms = []
    for k in range(n + 1):
        for kept in combinations(_LATTICE, k):
            gid = sum(1 << (n - 1 - i) for i, d in enumerate(_LATTICE) if d not in kept)
            arms.append(f"WHEN {gid} THEN '{','.join(kept)}'")
    return "CASE g " + " ".join(arms) + " END"


CUBOID_SIZES_OF_SALES_LATTICE = f"""
SELECT {_lattice_names()} AS cuboid, count(*) AS cells FROM (
  SELECT GROUPING(state, city, type, beds, baths) AS g
  FROM (SELECT DISTINCT state, city, type, beds, baths FROM home_sales)
  GROUP BY CUBE (state, city, type, beds, baths))
GROUP BY g
"""

CITY_TYPE_PRICE_MEASURES = f"""
SELECT city, type, count(*) AS sales, count(price) AS priced, CAST(SUM(price) AS BIGINT) AS total,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM {SALES} GROUP BY city, type
"""

CITY_TYPE_LABEL_COLLISIONS = f"""
SELECT dimensions, count(*) AS cells, SUM(sales) AS sales FROM (
  SELECT {_dollar('city', 'type')} AS dimensions, count(*) AS sales FROM {SALES} GROUP BY city, type)
GROUP BY dimensions HAVING count(*) >= 2
"""

TYPE_SHARE_OF_CITY_VALUE = f"""
SELECT city, type, total, CASE WHEN SUM(total) OVER (PARTITION BY city) <> 0
                               THEN total / SUM(total) OVER (PARTITION BY city) END AS share
FROM (SELECT city, type, CAST(coalesce(SUM(price), 0) AS BIGINT) AS total FROM {SALES} GROUP BY city, type)
"""

CITY_TYPE_PRICE_PER_SQFT = f"""
SELECT city, type, count(*) AS sales, SUM(price) / SUM(sq__ft) AS per_sqft
FROM {SALES} WHERE sq__ft > 0 AND price IS NOT NULL GROUP BY city, type
"""

TENTH_DEGREE_GRID_CUBOID = f"""
SELECT CAST(floor(latitude * 10) AS INTEGER) AS lat_bin, CAST(floor(longitude * 10) AS INTEGER) AS lon_bin,
       count(*) AS sales, CAST(coalesce(SUM(price), 0) AS BIGINT) AS total
FROM {SALES} WHERE NOT (latitude = 0 AND longitude = 0) GROUP BY ALL
"""

TEN_CITIES_BY_TOTAL_VALUE = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, city ASC) AS INTEGER) AS rank, city, total FROM (
  SELECT city, CAST(coalesce(SUM(price), 0) AS BIGINT) AS total FROM {SALES} WHERE city IS NOT NULL GROUP BY city)
ORDER BY total DESC, city ASC LIMIT 10
"""

CITY_MEDIAN_PRICE = f"""
SELECT city, count(price) AS priced, CAST(median(price) AS DOUBLE) AS median
FROM {SALES} WHERE price IS NOT NULL GROUP BY city
"""

CELL_PRICE_OUTLIERS = f"""
WITH s AS (SELECT sale_id, city, type, price FROM {SALES} WHERE price IS NOT NULL),
m AS (SELECT city, type, CAST(median(price) AS DOUBLE) AS cell_median FROM s GROUP BY city, type)
SELECT s.sale_id, s.city, s.type, s.price, m.cell_median, s.price / m.cell_median AS ratio
FROM s JOIN m ON s.city IS NOT DISTINCT FROM m.city AND s.type IS NOT DISTINCT FROM m.type
WHERE m.cell_median > 0 AND (s.price > 10 * m.cell_median OR s.price < m.cell_median / 10)
"""

SALE_DAY_AND_FORMAT = f"SELECT sale_id, {SALE_DAY} AS sale_day, {SALE_DATE_FORMAT} AS format FROM {SALES}"

MONTH_TYPE_CUBOID = f"""
SELECT CAST(date_trunc('month', {SALE_DAY}) AS DATE) AS month, type,
       CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value, count(*) AS sales
FROM {SALES} GROUP BY ALL
"""

CITY_YEARLY_VALUE_AND_GROWTH = f"""
WITH y AS (SELECT city, CAST(year({SALE_DAY}) AS INTEGER) AS year, count(*) AS sales,
                  CAST(coalesce(SUM(price), 0) AS BIGINT) AS total
           FROM {SALES} WHERE city IS NOT NULL AND {SALE_DAY} IS NOT NULL GROUP BY ALL)
SELECT a.city, a.year, a.sales, a.total, b.total AS prev_total,
       CASE WHEN b.total IS NOT NULL AND b.total <> 0 THEN a.total / b.total - 1 END AS growth
FROM y a LEFT JOIN y b ON a.city = b.city AND b.year = a.year - 1
"""

REGION_MONTHLY_RUNNING_VALUE = f"""
SELECT state, month, total, CAST(SUM(total) OVER (PARTITION BY state ORDER BY month
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM (SELECT state, CAST(date_trunc('month', {SALE_DAY}) AS DATE) AS month, CAST(coalesce(SUM(price), 0) AS BIGINT) AS total
      FROM {SALES} WHERE {SALE_DAY} IS NOT NULL GROUP BY ALL)
"""

DAILY_INGEST_ROWS_AND_SALES = f"""
SELECT {UTC_DAY} AS day, count(*) AS rows, count(DISTINCT sale_id) AS sales,
       count(*) - count(DISTINCT sale_id) AS repeats
FROM home_sales GROUP BY ALL
"""

_LATE = f"(epoch_us(ingested_at) - ({SALE_DAY} - DATE '1970-01-01') * 86400000000 > 30 * 86400000000)"

MONTHLY_LATE_ARRIVALS = f"""
SELECT CAST(date_trunc('month', {SALE_DAY}) AS DATE) AS month, count(*) AS sales,
       count(*) FILTER (WHERE {_LATE}) AS late, count(*) FILTER (WHERE {_LATE}) / count(*) AS late_share
FROM {SALES} WHERE {SALE_DAY} IS NOT NULL GROUP BY ALL
"""

_CUTOFF_US = "1672531200000000"

CELLS_RESTATED_AFTER_2023 = f"""
SELECT city, type,
       count(*) FILTER (WHERE epoch_us(ingested_at) >= {_CUTOFF_US} AND {SALE_DAY} < DATE '2023-01-01') AS late_sales,
       CAST(coalesce(SUM({PRICE_OR_ZERO}) FILTER (WHERE epoch_us(ingested_at) < {_CUTOFF_US}), 0) AS BIGINT) AS before,
       CAST(SUM({PRICE_OR_ZERO}) AS BIGINT) AS after,
       CAST(SUM({PRICE_OR_ZERO}) AS BIGINT)
         - CAST(coalesce(SUM({PRICE_OR_ZERO}) FILTER (WHERE epoch_us(ingested_at) < {_CUTOFF_US}), 0) AS BIGINT) AS delta
FROM {SALES} GROUP BY city, type HAVING late_sales > 0
"""

_SALE_COLUMNS = [("sale_id", False), ("street", True), ("city", True), ("zip", False), ("state", True),
                 ("beds", False), ("baths", False), ("sq__ft", False), ("type", True), ("sale_date", True),
                 ("price", False), ("latitude", False), ("longitude", False), ("ingested_at", False)]

SALES_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (f"count(*) FILTER (WHERE {c} = '')" if text else "CAST(NULL AS BIGINT)")
    + " AS empty_text FROM home_sales"
    for c, text in _SALE_COLUMNS
)

DISTINCT_SALES = (f"SELECT sale_id, street, city, zip, state, beds, baths, sq__ft, type, sale_date, price, latitude, "
                  f"longitude, {_utc('ingested_at')} AS ingested_at FROM {SALES}")

_NORM = "nullif(upper(regexp_replace(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '')"


def normalized(column: str) -> str:
    """SQL for a column's normalized text."""
    return _NORM.format(x=column)


_TYPE_NORM = ("CASE " + " ".join(f"WHEN {_NORM.format(x='{x}')} = '{t.upper()}' THEN '{t}'"
                                 for t in ["Residential", "Condo", "Multi-Family", "Townhouse"])
              + f" ELSE {_NORM.format(x='{x}')} END")

NORMALIZED_CITY_AND_TYPE_VALUES = f"""
SELECT 'city' AS "column", raw, {_NORM.format(x='raw')} AS normalized
FROM (SELECT DISTINCT city AS raw FROM home_sales WHERE city IS NOT NULL)
UNION ALL
SELECT 'type' AS "column", raw, {_TYPE_NORM.format(x='raw')} AS normalized
FROM (SELECT DISTINCT type AS raw FROM home_sales WHERE type IS NOT NULL)
"""

NORMALIZED_CITY_TYPE_CUBOID = f"""
SELECT city, type, {_dollar('city', 'type')} AS dimensions, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value,
       count(*) AS sales
FROM (SELECT {_NORM.format(x='city')} AS city, {_TYPE_NORM.format(x='type')} AS type, price FROM {SALES})
GROUP BY city, type
"""

LATEST_STORE_CELLS = f"""
SELECT spec_id, dimensions, cell_id, run_id, fact_value, {_utc('written_at')} AS written_at, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY spec_id, dimensions ORDER BY written_at DESC, cell_id DESC) AS rn,
         count(DISTINCT run_id) OVER (PARTITION BY spec_id, dimensions) AS runs
  FROM cell_store) WHERE rn = 1
"""

STORE_RUN_DIFFS = """
WITH runs AS (SELECT spec_id, run_id, min(written_at) AS t FROM cell_store GROUP BY spec_id, run_id),
pairs AS (SELECT spec_id, run_id, lag(run_id) OVER (PARTITION BY spec_id ORDER BY t, run_id) AS prev_run_id FROM runs),
cur AS (SELECT p.run_id, p.prev_run_id, c.dimensions, c.fact_value FROM pairs p JOIN cell_store c ON c.run_id = p.run_id
        WHERE p.prev_run_id IS NOT NULL),
prev AS (SELECT p.run_id, p.prev_run_id, c.dimensions, c.fact_value FROM pairs p JOIN cell_store c
         ON c.run_id = p.prev_run_id WHERE p.prev_run_id IS NOT NULL),
j AS (SELECT coalesce(cur.run_id, prev.run_id) AS run_id, cur.dimensions AS cd, prev.dimensions AS pd,
             cur.fact_value AS cv, prev.fact_value AS pv
      FROM cur FULL OUTER JOIN prev ON cur.run_id = prev.run_id AND cur.dimensions = prev.dimensions)
SELECT p.spec_id, p.run_id, p.prev_run_id,
       count(*) FILTER (WHERE cd IS NOT NULL AND pd IS NULL) AS added,
       count(*) FILTER (WHERE pd IS NOT NULL AND cd IS NULL) AS removed,
       count(*) FILTER (WHERE cd IS NOT NULL AND pd IS NOT NULL AND cv IS DISTINCT FROM pv) AS changed,
       count(*) FILTER (WHERE cd IS NOT NULL AND pd IS NOT NULL AND cv IS NOT DISTINCT FROM pv) AS same
FROM pairs p LEFT JOIN j ON j.run_id = p.run_id WHERE p.prev_run_id IS NOT NULL
GROUP BY p.spec_id, p.run_id, p.prev_run_id
"""

_FRESH_LABELS = f"""
SELECT {_dollar('city', 'type')} AS dimensions, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM {SALES} GROUP BY 1
"""

STORE_UPSERTED_WITH_FRESH_CELLS = f"""
WITH cur AS ({LATEST_STORE_CELLS}), fresh AS ({_FRESH_LABELS})
SELECT coalesce(f.spec_id, c.spec_id) AS spec_id, coalesce(f.dimensions, c.dimensions) AS dimensions,
       CASE WHEN f.dimensions IS NOT NULL THEN f.fact_value ELSE c.fact_value END AS fact_value,
       CASE WHEN f.dimensions IS NOT NULL THEN 'new' ELSE 'store' END AS origin
FROM cur c FULL OUTER JOIN (SELECT CAST(1 AS BIGINT) AS spec_id, * FROM fresh) f
  ON c.spec_id = f.spec_id AND c.dimensions = f.dimensions
"""

STORE_AUDIT_AGAINST_SALES = f"""
WITH runs AS (SELECT run_id, min(written_at) AS t FROM cell_store WHERE spec_id = 1 GROUP BY run_id),
last AS (SELECT run_id FROM runs ORDER BY t DESC, run_id DESC LIMIT 1),
stored AS (SELECT dimensions, fact_value FROM cell_store WHERE spec_id = 1 AND run_id = (SELECT run_id FROM last)),
fresh AS ({_FRESH_LABELS})
SELECT coalesce(s.dimensions, f.dimensions) AS dimensions, s.fact_value AS stored, f.fact_value AS computed,
       CASE WHEN s.dimensions IS NULL THEN 'missing_in_store' WHEN f.dimensions IS NULL THEN 'extra_in_store'
            WHEN s.fact_value = f.fact_value THEN 'match' ELSE 'differs' END AS status
FROM stored s FULL OUTER JOIN fresh f ON s.dimensions = f.dimensions
"""

RAW_TOTAL_AGAINST_CELL_TOTAL = f"""
SELECT CAST(SUM(price) AS DOUBLE) AS expected, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS actual,
       CAST(SUM(price) AS DOUBLE) = CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS matches
FROM {SALES}
"""

TYPE_CUBOID = f"SELECT type, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value FROM {SALES} GROUP BY type"

CITY_TYPE_CUBOID_WITH_SALES = f"""
SELECT city, type, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value, count(*) AS sales
FROM {SALES} GROUP BY city, type
"""

LAST_PRICED_SALE_PER_TYPE_CITY = """
SELECT type, city, max(sale_id) AS sale_id, arg_max(price, sale_id) AS price
FROM home_sales WHERE price IS NOT NULL GROUP BY type, city
"""

LATE_SALE_ALERTS = f"""
SELECT sale_id, city, {SALE_DAY} AS sale_day, {_utc('ingested_at')} AS ingested_at,
       CAST(floor((epoch_us(ingested_at) - ({SALE_DAY} - DATE '1970-01-01') * 86400000000) / 86400000000) AS INTEGER)
         AS lag_days
FROM {SALES} WHERE {SALE_DAY} IS NOT NULL AND {_LATE}
"""

_BODIES = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, received_at, body FROM raw_docs
           WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT doc_id, received_at, json_extract(body, '$.features.Area') AS a, json_extract(body, '$.color') AS c,
             json_extract(body, '$.h') AS hh, json_extract(body, '$.y') AS yy FROM d),
t AS (SELECT doc_id, received_at,
        CASE WHEN json_type(a) IN ('UBIGINT', 'BIGINT') THEN try_cast(CAST(a AS VARCHAR) AS INTEGER)
             WHEN json_type(a) = 'VARCHAR' AND regexp_full_match(a ->> '$', '-?[0-9]+') THEN try_cast(a ->> '$' AS INTEGER)
        END AS area,
        c ->> '$' AS color,
        CASE WHEN json_type(hh) IN ('UBIGINT', 'BIGINT') THEN try_cast(CAST(hh AS VARCHAR) AS INTEGER)
             WHEN json_type(hh) = 'VARCHAR' AND regexp_full_match(hh ->> '$', '-?[0-9]+') THEN try_cast(hh ->> '$' AS INTEGER)
        END AS h,
        CASE WHEN yy IS NULL OR json_type(yy) = 'NULL' THEN NULL
             WHEN json_type(yy) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(CAST(yy AS VARCHAR) AS DOUBLE)
             WHEN json_type(yy) = 'VARCHAR' AND regexp_full_match(yy ->> '$', '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
               THEN CAST(yy ->> '$' AS DOUBLE) END AS y,
        CASE WHEN yy IS NULL OR json_type(yy) = 'NULL' OR json_type(yy) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRUE
             WHEN json_type(yy) = 'VARCHAR' AND regexp_full_match(yy ->> '$', '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
               THEN TRUE ELSE FALSE END AS ok
      FROM f)
"""

TYPED_SHAPE_DOCUMENTS = _BODIES + f"SELECT doc_id, {_utc('received_at')} AS received_at, area, color, h, y FROM t WHERE ok"

SHAPE_FACT_AS_DOUBLE = _BODIES + "SELECT doc_id, CASE WHEN ok THEN coalesce(y, 0.0) END AS fact_value, ok FROM t"

PARSED_BLUE_SMALL_AREA_CUBOID = _BODIES + f"""
SELECT area, color, h, {_dollar('area', 'color', 'h')} AS dimensions, SUM(coalesce(y, 0.0)) AS fact_value
FROM t WHERE ok AND color = 'blue' AND area < 100 GROUP BY ALL
"""

SHAPE_VALUES_AS_TEXT_H = "SELECT doc_id, coalesce(CAST(h AS VARCHAR), '') AS h_text FROM shape_docs"

CITY_TYPE_CUBOID = f"""
SELECT city, type, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value FROM {SALES} GROUP BY city, type
"""

CITY_TYPE_LABELLED_CUBOID = f"""
SELECT city, type, {_dollar('city', 'type')} AS dimensions, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM {SALES} GROUP BY city, type
"""

CITY_TYPE_CELL_DOCUMENTS = f"""
SELECT {_dollar('city', 'type')} AS dimensions, CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM {SALES} GROUP BY city, type
"""

LAST_PRICE_PER_TYPE_CITY = """
SELECT type, city, arg_max(price, sale_id) AS fact_value FROM home_sales WHERE price IS NOT NULL GROUP BY type, city
"""

LAST_PRICE_CELL_LINES = """
SELECT concat(coalesce(type, ''), '-', coalesce(city, '')) AS dimensions, arg_max(price, sale_id) AS fact_value
FROM home_sales WHERE price IS NOT NULL GROUP BY type, city
"""

TOTAL_OF_DISTINCT_SALE_PRICES = f"""
SELECT 'total_sum' AS label, CAST(SUM(price) AS BIGINT) AS fact_value FROM {SALES} HAVING count(*) > 0
"""

BLUE_SHAPES = "SELECT doc_id, color FROM shape_docs WHERE color = 'blue'"

BLUE_SMALL_AREA_SHAPES = """
SELECT doc_id, features.Area AS area, color FROM shape_docs WHERE color = 'blue' AND features.Area < 100
"""

BLUE_SMALL_AREA_SHAPE_FIELDS = """
SELECT doc_id, features.Area AS area, color, h, y FROM shape_docs WHERE color = 'blue' AND features.Area < 100
"""

SALE_CITY_TYPE_LABELS = f"SELECT sale_id, {_dollar('city', 'type')} AS dimensions FROM {SALES}"

SALE_TYPE_CITY_DASH_LABELS = f"""
SELECT sale_id, concat(coalesce(type, ''), '-', coalesce(city, '')) AS dimensions FROM {SALES}
"""

SALE_CUBE_FIELDS = "SELECT city, type, price, sale_id FROM home_sales"

SHAPE_NESTED_LEAVES = "SELECT doc_id, features.Area AS area, features.Label AS label FROM shape_docs"

SALES_WITH_DISPLAY_NAMES = "SELECT state AS region, type AS property_type, sale_id, price FROM home_sales"


ORDER_VALUE_BY_STATUS_AND_PRIORITY = """
SELECT o_orderstatus AS status, o_orderpriority AS priority,
       concat(coalesce(o_orderstatus, ''), '$', coalesce(o_orderpriority, ''), '$') AS dimensions,
       SUM(coalesce(o_totalprice, 0.0)) AS fact_value
FROM orders GROUP BY 1, 2
"""


CLOSED_CELLS_OF_SALES = f"""
SELECT GROUPING(state, city, zip, type) AS gid, state, city, zip, type, count(*) AS sales,
       CAST(SUM({PRICE_OR_ZERO}) AS DOUBLE) AS fact_value
FROM (SELECT *, state AS s, city AS c, zip AS z, type AS t FROM {SALES})
GROUP BY CUBE (state, city, zip, type)
HAVING (GROUPING(state) = 0 OR count(DISTINCT s) + CAST(bool_or(s IS NULL) AS INTEGER) > 1)
   AND (GROUPING(city) = 0 OR count(DISTINCT c) + CAST(bool_or(c IS NULL) AS INTEGER) > 1)
   AND (GROUPING(zip) = 0 OR count(DISTINCT z) + CAST(bool_or(z IS NULL) AS INTEGER) > 1)
   AND (GROUPING(type) = 0 OR count(DISTINCT t) + CAST(bool_or(t IS NULL) AS INTEGER) > 1)
"""

# Without the views that answer them.
VALUES_OF_SALES_LATTICE = f"""
SELECT {_lattice_names()} AS cuboid, count(*) AS cells, CAST(SUM(v) AS BIGINT) AS total, CAST(max(v) AS BIGINT) AS top_value
FROM (SELECT GROUPING(state, city, type, beds, baths) AS g, SUM({PRICE_OR_ZERO}) AS v
      FROM {SALES} GROUP BY CUBE (state, city, type, beds, baths))
GROUP BY g
"""

_SHAPE_CONDITIONS = (
    "true", "coalesce(list_contains(tags, 'marked'), false)",
    "NOT coalesce(list_contains(tags, 'marked'), false) AND h >= 3",
    "color IN ('red', 'green') OR features.Area >= 150", "color IS NULL OR color NOT IN ('blue', 'red')",
    "features.Label IS NULL")
SHAPE_CUBOIDS_BY_CONDITION = " UNION ALL ".join(
    f"SELECT {i} AS condition, color, h, count(*) AS docs, SUM(coalesce(y, 0.0)) AS fact_value "
    f"FROM shape_docs WHERE {test} GROUP BY color, h" for i, test in enumerate(_SHAPE_CONDITIONS, 1))


def _last_total(spec_id: int, source: str, dims: str, fact: str, order: str) -> str:
    """Cells and total of the last facts of one stored spec; ``dims`` is empty for a single cell."""
    return (f"SELECT CAST({spec_id} AS BIGINT) AS spec_id, count(*) AS cells, CAST(SUM(v) AS BIGINT) AS fact_value FROM ("
            f"SELECT arg_max({fact}, {order}) AS v FROM {source} WHERE {fact} IS NOT NULL "
            f"GROUP BY {dims or '()'}) HAVING count(v) > 0")


# The stored specs whose fact is a 32-bit integer.
STAGED_TOTALS_OF_INTEGER_SPECS = " UNION ALL ".join(
    _last_total(i, "home_sales", dims, "price", "sale_id")
    for i, dims in ((1, "city, type"), (3, "city, type"), (4, "state, beds, baths"), (5, "type, city"), (7, ""),
                    (8, "zip"), (9, "city")))


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "materialize_cuboid": CITY_TYPE_CUBOID_OF_REGION_QX,
        "order_value_cuboid": ORDER_VALUE_BY_STATUS_AND_PRIORITY,
        "materialize_cuboid_nested": NESTED_BLUE_SMALL_AREA_CUBOID,
        "run_cube_spec": STATE_BEDS_BATHS_CUBOID,
        "staged_total": TOTAL_OF_LAST_TYPE_CITY_PRICES,
        "total_staged_files": TOTAL_OF_WELL_FORMED_STAGED_FILES,
        "stream_staged_files_total": TOTAL_OF_COMPLETE_STAGED_FILES,
        "staged_file_audit": STAGED_FILE_SUMMARY,
        "fact_as_int": STAGED_LINE_VALUES,
        "filter_general": SHAPES_MARKED_OR_WARM_NOT_H5,
        "filter_compare": SHAPES_IN_AREA_RANGE,
        "tag_cuboid": TAG_COLOR_CUBOID,
        "nested_cube_lattice": NESTED_AREA_LABEL_COLOR_LATTICE,
        "cube_lattice": STATE_TYPE_BEDS_LATTICE,
        "iceberg_cells": ICEBERG_CELLS_OF_100_SALES,
        "cube_lattice_measures": STATE_TYPE_BEDS_LATTICE_MEASURES,
        "coarser_cuboids_from_store": CITY_TYPE_LATTICE,
        "rollup_region_city_zip": STATE_CITY_ZIP_ROLLUP,
        "grouping_sets_chosen": CHOSEN_CUBOIDS_OF_SALES,
        "cuboid_cell_counts": CUBOID_SIZES_OF_SALES_LATTICE,
        "cell_measures": CITY_TYPE_PRICE_MEASURES,
        "cell_label_collisions": CITY_TYPE_LABEL_COLLISIONS,
        "type_share_within_city": TYPE_SHARE_OF_CITY_VALUE,
        "price_per_sqft_cells": CITY_TYPE_PRICE_PER_SQFT,
        "geo_grid_cuboid": TENTH_DEGREE_GRID_CUBOID,
        "top_cities_by_value": TEN_CITIES_BY_TOTAL_VALUE,
        "cell_median_price": CITY_MEDIAN_PRICE,
        "price_outliers": CELL_PRICE_OUTLIERS,
        "parse_sale_dates": SALE_DAY_AND_FORMAT,
        "monthly_cuboid": MONTH_TYPE_CUBOID,
        "yearly_city_trend": CITY_YEARLY_VALUE_AND_GROWTH,
        "cumulative_monthly_value": REGION_MONTHLY_RUNNING_VALUE,
        "daily_ingest_volume": DAILY_INGEST_ROWS_AND_SALES,
        "late_arrival_report": MONTHLY_LATE_ARRIVALS,
        "late_rows_restatement": CELLS_RESTATED_AFTER_2023,
        "column_profile": SALES_COLUMN_PROFILE,
        "dedupe_home_sales": DISTINCT_SALES,
        "normalize_dimension_values": NORMALIZED_CITY_AND_TYPE_VALUES,
        "materialize_cuboid_normalized": NORMALIZED_CITY_TYPE_CUBOID,
        "latest_store_cells": LATEST_STORE_CELLS,
        "compare_store_runs": STORE_RUN_DIFFS,
        "merge_cells_into_store": STORE_UPSERTED_WITH_FRESH_CELLS,
        "audit_store_against_source": STORE_AUDIT_AGAINST_SALES,
        "reconcile_total": RAW_TOTAL_AGAINST_CELL_TOTAL,
        "cuboid_from_stored": TYPE_CUBOID,
        "refresh_cuboid_incremental": CITY_TYPE_CUBOID_WITH_SALES,
        "stream_cuboid": CITY_TYPE_CUBOID_WITH_SALES,
        "stream_last_value_cells": LAST_PRICED_SALE_PER_TYPE_CITY,
        "stream_late_row_alerts": LATE_SALE_ALERTS,
        "closed_cube": CLOSED_CELLS_OF_SALES,
        "cuboids_by_condition_text": SHAPE_CUBOIDS_BY_CONDITION,
        "staged_totals_by_spec": STAGED_TOTALS_OF_INTEGER_SPECS,
        "scan_raw_docs": TYPED_SHAPE_DOCUMENTS,
        "stream_raw_docs_ingest": TYPED_SHAPE_DOCUMENTS,
        "fact_as_double": SHAPE_FACT_AS_DOUBLE,
        "raw_docs_to_cuboid": PARSED_BLUE_SMALL_AREA_CUBOID,
        "cell_sum": CITY_TYPE_CUBOID,
        "shape_cell_documents": CITY_TYPE_CELL_DOCUMENTS,
        "write_cell_documents": CITY_TYPE_LABELLED_CUBOID,
        "cell_last": LAST_PRICE_PER_TYPE_CITY,
        "write_cell_text": LAST_PRICE_CELL_LINES,
        "grand_total": TOTAL_OF_DISTINCT_SALE_PRICES,
        "write_total_text": TOTAL_OF_DISTINCT_SALE_PRICES,
        "filter_equals": BLUE_SHAPES,
        "filter_all": BLUE_SMALL_AREA_SHAPES,
        "scan_documents": BLUE_SMALL_AREA_SHAPE_FIELDS,
        "cell_key_dollar": SALE_CITY_TYPE_LABELS,
        "cell_key_dash": SALE_TYPE_CITY_DASH_LABELS,
        "project_cube_fields": SALE_CUBE_FIELDS,
        "project_nested": SHAPE_NESTED_LEAVES,
        "name_dimensions": SALES_WITH_DISPLAY_NAMES,
    }
