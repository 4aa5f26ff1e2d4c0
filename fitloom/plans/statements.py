"""SQL that states what a job returns, over the tables registered as views under their names.

It is written for DuckDB (``md5``, ``regexp_full_match``, list lambdas) and used to test
the jobs of ``fitloom.plans``.
"""

from __future__ import annotations

from fitloom.plans.datasets import TASKS
from fitloom.plans.jobs import REPAIRED
from fitloom.sources.schemas import KERNEL_SETTINGS, SCHEMAS

_SETTINGS = ", ".join(KERNEL_SETTINGS)
_RUN_MEAN = "(run1_ms + run2_ms + run3_ms + run4_ms) / 4"


def _parse_sql(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({t} AS DOUBLE) "
            f"WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {t} IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END")


def _repair_sql(column: str) -> str:
    return _parse_sql(f"replace({column}, ',', '.')")


KERNEL_SETTINGS_SQL = f"SELECT config_id, {_SETTINGS} FROM kernel_runs"

MASS_TEST_UNLABELLED_SQL = ("SELECT event_id, " + ", ".join(f"f{i}" for i in range(27))
                            + ", mass FROM mass_test")

READING_LABELS_SQL = "SELECT reading_id, class FROM wearable_readings"

KERNEL_SETTINGS_WITH_AVERAGE_SQL = (f"SELECT config_id, {_SETTINGS}, {_RUN_MEAN} AS average "
                                    "FROM kernel_runs")

KERNEL_RUN_MEAN_SQL = f"SELECT config_id, {_RUN_MEAN} AS run_mean FROM kernel_runs"

READING_DECIMAL_POINTS_SQL = ("SELECT reading_id, " + ", ".join(
    f"replace({c}, ',', '.') AS {c}" for c in REPAIRED) + " FROM wearable_readings")

READING_NUMBERS_SQL = ("SELECT reading_id, " + ", ".join(
    f"{_repair_sql(c)} AS {c}" for c in REPAIRED) + " FROM wearable_readings")

READING_USABLE_Z4_SQL = f"""
SELECT reading_id, z4 FROM (SELECT reading_id, {_repair_sql('z4')} AS z4 FROM wearable_readings)
WHERE z4 IS NOT NULL AND NOT isnan(z4)
"""

REPAIRED_READINGS_SQL = "SELECT * FROM (SELECT " + ", ".join(
    f"{_repair_sql(f.name)} AS {f.name}" if f.name in REPAIRED else f.name
    for f in SCHEMAS["wearable_readings"].fields) + \
    " FROM wearable_readings) WHERE z4 IS NOT NULL AND NOT isnan(z4)"

TERRAIN_INFORMATIVE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) > 1 AS kept FROM terrain_cells"
    for c in SCHEMAS["terrain_cells"].fieldNames() if c not in ("cell_id", "_c54"))

CLASS_FREQUENCY_INDEX_SQL = """
SELECT class, CAST(row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS DOUBLE) AS label_index,
       count(*) AS rows
FROM wearable_readings WHERE class IS NOT NULL GROUP BY class
"""

CATEGORY_FREQUENCY_INDEX_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS "column", {c} AS value,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS category_index,
       count(*) AS rows
FROM wearable_readings WHERE {c} IS NOT NULL GROUP BY {c}""" for c in ("user", "gender"))

GENDER_INDICATORS_SQL = """
WITH levels AS (
  SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS idx,
         count(*) OVER () AS k
  FROM wearable_readings WHERE gender IS NOT NULL GROUP BY gender)
SELECT r.reading_id, r.gender,
       list_transform(range(l.k - 1), lambda i: CASE WHEN i = l.idx THEN 1.0::DOUBLE
                                                     ELSE 0.0::DOUBLE END) AS gender_vec
FROM wearable_readings r JOIN levels l ON r.gender = l.gender
"""

KERNEL_SETTING_VECTORS_SQL = ("SELECT config_id, [" + ", ".join(
    f"CAST({c} AS DOUBLE)" for c in KERNEL_SETTINGS) + "] AS features FROM kernel_runs")

_USABLE_READINGS = " AND ".join(
    [f'"{c}" IS NOT NULL' for c in ("class", "user", "gender", "age", "weight",
                                  "x1", "y1", "z1", "x2", "y2", "z2", "x3", "y3", "z3",
                                  "x4", "y4")]
    + [f"{_repair_sql(c)} IS NOT NULL AND NOT isnan({_repair_sql(c)})" for c in REPAIRED])

READING_FEATURE_WIDTH_SQL = f"""
SELECT CAST(16 + count(DISTINCT "user") - 1 + count(DISTINCT gender) - 1 AS INTEGER) AS width
FROM wearable_readings WHERE {_USABLE_READINGS}
"""

READING_FRACTION_SPLIT_SQL = f"""
SELECT reading_id,
       CASE WHEN ('0x' || substr(md5('42:' || reading_id), 1, 8))::BIGINT < {int(0.7 * 2 ** 32)}
            THEN 'train' ELSE 'test' END AS split
FROM wearable_readings
"""

SONG_EXACT_SPLIT_SQL = """
WITH numbered AS (
  SELECT song_id, row_number() OVER (PARTITION BY song_id) - 1 AS occ FROM song_features),
hashed AS (
  SELECT song_id, occ,
         ('0x' || substr(md5('123:' || song_id || ':' || occ), 1, 15))::BIGINT AS h
  FROM numbered),
ranked AS (
  SELECT song_id, row_number() OVER (ORDER BY h, song_id, occ) AS rn, count(*) OVER () AS n
  FROM hashed)
SELECT song_id, CASE WHEN rn <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM ranked
"""

MASS_SUPPLIED_SPLIT_SQL = """
SELECT event_id, label, 'train' AS split FROM mass_train
UNION ALL
SELECT event_id, label, 'test' AS split FROM mass_test
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in SCHEMAS)

KERNEL_RUNS_SQL = "SELECT * FROM kernel_runs"


_NUMERIC_READINGS = ", ".join(
    f"{_repair_sql(c)} AS {c}" if c in REPAIRED else f"CAST({c} AS DOUBLE) AS {c}"
    for c in ("age", "how_tall_in_meters", "weight", "body_mass_index", "x1", "y1", "z1",
              "x2", "y2", "z2", "x3", "y3", "z3", "x4", "y4", "z4"))


def _indicators(index: str, count: str) -> str:
    return (f"list_transform(range({count} - 1), lambda i: CASE WHEN i = {index} "
            f"THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)")


ENCODED_READINGS_SPLIT_SQL = f"""
WITH u AS (
  SELECT reading_id, class, "user", gender, {_NUMERIC_READINGS}
  FROM wearable_readings WHERE {_USABLE_READINGS}),
lab AS (SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS li
        FROM u GROUP BY class),
usr AS (SELECT "user", row_number() OVER (ORDER BY count(*) DESC, "user") - 1 AS ui,
               count(*) OVER () AS uk FROM u GROUP BY "user"),
gen AS (SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS gi,
               count(*) OVER () AS gk FROM u GROUP BY gender)
SELECT u.reading_id, CAST(lab.li AS DOUBLE) AS label,
       [age, how_tall_in_meters, weight, body_mass_index, x1, y1, z1, x2, y2, z2,
        x3, y3, z3, x4, y4, z4] || {_indicators('ui', 'uk')} || {_indicators('gi', 'gk')}
       AS features,
       CASE WHEN ('0x' || substr(md5('42:' || u.reading_id), 1, 8))::BIGINT < {int(0.7 * 2 ** 32)}
            THEN 'train' ELSE 'test' END AS split
FROM u JOIN lab ON u.class = lab.class JOIN usr ON u."user" = usr."user"
       JOIN gen ON u.gender = gen.gender
"""


_FORMULA_TERMS = [f.name for f in SCHEMAS["wearable_readings"].fields
                  if f.name not in ("reading_id", "class", "recorded_at")]
_FORMULA_TEXT = [f.name for f in SCHEMAS["wearable_readings"].fields
                 if f.name in _FORMULA_TERMS and f.dataType.simpleString() == "string"]


def _formula_block(c: str) -> str:
    return "[CAST(u.{0} AS DOUBLE)]".format(c) if c not in _FORMULA_TEXT else \
        _indicators(f"l_{c}.i", f"l_{c}.k")


FORMULA_ENCODED_READINGS_SQL = "WITH u AS (SELECT * FROM wearable_readings WHERE " + \
    " AND ".join(f'"{c}" IS NOT NULL' for c in ["class", *_FORMULA_TERMS]) + "),\n" + \
    "lab AS (SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS li " \
    "FROM u GROUP BY class),\n" + ",\n".join(
        f'l_{c} AS (SELECT "{c}" AS v, row_number() OVER (ORDER BY count(*) DESC, "{c}") - 1 '
        f'AS i, count(*) OVER () AS k FROM u GROUP BY "{c}")' for c in _FORMULA_TEXT) + \
    "\nSELECT u.reading_id, CAST(lab.li AS DOUBLE) AS label, " + \
    " || ".join(_formula_block(c) for c in _FORMULA_TERMS) + " AS features\n" + \
    "FROM u JOIN lab ON u.class = lab.class " + " ".join(
        f'JOIN l_{c} ON u."{c}" = l_{c}.v' for c in _FORMULA_TEXT)


WEARABLE_CLASS_BALANCE_SQL = f"""
WITH u AS (
  SELECT reading_id, class,
         CASE WHEN ('0x' || substr(md5('42:' || reading_id), 1, 8))::BIGINT < {int(0.7 * 2 ** 32)}
              THEN 'train' ELSE 'test' END AS split
  FROM wearable_readings WHERE {_USABLE_READINGS}),
c AS (SELECT split, class, count(*) AS rows FROM u GROUP BY split, class)
SELECT split, class, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM c
"""

_SENSORS = ("x1", "y1", "z1", "x2", "y2", "z2", "x3", "y3", "z3", "x4", "y4", "z4")

PREVIOUS_READING_SQL = f"""
WITH r AS (SELECT DISTINCT reading_id, "user", recorded_at, [{', '.join(
    f"CASE WHEN NOT isnan(CAST(v{i} AS DOUBLE)) THEN CAST(v{i} AS DOUBLE) END" for i in range(len(_SENSORS)))}] AS sensors
    FROM (SELECT *, {', '.join(f"{_repair_sql(c) if c == 'z4' else c} AS v{i}" for i, c in enumerate(_SENSORS))} FROM wearable_readings)),
p AS (SELECT a.reading_id, arg_max(b.reading_id, (b.recorded_at, b.reading_id)) AS previous_id
      FROM r a JOIN r b ON a."user" = b."user" AND b.recorded_at < a.recorded_at AND b.recorded_at >= a.recorded_at - INTERVAL 30 MINUTE
      GROUP BY ALL)
SELECT r.reading_id, p.previous_id, (epoch_us(r.recorded_at) - epoch_us(b.recorded_at)) / 1000000 AS seconds_since,
       CASE WHEN b.reading_id IS NOT NULL THEN list_transform(list_zip(r.sensors, b.sensors), lambda x: x[1] - x[2]) END AS changes
FROM r LEFT JOIN p USING (reading_id) LEFT JOIN r b ON b.reading_id = p.previous_id
"""

_DRIFT_COLUMNS = [f.name for f in SCHEMAS["mass_train"].fields if f.name != "event_id"]
MASS_FILE_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS "column", (SELECT avg(CAST(v IS NULL OR isnan(v) AS INT)) FROM (SELECT {c} AS v FROM mass_train)) AS train_missing,
       (SELECT avg(CAST(v IS NULL OR isnan(v) AS INT)) FROM (SELECT {c} AS v FROM mass_test)) AS test_missing,
       (SELECT max(abs(a - b)) FROM (SELECT v, sum(a) OVER (ORDER BY v) / sum(a) OVER () AS a, sum(b) OVER (ORDER BY v) / sum(b) OVER () AS b
        FROM (SELECT {c} + 0.0 AS v, 1 AS a, 0 AS b FROM mass_train UNION ALL SELECT {c} + 0.0, 0, 1 FROM mass_test)
        WHERE v IS NOT NULL AND NOT isnan(v))) AS distance""" for c in _DRIFT_COLUMNS)

ACTIVITY_RATES_SQL = """
WITH f AS (SELECT reading_id, "user" AS who, class, CAST(('0x' || substr(md5('42:' || reading_id), 1, 8))::BIGINT % 5 AS INT) AS fold FROM wearable_readings),
c AS (SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) AS place FROM f GROUP BY class),
g AS (SELECT DISTINCT who, fold FROM f),
n AS (SELECT g.who, g.fold, c.class, c.place,
      (SELECT count(*) FROM f WHERE f.who = g.who AND f.fold <> g.fold AND f.class = c.class) AS own,
      (SELECT count(*) FROM f WHERE f.who = g.who AND f.fold <> g.fold) AS owns,
      (SELECT count(*) FROM f WHERE f.fold <> g.fold AND f.class = c.class) AS every,
      (SELECT count(*) FROM f WHERE f.fold <> g.fold) AS everyone FROM g, c)
SELECT f.reading_id, f.fold, r.rates FROM f JOIN
(SELECT who, fold, list((own + 20.0 * every / everyone) / (owns + 20) ORDER BY place) AS rates FROM n GROUP BY ALL) r USING (who, fold)
"""

FILLED_READINGS_SQL = f"""
WITH r AS (SELECT reading_id, "user", gender, age, {_repair_sql('how_tall_in_meters')} AS how_tall_in_meters, weight,
           {_repair_sql('body_mass_index')} AS body_mass_index, {', '.join(f"CAST({c} AS DOUBLE) AS {c}" for c in _SENSORS[:-1])},
           {_repair_sql('z4')} AS z4, class, recorded_at FROM wearable_readings),
p AS (SELECT * REPLACE ({', '.join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in ('how_tall_in_meters', 'body_mass_index', *_SENSORS))}) FROM r),
m AS (SELECT "user" AS who, {', '.join(f"median({c}) AS {c}" for c in ('how_tall_in_meters', 'body_mass_index', *_SENSORS))} FROM p GROUP BY 1),
a AS (SELECT {', '.join(f"median({c}) AS {c}" for c in ('how_tall_in_meters', 'body_mass_index', *_SENSORS))} FROM p),
t AS (SELECT "user" AS who, gender, count(*) AS n FROM p WHERE gender IS NOT NULL GROUP BY ALL),
g AS (SELECT who, first(gender ORDER BY n DESC, gender) AS gender FROM t GROUP BY 1),
e AS (SELECT first(gender ORDER BY n DESC, gender) AS gender FROM (SELECT gender, sum(n) AS n FROM t GROUP BY 1))
SELECT p.reading_id, p."user", coalesce(p.gender, g.gender, e.gender) AS gender, p.age, {', '.join(
    [f"coalesce(p.{c}, m.{c}, a.{c}) AS {c}" for c in ('how_tall_in_meters',)] + ['p.weight']
    + [f"coalesce(p.{c}, m.{c}, a.{c}) AS {c}" for c in ('body_mass_index', *_SENSORS)])}, p.class, p.recorded_at,
    list_filter([{', '.join(f"CASE WHEN p.{c} IS NULL AND coalesce({'g.gender, e.gender' if c == 'gender' else f'm.{c}, a.{c}'}) IS NOT NULL THEN '{c}' END"
                             for c in ('gender', 'how_tall_in_meters', 'body_mass_index', *_SENSORS))}], lambda x: x IS NOT NULL) AS filled
FROM p JOIN m ON m.who = p."user" LEFT JOIN g ON g.who = p."user", a, e
"""

_TEXT_DIGESTS = ", ".join(f"""md5('{c}=' || "{c}")""" for c in ("user", "gender", "how_tall_in_meters", "body_mass_index", "z4"))

HASHED_READINGS_SQL = f"""
WITH h AS (SELECT reading_id, list_filter([{_TEXT_DIGESTS}], lambda x: x IS NOT NULL) AS digests FROM wearable_readings),
t AS (SELECT reading_id, list_transform(digests, lambda x: CAST(('0x' || substr(x, 1, 8))::BIGINT % 1024 AS INT)) AS places,
      list_transform(digests, lambda x: CAST(1 - 2 * (('0x' || substr(x, 9, 1))::BIGINT % 2) AS INT)) AS signs FROM h)
SELECT reading_id, list_sort(list_distinct(places)) AS slots,
       list_transform(list_sort(list_distinct(places)), lambda s: CAST(list_sum(list_transform(list_zip(places, signs),
           lambda p: CASE WHEN p[1] = s THEN p[2] ELSE 0 END)) AS INT)) AS weights
FROM t
"""
