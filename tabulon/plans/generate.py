"""Seeded synthetic people tables of any size, drawn column by column.

Ages: band 18-30, 31-60 or 61-99 with weights 17/43/40, then a uniform integer in
the band.  Amounts: max(0, Normal(560, 101)) at two decimals.  Colours: four main
colours at 10/40/10/20% and sixteen more sharing the remaining 20%.  Names and
cities: uniform draws from the vocabulary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.generate import banded_int, clipped_normal_money, draw_from, weighted_choice
from tabulon.plans.people import PEOPLE_COLUMNS
from tabulon.session import fresh_path
from tabulon.sources.csv import read_csv, write_csv
from tabulon.sources.tables import SCHEMAS, read_table

AGE_BANDS = [(18, 30, 17), (31, 60, 43), (61, 99, 40)]
AMOUNT_MEAN, AMOUNT_SD = 560.0, 101.0
# Colour palette of the people table: (name, #RRGGBB, percent of rows).  The four main
# colours come first; the sixteen others share the remaining 20% equally.
COLORS = [
    ("red", "#D1283A", 10.0), ("green", "#2F9E44", 40.0), ("gold", "#C9A227", 10.0), ("white", "#FAFAF7", 20.0),
    ("amber", "#E89A1C", 1.25), ("azure", "#3A8FD9", 1.25), ("coral", "#F0735A", 1.25), ("indigo", "#3D3B9E", 1.25),
    ("ivory", "#F4EFD8", 1.25), ("lilac", "#C4A8DB", 1.25), ("mint", "#9FE2BF", 1.25), ("navy", "#1E2B5C", 1.25),
    ("olive", "#7A7F2E", 1.25), ("pearl", "#E6E2DA", 1.25), ("plum", "#8E4A7D", 1.25), ("rust", "#A8482A", 1.25),
    ("sand", "#D8C49A", 1.25), ("slate", "#5C6B7A", 1.25), ("teal", "#1F8A8A", 1.25), ("violet", "#7B4FC7", 1.25),
]


def generate_people(spark: SparkSession, vocabulary: DataFrame, n: int, seed: int) -> DataFrame:
    """n rows, person_id 0..n-1, every column an independent seeded draw."""
    base = spark.range(n).withColumnRenamed("id", "person_id")
    for kind in ("first_name", "last_name", "city"):
        base = draw_from(base, "person_id", vocabulary, kind, kind, seed)
    pick = weighted_choice("person_id", seed, "color", [(c, w) for c, _, w in COLORS])
    palette = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(h).alias("rgb")) for c, h, _ in COLORS])
    chosen = F.get(palette, pick)
    return base.select(
        "person_id", "first_name", "last_name", "city",
        banded_int("person_id", seed, "age", AGE_BANDS).alias("age"),
        clipped_normal_money("person_id", seed, "amount", AMOUNT_MEAN, AMOUNT_SD).alias("amount"),
        chosen["name"].alias("color"),
        chosen["rgb"].alias("color_rgb"),
    )


def write_generated_people(spark: SparkSession, vocabulary_root: str, n: int, seed: int, output_path: str) -> DataFrame:
    """Generate n people with ``seed`` and write them as UTF-8 CSV with a header; returns the rows read back."""
    vocabulary = read_table(spark, vocabulary_root, "vocabulary")
    write_csv(generate_people(spark, vocabulary, n, seed), output_path, PEOPLE_COLUMNS)
    return read_csv(spark, output_path, schema=SCHEMAS["people"], header=True)


def people_generate(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """``n`` generated people; by default as many as the stored people table has rows."""
    n = read_table(spark, root, "people").count() if n is None else n
    return write_generated_people(spark, root, n, seed, fresh_path(spark, "people-generated"))


# Weather generator: five uniform features and a temperature with yearly and daily
# cycles, linear terms and Normal(0, 2) noise.
WEATHER_RANGES = {"day_of_year": (1, 365), "hour": (0, 23)}
WEATHER_UNIFORM = {"humidity": (30.0, 100.0), "pressure": (980.0, 1035.0), "wind_speed": (0.0, 15.0)}


def generate_weather(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """n readings: temperature = 10 + yearly + daily - 0.04 humidity + 0.03 (pressure - 1000)
    - 0.3 wind + Normal(0, 2), with the yearly (12, 80, 365) and daily (5, 6, 24) sine terms."""
    from tabulon.functions.columns import seasonal_term
    from tabulon.operators.generate import normal, uniform, uniform_int

    rid = "reading_id"
    base = spark.range(n).withColumnRenamed("id", rid)
    cols = {c: uniform_int(rid, seed, c, lo, hi) for c, (lo, hi) in WEATHER_RANGES.items()}
    cols.update({c: uniform(rid, seed, c, lo, hi) for c, (lo, hi) in WEATHER_UNIFORM.items()})
    out = base.select(rid, *[v.alias(k) for k, v in cols.items()])
    temp = (
        F.lit(10.0)
        + seasonal_term("day_of_year", 12.0, 80.0, 365.0)
        + seasonal_term("hour", 5.0, 6.0, 24.0)
        - F.lit(0.04) * F.col("humidity")
        + F.lit(0.03) * (F.col("pressure") - F.lit(1000.0))
        - F.lit(0.3) * F.col("wind_speed")
        + normal(rid, seed, "noise", 0.0, 2.0)
    )
    return out.withColumn("temperature", temp)


def weather_generate(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many generated readings as the stored weather table has rows."""
    n = read_table(spark, root, "weather").count()
    return generate_weather(spark, n, seed)


# --- SQL definition (DuckDB) of people_generate with seed 42 ---------------------


def _u_sql(tag: str, seed: int = 42, id_col: str = "person_id") -> str:
    return (
        f"(((('0x' || substr(md5('{seed}:{tag}:' || {id_col}::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) "
        f"/ 4503599627370496.0)"
    )


def _people_generate_sql(seed: int = 42) -> str:
    vocab = []
    for kind in ("first_name", "last_name", "city"):
        vocab.append(
            f"v_{kind} AS (SELECT row_number() OVER (ORDER BY vocab_id) AS k, value FROM vocabulary WHERE kind = '{kind}'),"
            f" n_{kind} AS (SELECT count(*) AS n FROM v_{kind})"
        )
    band = _u_sql("age:band", seed)
    val = _u_sql("age:value", seed)
    total = float(sum(w for _, _, w in AGE_BANDS))
    age_cases, edge = [], 0.0
    for i, (lo, hi, w) in enumerate(AGE_BANDS):
        edge += w
        expr = f"{lo} + floor({val} * {hi - lo + 1})"
        age_cases.append(f"ELSE {expr}" if i == len(AGE_BANDS) - 1 else f"WHEN {band} * {total} < {edge} THEN {expr}")
    z = f"sqrt(-2.0 * ln({_u_sql('amount:1', seed)})) * cos({2 * 3.141592653589793!r} * {_u_sql('amount:2', seed)})"
    amount = f"round_even(greatest(0.0, {AMOUNT_MEAN} + {AMOUNT_SD} * {z}) * 100, 0) / 100"
    ctotal = float(sum(w for _, _, w in COLORS))
    color_cases, edge = [], 0.0
    for i, (_, _, w) in enumerate(COLORS[:-1]):
        edge += w
        color_cases.append(f"WHEN {_u_sql('color', seed)} * {ctotal} < {edge} THEN {i}")
    palette = ", ".join(f"({i}, '{c}', '{h}')" for i, (c, h, _) in enumerate(COLORS))
    picks = ", ".join(
        f"floor({_u_sql('vocab:' + kind, seed)} * (SELECT n FROM n_{kind})) + 1 AS k_{kind}"
        for kind in ("first_name", "last_name", "city")
    )
    return f"""
WITH {", ".join(vocab)},
palette AS (SELECT * FROM (VALUES {palette}) t(idx, name, rgb)),
ids AS (SELECT range AS person_id FROM range(0, (SELECT count(*) FROM people))),
d AS (SELECT person_id, {picks},
        (CASE {" ".join(age_cases)} END)::INTEGER AS age, {amount} AS amount,
        CASE {" ".join(color_cases)} ELSE {len(COLORS) - 1} END AS color_idx
      FROM ids)
SELECT d.person_id, f.value AS first_name, l.value AS last_name, c.value AS city, d.age, d.amount,
       p.name AS color, p.rgb AS color_rgb
FROM d LEFT JOIN v_first_name f ON f.k = d.k_first_name LEFT JOIN v_last_name l ON l.k = d.k_last_name
LEFT JOIN v_city c ON c.k = d.k_city JOIN palette p ON p.idx = d.color_idx
"""


PEOPLE_GENERATE_SQL = _people_generate_sql(42)


def _weather_generate_sql(seed: int = 42) -> str:
    def u(tag: str) -> str:
        return _u_sql(tag, seed, "reading_id")

    two_pi = f"{2 * 3.141592653589793!r}::DOUBLE"
    cols = [f"({lo} + floor({u(c)} * {hi - lo + 1}))::INTEGER AS {c}" for c, (lo, hi) in WEATHER_RANGES.items()]
    cols += [f"{lo!r} + {u(c)} * {hi - lo!r} AS {c}" for c, (lo, hi) in WEATHER_UNIFORM.items()]
    noise = f"0.0 + 2.0 * (sqrt(-2.0 * ln({u('noise:1')})) * cos({two_pi} * {u('noise:2')}))"
    temp = (
        f"10.0 + 12.0 * sin({two_pi} * (day_of_year - 80.0) / 365.0) + 5.0 * sin({two_pi} * (hour - 6.0) / 24.0)"
        f" - 0.04 * humidity + 0.03 * (pressure - 1000.0) - 0.3 * wind_speed + {noise}"
    )
    return f"""
WITH ids AS (SELECT range AS reading_id FROM range(0, (SELECT count(*) FROM weather))),
g AS (SELECT reading_id, {", ".join(cols)} FROM ids)
SELECT reading_id, day_of_year, hour, humidity, pressure, wind_speed, {temp} AS temperature FROM g
"""


WEATHER_GENERATE_SQL = _weather_generate_sql(42)
