"""Filling missing Celsius readings from position and date.

The model is a ladder of neighbourhood means learnt with plain
aggregations: the same point on the same day, the same precision-4, 3 and 2
geohash cell on the same day, then the cell's mean for that calendar month,
then the month's mean over the whole table, then the overall mean.  A row
takes the most specific level that has training data.  Same-day cells carry
the day's actual weather; the monthly levels carry climate where no
neighbour reported that day.  The readings are added up once for each point
and day; every level rolls those sums up, and predicting is a chain of joins
against the levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.coordinates import in_range
from cellwise.functions.geohash import with_geohash

# Keys of each level, most specific first.
LEVELS = [
    ("point_day", ["lat", "lng", "year", "month", "day"]),
    ("cell4_day", ["__g4", "year", "month", "day"]),
    ("cell3_day", ["__g3", "year", "month", "day"]),
    ("cell2_day", ["__g2", "year", "month", "day"]),
    ("cell4_month", ["__g4", "month"]),
    ("cell2_month", ["__g2", "month"]),
    ("month", ["month"]),
]


def _features(df: DataFrame) -> DataFrame:
    keyed = with_geohash(df, "__g4", "lat", "lng", 4)
    return keyed.withColumns({"__g3": F.substring("__g4", 1, 3), "__g2": F.substring("__g4", 1, 2)})


def _target() -> Column:
    c = F.col("avg_tmpr_c")
    return F.when(~F.isnan(c), c)


def training_rows(weather: DataFrame) -> DataFrame:
    """Rows with a usable Celsius reading and a valid position."""
    return weather.where(in_range("lat", "lng") & _target().isNotNull())


def fit(train: DataFrame) -> dict[str, DataFrame]:
    """One mean table per level, plus ``__overall`` (a one-row table)."""
    sums = (train.groupBy(*LEVELS[0][1]).agg(F.sum(_target()).alias("__sum"), F.count(_target()).alias("__n"))
            .checkpoint())
    t = _features(sums)

    def mean(name: str) -> Column:
        return (F.sum("__sum") / F.nullif(F.sum("__n"), F.lit(0))).alias(f"__m_{name}")

    model = {name: t.groupBy(*keys).agg(mean(name)) for name, keys in LEVELS}
    model["__overall"] = t.agg(mean("overall"))
    return model


def predict(model: dict[str, DataFrame], rows: DataFrame, out: str = "pred_c") -> DataFrame:
    """``rows`` with ``out``: the mean of the most specific level with data."""
    cols = rows.columns
    x = _features(rows)
    for name, keys in LEVELS:
        x = x.join(model[name], keys, "left")
    overall = model["__overall"].first()["__m_overall"]
    pred = F.coalesce(*[F.col(f"__m_{name}") for name, _ in LEVELS], F.lit(overall))
    return x.select(*cols, pred.alias(out))


def holdout_errors(weather: DataFrame, seed: int = 7, fraction: float = 0.2) -> tuple[float, float]:
    """(model MAE, mean-predictor MAE) on a seeded held-out share of the training rows."""
    train_all = training_rows(weather).withColumn("__u", F.rand(seed))
    held = train_all.where(F.col("__u") < fraction).drop("__u")
    train = train_all.where(F.col("__u") >= fraction).drop("__u")
    scored = predict(fit(train), held)
    base = train.agg(F.avg(_target())).first()[0]
    row = scored.agg(F.avg(F.abs(F.col("pred_c") - F.col("avg_tmpr_c"))).alias("m"),
                     F.avg(F.abs(F.lit(base) - F.col("avg_tmpr_c"))).alias("b")).first()
    return float(row["m"]), float(row["b"])


def fill_missing_celsius(weather: DataFrame) -> DataFrame:
    """Predictions for rows with a missing Celsius reading and a valid position."""
    gaps = weather.where(in_range("lat", "lng") & _target().isNull())
    return predict(fit(training_rows(weather)), gaps.select("lat", "lng", "year", "month", "day"))
