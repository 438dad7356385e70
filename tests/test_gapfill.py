"""The gap-fill model beats the mean predictor on held-out rows and is reproducible."""

from __future__ import annotations

import os

from cellwise.operators.gapfill import holdout_errors
from cellwise.plans import weather_queries as wq


def test_holdout_error_well_below_mean_predictor(spark, small_dir):
    tables_dir = os.path.join(os.path.dirname(small_dir), "sf0.01")
    model_mae, mean_mae = holdout_errors(wq.tables.weather(spark, tables_dir), seed=11)
    assert model_mae <= 0.6 * mean_mae, (model_mae, mean_mae)


def test_predictions_cover_every_gap_and_repeat(spark, odd_dir):
    a = wq.temperature_gap_fill_model(spark, odd_dir)
    b = wq.temperature_gap_fill_model(spark, odd_dir)
    w = wq.tables.weather(spark, odd_dir)
    from pyspark.sql import functions as F
    gaps = w.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
                   & (F.col("avg_tmpr_c").isNull() | F.isnan("avg_tmpr_c"))).count()
    assert a.count() == gaps and a.where(F.col("pred_c").isNull()).count() == 0
    assert a.exceptAll(b).count() == 0
