from pyspark.sql import functions as F

from terracell.plans import features


def test_risk_model_scores_every_cell_month_with_cell_split(spark, data_root):
    out = features.cell_risk_model(spark, f"{data_root}/sf0.01").cache()
    n = out.count()
    assert n == out.select("grid_id", "month").distinct().count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert out.groupBy("grid_id").agg(F.count_distinct("split").alias("s")).where("s > 1").count() == 0
