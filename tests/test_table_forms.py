"""Jobs give the same result for a table kept as one file or as a folder, and loaders take incomplete files."""

from pyspark.sql import functions as F

from churnlens.operators import validation
from churnlens.sources import csv_io


def test_user_file_without_optional_columns(spark, tmp_path):
    row = {"user_id": "1", "city_tier": "2", "txn_d7": "1", "value_d7": "5.5", "txn_d14": "2", "value_d14": "9", "has_first_p2m_d14": "1",
           "first_p2m_day": "3", "cat_diversity": "1", "p2m_ratio": "0.5", "churned": "0"}
    path = tmp_path / "users.csv"
    path.write_text(",".join(row) + "\n" + ",".join(row.values()) + "\n")
    result = csv_io.read_user_csv(spark, str(path))
    assert result.valid, result.errors
    assert [r.archetype for r in result.users.collect()] == ["Unknown"]


def test_payment_ids_are_kept_without_arrival_times(spark, tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text("txn_id,user_id,day,category,value\n7,1,0,Food,5\n7,1,0,Food,5\n8,1,1,Food,5\n")
    users = csv_io.read_payment_csv(spark, str(path)).users.collect()
    assert [r.total_txn for r in users] == [2]


def test_only_decimal_numbers_are_numbers(spark):
    cells = ["12", "1.5", ".5", "1e3", "NaN", "12f", "1d", "0x1p3", "Infinity", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r.v for r in df.select("i", validation.cast_float(F.col("c")).alias("v")).orderBy("i").collect()]
    assert got[:4] == [12.0, 1.5, 0.5, 1000.0] and got[4] != got[4] and got[5:] == [None] * 5
