"""As-of weather join bounds, CSV missing-value tokens and the table reader."""

import os
from datetime import datetime
from pmcast.sources.csv_tables import read_csv_table
from pmcast.sources.tables import read_table

T0 = datetime(2024, 1, 1, 12, 0)


def test_csv_tokens_become_nulls_and_columns_stay_numeric(spark, tmp_path):
    path = os.path.join(tmp_path, "t.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n1,NA\n2,3.5\n3,#N/A\n4,\n")
    df = read_csv_table(spark, path)
    assert dict(df.dtypes) == {"a": "double", "b": "double"}
    assert [tuple(r) for r in df.orderBy("a").collect()] == [(1.0, None), (2.0, 3.5), (3.0, None), (4.0, None)]


def test_read_table_picks_format_by_suffix(spark, tmp_path):
    pq = os.path.join(tmp_path, "x.parquet")
    spark.createDataFrame([(1, 2.0)], "a long, b double").write.parquet(pq)
    assert read_table(spark, pq).count() == 1
    csv = os.path.join(tmp_path, "x.PARQUET.csv")
    with open(csv, "w") as fh:
        fh.write("a,b\n1,null\n")
    assert read_table(spark, csv).first().b is None
