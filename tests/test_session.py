"""Working tables of a job: packed tightly, and removed by the object that wrote them."""

import glob
import os

import pyarrow.parquet as pq

from clientlens.session import Scratch


def test_working_tables_are_packed_and_removed(spark):
    scratch = Scratch(spark, "test")
    assert scratch.write(spark.range(100), "numbers").count() == 100
    folder = f"{scratch.root.removeprefix('file:')}/numbers"
    files = glob.glob(f"{folder}/*.parquet")
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
    scratch.remove("numbers")
    assert not os.path.exists(folder)
