"""The cleaning stream across a restart: no line lost, none written twice."""

from pyspark.sql import functions as F

from tests.conftest import rows_of
from yardline.plans.clean import complete_rows, parse_raw_plays
from yardline.sources.csv import write_csv
from yardline.sources.tables import read_table
from yardline.streaming.clean_stream import start_clean_stream
from yardline.workspace import new_folder


def test_clean_stream_resumes_from_its_checkpoint(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_plays")
    landing, sink, ckpt = new_folder(spark, "t-land"), new_folder(spark, "t-sink"), new_folder(spark, "t-ckpt")
    waves = [raw.where(F.col("line_no") % 2 == 0), raw.where(F.col("line_no") % 2 == 1)]
    for i, wave in enumerate(waves):
        write_csv(wave.coalesce(1), f"{landing}/arrival-{i}")
        start_clean_stream(spark, f"{landing}/*", sink, ckpt, available_now=True).awaitTermination()
        # Running again with nothing new must add nothing.
        start_clean_stream(spark, f"{landing}/*", sink, ckpt, available_now=True).awaitTermination()
    got = spark.read.parquet(sink)
    assert rows_of(got) == rows_of(complete_rows(parse_raw_plays(raw)))
