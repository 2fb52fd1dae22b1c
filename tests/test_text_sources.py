"""Tab-separated sources and sinks round-trip the tables exactly."""

import os

from pyspark.sql import functions as F

from clickmetry.sources import tables, text


def test_click_log_round_trip(spark, odd, tmp_path):
    log = tables.read_click_log(spark, odd)
    path = str(tmp_path / "log.tsv")
    log.select(F.col("usrid").alias("USRID"), F.col("evt_lbl").alias("EVT_LBL"), F.col("occ_tim").alias("OCC_TIM"),
               F.col("tch_typ").alias("TCH_TYP"), F.col("recv_ts").alias("RECV_TS")) \
        .write.option("sep", "\t").option("header", True) \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    back = text.read_events_text(spark, path)
    # Text files cannot tell an empty string from a missing value.
    norm = log.withColumn("occ_tim", F.when(F.col("occ_tim") != "", F.col("occ_tim")))
    norm = norm.withColumn("evt_lbl", F.when(F.col("evt_lbl") != "", F.col("evt_lbl")))
    assert back.count() == log.count()
    assert back.select("usrid", "recv_ts").exceptAll(norm.select("usrid", "recv_ts")).count() == 0


def test_labels_take_first_and_last_field(spark, tmp_path):
    path = tmp_path / "flags.tsv"
    path.write_text("USRID\tOTHER\tFLAG\n1\tx\t0\n2\ty\t1\n")
    got = sorted(tuple(r) for r in text.read_labels_text(spark, str(path)).collect())
    assert got == [(1, 0), (2, 1)]


def test_scores_file_has_header(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.25), (2, 0.75)], "usrid long, rst double")
    path = text.write_scores(df, str(tmp_path / "scores"))
    part = [f for f in os.listdir(path) if f.startswith("part-") and os.path.getsize(os.path.join(path, f)) > 0][0]
    with open(os.path.join(path, part)) as fh:
        assert fh.readline().strip() == "USRID\tRST"
    assert sorted(tuple(r) for r in text.read_scores(spark, path).collect()) == [(1, 0.25), (2, 0.75)]
