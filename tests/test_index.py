"""Index building and maintenance jobs against SQL, brute force and each other."""

from __future__ import annotations

import pytest


def test_backfill_stops_when_a_page_does_not_advance(spark, tmp_path):
    from seekframe.operators import backfill as bf
    from seekframe.sources.cursors import CursorLog

    src = spark.createDataFrame([(i,) for i in range(1, 11)], "id long")
    log = CursorLog(spark, str(tmp_path / "cur"))
    log.save("t", 5)
    table_root = str(tmp_path / "tbl")
    # A committed page left behind for cursor 5 that claims to end at 4.
    spark.createDataFrame([(4,)], "id long").write.parquet(f"{table_root}/after=5/attempt=4-stale")
    with pytest.raises(bf.CursorDidNotAdvance):
        bf.run_backfill(src, "id", lambda df: df, table_root, log, "t", page_size=3)


def test_backfill_pages_in_key_order(spark, tmp_path):
    from seekframe.operators import backfill as bf
    from seekframe.sources.cursors import CursorLog

    src = spark.createDataFrame([(i,) for i in (9, 3, 7, 1, 5, 11, 2)], "id long")
    log = CursorLog(spark, str(tmp_path / "cur"))
    assert bf.run_backfill(src, "id", lambda df: df, str(tmp_path / "tbl"), log, "t", page_size=3) == 3
    assert log.current("t") == 11
    assert sorted(r.id for r in bf.read_pages(spark, str(tmp_path / "tbl")).collect()) == [1, 2, 3, 5, 7, 9, 11]
    assert sorted(n for n in __import__("os").listdir(tmp_path / "tbl")) == ["after=3", "after=9", "after=start"]


def test_backfill_reads_the_source_a_fixed_number_of_times(spark, tmp_path):
    from seekframe.operators import backfill as bf
    from seekframe.sources.cursors import CursorLog

    calls = []

    def to_rows(df):
        calls.append(1)
        return df.where("id % 10 <> 0")  # the last row of each page goes

    src = spark.range(1, 1001).repartition(7)
    log = CursorLog(spark, str(tmp_path / "cur"))
    table = str(tmp_path / "tbl")
    assert bf.run_backfill(src, "id", to_rows, table, log, "t", page_size=10, max_pages=40) == 40
    assert bf.run_backfill(src, "id", to_rows, table, log, "t", page_size=10, pages_at_once=50) == 60
    assert len(calls) == 3 and log.current("t") == 1000
    saves = [r.last_id for r in log.saves().orderBy("saved_at").collect()]
    assert saves == list(range(10, 1001, 10))
    assert sorted(r.id for r in bf.read_pages(spark, table).collect()) == [i for i in range(1, 1001) if i % 10]
    assert bf.run_backfill(src, "id", to_rows, table, log, "t", page_size=10) == 0


def test_backfill_finds_pages_whose_cursors_were_not_saved(spark, tmp_path):
    from seekframe.operators import backfill as bf
    from seekframe.sources.cursors import CursorLog

    src, table = spark.range(1, 21), str(tmp_path / "tbl")
    bf.run_backfill(src, "id", lambda df: df, table, CursorLog(spark, str(tmp_path / "lost")), "t", page_size=3, max_pages=4)
    log = CursorLog(spark, str(tmp_path / "cur"))
    (tmp_path / "tbl" / "after=12" / "attempt=15-broken").mkdir(parents=True)
    assert bf.run_backfill(src, "id", lambda df: df, table, log, "t", page_size=3) == 3
    assert sorted(r.id for r in bf.read_pages(spark, table).collect()) == list(range(1, 21))
