"""The backlog of set-aside items, and hours that depart from their past, against SQL."""

from datetime import datetime

import pytest

from assayer.plans import quarantine
from tests.conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_backlog_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(quarantine.quarantine_backlog(spark, folder), duck(folder), quarantine.QUARANTINE_BACKLOG_SQL)


def test_backlog_by_hand(spark, tmp_path):
    """Made-up items: a reading set aside twice, one replayed, and a replayed and a waiting message."""
    first, second = datetime(2024, 3, 4, 1), datetime(2024, 3, 4, 2)
    spark.createDataFrame(
        [("t", 0, 1, 0, ["id:int"], second), ("t", 0, 1, 0, ["type:length", None], first),
         ("t", 0, 2, 0, ["id:int"], first), ("t", 0, 3, None, ["message:ragged"], first),
         ("t", 0, 4, None, ["message:malformed"], second), ("t", 0, 5, 0, [], first)],
        "topic string, partition long, offset long, pos long, codes array<string>, quarantined_at timestamp",
    ).write.parquet(str(tmp_path / "quarantined_items.parquet"))
    spark.createDataFrame([("t", 0, 2, 0), ("t", 0, 1, 1), ("t", 0, 3, 7), ("t", 0, 3, 7), ("u", 0, 4, 0)],
                          "topic string, partition long, offset long, pos long",
                          ).write.parquet(str(tmp_path / "recleansed_readings.parquet"))
    assert sorted(spark_rows(quarantine.quarantine_backlog(spark, str(tmp_path)))) == [
        ("id:int", 1, 0, first), ("message:malformed", 0, 1, second),
        ("message:ragged", 0, 0, None), ("type:length", 1, 0, first)]
