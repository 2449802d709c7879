"""Jobs over what the cleanse job has set aside, and over its later replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.sources.tables import read_table

QUARANTINE_BACKLOG_SQL = """
WITH items AS (
  SELECT topic, partition, "offset", pos, min(quarantined_at) AS since, flatten(list(codes)) AS codes
  FROM quarantined_items GROUP BY ALL),
named AS (SELECT DISTINCT topic, partition, "offset", pos, since, unnest(codes) AS code FROM items),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM recleansed_readings r
    WHERE r.topic = named.topic AND r.partition = named.partition AND r."offset" = named."offset"
      AND (named.pos IS NULL OR r.pos = named.pos)) AS replayed
  FROM named WHERE code IS NOT NULL)
SELECT code, count(*) FILTER (WHERE NOT replayed AND pos IS NOT NULL) AS readings,
  count(*) FILTER (WHERE NOT replayed AND pos IS NULL) AS messages,
  min(since) FILTER (WHERE NOT replayed) AS oldest
FROM judged GROUP BY code
"""


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per code, the readings and messages set aside that no later run has replayed.

    An item counts once, however often it was set aside, and under each of its
    codes.  A whole message is replayed once any of its readings is there.  Codes
    without a backlog stay, with zeros.
    """
    place = ["topic", "partition", "offset"]
    items = (read_table(spark, folder, "quarantined_items").groupBy(*place, "pos")
             .agg(F.min("quarantined_at").alias("since"), F.flatten(F.collect_set("codes")).alias("codes")))
    # Each replayed reading also stands, without a position, for its message.
    replayed = (read_table(spark, folder, "recleansed_readings")
                .select(*place, F.explode(F.array("pos", F.lit(None))).alias("pos")).distinct())
    same = [items[name] == replayed[name] for name in place] + [items["pos"].eqNullSafe(replayed["pos"])]
    waiting = replayed["topic"].isNull()
    return (items.join(replayed, same, "left")
            .select(items["pos"], "since", waiting.alias("waiting"), F.explode(F.array_distinct("codes")).alias("code"))
            .where("code IS NOT NULL").groupBy("code")
            .agg(F.count_if(F.expr("waiting AND pos IS NOT NULL")).alias("readings"),
                 F.count_if(F.expr("waiting AND pos IS NULL")).alias("messages"),
                 F.min(F.expr("CASE WHEN waiting THEN since END")).alias("oldest")))
