"""Alerts on killed drivers whose airbag did not deploy, as persons and units arrive.

Two streams are joined: killed drivers, of whom there are few, and units.  A unit
may follow its driver, or the other way round, after any time, so the join keeps
both sides in its state without a time limit.  It holds only the columns that an
alert shows, and lies on disk, as units may outgrow the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import predicates as P
from crashlens.streaming.store import epoch_writer, every_row, start_with_state_on_disk

PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
VEHICLE = ["VIN", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_MOD_YEAR"]
ALERT_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, VIN string, VEH_MAKE_ID string, VEH_MOD_ID string, VEH_MOD_YEAR int"
)


def start_airbag_alerts(person: DataFrame, units: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store one alert for every driver killed with the airbag not deployed, once their own unit has arrived too.

    Repeated rows and restarts give no second alert: alerts already given are
    part of the state, and a repeated micro-batch replaces its earlier output.
    """
    drivers = person.filter(P.is_killed_driver_without_airbag()).select(*PERSON_KEY)
    alerts = drivers.join(units.select("CRASH_ID", "UNIT_NBR", *VEHICLE), ["CRASH_ID", "UNIT_NBR"]).dropDuplicates(PERSON_KEY)
    writer = alerts.select(*PERSON_KEY, *VEHICLE).writeStream.foreachBatch(epoch_writer(store)).option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(writer.trigger(availableNow=True) if available_now else writer, units.sparkSession)


def airbag_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts given so far."""
    return every_row(spark, store, ALERT_SCHEMA)


AIRBAG_ALERTS_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, VIN, VEH_MAKE_ID, VEH_MOD_ID, VEH_MOD_YEAR
FROM person JOIN units USING (CRASH_ID, UNIT_NBR)
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
"""
