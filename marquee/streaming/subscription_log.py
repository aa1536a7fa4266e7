"""Audit log of tier changes built from change requests read as a stream.

Between batches, the stream keeps for every user the changes applied so far, and with them the
tier the user has now. A batch therefore reads only its own requests and the state of the users
it names. It appends the log rows of its changes under its batch id. A request that comes late
also alters what the next change of the user replaced, so the row of that one is written again;
of the rows of a change, that of the last batch counts. A replayed batch overwrites its own rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.schema import SCHEMAS, TIERS
from marquee.tables import stream_reader

CHANGES, LOG = SCHEMAS["subscription_changes"], SCHEMAS["subscription_log"]
STATE = "stored string, change_id array<long>, tier array<string>, changed_at array<long>, changed_by array<string>"
ROWS = "change_id long, user_id long, old_subscription string, new_subscription string, changed_at long, changed_by string"


def changes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_reader(spark, path, CHANGES, max_files_per_trigger)


def log_user_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one user's new requests to the changes known so far. Returns every change whose old
    tier is new or has become another; the state has the user's first tier and all changes."""
    rows = sorted(row for batch in batches for row in batch.itertuples(index=False, name=None))
    first, *known = state.get if state.exists else (rows[0][-1], [], [], [], [])
    changes = list(zip(*known))
    touched = set()
    for change in (row[1:-1] for row in rows):
        at = bisect_left(changes, change[0], key=lambda c: c[0])
        if at == len(changes) or changes[at][0] != change[0]:
            changes.insert(at, change)
            touched |= {change[0], *(c[0] for c in changes[at + 1 : at + 2])}
    state.update((first, *(list(column) for column in zip(*changes))))
    old = [first, *(c[1] for c in changes)]
    yield pd.DataFrame(
        [(c[0], key[0], before, *c[1:]) for c, before in zip(changes, old) if c[0] in touched],
        columns=[c.split()[0] for c in ROWS.split(", ")],
    )


def run_subscription_log_stream(
    spark: SparkSession, source: str, users: DataFrame, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume from ``checkpoint_dir``) the tier-log stream over change files."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/log/batch_id={batch_id}")

    requests = changes_stream(spark, source, max_files_per_trigger).where(F.col("new_subscription").isin(*TIERS))
    # Times travel as whole microseconds, which no conversion on the way can change.
    micros = F.expr("unix_micros(CAST(requested_at AS timestamp))")
    query = (
        requests.join(users.select("user_id", F.col("subscription_type").alias("stored")), "user_id")
        .select("user_id", "change_id", "new_subscription", micros.alias("changed_at"), "changed_by", "stored")
        .groupBy("user_id")
        .applyInPandasWithState(log_user_changes, ROWS, STATE, "append", GroupStateTimeout.NoTimeout)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log as of the last completed batch: changes whose tier differs from the one before."""
    rows = spark.read.parquet(f"{out_dir}/log")
    last = rows.groupBy("change_id").agg(F.max("batch_id").alias("batch_id"))
    at = F.expr("CAST(timestamp_micros(changed_at) AS timestamp_ntz)")
    return (
        rows.join(last, ["change_id", "batch_id"])
        .where("old_subscription <> new_subscription")
        .withColumn("changed_at", at)
        .select(*LOG.fieldNames())
    )
