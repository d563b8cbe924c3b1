"""A type 2 slowly changing dimension (SCD) of sender attributes, for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.operators.cleaning import filter_valid
from paysieve.operators.joins import filter_by_matching_keys
from paysieve.operators.ordered import with_previous, with_running_totals
from paysieve.schema import COLUMNS, SENDER_ATTRIBUTES
from paysieve.sources.scratch import materialize, materialize_with_metrics
from paysieve.sources.versioned_table import ChangelogTable, VersionedTable

_SENDER = "sending_address"
_STATE_SCHEMA = ", ".join(f"{name} STRING" for name in SENDER_ATTRIBUTES)
_OBSERVATION_COLUMNS = [_SENDER, "timestamp", *SENDER_ATTRIBUTES]


def attribute_versions(transactions: DataFrame) -> DataFrame:
    """Return one row per sender and consecutive run of equal attributes, numbered from 1.

    A version is valid from its first timestamp until the next version starts. Timestamp ties
    resolve to the smallest state. Duplicates are ignored, and no task sorts all of a sender's rows.
    """
    states = transactions.groupBy(_SENDER, "timestamp").agg(
        F.min(F.struct(*SENDER_ATTRIBUTES)).alias("state")
    )
    version_starts = (
        with_previous(
            states, [_SENDER], ["timestamp"], F.col("state"), skip_repeats=True
        )
        .filter("previous IS DISTINCT FROM state")
        .select(_SENDER, "state", *alias_columns(valid_from="timestamp", runs=F.lit(1)))
    )
    # Each start row also closes the previous version, so a window partition has at most two rows.
    run_no = F.col("running_runs")
    version_window = Window.partitionBy(_SENDER, "version_no").orderBy(run_no)
    return (
        with_running_totals(version_starts, [_SENDER], ["valid_from"], ["runs"])
        .withColumn("version_no", F.explode(F.array(run_no, run_no - 1)))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .filter(F.col("version_no") == run_no)
        .select(_SENDER, "version_no", "state.*", "valid_from", "valid_to")
    )


class AttributeHistory:
    """Stores and incrementally updates ``attribute_versions`` under ``base_path``.

    A late-arriving row can split an existing version, so all sender observations are stored too.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        observation_schema = f"{_SENDER} STRING, timestamp TIMESTAMP, {_STATE_SCHEMA}"
        validity_schema = "valid_from TIMESTAMP, valid_to TIMESTAMP"
        version_schema = (
            f"{_SENDER} STRING, version_no BIGINT, {_STATE_SCHEMA}, {validity_schema}"
        )
        self._sightings = VersionedTable(
            spark, f"{base_path}/sightings", observation_schema
        )
        self._versions = ChangelogTable(spark, f"{base_path}/history", version_schema)

    def create(self, clean_df: DataFrame) -> None:
        """Initialize the history from ``clean_df``, replacing any existing data."""
        observations = self._sightings
        versions = self._versions
        committed = observations.commit(
            observations.latest() + 1,
            clean_df.select(_OBSERVATION_COLUMNS).distinct(),
            observations.parts(),
        )
        initial_df = attribute_versions(committed.rows).withColumn(
            "sign", F.lit(1).cast("long")
        )
        versions.commit(versions.latest() + 1, initial_df, versions.parts())

    def update(self, feed: DataFrame) -> None:
        """Recompute each sender from its earliest feed row and write the changed versions.

        History before that row is unaffected, so the stored version starts substitute for all
        older observations. Observations are committed last, so a feed is treated as new until its
        versions are committed.
        """
        incoming_df = filter_valid(feed.select(COLUMNS)).select(_OBSERVATION_COLUMNS)
        senders = materialize(
            incoming_df.groupBy(_SENDER).agg(F.min("timestamp").alias("since"))
        )
        existing_df = self._sightings_since(senders).withColumn("is_new", F.lit(False))
        combined_df = incoming_df.withColumn("is_new", F.lit(True)).union(existing_df)
        recent_df, metrics = materialize_with_metrics(
            combined_df.groupBy(_OBSERVATION_COLUMNS).agg(
                F.every("is_new").alias("is_new")
            ),
            new=F.count_if("is_new"),
        )
        if metrics["new"]:
            version = self._versions.latest()
            before_df = self._versions.concerned_by(senders, [_SENDER], version)
            version_starts = before_df.withColumnRenamed(
                "valid_from", "timestamp"
            ).select(_OBSERVATION_COLUMNS)
            after_df = attribute_versions(
                version_starts.union(recent_df.select(_OBSERVATION_COLUMNS))
            )
            self._versions.change(version + 1, before_df, after_df)
            self._sightings.commit(
                self._sightings.latest() + 1, recent_df.filter("is_new")
            )

    def read(self) -> DataFrame:
        """Return all attribute versions for all senders."""
        return self._versions.current()

    def _sightings_since(self, senders: DataFrame) -> DataFrame:
        """Return the stored observations at or after each sender's ``since`` timestamp."""
        existing_df = filter_by_matching_keys(
            self._sightings.read(), senders, [_SENDER]
        )
        # A shuffle hash join streams a high-volume sender's observations instead of sorting them.
        joined_df = existing_df.join(senders.hint("shuffle_hash"), _SENDER)
        return joined_df.filter("timestamp >= since").select(_OBSERVATION_COLUMNS)
