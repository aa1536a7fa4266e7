"""Weekly charts of the most watched movies, kept current as views arrive.

Each batch stores who watched what in which week, in a folder named after the batch id, and
then draws up the charts of the weeks it touched anew, past ones included. A replayed batch
overwrites its own folders with the same rows, so no view counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.common import broadcast_if_small
from marquee.streaming.dedup import views_stream

VIEWERS = "movie_id long, user_id long, batch_id long, week_start date"
CHARTS = "week_start date, position int, movie_id long, viewers long, batch_id long"


def weekly_charts(viewers: DataFrame, movies: DataFrame, most: int) -> DataFrame:
    """The ``most`` movies of each week by different viewers; ties go to the lower id."""
    best = Window.partitionBy("week_start").orderBy(F.desc("viewers"), "movie_id")
    return (
        viewers.select("week_start", "movie_id", "user_id").distinct()
        .groupBy("week_start", "movie_id").agg(F.count(F.lit(1)).alias("viewers"))
        .join(broadcast_if_small(movies.select("movie_id")), "movie_id", "left_semi")
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= most)
        .select("week_start", "position", "movie_id", "viewers")
    )


def run_charts_stream(
    spark: SparkSession, source: str, movies: DataFrame, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, most: int = 10,
):
    """Start (or resume from ``checkpoint_dir``) the stream over the views present."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        week = F.to_date(F.date_trunc("week", "start_time"))
        own = f"{out_dir}/viewers/batch_id={batch_id}"
        seen = batch.select("movie_id", "user_id", week.alias("week_start")).distinct()
        seen.write.mode("overwrite").partitionBy("week_start").parquet(own)
        viewers = spark.read.schema(VIEWERS).parquet(f"{out_dir}/viewers").where(F.col("batch_id") <= batch_id)
        weeks = [r["week_start"] for r in viewers.where(F.col("batch_id") == batch_id).select("week_start").distinct().collect()]
        charts = weekly_charts(viewers.where(F.col("week_start").isin(weeks)), movies, most)
        charts.write.mode("overwrite").parquet(f"{out_dir}/charts/batch_id={batch_id}")

    return (
        views_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def current_charts(spark: SparkSession, out_dir: str, movies: DataFrame) -> DataFrame:
    """The newest chart of every week, with each movie's position in the week before."""
    stored = spark.read.schema(CHARTS).parquet(f"{out_dir}/charts")
    newest = stored.groupBy("week_start").agg(F.max("batch_id").alias("batch_id"))
    charts = stored.join(newest, ["week_start", "batch_id"]).drop("batch_id")
    before = charts.select(F.date_add("week_start", 7).alias("week_start"), "movie_id", F.col("position").alias("previous_position"))
    return (
        charts.join(before, ["week_start", "movie_id"], "left")
        .join(movies.select("movie_id", "title"), "movie_id")
        .select("week_start", "position", "movie_id", "title", "viewers", "previous_position")
    )
