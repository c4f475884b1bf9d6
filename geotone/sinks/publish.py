"""Published outputs: attribute records, table replacement and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from geotone.functions.numbering import number_rows
from geotone.functions.times import day_epoch_millis

PUBLISH_CHUNK = 200


def attribute_record(fields: Sequence[Column]) -> Column:
    """JSON text ``{"attributes": {...}}`` keeping NULL values as JSON null."""
    return F.to_json(F.struct(F.struct(*fields).alias("attributes")), {"ignoreNullFields": "false"})


def export_daily_summary(summary: DataFrame, chunk_size: int = PUBLISH_CHUNK) -> DataFrame:
    """Summary rows as records ordered by date then country, in chunks."""
    numbered = number_rows(summary, [F.col("summary_date"), F.col("country_code")])
    record = attribute_record([
        F.col("country_code"), F.col("summary_type"),
        day_epoch_millis(F.col("summary_date")).alias("summary_date"),
        F.col("avg_tone"), F.col("event_count"), F.col("avg_goldstein")])
    return numbered.select("seq", F.ceil(F.col("seq") / F.lit(chunk_size)).cast("int").alias("chunk_no"),
                           record.alias("record"))


def export_top_articles(ranked: DataFrame) -> DataFrame:
    """Top-article rows (published names) as records ordered by country then rank."""
    numbered = number_rows(ranked, [F.col("country_code"), F.col("rank")])
    record = attribute_record([F.col(c) for c in (
        "country_code", "sourceurl", "numarticles", "numsources", "eventrootcode", "is_reputable")])
    return numbered.select("seq", record.alias("record"))


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row count collected while it is written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def committed_rows(offered: DataFrame, read_back: DataFrame) -> int:
    """Rows read back from a target that equal offered rows (as multisets)."""
    cols = offered.columns
    return offered.select(*cols).intersectAll(read_back.select(*cols)).count()
