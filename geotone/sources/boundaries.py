"""Country boundaries from GeoJSON geometry text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS_TYPE = "array<array<array<array<double>>>>"


def valid_country_code(code: Column) -> Column:
    """Exactly two capital letters A-Z; NULL is not valid."""
    return F.coalesce(code.rlike("^[A-Z]{2}$") & (F.length(code) == 2), F.lit(False))


def geometry_parts(geometry: Column) -> Column:
    """GeoJSON ``Polygon``/``MultiPolygon`` text as parts -> rings -> [lon, lat].

    A Polygon becomes a single part; other geometry types give NULL.
    """
    g = F.from_json(geometry, "type string, coordinates string")
    coords = g.getField("coordinates")
    return (F.when(g.getField("type") == "MultiPolygon", F.from_json(coords, PARTS_TYPE))
            .when(g.getField("type") == "Polygon",
                  F.array(F.from_json(coords, "array<array<array<double>>>"))))


def parse_shapes(shapes: DataFrame) -> DataFrame:
    """All shapes with parsed parts and a ``valid`` code flag.

    Columns: ``shape_id, country_code, country_name, valid, parts``. ``parts`` is
    NULL where the geometry can't be read; such a shape contains no point.
    """
    return (shapes.select(
        "shape_id",
        F.col("iso").alias("country_code"),
        F.col("country").alias("country_name"),
        valid_country_code(F.col("iso")).alias("valid"),
        geometry_parts(F.col("geometry")).alias("parts")))


def filter_country_codes(boundaries: DataFrame, column: str = "country_code") -> DataFrame:
    """Boundary rows whose code is exactly two capital letters."""
    return boundaries.where(valid_country_code(F.col(column)))


def scan_boundaries(shapes: DataFrame) -> DataFrame:
    """Shapes whose code is two capital letters, with their polygon parts and rings."""
    return (parse_shapes(shapes).where("valid")
            .select("shape_id", "country_code", "country_name", "parts"))


FEATURE_SCHEMA = ("features array<struct<id: string, properties: struct<COUNTRY: string, ISO: string>, "
                  "geometry: string>>")


def read_geojson_features(spark, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection file as shape rows ``shape_id, country,
    iso, geometry`` (geometry kept as GeoJSON text), numbered in file order."""
    doc = spark.read.schema(FEATURE_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.posexplode("features").alias("i", "f")).select(
        (F.col("i") + 1).cast("long").alias("shape_id"), F.col("f.properties.COUNTRY").alias("country"),
        F.col("f.properties.ISO").alias("iso"), F.col("f.geometry").alias("geometry"))
