"""Plants and sites named in the titles of saving projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.containment import join_contained


def project_places(projects: DataFrame, mapping: DataFrame) -> DataFrame:
    """(project_id, kind, name, widest, own) for every plant and site that a project's title names.

    ``widest`` marks names that no longer name found in the title contains.
    ``own`` marks the plant that the project is filed under and its sites.
    """
    places = mapping.select(F.explode(F.array(
        F.struct(F.lit("plant").alias("kind"), F.col("plant_name").alias("name")),
        F.struct(F.lit("site").alias("kind"), F.col("site").alias("name")))).alias("place")).select("place.*").distinct()
    titles = projects.select("project_id", "plant", "title")
    found = join_contained(titles, places, "title")
    together = F.collect_set("name").over(Window.partitionBy("project_id", "title"))
    longer = F.exists("_together", lambda other: (F.length(other) > F.length("name")) & F.contains(other, F.col("name")))
    own = (mapping.select(F.col("plant_name").alias("plant"), F.lit("site").alias("kind"), F.col("site").alias("name"))
           .unionByName(mapping.select(F.col("plant_name").alias("plant"), F.lit("plant").alias("kind"),
                                       F.col("plant_name").alias("name"))).distinct().withColumn("_own", F.lit(True)))
    marked = found.withColumn("_together", together).withColumn("widest", ~longer).join(places, "name")
    is_own = F.coalesce("_own", F.lit(False)) | ((F.col("kind") == "plant") & (F.col("name") == F.col("plant")))
    return (marked.join(own, ["plant", "kind", "name"], "left")
            .select("project_id", "kind", "name", "widest", F.coalesce(is_own, F.lit(False)).alias("own")))


# The same by comparing every title with every name.
PROJECT_PLACES_SQL = """
WITH places AS (SELECT 'plant' AS kind, plant_name AS name FROM plant_mapping UNION SELECT 'site', site FROM plant_mapping),
found AS (SELECT DISTINCT project_id, plant, title, kind, name FROM saving_projects JOIN places ON contains(title, name))
SELECT project_id, kind, name,
       NOT EXISTS (SELECT 1 FROM places o WHERE contains(f.title, o.name) AND length(o.name) > length(f.name)
                   AND contains(o.name, f.name)) AS widest,
       CASE kind WHEN 'plant' THEN name = plant
            ELSE EXISTS (SELECT 1 FROM plant_mapping m WHERE m.plant_name = f.plant AND m.site = f.name) END AS own
FROM found f
"""
