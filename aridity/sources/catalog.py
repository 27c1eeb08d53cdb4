"""Catalogues of deliveries: forecast files and links in stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.sources.cpt import MIN_FILE_BYTES, name_parts


def file_catalog(files: DataFrame) -> DataFrame:
    """One row per delivered copy: season, issue and region from the name, size flags."""
    parts = name_parts(F.col("file_name"))
    latest = F.col("received_at") == F.max("received_at").over(Window.partitionBy("file_name"))
    return files.select(
        "file_name", "received_at", parts["season"].alias("season"),
        parts["issue"].alias("issue"), parts["region"].alias("region"), "size_bytes",
        (F.col("size_bytes") < MIN_FILE_BYTES).alias("empty"), latest.alias("latest"))


def latest_issue(catalog: DataFrame, first_as_of: str, last_as_of: str) -> DataFrame:
    """For each region and monthly as-of date, the newest non-empty issue on or before it.

    An as-of join written as a range expansion: each issue owns the as-of months from
    its own date up to the day before the region's next issue, so no calendar product
    is built and a region's work grows only with its issues.
    """
    usable = catalog.filter(~F.col("empty") & F.col("issue").isNotNull()
                            & F.col("region").isNotNull())
    per_issue = usable.groupBy("region", "issue").agg(
        F.max_by("file_name", "received_at").alias("file_name"))
    w = Window.partitionBy("region").orderBy("issue")
    lo, hi = F.lit(first_as_of).cast("date"), F.lit(last_as_of).cast("date")
    month0 = F.trunc("issue", "month")
    own_start = F.when(F.col("issue") == month0, month0).otherwise(F.add_months(month0, 1))
    spans = per_issue.withColumn("_next", F.lead("issue").over(w)).select(
        "region", "issue", "file_name",
        F.greatest(own_start, lo).alias("_s"),
        F.least(F.coalesce(F.date_sub("_next", 1), hi), hi).alias("_e"))
    spans = spans.filter(F.col("_s") <= F.col("_e"))
    out = spans.select("region", "issue", "file_name", F.explode(
        F.sequence("_s", "_e", F.expr("interval 1 month"))).alias("as_of"))
    return out.select("region", "as_of", "issue", "file_name",
                      F.datediff("as_of", "issue").alias("age_days"))


# An attribute called exactly href, in any case, with a quoted value.
_HREF = r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def link_catalog(pages: DataFrame, pattern: str = r"https?://") -> DataFrame:
    """Distinct first matching link per page, with the smallest page that has it first."""
    found = [F.regexp_extract_all(F.col("html"), F.lit(_HREF), F.lit(group)) for group in (1, 2)]
    links = F.zip_with(*found, lambda double, single: F.concat(double, single))  # one of them is empty
    first = F.get(F.filter(links, lambda link: link.rlike(pattern)), F.lit(0))
    return (pages.select("page_id", first.alias("link")).filter("link is not null")
            .groupBy("link").agg(F.min("page_id").alias("first_page")))
