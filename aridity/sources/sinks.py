"""Sinks: JSON payload documents for the dashboard and typed index tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridity.operators.timeaxis import ZERO_OUTLOOK_LEAD

DISASTER_TYPE = "drought"
_KEEP_NULLS = {"ignoreNullFields": "false"}


def lead_label(lead: Column) -> Column:
    """Lead months as the ``N-month`` label of the payloads."""
    return F.concat(lead.cast("string"), F.lit("-month"))


def _records(code: str, amount: str) -> Column:
    """Sorted list of {placeCode, amount} collected per group.

    A group is one country, level and indicator: bounded by the country's zones."""
    return F.array_sort(F.collect_list(F.struct(F.col(code).alias("placeCode"),
                                                F.col(amount).alias("amount"))))


def exposure_payload(outlook: DataFrame) -> DataFrame:
    """One exposure document per issue, country, lead and indicator (seasons merged,
    the larger amount kept when a zone repeats)."""
    per_zone = outlook.groupBy("issue", "country", "lead", "indicator", "place_code").agg(
        F.max("amount").alias("amount"))
    docs = per_zone.groupBy("issue", "country", "lead", "indicator").agg(
        _records("place_code", "amount").alias("records"))
    base = [F.col("country").alias("countryCodeISO3"),
            F.col("records").alias("exposurePlaceCodes"),
            F.lit(2).alias("adminLevel"), lead_label(F.col("lead")).alias("leadTime"),
            F.col("indicator").alias("dynamicIndicator"),
            F.lit(DISASTER_TYPE).alias("disasterType"),
            F.date_format("issue", "yyyy-MM-dd").alias("date")]
    near = F.to_json(F.struct(*base))
    far = F.to_json(F.struct(*base, F.lit(None).cast("string").alias("eventName")), _KEEP_NULLS)
    payload = F.when(F.col("lead") >= ZERO_OUTLOOK_LEAD, far).otherwise(near)
    return docs.select("issue", "country", "lead", "indicator", payload.alias("payload"))


def lead_time_payload(outlook: DataFrame) -> DataFrame:
    """Per issue and country, the planned leads with whether any zone triggers."""
    alerts = outlook.filter(F.col("indicator") == "alert_threshold")
    per_lead = alerts.groupBy("issue", "country", "lead").agg(
        F.bool_or(F.col("amount") == 1).alias("triggered"))
    docs = per_lead.groupBy("issue", "country").agg(F.array_sort(F.collect_list(
        F.struct("lead", "triggered"))).alias("leads"))
    items = F.transform("leads", lambda e: F.struct(lead_label(e["lead"]).alias("leadTime"),
                                                    e["triggered"].alias("triggered")))
    return docs.select("issue", "country", F.to_json(items).alias("payload"))


def indicator_payload(indicators: DataFrame) -> DataFrame:
    """One document per country, admin level and indicator without a lead time.

    Input columns: country, admin_level, indicator, place_code, amount.
    """
    docs = indicators.groupBy("country", "admin_level", "indicator").agg(
        _records("place_code", "amount").alias("records"))
    payload = F.to_json(F.struct(F.col("country").alias("countryCodeISO3"),
                                 F.col("admin_level").alias("adminLevel"),
                                 F.col("indicator").alias("indicator"),
                                 F.col("records").alias("dataPlaceCode")))
    return docs.select("country", "admin_level", "indicator", payload.alias("payload"))


def write_payloads(docs: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write payload documents, one folder per partition value."""
    docs.write.mode("overwrite").partitionBy(*partition_by).json(path)


# --------------------------------------------------------------------------- indices

INDEX_BOUND = 3.09


def index_rows(values: DataFrame, variable: str, value: str,
               valid_min: float = -INDEX_BOUND, valid_max: float = INDEX_BOUND) -> DataFrame:
    """Rows as written: single precision value with the variable name and valid range."""
    return values.select("cell_id", "month", F.lit(variable).alias("variable"),
                         F.col(value).cast(T.FloatType()).alias("value"),
                         F.lit(valid_min).alias("valid_min"), F.lit(valid_max).alias("valid_max"))


def index_sink(rows: DataFrame, path: str, long_name: str, mode: str = "overwrite") -> None:
    """Write index rows partitioned by variable, with the long name and valid range
    stored as column metadata in the Parquet schema."""
    meta = {"long_name": long_name, "valid_min": -INDEX_BOUND, "valid_max": INDEX_BOUND}
    out = rows.withColumn("value", F.col("value").alias("value", metadata=meta))
    out.write.mode(mode).partitionBy("variable").parquet(path)


def zone_table_csv(df: DataFrame, path: str) -> None:
    """Zone tables are also delivered as CSV with a header."""
    df.write.mode("overwrite").option("header", "true").csv(path)
