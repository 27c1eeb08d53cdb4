"""Food-security and bulletin indicators: IPC phases per zone, hotspot scores, bulletin
statuses.

IPC polygons meet zones through the tile join of :mod:`aridity.operators.spatial`
(pairs computed once and passed in), so every per-zone result is an ordinary
``groupBy`` over those pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions.codes import score_or_default

# Codes 1–5 are IPC phases; 66, 88 and 99 mark areas that are not classified.
VALID_PHASES = (1, 5)
SECTORS = ["general", "water", "nutrition", "health"]
# Score of a sector the analysts left blank or typed as text.
MISSING_SCORE = 0.1


def valid_phase(phase: Column) -> Column:
    return F.when(phase.between(*VALID_PHASES), phase)


def ipc_outlook(pairs: DataFrame, ipc: DataFrame) -> DataFrame:
    """Worst valid ML1 and ML2 phase touching each zone per issue.

    ``pairs`` is (area_id, place_code) from :func:`spatial.zone_intersects`. Zones
    without a valid ML1 phase have no row; no valid ML2 phase gives 0.
    """
    attrs = ipc.select("area_id", "issue", "product", valid_phase(F.col("phase")).alias("phase"))
    j = pairs.join(attrs, "area_id").filter(F.col("product").isin("ML1", "ML2"))
    agg = j.groupBy("issue", "place_code").agg(
        F.max(F.when(F.col("product") == "ML1", F.col("phase"))).alias("ml1"),
        F.max(F.when(F.col("product") == "ML2", F.col("phase"))).alias("ml2"))
    return agg.filter(F.col("ml1").isNotNull()).select(
        "issue", "place_code", F.col("ml1").cast("int"),
        F.coalesce(F.col("ml2"), F.lit(0)).cast("int").alias("ml2"))


def _largest(overlaps: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with the largest ``overlap`` per key. Overlaps are sums of many pieces, so
    those that differ by rounding alone are equal."""
    best = F.max("overlap").over(Window.partitionBy(*keys))
    return (overlaps.withColumn("_best", best)
            .filter(F.col("overlap") >= F.col("_best") * (1 - OVERLAP_TOLERANCE)).drop("_best"))


def ipc_history(pairs: DataFrame, overlay: DataFrame, ipc: DataFrame) -> DataFrame:
    """Current (CS) phase per zone and issue: worst touching phase, and the phase of the
    largest overlap (higher phase on equal overlap)."""
    cs = ipc.filter(F.col("product") == "CS").select(
        "area_id", "issue", valid_phase(F.col("phase")).alias("phase")) \
        .filter(F.col("phase").isNotNull())
    worst = (pairs.join(cs, "area_id").groupBy("issue", "place_code")
             .agg(F.max("phase").alias("worst_phase")))
    largest = (_largest(overlay.select("area_id", "place_code", "overlap").join(cs, "area_id"),
                        ["issue", "place_code"])
               .groupBy("issue", "place_code").agg(F.max("phase").alias("largest_phase")))
    return worst.join(largest, ["issue", "place_code"], "left").select(
        "issue", "place_code", F.col("worst_phase").cast("int"),
        F.col("largest_phase").cast("int"))


def ipc_exposed_population(history: DataFrame, population: DataFrame,
                           zones2: DataFrame) -> DataFrame:
    """People per phase and issue, their share of the total, and the crisis share
    (phases 3–5) against 10 % and 20 %.

    The total counts every level-2 zone with population once, whatever its phase; it is
    one aggregate, attached as a scalar subquery.
    """
    pop2 = population.join(zones2.select("place_code"), "place_code", "left_semi")
    total = pop2.agg(F.sum("population")).scalar()
    per = (history.filter(F.col("worst_phase").isNotNull())
           .join(pop2.select("place_code", "population"), "place_code", "left")
           .groupBy("issue", F.col("worst_phase").alias("phase"))
           .agg(F.sum(F.coalesce(F.col("population"), F.lit(0.0))).alias("population")))
    per = per.withColumn("share", F.try_divide(F.col("population"), total))
    w = Window.partitionBy("issue")
    crisis = F.sum(F.when(F.col("phase") >= 3, F.col("share")).otherwise(F.lit(0.0))).over(w)
    return per.withColumn("crisis_share", crisis).select(
        "issue", F.col("phase").cast("int"), "population", "share", "crisis_share",
        (F.col("crisis_share") >= 0.10).alias("over_10"),
        (F.col("crisis_share") >= 0.20).alias("over_20"))


def hotspot_rollup(scores: DataFrame, zones: DataFrame) -> DataFrame:
    """Sector scores as numbers (gaps as 0.1), maximum per zone at levels 2, 1 and 0.

    One grouping-sets aggregate computes all three levels in a single shuffle.
    """
    long = scores.select("place_code", F.inline(F.array(*[
        F.struct(F.lit(s).alias("sector"),
                 score_or_default(F.col(s), MISSING_SCORE).alias("score")) for s in SECTORS])))
    l2 = zones.filter(F.col("admin_level") == 2).select(
        "place_code", F.col("parent_code").alias("adm1"), "country")
    l1 = zones.filter(F.col("admin_level") == 1).select(
        F.col("place_code").alias("adm1"), F.col("parent_code").alias("adm0"))
    j = long.join(l2, "place_code").join(l1, "adm1", "left")
    agg = j.groupingSets(
        [["country", "sector", "adm1", "place_code"], ["country", "sector", "adm1"],
         ["country", "sector"]],
        "country", "sector", "adm1", "place_code",
    ).agg(F.max("score").alias("score"), (F.grouping("adm1") * 2 + F.grouping("place_code")).alias("_g"),
          F.max("adm0").alias("adm0"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    code = (F.when(F.col("_g") == 0, F.col("place_code")).when(F.col("_g") == 1, F.col("adm1"))
            .otherwise(F.col("adm0")))
    return agg.select(level.alias("admin_level"), code.alias("place_code"), "sector", "score",
                      "country").filter(F.col("place_code").isNotNull())


# --------------------------------------------------------------------------- bulletins

# Status labels of the vegetation-condition table and their codes.
VEGETATION_CODES = {
    "Extreme": 1, "Severe": 2, "Severe vegetation": 2, "Moderate": 3,
    "Moderate vegetation": 3, "Normal": 4, "normal": 4, "Normal vegetation": 4,
    "Above normal": 5, "Above": 5,
}
# Livestock body-condition columns and their codes.
LIVESTOCK_CODES = {"Poor": 1, "Fair": 2, "Good": 3}
# Drought phases of the status table and their codes.
DROUGHT_STATUS_CODES = {"Normal": 1, "Alert": 2, "Alarm": 3, "Emergency": 4, "Recovery": 5}
# Relative difference up to which two overlap areas count as equal.
OVERLAP_TOLERANCE = 1e-9
# County names this short are abbreviations or noise.
MIN_NAME_LENGTH = 4


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[key]


def bulletin_status(cells: DataFrame) -> DataFrame:
    """County statuses from bulletin table cells: vegetation, livestock and drought phase.

    A table's kind comes from its header row; status labels are filled downward within
    the table; county lists are split and trimmed. Work is per table, so a document's
    tables spread over tasks.
    """
    table = ["doc_id", "table_no"]
    c = cells.dropDuplicates(["doc_id", "table_no", "row_no", "col_no"])
    heads = (c.filter(F.col("row_no") == 0).groupBy(*table)
             .agg(F.collect_set(F.trim("header")).alias("hs"),
                  F.min_by(F.trim("header"), "col_no").alias("first")))
    kind = (F.when(F.array_contains("hs", "Category") & F.array_contains("hs", "County"),
                   "vegetation")
            .when(F.array_contains("hs", "Poor") & F.array_contains("hs", "Fair")
                  & F.array_contains("hs", "Good"), "livestock")
            .when(F.col("first") == "Drought status", "drought_status"))
    kinds = heads.select(*table, kind.alias("indicator")).filter(F.col("indicator").isNotNull())
    body = c.filter(F.col("row_no") > 0).join(kinds, table)
    by_row = ["doc_id", "table_no", "row_no"]
    rows = body.groupBy(*by_row, "indicator").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "text"))).alias("cols"),
        # A header may be blank or stand over several columns, whose lists then join.
        *[F.concat_ws(",", F.collect_list(F.when(F.trim("header") == k, F.col("text")))).alias(k)
          for k in LIVESTOCK_CODES])
    fill = Window.partitionBy(*table).orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    label = F.nullif(F.trim(F.col("cols")[0]), F.lit(""))
    rows = rows.withColumn("label", F.last(label, ignorenulls=True).over(fill))
    veg = rows.filter(F.col("indicator") == "vegetation").select(
        *by_row, "indicator", _lookup(VEGETATION_CODES, F.col("label")).alias("code"),
        F.split(F.col("cols")[2], r"[,()]").alias("names"))
    status = rows.filter(F.col("indicator") == "drought_status").select(
        *by_row, "indicator", _lookup(DROUGHT_STATUS_CODES, F.col("label")).alias("code"),
        F.array(F.col("cols")[4]).alias("names"))
    stock = rows.filter(F.col("indicator") == "livestock").select(
        *by_row, "indicator", F.inline(F.array(*[
            F.struct(F.lit(v).alias("code"), F.split(F.col(k), ",").alias("names"))
            for k, v in LIVESTOCK_CODES.items()])))
    allrows = veg.unionByName(status).unionByName(stock)
    names = allrows.select("doc_id", "indicator", "code",
                           F.explode_outer("names").alias("county"))
    names = names.withColumn("county", F.trim("county"))
    return (names.filter(F.col("code").isNotNull() & F.col("county").isNotNull()
                         & (F.length("county") >= MIN_NAME_LENGTH))
            .select("doc_id", "indicator", "county", F.col("code").cast("int"))
            .distinct())


def bulletin_indicators(statuses: DataFrame, zones2: DataFrame) -> DataFrame:
    """Highest bulletin code per document, indicator and zone, matched on the zone name
    trimmed (case and accents matter)."""
    names = zones2.select("place_code", F.trim("name").alias("county"))
    return (statuses.join(names, "county")
            .groupBy("doc_id", "indicator", "place_code").agg(F.max("code").alias("code")))


# --------------------------------------------------------------------------- overlay

def dominant_zone(overlay: DataFrame, ipc: DataFrame) -> DataFrame:
    """Per zone, issue and product: the polygon(s) with the largest overlap, ties kept."""
    j = overlay.select("area_id", "place_code", "overlap").join(
        ipc.select("area_id", "issue", "product", "phase"), "area_id")
    return (_largest(j, ["place_code", "issue", "product"])
            .select("place_code", "issue", "product", "area_id", "overlap", "phase"))
