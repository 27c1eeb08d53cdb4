"""Series without variation or without skew, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from aridity.plans import climate, gauges, store
from aridity.sources.tables import SCHEMAS


def write_table(spark, root, name, rows):
    """``rows`` of dicts as a raw table; columns they lack are NULL."""
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in SCHEMAS[name].items())
    spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name]) for r in rows], schema) \
        .write.parquet(f"{root}/{name}.parquet")


def write_grid(spark, root, precip, years=range(1998, 2021)):
    """One cell whose rain is ``precip(year, month)``."""
    write_table(spark, root, "grid_monthly", [
        {"cell_id": 1, "lat": 5.0, "lon": 5.0, "month": dt.date(y, m, 1), "precip": precip(y, m), "temp": 20.0, "pet": 50.0,
         "source": "made up", "version": 1, "loaded_at": dt.datetime(y, m, 20)} for y in years for m in range(1, 13)])


def write_gauge(spark, root, precip, years):
    """One station with a reading a day, ``precip(year)``."""
    day = dt.datetime(years[0], 1, 1, 12)
    days = [day + dt.timedelta(days=i) for i in range((dt.datetime(years[-1], 12, 31, 12) - day).days + 1)]
    write_table(spark, root, "gauge_obs", [
        {"station_id": 1, "obs_time": d, "received_at": d, "precip": precip(d.year), "precip_unit": "mm", "tmean": 20.0,
         "temp_unit": "C"} for d in days])
    write_table(spark, root, "stations", [{"station_id": 1, "name": "A", "lat": 5.0, "lon": 5.0, "country": "ETH",
                                           "opened": dt.date(2000, 1, 1)}])


#: Rain that grows evenly over the years has no skew, so its Pearson III fit is a normal one.
EVEN = 1998
#: Its 3-month sums from 1998 to 2016, 30 mm apart: standard deviation of that fit, and middle year.
SPREAD, MIDDLE = 100 * math.sqrt(math.pi), 2007


def even_rain(year, month):
    return 10.0 * (year - EVEN + 1)


def assert_even(values):
    """``values`` by year are those of the normal fit, from the middle year on."""
    want = {y: min(30 * (y - MIDDLE) / SPREAD, 3.09) for y in values}
    assert values and values == pytest.approx(want, abs=1e-6)


def test_index_suite_without_skew(spark, scratch):
    write_grid(spark, scratch, even_rain)
    suite = climate.index_suite(spark, scratch, [3]).where("distribution = 'pearson' and month(month) = 7").collect()
    for index in ("spi", "spei"):
        assert_even({r.month.year: r.value for r in suite if r["index"] == index})


def write_harvests(spark, root, yields):
    """One zone around the cell, with its maize ``yields`` by year."""
    write_table(spark, root, "zones", [{
        "place_code": "ET000101", "parent_code": "ET0001", "name": "A", "admin_level": 2, "country": "ETH",
        "geometry": '{"type":"Polygon","coordinates":[[[0,0],[9,0],[9,9],[0,9],[0,0]]]}'}])
    write_table(spark, root, "crop_yields", [
        {"place_code": "ET000101", "year": y, "crop": "maize", "yield_t_ha": t, "area_ha": 9.0}
        for y, t in yields.items()])


def test_stored_fits_without_skew(spark, scratch):
    write_grid(spark, scratch, even_rain)
    store.fit_params_store(spark, scratch, f"{scratch}/fits").collect()
    fit = spark.read.parquet(f"{scratch}/fits").where("timescale = 3 and period = 7").first()
    assert (fit.loc, fit.scale, fit.skew) == (pytest.approx(300), pytest.approx(SPREAD), 0)


def test_spei_without_skew(spark, scratch):
    write_grid(spark, scratch, even_rain)
    assert_even({r.month.year: r.spei for r in climate.spei_pearson(spark, scratch).where("month(month) = 7").collect()})


def test_daily_index_without_skew(spark, scratch):
    write_gauge(spark, scratch, lambda y: float(y - 2014), range(2015, 2025))
    days = gauges.spi_daily_pearson(spark, scratch).where("month(day) = 7 and day(day) = 1").collect()
    want = {y: 30 * (y - 2019.5) / (55 * math.sqrt(math.pi)) for y in range(2015, 2025)}
    assert {r.day.year: r.spi for r in days} == pytest.approx(want, abs=1e-6)


def test_updated_index_without_skew(spark, scratch):
    write_grid(spark, scratch, even_rain)
    rows = store.spi_update(spark, scratch, f"{scratch}/fits").where(
        "distribution = 'pearson' and scale = 3 and month(month) = 7").collect()
    assert_even({r.month.year: r.spi for r in rows})
