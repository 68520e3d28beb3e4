"""Geocoding company addresses against a gazetteer, and the regional market map.

An address takes the gazetteer row of smallest priority whose key is a
substring of the lower-cased address. Every address emits its substrings of
the lengths that keys have, which are equi-joined to the keys, so neither side
has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions import clean_text, strip_ws

DEFAULT_REGION = ("Khác", 16.0, 106.0, 5)
MATCH_ZOOM = 14
UNKNOWN_SECTOR = "Chưa phân loại"
DEFAULT_MARKET_CAP = 100.0


def _usable(address: Column) -> Column:
    s = F.lower(strip_ws(address))
    return address.isNotNull() & ~s.isin("", "n/a", "none", "nan")


def _match_substrings(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Each address's match; only the few distinct key lengths reach the driver."""
    keyed = places.filter(F.col("place_key").isNotNull())
    lengths = sorted(r["n"] for r in keyed.select(F.length("place_key").alias("n")).distinct().collect())
    parts = [F.when(F.length("_addr") >= n, F.expr(
        f"transform(sequence(1, length(_addr) - {n} + 1), i -> substring(_addr, i, {n}))"))
        for n in lengths]
    empty = F.array().cast("array<string>")
    grams = F.array_distinct(F.flatten(F.array(empty, *[F.coalesce(p, empty) for p in parts])))
    keys = addresses.select("ticker", F.explode(grams).alias("place_key"))
    hits = keys.join(places, "place_key")
    return hits.groupBy("ticker").agg(F.min(F.struct("priority", "label", "lat", "lon")).alias("_m"))


def geocode_addresses(companies: DataFrame, places: DataFrame, address_col: str = "address") -> DataFrame:
    """Region label and coordinates per ticker; unknown or blank addresses get the default."""
    addr = F.col(address_col)
    addresses = companies.filter(_usable(addr)).select("ticker", F.lower(addr).alias("_addr"))
    gaz = places.select("priority", "place_key", "label", "lat", "lon")
    matched = _match_substrings(addresses, gaz)
    region, lat, lon, zoom = DEFAULT_REGION
    out = companies.select("ticker").join(matched, "ticker", "left")
    hit = F.col("_m").isNotNull()
    return out.select(
        "ticker",
        F.when(hit, F.col("_m.lat")).otherwise(F.lit(lat)).alias("lat"),
        F.when(hit, F.col("_m.lon")).otherwise(F.lit(lon)).alias("lon"),
        F.when(hit, F.lit(MATCH_ZOOM)).otherwise(F.lit(zoom)).cast("int").alias("zoom"),
        F.when(hit, F.col("_m.label")).otherwise(F.lit(region)).alias("region"))


def company_geo_table(dim: DataFrame, geo: DataFrame) -> DataFrame:
    """Every company with its region, coordinates, sector and size, for the market map."""
    return dim.join(geo, "ticker", "left").select(
        "ticker", "company_name",
        F.coalesce(F.col("sector_level1"), F.lit(UNKNOWN_SECTOR)).alias("sector"),
        F.coalesce(F.col("market_cap"), F.lit(DEFAULT_MARKET_CAP)).alias("market_cap"),
        "lat", "lon", "zoom", "region")


def region_sector_counts(geo_table: DataFrame) -> DataFrame:
    """Companies per (region, sector)."""
    return geo_table.groupBy("region", "sector").agg(F.count(F.lit(1)).alias("n"))


def dominant_sector(counts: DataFrame, top: int = 6, other: str = DEFAULT_REGION[0]) -> DataFrame:
    """Largest sector per region; the ``top`` regions by that count, then 'other' removed."""
    w = Window.partitionBy("region").orderBy(F.col("n").desc(), F.col("sector"))
    best = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    return (best.orderBy(F.col("n").desc(), F.col("region")).limit(top)
                .filter(F.col("region") != other).orderBy(F.col("n").desc(), F.col("region")))


def company_profile(dim: DataFrame, geo: DataFrame) -> DataFrame:
    """A cleaned display profile per company with a sector-region cluster label."""
    t = dim.join(geo.select("ticker", "region"), "ticker", "left")
    web = clean_text("website")
    website = F.when(web == "N/A", web).when(web.startswith("http"), web).otherwise(F.concat(F.lit("http://"), web))
    cap = F.col("market_cap")
    sector = clean_text("sector_level1")
    return t.select(
        "ticker",
        clean_text("company_name", F.concat(F.lit("Công ty Cổ phần "), F.col("ticker"))).alias("company_name"),
        clean_text("address").alias("address"), clean_text("phone").alias("phone"),
        clean_text("email").alias("email"), clean_text("ceo").alias("ceo"),
        website.alias("website"),
        F.when(cap > 1e6, cap / 1e9).when(cap == 0, F.lit(None)).otherwise(cap).cast("double").alias("market_cap_bn"),
        "region",
        F.when(sector != "N/A", F.concat(F.lit("Cụm "), sector, F.lit(" - "), F.col("region"))).alias("cluster_label"))
