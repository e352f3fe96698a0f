"""Comparable sales: the nearest sales of the same type, searched in blocks of neighbouring sales."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cubewright.plans.sales_reports import one_per_sale
from cubewright.session import fresh_dir, pickle_by_value
from cubewright.sources import tables

pickle_by_value(__name__)

#: Radius of the Earth in kilometres, and comparables for each sale.
RADIUS, NEAREST = 6371.0, 5
#: Sales in a block at most; a region, which is cut into blocks, holds two to the power of ``REGION_BITS``.
BLOCK, REGION_BITS = 512, 14
#: Distances that a task works out at once.
AT_ONCE = 1_000_000
#: Rounding of distances on the unit sphere.
ROUNDING = 1e-12

_SALE = "distance_km: double, sale_id: bigint, price: int"
_FOUND = f"sale_id bigint, type string, latitude double, longitude double, near array<struct<{_SALE}>>, more array<bigint>"


def distance(lat_a, lon_a, lat_b, lon_b):
    """Great-circle distance in kilometres; exact for near and for opposite points."""
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def _curve() -> Column:
    """Place on a curve that passes near positions soon after each other: the bits of both coordinates in turn."""
    def spread(share: Column) -> Column:
        bits = F.least(F.greatest(F.floor(share * 2 ** 31), F.lit(0)), F.lit(2 ** 31 - 1)).cast("long")
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits
    return F.shiftleft(spread((F.col("latitude") + 90) / 180), 1).bitwiseOR(spread((F.col("longitude") + 180) / 360))


def _blocks(places: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> list[np.ndarray]:
    """Cut places in halves along their wider side until a part is small enough for a block."""
    if len(places) <= BLOCK:
        return [places]
    up, along, half = lat[places], lon[places], len(places) // 2
    wider = along if np.ptp(along) * np.cos(np.radians(up.mean())) > np.ptp(up) else up
    order = places[np.argpartition(wider, half)]
    return _blocks(order[:half], lat, lon) + _blocks(order[half:], lat, lon)


def _cut(region: pa.Table) -> pa.Table:
    """Number the blocks of a region."""
    lat, lon = (region[c].to_numpy() for c in ("latitude", "longitude"))
    number = np.zeros(len(region), np.int64)
    for n, places in enumerate(_blocks(np.arange(len(region)), lat, lon)):
        number[places] = n
    at = region.schema.get_field_index("block")
    return region.set_column(at, "block", pa.array((region["block"].to_numpy() << REGION_BITS) + number))


def _boxes(points: DataFrame) -> dict[str, tuple[np.ndarray, ...]]:
    """For each type its blocks: number, least and greatest latitude and longitude, and whether they hold enough sales."""
    corners = points.groupBy("type", "block").agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"),
        F.max("longitude").alias("east"), (F.count(F.lit(1)) >= NEAREST).alias("full")).toPandas()
    return {kind: tuple(rows[c].to_numpy() for c in ("block", "south", "north", "west", "east", "full"))
            for kind, rows in corners.groupby("type")}


def _apart(south, north, west, east, others) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance that places in two boxes can have, as sines of half the angle."""
    low, high, left, right = others
    up, along = np.maximum(north, high) - np.minimum(south, low), np.maximum(east, right) - np.minimum(west, left)
    across = np.maximum(0, np.minimum(np.maximum(left - east, west - right), 360 - along))  # the shorter way round
    narrow = [np.maximum(0, np.minimum(np.cos(np.radians(a)), np.cos(np.radians(b)))) for a, b in ((south, north), (low, high))]
    half = lambda degrees: np.sin(np.radians(np.minimum(degrees, 180)) / 2) ** 2
    least = half(np.maximum(0, np.maximum(low - north, south - high))) + narrow[0] * narrow[1] * half(across)
    return np.sqrt(least), np.sqrt(half(up) + half(along))


def _positions(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latitudes, longitudes, and points on the unit sphere, one row for each axis."""
    lat, lon = (rows[c].to_numpy() for c in ("latitude", "longitude"))
    a, b = np.radians(lat), np.radians(lon)
    return lat, lon, np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])


def _nearest(asked: pa.Table, held: pa.Table, same: bool) -> tuple[pa.Array, np.ndarray]:
    """The nearest sales held to each one asked for, and the last one's distance as the sine of half the angle (infinite if they are too few)."""
    (lat, lon, here), (held_lat, held_lon, there) = _positions(asked), _positions(held)
    count = min(NEAREST, len(held) - same)
    near, reach = np.zeros((len(asked), count), np.int64), np.full(len(asked), np.inf)
    step = max(1, AT_ONCE // len(held))
    for at in range(0, len(asked) if count else 0, step):
        away = sum((here[i, at:at + step, None] - there[i]) ** 2 for i in range(3))
        if same:
            away[np.arange(len(away)), np.arange(at, at + len(away))] = np.inf
        near[at:at + step] = np.argpartition(away, count - 1, axis=1)[:, :count]
        if count == NEAREST:
            reach[at:at + step] = np.sqrt(np.take_along_axis(away, near[at:at + step], 1).max(axis=1)) / 2
    away = distance(lat[:, None], lon[:, None], held_lat[near], held_lon[near])
    order = np.argsort(away, axis=1, kind="stable")
    away, near = (np.take_along_axis(a, order, 1).ravel() for a in (away, near))
    sales = held.select(["sale_id", "price"]).take(pa.array(near)).combine_chunks()
    values = [pa.array(away), *(_whole(sales[c]) for c in ("sale_id", "price"))]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(asked) + 1) * count, pa.int32()),
                                    pa.StructArray.from_arrays(values, ["distance_km", "sale_id", "price"])), reach


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _blocks_within(lat: np.ndarray, lon: np.ndarray, reach: np.ndarray, own: int, boxes: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """For each position the other blocks that may hold a sale nearer than ``reach``."""
    block, *sides, full = boxes
    found = [np.zeros(0, np.int64)] * len(reach)

    def close(which: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Blocks within the greatest reach of the box around the chosen positions."""
        least, _ = _apart(lat[which].min(), lat[which].max(), lon[which].min(), lon[which].max(), [s[among] for s in sides])
        return among[least <= reach[which].max() + ROUNDING]

    everyone = np.argsort(reach)
    others = close(everyone, np.flatnonzero(block != own))
    for part in np.array_split(everyone, min(8, len(everyone))):  # few positions reach far
        among = close(part, others)
        step = max(1, AT_ONCE // max(1, len(among)))
        for at in range(0, len(part) if len(among) else 0, step):
            chosen = part[at:at + step]
            up, along = lat[chosen, None], lon[chosen, None]
            least, most = _apart(up, up, along, along, [s[among] for s in sides])
            # a block with enough sales has them all within its farthest corner
            enough = np.minimum(reach[chosen], np.where(full[among], most, np.inf).min(axis=1))
            for n, meets in zip(chosen, least <= enough[:, None] + ROUNDING):
                found[n] = block[among[meets]]
    return found


def _within_block(boxes):
    """Search each block for its own sales; ``more`` lists the other blocks that may hold nearer ones."""

    def search(rows: pa.Table) -> pa.Table:
        near, reach = _nearest(rows, rows, True)
        more = _blocks_within(*_positions(rows)[:2], reach, rows["block"][0].as_py(), boxes.value[rows["type"][0].as_py()])
        ends = np.cumsum([0, *map(len, more)])
        return rows.select(["sale_id", "type", "latitude", "longitude"]).append_column("near", near).append_column(
            "more", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(more))))

    return search


def _in_other_block(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Search a block for sales of other blocks."""
    if not len(asked) or not len(held):
        return pa.table({"sale_id": pa.array([], pa.int64()), "reach": pa.array([], pa.float64()), "near": pa.array([], pa.list_(
            pa.struct([("distance_km", pa.float64()), ("sale_id", pa.int64()), ("price", pa.int32())])))})
    return asked.select(["sale_id", "reach"]).append_column("near", _nearest(asked, held, False)[0])


def comparable_sales_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The ``NEAREST`` nearest other sales of the same type for each sale, with their distance and price.

    Sales are lined up along a curve and cut into regions, and those into blocks,
    of about equal numbers: small in a dense city and wide in the country.  Each block is searched for its own
    sales first.  A sale near the edge then asks those other blocks that may
    hold nearer ones.  Of the sales at one position only as many are searched
    as an answer can hold; the others have those as comparables.
    """
    spark = sales.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, "work", name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    place = ["type", "latitude", "longitude"]
    rows = stored(one_per_sale(sales, deduplicated, [*place, "price"]).dropna(subset=["sale_id", *place]).where(
        "NOT (latitude = 0 AND longitude = 0) AND NOT isnan(latitude) AND NOT isnan(longitude)"), "positions")
    first = rows.withColumn("_nth", F.row_number().over(Window.partitionBy(*place).orderBy("sale_id"))).where(
        F.col("_nth") <= NEAREST + 1).drop("_nth")
    lined_up = first.withColumn("_curve", _curve()).repartitionByRange("type", "_curve").sortWithinPartitions("type", "_curve")
    regions = lined_up.withColumn("block", F.shiftright(F.monotonically_increasing_id(), REGION_BITS)).drop("_curve")
    points = stored(regions.groupBy("type", "block").applyInArrow(_cut, regions.schema), "blocks")

    boxes = spark.sparkContext.broadcast(_boxes(points))
    found = stored(points.groupBy("type", "block").applyInArrow(_within_block(boxes), _FOUND), "nearest")
    at_edge = found.where(F.size("more") > 0)
    reach = F.coalesce(F.get("near", F.lit(NEAREST - 1))["distance_km"], F.lit(float("inf")))
    asked = at_edge.select("sale_id", *place, reach.alias("reach"), F.explode("more").alias("block"))
    elsewhere = asked.groupBy("type", "block").cogroup(points.groupBy("type", "block")).applyInArrow(
        _in_other_block, f"sale_id bigint, reach double, near array<struct<{_SALE}>>")
    nearer = elsewhere.select("sale_id", F.filter("near", lambda s: s["distance_km"] < F.col("reach")).alias("near")).where(F.size("near") > 0)
    merged = at_edge.select("sale_id", "near").unionByName(nearer).groupBy("sale_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, NEAREST).alias("near"))

    crowded = points.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("sale_id", "price"))).alias("held")).where(F.size("held") > NEAREST)
    beyond = rows.drop("price").join(crowded, place).where(F.col("sale_id") > F.col("held")[NEAREST]["sale_id"]).select(
        "sale_id", F.transform(F.slice("held", 1, NEAREST), lambda s: F.struct(
            F.lit(0.0).alias("distance_km"), s["sale_id"].alias("sale_id"), s["price"].alias("price"))).alias("near"))
    answers = found.where(F.size("more") == 0).select("sale_id", "near").unionByName(merged).unionByName(beyond)
    return answers.select("sale_id", F.posexplode("near").alias("rank", "sale")).select(
        "sale_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("sale.sale_id").alias("comparable_id"),
        "sale.distance_km", F.col("sale.price").alias("comparable_price"))


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest sales of the same type for every sale with a known position."""
    return comparable_sales_of(tables.home_sales(spark, root))
