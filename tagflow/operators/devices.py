"""Bluetooth tags: selecting devices, tying raw reads to fields, and decoding polls.

A gateway scans for devices, keeps those advertising the product name, then
polls each one: a poll is one connection that reads several characteristics.
These operators turn those raw reads into seven-field readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.binary import first_byte, latin1_text, reversed_hex_id, unsigned_big_endian
from tagflow.functions.json_text import json_object
from tagflow.functions.units import with_unit
from tagflow.functions.uuids import normalize_uuid
from tagflow.operators.layout import bounded_broadcast
from tagflow.operators.readings import latest_per_key
from tagflow.schemas import BOARD_FIELDS, MEASUREMENTS, READING_FIELDS

PRODUCT_NAME = "Demo Tag"

# A catalog of characteristics is a fixed specification list; this bounds it for broadcast.
CATALOG_MAX_ROWS = 100_000
# Selected devices are broadcast up to this many; a larger fleet uses a shuffle semi-join.
SELECTED_MAX_ROWS = 2_000_000


def select_devices(scans: DataFrame, name: str = PRODUCT_NAME) -> DataFrame:
    """Distinct addresses with at least one scan row advertising exactly ``name``.

    Case, spaces and Unicode count as stored; a null or empty name never matches.
    """
    return scans.filter(F.col("name") == F.lit(name)).select("address").distinct()


def gateway_assignment(scans: DataFrame, name: str = PRODUCT_NAME) -> DataFrame:
    """The gateway that hears each selected device best: ``address, gateway, average_rssi, sightings, gateways``.

    All scan rows of a device count, whatever name they show; equal rows count once. The highest
    mean signal wins (none at all is last), then more sightings, then the gateway's name.
    """
    selected = bounded_broadcast(select_devices(scans, name), SELECTED_MAX_ROWS)
    heard = scans.join(selected, "address", "left_semi").distinct().groupBy("address", "gateway").agg(
        F.avg("rssi").alias("average_rssi"), F.count("*").alias("sightings"))
    order = F.struct(F.col("average_rssi").isNull(), -F.col("average_rssi"), -F.col("sightings"), F.col("gateway"))
    best = F.min_by(F.struct("gateway", "average_rssi", "sightings"), order)
    return heard.groupBy("address").agg(best.alias("_best"), F.count("*").alias("gateways")).select("address", "_best.*", "gateways")


def normalize_uuids(reads: DataFrame, column: str = "uuid", out: str = "uuid_norm") -> DataFrame:
    """Add the canonical form of ``column`` as ``out`` (null when it is not a UUID)."""
    return reads.withColumn(out, normalize_uuid(F.col(column)))


def field_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows that feed a reading field: ``uuid, field``."""
    return catalog.filter(F.col("field").isNotNull()).select("uuid", "field")


def resolve_characteristics(reads: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Tie each read to the reading field its characteristic feeds.

    The uuid is normalized first, then matched to the catalog, which is broadcast
    behind a size check. Reads of unknown characteristics, or ones that feed no
    field, are dropped (``how='inner'``) or kept with a null field (``'left'``).
    """
    fields = bounded_broadcast(field_catalog(catalog), CATALOG_MAX_ROWS).withColumnRenamed("uuid", "_cat_uuid")
    norm = normalize_uuids(reads)
    joined = norm.join(fields, norm["uuid_norm"] == fields["_cat_uuid"], how)
    keep = [c for c in reads.columns if c != "uuid"]
    return joined.select(*keep, F.col("uuid_norm").alias("uuid"), "field")


def selected_device_reads(reads: DataFrame, scans: DataFrame, name: str = PRODUCT_NAME) -> DataFrame:
    """Reads of devices advertising exactly ``name``, each read once, all columns unchanged.

    A semi-join, so an address seen in many scan rows does not repeat its reads.
    """
    selected = bounded_broadcast(select_devices(scans, name), SELECTED_MAX_ROWS)
    return reads.join(selected, "address", "left_semi").select(*reads.columns)


def assemble_readings(resolved: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per poll with a raw buffer per reading field (null when absent or failed).

    Conditional aggregates on ``poll_id`` replace a pivot; copies of a read hold
    the same bytes, so ``max`` keeps them. With ``with_time`` the poll's earliest
    ``read_at`` is added as ``poll_time``.
    """
    aggs = [F.max("address").alias("address")]
    aggs += [F.max(F.when(F.col("field") == f, F.col("raw"))).alias(f) for f in READING_FIELDS]
    if with_time:
        aggs.append(F.min("read_at").alias("poll_time"))
    return resolved.groupBy("poll_id").agg(*aggs)


# Columns of the inventory and the characteristics that they come from.
INVENTORY = {
    "system_id": "System ID",
    "model_number": "Model Number String",
    "manufacturer": "Manufacturer Name String",
    "firmware": "Firmware Revision String",
    "hardware": "Hardware Revision String",
    "software": "Software Revision String",
}


def tag_inventory(reads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each polled tag with its maker and revisions, its number of ``polls`` and ``last_read_at``.

    Each column takes the tag's latest read with a buffer (of equally late ones, that of the
    higher poll id), whether or not the other columns have one from the same poll. Reads are
    first reduced to one row a poll, so that a tag with many polls sends little.
    """
    names = bounded_broadcast(catalog.where(F.col("name").isin(list(INVENTORY.values()))).select(F.col("uuid").alias("uuid_norm"), "name"), CATALOG_MAX_ROWS)
    named = normalize_uuids(reads).join(names, "uuid_norm", "left")
    held = {c: F.when((F.col("name") == name) & F.col("raw").isNotNull(), F.struct("read_at", "poll_id", "raw")) for c, name in INVENTORY.items()}
    polls = named.groupBy("address", "poll_id").agg(F.max("read_at").alias("last_read_at"), *[F.max(x).alias(c) for c, x in held.items()])
    tags = polls.groupBy("address").agg(F.count("*").alias("polls"), F.max("last_read_at").alias("last_read_at"), *[F.max(c).alias(c) for c in INVENTORY])
    text = lambda c: (reversed_hex_id if c == "system_id" else latin1_text)(F.col(c)["raw"]).alias(c)
    return tags.select("address", *map(text, INVENTORY), "polls", "last_read_at")


def decode_polls(assembled: DataFrame) -> DataFrame:
    """Decode each raw buffer; no calibration, so measurements are raw counts.

    system_id: bytes reversed as lower-case hex joined by ':'; model_number:
    Latin-1 text; battery_level: first byte; measurements: unsigned big-endian.
    """
    extra = [c for c in assembled.columns if c not in READING_FIELDS and c not in ("poll_id", "address")]
    return assembled.select(
        "poll_id",
        "address",
        reversed_hex_id(F.col("system_id")).alias("system_id"),
        latin1_text(F.col("model_number")).alias("model_number"),
        first_byte(F.col("battery_level")).alias("battery_level"),
        *[unsigned_big_endian(F.col(m)).alias(m) for m in MEASUREMENTS],
        *extra,
    )


def decode_raw_reads(reads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Polls assembled from all reads, with each field decoded."""
    return decode_polls(assemble_readings(resolve_characteristics(reads, catalog)))


def incomplete_polls(reads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Polls lacking a usable read of some field, with the missing fields in wire order.

    A field is missing when the poll has no read of it with a non-null buffer.
    Every poll of ``reads`` is considered, including polls with no known read.
    """
    resolved = resolve_characteristics(reads, catalog, how="left")
    present = [
        F.max(F.when((F.col("field") == f) & F.col("raw").isNotNull(), F.lit(True))).alias(f)
        for f in READING_FIELDS
    ]
    polls = resolved.groupBy("poll_id").agg(F.max("address").alias("address"), *present)
    names = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in READING_FIELDS])
    missing = F.filter(names, lambda x: x.isNotNull())
    return polls.select("poll_id", "address", missing.alias("missing")).filter(F.size("missing") > 0)


def render_readings(decoded: DataFrame) -> DataFrame:
    """Complete, decodable polls as reading text with units; other polls are dropped."""
    complete = decoded
    for f in READING_FIELDS:
        complete = complete.filter(F.col(f).isNotNull())
    extra = [c for c in decoded.columns if c not in READING_FIELDS and c not in ("poll_id", "address")]
    return complete.select(
        "poll_id",
        "address",
        "system_id",
        "model_number",
        with_unit(F.col("battery_level"), "battery_level").alias("battery_level"),
        *[with_unit(F.col(m), m).alias(m) for m in MEASUREMENTS],
        *extra,
    )


def ble_poll_readings(scans: DataFrame, reads: DataFrame, catalog: DataFrame, name: str = PRODUCT_NAME,
                      with_time: bool = False) -> DataFrame:
    """One seven-field reading per complete poll of a selected tag, ready to publish.

    Plan: semi-join reads to the selected addresses (broadcast when bounded),
    resolve fields (broadcast catalog), one shuffle on ``poll_id`` to assemble,
    then decode and render in the same stage.
    """
    selected = selected_device_reads(reads, scans, name)
    # A poll's time is that of its earliest read, also of a characteristic that feeds no field.
    resolved = resolve_characteristics(selected, catalog, how="left" if with_time else "inner")
    assembled = assemble_readings(resolved, with_time=with_time)
    return render_readings(decode_polls(assembled))


def dropped_polls(scans: DataFrame, reads: DataFrame, catalog: DataFrame, name: str = PRODUCT_NAME) -> DataFrame:
    """Polls of selected tags that give no reading, with the reason: a missing or undecodable field."""
    selected = selected_device_reads(reads, scans, name)
    decoded = decode_polls(assemble_readings(resolve_characteristics(selected, catalog, how="left")))
    names = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in READING_FIELDS])
    bad = F.filter(names, lambda x: x.isNotNull())
    return decoded.select("poll_id", "address", bad.alias("unusable_fields")).filter(F.size("unusable_fields") > 0)


def encode_readings(readings: DataFrame) -> DataFrame:
    """``poll_id, payload``: each reading as seven-field JSON in wire order, ASCII-escaped."""
    return readings.select("poll_id", json_object(READING_FIELDS).alias("payload"))


def ble_device_board(scans: DataFrame, reads: DataFrame, catalog: DataFrame, name: str = PRODUCT_NAME) -> DataFrame:
    """Each selected tag's latest complete reading in board column order.

    Latest is the poll with the latest earliest-read time, ties to the higher poll id.
    """
    readings = ble_poll_readings(scans, reads, catalog, name, with_time=True)
    latest = latest_per_key(readings, "system_id", ["poll_time", "poll_id"], READING_FIELDS)
    return latest.select(*BOARD_FIELDS)
