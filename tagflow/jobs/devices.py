"""Jobs over gateway scans and raw characteristic reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import devices
from tagflow.operators.layout import written
from tagflow.plans import polls
from tagflow.schemas import READING_FIELDS
from tagflow.session import run_dir
from tagflow.sources import sinks
from tagflow.sources.tables import read_table
from tagflow.streaming.devices import READINGS_TOPIC


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "ble_scans"), read_table(spark, data_dir, "ble_reads"),
            read_table(spark, data_dir, "gatt_catalog"))


def select_devices(spark: SparkSession, data_dir: str, name: str = devices.PRODUCT_NAME) -> DataFrame:
    """Addresses advertising exactly the product name."""
    return devices.select_devices(read_table(spark, data_dir, "ble_scans"), name)


def normalize_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw read with its characteristic UUID in canonical form."""
    reads = read_table(spark, data_dir, "ble_reads")
    return devices.normalize_uuids(reads).select("poll_id", "address", "uuid", "uuid_norm")


def resolve_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reads tied to the reading field their characteristic feeds."""
    _, reads, catalog = _inputs(spark, data_dir)
    return devices.resolve_characteristics(reads, catalog).select("poll_id", "address", "uuid", "field", "raw")


def selected_device_reads(spark: SparkSession, data_dir: str, name: str = devices.PRODUCT_NAME) -> DataFrame:
    """Raw reads of the selected tags."""
    scans, reads, _ = _inputs(spark, data_dir)
    return devices.selected_device_reads(reads, scans, name)


def assemble_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per poll with the raw buffer of each reading field."""
    _, reads, catalog = _inputs(spark, data_dir)
    return devices.assemble_readings(devices.resolve_characteristics(reads, catalog))


def decode_raw_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's buffers decoded: device id, model text, battery and raw counts."""
    _, reads, catalog = _inputs(spark, data_dir)
    return devices.decode_raw_reads(reads, catalog)


def incomplete_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls lacking a usable read of some field, with the missing fields."""
    _, reads, catalog = _inputs(spark, data_dir)
    return devices.incomplete_polls(reads, catalog)


def ble_poll_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One seven-field reading per complete, decodable poll of a selected tag.

    The readings are published as JSON payloads in ``out_dir`` (by default a new one in the shared
    folder), where ``dropped_polls`` also lists the selected tags' polls that gave none.
    """
    out_dir, inputs = out_dir or run_dir(spark, "ble_poll_readings"), _inputs(spark, data_dir)
    readings = written(devices.ble_poll_readings(*inputs))
    _publish(devices.encode_readings(readings), out_dir)
    devices.dropped_polls(*inputs).write.parquet(f"{out_dir}/dropped_polls")
    return readings


def dropped_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls of selected tags that give no reading, with the unusable fields."""
    return devices.dropped_polls(*_inputs(spark, data_dir))


def _publish(payloads: DataFrame, out_dir: str) -> None:
    sinks.publish(sinks.as_records(payloads, READINGS_TOPIC, "payload"), READINGS_TOPIC, out_dir)


def encode_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each complete poll's reading as a JSON payload, published unkeyed to the readings topic in ``out_dir``."""
    payloads = written(devices.encode_readings(devices.ble_poll_readings(*_inputs(spark, data_dir))))
    _publish(payloads, out_dir or run_dir(spark, "encode_readings"))
    return payloads


def ble_to_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readings table after each selected tag's polls went through broker and log into it, all under ``out_dir``."""
    out_dir = out_dir or run_dir(spark, "ble_to_store")
    stored = polls.ble_to_store(*_inputs(spark, data_dir), read_table(spark, data_dir, "reading_store"),
                                f"{out_dir}/broker", f"{out_dir}/log", f"{out_dir}/table", READINGS_TOPIC)
    return stored.select(*READING_FIELDS)


def tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker and revisions of each polled tag, to plan updates."""
    _, reads, catalog = _inputs(spark, data_dir)
    return devices.tag_inventory(reads, catalog)


def gateway_assignment(spark: SparkSession, data_dir: str, name: str = devices.PRODUCT_NAME) -> DataFrame:
    """The gateway that hears each selected tag best, so that only one polls it."""
    return devices.gateway_assignment(read_table(spark, data_dir, "ble_scans"), name)


def ble_device_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected tag's latest complete poll, in board column order."""
    return devices.ble_device_board(*_inputs(spark, data_dir))
