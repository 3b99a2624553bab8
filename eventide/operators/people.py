"""People behind devices: devices that share an account, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.components import connected_components
from eventide.operators.joins import join_lookup, materialize

# A device with more accounts than this is shared or used for tests.
MOST_ACCOUNTS = 10


def people_across_devices(uses: DataFrame, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """One row per device: ``person``, the least device id of its person, and that person's
    distinct ``devices`` and ``accounts``. ``uses`` has a ``device`` and a ``uid`` per event.

    Rows with a null or empty id are skipped, and so are devices with more than
    ``most_accounts`` accounts. Devices and accounts are the nodes of one graph, so an account
    on very many devices costs one link for each of them, never one for each pair.
    """
    pairs = materialize(uses.select("device", "uid").where("device <> '' AND uid <> ''").distinct())
    shared = pairs.groupBy("device").count().where(F.col("count") > most_accounts).select("device")
    # Devices sort before accounts, so the least node of a person is a device.
    links = join_lookup(pairs, shared, "device", "left_anti").select(
        F.concat(F.lit("d"), "device").alias("a"), F.concat(F.lit("u"), "uid").alias("b")
    )
    nodes = materialize(connected_components(links))
    is_device = F.col("node").startswith("d")
    people = nodes.groupBy("root").agg(
        F.min("node").alias("least"), F.count_if(is_device).alias("devices"), F.count_if(~is_device).alias("accounts")
    )
    return nodes.where(is_device).join(people, "root").select(
        F.substring("node", 2, 2**31 - 1).alias("device"), F.substring("least", 2, 2**31 - 1).alias("person"), "devices", "accounts"
    )
