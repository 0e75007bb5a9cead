"""Shards of nearly equal size by histogram sort.

Rows are ordered by a key. To find the keys at which one shard ends and the
next begins, exact sizes are counted between evenly spaced probes, and only
the cells in which a boundary must lie are probed again, more finely. Rows
move once, when all boundaries are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import Scratch, read_table

KEY_BITS = 63  # seven rounds of 9 bits reach single keys
PROBE_BITS = 9
SLOT_BITS = 12


def find_boundaries(keyed: DataFrame, shards: int, tolerance: float = 0.0) -> list[int]:
    """The ``shards`` - 1 keys at which the next shard begins.

    ``keyed`` has the columns ``key`` (0 to 2**63 - 1) and ``size``. A
    boundary is settled when the size below it misses its share by at most
    ``tolerance`` shard sizes, or when a single key remains in its cell; it
    then takes the nearer side. Each round returns at most 512 counts for
    each open boundary.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    aims = [total * i / shards for i in range(1, shards)]
    found: dict[int, int] = {}
    cells = {0: (0, range(shards - 1))}  # cell -> size below it, boundaries in it
    shift = KEY_BITS
    while cells:
        probes = keyed.where(F.shiftright("key", shift).isin(list(cells))) if shift < KEY_BITS else keyed
        shift -= PROBE_BITS
        counts = (probes.groupBy(F.shiftright("key", shift).alias("cell"))
                  .agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
                  .orderBy("cell").collect())
        by_parent: dict[int, list] = {}
        for row in counts:
            by_parent.setdefault(row["cell"] >> PROBE_BITS, []).append(row)
        open_cells: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, boundaries) in cells.items():
            rows, at = by_parent.get(parent, []), 0
            for i in boundaries:
                while at < len(rows) - 1 and below + rows[at]["size"] < aims[i]:
                    below += rows[at]["size"]
                    at += 1
                if not rows:
                    found[i] = 0
                    continue
                row = rows[at]
                under, over = aims[i] - below, below + row["size"] - aims[i]
                if min(under, over) <= tolerance * total / shards or row["first"] == row["last"]:
                    found[i] = row["first"] if under <= over else row["last"] + 1
                else:
                    open_cells.setdefault(row["cell"], (below, []))[1].append(i)
        cells = open_cells
    return [found[i] for i in range(shards - 1)]


def shard_by_size(docs: DataFrame, shards: int, size: Column, id: str = "doc_id",
                  tolerance: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, shards being of nearly equal size.

    The order is that of a hash of the id and size, which mixes all sources into
    every shard and spreads rows without an id. A shard misses the mean by about
    one row at most. Rows with the same id and size stay together. Slots count from 0 in each shard
    without gaps; they are numbered in parallel from the row counts below each
    part of a shard. Existing columns of these names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.xxhash64(F.col(id), size.cast("long")).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    part = F.shiftright("_key", KEY_BITS - SLOT_BITS)
    with Scratch(docs.sparkSession, "sharding") as scratch:
        keyed = scratch.save(docs.select(key.alias("key"), size.cast("long").alias("size")), "keys")
        boundaries = find_boundaries(keyed, shards, tolerance)
        shard = F.size(F.filter(F.array(*map(F.lit, boundaries)), lambda b: b <= F.col("_key"))) \
            if boundaries else F.lit(0)
        counts = (keyed.withColumnRenamed("key", "_key").groupBy(shard.alias("shard"), part.alias("_part"))
                  .count().orderBy("shard", "_part").collect())
    below, before = [], {}
    for row in counts:
        below.append((row["shard"], row["_part"], before.get(row["shard"], 0)))
        before[row["shard"]] = before.get(row["shard"], 0) + row["count"]
    offsets = docs.sparkSession.createDataFrame(below, "shard int, _part long, _below long")
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    # Rows travel as structs, so that none of their columns can clash.
    placed = (docs.select(F.struct(*names).alias("row"), key.alias("_key"))
              .withColumns({"shard": shard, "_part": part}))
    # At most 2**12 + shards rows, whatever the input.
    placed = placed.join(F.broadcast(offsets), ["shard", "_part"])
    return placed.selectExpr(
        *(f"row.`{c}`" for c in names), "shard",
        "_below + row_number() OVER (PARTITION BY shard, _part ORDER BY _key) - 1 AS slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    A document's size is its UTF-8 bytes and 16 more for its index entry.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_size(docs, shards, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
