"""Finding the rows again that a decision names, without moving the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder

#: Bits in one map of ``bitmap_construct_agg``.
MAP_BITS = 1 << 15
#: Bits for each key. One in so many other rows passes as well.
BITS_PER_KEY = 16


def free_name(columns: list[str], wish: str) -> str:
    """``wish``, with underscores before it until no column is called so."""
    taken = {c.lower() for c in columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def possible_rows(rows: DataFrame, hashed: Column, keys: DataFrame, name: str = "possible") -> DataFrame:
    """``rows`` with a column ``name``, which is false where ``hashed`` is certainly none of the ``keys``.

    ``keys`` is a stored table with one column of 64-bit hashes. They become maps of bits, two bytes for each key, which go
    to all tasks, so that a later join need not move rows that it would leave out.
    """
    place, bits, number = (free_name(rows.columns, wish) for wish in ("place", "bits", "map_number"))
    size = (keys.count() * BITS_PER_KEY // MAP_BITS + 1) * MAP_BITS
    spot = F.pmod(F.col(keys.columns[0]), F.lit(size).cast("long"))
    maps = keys.select(F.shiftright(spot, 15).alias(number), spot.bitwiseAND(MAP_BITS - 1).alias(place))
    maps = maps.groupBy(number).agg(F.bitmap_construct_agg(place).alias(bits))
    placed = rows.withColumn(place, F.pmod(hashed, F.lit(size).cast("long"))).withColumn(number, F.shiftright(place, 15))
    within = F.col(place).bitwiseAND(MAP_BITS - 1)
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.shiftright(within, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, within.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(maps), number, "left").select(*rows.columns, found.alias(name))


def matching_rows(docs: DataFrame, decided: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that are kept, by id and by a hash of their text.

    ``decided`` has the columns id, text_hash (xxhash64) and kept, and a row for each of ``docs``. Of rows that agree in id
    and text, one is returned if any is kept. Texts move only if they may be among those that are not kept.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "chosen")
    own_id, own_hash, other_id, other_hash, doubtful = (free_name(docs.columns, name) for name in ("own_id", "own_hash", "chosen_id", "chosen_hash", "doubtful"))
    decided.select(F.col("id").alias(other_id), F.col("text_hash").alias(other_hash), "kept").distinct().write.parquet(folder)
    decided = spark.read.parquet(folder)
    keyed = docs.withColumns({own_hash: F.xxhash64(text_col), own_id: F.col(id_col)})
    dropped = decided.where("NOT kept").select(F.xxhash64(other_id, other_hash).alias("key"))
    keyed = possible_rows(keyed, F.xxhash64(own_id, own_hash), dropped, doubtful)
    same = F.col(own_id).eqNullSafe(F.col(other_id)) & (F.col(own_hash) == F.col(other_hash))
    found = keyed.where(~F.col(doubtful)).union(keyed.where(doubtful).join(decided.where("kept").drop("kept"), same, "left_semi"))
    ids = docs.groupBy(id_col).count().where("count > 1").limit(1)
    if not ids.isEmpty():  # ids repeat, so rows may too
        found = found.dropDuplicates([own_id, own_hash])
    return found.select(*docs.columns)
