"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code is the signs of its numbers, cut into segments of 16 bits, and
every segment has an index of its own.  Two codes that differ in fewer than
``segments * (radius + 1)`` bits differ in at most ``radius`` bits in some segment.
So a search looks up all segment values within a growing radius, and a query is
finished as soon as its last wanted neighbour, with its true distance, is
nearer than anything not looked up yet can be.

An index is keyed by the leading bits of a segment, as many as leave each key a
fair number of codes.  A query asks for the keys within the radius, and the join
compares the whole segments, so that lookups stay few in small tables and lists
stay short in large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cupstats.llm.tables import stored

BITS = 16
# Codes that share a key of the index, on average.
CODES_PER_KEY = 64


def binary_codes(vectors: DataFrame, segments: int) -> DataFrame:
    """``vec_id`` and ``code``: for each number, whether it is above zero; missing ones are not."""
    def segment(j: int) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0), lambda s, i: s + F.when(
            F.coalesce(F.get("embedding", i + j * BITS) > 0, F.lit(False)),
            F.call_function("shiftleft", F.lit(1), i)).otherwise(0))

    return vectors.select("vec_id", F.array(*map(segment, range(segments))).alias("code"))


def differing(a: str, b: str) -> Column:
    """Differing bits of two codes, segment by segment."""
    return F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))


def nearest_codes(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``distance`` of each query's ``k`` nearest other vectors.

    Distances are Hamming distances of the sign codes; equal ones are ranked by
    ``vec_id``.  A query gets fewer rows only if there are fewer vectors.  Null
    and empty vectors, and null ids, are left out; a repeated id counts once,
    with its smallest code.  Other columns are ignored.
    """
    vectors = vectors.where("vec_id is not null and size(embedding) > 0")
    segments = -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1) // BITS)
    codes = stored(binary_codes(vectors, segments).groupBy("vec_id").agg(F.min("code").alias("code")), "codes")

    # Vectors with equal codes are looked up once; only their first ids can be wanted.
    wanted = k + 1  # a query finds itself
    first = Window.partitionBy("code").orderBy("vec_id")
    groups = stored(codes.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= wanted)
                    .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-codes")
    total, distinct = groups.agg(F.sum(F.size("ids")), F.count("*")).first()
    total = total or 0
    key_bits = min(BITS, max(1, (distinct // CODES_PER_KEY).bit_length()))

    def key(value: str) -> Column:
        return F.shiftright(value, BITS - key_bits)

    index = groups.select(F.posexplode("code").alias("segment", "value"), F.col("code").alias("other"), "ids").withColumn(
        "key", key("value"))
    queries = codes.where(is_query)

    # ``last`` is the distance of the last wanted neighbour found so far.
    waiting = stored(queries.select("code").distinct().withColumn("last", F.lit(segments * BITS)), "open-queries")
    found, finished = None, []
    for radius in range(BITS + 1):
        flips = [str(x) for x in range(1 << key_bits) if x.bit_count() <= radius]
        lookups = waiting.select("code", "last", F.posexplode("code").alias("segment", "own")).select(
            "*", F.explode(F.split(F.lit(",".join(flips)), ",").cast("array<int>")).alias("flip")).select(
            "code", "last", "segment", "own", key("own").bitwiseXOR(F.col("flip")).alias("key"))
        # A pair counts where its segments agree best, once.  Lookups are many more
        # than their table suggests, so neither side is sent to all tasks.
        apart = differing("code", "other")
        distance = F.aggregate(apart, F.lit(0), lambda s, x: s + x)
        hits = (lookups.hint("merge").join(index, ["segment", "key"])
                .where((F.bit_count(F.col("own").bitwiseXOR(F.col("value"))) == radius) & (distance <= F.col("last"))
                       & (F.array_min(apart) == radius) & (F.array_position(apart, radius) == F.col("segment") + 1))
                .select("code", F.explode("ids").alias("vec_id"), distance.alias("distance")))
        if found is not None:
            hits = hits.union(found.join(waiting, "code", "left_semi"))
        near = Window.partitionBy("code").orderBy("distance", "vec_id")
        found = stored(hits.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= wanted).drop("rank"),
                       "nearest-codes")
        covered = segments * (radius + 1) - 1
        known = (found.groupBy("code").agg(F.count("*").alias("n"), F.max("distance").alias("reached"))
                 .where(F.col("n") >= min(total, wanted)))
        done = known.where((F.col("reached") <= covered) | F.lit(total <= wanted)).select("code")
        finished.append(found.join(done, "code", "left_semi"))
        waiting = stored(waiting.join(done, "code", "left_anti").join(known, "code", "left").select(
            "code", F.coalesce("reached", "last").alias("last")), "open-queries")
        if waiting.isEmpty():
            break

    result = finished[0]
    for part in finished[1:]:
        result = result.union(part)
    place = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (queries.withColumnRenamed("vec_id", "query_id").join(result, "code").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
