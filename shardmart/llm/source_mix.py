"""Mixing sources to target weights by Pfair scheduling of blocks.

Each source's documents are dealt by hash into blocks.  All blocks have about
the same size: ``block_chars`` characters, or less if the smallest source has
less.  What blocks still differ by is made up for by the number of slots: a
source's share w of the slots is its weight divided by the size of its blocks.
Block k may start in slot floor(k / w) and is due by slot ceil((k + 1) / w); in
every slot the released block with the earliest deadline goes next.  So after
any number of slots each source has had its share to within one block.

Weights are rounded to ``PERIOD`` slots.  The schedule then repeats, so one
period is worked out and block k's slot follows by arithmetic: documents never
pass through one place, and the work on one period doesn't grow with them.

Only sources with at least 1 / ``OWN`` of the weight have slots of their own.  All
others share slots as one group, in which every source comes round as often as
its weight asks for, so their number is not limited.

No document is left out.  The mix is as long as it takes to place every block
of every source once; a source that runs out earlier starts again with its
first block (a further epoch), which is how a small source gets a larger share
than it has documents for.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmart.session import materialize

PERIOD, OWN = 10_000, 1000


def schedule(slots: list[int]) -> list[int]:
    """For each place of one period the source that fills it; source i fills ``slots[i]`` places."""
    period = sum(slots)
    waiting = [(0, i, 0) for i, n in enumerate(slots) if n]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    order = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // slots[i]), i, k))
        _, i, k = heapq.heappop(ready)
        order.append(i)
        if k + 1 < slots[i]:
            heapq.heappush(waiting, ((k + 1) * period // slots[i], i, k + 1))
    return order


def shares(weights: list[float], period: int) -> list[int]:
    """Whole slots per source that add up to ``period``: largest remainders, at least one each."""
    exact = [w / sum(weights) * period for w in weights]
    slots = [max(1, int(x)) for x in exact]
    by_need = sorted(range(len(slots)), key=lambda i: slots[i] - exact[i])
    for k in range(abs(period - sum(slots))):
        if sum(slots) < period:
            slots[by_need[k % len(slots)]] += 1
        else:
            slots[max(range(len(slots)), key=lambda i: slots[i] - exact[i] if slots[i] > 1 else -math.inf)] -= 1
    return slots


def mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, block_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with every document's places in the mix: ``slot``, ``block`` and ``epoch`` (replacing columns of these names).

    Sort by ``slot`` to read the mix.  ``weights`` gives each source's target
    share; by default it is the source's number of characters to the power
    ``exponent``, which lifts small sources.  Sources that ``weights`` leaves
    out raise an error.  NULL is a source of its own, and NULL and empty texts
    count one character.  Only sources with slots of their own,
    at most ``OWN``, reach the driver.
    """
    spark = docs.sparkSession
    chars = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))
    sources = docs.groupBy("source").agg(F.sum(chars).alias("chars"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("chars", F.lit(exponent)))
    else:
        given = spark.createDataFrame([(k, float(w)) for k, w in weights.items()], "given string, weight double")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given")
    sources = materialize(sources, "source-sizes")
    if missing := [s.source for s in sources.where("not coalesce(weight, 0) > 0").limit(10).collect()]:
        raise ValueError(f"sources without a positive weight: {missing}")
    weight = sources.agg(F.sum("weight")).first()[0] or 0.0
    small = F.col("weight") * OWN < weight
    own = sources.where(~small).orderBy("source").collect()
    rest = sources.where(small).agg(F.sum("weight").alias("weight"), F.sum("chars").alias("chars"), F.max(F.col("chars") / F.col("weight")).alias("longest")).first()
    plan, size = [], min([block_chars, *([s.chars for s in own] or [rest.chars or 1])])
    blocks = [s.chars // size for s in own]
    speeds = [s.weight * b / s.chars for s, b in zip(own, blocks, strict=True)]
    if rest.weight:
        blocks.append(math.ceil(rest.longest * rest.weight / size))  # until each small source has come round once
        speeds.append(rest.weight / size)
    if blocks:
        slots = shares(speeds, PERIOD)
        places: list[list[int]] = [[] for _ in slots]
        for place, i in enumerate(schedule(slots)):
            places[i].append(place)
        length = max((b - 1) // n * PERIOD + p[(b - 1) % n] + 1 for b, n, p in zip(blocks, slots, places, strict=True))
        totals = [length // PERIOD * n + sum(x < length % PERIOD for x in p) for n, p in zip(slots, places, strict=True)]
        plan = [(i, (n, t, p)) for i, (n, t, p) in enumerate(zip(slots, totals, places, strict=True))]
    planned = spark.createDataFrame(plan, "mix_group int, mix_plan struct<slots:bigint,total:bigint,places:array<int>>")
    alone = spark.createDataFrame([(s.source, i, float(b)) for i, (s, b) in enumerate(zip(own, blocks))], "own_source string, own_group int, own_blocks double")
    shared = F.col("chars") / F.col("weight") * F.lit((rest.weight or 0.0) / size)
    grouped = (sources.join(F.broadcast(alone), F.col("source").eqNullSafe(F.col("own_source")), "left")
               .select(F.col("source").alias("mix_source"), F.coalesce("own_group", F.lit(len(own))).alias("mix_group"), F.coalesce("own_blocks", shared).alias("mix_blocks")))
    docs = docs.drop("slot", "block", "epoch")
    columns = docs.columns
    dealt = (docs.join(grouped, F.col("source").eqNullSafe(F.col("mix_source"))).join(F.broadcast(planned), "mix_group")  # PERIOD places in all
             .withColumn("mix_start", F.expr("pmod(xxhash64(doc_id), 2147483648) / 2147483648D")))
    turns = dealt.select(*columns, "mix_start", "mix_blocks", "mix_plan", F.explode(F.expr("sequence(0L, ceil(mix_plan.total / mix_blocks - mix_start) - 1)")).alias("epoch"))
    turns = turns.withColumn("mix_turn", F.expr("floor((epoch + mix_start) * mix_blocks)"))
    slot = f"mix_turn div mix_plan.slots * {PERIOD} + mix_plan.places[int(mix_turn % mix_plan.slots)]"
    return turns.select(*columns, F.expr(slot).alias("slot"), F.expr("floor(mix_start * mix_blocks)").alias("block"), "epoch")
