"""Which listeners come back: learned from how long others had been silent when they did or did not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session

YEAR = 365
#: Days before the cutoff at which the past is looked at as it was then. The year after each is known at the cutoff.
LOOKS = tuple(range(YEAR, 3 * YEAR, 30))


def _habits(days: DataFrame, at: int):
    """(silence, missed, returned) of each user on day ``at``, from the plays before it and in the year after."""
    before = F.col("day") < at
    silence = at - F.max(F.when(before, F.col("day")))
    active = F.count(F.when(before, 1))
    known = at - F.min(F.when(before, F.col("day")))
    returned = F.max(((F.col("day") >= at) & (F.col("day") < at + YEAR)).cast("int"))
    # How many days with plays the silence would have had at the user's own pace.
    return F.struct(silence.alias("silence"), (silence * active / known).alias("missed"), returned.alias("returned"))


def _bands(habit: str) -> list:
    return [F.floor(F.log2(F.col(f"{habit}.silence"))).alias("silence"), F.floor(F.log2(1 + F.col(f"{habit}.missed"))).alias("missed")]


def returning_listeners(plays: DataFrame, cutoff: dt.datetime, weight: float = 4.0) -> DataFrame:
    """(user_id, return_chance) for everyone who played before ``cutoff``: the chance of a play in the twelve months from then on.

    Only plays before ``cutoff`` are read. On many earlier days listeners are sorted by how long they have been silent and by how much of
    their usual listening that silence holds; the share that came back within a year is the chance of those who are in
    the same place at the cutoff. Small groups lean on larger ones by ``weight`` listeners.
    """
    past = plays.where(F.col("user_id").isNotNull() & (F.col("played_at") < F.lit(cutoff).cast("timestamp_ntz")))
    age = F.datediff(F.lit(cutoff.date()), F.to_date("played_at"))  # 0 on the day of the cutoff itself
    days = past.select("user_id", (-age).alias("day")).distinct()
    looks = [_habits(days, at).alias(f"at{i}") for i, at in enumerate((1, *(-a for a in LOOKS)))]
    users = session.materialise(days.groupBy("user_id").agg(*looks), "habits")

    earlier = F.explode(F.array(*[F.col(f"at{i}") for i in range(1, len(LOOKS) + 1)])).alias("then")
    seen = users.select(earlier).where("then.silence IS NOT NULL").select(*_bands("then"), F.col("then.returned").alias("returned"))
    groups = seen.groupBy("silence", "missed").agg(F.count(F.lit(1)).alias("n"), F.sum("returned").alias("came"))
    # A few dozen groups, whatever the number of listeners.
    groups = session.materialise(groups, "silences")
    total = groups.agg(((F.coalesce(F.sum("came"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))
    by_silence = groups.groupBy("silence").agg(F.sum("n").alias("all_n"), F.sum("came").alias("all_came"))
    now = users.select("user_id", *_bands("at0"))
    joined = (
        now.join(F.broadcast(groups), ["silence", "missed"], "left").join(F.broadcast(by_silence), "silence", "left").crossJoin(F.broadcast(total))
    )
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    wider = (none("all_came") + weight * F.col("overall")) / (none("all_n") + weight)
    return joined.select("user_id", ((none("came") + weight * wider) / (none("n") + weight)).alias("return_chance"))
