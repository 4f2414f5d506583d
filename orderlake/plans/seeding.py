"""Fill one environment with another's orders under pseudonymous customer ids."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import col
from orderlake.model import BRONZE, RunContext
from orderlake.plans.layers import LayerStore
from orderlake.plans.pipeline import RunResult, nightly_elt_run

ROUNDS = 8


def pseudonym(c: str | Column, secret: str) -> Column:
    """Another 64-bit number for each number, never the same for two; null stays null.

    The two halves of the number are mixed in turn by a keyed hash (a Feistel
    network).  Each step can be undone, so two numbers never meet, and no table
    of pseudonyms has to be kept.  A number keeps its value with a chance of one
    in 2^64.  The query plan holds keys derived from the secret: keep event logs
    of such runs as safe as the ids themselves.
    """
    if not secret:
        raise ValueError("a secret is needed")
    keys = [hmac.new(secret.encode(), f"customer {i}".encode(), hashlib.sha256).hexdigest() for i in range(ROUNDS)]
    half = F.lit(0xFFFFFFFF)

    def mix(state: Column, key: Column) -> Column:
        digest = F.sha2(F.concat(key, state["right"].cast("string")).cast("binary"), 256)
        mask = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(mask).alias("right"))

    number = col(c).cast("long")
    start = F.struct(F.shiftrightunsigned(number, 32).alias("left"), number.bitwiseAND(half).alias("right"))
    mixed = F.aggregate(F.array(*[F.lit(key) for key in keys]), start, mix, lambda s: F.shiftleft(s["left"], 32).bitwiseOR(s["right"]))
    return F.when(number.isNotNull(), mixed)


def seed_environment(source: LayerStore, target: LayerStore, secret: str, ctx: RunContext) -> RunResult:
    """Replace the target's layers by those of a nightly run on the source's bronze, without its customer ids.

    Rows and all other columns stay as they are, so both environments have the
    same gold for the same run instant.  The ids are replaced before anything is
    written.  The target's last good layers stay current if a write fails.
    """
    if source.schema == target.schema:
        raise ValueError("an environment can't be filled from itself")
    orders: DataFrame = source.read(BRONZE)
    return nightly_elt_run(target, orders.withColumn("customer_id", pseudonym("customer_id", secret)), ctx)
