"""First-agent credits computed from two independent streams: agent records and hit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.plans.agents.credits import CREDIT_KEY, KINDS, contenders, winner
from lintel.sources.tables import Warehouse
from lintel.streaming.runner import Pace, read_inbox, run_batches


def aggregate_unit_claims(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each unit's winning claim of each kind and the time it was first advertised.

    A stream-stream join would keep every row of both sides in state indefinitely. Aggregating their union keeps
    one state row per unit instead, and hot keys are partially aggregated before the shuffle.
    """
    advertised = posts.filter(F.col("cuntcode").isNotNull()).select(
        "cuntcode", "received_at"
    )
    return (
        contenders(records)
        .unionByName(advertised, allowMissingColumns=True)
        .groupBy("cuntcode")
        .agg(
            *(winner(kind).alias(kind) for kind in KINDS),
            F.min("received_at").alias("advertised_since")
        )
    )


def explode_credits(unit_claims: DataFrame) -> DataFrame:
    """Unpivot claims to one row per advertised unit and kind that has a winner."""
    by_kind = unit_claims.unpivot(
        ["cuntcode", "advertised_since"], list(KINDS), "kind", "won"
    )
    return by_kind.dropna().select(
        *CREDIT_KEY, "won.agent_no", "won.signed_at", "advertised_since"
    )


def follow_credits(
    spark: SparkSession,
    records_inbox: str,
    posts_inbox: str,
    target: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert credits for advertised units, whether the agent record or the advertisement arrives first."""
    warehouse = Warehouse(spark, target, long_running=True)
    table = warehouse.table("live_credits", key=CREDIT_KEY)
    records = read_inbox(spark, records_inbox, "agent_records", pace)
    updates = explode_credits(
        aggregate_unit_claims(records, read_inbox(spark, posts_inbox, "posts", pace))
    )
    run_batches(updates, warehouse, "credits", pace, table.upsert, only_write=table)
    return table.read()
