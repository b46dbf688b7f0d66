"""Rule-based fraud-risk tiering of bank rows and the repeatable sample export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.functions import flag

RISK_BASE_COLUMNS = (
    "txn_id", "txn_ts", "sender_account", "receiver_account", "amount",
    "transaction_type", "merchant_category", "location", "device_used",
    "payment_channel", "ip_address", "device_hash", "is_fraud", "fraud_type",
    "time_since_last_transaction", "spending_deviation_score", "velocity_score",
    "geo_anomaly_score",
)

# Rule name (as reported) -> flag column.
RULES = (
    ("high_amount", "rule_high_amount"),
    ("high_velocity", "rule_high_velocity"),
    ("geo_anomaly", "rule_geo_anomaly"),
    ("spend_deviation", "rule_spend_deviation"),
    ("rapid_repeat", "rule_rapid_repeat"),
)
RULE_COLUMNS = tuple(c for _, c in RULES)


def rule_conditions(cfg: ReconConfig = ReconConfig()) -> dict[str, Column]:
    """The five fraud rules as boolean columns; a NULL input never fires."""
    return {
        "rule_high_amount": F.col("amount") >= F.lit(cfg.high_amount),
        "rule_high_velocity": F.col("velocity_score") >= F.lit(cfg.high_velocity),
        "rule_geo_anomaly": F.col("geo_anomaly_score") >= F.lit(cfg.geo_anomaly),
        "rule_spend_deviation": F.col("spending_deviation_score") >= F.lit(cfg.spend_deviation),
        "rule_rapid_repeat": F.col("time_since_last_transaction") <= F.lit(cfg.rapid_repeat),
    }


def risk_tier(rule_count: Column, cfg: ReconConfig = ReconConfig()) -> Column:
    """High at cfg.high_tier_rules or more hits, Medium at cfg.medium_tier_rules,
    else Low."""
    return (F.when(rule_count >= F.lit(cfg.high_tier_rules), F.lit("High"))
            .when(rule_count == F.lit(cfg.medium_tier_rules), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def rule_count() -> Column:
    """Unweighted count of fired rules."""
    total = F.lit(0)
    for c in RULE_COLUMNS:
        total = total + F.col(c)
    return total.cast("int")


def score_risk(bank: DataFrame, cfg: ReconConfig = ReconConfig(),
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Every staged bank row with its five 0/1 rules and risk tier.

    The fraud label plays no part. Quality flags are dropped. A pure projection.
    """
    conds = rule_conditions(cfg)
    ruled = bank.select(*keep, *RISK_BASE_COLUMNS,
                        *[flag(conds[c]).alias(c) for c in RULE_COLUMNS])
    return ruled.withColumn("risk_tier", risk_tier(rule_count(), cfg))


def sample_rows(df: DataFrame, n: int, seed: int, key_columns: list[str] | None = None,
                margin: float = 0.05) -> DataFrame:
    """A repeatable uniform sample of min(n, rows) rows without replacement.

    Each row gets a seeded hash u of its content in [0, 1). The rows with the n
    smallest u form the sample. To keep the final top-n small, rows are first cut
    with a threshold a little above n / rows, so each task only forwards its
    share; if the cut ever keeps fewer than n rows, it is widened.
    """
    cols = key_columns or df.columns
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 53))
         / F.lit(float(1 << 53)))
    keyed = df.withColumn("_u", u)
    total = keyed.count()
    if total <= n:
        return keyed.drop("_u")
    frac = min(1.0, n / total * (1.0 + margin) + 10.0 / total)
    while True:
        cut = keyed.where(F.col("_u") < F.lit(frac))
        if frac >= 1.0 or cut.count() >= n:
            break
        frac = min(1.0, frac * 1.5)
    return cut.orderBy("_u", *cols).limit(n).drop("_u")
