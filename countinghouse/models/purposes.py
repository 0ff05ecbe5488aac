"""Predict a ledger entry's purpose from similar labelled entries.

The model is a table of rules, each mapping a context to its most frequent purpose. Prediction uses
the most specific context seen in training, falling back in this order: partner account, channel and
amount bucket, channel alone, and finally the most frequent purpose overall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.aggregates import top_label_by_weight
from countinghouse.models.features import log_scale
from countinghouse.operators.joins import (
    count_copies,
    skew_aware_salted_join,
    filter_not_null,
)

PARTNER_CONTEXT = "partner"
FALLBACK_CONTEXT = "anything"


def train(ledger: DataFrame) -> DataFrame:
    """Learn the rules from entries labelled with a standard purpose."""
    contexts = _context_hashes() | {FALLBACK_CONTEXT: F.lit(0).cast("long")}
    labelled_contexts = (
        ledger.filter(F.col("purpose").isin(*labels.PURPOSES))
        .withColumns(contexts)
        .unpivot("purpose", list(contexts), "kind", "context")
    )
    return (
        count_copies(
            filter_not_null(labelled_contexts, "context"),
            "kind",
            "context",
            "purpose",
            name="entries",
        )
        .groupBy("kind", "context")
        .agg(top_label_by_weight("purpose", "entries").alias("purpose"))
    )


def predict(ledger: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_purpose` to each entry. It is null only if the model has no rules."""
    contexts = _context_hashes()
    predictions = ledger
    for kind, context in contexts.items():
        rules = model.filter(F.col("kind") == kind).select(
            "context", F.col("purpose").alias(kind)
        )
        predictions = predictions.withColumn("context", context)
        if kind == PARTNER_CONTEXT:
            predictions = skew_aware_salted_join(
                predictions, rules, ["context"], "left"
            )
        else:
            predictions = predictions.join(F.broadcast(rules), "context", "left")
    fallback_purpose = (
        model.filter(F.col("kind") == FALLBACK_CONTEXT).select("purpose").scalar()
    )
    predicted_purpose = F.coalesce(*contexts, fallback_purpose)
    return predictions.select(
        *ledger.columns, predicted_purpose.alias("predicted_purpose")
    )


def _context_hashes() -> dict[str, Column]:
    """Return a hash expression for each context, ordered from most to least specific.

    Only the partner context's cardinality grows with the data. The others have at most 3 types,
    7 operations, 21 account number lengths and 90 amount buckets, fewer than 40,000 combinations,
    so their rules can be broadcast.
    """
    entry_type = _known_or_other("type", (labels.CREDIT, labels.WITHDRAWAL))
    # Account number length distinguishes internal accounts from external ones.
    account_number_length = F.zeroifnull(F.length(F.col("account").cast("string")))
    channel = [
        entry_type,
        _known_or_other("operation", labels.OPERATIONS),
        account_number_length,
    ]
    amount_bucket = F.floor(log_scale(F.col("amount"), unit=1))
    return {
        PARTNER_CONTEXT: F.when(
            F.col("account").isNotNull(),
            F.xxhash64("account", entry_type, amount_bucket),
        ),
        "channel_and_size": F.xxhash64(*channel, amount_bucket),
        "channel": F.xxhash64(*channel),
    }


def _known_or_other(column: str, known_values: tuple[str, ...]) -> Column:
    return F.when(F.col(column).isin(*known_values), F.col(column)).otherwise("other")
