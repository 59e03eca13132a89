"""The small-then-large fraud rule and its evaluation.

Per account, in arrival order, an alert is raised on a transaction whose
amount is strictly above ``large`` when the account's directly previous
transaction has an amount strictly below ``small``.  Any transaction in
between clears the match; NaN (and null) is neither small nor large; zero and
negative amounts are small; there is no time limit unless ``max_gap_ms`` is
given.  Because the flag after a row depends only on that row, the rule is
exactly ``lag(amount) < small AND amount > large`` -- a column comparison on
top of :func:`cardflow.operators.sequence.with_previous`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.defaults import LARGE_AMOUNT, SMALL_AMOUNT
from cardflow.operators.sequence import CHUNK_ROWS, with_previous


def is_small(amount: Column, small: float) -> Column:
    """Strictly below ``small``; Spark orders NaN above every number, so NaN is not small."""
    return amount < F.lit(small)


def is_large(amount: Column, large: float) -> Column:
    """Strictly above ``large`` and not NaN (Spark would call NaN larger than anything)."""
    return (amount > F.lit(large)) & ~F.isnan(amount)


def seq_chunk(seq: str = "seq", width: int = CHUNK_ROWS) -> Column:
    """Chunks of an arrival number, used to split hot accounts."""
    return F.floor(F.col(seq) / F.lit(width))


def with_previous_transaction(
    txns: DataFrame,
    *,
    order: Sequence[str | Column],
    carry: Sequence[str],
    chunk: Column,
    key: str = "account_id",
) -> DataFrame:
    """Each transaction with the carried columns of its account's previous one (``prev_*``)."""
    return with_previous(txns, [key], order, carry, chunk=chunk)


def alert_condition(
    *,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    amount: str = "amount",
    prev_amount: str = "prev_amount",
    max_gap_ms: int | None = None,
    time: str = "ts_ms",
    prev_time: str = "prev_ts_ms",
) -> Column:
    """The rule as a predicate on a row carrying its previous row's columns."""
    cond = is_small(F.col(prev_amount), small) & is_large(F.col(amount), large)
    if max_gap_ms is not None:
        cond = cond & ((F.col(time) - F.col(prev_time)) <= F.lit(max_gap_ms))
    return cond


def feed_alerts(
    feed: DataFrame,
    *,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    max_gap_ms: int | None = None,
    with_gap: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Alerts over a ``seq, account_id, ts_ms, amount`` feed, arrival order ``seq``.

    One row per alert: ``seq, account_id, amount, prev_seq, prev_amount``
    (plus ``gap_ms`` when asked, and any ``extra`` columns of the alerting row).
    """
    timed = with_gap or max_gap_ms is not None
    carry = ["seq", "amount"] + (["ts_ms"] if timed else [])
    prev = with_previous_transaction(feed, order=["seq"], carry=carry, chunk=seq_chunk())
    alerts = prev.filter(alert_condition(small=small, large=large, max_gap_ms=max_gap_ms))
    cols = ["seq", "account_id", "amount", "prev_seq", "prev_amount"]
    if timed:
        alerts = alerts.withColumn("gap_ms", F.col("ts_ms") - F.col("prev_ts_ms"))
        cols.append("gap_ms")
    return alerts.select(*cols, *extra)


def flag_state(feed: DataFrame, *, small: float = SMALL_AMOUNT) -> DataFrame:
    """Accounts whose detector flag is set after all rows: their last transaction is small.

    The last row per account is a ``max_by`` aggregate, which Spark combines
    map-side, so a hot account costs one partial row per task.
    """
    last = feed.groupBy("account_id").agg(
        F.max_by(F.struct("seq", "ts_ms", "amount"), F.col("seq")).alias("last")
    )
    return last.filter(is_small(F.col("last.amount"), small)).select(
        "account_id", "last.seq", "last.ts_ms", "last.amount"
    )


def fraud_labels(chargebacks: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct reported ``seq`` values that exist in the feed (one row each).

    The feed drives the semi join (``seq`` is unique in it), so the small
    report list is the side adaptive execution can broadcast.
    """
    reported = chargebacks.select("seq").distinct()
    return feed.select("seq").join(reported, "seq", "left_semi")


def reported_transactions(chargebacks: DataFrame, feed: DataFrame) -> DataFrame:
    """One fraud label per reported feed transaction, with the earliest report's reason."""
    per_seq = chargebacks.groupBy("seq").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.min_by(F.col("reason"), F.struct("reported_at", "case_id")).alias("reason"),
    )
    return per_seq.join(feed.select("seq", "account_id"), "seq").select(
        "seq", "account_id", "reports", "first_reported_at", "reason"
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rule_evaluation(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision and recall of alerts against fraud labels (one row)."""
    flagged = alerts.select("seq").join(
        labels.select("seq", F.lit(True).alias("fraud")), "seq", "left"
    )
    a = flagged.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.col("fraud")).alias("true_alerts"),
    )
    total_fraud = labels.select(F.count(F.lit(1))).scalar()
    return a.select(
        "alerts",
        "true_alerts",
        total_fraud.alias("fraud"),
        _ratio(F.col("true_alerts"), F.col("alerts")).alias("precision"),
        _ratio(F.col("true_alerts"), total_fraud).alias("recall"),
    )


def threshold_grid(
    feed: DataFrame,
    labels: DataFrame,
    smalls: Sequence[float],
    larges: Sequence[float],
) -> DataFrame:
    """Evaluate every (small, large) pair in one pass over the feed.

    The previous transaction is found once; each pair is then two conditional
    sums in a single aggregation, and the sums are unpivoted into one row per
    pair.  No pair of rows is ever joined.
    """
    prev = with_previous_transaction(
        feed, order=["seq"], carry=["amount"], chunk=seq_chunk()
    )
    labelled = prev.join(labels.select("seq", F.lit(1).alias("_fraud")), "seq", "left")
    pairs = [(s, l) for s in smalls for l in larges]
    sums = []
    for i, (s, l) in enumerate(pairs):
        hit = alert_condition(small=s, large=l)
        sums.append(F.sum(F.when(hit, 1).otherwise(0)).alias(f"a{i}"))
        sums.append(F.sum(F.when(hit & F.col("_fraud").isNotNull(), 1).otherwise(0)).alias(f"t{i}"))
    wide = labelled.agg(*sums)
    total_fraud = labels.select(F.count(F.lit(1))).scalar()
    rows = F.array(
        *[
            F.struct(
                F.lit(float(s)).alias("small"),
                F.lit(float(l)).alias("large"),
                F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("bigint").alias("alerts"),
                F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint").alias("true_alerts"),
            )
            for i, (s, l) in enumerate(pairs)
        ]
    )
    long = wide.select(F.inline(rows))
    return long.select(
        "small",
        "large",
        "alerts",
        "true_alerts",
        _ratio(F.col("true_alerts"), F.col("alerts")).alias("precision"),
        _ratio(F.col("true_alerts"), total_fraud).alias("recall"),
    )


def recall_by_reason(alerts: DataFrame, chargebacks: DataFrame, feed: DataFrame) -> DataFrame:
    """Per chargeback reason: reported feed transactions, how many the rule alerted on, recall.

    A transaction reported under several reasons counts once under each;
    a null reason is its own group.
    """
    reported = feed.select("seq").join(chargebacks.select("seq", "reason").distinct(), "seq")
    caught = reported.join(alerts.select("seq", F.lit(True).alias("_alerted")), "seq", "left")
    return caught.groupBy("reason").agg(
        F.count(F.lit(1)).alias("reported"),
        F.count(F.col("_alerted")).alias("alerted"),
    ).withColumn("recall", F.col("alerted") / F.col("reported"))


def block_impact(alerts: DataFrame, chargebacks: DataFrame, feed: DataFrame) -> DataFrame:
    """What blocking each account from its first alert on would have stopped and refused.

    Fraud is every transaction with a chargeback.  Only rows of alerted
    accounts meet the reports; NaN amounts count as 0.
    """
    first = alerts.groupBy("account_id").agg(F.min("seq").alias("first_alert_seq"))
    reported = chargebacks.select("seq").distinct().withColumn("_fraud", F.lit(True))
    rows = feed.select("account_id", "seq", F.nanvl("amount", F.lit(0.0)).alias("amount")).join(first, "account_id")
    rows = rows.join(reported, "seq", "left")
    is_fraud = F.col("_fraud").isNotNull()
    after = F.col("seq") >= F.col("first_alert_seq")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0.0))

    return rows.groupBy("account_id", "first_alert_seq").agg(
        F.count_if(is_fraud & ~after).alias("fraud_before"),
        F.count_if(is_fraud & after).alias("fraud_stopped"),
        F.count_if(~is_fraud & after).alias("good_refused"),
        total(is_fraud & after).alias("fraud_amount"),
        total(~is_fraud & after).alias("good_amount"),
    )
